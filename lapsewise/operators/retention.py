"""Retention over time: repurchase survival, monthly customer movements and feature drift.

Customers' order lines are first reduced to one row per customer and day or month, so windows over
a customer stay short however many lines that customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.columns import days_interval, safe_divide, whole_days_between
from lapsewise.operators.preprocess import as_category
from lapsewise.operators.running import running_totals
from lapsewise.operators.snapshot import CATEGORICAL_FEATURES, HORIZON_DAYS, NUMERIC_FEATURES


def _dated(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("Customer_ID").isNotNull() & F.col("Date").isNotNull())


def purchase_spells(transactions: DataFrame) -> DataFrame:
    """(Customer_ID, Date, next_date) for every distinct purchase time; the last one has no next.

    The next time is looked up within the day first and then among the customer's days.
    """
    times = _dated(transactions).select("Customer_ID", "Date", F.to_date("Date").alias("_day")).distinct()
    days = times.groupBy("Customer_ID", "_day").agg(F.min("Date").alias("_first"))
    days = days.select("Customer_ID", "_day", F.lead("_first").over(
        Window.partitionBy("Customer_ID").orderBy("_day")).alias("_later"))
    same_day = F.lead("Date").over(Window.partitionBy("Customer_ID", "_day").orderBy("Date"))
    return times.withColumn("_same_day", same_day).join(days, ["Customer_ID", "_day"]).select(
        "Customer_ID", "Date", F.coalesce("_same_day", "_later").alias("next_date"))


def repurchase_survival(transactions: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of the whole days until the next purchase, one row per day.

    Spells without a next purchase are cut off at the latest order time. No dated rows, no curve.
    """
    end = F.lit(_dated(transactions).agg(F.max("Date")).first()[0]).cast("timestamp_ntz")
    spells = purchase_spells(transactions)
    counts = spells.groupBy(whole_days_between("Date", F.coalesce("next_date", end)).alias("day")).agg(
        F.count(F.lit(1)).alias("spells"), F.count("next_date").alias("returned"))
    grid = counts.agg(F.max("day").alias("_last")).where(F.col("_last").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("day"))
    every = grid.join(counts, "day", "left").na.fill(0)
    # From here on there is one row per day of the calendar, so a single window partition is enough.
    later = Window.partitionBy().orderBy(F.desc("day"))
    until = Window.partitionBy().orderBy("day")
    at_risk = every.withColumn("at_risk", F.sum("spells").over(later))
    return at_risk.select(F.col("day").cast("int"), F.col("at_risk").cast("bigint"), F.col("returned").cast("bigint"),
                          F.product(1 - F.col("returned") / F.col("at_risk")).over(until).alias("silent_share"))


def retention_dashboard(transactions: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Active, new, retained, reactivated and lapsed customers, orders and spend of every month.

    A customer lapses ``horizon_days`` after an order that no other follows in that time. Months
    without order lines are included between the first and the last one. The horizon is 31 days or more.
    """
    lines = _dated(transactions).withColumn("month", F.trunc(F.to_date("Date"), "month"))
    visits = lines.groupBy("Customer_ID", "month").agg(F.min("Date").alias("_first"), F.max("Date").alias("_last"))
    by_month = Window.partitionBy("Customer_ID").orderBy("month")
    visits = visits.withColumn("_before", F.lag("_last").over(by_month)).withColumn(
        "_next", F.lead("_first").over(by_month))
    if horizon_days < 31:
        raise ValueError(f"a horizon of {horizon_days} days can end within the month of an order; 31 is the least")
    gap = days_interval(horizon_days)
    moves = visits.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("_before").isNull()).alias("new_customers"),
        F.count_if(F.col("_first") <= F.col("_before") + gap).alias("retained"),
        F.count_if(F.col("_first") > F.col("_before") + gap).alias("reactivated"))
    span = lines.agg(F.min("month").alias("_from"), F.max("month").alias("_to"), F.max("Date").alias("_latest")).first()
    if span["_latest"] is None:
        return moves.select("month", "active", "new_customers", "retained", "reactivated",
                            F.lit(0).cast("bigint").alias("lapsed"), F.lit(0).cast("bigint").alias("orders"),
                            F.lit(0.0).alias("spend"))
    # Gaps within a month are shorter than the horizon, so only a month's last order can end in a lapse.
    lapse = F.col("_last") + gap
    lapses = (visits.where((F.col("_next").isNull() | (F.col("_next") > lapse))
                           & (lapse <= F.lit(span["_latest"]).cast("timestamp_ntz")))
              .groupBy(F.trunc(F.to_date(lapse), "month").alias("month"))
              .agg(F.count_distinct("Customer_ID").alias("lapsed")))
    orders = (lines.where(F.col("Order_ID").isNotNull()).select("month", "Order_ID").distinct()
              .groupBy("month").agg(F.count(F.lit(1)).alias("orders")))
    spend = lines.groupBy("month").agg(F.sum("Total_Amount").alias("spend"))
    months = transactions.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(span["_from"]), F.lit(span["_to"]), F.expr("interval 1 month"))).alias("month"))
    out = months
    for part in (moves, lapses, orders, spend):
        out = out.join(part, "month", "left")
    return out.na.fill(0).select("month", "active", "new_customers", "retained", "reactivated", "lapsed", "orders",
                                 "spend")


def feature_drift(training: DataFrame, current: DataFrame) -> DataFrame:
    """How far each feature's distribution moved between two stored snapshots.

    Numeric features: the greatest difference between the two cumulative distributions of the values
    rounded to six decimals. Categorical ones: half the summed differences of the values' shares.
    Null shares are apart; a feature without values in either snapshot has no distance.
    """
    both = training.withColumn("_old", F.lit(1)).unionByName(current.withColumn("_old", F.lit(0)))
    types = dict(training.dtypes)
    empty = F.lit(None)
    cells = [F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("number"),
                      empty.cast("string").alias("category")) for c in NUMERIC_FEATURES]
    cells += [F.struct(F.lit(c).alias("feature"), empty.cast("double").alias("number"),
                       as_category(F.col(c), types[c]).alias("category")) for c in CATEGORICAL_FEATURES]
    counts = both.select("_old", F.inline(F.array(*cells))).groupBy("feature", "number", "category").agg(
        F.sum("_old").alias("old"), F.sum(1 - F.col("_old")).alias("new"))
    known = F.col("number").isNotNull() | F.col("category").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(c).alias(f"{c}_rows") for c in ("old", "new")],
        *[F.coalesce(F.sum(F.when(known, F.col(c))), F.lit(0)).alias(f"{c}_known") for c in ("old", "new")])
    moved = F.abs(safe_divide(F.col("old"), F.col("old_known"), None)
                  - safe_divide(F.col("new"), F.col("new_known"), None))
    numbers = running_totals(counts.where(F.col("number").isNotNull()).select("feature", "number", "old", "new"),
                             ["number"], ["old", "new"], ["feature"], suffix="_below")
    numbers = numbers.select("feature", F.col("old_below").alias("old"), F.col("new_below").alias("new")).join(
        totals, "feature").groupBy("feature").agg(F.max(moved).alias("distance"))
    categories = counts.where(F.col("category").isNotNull()).join(totals, "feature").groupBy("feature").agg(
        F.round(F.sum(moved) / 2, 12).alias("distance"))
    share = lambda nulls, rows: safe_divide(nulls, rows, None)
    return totals.join(numbers.union(categories), "feature", "left").select(
        "feature", share(F.col("old_rows") - F.col("old_known"), F.col("old_rows")).alias("training_nulls"),
        share(F.col("new_rows") - F.col("new_known"), F.col("new_rows")).alias("current_nulls"), "distance")
