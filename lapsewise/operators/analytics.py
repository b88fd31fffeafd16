"""Customer analytics built on the snapshot and on raw order lines.

Churn rates by segment, RFM scores, approximate distributions, data-quality
profiles, repeat-row collapsing, first-purchase cohorts, monthly snapshots and
the gap between orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.columns import (days_interval, fractional_days_between, ntz_literal,
                                         safe_divide, whole_days_between)
from lapsewise.operators.running import rows_before
from lapsewise.operators.snapshot import Anchors, history_rows
from lapsewise.sources.tables import TRANSACTION_NAMES


# --- snapshot summaries -------------------------------------------------------------

def class_balance(snapshot: DataFrame) -> DataFrame:
    """Customers and share of all snapshot customers per churn label."""
    counts = snapshot.groupBy("churn").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())  # at most two rows
    return counts.select("churn", F.col("customers").cast("bigint"),
                         (F.col("customers") / total).alias("share"))


def churn_rate_by(snapshot: DataFrame, column: str) -> DataFrame:
    """Customers, churners and churn rate per value of ``column`` (null is its own row)."""
    out = snapshot.groupBy(column).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum(F.col("churn")).cast("bigint").alias("churners"))
    return out.select(column, "customers", "churners",
                      (F.col("churners") / F.col("customers")).alias("churn_rate"))


def segment_support(snapshot: DataFrame, min_support: int = 10) -> DataFrame:
    """Customers per non-null device and city segment, flagged when reportable."""
    parts = []
    for name, column in (("Device_Type", "preferred_device"), ("City", "city")):
        parts.append(snapshot.where(F.col(column).isNotNull()).groupBy(column)
                     .agg(F.count(F.lit(1)).cast("bigint").alias("support"))
                     .select(F.lit(name).alias("segment_column"),
                             F.col(column).alias("segment_value"), "support"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("qualifies", F.col("support") >= min_support)


def rfm_scores(snapshot: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1..5, 5 = best) per customer.

    score = 1 + floor(5 * s / n) with s the customers strictly worse on that measure:
    fewer orders, lower spend, or more days since the last order. Equal values get
    equal scores. The counts come from bucketed ranks (no global sort), so the
    snapshot must be deterministic: read it from storage or checkpoint it first.
    """
    base = snapshot.select("Customer_ID", "recency_days", "orders_count", "total_spend")
    n = base.count()
    out = base
    for column, descending in (("orders_count", False), ("total_spend", False), ("recency_days", True)):
        out = rows_before(out, column, descending=descending, name=f"_s_{column}")
    out = out.withColumn("_n", F.lit(n))

    def score(column: str) -> F.Column:
        return (1 + F.floor(5 * F.col(f"_s_{column}") / F.col("_n"))).cast("int")

    out = out.select("Customer_ID", "recency_days", "orders_count", "total_spend",
                     score("recency_days").alias("r_score"), score("orders_count").alias("f_score"),
                     score("total_spend").alias("m_score"))
    return out.withColumn("rfm", 100 * F.col("r_score") + 10 * F.col("f_score") + F.col("m_score"))


def approx_quantiles(snapshot: DataFrame, column: str = "total_spend",
                     quantiles: tuple[float, ...] = tuple(i / 10 for i in range(1, 10)),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``column``; rank error at most n / accuracy."""
    values = snapshot.agg(F.percentile_approx(F.col(column).cast("double"), list(quantiles), accuracy)
                          .alias("_v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("value"))))


def approx_customers_by_city(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per exact City value (HyperLogLog++, ~1% error)."""
    return (transactions.where(F.col("City").isNotNull())
            .groupBy("City").agg(F.approx_count_distinct("Customer_ID", rsd).cast("double")
                                 .alias("approx_customers")))


# --- raw order lines -----------------------------------------------------------------

def column_profile(transactions: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct non-null values for every column."""
    cols = transactions.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_dist_{i}"))
    wide = transactions.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"),
                              F.col(f"_dist_{i}").alias("distinct_count"))
                     for i, c in enumerate(cols)])
    return wide.select(F.col("_rows").cast("bigint").alias("row_count"), F.inline(rows)).select(
        "column_name", "row_count", F.col("null_count").cast("bigint"),
        F.col("distinct_count").cast("bigint"))


def collapse_repeats(transactions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct row (nulls equal, text exact) with the number of copies."""
    columns = columns or TRANSACTION_NAMES
    return transactions.groupBy(*columns).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each later month.

    Lines are reduced to distinct (customer, month) pairs first, so every later step
    works on at most one row per customer and month.
    """
    months = (transactions.where(F.col("Customer_ID").isNotNull() & F.col("Date").isNotNull())
              .select("Customer_ID", F.trunc(F.to_date("Date"), "month").alias("month"))
              .distinct())
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("Customer_ID")))
    months = months.withColumn("month_offset",
                               F.months_between("month", "cohort_month").cast("int"))
    active = months.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).cast("bigint").alias("active"))
    sizes = active.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active").alias("cohort_size"))
    last_month = months.agg(F.max("month")).first()[0]
    if last_month is None:
        last_month = F.lit(None).cast("date")
    grid = sizes.select("cohort_month", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.months_between(F.lit(last_month), "cohort_month")
                                             .cast("int"))).alias("month_offset"))
    out = grid.join(active, ["cohort_month", "month_offset"], "left")
    act = F.coalesce(F.col("active"), F.lit(0)).cast("bigint")
    return out.select("cohort_month", F.col("month_offset").cast("int"),
                      F.col("cohort_size").cast("bigint"), act.alias("active"),
                      (act / F.col("cohort_size")).alias("retention"))


def inter_order_gaps(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """Distinct order times and mean days between them per customer over history."""
    hist = history_rows(transactions, anchors)
    agg = hist.groupBy("Customer_ID").agg(
        F.count_distinct("Date").cast("bigint").alias("order_times"),
        F.min("Date").alias("_first"), F.max("Date").alias("_last"))
    gap = F.when(F.col("order_times") >= 2,
                 fractional_days_between("_first", "_last") / (F.col("order_times") - 1))
    return agg.select("Customer_ID", "order_times", gap.alias("avg_days_between_orders"))


def month_start_cutoffs(max_date: dt.datetime | None, horizon_days: int = 60,
                        first: dt.datetime = dt.datetime(2023, 2, 1)) -> list[dt.datetime]:
    """Month starts from ``first`` while cutoff + horizon still lies within the data."""
    out: list[dt.datetime] = []
    if max_date is None:
        return out
    c = first
    while c + dt.timedelta(days=horizon_days) <= max_date:
        out.append(c)
        c = dt.datetime(c.year + (c.month // 12), c.month % 12 + 1, 1)
    return out


def periodic_snapshots(transactions: DataFrame, cutoffs: list[dt.datetime],
                       horizon_days: int = 60) -> DataFrame:
    """One labelled row per (cutoff, customer with history at that cutoff).

    Lines go to *cutoff buckets* (number of cutoffs strictly before the line) and are
    aggregated per (customer, bucket) before being combined with the short list of
    cutoffs; a distinct order counts from the first bucket it appears in.
    """
    schema = ("cutoff timestamp_ntz, Customer_ID string, orders_count bigint, total_spend double, "
              "last_order_date timestamp_ntz, recency_days int, churn int")
    if not cutoffs:
        return transactions.sparkSession.createDataFrame([], schema)
    cut_array = F.array(*[ntz_literal(c) for c in cutoffs])
    lines = (transactions.where(F.col("Customer_ID").isNotNull() & F.col("Date").isNotNull())
             .withColumn("_bucket", F.size(F.filter(cut_array, lambda c: c < F.col("Date")))))
    # Each (customer, bucket) row is repeated once per cutoff (a short literal list).
    cuts = F.array(*[F.struct(F.lit(i).alias("_k"), ntz_literal(c).alias("cutoff")) for i, c in enumerate(cutoffs)])
    per_bucket = lines.groupBy("Customer_ID", "_bucket").agg(
        F.sum("Total_Amount").alias("_spend"), F.max("Date").alias("_last"), F.min("Date").alias("_first"))
    first_seen = (lines.where(F.col("Order_ID").isNotNull())
                  .groupBy("Customer_ID", "Order_ID").agg(F.min("_bucket").alias("_bucket"))
                  .groupBy("Customer_ID", "_bucket").agg(F.count(F.lit(1)).alias("_orders")))
    per_bucket = per_bucket.join(first_seen, ["Customer_ID", "_bucket"], "left")
    hist = F.col("_bucket") <= F.col("_k")
    per_cut = (per_bucket.select("*", F.inline(cuts)).groupBy("cutoff", "Customer_ID").agg(
        F.coalesce(F.sum(F.when(hist, F.col("_orders"))), F.lit(0)).cast("bigint").alias("orders_count"),
        F.coalesce(F.sum(F.when(hist, F.col("_spend"))), F.lit(0.0)).alias("total_spend"),
        F.max(F.when(hist, F.col("_last"))).alias("last_order_date"),
        F.min(F.when(~hist, F.col("_first"))).alias("_next"))
        .where(F.col("last_order_date").isNotNull()))
    retained = F.col("_next").isNotNull() & (
        F.col("_next") <= F.col("last_order_date") + days_interval(horizon_days))
    return per_cut.select("cutoff", "Customer_ID", "orders_count", "total_spend", "last_order_date",
                          whole_days_between("last_order_date", "cutoff").alias("recency_days"),
                          F.when(retained, 0).otherwise(1).alias("churn"))


def churn_rate_trend(snapshots: DataFrame) -> DataFrame:
    """Customers, churners and churn rate per snapshot cutoff."""
    out = snapshots.groupBy("cutoff").agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                                          F.sum("churn").cast("bigint").alias("churners"))
    return out.select("cutoff", "customers", "churners",
                      safe_divide(F.col("churners"), F.col("customers")).alias("churn_rate"))
