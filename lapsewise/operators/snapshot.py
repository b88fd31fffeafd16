"""Point-in-time customer snapshot: time anchors, history, features and churn labels.

A snapshot looks at the order lines on or before a cutoff (the *history*) and
describes each customer who has history with nineteen features. The churn label
looks ahead from the customer's last history order: the customer churned when no
order line follows within ``horizon_days`` after it. By default the cutoff is the
latest order time minus the horizon, so every label window fits inside the data.

Physical plan. The cutoff is resolved once as a scalar (one aggregate over the
``Date`` column) and inlined as a literal, so ``Date <= cutoff`` reaches the
Parquet scan as a pushed filter and date-partitioned tables are pruned. All
features and the label then come from ONE ``groupBy(Customer_ID)``: history
features are conditional aggregates over ``Date <= cutoff`` and the label only
needs the first order after the cutoff, because no history order lies between
the last one and the cutoff. Sums, means, minimum and maximum combine map-side;
``mode`` and ``median`` keep a small value->count map per group that also
combines map-side, so a customer owning a large share of all lines never
reaches one task as raw rows. The exact distinct order count is a separate
two-level aggregate whose first shuffle is keyed by (customer, order), which
spreads a heavy customer over many tasks; it is joined back on the customer key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import days_interval, mode_of, ntz_literal, whole_days_between
from lapsewise.operators.spread import spread_join
from lapsewise.sources.tables import TRANSACTION_NAMES

HORIZON_DAYS = 60

NUMERIC_FEATURES = [
    "orders_count", "total_spend", "avg_order_value", "total_quantity", "avg_quantity",
    "avg_discount", "avg_session_duration", "avg_pages_viewed", "avg_delivery_time",
    "avg_rating", "avg_unit_price", "age", "recency_days",
]
CATEGORICAL_FEATURES = [
    "gender", "city", "preferred_category", "preferred_payment", "preferred_device", "is_returning",
]
PURCHASE_COLUMNS = [
    "orders_count", "total_spend", "avg_order_value", "total_quantity", "avg_quantity",
    "avg_discount", "avg_session_duration", "avg_pages_viewed", "avg_delivery_time",
    "avg_rating", "avg_unit_price",
]
PROFILE_COLUMNS = ["age"] + CATEGORICAL_FEATURES
SNAPSHOT_COLUMNS = (["Customer_ID"] + PURCHASE_COLUMNS + PROFILE_COLUMNS
                    + ["last_order_date", "recency_days", "churn"])

# Categorical feature -> transaction column it is the mode of.
_MODES = {
    "gender": "Gender",
    "city": "City",
    "preferred_category": "Product_Category",
    "preferred_payment": "Payment_Method",
    "preferred_device": "Device_Type",
    "is_returning": "Is_Returning_Customer",
}


@dataclass(frozen=True)
class Anchors:
    """Time anchors of a snapshot: latest order time, cutoff and horizon."""

    max_date: dt.datetime | None
    cutoff: dt.datetime | None
    horizon_days: int

    @property
    def cutoff_lit(self) -> Column:
        return ntz_literal(self.cutoff)

    @property
    def window_end_lit(self) -> Column:
        return ntz_literal(self.cutoff + dt.timedelta(days=self.horizon_days))


def latest_order_time(transactions: DataFrame) -> dt.datetime | None:
    """Greatest non-null Date over all rows (one scalar; only ``Date`` is read)."""
    return transactions.agg(F.max("Date")).first()[0]


def resolve_anchors(transactions: DataFrame, horizon_days: int = HORIZON_DAYS,
                    cutoff: dt.datetime | None = None) -> Anchors:
    """Cutoff = latest order time minus ``horizon_days`` unless ``cutoff`` is given."""
    max_date = latest_order_time(transactions)
    if cutoff is None and max_date is not None:
        cutoff = max_date - dt.timedelta(days=horizon_days)
    return Anchors(max_date, cutoff, horizon_days)


def _empty_like(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns).where(F.lit(False))


def time_anchors(transactions: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row: max_date, cutoff, history_rows and distinct history customers."""
    a = resolve_anchors(transactions, horizon_days)
    spark = transactions.sparkSession
    if a.cutoff is None:
        return spark.createDataFrame(
            [(None, None, 0, 0)],
            "max_date timestamp_ntz, cutoff timestamp_ntz, history_rows bigint, customers bigint")
    hist = history_rows(transactions, a)
    return hist.agg(F.count(F.lit(1)).alias("history_rows"),
                    F.count_distinct("Customer_ID").alias("customers")).select(
        ntz_literal(a.max_date).alias("max_date"), a.cutoff_lit.alias("cutoff"),
        F.col("history_rows").cast("bigint"), F.col("customers").cast("bigint"))


def history_filter(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """All rows dated on or before the cutoff (the cutoff instant kept), null customers too."""
    if anchors.cutoff is None:
        return _empty_like(transactions, TRANSACTION_NAMES)
    return transactions.where(F.col("Date") <= anchors.cutoff_lit).select(*TRANSACTION_NAMES)


def history_rows(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """History of known customers: non-null Customer_ID and Date <= cutoff."""
    if anchors.cutoff is None:
        return _empty_like(transactions, TRANSACTION_NAMES)
    return transactions.where(F.col("Customer_ID").isNotNull()
                              & (F.col("Date") <= anchors.cutoff_lit))


def _when(cond: Column | None, c: Column) -> Column:
    return c if cond is None else F.when(cond, c)


def purchase_exprs(in_history: Column | None = None) -> list[Column]:
    """Aggregates for the purchase features, restricted to rows where ``in_history``."""
    def hist(name: str) -> Column:
        return _when(in_history, F.col(name))

    return [
        F.count_distinct(hist("Order_ID")).cast("bigint").alias("orders_count"),
        F.coalesce(F.sum(hist("Total_Amount")), F.lit(0.0)).alias("total_spend"),
        F.avg(hist("Total_Amount")).alias("avg_order_value"),
        F.coalesce(F.sum(hist("Quantity")), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.avg(hist("Quantity")).alias("avg_quantity"),
        F.avg(hist("Discount_Amount")).alias("avg_discount"),
        F.avg(hist("Session_Duration_Minutes")).alias("avg_session_duration"),
        F.avg(hist("Pages_Viewed")).alias("avg_pages_viewed"),
        F.avg(hist("Delivery_Time_Days")).alias("avg_delivery_time"),
        F.avg(hist("Customer_Rating")).alias("avg_rating"),
        F.avg(hist("Unit_Price")).alias("avg_unit_price"),
    ]


def profile_exprs(in_history: Column | None = None) -> list[Column]:
    """Aggregates for the profile: exact median age and six modes (ties to the smallest)."""
    exprs = [F.median(_when(in_history, F.col("Age"))).cast("double").alias("age")]
    for feature, source in _MODES.items():
        exprs.append(mode_of(_when(in_history, F.col(source))).alias(feature))
    return exprs


def purchase_aggregates(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """Per customer over history: distinct orders, two sums and eight means."""
    hist = history_rows(transactions, anchors)
    return hist.groupBy("Customer_ID").agg(*purchase_exprs()).select(
        "Customer_ID", *PURCHASE_COLUMNS)


def customer_profile(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """Per customer over history: median age and the most frequent categorical values."""
    hist = history_rows(transactions, anchors)
    return hist.groupBy("Customer_ID").agg(*profile_exprs()).select(
        "Customer_ID", *PROFILE_COLUMNS)


def customer_recency(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """Per customer: last history order time and whole days from it to the cutoff; no rows without dates."""
    if anchors.cutoff is None:
        return _empty_snapshot(transactions).select("Customer_ID", "last_order_date", "recency_days")
    hist = history_rows(transactions, anchors)
    out = hist.groupBy("Customer_ID").agg(F.max("Date").alias("last_order_date"))
    return out.select("Customer_ID", "last_order_date",
                      whole_days_between("last_order_date", anchors.cutoff_lit).alias("recency_days"))


def _last_orders(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    return (history_rows(transactions, anchors).groupBy("Customer_ID")
            .agg(F.max("Date").alias("last_order_date")))


def _after_cutoff(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """Known-customer rows in (cutoff, cutoff + horizon], the only rows a label window can hold."""
    return transactions.where(F.col("Customer_ID").isNotNull()
                              & (F.col("Date") > anchors.cutoff_lit)
                              & (F.col("Date") <= anchors.window_end_lit))


def lookahead_orders(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """Every order line in (last_order_date, last_order_date + horizon] per history customer.

    The window can only hold rows after the cutoff, so the scan is restricted to
    (cutoff, cutoff + horizon] before the interval join on Customer_ID, which
    spreads a customer with very many lines over several tasks.
    """
    if anchors.cutoff is None:
        return transactions.select("Customer_ID", "Order_ID", "Date",
                                   F.col("Date").alias("last_order_date")).where(F.lit(False))
    last = _last_orders(transactions, anchors)
    ahead = _after_cutoff(transactions, anchors).select("Customer_ID", "Order_ID", "Date")
    hz = days_interval(anchors.horizon_days)
    return (spread_join(ahead, last, ["Customer_ID"])
            .where(F.col("Date") <= F.col("last_order_date") + hz)
            .select("Customer_ID", "Order_ID", "Date", "last_order_date"))


def churn_labels(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """Per history customer: look-ahead rows after the last order, and churn = 1 when none.

    Look-ahead lines are counted where they are joined, so a customer with very
    many of them sends one count from each task.
    """
    if anchors.cutoff is None:
        return transactions.select("Customer_ID", F.lit(0).cast("bigint").alias("lookahead_rows"),
                                   F.lit(1).alias("churn")).where(F.lit(False))
    last = _last_orders(transactions, anchors)
    counted = (lookahead_orders(transactions, anchors)
               .groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("lookahead_rows")))
    out = last.join(counted, "Customer_ID", "left")
    rows = F.coalesce(F.col("lookahead_rows"), F.lit(0)).cast("bigint")
    return out.select("Customer_ID", rows.alias("lookahead_rows"),
                      (rows == 0).cast("int").alias("churn"))


def churn_labels_cutoff_anchor(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """Alternative label: churn unless the customer buys in (cutoff, cutoff + horizon]."""
    if anchors.cutoff is None:
        return transactions.select("Customer_ID", F.lit(1).alias("churn_cutoff_anchor")).where(F.lit(False))
    rows = transactions.where(F.col("Customer_ID").isNotNull()
                              & (F.col("Date") <= anchors.window_end_lit))
    agg = rows.groupBy("Customer_ID").agg(
        F.max(F.when(F.col("Date") <= anchors.cutoff_lit, F.lit(1))).alias("has_history"),
        F.max(F.when(F.col("Date") > anchors.cutoff_lit, F.lit(1))).alias("bought"))
    return agg.where(F.col("has_history").isNotNull()).select(
        "Customer_ID", F.when(F.col("bought").isNull(), 1).otherwise(0).alias("churn_cutoff_anchor"))


def customer_snapshot(transactions: DataFrame, anchors: Anchors,
                      anchor: str = "last_order") -> DataFrame:
    """The labelled snapshot: nineteen features, last order time and churn per customer.

    ``anchor="last_order"`` (default) opens the label window at the customer's last
    history order; ``anchor="cutoff"`` opens it at the cutoff instead.
    """
    if anchor not in ("last_order", "cutoff"):
        raise ValueError("anchor must be 'last_order' or 'cutoff'")
    if anchors.cutoff is None:
        return _empty_snapshot(transactions)
    rows = transactions.where(F.col("Customer_ID").isNotNull()
                              & (F.col("Date") <= anchors.window_end_lit))
    return _labelled_features(rows, ["Customer_ID"], anchors.cutoff_lit, anchors.horizon_days, anchor)


def snapshots_at(transactions: DataFrame, cutoffs: list[dt.datetime], horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """The labelled snapshots of several cutoffs, as one table with the column ``cutoff`` first.

    One scan serves all: each order line counts for every cutoff whose history or label window
    holds it, and lines are combined before they are shuffled.
    """
    if not cutoffs:
        return transactions.sparkSession.createDataFrame([], f"cutoff timestamp_ntz, {snapshot_schema()}")
    hz = days_interval(horizon_days)
    reached = F.filter(F.array(*[ntz_literal(c) for c in cutoffs]), lambda c: F.col("Date") <= c + hz)
    rows = transactions.where(F.col("Customer_ID").isNotNull() & F.col("Date").isNotNull()).select(
        "*", F.explode(reached).alias("cutoff"))
    return _labelled_features(rows, ["cutoff", "Customer_ID"], F.col("cutoff"), horizon_days)


def _labelled_features(rows: DataFrame, keys: list[str], cutoff: Column, horizon_days: int,
                       anchor: str = "last_order") -> DataFrame:
    """Features and label per key from order lines up to the end of the label window."""
    in_hist = F.col("Date") <= cutoff
    # The exact distinct order count runs as its own light aggregate: inside the
    # main one it would make Spark evaluate every other aggregate (modes, median)
    # per (customer, order) first. Both results are partitioned by customer.
    light = purchase_exprs(in_hist)
    main = rows.groupBy(*keys).agg(
        *light[1:], *profile_exprs(in_hist),
        F.max(F.when(in_hist, F.col("Date"))).alias("last_order_date"),
        F.min(F.when(~in_hist, F.col("Date"))).alias("next_order_date"))
    orders = (rows.where(in_hist & F.col("Order_ID").isNotNull())
              .select(*keys, "Order_ID").distinct()
              .groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("orders_count")))
    agg = main.join(orders, keys, "left").withColumn(
        "orders_count", F.coalesce(F.col("orders_count"), F.lit(0).cast("bigint")))
    hz = days_interval(horizon_days)
    start = F.col("last_order_date") if anchor == "last_order" else cutoff
    retained = F.col("next_order_date").isNotNull() & (F.col("next_order_date") <= start + hz)
    return agg.where(F.col("last_order_date").isNotNull()).select(
        *keys, *PURCHASE_COLUMNS, *PROFILE_COLUMNS, "last_order_date",
        whole_days_between("last_order_date", cutoff).alias("recency_days"),
        F.when(retained, 0).otherwise(1).alias("churn"))


def _empty_snapshot(transactions: DataFrame) -> DataFrame:
    spark = transactions.sparkSession
    return spark.createDataFrame([], snapshot_schema())


def snapshot_schema() -> str:
    return ("Customer_ID string, orders_count bigint, total_spend double, avg_order_value double, "
            "total_quantity bigint, avg_quantity double, avg_discount double, "
            "avg_session_duration double, avg_pages_viewed double, avg_delivery_time double, "
            "avg_rating double, avg_unit_price double, age double, gender string, city string, "
            "preferred_category string, preferred_payment string, preferred_device string, "
            "is_returning boolean, last_order_date timestamp_ntz, recency_days int, churn int")
