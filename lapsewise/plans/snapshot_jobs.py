"""Snapshot jobs over the order-line table at the default 60-day horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators import analytics as A
from lapsewise.operators import retention as R
from lapsewise.operators import snapshot as S
from lapsewise.plans.common import materialize
from lapsewise.session import new_run_folder
from lapsewise.sources.store import VersionedTable, write_table
from lapsewise.sources.tables import transactions

HORIZON = S.HORIZON_DAYS


def _tx_anchors(spark: SparkSession, data_dir: str, horizon: int = HORIZON):
    tx = transactions(spark, data_dir)
    return tx, S.resolve_anchors(tx, horizon)


def time_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest order time, the cutoff 60 days before it, history rows and customers."""
    return S.time_anchors(transactions(spark, data_dir), HORIZON)


def history_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order lines on or before the cutoff."""
    tx, a = _tx_anchors(spark, data_dir)
    return S.history_filter(tx, a)


def lookahead_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's order lines within 60 days after their last history order."""
    tx, a = _tx_anchors(spark, data_dir)
    return S.lookahead_orders(tx, a)


def purchase_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders, spend and quantity sums and eight means per customer."""
    tx, a = _tx_anchors(spark, data_dir)
    return S.purchase_aggregates(tx, a)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median age and most frequent categorical values per customer."""
    tx, a = _tx_anchors(spark, data_dir)
    return S.customer_profile(tx, a)


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last history order and whole days from it to the cutoff per customer."""
    tx, a = _tx_anchors(spark, data_dir)
    return S.customer_recency(tx, a)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-ahead rows and churn label per customer."""
    tx, a = _tx_anchors(spark, data_dir)
    return S.churn_labels(tx, a)


def churn_labels_cutoff_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn label whose window opens at the cutoff."""
    tx, a = _tx_anchors(spark, data_dir)
    return S.churn_labels_cutoff_anchor(tx, a)


def build_snapshot(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """The labelled snapshot as a lazy plan (not stored)."""
    tx, a = _tx_anchors(spark, data_dir, horizon)
    return S.customer_snapshot(tx, a)


def store_snapshot(snapshot: DataFrame, anchors: S.Anchors, table_root: str) -> DataFrame:
    """Publish ``snapshot`` as the next version of the table at ``table_root``.

    The cutoff and horizon are recorded in the commit and as columns, so a stored
    snapshot always says which point in time it describes. Returns the stored rows.
    """
    table = VersionedTable(snapshot.sparkSession, table_root)
    rows = snapshot.withColumn("snapshot_cutoff", anchors.cutoff_lit).withColumn(
        "horizon_days", F.lit(anchors.horizon_days))
    table.commit(rows, meta={"cutoff": anchors.cutoff, "max_date": anchors.max_date,
                             "horizon_days": anchors.horizon_days})
    return table.read().select(*S.SNAPSHOT_COLUMNS)


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled snapshot and store it as a table with its cutoff and horizon."""
    tx, a = _tx_anchors(spark, data_dir)
    return store_snapshot(S.customer_snapshot(tx, a), a, new_run_folder(spark, "customer_snapshot"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.class_balance(build_snapshot(spark, data_dir))


def segment_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.segment_support(build_snapshot(spark, data_dir))


def churn_rate_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of snapshot customers who churned, per preferred device."""
    return A.churn_rate_by(build_snapshot(spark, data_dir), "preferred_device")


def churn_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of snapshot customers who churned, per modal city."""
    return A.churn_rate_by(build_snapshot(spark, data_dir), "city")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores of every snapshot customer."""
    return A.rfm_scores(materialize(build_snapshot(spark, data_dir)))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_quantiles(build_snapshot(spark, data_dir), "total_spend")


def inter_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    tx, a = _tx_anchors(spark, data_dir)
    return A.inter_order_gaps(tx, a)


def monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled month-start snapshots, stored as one table partitioned by cutoff."""
    tx = transactions(spark, data_dir)
    cutoffs = A.month_start_cutoffs(S.latest_order_time(tx), HORIZON)
    snaps = A.periodic_snapshots(tx, cutoffs, HORIZON)
    stored = write_table(snaps.withColumn("cutoff_day", F.to_date("cutoff")),
                         new_run_folder(spark, "monthly_snapshots"), partition_by=["cutoff_day"])
    return stored.drop("cutoff_day")


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nineteen features and the label at every month start, stored as one table partitioned by cutoff."""
    tx = transactions(spark, data_dir)
    snaps = S.snapshots_at(tx, A.month_start_cutoffs(S.latest_order_time(tx), HORIZON), HORIZON)
    stored = write_table(snaps.withColumn("cutoff_day", F.to_date("cutoff")),
                         new_run_folder(spark, "monthly_feature_snapshots"), partition_by=["cutoff_day"])
    return stored.drop("cutoff_day")


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still silent after each number of days, to justify the churn horizon."""
    return R.repurchase_survival(transactions(spark, data_dir))


def retention_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active, new, retained, reactivated and lapsed customers, with orders and spend."""
    return R.retention_dashboard(transactions(spark, data_dir))


def current_features(tx: DataFrame, anchors: S.Anchors) -> DataFrame:
    """The snapshot features of every customer as of the latest order time."""
    return S.customer_snapshot(tx, S.Anchors(anchors.max_date, anchors.max_date, anchors.horizon_days)).drop("churn")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the customers scored today have moved from those the model is trained on, per feature."""
    tx, a = _tx_anchors(spark, data_dir)
    return R.feature_drift(materialize(S.customer_snapshot(tx, a).drop("churn")), materialize(current_features(tx, a)))


def churn_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = transactions(spark, data_dir)
    cutoffs = A.month_start_cutoffs(S.latest_order_time(tx), HORIZON)
    return A.churn_rate_trend(A.periodic_snapshots(tx, cutoffs, HORIZON))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cohort_retention(transactions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.column_profile(transactions(spark, data_dir))


def transactions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.collapse_repeats(transactions(spark, data_dir))


def approx_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_customers_by_city(transactions(spark, data_dir))
