"""Backtests of scoring runs against realised churn, overall and per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.operators import evaluation as E
from lapsewise.operators import scores as SC
from lapsewise.operators import segments as SG
from lapsewise.plans.common import materialize
from lapsewise.session import new_run_folder
from lapsewise.sources.store import write_table
from lapsewise.sources.tables import model_runs, score_log, transactions

RUN = ("run_id",)
AT_RISK_TOP = 100


def _scored(spark: SparkSession, data_dir: str, segments: tuple[str, ...] = ()) -> DataFrame:
    return SC.scored_rows(score_log(spark, data_dir), model_runs(spark, data_dir),
                          transactions(spark, data_dir), segments)


def score_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score per run and customer, with the number of score versions."""
    return SC.current_scores(score_log(spark, data_dir), with_versions=True)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pr_curve(_scored(spark, data_dir), RUN)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.average_precision(_scored(spark, data_dir), RUN)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.best_threshold(_scored(spark, data_dir), RUN)


def _decided(spark: SparkSession, data_dir: str, segments: tuple[str, ...] = ()) -> DataFrame:
    scored = materialize(_scored(spark, data_dir, segments))
    return E.with_decisions(scored, E.best_threshold(scored, RUN), RUN)


def threshold_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decided(spark, data_dir).select("run_id", "Customer_ID", "score", "label", "predicted")


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    decided = _decided(spark, data_dir)
    m = E.threshold_metrics(decided, RUN)
    t = decided.select("run_id", "threshold").distinct()
    return m.join(t, "run_id").select("run_id", "threshold", "tp", "fp", "fn", "precision", "recall", "f1")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_report(_decided(spark, data_dir), RUN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    decided = _decided(spark, data_dir)
    c = E.decision_counts(decided, RUN)
    t = decided.select("run_id", "threshold").distinct()
    return c.join(t, "run_id").select("run_id", "threshold", "tp", "fp", "tn", "fn")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_curve(_scored(spark, data_dir), RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(_scored(spark, data_dir), RUN)


def _segment_metrics(spark: SparkSession, data_dir: str, segment: str) -> DataFrame:
    scored = materialize(_scored(spark, data_dir, (segment,)))
    thresholds = E.best_threshold(scored, RUN)
    return SG.segment_metrics(scored, thresholds, segment, RUN)


def metrics_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment_metrics(spark, data_dir, "Device_Type")


def metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment_metrics(spark, data_dir, "City")


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.top_segments(_segment_metrics(spark, data_dir, "City"), "City", 3, RUN)


def bottom_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.bottom_segments(_segment_metrics(spark, data_dir, "City"), "City", 3, RUN)


def pr_curve_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each run's precision-recall plot with model family and average precision."""
    scored = materialize(_scored(spark, data_dir))
    curve = E.pr_curve(scored, RUN)
    ap = E.average_precision(scored, RUN).select("run_id", "average_precision")
    fam = model_runs(spark, data_dir).select("run_id", "model_family")
    return curve.join(ap, "run_id").join(fam, "run_id").select(
        "run_id", "model_family", "average_precision", "threshold", "recall", "precision")


def at_risk_customers(spark: SparkSession, data_dir: str, top: int = AT_RISK_TOP) -> DataFrame:
    """The ``top`` highest current scores of each run (campaign target list).

    The rank filter over a window lets Spark keep only the best ``top`` rows per run
    in each task before the shuffle.
    """
    scores = SC.run_scores(score_log(spark, data_dir), model_runs(spark, data_dir))
    w = Window.partitionBy("run_id").orderBy(F.col("score").desc(), F.col("Customer_ID").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "run_id", F.col("rank").cast("int"), "Customer_ID", "score")


def backtest_report(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run: family, cutoff, horizon, scored, positives, AP and best threshold."""
    ap = E.average_precision(scored, RUN)
    bt = E.best_threshold(scored, RUN)
    info = runs.select("run_id", "model_family", "cutoff", "horizon_days")
    return info.join(ap, "run_id").join(bt, "run_id").select(
        "run_id", "model_family", "cutoff", "horizon_days", "scored", "positives",
        "average_precision", "threshold", "precision", "recall", "f1")


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every scoring run and store the report as a table."""
    scored = materialize(_scored(spark, data_dir))
    report = backtest_report(scored, model_runs(spark, data_dir))
    return write_table(report, new_run_folder(spark, "score_backtest"))


CAMPAIGN_RECALL = 0.6


def threshold_at_recall(spark: SparkSession, data_dir: str, target_recall: float = CAMPAIGN_RECALL) -> DataFrame:
    """Per run: the highest threshold that still flags ``target_recall`` of the churners."""
    return E.threshold_for_recall(_scored(spark, data_dir), target_recall, RUN)
