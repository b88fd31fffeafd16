"""Model preparation, training, tuning, selection, explanation and scoring jobs.

All jobs start from the labelled customer snapshot at the 60-day horizon,
computed once and checkpointed so every later pass reads the same numbers.
Cross-validated searches store their results in the shared storage folder,
keyed by the data location, the snapshot cutoff, a fingerprint of the snapshot's
contents and the grid, so the selection, scoring and explanation jobs of the
same snapshot reuse a finished search instead of repeating it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.columns import ntz_literal
from lapsewise.operators import analytics as A
from lapsewise.operators import evaluation as E
from lapsewise.operators import models as MD
from lapsewise.operators import preprocess as P
from lapsewise.operators import sampling as SM
from lapsewise.operators import segments as SG
from lapsewise.operators import snapshot as S
from lapsewise.plans.common import materialize
from lapsewise.plans.snapshot_jobs import current_features, monthly_feature_snapshots
from lapsewise.session import new_run_folder, storage_root
from lapsewise.sources.store import VersionedTable, write_table
from lapsewise.sources.tables import transactions

HORIZON = S.HORIZON_DAYS


def labelled_snapshot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, S.Anchors]:
    """The checkpointed snapshot at the default horizon and its anchors."""
    tx = transactions(spark, data_dir)
    anchors = S.resolve_anchors(tx, HORIZON)
    return materialize(S.customer_snapshot(tx, anchors)), anchors


def split_snapshot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, S.Anchors]:
    """Snapshot with ``is_test`` and ``fold`` (seed 42), checkpointed."""
    snap, anchors = labelled_snapshot(spark, data_dir)
    return materialize(SM.stratified_split(snap)), anchors


# --- preparation -----------------------------------------------------------------------

def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill value and null count of each numeric snapshot feature."""
    snap, _ = labelled_snapshot(spark, data_dir)
    return P.exact_medians(snap, S.NUMERIC_FEATURES)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value and null count of each categorical snapshot feature."""
    snap, _ = labelled_snapshot(spark, data_dir)
    return P.modes(snap, S.CATEGORICAL_FEATURES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled, standardised numeric features per customer (long form)."""
    snap, _ = labelled_snapshot(spark, data_dir)
    return P.standardized_long(snap, P.fit_preprocessor(snap))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode-filled category and its one-hot slot per customer and categorical feature."""
    snap, _ = labelled_snapshot(spark, data_dir)
    return P.one_hot_long(snap, P.fit_preprocessor(snap))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position of every customer's design vector (long form)."""
    snap, _ = labelled_snapshot(spark, data_dir)
    return P.design_long(snap, P.fit_preprocessor(snap))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, stratified 80/20 hold-out flag per snapshot customer."""
    split, _ = split_snapshot(spark, data_dir)
    return split.select("Customer_ID", "churn", "is_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified cross-validation fold of every training customer."""
    split, _ = split_snapshot(spark, data_dir)
    return split.where(~F.col("is_test")).select("Customer_ID", "churn", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the churn label."""
    snap, _ = labelled_snapshot(spark, data_dir)
    return SM.class_weights(snap)


# --- fitting ---------------------------------------------------------------------------

def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-weighted L2 logistic regression (C = 1) on all customers."""
    snap, _ = labelled_snapshot(spark, data_dir)
    pre, intercept, coef = MD.exact_logistic(snap, 1.0)
    return MD.with_intercept(MD.named_weights(pre, coef, spark), intercept).withColumnRenamed("value", "coefficient")


DEFAULT_FOREST = MD.Candidate(MD.FOREST, (("max_depth", None), ("min_samples_leaf", 1),
                                          ("min_samples_split", 2), ("n_estimators", 200)))


def forest_fit(spark: SparkSession, data_dir: str, candidate: MD.Candidate = DEFAULT_FOREST) -> DataFrame:
    """Class-weighted random forest (seed 42) on all customers: impurity importances per feature."""
    snap, _ = labelled_snapshot(spark, data_dir)
    trained = MD.train(snap, candidate)
    return MD.feature_weights(spark, trained).withColumnRenamed("value", "importance").withColumn(
        "params", F.lit(candidate.label()))


# --- search and selection --------------------------------------------------------------

def _fingerprint(split: DataFrame) -> list[str]:
    """A checksum of every value of the snapshot, whatever the order of its rows."""
    values = [F.round(c, 6) if t == "double" else F.col(c) for c, t in split.dtypes]
    row = split.select(F.xxhash64(*values).alias("h")).agg(
        F.count(F.lit(1)), F.bit_xor("h"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    return [str(v) for v in row]


def _kept(spark: SparkSession, kind: str, data_dir: str, anchors: S.Anchors, candidates: list[MD.Candidate],
          split: DataFrame) -> VersionedTable:
    """Where the result for this data folder, snapshot and grid is kept once it is complete."""
    parts = [data_dir, str(anchors.cutoff), anchors.horizon_days, [c.label() for c in candidates],
             _fingerprint(split)]
    key = hashlib.sha1(json.dumps(parts).encode()).hexdigest()[:16]
    return VersionedTable(spark, f"{storage_root(spark)}/lapsewise/{kind}/{key}")


def search(spark: SparkSession, split: DataFrame, anchors: S.Anchors, data_dir: str,
           candidates: list[MD.Candidate]) -> DataFrame:
    """Cross-validated mean average precision of ``candidates`` on the training customers.

    A finished search of the same data, snapshot and grid is read back instead of
    being repeated; a new one is stored for the next job. An interrupted one leaves nothing
    that a later search would read.
    """
    kept = _kept(spark, "searches", data_dir, anchors, candidates, split)
    if kept.current() is None:
        kept.commit(MD.cross_validate(split.where(~F.col("is_test")), candidates).table(spark))
    return kept.read()


def logistic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold search of C over 0.01, 0.1, 1 and 10."""
    return search(spark, *split_snapshot(spark, data_dir), data_dir, MD.logistic_grid())


def forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold search over trees, depth, minimum split size and minimum leaf size."""
    return search(spark, *split_snapshot(spark, data_dir), data_dir, MD.forest_grid())


def _best(table: DataFrame, family: str) -> tuple[MD.Candidate, float]:
    row = table.where(F.col("best") & (F.col("model_family") == family)).first()
    params = json.loads(row["params"])
    return MD.Candidate(row["model_family"], tuple(sorted(params.items()))), row["mean_average_precision"]


def select_model(spark: SparkSession, data_dir: str, logistic: list[MD.Candidate] | None = None,
                 forests: list[MD.Candidate] | None = None):
    """Refit each family's best candidate on all training customers; pick the better family.

    The forest wins only with a strictly higher cross-validated score. The
    selection table and the chosen model are stored next to the searches and
    reused by later jobs on the same data and snapshot.
    Returns (selection table, chosen TrainedModel, split snapshot, anchors).
    """
    logistic, forests = logistic or MD.logistic_grid(), forests or MD.forest_grid()
    split, anchors = split_snapshot(spark, data_dir)
    kept = _kept(spark, "selected-models", data_dir, anchors, logistic + forests, split)
    if kept.current() is None:
        train = split.where(~F.col("is_test"))
        found = search(spark, split, anchors, data_dir, logistic + forests)
        best = [_best(found, family) for family in (MD.LOGISTIC, MD.FOREST)]
        chosen = choose_family(*(score for _, score in best))
        with ThreadPoolExecutor(len(best)) as pool:
            models = {m.candidate.family: m for m in pool.map(lambda b: MD.train(train, b[0]), best)}
        table = spark.createDataFrame([(c.family, c.label(), float(score), c.family == chosen) for c, score in best],
                                      "model_family string, params string, cv_average_precision double, "
                                      "selected boolean")
        path = f"{new_run_folder(spark, 'models')}/model"
        models[chosen].save(spark, path, {"snapshot_cutoff": str(anchors.cutoff)})
        kept.commit(table, {"model_path": path})
    return kept.read(), MD.TrainedModel.load(spark, kept.current()["meta"]["model_path"]), split, anchors


def choose_family(logistic_score: float, forest_score: float) -> str:
    """The family with the higher cross-validated score, logistic on a tie."""
    return MD.FOREST if forest_score > logistic_score else MD.LOGISTIC


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's refitted best candidate and which family is selected."""
    return select_model(spark, data_dir)[0]


def _scored_test(trained: MD.TrainedModel, split: DataFrame) -> DataFrame:
    test = split.where(F.col("is_test"))
    scored = trained.score(test)
    return scored.select("Customer_ID", F.col("churn").alias("label"), "score",
                         F.col("preferred_device").alias("Device_Type"), F.col("city").alias("City"))


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of each held-out customer from the selected model, with segments."""
    _, trained, split, _ = select_model(spark, data_dir)
    return _scored_test(trained, split)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature coefficients (logistic) or impurity importances (forest) of the selected model."""
    _, trained, _, _ = select_model(spark, data_dir)
    return MD.feature_weights(spark, trained).select(
        F.lit(trained.candidate.family).alias("model_family"), "position", "name", F.col("value").alias("weight"))


def churn_model_run(spark: SparkSession, data_dir: str, logistic: list[MD.Candidate] | None = None,
                    forests: list[MD.Candidate] | None = None) -> DataFrame:
    """Whole run: snapshot, split, tuning, hold-out scoring, threshold and segment report.

    One row per reported scope: the test set overall ('overall'), each qualifying
    device and city segment, with support, average precision and the precision,
    recall and F1 at the F1-best threshold of the test scores.
    """
    _, trained, split, _ = select_model(spark, data_dir, logistic, forests)
    family = trained.candidate.family
    scored = materialize(_scored_test(trained, split).withColumn("run", F.lit(family)))
    run = ("run",)
    threshold = E.best_threshold(scored, run)
    decided = E.with_decisions(scored, threshold, run)
    overall = (E.average_precision(scored, run).join(E.threshold_metrics(decided, run), "run")
               .join(threshold.select("run", "threshold"), "run")
               .select(F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("segment"),
                       F.col("scored").alias("support"), F.col("average_precision").alias("pr_auc"),
                       "threshold", "precision", "recall", "f1"))
    parts = [overall]
    for seg in ("Device_Type", "City"):
        m = SG.segment_metrics(scored, threshold, seg, run).join(threshold.select("run", "threshold"), "run")
        parts.append(m.select(F.lit(seg).alias("scope"), F.col(seg).alias("segment"), "support", "pr_auc",
                              "threshold", "precision", "recall", "f1"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("model_family", F.lit(family))


def churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current customer's churn risk for the retention campaign.

    Trains the class-weighted logistic regression (C = 1) on the labelled snapshot,
    saves it with its snapshot cutoff, computes the same features with every dated
    order line as history (cutoff = latest order time) and stores the scores.
    """
    folder = new_run_folder(spark, "churn_scoring")
    tx = transactions(spark, data_dir)
    anchors = S.resolve_anchors(tx, HORIZON)
    snap = materialize(S.customer_snapshot(tx, anchors))
    trained = MD.train(snap, MD.logistic_grid([1.0])[0])
    trained.save(spark, f"{folder}/model", {"snapshot_cutoff": str(anchors.cutoff),
                                            "horizon_days": anchors.horizon_days})
    scores = trained.score(current_features(tx, anchors)).select("Customer_ID", "score")
    return write_table(scores, f"{folder}/scores")


def customer_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raises or lowers every current customer's log-odds of churn."""
    tx = transactions(spark, data_dir)
    snap, anchors = labelled_snapshot(spark, data_dir)
    pre, intercept, coefficients = MD.exact_logistic(snap, 1.0)
    return MD.contributions(current_features(tx, anchors), snap, pre, intercept, coefficients)


def new_feature_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated average precision with and without the average time between orders."""
    split, anchors = split_snapshot(spark, data_dir)
    train = split.where(~F.col("is_test"))
    gaps = A.inter_order_gaps(transactions(spark, data_dir), anchors).drop("order_times")
    rows = []
    for name, sample in (("base", train), ("extended", materialize(train.join(gaps, "Customer_ID", "left")))):
        candidate = MD.logistic_grid([1.0])[0]
        scores = MD.cross_validate(sample, [candidate]).scores[candidate]
        rows.append((name, len(P.numeric_features(sample)), sum(scores) / len(scores), min(scores), max(scores)))
    return spark.createDataFrame(rows, "feature_set string, numeric_features int, mean_average_precision double, "
                                       "lowest_fold double, highest_fold double")


def churn_scoring_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of each month-start snapshot, scored by a model of the latest one with known labels."""
    snaps = monthly_feature_snapshots(spark, data_dir)
    sizes = dict(snaps.groupBy("cutoff").count().collect())  # one per month
    cutoffs = sorted(sizes)
    known = [(max(p for p in cutoffs if p + dt.timedelta(days=HORIZON) <= c), c) for c in cutoffs
             if cutoffs[0] + dt.timedelta(days=HORIZON) <= c]
    folder = new_run_folder(spark, "churn_scoring_backtest")

    def score(months: tuple[dt.datetime, dt.datetime]) -> None:
        before, at = months
        rows = snaps.where(F.col("cutoff") == ntz_literal(before)).coalesce(MD.fit_partitions(sizes[before]))
        model = MD.train(rows, MD.logistic_grid([1.0])[0], tol=1e-6)
        model.score(snaps.where(F.col("cutoff") == ntz_literal(at))).select(
            "cutoff", ntz_literal(before).alias("trained_cutoff"), F.col("churn").alias("label"), "score").write.parquet(
            f"{folder}/scored={at:%Y-%m}")

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(score, known))
    columns = "cutoff timestamp_ntz, trained_cutoff timestamp_ntz, label int, score double"
    scored = spark.read.schema(columns).parquet(folder) if known else spark.createDataFrame([], columns)
    keys = ["cutoff", "trained_cutoff"]
    totals = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("customers"), F.sum("label").alias("churners"))
    return totals.join(E.average_precision(scored, keys).select(*keys, "average_precision"), keys)
