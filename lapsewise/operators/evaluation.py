"""Evaluation of churn scores: precision-recall and ROC curves, average precision,
the F1-best threshold and metrics at a threshold.

Every function takes a table of scored rows with a numeric ``score`` and an
integer ``label`` (1 = churned) plus grouping columns (a run, or a run and a
segment), and returns one small table. Rows are first collapsed to one row per
(group, distinct score) with positive and negative counts -- a map-side
aggregate -- and running totals over scores in descending order come from
:func:`lapsewise.operators.running.running_totals`, which spreads the ordered
scan over many tasks.

Average precision is the step sum ``sum_t (R_t - R_prev) * P_t`` over distinct
score thresholds ``t`` in descending order, not the trapezoidal area; it is 0
for a group without positives. Decisions are inclusive: predicted churn when
``score >= threshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import safe_divide
from lapsewise.operators.running import running_totals

F1_EPSILON = 1e-8  # smoothing in the F1 used to pick the threshold


def score_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    positive = (F.col("label") == 1).cast("bigint")
    return scored.groupBy(*group_cols, "score").agg(
        F.sum(positive).alias("pos"), F.sum(1 - positive).alias("neg"))


def class_totals(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Scored rows, positives and negatives per group."""
    positive = (F.col("label") == 1).cast("bigint")
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("scored"), F.sum(positive).alias("positives"),
        F.sum(1 - positive).alias("negatives"))


def cumulative_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per (group, distinct score t): pos, neg at t and tp, fp over scores >= t."""
    counts = score_counts(scored, group_cols)
    cum = running_totals(counts, ["score"], ["pos", "neg"], group_cols, descending=True)
    return cum.select(*group_cols, F.col("score").alias("threshold"), "pos", "neg",
                      F.col("pos_cum").alias("tp"), F.col("neg_cum").alias("fp"))


def _curve_points(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    cum = cumulative_counts(scored, group_cols)
    totals = class_totals(scored, group_cols)
    pts = cum.join(totals, list(group_cols))
    return pts.select(
        *group_cols, "threshold", "pos", "neg", "tp", "fp", "positives", "negatives", "scored",
        safe_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_divide(F.col("tp"), F.col("positives")).alias("recall"))


def pr_curve(scored: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point per group.

    The end point has a null threshold, tp = fp = 0, precision 1 and recall 0.
    """
    g = list(group_cols)
    pts = _curve_points(scored, g).select(
        *g, "threshold", F.col("tp").cast("bigint"), F.col("fp").cast("bigint"), "precision", "recall")
    ends = scored.select(*g).distinct().select(
        *g, F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(ends)


def average_precision(scored: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group: scored rows, positives and average precision (step sum)."""
    g = list(group_cols)
    pts = _curve_points(scored, g)
    # Recall rises by pos / positives at each threshold.
    return pts.groupBy(*g).agg(
        F.first("scored").cast("bigint").alias("scored"),
        F.first("positives").cast("bigint").alias("positives"),
        safe_divide(F.sum(F.col("pos") * F.col("precision")), F.first("positives"))
        .alias("average_precision"))


def best_threshold(scored: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group: the distinct score maximising the smoothed F1, ties to the lowest score."""
    g = list(group_cols)
    pts = _curve_points(scored, g)
    f1 = (2 * F.col("precision") * F.col("recall")
          / (F.col("precision") + F.col("recall") + F.lit(F1_EPSILON)))
    pts = pts.withColumn("f1", f1)
    best = pts.groupBy(*g).agg(
        F.min(F.struct((-F.col("f1")).alias("_neg_f1"), "threshold", "precision", "recall", "f1"))
        .alias("_b"))
    return best.select(*g, "_b.threshold", "_b.precision", "_b.recall", "_b.f1")


def with_decisions(scored: DataFrame, thresholds: DataFrame, join_cols: Sequence[str]) -> DataFrame:
    """Add ``threshold`` and ``predicted`` (1 when score >= threshold) to scored rows."""
    t = thresholds.select(*join_cols, "threshold")
    out = scored.join(t, list(join_cols))
    return out.withColumn("predicted", (F.col("score") >= F.col("threshold")).cast("int"))


def decision_counts(decided: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """tp, fp, tn, fn per group of rows with label and predicted."""
    y, p = F.col("label") == 1, F.col("predicted") == 1
    return decided.groupBy(*group_cols).agg(
        F.count_if(y & p).cast("bigint").alias("tp"),
        F.count_if(~y & p).cast("bigint").alias("fp"),
        F.count_if(~y & ~p).cast("bigint").alias("tn"),
        F.count_if(y & ~p).cast("bigint").alias("fn"))


def threshold_metrics(decided: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """tp, fp, fn with precision, recall and plain F1 (0 when undefined) per group."""
    c = decision_counts(decided, group_cols)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select(*group_cols, "tp", "fp", "fn",
                    safe_divide(tp, tp + fp).alias("precision"),
                    safe_divide(tp, tp + fn).alias("recall"),
                    safe_divide(2 * tp, 2 * tp + fp + fn).alias("f1"))


def classification_report(decided: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group: rows '0', '1', 'accuracy', 'macro avg' and 'weighted avg'."""
    g = list(group_cols)
    c = decision_counts(decided, g)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    # Class 1 as positive; class 0 as positive swaps the roles.
    p1, r1, f1_1 = safe_divide(tp, tp + fp), safe_divide(tp, tp + fn), safe_divide(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = safe_divide(tn, tn + fn), safe_divide(tn, tn + fp), safe_divide(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = safe_divide(tp + tn, n)
    def row(label: str, precision, recall, f1, support) -> F.Column:
        return F.struct(F.lit(label).alias("row_label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", none, none, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", safe_divide(p0 * s0 + p1 * s1, n), safe_divide(r0 * s0 + r1 * s1, n),
            safe_divide(f1_0 * s0 + f1_1 * s1, n), n),
    )
    return c.select(*g, F.inline(rows)).select(
        *g, "row_label", "precision", "recall", "f1", F.col("support").cast("bigint"))


def roc_curve(scored: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """False and true positive rates at every distinct score, plus a (0, 0) start row."""
    g = list(group_cols)
    pts = _curve_points(scored, g).select(
        *g, "threshold",
        safe_divide(F.col("fp"), F.col("negatives"), None).alias("fpr"),
        safe_divide(F.col("tp"), F.col("positives"), None).alias("tpr"))
    starts = scored.select(*g).distinct().select(
        *g, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(starts)


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Area under the ROC curve: P(positive scores higher) + half the ties; null if a class is empty.

    At threshold t the negatives scoring strictly lower are ``negatives - fp``, so
    the area is ``sum_t pos_t * (negatives - fp_t + neg_t / 2) / (positives * negatives)``.
    """
    g = list(group_cols)
    pts = _curve_points(scored, g)
    wins = F.col("pos") * (F.col("negatives") - F.col("fp") + F.col("neg") / 2.0)
    return pts.groupBy(*g).agg(
        safe_divide(F.sum(wins), F.first("positives") * F.first("negatives"), None).alias("auc"))


def threshold_for_recall(scored: DataFrame, target_recall: float,
                         group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group: the highest distinct score whose recall reaches ``target_recall``.

    This is the campaign threshold that flags the fewest customers while still
    reaching the wanted share of churners; precision at it says how many flagged
    customers are real churners. Groups that never reach the target (no
    positives) get no row.
    """
    g = list(group_cols)
    pts = _curve_points(scored, g).where(F.col("recall") >= F.lit(float(target_recall)))
    best = pts.groupBy(*g).agg(F.max(F.struct("threshold", "tp", "fp", "precision", "recall")).alias("_b"))
    return best.select(*g, F.lit(float(target_recall)).alias("target_recall"), "_b.threshold",
                       F.col("_b.tp").cast("bigint").alias("flagged_churners"),
                       (F.col("_b.tp") + F.col("_b.fp")).cast("bigint").alias("flagged"),
                       "_b.precision", "_b.recall")
