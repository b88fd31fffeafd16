"""Scoring runs: resolving the score log and labelling scored customers per run.

The score log is delivered at least once: a message can repeat, and a
(run, customer) pair can be re-scored later. The current score of a pair is its
non-null row with the latest ``logged_at``, then the largest ``score_id``.

Realised labels are computed for every run in one pass over the order lines.
Runs are few (one row each in ``model_runs``), so their distinct cutoffs are
collected as a short list and inlined. Every order line is put in the *cutoff
bucket* ``b`` = number of run cutoffs strictly before its time, so a line is in
the history of the run with cutoff index ``k`` exactly when ``b <= k``. Lines are
aggregated per (customer, bucket, segment values) map-side -- line count, last
and first time -- before anything is combined with the runs, so a heavy
customer is reduced to a handful of rows in the only shuffle of order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import days_interval, ntz_literal

# Runs are a dimension table; this bounds the list of runs inlined into expressions.
MAX_RUNS = 10_000


def current_scores(score_log: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per (run_id, Customer_ID) with a non-null score: its current score.

    Columns: run_id, Customer_ID, score_id, logged_at, score, and ``versions`` (distinct
    score_id of the pair, null-score rows included) when ``with_versions``.
    """
    latest = F.max(F.when(F.col("score").isNotNull(),
                          F.struct("logged_at", "score_id", "score"))).alias("_cur")
    aggs = [latest]
    if with_versions:
        aggs.append(F.count_distinct("score_id").alias("versions"))
    out = score_log.groupBy("run_id", "Customer_ID").agg(*aggs).where(F.col("_cur").isNotNull())
    cols = ["run_id", "Customer_ID", F.col("_cur.score_id").alias("score_id"),
            F.col("_cur.logged_at").alias("logged_at"), F.col("_cur.score").alias("score")]
    if with_versions:
        cols.append(F.col("versions").cast("bigint"))
    return out.select(*cols)


def run_scores(score_log: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Current scores of runs listed in ``model_runs``: run_id, Customer_ID, score."""
    runs = model_runs.select("run_id").distinct()
    scored = score_log.join(runs, "run_id", "left_semi")
    return current_scores(scored).select("run_id", "Customer_ID", "score")


def _runs(model_runs: DataFrame) -> list:
    """(run_id, cutoff, horizon_days) of every run with a cutoff; at most MAX_RUNS."""
    rows = (model_runs.where(F.col("cutoff").isNotNull()).select("run_id", "cutoff", "horizon_days")
            .limit(MAX_RUNS + 1).collect())
    if len(rows) > MAX_RUNS:
        raise ValueError(f"more than {MAX_RUNS} scoring runs")
    return rows


def run_customer_labels(transactions: DataFrame, model_runs: DataFrame,
                        segments: tuple[str, ...] = ()) -> DataFrame:
    """Realised churn label of every customer with history, for every run.

    Output: run_id, Customer_ID, last_order_date, label (1 unless the customer has
    an order line in (last_order_date, last_order_date + horizon_days]), and for
    each column in ``segments`` (e.g. "Device_Type", "City") the customer's most
    frequent non-null value on or before the run's cutoff, ties to the smallest.
    """
    runs = _runs(model_runs)
    cutoffs = sorted({r["cutoff"] for r in runs})
    if not runs:
        cols = [F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("string").alias("Customer_ID"),
                F.lit(None).cast("timestamp_ntz").alias("last_order_date"),
                F.lit(None).cast("int").alias("label")]
        cols += [F.lit(None).cast("string").alias(s) for s in segments]
        return transactions.select(*cols).where(F.lit(False))
    cut_array = F.array(*[ntz_literal(c) for c in cutoffs])
    lines = (transactions.where(F.col("Customer_ID").isNotNull() & F.col("Date").isNotNull())
             .withColumn("_bucket", F.size(F.filter(cut_array, lambda c: c < F.col("Date")))))
    # Each run as a literal: its id, the index k of its cutoff (history = buckets <= k)
    # and its horizon. Every pre-aggregated row is repeated once per run.
    run_structs = F.array(*[F.struct(F.lit(int(r["run_id"])).cast("bigint").alias("run_id"),
                                     F.lit(cutoffs.index(r["cutoff"])).alias("_k"),
                                     F.lit(r["horizon_days"]).cast("int").alias("horizon_days"))
                            for r in runs])

    # One pre-aggregate at (customer, bucket, segment value) grain feeds both the
    # labels and the segment mode: one scan and one shuffle of the order lines.
    cells = lines.groupBy("Customer_ID", "_bucket", *segments).agg(
        F.count(F.lit(1)).alias("_n"), F.max("Date").alias("_last"), F.min("Date").alias("_first"))
    per_run_cells = cells.select("*", F.inline(run_structs))
    if len(segments) > 1:
        labels = _labels(per_run_cells, None)
        for seg in segments:
            labels = labels.join(_labels(per_run_cells, seg).select("run_id", "Customer_ID", seg),
                                 ["run_id", "Customer_ID"], "left")
        return labels
    return _labels(per_run_cells, segments[0] if segments else None)


def _labels(per_run_cells: DataFrame, segment: str | None) -> DataFrame:
    """Labels per (run, customer) and, with ``segment``, its most frequent value.

    Two chained aggregations without branches: per (run, customer, value) the
    history line count, last history time and first later time; then per (run,
    customer) the label and the value with the largest count (ties to the
    smallest value by code point).
    """
    hist = F.col("_bucket") <= F.col("_k")
    keys = ["run_id", "Customer_ID"] + ([segment] if segment else [])
    level = per_run_cells.groupBy(*keys).agg(
        F.sum(F.when(hist, F.col("_n"))).alias("_n"),
        F.max(F.when(hist, F.col("_last"))).alias("_last"),
        F.min(F.when(~hist, F.col("_first"))).alias("_next"),
        F.first("horizon_days").alias("_h"))
    aggs = [F.max("_last").alias("last_order_date"), F.min("_next").alias("_next"), F.first("_h").alias("_h")]
    if segment:
        usable = F.col(segment).isNotNull() & (F.col("_n") > 0)
        aggs.append(F.min(F.when(usable, F.struct((-F.col("_n")).alias("_neg"), F.col(segment).alias("_v"))))
                    .alias("_best"))
    per_run = level.groupBy("run_id", "Customer_ID").agg(*aggs).where(F.col("last_order_date").isNotNull())
    retained = F.col("_next").isNotNull() & (
        F.col("_next") <= F.col("last_order_date") + days_interval(F.col("_h")))
    cols = ["run_id", "Customer_ID", "last_order_date", F.when(retained, 0).otherwise(1).alias("label")]
    if segment:
        cols.append(F.col("_best._v").alias(segment))
    return per_run.select(*cols)


def scored_rows(score_log: DataFrame, model_runs: DataFrame, transactions: DataFrame,
                segments: tuple[str, ...] = ()) -> DataFrame:
    """Current score and realised label per run and customer with history.

    Columns: run_id, Customer_ID, score, label[, segment columns]. Customers scored
    by a run but without an order line on or before its cutoff are dropped.
    """
    scores = run_scores(score_log, model_runs)
    labels = run_customer_labels(transactions, model_runs, segments)
    return scores.join(labels, ["run_id", "Customer_ID"]).select(
        "run_id", "Customer_ID", "score", "label", *segments)
