"""Exact running totals over an ordered key, spread over many tasks.

A cumulative sum written as ``sum(x) OVER (ORDER BY k)`` with no partitioning
runs in a single task. :func:`running_totals` computes the same inclusive
totals in three distributed steps:

1. the bucket count follows the largest group (about ``ROWS_PER_BUCKET`` rows
   per bucket, one bucket for small groups); per group, approximate quantiles
   of the first order column give ``buckets - 1`` split points (one short
   list, or a small table of groups);
2. every row gets the bucket its key falls in; equal keys always share a bucket,
   so a bucket is a contiguous range of the order;
3. each bucket's totals are summed (a tiny table), turned into exclusive offsets
   with a window over the buckets of a group, and added to a running sum
   computed by a window partitioned by (group, bucket).

A group that needs more than ``SPLITS`` buckets is cut in levels: its buckets become groups that
are cut again, so neither the buckets of a group nor the rows of a bucket grow with the data. The
split points only balance the work; the result is exact whatever they are.
The split-point table of grouped input and the bucket offset table are joined
without a broadcast hint, so adaptive execution broadcasts them only after
checking their materialised size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.spread import spread_join

ROWS_PER_BUCKET = 200_000  # aim for window partitions of about this many rows
SPLITS = 256  # buckets that a group is cut into at once
_ACCURACY = 10_000


def bucket_count(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Buckets so that the largest group's buckets hold about ROWS_PER_BUCKET rows.

    Sized by the largest group, not the average, so one group holding most rows
    is still split evenly. One small aggregation.
    """
    if group_cols:
        largest = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    else:
        largest = df.count()
    return max(1, -(-(largest or 0) // ROWS_PER_BUCKET))


def _with_buckets(df: DataFrame, order_col: str, group_cols: list[str], descending: bool,
                  buckets: int) -> DataFrame:
    """Add ``_bucket``: the key range of ``order_col`` a row falls in, per group.

    Split points are approximate quantiles. Ungrouped, they are one short list
    and are inlined as a literal; grouped, they are a table with one row per
    group, joined on the group columns. Equal keys always share a bucket.
    """
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    fractions = [i / buckets for i in range(1, buckets)]
    quantiles = F.percentile_approx(F.col(order_col).cast("double"), fractions,
                                    max(_ACCURACY, 20 * buckets)).alias("_bounds")
    if group_cols:
        keyed = df.join(df.groupBy(*group_cols).agg(quantiles), group_cols, "left")
        bounds = F.col("_bounds")
    else:
        cut = df.agg(quantiles).first()["_bounds"] or []
        keyed = df
        bounds = F.array(*[F.lit(float(b)) for b in cut]) if cut else F.array().cast("array<double>")
    value = F.col(order_col).cast("double")
    if descending:
        bucket = F.size(F.filter(bounds, lambda b: b > value))
    else:
        bucket = F.size(F.filter(bounds, lambda b: b < value))
    keyed = keyed.withColumn("_bucket", F.coalesce(bucket, F.lit(0)))
    return keyed.drop("_bounds") if group_cols else keyed


def running_totals(df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str],
                   group_cols: Sequence[str] = (), descending: bool = False,
                   buckets: int | None = None, suffix: str = "_cum") -> DataFrame:
    """Add ``<col><suffix>``: inclusive running sums of ``sum_cols`` in key order.

    Rows are ordered within each group by ``order_cols`` (ascending, or descending
    when ``descending``); the first order column must be numeric and is the one
    bucketed. Rows with equal order keys are ordered arbitrarily among themselves,
    so pass keys that are unique within a group when ties matter, and sum the rows of
    a value first when one value may own most of them.
    """
    group_cols = list(group_cols)
    if buckets is None:
        buckets = bucket_count(df, group_cols)
    keyed = _with_buckets(df, order_cols[0], group_cols, descending, min(buckets, SPLITS))
    if buckets > SPLITS:
        level = f"_level{len(group_cols)}"
        keyed = keyed.withColumnRenamed("_bucket", level)
        finer = bucket_count(keyed, [*group_cols, level])
        if finer < buckets:
            return _above(running_totals(keyed, order_cols, sum_cols, [*group_cols, level], descending, finer, suffix),
                          keyed, level, group_cols, sum_cols, suffix)
        keyed = keyed.withColumnRenamed(level, "_bucket")  # one value: there is nothing to cut

    totals = keyed.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    by_bucket = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(by_bucket), F.lit(0)).alias(f"_off_{c}")
          for c in sum_cols])

    order: list[Column] = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ran = keyed.select("*", *[F.sum(c).over(within).alias(f"_run_{c}") for c in sum_cols])
    out = ran.join(offsets, [*group_cols, "_bucket"], "left")
    return out.select(
        *df.columns,
        *[(F.col(f"_run_{c}") + F.col(f"_off_{c}")).alias(f"{c}{suffix}") for c in sum_cols])


def _above(inner: DataFrame, keyed: DataFrame, level: str, group_cols: list[str], sum_cols: Sequence[str],
           suffix: str) -> DataFrame:
    """Totals within the buckets of a level, raised by the totals of the buckets before."""
    earlier = Window.partitionBy(*group_cols).orderBy(level).rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy(*group_cols, level).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols]).select(
        *group_cols, level, *[F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sum_cols])
    raised = {f"{c}{suffix}": F.col(f"{c}{suffix}") + F.col(f"_before_{c}") for c in sum_cols}
    return inner.join(offsets, [*group_cols, level], "left").withColumns(raised).select(
        *[c for c in inner.columns if c != level])


def rows_before(df: DataFrame, order_col: str, group_cols: Sequence[str] = (),
                descending: bool = False, buckets: int | None = None,
                name: str = "rows_before") -> DataFrame:
    """Add ``name``: rows of the same group strictly before each row in ``order_col`` order.

    Equal values get equal counts (like ``rank() - 1``). The rows of each value are counted
    first, so a value that most rows share is one row in the running totals; the counts are then
    joined back with that value's rows spread over many tasks. Rows without a value or a group
    are left out. ``df`` must be deterministic (read from storage or checkpointed), because it is
    read more than once.
    """
    keys = [*group_cols, order_col]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    totals = running_totals(counts, [order_col], ["_rows"], group_cols, descending, buckets)
    before = totals.select(*keys, (F.col("_rows_cum") - F.col("_rows")).cast("bigint").alias(name))
    return spread_join(df, before, keys).select(*df.columns, name)
