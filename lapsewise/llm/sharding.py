"""Shards of near-equal bytes that never separate equal texts.

Texts are dealt over the cells of a fixed hash ring; equal texts always share a cell, so a cell
is an atomic group. The shards are contiguous runs of cells. Their capacity is the smallest that
allows the wanted number of shards: it is found by binary search, and each candidate is checked
by filling shards greedily. Only the sizes of the cells reach the Spark driver, 65,536 numbers
at any input size.

Defined results: a null text has no bytes and checksum 0 and is grouped with the empty text;
null and repeated keys are rows like any others; an empty table gives an empty result. A group
of copies larger than a fair share fills a shard of its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.storage import documents_of, stored

CELLS = 1 << 16
ROW_OVERHEAD = 16
SLICES = 256


def _furthest(sums: np.ndarray, capacity: int) -> np.ndarray:
    """For every start the end of the longest run of groups that fits the capacity."""
    return np.searchsorted(sums, sums + capacity, side="right") - 1


def _feasible(sums: np.ndarray, capacity: int, shards: int) -> bool:
    at = 0
    for _ in range(shards):
        at = int(np.searchsorted(sums, sums[at] + capacity, side="right")) - 1
        if at == len(sums) - 1:
            return True
    return False


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity with which ``shards`` contiguous runs hold all groups."""
    sums = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = max(int(np.max(sizes, initial=0)), -(-int(sums[-1]) // shards)), int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        if _feasible(sums, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """First group of every shard after the first, at the smallest feasible capacity.

    Within that capacity each cut is placed where the shard reaches a fair share of what is
    left, so that one large group does not leave the last shards empty.
    """
    groups = len(sizes)
    sums = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    reach = _furthest(sums, smallest_capacity(sizes, shards))
    needed = np.zeros(groups + 1, dtype=np.int64)  # shards needed from a group to the end
    for i in range(groups - 1, -1, -1):
        needed[i] = 1 + needed[reach[i]]
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        fair = sums[at] + (sums[-1] - sums[at]) / (left + 1)
        end = int(np.searchsorted(sums, fair))
        if 0 < end <= groups and fair - sums[end - 1] < sums[end] - fair:
            end -= 1
        first = int(np.searchsorted(-needed, -left))  # the rest then still fits
        at = int(min(max(end, first, at), reach[at]))
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text",
                  cells: int = CELLS, slices: int = SLICES) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``slot`` numbers the rows of a shard from 0 without gaps. Rows are numbered in slices of each
    shard and moved by the counts of the slices before, so a shard that holds a large group of
    copies is numbered by many tasks.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents_of(docs, id_column, text_column).select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(cells)).cast("int").alias("cell")), "shard-rows")
    sizes = np.zeros(cells, dtype=np.int64)
    for cell, size in rows.groupBy("cell").agg(F.sum("size")).collect():  # at most ``cells`` rows
        sizes[cell] = size
    cuts = F.array(*[F.lit(c) for c in cut_points(sizes, shards)]).cast("array<int>")
    placed = rows.select(
        "doc_id", "size", "text_crc32",
        F.array_size(F.filter(cuts, lambda cut: cut <= F.col("cell"))).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(slices)).cast("int").alias("slice"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "slice").count().select(  # at most shards * slices rows
        "shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("number", F.row_number().over(order) - 1)
            .join(F.broadcast(offsets), ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number")).alias("slot")))
