"""Near duplicates: documents whose sets of five-word shingles have a Jaccard similarity of 0.8.

The join is exact and returns components, not pairs:

1. Each document becomes a sorted set of shingle hashes; documents with equal sets are one class.
2. Classes that share a minimum hash meet in blocks, and signature trees connect most near
   copies there. This only makes the next step small. Large blocks are split, and each part gets
   one class of the others too, through which copies in different parts are connected.
3. With shingles ordered from rare to frequent, two similar sets must share k of their first
   ``n - ceil(0.8 n) + k`` shingles, where k grows with the size of the set. Classes that share
   such shingles with others, as many as they must, are not connected yet and are of fitting sizes
   meet in a block, where signature trees find every missing link. Similar sets share many such
   shingles, so groups of shingles with common holders become one block and a set is sent few times.

Blocks that are too large for a task are cut into chunks, and in step 3 every pair of chunks
meets. Frequencies come from a table of fixed size, counted over all documents; any order gives
the same links, a good one keeps passages that many documents share out of step 3.

Defined results: texts without words, and null texts, have no shingles and link with nothing;
texts of fewer words than a shingle have one. Rows with the same key count as one document that
links through each of its texts; a null key links with nothing. Texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.components import connected_components
from lapsewise.llm.signature_trees import SignatureTree
from lapsewise.llm.storage import documents_of, stored

WORDS = 5
PERCENT = 80
HASH_BYTES = 6
COUNTER_BITS = 22
COUNTER_PARTS = 16
ASKED_EVERY = 100
BLOCK_SHINGLES = 2_000_000
BLOCK_SETS = 500
ROWS_AT_ONCE = 1024


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 48-bit hashes of a text's distinct shingles; only ASCII letters are lower-cased."""
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if not found:
        return np.zeros(0, dtype=np.int64)
    size = min(words, len(found))
    joined = np.full(len(found) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        joined = _mixed(joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(found) - size + 1 + i])
    return np.unique(joined >> np.uint64(64 - 8 * HASH_BYTES)).astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, dtype=np.uint8).reshape(-1, HASH_BYTES)
    values = np.zeros((len(raw), 8), dtype=np.uint8)
    values[:, :HASH_BYTES] = raw
    return values.view(np.int64).ravel()


def shingle_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the set, its minimum hash and the packed set."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                sets = [shingles(t, words) for t in batch.column(1).to_pylist()]
                packed = [_packed(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(p) for p in packed], pa.binary()),
                     pa.array([int(s[0]) if len(s) else None for s in sets], pa.int64()),
                     pa.array(packed, pa.binary())],
                    names=["doc_id", "n_shingles", "fingerprint", "min_hash", "shingles"])

    return docs.mapInArrow(make, f"doc_id {key}, n_shingles bigint, fingerprint binary, min_hash bigint, "
                                 "shingles binary")


def shingle_frequencies(sets: DataFrame) -> np.ndarray:
    """About how many sets hold a shingle of each cell, in a table of fixed size.

    A task reports at most 255 for a cell, which keeps its report small and the order good.
    """
    size = (1 << COUNTER_BITS) // COUNTER_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int32)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                np.add.at(counts, _unpacked(data) & ((1 << COUNTER_BITS) - 1), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(COUNTER_PARTS), pa.int32()),
             pa.array([part.tobytes() for part in np.minimum(counts, 255).astype(np.uint8).reshape(COUNTER_PARTS, size)],
                      pa.binary())],
            names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, np.zeros(size, np.int32)) + np.frombuffer(data, dtype=np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                          pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         names=["part", "counts"])

    schema = "part int, counts binary"
    total = np.zeros((COUNTER_PARTS, size), dtype=np.int32)
    for part, data in (sets.select("shingles").mapInArrow(count, schema)
                       .repartition(COUNTER_PARTS, "part").mapInArrow(add, schema).collect()):
        total[part] += np.frombuffer(data, dtype=np.int32)
    return total.ravel()


def rare_shingles(sets: DataFrame, frequencies: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """(token, doc_id, n_shingles, reach) for the first shingles of each set, from rare to frequent.

    Two similar sets have enough left from their first common shingle on, so a set of more than
    ``reach`` shingles cannot have this one as its first in common with the row's set.
    """
    key = sets.schema["doc_id"].dataType.simpleString()
    held = sets.sparkSession.sparkContext.broadcast(frequencies)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = held.value
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                chosen = []
                for data in batch.column(2).to_pylist():
                    values = _unpacked(data)
                    # n - ceil(n * percent / 100) + the shared shingles that are asked for
                    first = len(values) + (-percent * len(values) // 100) + 1 + len(values) // ASKED_EVERY
                    rarity = counts[values & ((1 << COUNTER_BITS) - 1)]
                    chosen.append(values[np.lexsort((values, rarity))[:first]])
                sizes = [len(c) for c in chosen]
                rows = np.repeat(np.arange(batch.num_rows), sizes)
                total = batch.column(1).to_numpy()[rows]
                left = total - np.concatenate([np.arange(size) for size in sizes])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(chosen)), batch.column(0).take(pa.array(rows)), pa.array(total),
                     pa.array((100 + percent) * left // percent - total)],
                    names=["token", "doc_id", "n_shingles", "reach"])

    return sets.select("doc_id", "n_shingles", "shingles").mapInArrow(
        pick, f"token bigint, doc_id {key}, n_shingles bigint, reach bigint")


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """Each block with the other columns of its rows; rows must arrive sorted by block."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for block, members in groupby(rows, key=itemgetter(0)):
        yield block, [row[1:] for row in members]


def block_links(members: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) found by a signature tree in each block of ``members`` (block, doc_id, component)."""
    key = sets.schema["doc_id"].dataType.simpleString()
    kind = sets.limit(0).select("doc_id").toArrow().schema.field(0).type

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _blocks_of(batches):
            if len(rows) > 1:
                ids, groups, held = zip(*rows)
                found = SignatureTree([_unpacked(data) for data in held], groups, percent).connect()
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in found], kind),
                                                  pa.array([ids[j] for _, j in found], kind)], names=["a", "b"])

    return (sets.select("doc_id", "shingles").join(stored(members, "blocks"), "doc_id")
            .select("block", "doc_id", "component", "shingles")
            .repartition("block").sortWithinPartitions("block", "component")
            .mapInArrow(trees, f"a {key}, b {key}"))


def _chunks(block_shingles: int):
    """Chunks that a group needs so that one holds about ``block_shingles``, and :data:`BLOCK_SETS` sets."""
    return F.ceil(F.greatest(F.col("shingles_in_all") / F.lit(block_shingles), F.col("sets") / F.lit(BLOCK_SETS))).cast("int")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS,
                    percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked with."""
    every = stored(shingle_sets(documents_of(docs, id_column, text_column), words), "shingle-sets")
    classes = stored(every.where("n_shingles > 0 and doc_id is not null").groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "shingle-classes")
    usable = every.where("n_shingles > 0 and doc_id is not null")
    copied = classes.where("copies > 1").select("fingerprint", "first")
    copies = stored(usable.select("doc_id", "fingerprint").join(copied, "fingerprint").where("doc_id <> first")
                    .select("doc_id").distinct(), "shingle-copies")
    sets = usable.join(copies, "doc_id", "left_anti")

    chunk = lambda count: F.pmod(F.xxhash64("doc_id"), count).cast("int")
    keyed = sets.select("doc_id", "n_shingles", "min_hash").distinct()
    shared = keyed.groupBy("min_hash").agg(F.sum("n_shingles").alias("shingles_in_all"), F.count(F.lit(1)).alias("sets"),
                                           F.min("doc_id").alias("first")).where("sets > 1")
    parts = _chunks(block_shingles)
    blocks = keyed.join(shared, "min_hash").withColumn("part", F.explode(
        F.when(F.col("doc_id") == F.col("first"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(chunk(parts))))).select(
        F.xxhash64("min_hash", "part").alias("block"), "doc_id", F.col("doc_id").alias("component"))
    near = stored(connected_components(block_links(blocks, sets, percent)), "near-components")

    rare = stored(rare_shingles(sets, shingle_frequencies(sets), percent), "rare-shingles")
    # Most of these shingles have one holder: narrow rows find that out, and only the others go on.
    several = rare.groupBy("token").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    tokens = stored(rare.join(several.select("token"), "token", "left_semi"), "shared-shingles")
    groups = tokens.groupBy("token").agg(
        F.sum("n_shingles").alias("shingles_in_all"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"),
        F.sum("reach").alias("reach")).groupBy("shingles_in_all", "low", "high", "x", "y").agg(
        F.count(F.lit(1)).alias("tokens"), F.max_by("token", "reach").alias("token"))  # of shingles with the same holders, the first in order
    members = stored(
        tokens.join(groups.select("token", "tokens", "shingles_in_all"), "token")
        .join(near.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("token", "tokens", "shingles_in_all", "doc_id", "n_shingles", "reach", F.coalesce("component", "doc_id").alias("component")),
        "rare-members")
    apart = members.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("token")
    by_size = Window.partitionBy("token").orderBy("n_shingles", "doc_id")
    # A similar set has at least ``percent`` hundredths of this one's size, and asks for as many.
    asked = 1 + F.floor(F.ceil(F.col("n_shingles") * F.lit(percent) / 100) / ASKED_EVERY)
    met = members.join(apart, "token").withColumn(
        "shared", F.sum("tokens").over(Window.partitionBy("doc_id"))).where(F.col("shared") >= asked).select(
        "*", F.lead("n_shingles").over(by_size).alias("next_size"),
        F.max("reach").over(by_size.rowsBetween(Window.unboundedPreceding, -1)).alias("reach_before")).where(
        "next_size <= reach or reach_before >= n_shingles")
    # Any grouping of the shingles lets the same sets meet; each takes the smallest number that its holders know of.
    grouped = met.select("token", "doc_id", "component", "n_shingles", F.col("token").alias("group"))
    for _ in range(2):
        for holder in ("doc_id", "token"):
            grouped = grouped.withColumn("group", F.min("group").over(Window.partitionBy(holder)))
    grouped = stored(grouped.select("group", "doc_id", "component", "n_shingles").distinct(), "groups")
    sizes = grouped.groupBy("group").agg(F.sum("n_shingles").alias("shingles_in_all"), F.count(F.lit(1)).alias("sets"))
    pieces = grouped.join(sizes, "group").withColumn("chunks", _chunks(block_shingles)).withColumn(
        "own", chunk(F.col("chunks"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    blocks = pieces.select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
                           "doc_id", "component")
    links = block_links(blocks, sets, percent).union(near.select("node", "component"))
    linked = stored(connected_components(links), "components")

    by_class = classes.join(linked, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return every.select("doc_id", "n_shingles", "fingerprint").join(by_class, "fingerprint", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"))
