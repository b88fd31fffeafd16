"""Token counts of documents in flat token files that have no index.

A flat file is a run of unsigned integers; an end-of-document id closes each document. Files are
read in blocks by many tasks. Each block's separators are found in one vectorised search. A
document that crosses blocks gets its length from a prefix scan over the blocks' last separators.

Defined results: two separators in a row close an empty document; tokens after the last separator
are a document with ``closed`` false; an empty file has no documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.files import located
from lapsewise.llm.storage import stored


def count_tokens(files: DataFrame, separator: int, item_bytes: int = 2, block_items: int = 8 << 20) -> DataFrame:
    """One row per document: path, ordinal (from 0), n_tokens and closed.

    ``files`` has columns path and size (bytes). ``item_bytes`` is 2 or 4, little-endian.
    """
    block = block_items * item_bytes
    blocks = files.where(f"size >= {item_bytes}").select(
        "path", "size", F.explode(F.sequence(F.lit(0), F.expr(f"(size - 1) div {block}"))).alias("block"))
    schema = "path string, block bigint, place int, separator bigint, items bigint"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, number in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = located(path)
                with system.open_input_file(name) as file:
                    data = file.read_at(min(block, size - number * block), number * block)
                ids = np.frombuffer(data[:len(data) // item_bytes * item_bytes], dtype=f"<u{item_bytes}")
                found = np.flatnonzero(ids == separator) + number * block_items
                places = np.arange(-1, len(found))  # row -1 stands for the block itself
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(places)), pa.array([number] * len(places), pa.int64()),
                     pa.array(places, pa.int32()), pa.array(np.concatenate([[-1], found]), pa.int64()),
                     pa.array([len(ids)] * len(places), pa.int64())],
                    names=["path", "block", "place", "separator", "items"])

    blocks = stored(blocks, "token-blocks")
    tasks = max(1, blocks.count())  # the rows are short, but each stands for a block to read
    marks = stored(blocks.repartitionByRange(tasks, "path", "block").mapInArrow(search, schema), "separators")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(marks.groupBy("path", "block").agg(
        F.max("separator").alias("last"), F.count(F.when(F.col("place") >= 0, 1)).alias("found"),
        F.max("items").alias("items")).select(
        "path", "block", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("before"),
        F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("documents"), "last", "found", "items"), "blocks")
    inner = Window.partitionBy("path", "block").orderBy("place")
    closed = marks.where("place >= 0").withColumn("previous", F.lag("separator").over(inner)).join(
        carried.select("path", "block", "before", "documents"), ["path", "block"]).select(
        "path", (F.col("documents") + F.col("place")).alias("ordinal"),
        (F.col("separator") - F.coalesce("previous", "before") - 1).alias("n_tokens"), F.lit(True).alias("closed"))
    tails = carried.groupBy("path").agg(F.max("last").alias("last"), F.sum("found").alias("ordinal"),
                                        F.sum("items").alias("items")).where("items > last + 1")
    return closed.union(tails.select("path", "ordinal", F.expr("items - last - 1"), F.lit(False)))
