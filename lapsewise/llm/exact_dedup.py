"""Exact deduplication of whole texts that stays even when one text has very many copies.

Copies are combined in three steps: each task merges its own copies, digest groups are merged
under a salt, and the winners of the salts are combined for good. The full text is part of the
grouping key in every step, so texts are equal only when they are identical. The digest in
front of it makes comparisons short.

Defined results: a null text counts as an empty one; among equal texts the row with the largest
key stays, a null key only when no other is there; rows that repeat key and text are copies like
any others. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.storage import documents_of, stored

SALTS = 32


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _salt(salts: int) -> Column:
    """One salt per input task: a task's own copies merge before they are sent anywhere."""
    return F.pmod(F.spark_partition_id(), F.lit(salts))


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` and ``group_size``."""
    text = F.coalesce("text", F.lit(""))
    keyed = documents_of(docs, id_column, text_column).select(
        "doc_id", text.alias("text"), _digest(text).alias("text_sha256"), _salt(salts).alias("salt"))
    salted = keyed.groupBy("text_sha256", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return salted.groupBy("text_sha256", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")).drop("text")


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                salts: int = SALTS) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept and text_sha256.

    Groups are found on full texts and handed back to the rows by digest. Should two different
    texts ever share a SHA-256 digest, the job stops with an error instead of mixing them up.
    """
    groups = stored(copy_groups(docs, id_column, text_column, salts), "copy-groups")
    by_digest = stored(groups.groupBy("text_sha256").agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
        F.count(F.lit(1)).alias("texts")), "copy-digests").withColumn(
        "group_size", F.when(F.col("texts") == 1, F.col("group_size"))
        .otherwise(F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("text_sha256")))))
    rows = documents_of(docs, id_column, text_column).select(
        "doc_id", _digest(F.coalesce("text", F.lit(""))).alias("text_sha256"))
    return rows.join(by_digest, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                salts: int = SALTS) -> DataFrame:
    """The rows that stay, one per distinct text, with all their columns.

    The winning row travels through the same three steps as a struct, so no join is needed.
    Rows tied on key and text are told apart by a hash of their other columns.
    """
    rest = [c for c in docs.columns if c != text_column]
    hashed = [F.col(f"`{c}`") for c, kind in docs.dtypes if c != text_column and "map<" not in kind
              and "variant" not in kind]
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)],
                   F.col(f"`{text_column}`").isNull().alias("no_text"))
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    keyed = docs.select(row.alias("row"), text.alias("text"), _digest(text).alias("digest"),
                        _salt(salts).alias("salt"),
                        F.struct(F.col(f"`{id_column}`"), F.xxhash64(*hashed)).alias("rank"))
    salted = keyed.groupBy("digest", "salt", "text").agg(
        F.max_by("row", "rank").alias("row"), F.max("rank").alias("rank"))
    kept = salted.groupBy("digest", "text").agg(F.max_by("row", "rank").alias("row"))
    back = {c: F.col(f"row.c{i}") for i, c in enumerate(rest)}
    back[text_column] = F.when(~F.col("row.no_text"), F.col("text")).cast(docs.schema[text_column].dataType)
    return kept.select(*[back[c].alias(c) for c in docs.columns])
