"""Filtering of a document corpus for language-model training, in stages.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written as Parquet and read
again as the next one's documents, so a stage can be repeated without the ones before it. All
stages but the last keep the columns of the documents they are given. Empty and null texts pass
every filter, as one document; an empty table stays empty. Rows are judged one by one, whatever
their keys; only near duplicates go by key: rows that share one stay or go together, and rows
without a key stay.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import decontamination, exact_dedup, near_duplicates, toxicity, word_bpe
from lapsewise.llm.storage import stored
from lapsewise.sources.tables import read_table


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], rejected: Column | str) -> DataFrame:
    """Documents that are not ``rejected`` by what ``judge`` says of each row.

    Whole rows take the place of the key, so nothing has to be joined back.
    """
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    judged = judge(docs.select(row.alias("doc_id"), "text")).where(~F.coalesce(
        F.expr(rejected) if isinstance(rejected, str) else rejected, F.lit(False)))
    return judged.select(*[F.col(f"doc_id.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return _kept(docs, lambda rows: toxicity.score_severity(rows, model), "toxic")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    copies = near_duplicates.near_duplicates(docs).where("doc_id <> component_id").select(
        F.col("doc_id").alias("_rejected_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_rejected_id"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark passages over a twentieth of their words."""
    items = read_table(spark, data_dir, "benchmark")
    return _kept(docs, lambda rows: decontamination.find_passages(rows, items), decontamination.is_contaminated())


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document that is left, ready for training."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_bpe.encode_documents(docs, path, decode=False).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the result of the last one."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
