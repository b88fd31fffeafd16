"""Corpus jobs of ``(spark, data_dir)``: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import (decontamination, exact_dedup, fill_in_middle, near_duplicates, packing, secret_scan, sharding,
                           toxicity, url_filter, warc, word_bpe, word_runs)
from lapsewise.sources.tables import read_table

END_TOKEN = 1
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, equal texts together."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, and how many copies there are."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the share of it that repeats benchmark passages, and from which items."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def word_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document its number of tokens, with checksums of the ids and of the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = word_bpe.encode_documents(read_table(spark, data_dir, "documents"), path)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's address may be used, and the listed rule that says so."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learnt from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_severity(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: payload sizes, digests and revisits."""
    records = warc.read_archives(warc.write_archives(read_table(spark, data_dir, "pages")))
    return records.where("record_type <> 'gap'").select(
        F.col("page_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by known format, and the places of all."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k[0]).alias(f"n_{k[0]}") for k in secret_scan.FORMATS],
                        F.sha2(secret_scan.span_text(F.col("known")).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.span_text(F.concat("known", "added")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in training sequences of 2048 tokens: where each piece lies, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), path, END_TOKEN)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def middle_first_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle, with checksums of the result and of the text rebuilt from it."""
    found = fill_in_middle.rearrange(read_table(spark, data_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                        digest(F.col("output")).alias("output_sha256"),
                        digest(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """For every document its longest run of repeated words, and checksums of all runs and of the text without repeats."""
    found = word_runs.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
