"""Filter stages of the corpus pipeline over small made-up tables with null and repeated keys."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, c0 string, `odd name` int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labels and a benchmark, and labelled documents; the toxic words are made up for the test."""
    draw = random.Random(8)
    mild, vile = [f"mild{k}" for k in range(30)], [f"vile{k}" for k in range(5)]
    rows = [(k, " ".join(draw.choices(vile if k % 3 == 0 else mild, k=20))) for k in range(300)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    passage = " ".join(f"item{k}" for k in range(20))
    spark.createDataFrame([(1, passage), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, " ".join(vile * 4), " ".join(mild[:20]), passage


def kept(spark, stage, folder, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


def test_toxic_rows_go_whatever_their_key(spark, tables):
    folder, rows, toxic, clean, _ = tables
    added = [(None, toxic), (None, clean), (1, toxic), (1, clean), (900, None), (901, "")]
    want = [(i, t) for i, t in rows + added if not (t or "").startswith("vile")]
    assert kept(spark, corpus_pipeline.drop_toxic, folder, rows + added) == sorted(want, key=str)


def test_contaminated_rows_go_whatever_their_key(spark, tables):
    folder, _, _, clean, passage = tables
    rows = [(None, passage), (None, clean), (1, f"so {passage}"), (1, clean), (2, None), (3, "")]
    want = [(None, clean), (1, clean), (2, None), (3, "")]
    assert kept(spark, corpus_pipeline.drop_contaminated, folder, rows) == sorted(want, key=str)


def test_one_near_copy_stays(spark, tables):
    folder, _, _, clean, _ = tables
    rows = [(5, clean), (3, clean + " more"), (None, clean + " words"), (8, "something else"), (9, None)]
    want = [(3, clean + " more"), (None, clean + " words"), (8, "something else"), (9, None)]
    assert kept(spark, corpus_pipeline.drop_near_copies, folder, rows) == sorted(want, key=str)


def test_no_documents(spark, tables):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert kept(spark, stage, tables[0], []) == []
