"""One customer, or one value, that owns most rows: the work is spread and the results stay the same."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import running, snapshot
from lapsewise.operators.spread import spread_join

CUTOFF = dt.datetime(2024, 1, 1)


@pytest.fixture
def plain_joins(spark):
    """No broadcasts and no merged partitions, so that every row stays where its key sends it."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def rows_by_task(df) -> list[int]:
    return [r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()]


def test_orders_of_a_heavy_customer_are_spread(spark, plain_joins):
    # Made-up orders: customer "big" has 5,000 lines after the cutoff, twenty others have one each.
    lines = [("big", f"b{k}", CUTOFF + dt.timedelta(minutes=k + 1)) for k in range(5000)]
    lines += [(f"c{k}", f"o{k}", CUTOFF + dt.timedelta(days=k + 1)) for k in range(20)]
    lines += [(c, f"first {c}", CUTOFF - dt.timedelta(days=50)) for c in ("big", "silent", *(f"c{k}" for k in range(20)))]
    orders = spark.createDataFrame(lines, "Customer_ID string, Order_ID string, Date timestamp_ntz")
    anchors = snapshot.Anchors(None, CUTOFF, 60)
    found = snapshot.lookahead_orders(orders, anchors)
    assert max(rows_by_task(found)) < 5000 / 3
    assert Counter(r["Customer_ID"] for r in found.collect()) == Counter({"big": 5000, **{f"c{k}": 1 for k in range(9)}, "c9": 1})
    labels = {r["Customer_ID"]: (r["lookahead_rows"], r["churn"]) for r in snapshot.churn_labels(orders, anchors).collect()}
    assert labels == {"big": (5000, 0), "silent": (0, 1), **{f"c{k}": (1, 0) if k < 10 else (0, 1) for k in range(20)}}


def test_rows_of_a_heavy_value_are_spread(spark, plain_joins):
    rows = spark.range(6000).select("id", F.when(F.col("id") < 5000, 7.0).otherwise(F.col("id") % 10).alias("v"))
    found = running.rows_before(rows, "v")
    assert max(rows_by_task(found)) < 6000 / 3
    values = Counter(r["v"] for r in rows.collect())
    assert {(r["v"], r["rows_before"]) for r in found.collect()} == {
        (v, sum(n for w, n in values.items() if w < v)) for v in values}
    assert found.count() == 6000


def test_join_keeps_only_known_keys(spark):
    many = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "k string, n int")
    one = spark.createDataFrame([("a", "x"), ("c", "y")], "k string, m string")
    assert [tuple(r) for r in spread_join(many, one, ["k"]).collect()] == [("a", 1, "x")] * 2


def test_running_totals_in_several_levels(spark, monkeypatch):
    monkeypatch.setattr(running, "SPLITS", 3)
    monkeypatch.setattr(running, "ROWS_PER_BUCKET", 20)
    rows = spark.range(400).select(F.when(F.col("id") < 300, "big").otherwise("small").alias("g"),
                                   F.pmod(F.xxhash64("id"), F.lit(100_000)).alias("k"), (F.col("id") % 5).alias("w"))
    for descending in (False, True):
        want, total = [], Counter()
        for g, k, w in sorted(map(tuple, rows.collect()), key=lambda r: r[1], reverse=descending):
            total[g] += w
            want.append((g, k, w, total[g]))
        got = running.running_totals(rows, ["k"], ["w"], ["g"], descending)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    same = spark.range(100).select(F.lit(1).alias("k"), F.lit(1).alias("w"))
    assert running.running_totals(same, ["k"], ["w"]).agg(F.max("w_cum")).first()[0] == 100
