"""Operators on small made-up inputs, checked against brute-force statements."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.operators import evaluation as E
from lapsewise.operators import snapshot as S
from lapsewise.operators.running import rows_before, running_totals
from lapsewise.sources.tables import TRANSACTION_SCHEMA

SCORED = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.4, 0), (0.3, 1), (0.1, 0)]


def _scored(spark, rows, run=1):
    return spark.createDataFrame([(run, f"c{i}", s, y) for i, (s, y) in enumerate(rows)],
                                 "run_id long, Customer_ID string, score double, label int")


def test_pr_curve_and_average_precision(spark):
    df = _scored(spark, SCORED)
    curve = {r["threshold"]: r for r in E.pr_curve(df).collect()}
    assert curve[0.6]["tp"] == 3 and curve[0.6]["fp"] == 1
    assert curve[None]["precision"] == 1.0 and curve[None]["recall"] == 0.0
    ap = E.average_precision(df).first()["average_precision"]
    assert ap == pytest.approx(0.747024, abs=1e-6)
    best = E.best_threshold(df).first()
    assert best["threshold"] == 0.6 and best["f1"] == pytest.approx(0.75, abs=1e-6)


def test_threshold_tie_goes_to_lowest(spark):
    df = _scored(spark, [(0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1)])
    assert E.best_threshold(df).first()["threshold"] == 0.3


def test_average_precision_invariant_under_increasing_transform(spark):
    rng = random.Random(7)
    rows = [(round(rng.random(), 3), rng.randint(0, 1)) for _ in range(300)]
    a = E.average_precision(_scored(spark, rows)).first()["average_precision"]
    b = E.average_precision(_scored(spark, [(s ** 3 + 2, y) for s, y in rows])).first()["average_precision"]
    assert a == pytest.approx(b, abs=1e-12)


def test_roc_auc_brute_force(spark):
    rng = random.Random(3)
    rows = [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(200)]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    auc = E.roc_auc(_scored(spark, rows)).first()["auc"]
    assert auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_running_totals_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(g, rng.randint(0, 50) / 7.0, rng.randint(1, 5)) for g in ("a", "b") for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, k double, w long").groupBy("g", "k").agg(F.sum("w").alias("w"))
    for desc in (False, True):
        got = {(r["g"], r["k"]): r["w_cum"] for r in
               running_totals(df, ["k"], ["w"], ["g"], descending=desc, buckets=8).collect()}
        for (g, k), v in got.items():
            expect = sum(r["w"] for r in df.collect() if r["g"] == g and ((r["k"] >= k) if desc else (r["k"] <= k)))
            assert v == expect
        before = {(r["g"], r["k"]): r["rows_before"] for r in rows_before(df, "k", ["g"], desc, 8).collect()}
        for (g, k), v in before.items():
            assert v == sum(1 for r in df.collect() if r["g"] == g and ((r["k"] > k) if desc else (r["k"] < k)))


def _tx(spark, rows):
    full = []
    for order, date, cust, age, city, device, total in rows:
        full.append((order, date, cust, age, "Female", city, "Books", 1.0, 1, 0.0, total, "Cash", device,
                     1.0, 1, True, 1, 5))
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


def test_snapshot_boundaries(spark):
    # Orders made up for the test: boundary days around the cutoff, ties, nulls, repeats.
    d = dt.datetime
    rows = [
        ("o1", d(2024, 1, 26), "A", 40, "Ankara", "Mobile", 100.0),
        ("o2", d(2024, 3, 26), "A", 40, "Ankara", "Mobile", 999.0),
        ("o3", d(2024, 1, 10), "B", 25, "Bursa", "Desktop", 50.0),
        ("o4", d(2024, 3, 11), "B", 25, "Bursa", "Desktop", 999.0),
        ("o5", d(2023, 11, 27), "C", 50, "Konya", "Tablet", 20.0),
        ("o6", d(2024, 1, 27), "C", 50, "Konya", "Tablet", 999.0),
        ("o7", d(2023, 6, 1), "D", 33, "İzmir", "Mobile", 10.0),
        ("o8", d(2023, 11, 28), "D", None, "Konya", "Mobile", 30.0),
        ("o9", d(2024, 1, 27), "D", 34, "İzmir", "Tablet", 999.0),
        ("o10", d(2024, 2, 1), "E", 22, "Adana", "Mobile", 999.0),
        ("o11", d(2024, 1, 20), "F", 30, None, "Tablet", None),
        ("o11", d(2024, 1, 20), "F", 31, None, "Mobile", None),
        ("o12", None, "G", 60, "Adana", "Mobile", 5.0),
        ("o13", d(2024, 1, 5), None, 45, "Adana", "Mobile", 5.0),
    ]
    tx = _tx(spark, rows)
    a = S.resolve_anchors(tx, 60)
    assert a.cutoff == d(2024, 1, 26)
    snap = {r["Customer_ID"]: r for r in S.customer_snapshot(tx, a).collect()}
    assert set(snap) == {"A", "B", "C", "D", "F"}
    expect = {"A": (1, 100.0, 40.0, "Ankara", "Mobile", 0, 0), "B": (1, 50.0, 25.0, "Bursa", "Desktop", 16, 1),
              "C": (1, 20.0, 50.0, "Konya", "Tablet", 60, 1), "D": (2, 40.0, 33.0, "Konya", "Mobile", 59, 0),
              "F": (1, 0.0, 30.5, None, "Mobile", 6, 1)}
    for c, (orders, spend, age, city, device, recency, churn) in expect.items():
        r = snap[c]
        assert (r["orders_count"], r["total_spend"], r["age"], r["city"], r["preferred_device"],
                r["recency_days"], r["churn"]) == (orders, spend, age, city, device, recency, churn), c
    cut = {r["Customer_ID"]: r["churn"] for r in S.customer_snapshot(tx, a, anchor="cutoff").collect()}
    assert cut == {"A": 0, "B": 0, "C": 0, "D": 0, "F": 1}
    labels = {r["Customer_ID"]: r["churn"] for r in S.churn_labels(tx, a).collect()}
    assert labels == {c: snap[c]["churn"] for c in snap}


def test_features_ignore_rows_after_cutoff(spark):
    d = dt.datetime
    base = [("o1", d(2024, 1, 1), "A", 30, "X", "Mobile", 10.0), ("o2", d(2024, 3, 26), "B", 30, "Y", "Mobile", 1.0),
            ("o3", d(2024, 2, 1), "A", 30, "X", "Mobile", 10.0)]
    changed = base[:2] + [("o3", d(2024, 2, 2), "A", 99, "Z", "Tablet", 777.0)]
    cols = [c for c in S.SNAPSHOT_COLUMNS if c != "churn"]
    out = []
    for rows in (base, changed):
        tx = _tx(spark, rows)
        out.append(sorted(tuple(r) for r in S.customer_snapshot(tx, S.resolve_anchors(tx, 60)).select(*cols).collect()))
    assert out[0] == out[1]


def test_bucket_count_follows_largest_group(spark, monkeypatch):
    from lapsewise.operators import running

    # One group holds almost all rows; it alone decides the bucket count.
    rows = [("big", float(i), 1) for i in range(900)] + [(f"g{i}", 1.0, 1) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, k double, w long")
    monkeypatch.setattr(running, "ROWS_PER_BUCKET", 100)
    assert running.bucket_count(df, ["g"]) == 9
    got = {r["k"]: r["w_cum"] for r in running_totals(df.where(F.col("g") == "big"), ["k"], ["w"], ["g"]).collect()}
    assert got == {float(i): i + 1 for i in range(900)}
