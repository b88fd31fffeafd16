"""Models: logistic coefficients against an independent Newton solution; scoring quality."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from lapsewise.operators import preprocess as P
from lapsewise.operators import snapshot as S
from lapsewise.plans import model_jobs as md


def _newton(X, y, w, C, iters=50):
    n, p = X.shape
    Xa = np.hstack([np.ones((n, 1)), X])
    b = np.zeros(p + 1)
    reg = np.eye(p + 1)
    reg[0, 0] = 0.0
    for _ in range(iters):
        prob = 1 / (1 + np.exp(-(Xa @ b)))
        g = C * Xa.T @ (w * (prob - y)) + reg @ b
        H = C * (Xa * (w * prob * (1 - prob))[:, None]).T @ Xa + reg
        step = np.linalg.solve(H, g)
        b -= step
        if np.abs(step).max() < 1e-12:
            break
    return b


def test_logistic_matches_newton(spark, data_root):
    d = f"{data_root}/sf0.01"
    snap, _ = md.labelled_snapshot(spark, d)
    pre = P.fit_preprocessor(snap)
    design = P.design_long(snap, pre).toPandas()
    wide = design.pivot(index="Customer_ID", columns="position", values="value").sort_index(axis=1)
    labels = snap.select("Customer_ID", "churn").toPandas().set_index("Customer_ID").loc[wide.index]
    y = labels.churn.to_numpy(dtype=float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    b = _newton(wide.to_numpy(), y, w, C=1.0)
    got = md.logistic_fit(spark, d).toPandas().set_index("position").coefficient
    assert got.loc[-1] == pytest.approx(b[0], rel=1e-4, abs=1e-6)
    for pos in wide.columns:
        assert got.loc[pos] == pytest.approx(b[pos + 1], rel=1e-4, abs=1e-6)


def test_added_numeric_columns_are_features(spark):
    rows = spark.createDataFrame([("a", 1, 3.5, "f", 0, 1), ("b", 4, 7.0, "m", 1, 2)],
                                 "Customer_ID string, orders_count bigint, days_between_orders double, "
                                 "gender string, churn int, fold int")

    def names(pre: P.FittedPreprocessor) -> list[str]:
        return [r["name"] for r in pre.names(spark).orderBy("position").collect()]

    assert names(P.fit_preprocessor(rows)) == ["orders_count", "days_between_orders", "gender=f", "gender=m"]
    assert names(P.fit_preprocessor(rows, numeric=[])) == ["gender=f", "gender=m"]


def test_slots_follow_code_points_over_many_parts(spark):
    # Made-up categories, one of them missing in the training rows.
    rows = spark.range(3000).select(F.concat(F.lit("c"), F.col("id")).alias("city"), F.lit("x").alias("gender"))
    pre = P.fit_preprocessor(rows, categorical=["city", "gender"])
    slots = pre.slots(spark).orderBy("position").collect()
    assert [(r["category"], r["slot"], r["position"]) for r in slots] == [
        *((c, i, i) for i, c in enumerate(sorted(f"c{k}" for k in range(3000)))), ("x", 0, 3000)]
    assert {r["slots"] for r in slots if r["feature"] == "city"} == {3000}
    seen, unseen = pre.transform(spark.createDataFrame([("c0", "x"), ("new", None)], "city string, gender string")).orderBy(
        "city").collect()
    assert (seen["features"].size, list(seen["features"].indices)) == (3001, [0, 3000])
    assert list(unseen["features"].indices) == [3000]


def test_orders_without_dates_give_no_recency(spark):
    orders = spark.createDataFrame([("a", None)], "Customer_ID string, Date timestamp_ntz")
    assert S.customer_recency(orders, S.resolve_anchors(orders, 60)).count() == 0
