"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import pandas as pd

from lapsewise.plans import snapshot_jobs as sn


def test_customers_by_city_within_five_percent(spark, data_root):
    d = f"{data_root}/odd"
    tx = pd.read_parquet(f"{d}/transactions.parquet")
    exact = tx[tx.City.notna()].groupby("City").Customer_ID.nunique()
    got = sn.approx_customers_by_city(spark, d).toPandas().set_index("City").approx_customers
    assert set(got.index) == set(exact.index)
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n
