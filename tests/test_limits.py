"""Columns that may not become features, and horizons that the dashboard cannot show."""

from __future__ import annotations

import pytest

from lapsewise.operators.preprocess import numeric_features
from lapsewise.operators.retention import retention_dashboard


def test_what_decides_the_label_is_no_feature(spark):
    rows = spark.createDataFrame([("a", 1.0, 2, 60, 0.5)],
                                 "Customer_ID string, total_spend double, lookahead_rows long, horizon_days int, added double")
    assert numeric_features(rows) == ["total_spend", "added"]


def test_dashboard_rejects_short_horizons(spark):
    orders = spark.createDataFrame([], "Customer_ID string, Order_ID string, Date timestamp_ntz, Total_Amount double")
    with pytest.raises(ValueError):
        retention_dashboard(orders, horizon_days=30)
