"""Physical plans: no Python UDFs in the hot path, filters reach the scan, no global windows."""

from __future__ import annotations

import re

from lapsewise.operators import scores as SC
from lapsewise.operators import snapshot as S
from lapsewise.sources.tables import model_runs, score_log, transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_plan(spark, data_root):
    tx = transactions(spark, f"{data_root}/sf0.01")
    plan = _plan(S.customer_snapshot(tx, S.resolve_anchors(tx, 60)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(Date", plan)
    assert "Window" not in plan


def test_backtest_labels_plan(spark, data_root):
    d = f"{data_root}/sf0.01"
    df = SC.scored_rows(score_log(spark, d), model_runs(spark, d), transactions(spark, d), ("City",))
    plan = _plan(df)
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    # Order lines are read with only the columns labels and segments need (time, customer, city).
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    line_scans = [s for s in scans if "Date#" in s]
    assert line_scans and all(len(s.split(",")) <= 3 for s in line_scans)
