"""Comparing query results with expected rows, as multisets with a float tolerance."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["transactions", "order_exports", "export_files", "model_runs", "score_log"]


def duck_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, float)
                 else (False, "float", round(v, 6)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Rows of ``actual`` equal rows of ``expected`` as multisets (columns by name)."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, f"columns differ: {list(actual.columns)} vs {cols}"
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(cols, ra, re_):
            assert _close(x, y, rel), f"row {i} column {c}: {x!r} vs {y!r}\nactual {ra}\nexpected {re_}"
