"""Retention operators against brute-force statements, and snapshots of several cutoffs at once."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from lapsewise.operators import retention as R
from lapsewise.operators import snapshot as S
from lapsewise.sources.csv_files import read_transactions_csv, skipped_csv_lines
from lapsewise.sources.tables import transactions
from tests.frames import assert_same_rows

START = dt.datetime(2023, 1, 5)
DAYS_60 = dt.timedelta(days=60)


@pytest.fixture(scope="module")
def orders():
    """Made-up order lines of customers with long silences, repeated rows and nulls."""
    draw = random.Random(11)
    rows = [(f"c{draw.randrange(9)}", f"o{draw.randrange(60)}",
             START + dt.timedelta(hours=draw.choice([draw.randrange(24 * 300), 48])), 2.5) for _ in range(90)]
    return rows + rows[:5] + [(None, "o1", START, 1.0), ("c1", "o2", None, 1.0), ("c99", None, START, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "Customer_ID string, Order_ID string, Date timestamp_ntz, Total_Amount double")


def times_of(rows):
    times = {}
    for customer, _, date, _ in rows:
        if customer and date:
            times.setdefault(customer, set()).add(date)
    return {c: sorted(t) for c, t in times.items()}


def test_repurchase_survival(spark, orders):
    times = times_of(orders)
    end = max(max(t) for t in times.values())
    spells = [((b or end) - a, b is not None) for t in times.values() for a, b in zip(t, t[1:] + [None])]
    share = 1.0
    got = R.repurchase_survival(frame(spark, orders)).orderBy("day").collect()
    assert len(got) == max(s.days for s, _ in spells) + 1
    for day, row in enumerate(got):
        at_risk = sum(s.days >= day for s, _ in spells)
        returned = sum(s.days == day and again for s, again in spells)
        share *= 1 - returned / at_risk
        assert tuple(row)[:3] == (day, at_risk, returned) and math.isclose(row["silent_share"], share, abs_tol=1e-9)
    assert R.repurchase_survival(frame(spark, [])).count() == 0


def test_retention_dashboard(spark, orders):
    times = times_of(orders)
    end = max(max(t) for t in times.values())
    got = R.retention_dashboard(frame(spark, orders)).orderBy("month").collect()
    assert [r["month"].month for r in got] == list(range(1, end.month + 1))
    for r in got:
        inside = lambda d: (d.year, d.month) == (r["month"].year, r["month"].month)
        first = {c: next(d for d in t if inside(d)) for c, t in times.items() if any(map(inside, t))}
        before = {c: max((d for d in times[c] if d < f), default=None) for c, f in first.items()}
        lapsed = {c for c, t in times.items() for d in t
                  if inside(d + DAYS_60) and d + DAYS_60 <= end and not any(d < e <= d + DAYS_60 for e in t)}
        lines = [x for x in orders if x[0] and x[2] and inside(x[2])]
        assert (r["active"], r["lapsed"]) == (len(first), len(lapsed))
        assert r["new_customers"] == sum(b is None for b in before.values())
        assert r["retained"] == sum(b is not None and first[c] - b <= DAYS_60 for c, b in before.items())
        assert r["active"] == r["new_customers"] + r["retained"] + r["reactivated"]
        assert r["orders"] == len({x[1] for x in lines} - {None})
        assert math.isclose(r["spend"], sum(x[3] or 0 for x in lines))
    assert R.retention_dashboard(frame(spark, [])).count() == 0


def test_snapshots_at_equal_single_snapshots(spark, data_root):
    tx = transactions(spark, f"{data_root}/sf0.001")
    cutoffs = [dt.datetime(2023, 6, 1), dt.datetime(2023, 12, 1)]
    every = S.snapshots_at(tx, cutoffs).toPandas()
    for cutoff in cutoffs:
        alone = S.customer_snapshot(tx, S.resolve_anchors(tx, 60, cutoff)).toPandas()
        assert_same_rows(every[every.cutoff == cutoff].drop(columns="cutoff"), alone)


def test_drift_of_equal_and_of_moved_snapshots(spark, data_root):
    tx = transactions(spark, f"{data_root}/sf0.001")
    snap = S.customer_snapshot(tx, S.resolve_anchors(tx)).drop("churn").cache()
    same = R.feature_drift(snap, snap).collect()
    assert len(same) == 19 and all(r["distance"] == 0 and r["training_nulls"] == r["current_nulls"] for r in same)
    moved = {r["feature"]: r for r in R.feature_drift(snap, snap.selectExpr(
        "* except (recency_days, city, age)", "recency_days + 1000 as recency_days", "'elsewhere' as city",
        "cast(null as double) as age")).collect()}
    assert moved["recency_days"]["distance"] == moved["city"]["distance"] == 1
    assert moved["age"]["distance"] is None and moved["age"]["current_nulls"] == 1


def test_csv_files_with_other_columns(spark, tmp_path):
    names = "Order_ID,Date,Customer_ID,Age,Gender,City,Unit_Price,Quantity,Discount_Amount,Total_Amount".split(",")
    (tmp_path / "more.csv").write_text("\n".join([",".join(["Campaign", *names]), "x,o1,2023-01-02,c1,30,,,5,1,0,5", "a,b"]))
    (tmp_path / "less.csv").write_text("\n".join([",".join(names[:9]), "o2,2023-01-02,c1,31,,,5,1,0"]))
    (tmp_path / "none.csv").write_text("o3,2023-01-02\n")
    rows = read_transactions_csv(spark, str(tmp_path)).orderBy("Order_ID").collect()
    assert [(r["Order_ID"], r["Age"], r["Total_Amount"]) for r in rows] == [("o1", 30, 5.0), ("o2", 31, None)]
    skipped = {r["file_name"].rsplit("/")[-1]: (r["lines"], r["skipped"]) for r in
               skipped_csv_lines(spark, str(tmp_path)).collect()}
    assert skipped == {"more.csv": (2, 1), "less.csv": (1, 0), "none.csv": (1, 1)}


def test_csv_headers_are_first_lines(spark, tmp_path):
    # Made-up files: few known columns in one, none in the other, and a header that comes again.
    (tmp_path / "few.csv").write_text("\ufeffShop,Order_ID,City\r\nx,o1,Rome\r\n\r\nShop,Order_ID,City\r\ny,o2,\r\n", "utf-8")
    (tmp_path / "none.csv").write_text("a,b\nc,d\n", "utf-8")
    rows = read_transactions_csv(spark, str(tmp_path)).orderBy("Order_ID").collect()
    assert [(r["Order_ID"], r["City"], r["Age"]) for r in rows] == [("o1", "Rome", None), ("o2", None, None)]
    assert {r["file_name"].rsplit("/", 1)[1]: (r["lines"], r["skipped"]) for r in
            skipped_csv_lines(spark, str(tmp_path)).collect()} == {"few.csv": (2, 0), "none.csv": (2, 2)}
