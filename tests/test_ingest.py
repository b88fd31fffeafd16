"""Export ingest: parsing, validation, quarantine, audit, merge and restartable ingest."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from lapsewise.sources import exports as X
from lapsewise.sources.tables import (TRANSACTION_NAMES, export_files, order_exports,
                                      transactions)
from tests import plain_parser as R
from tests.frames import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def _lines(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/order_exports.parquet")


def _manifest(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/export_files.parquet")


def _typed_frame(rows: list[dict], with_errors: bool) -> pd.DataFrame:
    recs = []
    for r in rows:
        rec = {"file_name": r["file_name"], "line_no": r["line_no"], **r["values"]}
        if with_errors:
            rec["parse_errors"] = r["errors"]
        recs.append(rec)
    cols = ["file_name", "line_no", *TRANSACTION_NAMES] + (["parse_errors"] if with_errors else [])
    return pd.DataFrame(recs, columns=cols)


def _expected_upsert(d: str) -> pd.DataFrame:
    manifest = _manifest(d)
    ref = R.validate(_lines(d), set(manifest.file_name))
    order = {f: i for i, f in enumerate(manifest.sort_values(["received_at", "file_name"]).file_name)}
    acc = [r for r in ref if r["reason"] is None]
    last = {}
    for r in acc:
        oid = r["values"]["Order_ID"]
        last[oid] = max(last.get(oid, -1), order[r["file_name"]])
    winners = [r["values"] for r in acc if order[r["file_name"]] == last[r["values"]["Order_ID"]]]
    base = pd.read_parquet(f"{d}/transactions.parquet")
    kept = base[~base.Order_ID.isin(set(last))]
    return pd.concat([kept, pd.DataFrame(winners, columns=TRANSACTION_NAMES)], ignore_index=True)


def test_made_up_lines(spark):
    # Export lines made up for the test: BOM header, carriage returns, quotes, null tokens.
    header = "﻿Order_ID,Date,Customer_ID,Age,Gender,City,Product_Category,Unit_Price,Quantity," \
             "Discount_Amount,Total_Amount,Payment_Method,Device_Type,Session_Duration_Minutes," \
             "Pages_Viewed,Is_Returning_Customer,Delivery_Time_Days,Customer_Rating\r"
    rows = [
        ("f", 1, header),
        ("f", 2, 'O1,2023-01-05T10:11:12,C1 ,30.0,Female,"Ankara, Merkez",Books,1.5,2,0,3,Cash,Mobile,1.0,3,TRUE,2,NA\r'),
        ("f", 3, "\r"),
        ("f", 4, "O2,2023-02-30,C2,31,Male,Bursa,Toys,1,1,0,1,Cash,Mobile,1,1,false,1,5"),
        ("f", 5, "N/A,2023-02-03,C3,31,Male,Bursa,Toys,1,1,0,1,Cash,Mobile,1,1,false,1,5"),
        ("f", 6, "junk line without separators"),
        ("f", 7, 'O4,2023-03-01,C4,,"He said ""hi""",x,y,12,1,0,1,Cash,Tablet,2,2,True,1,1'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    v = {r["line_no"]: r for r in X.validate(lines).collect()}
    assert set(v) == {2, 4, 5, 6, 7}
    assert v[2]["reason"] is None and v[2]["Customer_ID"] == "C1 " and v[2]["Age"] == 30
    assert v[2]["City"] == "Ankara, Merkez" and v[2]["Customer_Rating"] is None
    assert v[2]["Date"] == dt.datetime(2023, 1, 5, 10, 11, 12) and v[2]["Is_Returning_Customer"] is True
    assert v[4]["reason"] == "parse_error" and v[4]["parse_errors"] == 1
    assert v[5]["reason"] == "missing_order_id"
    assert v[6]["reason"] == "field_count"
    assert v[7]["reason"] is None and v[7]["Gender"] == 'He said "hi"' and v[7]["Age"] is None


def test_rejected_lines_splits_each_line_once(spark, data_root):
    d = f"{data_root}/sf0.001"
    rejected = X.rejected_lines(X.validate(order_exports(spark, d), export_files(spark, d)))
    plan = rejected._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2  # data lines and headers


def test_csv_files_round_trip(spark, data_root, tmp_path):
    from lapsewise.sources.csv_files import read_transactions_csv

    d = f"{data_root}/sf0.001"
    tx = transactions(spark, d)
    # Two files with different column orders; empty fields stand for nulls, quotes are doubled.
    half = F.xxhash64("Order_ID", "Date", "Customer_ID") % 2 == 0
    options = {"header": True, "nullValue": "", "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    tx.where(half).write.options(**options).csv(str(tmp_path / "a"))
    reordered = list(reversed(TRANSACTION_NAMES))
    tx.where(~half | half.isNull()).select(*reordered).write.options(**options).csv(str(tmp_path / "b"))
    back = read_transactions_csv(spark, str(tmp_path / "*" / "*.csv"))
    assert_same_rows(back.toPandas(), tx.toPandas())
