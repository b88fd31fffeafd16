"""A plain-Python statement of the export parsing and validation rules, for tests.

It walks each line character by character, so it checks the Spark expressions
(regex split, try_cast) against an independent formulation.
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

NULL_TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
TYPES = {
    "Order_ID": "str", "Date": "ts", "Customer_ID": "str", "Age": "int", "Gender": "str",
    "City": "str", "Product_Category": "str", "Unit_Price": "float", "Quantity": "int",
    "Discount_Amount": "float", "Total_Amount": "float", "Payment_Method": "str",
    "Device_Type": "str", "Session_Duration_Minutes": "float", "Pages_Viewed": "int",
    "Is_Returning_Customer": "bool", "Delivery_Time_Days": "int", "Customer_Rating": "int",
}
NAMES = list(TYPES)


def split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def parse(value: str, kind: str):
    """Parsed value, or the marker ``ERROR``."""
    if kind == "str":
        return value
    if kind == "int":
        if not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", value):
            return ERROR
        n = int(value.split(".")[0])
        return n if -2**31 <= n < 2**31 else ERROR
    if kind == "float":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", value):
            return ERROR
        return float(value)
    if kind == "bool":
        low = value.lower()
        return {"true": True, "false": False}.get(low, ERROR)
    if kind == "ts":
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?", value)
        if not m:
            return ERROR
        try:
            parts = [int(x) if x else 0 for x in m.groups()]
            return dt.datetime(*parts)
        except ValueError:
            return ERROR
    raise ValueError(kind)


ERROR = object()


def validate(lines: pd.DataFrame, listed: set[str] | None) -> list[dict]:
    """One dict per data line: file_name, line_no, line, fields_ok, values, errors, reason."""
    headers = {}
    for r in lines.itertuples(index=False):
        if r.line_no == 1:
            text = r.line[:-1] if r.line.endswith("\r") else r.line
            headers[r.file_name] = split(text.lstrip("﻿") if text.startswith("﻿") else text)
    out = []
    for r in lines.itertuples(index=False):
        if listed is not None and r.file_name not in listed:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text == "":
            continue
        fields = split(text)
        header = headers.get(r.file_name)
        ok = header is not None and len(fields) == len(header)
        values, errors = {}, 0
        for name, kind in TYPES.items():
            raw = None
            if header is not None and name in header:
                i = header.index(name)
                raw = fields[i] if i < len(fields) else None
            if raw is None or raw in NULL_TOKENS:
                values[name] = None
                continue
            v = parse(raw, kind)
            if v is ERROR:
                values[name] = None
                errors += 1
            else:
                values[name] = v
        if not ok:
            reason = "field_count"
        elif errors:
            reason = "parse_error"
        elif values["Order_ID"] is None:
            reason = "missing_order_id"
        else:
            reason = None
        out.append({"file_name": r.file_name, "line_no": r.line_no, "line": r.line, "fields_ok": ok,
                    "values": values, "errors": errors, "reason": reason})
    return out
