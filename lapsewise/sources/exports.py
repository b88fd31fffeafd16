"""Landed CSV order exports: header matching, typed parsing and validation.

``order_exports`` holds the physical lines of export files (file_name, line_no,
line). Line 1 of a file is its header and names the 18 transaction columns in
any order, so every data line is read through its own file's header. A data
line is any other line that is not empty once one trailing carriage return is
dropped.

Validation gives every data line exactly one outcome: accepted, or rejected
with the first failing reason of

* ``field_count`` - the field count differs from the header's;
* ``parse_error`` - a non-null field does not parse as its column's type;
* ``missing_order_id`` - Order_ID is null, though the header names it.

Headers may have gained or lost columns: other names are ignored, missing ones are NULL, and
neither rejects a line. :func:`file_layouts` reports both for each file.

Plan. Headers are one row per file; the join that attaches them to lines is a
plain equi-join so adaptive execution broadcasts them when the file list is
small, and splits the partition of a very large file if it is skewed. Parsing
is a projection of built-in expressions (split, regex, try_cast) with no UDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.functions.parsing import (null_if_token, parse_as, split_fields, strip_bom,
                                         strip_line_end)
from lapsewise.sources.tables import TRANSACTION_COLUMNS, TRANSACTION_NAMES

REASONS = ("field_count", "parse_error", "missing_order_id")


def export_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields (BOM and trailing carriage return dropped)."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(strip_bom(strip_line_end(F.col("line")))).alias("_header"))
    return header


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than line 1 that are non-empty after dropping a trailing carriage return."""
    text = strip_line_end(F.col("line"))
    return lines.where((F.col("line_no") != 1) & (text != "")).select(
        "file_name", "line_no", "line", text.alias("_text"))


def parse_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse every data line through its file's header, which is among ``lines`` or in ``headers``.

    Output: file_name, line_no, line (raw), field_count_ok, names_order_id (whether the
    header does), the 18 typed transaction columns and parse_errors (non-null fields that
    failed their type).
    """
    names = F.array(*[F.lit(n) for n in TRANSACTION_NAMES])
    headers = export_headers(lines if headers is None else headers).select(
        "file_name", F.size("_header").alias("_width"), F.array_contains("_header", "Order_ID").alias("names_order_id"),
        F.transform(names, lambda n: F.array_position("_header", n).cast("int")).alias("_places"))
    joined = computed_once(data_lines(lines).join(headers, "file_name", "left"), _fields=split_fields(F.col("_text")))
    count_ok = F.coalesce(F.size("_fields") == F.col("_width"), F.lit(False))
    keyed = joined.withColumn("field_count_ok", count_ok)
    return typed_fields(keyed, ["file_name", "line_no", "line", "field_count_ok", "names_order_id"])


def computed_once(df: DataFrame, **columns: F.Column) -> DataFrame:
    """``df`` with further columns that later filters read instead of computing them again.

    Spark moves a filter below the projection that a column comes from and repeats the column's
    expression there for every mention, and so on down through nested ones. It does not do so for
    the output of a generator, which here makes one row of each.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def typed_fields(df: DataFrame, keep: list[str]) -> DataFrame:
    """The 18 typed transaction columns and ``parse_errors`` from ``_fields`` and their ``_places``.

    Each parsing rule appears once per type, not once per column, which keeps
    the generated code small: the 18 raw fields are picked through the header
    into one array, each type's fields are parsed by one lambda, and the error
    count compares non-null raw and parsed values per type.
    """
    picked = F.transform("_places", lambda at: F.when(at > 0, F.try_element_at("_fields", at)))
    raw = computed_once(df, _raw=F.transform(picked, null_if_token)).select(*keep, "_raw")
    index = {name: i for i, name in enumerate(TRANSACTION_NAMES)}
    groups: dict[str, list[tuple[str, T.DataType]]] = {}
    for name, dtype in TRANSACTION_COLUMNS:
        groups.setdefault(dtype.simpleString(), []).append((name, dtype))
    parsed_cols, errors = {}, []
    for key, members in groups.items():
        dtype = members[0][1]
        raw_group = F.array(*[F.col("_raw")[index[n]] for n, _ in members])
        parsed_cols[f"_p_{key}"] = F.transform(raw_group, _parser(dtype))
        errors.append(F.size(F.filter(raw_group, lambda v: v.isNotNull()))
                      - F.size(F.filter(F.col(f"_p_{key}"), lambda v: v.isNotNull())))
    typed = computed_once(raw, **parsed_cols)
    parse_errors = errors[0]
    for e in errors[1:]:
        parse_errors = parse_errors + e
    by_name = {name: F.col(f"_p_{key}")[j].alias(name)
               for key, members in groups.items() for j, (name, _) in enumerate(members)}
    return typed.select(*keep, *[by_name[n] for n in TRANSACTION_NAMES],
                        parse_errors.cast("int").alias("parse_errors"))


def _parser(dtype: T.DataType):
    """A one-argument lambda parsing a text value into ``dtype``."""
    return lambda v: parse_as(v, dtype)


def csv_scan(lines: DataFrame) -> DataFrame:
    """Typed rows of data lines whose field count equals their header's."""
    parsed = parse_lines(lines)
    return parsed.where(F.col("field_count_ok")).select(
        "file_name", "line_no", *TRANSACTION_NAMES, "parse_errors")


def validate(lines: DataFrame, manifest: DataFrame | None = None, headers: DataFrame | None = None) -> DataFrame:
    """Parsed data lines with ``reason`` (NULL when accepted), for listed files only.

    ``headers`` holds the header lines where they are kept apart from ``lines``.
    """
    if manifest is not None:
        lines = lines.join(manifest.select("file_name"), "file_name", "left_semi")
    parsed = parse_lines(lines, headers)
    reason = (F.when(~F.col("field_count_ok"), F.lit("field_count"))
              .when(F.col("parse_errors") > 0, F.lit("parse_error"))
              .when(F.col("names_order_id") & F.col("Order_ID").isNull(), F.lit("missing_order_id")))
    return parsed.withColumn("reason", reason)


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Accepted lines as typed rows: file_name, line_no and the 18 transaction columns."""
    return validated.where(F.col("reason").isNull()).select("file_name", "line_no", *TRANSACTION_NAMES)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """The quarantine: file_name, line_no, reason and the raw line as stored."""
    return validated.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def file_layouts(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """(file_name, missing, additional) per listed file: transaction columns that its header lacks, and others."""
    names = F.array(*[F.lit(n) for n in TRANSACTION_NAMES])
    return export_headers(lines).join(manifest.select("file_name"), "file_name", "left_semi").select(
        "file_name", F.array_except(names, "_header").alias("missing"), F.array_except("_header", names).alias("additional"))


def file_audit(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reconcile the manifest with landed lines: arrival, data lines, accepted, rejected.

    One row per manifest file; files that never arrived have zero counts.
    """
    arrived = lines.groupBy("file_name").agg(F.lit(True).alias("arrived"))
    counts = validate(lines, manifest).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    out = manifest.join(arrived, "file_name", "left").join(counts, "file_name", "left")

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "file_name", "received_at", F.coalesce(F.col("arrived"), F.lit(False)).alias("arrived"),
        zero("data_lines"), zero("accepted"), zero("rejected"), "declared_rows",
        (F.col("declared_rows") == F.coalesce(F.col("data_lines"), F.lit(0))).alias("declared_matches"))
