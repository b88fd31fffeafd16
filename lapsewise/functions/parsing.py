"""Parsing delimited text lines into typed values, entirely with JVM expressions.

The rules follow what a pandas CSV load of an order export accepts: a field
equal to one of the common null tokens is missing; integers may carry an
all-zero fraction (``30.0``); dates are ``YYYY-MM-DD`` optionally followed by a
time after a space or ``T`` and must be real calendar times; booleans are
``true``/``false`` in any case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values a pandas CSV load treats as missing (its default NA tokens).
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# A comma is a separator when an even number of double quotes follows it on the
# line, i.e. it lies outside quotes. Possessive quantifiers keep this linear.
_SEPARATOR = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
_INT = r"^[+-]?[0-9]+(\.0+)?\z"
_DOUBLE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    """Drop a leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(line, "^\ufeff", "")


def split_fields(line: Column) -> Column:
    """Split a line at commas outside double quotes; unquote quoted fields.

    A field wrapped in double quotes loses them and each doubled quote inside
    becomes one. Empty fields are kept, so ``a,,b`` has three fields.
    """
    raw = F.split(line, _SEPARATOR, -1)
    return F.transform(raw, _unquote)


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, 2, 1_000_000_000), r'"\z', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)


def null_if_token(value: Column) -> Column:
    """NULL when the field is one of :data:`NULL_TOKENS`."""
    return F.when(~value.isin(NULL_TOKENS), value)


def parse_as(value: Column, dtype: T.DataType) -> Column:
    """Parse a non-token text field into ``dtype``; NULL when it does not parse."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.IntegerType):
        digits = F.regexp_replace(value, r"\.0+$", "")
        return F.when(value.rlike(_INT), digits.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return F.when(value.rlike(_DOUBLE), value.try_cast("double"))
    if isinstance(dtype, T.BooleanType):
        low = F.lower(value)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, T.TimestampNTZType):
        text = F.regexp_replace(value, "T", " ")
        text = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
        return F.when(value.rlike(_DATE), text.try_cast("timestamp_ntz"))
    raise TypeError(f"no parser for {dtype}")
