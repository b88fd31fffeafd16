"""Column expressions shared by the operators. All run inside the JVM (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_interval(days: int | Column) -> Column:
    """A day-time interval of ``days`` whole days (exact 24-hour periods)."""
    if isinstance(days, Column):
        return F.make_dt_interval(days)
    return F.expr(f"INTERVAL {int(days)} DAYS")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from ``start`` to ``end`` (23:00 to 01:00 two days later is 1)."""
    elapsed = col_or_name(end) - col_or_name(start)
    return F.extract(F.lit("DAY"), elapsed).cast("int")


def safe_divide(numerator: Column, denominator: Column, default: float | None = 0.0) -> Column:
    """numerator / denominator as double, ``default`` when the denominator is 0 or NULL."""
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))


def mode_of(c: Column | str) -> Column:
    """Most frequent non-null value; ties go to the smallest value (code point order)."""
    return F.mode(col_or_name(c), True)


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive ``datetime`` (no time-zone conversion).

    Being a literal it is constant-folded and can be pushed into Parquet scans.
    """
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def fractional_days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed days from ``start`` to ``end`` to the microsecond, independent of time zone."""
    i = col_or_name(end) - col_or_name(start)
    seconds = (F.extract(F.lit("DAY"), i).cast("double") * 86400.0
               + F.extract(F.lit("HOUR"), i).cast("double") * 3600.0
               + F.extract(F.lit("MINUTE"), i).cast("double") * 60.0
               + F.extract(F.lit("SECOND"), i).cast("double"))
    return seconds / 86400.0
