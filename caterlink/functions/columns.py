"""Scalar column functions.

Each helper returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation.  They encode the warehouse's conventions:
business days stored as ``yyyymmdd`` numbers, ISO date text in the feeds,
null-as-empty concatenation and run stamps written on a 12-hour clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "as_timestamp", "as_date", "day_id", "day_id_of", "business_day", "parse_run_timestamp",
    "parse_date", "format_date", "days_before", "midnight_days_before", "concat_null_as_empty",
    "dept_cafe_number", "status_like", "number_to_text", "decode", "first_error",
    "trimmed", "whole_number_text",
]


def as_timestamp(value) -> _dt.datetime:
    """Python ``datetime`` from a ``datetime``, ``date`` or ISO text."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def as_date(value) -> _dt.date:
    """Python ``date`` from a ``date``, ``datetime`` or ISO text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def day_id(value) -> int:
    """The ``yyyymmdd`` number of a calendar date (Python side, for literals)."""
    d = as_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def day_id_of(col) -> Column:
    """The ``yyyymmdd`` number of a date column."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("bigint")


def business_day(col="day_dw_id") -> Column:
    """The calendar date spelled by a ``yyyymmdd`` day id; null when it spells none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.lpad(c.cast("string"), 8, "0"), "yyyyMMdd")


def parse_run_timestamp(col) -> Column:
    """Parse a run stamp such as ``2025/6/1:3:05:00PM`` (12-hour clock)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_timestamp_ntz(c, F.lit("yyyy/M/d:h:m:sa"))


def parse_date(col, sep: str = "/") -> Column:
    """Parse ``yyyy/mm/dd`` (or ``yyyy-mm-dd`` with ``sep='-'``), padded or not."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c, f"yyyy{sep}M{sep}d")


def format_date(col, pattern: str = "yyyy-MM-dd") -> Column:
    """Date or time as text; ISO ``yyyy-MM-dd`` by default."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, pattern)


def days_before(col, n: int) -> Column:
    """Midnight ``n`` days before the day of ``col``, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(F.to_date(c), n)


def midnight_days_before(as_of, n: int) -> _dt.datetime:
    """Midnight ``n`` days before the day of ``as_of`` (Python side, for literals)."""
    d = as_date(as_of) - _dt.timedelta(days=n)
    return _dt.datetime(d.year, d.month, d.day)


def concat_null_as_empty(*cols) -> Column:
    """Concatenate, reading a null as the empty string."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.concat_ws("", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def dept_cafe_number(col) -> Column:
    """The first six characters when all six are ASCII digits, else null."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 6)
    return F.when(head.rlike("^[0-9]{6}$"), head)


def status_like(col, pattern: str, negate: bool = False) -> Column:
    """Case-sensitive ``LIKE`` (or ``NOT LIKE``); null stays null, so it fails both."""
    c = F.col(col) if isinstance(col, str) else col
    test = c.like(pattern)
    return ~test if negate else test


def number_to_text(col) -> Column:
    """A whole number as unpadded text (``12``, never ``12.00`` or ``000012``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("bigint").cast("string")


def decode(col, cases: dict, default=None) -> Column:
    """``DECODE``: the value paired with the first equal case, else ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for when_value, then_value in cases.items():
        then_col = then_value if isinstance(then_value, Column) else F.lit(then_value)
        expr = (F.when(c == F.lit(when_value), then_col) if expr is None
                else expr.when(c == F.lit(when_value), then_col))
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)


def first_error(errors_col) -> Column:
    """The first element of an array of error structs, or null."""
    c = F.col(errors_col) if isinstance(errors_col, str) else errors_col
    return F.try_element_at(c, F.lit(1))


def trimmed(col) -> Column:
    """Text with surrounding spaces removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def whole_number_text(col) -> Column:
    """A trimmed text that is a whole decimal integer, as ``bigint``; else null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast("bigint"))
