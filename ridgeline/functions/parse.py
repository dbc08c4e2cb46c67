"""Lenient parsing of numbers held as text, as they arrive from CSV files.

Under ANSI mode a plain cast raises on bad input. These expressions instead
give NULL for anything that is not a decimal number ('', 'NA', 'x', NULL), so
one malformed field never fails a load. They are pure Catalyst expressions and
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounded by
# optional white space: '72', ' 72.5', '-0.5', '.5', '8123.0', '1e3'.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lenient_double(col: Column | str) -> Column:
    """Text to double; NULL for NULL, empty, 'NA' or any other non-number."""
    c = _as_column(col)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def lenient_int(col: Column | str) -> Column:
    """Text to int, truncating toward zero ('8123.0' -> 8123, '12.7' -> 12).

    NULL for non-numbers and for values outside the int range.
    """
    return lenient_double(col).try_cast("int")


def calendar_date(col: Column | str) -> Column:
    """Text such as '2021-03-09' to a date; NULL for any other text or a day that never was."""
    c = _as_column(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date"))


def utc_date(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_as_column(time)) / 86400).cast("int"))


def month_number(date: Column) -> Column:
    """Months since the year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def truncate_to_long(col: Column | str) -> Column:
    """A number truncated toward zero to a whole number (72.9 -> 72, -2.7 -> -2)."""
    return _as_column(col).try_cast("long")
