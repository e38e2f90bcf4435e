"""Convert month-ends between dates, yyyyMMdd ledger keys and MMddyy review list suffixes.

The column functions use integer arithmetic instead of date parsing, so invalid keys never raise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    date_add,
    date_format,
    dayofmonth,
    last_day,
    lit,
    month,
    substring,
    to_date,
    when,
    year,
)

from creditclose.functions import ColumnOrName, as_column

# Suffixes have a two-digit year, so only this century is supported.
FIRST_YEAR = 2000
LAST_YEAR = 2099

# The last day of every month except February, as MMdd.
_FIXED_MONTH_ENDS = (131, 331, 430, 531, 630, 731, 831, 930, 1031, 1130, 1231)


def to_date_key(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def from_date_key(date_key: int) -> date:
    return date(date_key // 10_000, date_key // 100 % 100, date_key % 100)


def to_suffix(day: date) -> str:
    return f"{day:%m%d%y}"


def is_month_end(date_key: ColumnOrName) -> Column:
    """Whether the key spells the last day of a month in the supported years."""
    key = as_column(date_key)
    february_end = when(_int_div(key, 10_000) % 4 == 0, 229).otherwise(228)
    in_range = key.between(FIRST_YEAR * 10_000, LAST_YEAR * 10_000 + 1231)
    return in_range & (key % 10_000).isin(*_FIXED_MONTH_ENDS, february_end)


def suffix_to_date_key(suffix: ColumnOrName) -> Column:
    """Convert a suffix to a date key (not necessarily a month-end), or null if not six digits."""
    suffix_col = as_column(suffix)
    digits = concat(lit("20"), substring(suffix_col, 5, 2), substring(suffix_col, 1, 4))
    return when(suffix_col.rlike(r"\A[0-9]{6}\z"), digits.try_cast("int"))


def suffix_to_month_end(suffix: ColumnOrName) -> Column:
    """Convert a suffix to a date key, or null if it is not a valid month-end."""
    date_key = suffix_to_date_key(suffix)
    return when(is_month_end(date_key), date_key)


def date_key_to_suffix(date_key: ColumnOrName) -> Column:
    """Format a month-end date key as an MMddyy suffix."""
    return date_format(month_end_date(date_key), "MMddyy")


def month_index(date_key: ColumnOrName) -> Column:
    """Count months since January of ``FIRST_YEAR``, so consecutive month-ends differ by one."""
    key = as_column(date_key)
    return (
        (_int_div(key, 10_000) - FIRST_YEAR) * 12 + _int_div(key, 100) % 100 - 1
    ).cast("int")


def month_end_date(date_key: ColumnOrName) -> Column:
    """Return the last day of the date key's month as a date."""
    return last_day(
        add_months(to_date(lit(f"{FIRST_YEAR}-01-01")), month_index(date_key))
    )


def next_month_end(date_key: ColumnOrName) -> Column:
    """Return the date key of the next calendar month-end."""
    return date_to_key_column(last_day(date_add(month_end_date(date_key), 1))).cast(
        "int"
    )


def date_to_key_column(date_col: ColumnOrName) -> Column:
    """Convert a date column to a numeric yyyyMMdd date key."""
    return (
        year(date_col).cast("long") * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col)
    )


def is_known_date(date_col: ColumnOrName) -> Column:
    """Check whether a date is after the sentinel value that source systems use for "unknown"."""
    return as_column(date_col) > to_date(lit("1900-01-01"))


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
