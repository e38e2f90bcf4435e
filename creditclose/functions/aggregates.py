"""Aggregates that Spark partially computes before the shuffle, so skewed groups add no cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnull,
    lit,
    negative,
    struct,
    when,
    xxhash64,
)

from creditclose.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(28,2)"


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    filtered_amount = amount if where is None else when(where, as_column(amount))
    return coalesce(F.sum(filtered_amount), lit(0)).cast(MONEY_TYPE)


def sum_counts(count: ColumnOrName, where: Column | None = None) -> Column:
    """Return the sum of partial counts, or 0 if there are none."""
    filtered_count = count if where is None else when(where, as_column(count))
    return coalesce(F.sum(filtered_count), lit(0))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a null-aware row hash, cast to decimal so that it can be summed without overflow."""
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)")


def fingerprint(digest: ColumnOrName) -> Column:
    """Return an order-independent checksum string that changes on any insert, update or delete."""
    return coalesce(F.sum(digest), lit(0)).cast("string")


def sortable_struct(
    sort_keys: Sequence[ColumnOrName], payload_columns: Sequence[str] = ()
) -> Column:
    """Build a struct that sorts by ``sort_keys``, ascending with nulls last.

    Its ``min`` over a group returns the group's first row, with all fields from that same row.
    Columns named in ``sort_keys`` or ``payload_columns`` become struct fields, and
    ``payload_columns`` also break any remaining ties.
    """
    sort_key_names = {key for key in sort_keys if isinstance(key, str)}
    sort_fields = [field for key in sort_keys for field in (isnull(key), key)]
    return struct(
        *sort_fields, *(name for name in payload_columns if name not in sort_key_names)
    )


def highest(number: ColumnOrName) -> Column:
    """Return a ``sortable_struct`` sort key that orders numbers descending."""
    return negative(number)


def latest_first(timestamp: ColumnOrName) -> Column:
    """Return a ``sortable_struct`` sort key that orders ``TIMESTAMP_NTZ`` values descending."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - as_column(timestamp)
