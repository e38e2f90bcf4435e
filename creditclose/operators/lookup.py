"""Enrich rows and fill their missing values from lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from creditclose.functions import ColumnOrName
from creditclose.functions.aggregates import sortable_struct
from creditclose.operators.conform import project
from creditclose.operators.joins import Join, salted_join


def as_lookup(
    df: DataFrame, keys: Mapping[str, ColumnOrName], columns: Sequence[str], prefix: str
) -> DataFrame:
    """Build a lookup table of join keys, prefixed columns and a ``<prefix>_found`` flag.

    After a left join, the flag distinguishes a matched row with null values from an unmatched row.
    """
    prefixed_cols = {f"{prefix}_{name}": name for name in columns}
    return project(df, **keys, **prefixed_cols, **{f"{prefix}_found": lit(True)})


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the ``columns`` of each key's first row by ``order_by``, plus per-key ``aggregates``.

    All values come from the same row, and nulls sort last. Unlike a ranking window, this
    aggregates map-side first, so the rows of a hot key are never gathered in a single task.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = df.groupBy(*keys).agg(
        F.min(sortable_struct(order_by, columns)).alias("_first"), *agg_exprs
    )
    return grouped.select(*keys, *(f"_first.{name}" for name in columns), *aggregates)


def fill_missing(df: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Coalesce each ``{target: fallback}`` column pair, preserving the target's type."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(name, fallback).cast(dtypes[name])
            for name, fallback in fallbacks.items()
        }
    )


def join_first_donor(
    target: DataFrame,
    donors: DataFrame,
    on: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Add the first matching donor's columns as ``donor_*``, without changing the row count."""
    first_donors = first_per_key(donors, on, order_by, columns)
    lookup_df = as_lookup(first_donors, {name: name for name in on}, columns, "donor")
    return salted_join(target, Join(lookup_df, on, unique=True))
