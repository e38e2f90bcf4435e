"""Enforce a table's declared schema so that malformed values are never silently cast to null."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, raise_error, when

from creditclose.operators.conform import project, quoted

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
_FRACTIONAL_TYPES = ("float", "double", "decimal")
_DATETIME_TYPES = ("date", "timestamp", "timestamp_ntz")


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


class _Conversion(NamedTuple):
    value: Column
    failed: Column


def enforce_schema(df: DataFrame, table: str, schema: Mapping[str, str]) -> DataFrame:
    """Select the declared columns and cast them to their declared types.

    A missing column or an incompatible type raises ``InputError`` immediately. A value that cannot
    be cast fails the job that reads it, whether or not the session is in ANSI mode.
    """
    if df.dtypes == list(schema.items()):
        return df
    columns = {name: quoted(name) for name in schema}
    for name, conversion in _build_conversions(df, table, schema).items():
        cast_error = raise_error(
            f"{table}.{name} holds a value that is not a {schema[name]}"
        )
        columns[name] = when(conversion.failed, cast_error).otherwise(conversion.value)
    return project(df, **columns)


def validate_casts(df: DataFrame, table: str, schema: Mapping[str, str]) -> None:
    """Raise ``InputError`` if any value cannot be cast. Scans only the columns that need a cast."""
    conversions = _build_conversions(df, table, schema)
    if not conversions:
        return
    failure_counts = df.agg(
        *(count_if(conversion.failed) for conversion in conversions.values())
    ).first()
    errors = [
        f"{table}.{name} holds {count} value(s) that cannot be read as {schema[name]}"
        for name, count in zip(conversions, failure_counts)
        if count
    ]
    if errors:
        raise InputError("; ".join(errors))


def _build_conversions(
    df: DataFrame, table: str, schema: Mapping[str, str]
) -> dict[str, _Conversion]:
    """Build a conversion for each column whose source type differs from its declared type."""
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    conversions = {}
    for name, target_type in schema.items():
        source_type = source_types.get(name)
        if source_type is None:
            raise InputError(f"{table}.{name} is missing; found columns {df.columns}")
        if source_type == target_type:
            continue
        if not _is_convertible(_base_type(source_type), _base_type(target_type)):
            raise InputError(
                f"{table}.{name} is {source_type}, which cannot be read as {target_type}"
            )
        conversions[name] = _convert(
            col(quoted(name)), _base_type(source_type), target_type
        )
    return conversions


def _convert(column: Column, source_type: str, target_type: str) -> _Conversion:
    if (
        source_type in _FRACTIONAL_TYPES
        and _base_type(target_type) not in _FRACTIONAL_TYPES
    ):
        # Spreadsheets store IDs and scores as doubles, which would be formatted as 1.2345678E7.
        value = when(
            column % 1 == 0, column.try_cast("decimal(38,0)").try_cast(target_type)
        )
    else:
        value = column.try_cast(target_type)
    return _Conversion(value, column.isNotNull() & value.isNull())


def _is_convertible(source_type: str, target_type: str) -> bool:
    numeric_types = _INTEGRAL_TYPES + _FRACTIONAL_TYPES
    return (
        source_type in ("void", "string")
        or (source_type in numeric_types and target_type in (*numeric_types, "string"))
        or (source_type in _DATETIME_TYPES and target_type in _DATETIME_TYPES)
    )


def _base_type(dtype: str) -> str:
    return dtype.partition("(")[0]
