"""Conform DataFrames to a common schema, then union and deduplicate them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    named_struct,
)
from pyspark.sql.types import StructType

from creditclose.functions import ColumnOrName
from creditclose.functions.text import TextMatch


def quoted(name: str) -> str:
    """Backtick-quote a column name, since sheet headers may contain dots, spaces or other symbols."""
    return "`" + name.replace("`", "``") + "`"


def project(df: DataFrame, *columns: str, **derived: ColumnOrName) -> DataFrame:
    """Select ``columns``, followed by the ``derived`` columns aliased to their keyword names."""
    return df.select(*columns, *derived.values()).toDF(*columns, *derived)


def conform(
    df: DataFrame,
    mapping: Mapping[str, str],
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select and rename columns by a ``{target: source}`` mapping, and add constant columns.

    A source column may map to several targets.
    """
    renamed = {target: quoted(source) for target, source in mapping.items()}
    literals = {name: lit(value) for name, value in (constants or {}).items()}
    return project(df, **renamed, **literals)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = {field.name: lit(None).cast(field.dataType) for field in schema}
    return project(spark.range(0), **null_columns).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def deduplicate(
    df: DataFrame, text_columns: Sequence[str], text_match: TextMatch
) -> DataFrame:
    """Drop duplicate rows, comparing ``text_columns`` by ``text_match`` and treating nulls as equal.

    Each text column keeps the minimum value in its group, so input order does not matter.
    """
    if text_match is TextMatch.EXACT or not text_columns:
        return df.distinct()
    group_keys = [
        text_match.key(name) if name in text_columns else name for name in df.columns
    ]
    min_values = [F.min(name).alias(name) for name in text_columns]
    return df.groupBy(*group_keys).agg(*min_values).select(*df.columns)


def count_differences(**versions: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between versions, with a count column per version."""
    tagged_df = union_by_name(
        df.withColumn("_version", lit(name)) for name, df in versions.items()
    )
    counts = [count_if(col("_version") == name).alias(name) for name in versions]
    counts_df = tagged_df.groupBy(*tagged_df.columns[:-1]).agg(*counts)
    return counts_df.filter(least(*versions) != greatest(*versions))


def unpivot_values(
    values_by_label: Mapping[str | int, Sequence[ColumnOrName]], *column_names: str
) -> Column:
    """Generate one row per label, with the label and then its values aliased to ``column_names``."""
    structs = []
    for label, values in values_by_label.items():
        fields = zip(column_names, [lit(label), *values], strict=True)
        structs.append(
            named_struct(*(x for name, value in fields for x in (lit(name), value)))
        )
    return inline(array(*structs))
