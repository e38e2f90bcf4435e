"""DataFrame helpers that let operators add columns while preserving the caller's columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from creditclose.functions import ColumnOrName
from creditclose.operators.joins import Join, salted_join

# Composite key that identifies a document even when ids are null or duplicated.
DOC_KEY_COLUMNS = ("row_hash", "doc_id")


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_bytes() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def doc_key_expressions() -> dict[str, Column]:
    """Return the expression for each column in ``DOC_KEY_COLUMNS``."""
    doc_id = col("doc_id").cast("long")
    return {"row_hash": xxhash64(doc_id, text_bytes()), "doc_id": doc_id}


def document_sort_key(*tiebreakers: str) -> Column:
    """Return a sort key that orders by id (nulls last), then row hash, then ``tiebreakers``."""
    return struct(isnull("doc_id").alias("no_id"), "doc_id", "row_hash", *tiebreakers)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def flatten_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def apply_preserving_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame], **overrides: Column
) -> DataFrame:
    """Apply ``step`` and return its rows with only their original columns and values.

    ``overrides`` replaces existing columns of ``docs`` with expressions over the step's output.
    """
    # Steps never overwrite the text, so omit it from the snapshot to avoid storing it twice.
    temp_name = temp_column_name()
    snapshot_df = docs.withColumn(temp_name, struct("*"))
    snapshot_df = snapshot_df.withColumn(
        temp_name, col(temp_name).withField("text", lit(""))
    )
    restored_row = col(temp_name).withField("text", col("text"))
    for column in overrides.keys() & docs.columns:
        restored_row = restored_row.withField(column, overrides[column])
    return (
        step(snapshot_df).select(restored_row.alias(temp_name)).select(f"{temp_name}.*")
    )


def join_on_doc_key(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df``, which must be unique on ``DOC_KEY_COLUMNS``, onto ``docs``."""
    # Wrap the id in a struct to make the join null-safe.
    key_exprs = doc_key_expressions()
    struct_name = temp_column_name()
    join_keys = [key_exprs["row_hash"], struct(key_exprs["doc_id"].alias("doc_id"))]
    joined = join_lookup_struct(
        docs, join_keys, lookup_df, ["row_hash", struct("doc_id")], struct_name
    )
    new_columns = {
        column: col(struct_name)[column]
        for column in lookup_df.columns
        if column not in DOC_KEY_COLUMNS
    }
    return joined.withColumns(new_columns).drop(struct_name)


def join_lookup_struct(
    docs: DataFrame,
    join_keys: Sequence[Column],
    lookup_df: DataFrame,
    lookup_keys: Sequence[ColumnOrName],
    struct_name: str,
) -> DataFrame:
    """Add the unique matching ``lookup_df`` row as the struct ``struct_name``, or null if none."""
    key_names = [f"key_{i}" for i in range(len(join_keys))]
    left = docs.select("*", *join_keys, col("doc_id"))
    left = left.toDF(*(temp_column_name() for _ in docs.columns), *key_names, "doc_id")
    right = lookup_df.select(*lookup_keys, struct("*")).toDF(*key_names, struct_name)
    joined = salted_join(
        left, Join(right, key_names, unique=True), spread_by=[*key_names, "doc_id"]
    )
    return joined.drop(*key_names, "doc_id").toDF(*docs.columns, struct_name)


def apply_arrow_udf(function: Callable, result_type: str, *columns: Column) -> Column:
    """Apply a row-wise Python function to ``columns`` through an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for offset in range(0, len(arrays[0]), 256):
            values = (array.slice(offset, 256).to_pylist() for array in arrays)
            chunks.append(pa.array(list(map(function, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    # Marked nondeterministic only so the optimiser does not re-evaluate it in downstream filters.
    return arrow_udf(apply, spark_type).asNondeterministic()(*columns)


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a numeric array literal that stays a single plan node regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
