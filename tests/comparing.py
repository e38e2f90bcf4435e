"""Compare Spark results with their SQL definitions."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditclose.definitions import build_definition_sql
from creditclose.operators import joins
from creditclose.sources.schemas import SCHEMAS


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(statement))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def as_multiset(df: DataFrame) -> Counter:
    """Collect the DataFrame and count the occurrences of each row."""
    return Counter(map(tuple, df.collect()))


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def split_joins(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and treat every duplicate key on either side of a join as a hot key."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with patch.multiple(
            joins, SAMPLE_FRACTION=1.0, MIN_SAMPLED_ROWS=2, SLICES_PER_TASK=12
        ):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: Path | str) -> None:
    """Assert that the result has the same columns, types and rows as its SQL definition."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, build_definition_sql(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types

    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual_counts, expected_counts = (
        Counter(as_tuples(table.select(exact_columns))) for table in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not (extra or missing), f"surplus {extra}, missing {missing}"

    sort_keys = [(column, "ascending") for column in exact_columns]
    float_rows = (
        as_tuples(table.sort_by(sort_keys).drop_columns(exact_columns))
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*float_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _is_close(found: float | None, wanted: float | None) -> bool:
    if found is None or wanted is None:
        return found is wanted
    return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
