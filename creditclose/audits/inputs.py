"""Input validation checks to run before a month-end close."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, substring

from creditclose.functions import periods
from creditclose.functions.aggregates import sum_counts
from creditclose.functions.credit import RATIO_RANGE, SCORE_RANGE
from creditclose.operators.conform import unpivot_values, union_by_name
from creditclose.plans.reviews import read_review_entries
from creditclose.plans.scope import is_reported
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.schemas import CLOSE_INPUTS, REVIEW_LISTS, SCHEMAS

# Leading and trailing whitespace commonly found in spreadsheet values.
_PADDING_CHARS = (" ", "\t", "\N{NO-BREAK SPACE}")

_INGESTION_COLUMNS = ("period_suffix", "loaded_at")


def validate_inputs(spark: SparkSession, data: InputData) -> DataFrame:
    """Count null and implausible values in every column of the eight input tables.

    Raises ``InputError``, naming the table and column, if an input does not match its schema.
    Implausible values are only counted; the close uses them unchanged.
    """
    inputs = Inputs(spark, data).check()
    return union_by_name(_profile_columns(inputs[name], name) for name in CLOSE_INPUTS)


def review_period_catalog(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List available month-ends, marking those with open loans and all three lists as ``ready``."""
    inputs = Inputs(spark, data)
    source_by_column = {
        f"{review_list.code.lower()}_rows": review_list.code
        for review_list in REVIEW_LISTS
    }
    review_counts = (
        read_review_entries(inputs)
        .groupBy("period_suffix")
        .agg(
            *(
                count_if(col("source_code") == code).alias(name)
                for name, code in source_by_column.items()
            ),
            F.max("loaded_at").alias("last_review_at"),
        )
    )
    open_loan_counts = (
        inputs["loans"]
        .filter(periods.is_month_end("date_key"))
        .groupBy("date_key")
        .agg(count_if(is_reported(settings)).alias("open_rows"))
        .select(
            periods.date_key_to_suffix("date_key").alias("period_suffix"), "open_rows"
        )
    )

    count_columns = [*source_by_column, "open_rows"]
    catalog = (
        review_counts.unionByName(open_loan_counts, allowMissingColumns=True)
        .groupBy("period_suffix")
        .agg(
            *(sum_counts(name).alias(name) for name in count_columns),
            F.max("last_review_at").alias("last_review_at"),
        )
    )
    as_of = periods.month_end_date(periods.suffix_to_month_end("period_suffix")).alias(
        "as_of"
    )
    is_ready = reduce(and_, (col(name) > 0 for name in count_columns)).alias("ready")
    return catalog.select(
        "period_suffix", as_of, *count_columns, "last_review_at", is_ready
    )


def _profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return the row, null and suspect counts for each column, computed in a single scan."""
    column_types = {
        name: dtype
        for name, dtype in SCHEMAS[table_name].items()
        if name not in _INGESTION_COLUMNS
    }
    totals = df.agg(
        count("*").alias("row_count"),
        *(count_if(isnull(name)).alias(f"null_{name}") for name in column_types),
        *(
            count_if(_is_implausible(name, column_types[name])).alias(f"suspect_{name}")
            for name in column_types
        ),
    )
    metrics_by_column = {
        name: ("row_count", f"null_{name}", f"suspect_{name}") for name in column_types
    }
    return totals.select(
        lit(table_name).alias("table_name"),
        unpivot_values(
            metrics_by_column, "column_name", "row_count", "null_count", "suspect_count"
        ),
    )


def _is_implausible(name: str, kind: str) -> Column:
    value = col(name)
    if kind == "string":
        first_char = substring(value, 1, 1)
        last_char = substring(value, -1, 1)
        return first_char.isin("", *_PADDING_CHARS) | last_char.isin(*_PADDING_CHARS)
    if "fico" in name:
        return ~value.between(*SCORE_RANGE)
    if "ltv" in name:
        return ~value.between(*RATIO_RANGE)
    if name == "date_key":
        return ~periods.is_month_end(value)
    if name == "orig_date":
        return ~periods.is_known_date(value) | (
            periods.date_to_key_column(value) > col("date_key")
        )
    return value <= 0
