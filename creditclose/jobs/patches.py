"""Export manually reviewed values as patches for the source systems that are missing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, least, lit, struct, when

from creditclose.functions.credit import select_by_lien
from creditclose.functions.text import normalize_columns
from creditclose.operators.conform import unpivot_values, project, union_by_name
from creditclose.plans.scope import (
    LOAN_KEY_COLUMNS,
    is_commercial,
    open_loans_with_keys,
)
from creditclose.plans.snapshot import get_reviewed_loans
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.folders import PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.schemas import LOOKUP_KEYS, SCHEMAS, lookup_value_columns
from creditclose.sources.staging import materialize
from creditclose.sources.tables import FileBundle

# Wide enough for any credit score or LTV ratio.
PATCH_VALUE_TYPE = "decimal(14,4)"

_RECORD_KEY_COLUMNS = ["lookup_key", "lookup_name"]
_CELL_KEY_COLUMNS = [*_RECORD_KEY_COLUMNS, "column_name"]


def lookup_patch_feeds(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Propose a lookup table patch for each missing value that was filled from a review.

    A proposal's ``action`` is ``shared`` if other loans use the same lookup key, ``disputed`` if it
    conflicts with another review or the lookup, and otherwise ``update`` or ``insert``. Updates
    and inserts are written to ``lookup_patches`` as one file per lookup, in that lookup's schema,
    where null means no change. Shared and disputed proposals are written to ``held_back``.
    Returns all proposals.
    """
    inputs = Inputs(spark, data).check(as_of=settings.as_of)
    # All three tables have one row per key, so these joins are not skewed.
    joined_df = (
        _build_proposals(inputs, settings)
        .join(_count_loans_per_key(inputs, settings), _RECORD_KEY_COLUMNS)
        .join(_get_current_lookup_values(inputs, settings), _CELL_KEY_COLUMNS, "left")
    )
    value_columns = ("low_value", "high_value", "low_held", "high_held")
    action = (
        when(col("loan_count") > 1, "shared")
        .when(least(*value_columns) != greatest(*value_columns), "disputed")
        .when(col("has_key"), "update")
        .otherwise("insert")
    )
    output_columns = (
        "lookup_name",
        "lookup_key",
        "column_name",
        "low_value",
        "high_value",
        "loan_count",
    )
    proposals_df = materialize(project(joined_df, *output_columns, action=action))

    is_upsert = col("action").isin("update", "insert")
    bundle = FileBundle(resolve_output_folder(spark, output) / "lookup_patches")
    with bundle.replacing(as_of=settings.as_of.isoformat()) as target:
        for name in LOOKUP_KEYS:
            _build_patch_records(proposals_df.filter(is_upsert), name).write.parquet(
                (target / name).path
            )
        proposals_df.filter(~is_upsert).write.parquet((target / "held_back").path)
    return proposals_df


def _cell_key_struct(name: str, column_name: Column) -> Column:
    parts = col(LOOKUP_KEYS[name]), lit(name), column_name
    return struct(
        *(
            part.alias(field)
            for part, field in zip(parts, _CELL_KEY_COLUMNS, strict=True)
        )
    )


def _build_proposals(inputs: Inputs, settings: Settings) -> DataFrame:
    ratio_column = select_by_lien("lien_position", lit("ltv"), lit("cltv"))
    target_cells = {
        "orig_fico": _cell_key_struct("origination", lit("min_fico")),
        "orig_ltv": when(
            is_commercial(settings), _cell_key_struct("collateral", lit("final_ltv"))
        )
        .when(
            col("employee_facts_found"),
            _cell_key_struct("employee_facts", ratio_column),
        )
        .otherwise(_cell_key_struct("loan_facts", ratio_column)),
    }
    candidates = {
        field: [
            cell_key,
            when(isnull(field), col(f"review_{field}").cast(PATCH_VALUE_TYPE)),
        ]
        for field, cell_key in target_cells.items()
    }
    reviewed_df = get_reviewed_loans(inputs, settings)
    candidates_df = reviewed_df.select(
        unpivot_values(candidates, "field", "cell", "value")
    )
    valid_df = candidates_df.select("cell.*", "value").filter(
        "value IS NOT NULL AND lookup_key != ''"
    )
    return valid_df.groupBy(*_CELL_KEY_COLUMNS).agg(
        F.min("value").alias("low_value"), F.max("value").alias("high_value")
    )


def _count_loans_per_key(inputs: Inputs, settings: Settings) -> DataFrame:
    keys = unpivot_values(
        {name: [key] for name, key in LOOKUP_KEYS.items()},
        *reversed(_RECORD_KEY_COLUMNS),
    )
    loans_df = open_loans_with_keys(inputs["loans"], settings).withColumns(
        normalize_columns(*LOAN_KEY_COLUMNS)
    )
    loan_keys_df = loans_df.select(*LOAN_KEY_COLUMNS, keys).distinct()
    return loan_keys_df.groupBy(*_RECORD_KEY_COLUMNS).agg(
        count("*").alias("loan_count")
    )


def _get_current_lookup_values(inputs: Inputs, settings: Settings) -> DataFrame:
    def unpivot_lookup(name: str) -> DataFrame:
        values = {
            column: [col(column).cast(PATCH_VALUE_TYPE)]
            for column in lookup_value_columns(name)
        }
        return inputs[name].select(
            settings.text_match.key(LOOKUP_KEYS[name]).alias("lookup_key"),
            lit(name).alias("lookup_name"),
            unpivot_values(values, "column_name", "value"),
        )

    min_max_aggs = F.min("value").alias("low_held"), F.max("value").alias("high_held")
    return (
        union_by_name(map(unpivot_lookup, LOOKUP_KEYS))
        .groupBy(*_CELL_KEY_COLUMNS)
        .agg(*min_max_aggs, lit(True).alias("has_key"))
    )


def _build_patch_records(proposals_df: DataFrame, name: str) -> DataFrame:
    """Pivot a lookup's proposals into one record per key, in that lookup's schema."""
    lookup_proposals_df = proposals_df.filter(col("lookup_name") == name)
    value_aggs = (
        F.max(when(col("column_name") == column, col("low_value")))
        .cast(SCHEMAS[name][column])
        .alias(column)
        for column in lookup_value_columns(name)
    )
    return lookup_proposals_df.groupBy(col("lookup_key").alias(LOOKUP_KEYS[name])).agg(
        *value_aggs
    )
