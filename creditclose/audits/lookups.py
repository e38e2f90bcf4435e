"""Audits of the four lookup tables and how open loans join to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from creditclose.functions.credit import select_by_lien, valid_ratio_or_null
from creditclose.functions.keys import is_seven_form, ledger_key
from creditclose.operators.conform import unpivot_values, project, union_by_name
from creditclose.operators.joins import Join, salted_join
from creditclose.plans.matching import (
    MATCH_KEYS,
    count_matches,
    row_counts_after_joins,
    count_rows_per_key,
)
from creditclose.plans.scope import (
    LOAN_ID_COLUMNS,
    is_commercial,
    join_loans,
    open_loans_with_keys,
    with_join_keys,
)
from creditclose.plans.snapshot import build_lookup_join
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.schemas import (
    LOOKUP_KEYS,
    RATIO_TYPE,
    SCHEMAS,
    lookup_value_columns,
)


def lookup_match_coverage(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count open loans with zero, one or multiple matches, per source system and lookup table."""
    match_stats = [
        struct(
            count("*").alias("loan_rows"),
            count_if(isnull(key)).alias("null_key"),
            count_if(isnotnull(key) & (col(name) == 0)).alias("unmatched"),
            count_if(col(name) == 1).alias("matched_once"),
            count_if(col(name) > 1).alias("matched_many"),
        ).alias(name)
        for name, key in MATCH_KEYS.items()
    ]
    return (
        count_matches(Inputs(spark, data), settings)
        .groupBy(settings.text_match.key("source_code").alias("source_code"))
        .agg(*match_stats)
        .unpivot("source_code", list(MATCH_KEYS), "lookup_name", "outcome")
        .select("source_code", "lookup_name", "outcome.*")
    )


def multiplied_loans(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List ledger rows duplicated in the report by join fan-out, with match counts per table."""
    count_columns = {f"{name}_rows": name for name in MATCH_KEYS if name != "reviews"}
    return project(
        count_matches(Inputs(spark, data), settings),
        *LOAN_ID_COLUMNS,
        **count_columns,
        review_rows="reviews",
        report_rows=row_counts_after_joins()["reviews"],
    ).filter(col("report_rows") > 1)


def repeated_lookup_keys(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicate keys in each lookup table and flag those with conflicting values."""
    inputs = Inputs(spark, data)

    def compute_key_stats(name: str, key: str) -> DataFrame:
        counts = (
            inputs[name]
            .filter(isnotnull(key))
            .groupBy(settings.text_match.key(key).alias("lookup_key"))
            .agg(
                count("*").alias("row_count"),
                count_distinct(struct(*lookup_value_columns(name))).alias("value_sets"),
                count_distinct(key).alias("spellings"),
            )
        )
        return counts.select(lit(name).alias("lookup_name"), "*")

    key_stats = union_by_name(
        compute_key_stats(name, key) for name, key in LOOKUP_KEYS.items()
    )
    return key_stats.filter(col("row_count") > 1).withColumn(
        "conflicting", col("value_sets") > 1
    )


def unused_lookup_keys(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List lookup keys that match no ledger row on any date (unbooked or miskeyed records)."""
    inputs = Inputs(spark, data)
    text_match = settings.text_match
    key_columns = {key: [key] for key in LOOKUP_KEYS.values()}
    loan_ids = (
        inputs["loans"]
        .select("formatted_id")
        .filter(isnotnull("formatted_id"))
        .distinct()
    )
    ledger_keys = with_join_keys(loan_ids, text_match, key_columns).select(
        unpivot_values(key_columns, "kind", "lookup_key")
    )
    lookup_keys = union_by_name(
        project(
            count_rows_per_key(inputs[name], key, "row_count", text_match),
            "row_count",
            lookup_name=lit(name),
            kind=lit(key),
            lookup_key=key,
        )
        for name, key in LOOKUP_KEYS.items()
    )
    unused_keys = lookup_keys.join(
        ledger_keys.distinct(), ["lookup_key", "kind"], "anti"
    )
    return unused_keys.select("lookup_name", "lookup_key", "row_count")


def collateral_key_misses(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find commercial loans whose collateral is stored only under their rewritten customer key.

    The collateral key is the only join key without the 7-form rewrite, so the close does not match
    these records.
    """
    inputs = Inputs(spark, data)
    text_match = settings.text_match
    loans = open_loans_with_keys(inputs["loans"], settings)
    collateral_by_customer_key = project(
        inputs["collateral"],
        *lookup_value_columns("collateral"),
        customer_key=text_match.key("collateral_key"),
    )
    missed_matches = join_loans(
        loans.filter(is_commercial(settings) & is_seven_form("formatted_id")),
        build_lookup_join(inputs, "collateral", text_match, "anti"),
        Join(collateral_by_customer_key, ["customer_key"], "inner"),
    )
    rewritten_key = ledger_key("customer_key").alias("rewritten_key")
    return missed_matches.select(
        *LOAN_ID_COLUMNS, rewritten_key, *lookup_value_columns("collateral")
    )


def employee_override_effects(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each employee record's effect on its loan's ratio; a null override ``hides`` a value."""
    inputs = Inputs(spark, data)
    text_match = settings.text_match
    joined = join_loans(
        open_loans_with_keys(inputs["loans"], settings).filter(
            ~is_commercial(settings)
        ),
        build_lookup_join(inputs, "employee_facts", text_match, "inner"),
        build_lookup_join(inputs, "loan_facts", text_match),
    )
    ratios = project(
        joined,
        *LOAN_ID_COLUMNS,
        ratio_name=select_by_lien("lien_position", lit("ltv"), lit("cltv")),
        employee_value=select_by_lien(
            "lien_position", "employee_facts_ltv", "employee_facts_cltv"
        ),
        standard_value=select_by_lien(
            "lien_position", "loan_facts_ltv", "loan_facts_cltv"
        ),
    )
    effect = (
        when(equal_null("employee_value", "standard_value"), "same")
        .when(isnull("employee_value"), "hides")
        .when(isnull("standard_value"), "supplies")
        .otherwise("changes")
    )
    return ratios.withColumn("effect", effect)


def misscaled_ratios(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find out-of-range lookup ratios that become valid when multiplied or divided by 100.

    These were most likely entered as a fraction or without a decimal point. ``open_rows`` counts
    the open ledger rows that match the record, so that fixes can be prioritized by impact.
    """
    inputs = Inputs(spark, data)
    text_match = settings.text_match
    loans = open_loans_with_keys(inputs["loans"], settings)
    stored_value = col("stored_value")
    rescaled = coalesce(
        valid_ratio_or_null(stored_value * 100), valid_ratio_or_null(stored_value / 100)
    ).cast(RATIO_TYPE)

    def find_misscaled(name: str, ratio_columns: list[str]) -> DataFrame:
        key = LOOKUP_KEYS[name]
        unpivoted = inputs[name].select(
            lit(name).alias("lookup_name"),
            text_match.key(key).alias("lookup_key"),
            unpivot_values(
                {column: [column] for column in ratio_columns},
                "column_name",
                "stored_value",
            ),
        )
        misscaled = unpivoted.filter(
            valid_ratio_or_null(stored_value).isNull() & rescaled.isNotNull()
        )
        open_loan_counts = loans.groupBy(key).count().toDF("lookup_key", "open_rows")
        suggestions = misscaled.withColumn("suggested_value", rescaled)
        return salted_join(
            suggestions, Join(open_loan_counts, ["lookup_key"], unique=True)
        )

    columns_by_lookup = {
        name: [c for c, dtype in SCHEMAS[name].items() if dtype == RATIO_TYPE]
        for name in LOOKUP_KEYS
    }
    result = union_by_name(
        find_misscaled(name, columns)
        for name, columns in columns_by_lookup.items()
        if columns
    )
    return result.fillna(0, "open_rows")
