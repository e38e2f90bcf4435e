"""Audits of loan ids and the lossy join keys derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from creditclose.functions.keys import (
    KEY_LENGTH,
    KEY_NAMES,
    PLACEHOLDER_KEY,
    classify_id_format,
    ledger_key,
)
from creditclose.functions.text import TextMatch, normalize_columns
from creditclose.operators.components import connected_components
from creditclose.operators.conform import project
from creditclose.operators.joins import Join, salted_join
from creditclose.plans.matching import count_rows_per_key
from creditclose.plans.scope import (
    LOAN_PARTITION_KEYS,
    LOAN_KEY_COLUMNS,
    LOAN_ID_COLUMNS,
    in_sources,
    filter_open_loans,
    with_join_keys,
)
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.staging import materialize


def loan_key_crosswalk(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each ledger id to its join keys in the other systems, without normalizing the text."""
    loan_ids = Inputs(spark, data)["loans"].select(*LOAN_ID_COLUMNS).distinct()
    return loan_ids.withColumns(
        {name: ledger_key(name, settings.text_match) for name in KEY_NAMES}
    )


def id_layout_audit(spark: SparkSession, data: InputData) -> DataFrame:
    """Count servicing ids by format, since a malformed id silently fails every lookup."""
    loans = Inputs(spark, data)["loans"]
    return (
        loans.withColumns(
            {
                **normalize_columns("source_code"),
                "layout": classify_id_format("formatted_id"),
            }
        )
        .groupBy("date_key", "source_code", "layout")
        .agg(
            count("*").alias("row_count"),
            count_distinct("formatted_id").alias("distinct_ids"),
        )
    )


def customer_key_collisions(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find customer keys shared by multiple open loans, which then share scores or employee ratios."""
    inputs = Inputs(spark, data)
    text_match = TextMatch.FOLDED
    collisions = (
        with_join_keys(
            filter_open_loans(inputs["loans"], settings), text_match, ["customer_key"]
        )
        .filter(isnotnull("formatted_id") & isnotnull("account_id"))
        .withColumns(normalize_columns(*LOAN_ID_COLUMNS))
        .groupBy("customer_key")
        .agg(
            count_distinct(*LOAN_KEY_COLUMNS).alias("loan_count"),
            count_distinct("formatted_id").alias("formatted_ids"),
            count_distinct("source_code").alias("sources"),
        )
        .filter(col("loan_count") > 1)
    )
    count_columns = {
        "origination": "origination_rows",
        "employee_facts": "employee_rows",
    }
    for table, count_column in count_columns.items():
        key_counts = count_rows_per_key(
            inputs[table], "customer_key", count_column, text_match
        )
        collisions = collisions.join(key_counts, "customer_key", "left")
    return collisions.fillna(0, list(count_columns.values()))


def linked_loan_groups(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group loans into connected components linked by shared or reissued customer keys.

    Loans in a group can be matched to each other's credit values. Each group is identified by its
    smallest member. Placeholder and malformed keys do not create links.
    """
    loans = Inputs(spark, data)["loans"].filter(
        in_sources(settings) & isnotnull("account_id")
    )
    customer_key = col("customer_key")
    loan_keys = materialize(
        project(
            with_join_keys(loans, TextMatch.FOLDED, ["customer_key"]),
            **normalize_columns(*LOAN_PARTITION_KEYS),
            key=when(
                (length(customer_key) == KEY_LENGTH)
                & (customer_key != PLACEHOLDER_KEY),
                customer_key,
            ),
        ).distinct()
    )
    valid_loan_keys = loan_keys.filter(isnotnull("key"))
    shared_keys = valid_loan_keys.groupBy("key").count().filter(col("count") > 1)
    shared_key_loans = materialize(
        project(
            salted_join(
                valid_loan_keys, Join(shared_keys, ["key"], "semi", unique=True)
            ),
            "key",
            loan=struct(*LOAN_KEY_COLUMNS),
        )
    )

    # Linking each loan to its key's smallest loan connects them all with only one edge per loan.
    min_loan_join = Join(
        shared_key_loans.groupBy("key").agg(F.min("loan").alias("first")),
        ["key"],
        unique=True,
    )
    components = materialize(
        connected_components(
            salted_join(shared_key_loans, min_loan_join), "loan", "first"
        )
    )

    groups = components.groupBy("component").agg(
        F.min("node").alias("head"), count("*").alias("n")
    )
    linked_loans = salted_join(components, Join(groups, ["component"], unique=True))
    all_loans = loan_keys.select(*LOAN_PARTITION_KEYS).distinct()
    return project(
        all_loans.join(
            linked_loans.select("node.*", "head", "n"),
            list(LOAN_PARTITION_KEYS),
            "left",
        ),
        *LOAN_KEY_COLUMNS,
        group_source=coalesce("head.source_code", "source_code"),
        group_account=coalesce("head.account_id", "account_id"),
        group_size=coalesce("n", lit(1)),
    )
