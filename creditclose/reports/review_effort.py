"""Reports on review coverage, audit sampling and values reusable from prior reviews."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lit,
)

from creditclose.functions.aggregates import (
    MONEY_TYPE,
    highest,
    sum_money,
    latest_first,
)
from creditclose.functions.credit import CREDIT_VALUE_TYPE, CREDIT_FIELDS
from creditclose.functions.periods import month_end_date, suffix_to_month_end
from creditclose.functions.text import TextMatch, normalize_text, normalize_columns
from creditclose.operators.conform import unpivot_values, project
from creditclose.operators.joins import Join, salted_join
from creditclose.operators.lookup import as_lookup, first_per_key
from creditclose.operators.ranking import with_running_total
from creditclose.plans.ledger import get_latest_loans
from creditclose.plans.reviews import (
    REVIEW_JOIN_KEYS,
    read_review_entries,
    review_join_keys,
)
from creditclose.plans.scope import (
    LOAN_KEY_COLUMNS,
    in_month_ends,
    join_loans,
    filter_open_loan_history,
    with_join_keys,
)
from creditclose.plans.snapshot import reconcile
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.staging import materialize


def review_coverage_cube(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute review coverage of open loans per month-end, with source and category subtotals."""
    inputs = Inputs(spark, data)
    match = settings.text_match
    review_lookup = as_lookup(
        read_review_entries(inputs), review_join_keys(match), [], "review"
    ).distinct()
    loans = with_join_keys(
        filter_open_loan_history(inputs["loans"], settings), match, ["review_key"]
    )
    is_reviewed = isnotnull("review_found")
    month, source, category = dimensions = ["date_key", "source_code", "category"]
    aggregated_df = (
        join_loans(loans, Join(review_lookup, REVIEW_JOIN_KEYS, unique=True))
        .withColumns(normalize_columns(source, category))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("loan_rows"),
            count_if(is_reviewed).alias("reviewed_rows"),
            sum_money("orig_balance").alias("balance"),
            sum_money("orig_balance", is_reviewed).alias("reviewed_balance"),
        )
    )

    # Compute subtotals from pre-aggregated rows to avoid expanding every ledger row once per grain.
    grouping_sets = {
        "source_category": [month, source, category],
        "source": [month, source],
        "category": [month, category],
        "total": [month],
    }
    totals_df = aggregated_df.groupingSets(
        list(grouping_sets.values()), *dimensions
    ).agg(
        get(lit(list(grouping_sets)), grouping_id().cast("int")).alias("grain"),
        *(F.sum(name).alias(name) for name in ("loan_rows", "reviewed_rows")),
        *(sum_money(name).alias(name) for name in ("balance", "reviewed_balance")),
    )
    return totals_df.select(month, "grain", *aggregated_df.columns[1:])


def monetary_unit_sample(
    spark: SparkSession,
    data: InputData,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    interval: Decimal = Decimal("10000000.00"),
) -> DataFrame:
    """Draw a deterministic audit sample of open loans, weighted by original balance.

    Balances are accumulated in loan ID order. A loan is selected once (counted in ``hits``) for
    every multiple of ``interval`` that falls within its range of the running total.
    """
    if interval <= 0:
        raise ValueError(f"interval must be positive, got {interval}")
    month_end_loans = Inputs(spark, data)["loans"].filter(in_month_ends(settings.as_of))
    balance = col("orig_balance")
    running_total = col("running_balance")
    population = (
        get_latest_loans(month_end_loans, settings, "orig_balance")
        .filter(col("is_open") & (balance > 0))
        .select(*LOAN_KEY_COLUMNS, "orig_balance")
    )
    cumulative_hits, prior_hits = (
        call_function("div", amount, lit(interval))
        for amount in (running_total, running_total - balance)
    )
    return project(
        with_running_total(
            population, LOAN_KEY_COLUMNS, "orig_balance", "running_balance"
        ),
        *population.columns,
        running_balance=running_total.cast(MONEY_TYPE),
        hits=cumulative_hits - prior_hits,
    ).filter(col("hits") > 0)


def prior_review_fill(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each credit field still missing, return the latest value from a prior month's review."""
    inputs = Inputs(spark, data)
    field_values = {name: [col(name).cast(CREDIT_VALUE_TYPE)] for name in CREDIT_FIELDS}
    unpivoted_fields = unpivot_values(field_values, "field_name", "value")
    join_keys = ["review_key", "field_name"]

    missing_df = (
        with_join_keys(reconcile(inputs, settings), TextMatch.FOLDED, ["review_key"])
        .filter(isnotnull("account_id") & isnotnull("review_key"))
        .withColumns(normalize_columns(*LOAN_KEY_COLUMNS))
        .select(*LOAN_KEY_COLUMNS, "review_key", unpivoted_fields)
        .filter(isnull("value"))
        .drop("value")
        .distinct()
    )
    prior_values_df = (
        read_review_entries(inputs)
        .withColumns(
            {
                "date_key": suffix_to_month_end("period_suffix"),
                "review_key": normalize_text("account_id"),
            }
        )
        .filter(col("date_key") < settings.date_key)
        .select("review_key", "date_key", "loaded_at", unpivoted_fields)
        .filter(isnotnull("value"))
    )
    order_by = [highest("date_key"), latest_first("loaded_at"), "value"]
    latest_df = first_per_key(
        prior_values_df, join_keys, order_by, ["value", "date_key"]
    )
    matched_df = salted_join(
        materialize(missing_df), Join(latest_df, join_keys, "inner", unique=True)
    )
    return project(
        matched_df,
        *LOAN_KEY_COLUMNS,
        *join_keys,
        review_value="value",
        review_period=month_end_date("date_key"),
    )
