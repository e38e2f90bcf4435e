"""Standalone steps of the close, for tracing a value back to the rule that produced it.

The steps call the same functions as the full close, applied to the complete inputs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from creditclose.functions.credit import CREDIT_FIELDS, match_flag
from creditclose.functions.keys import ledger_key
from creditclose.jobs.month_end import report_sort_key
from creditclose.operators.conform import project, union_by_name
from creditclose.operators.ranking import salted_sort
from creditclose.plans import reviews, scope, snapshot
from creditclose.plans.scope import LOAN_ID_COLUMNS
from creditclose.settings import DEFAULT_SETTINGS, REAL_ESTATE_CATEGORIES, Settings
from creditclose.sources.folders import PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.schemas import (
    CLOSE_INPUTS,
    REVIEW_LISTS,
    SCHEMAS,
    lookup_value_columns,
)
from creditclose.sources.staging import materialize, stage
from creditclose.sources.tables import Table

# Reading and staging


def scan_sources(spark: SparkSession, data: InputData) -> DataFrame:
    """Read the eight inputs with their declared schemas and count their rows and non-null values."""
    inputs = Inputs(spark, data).check()
    count_dfs = [
        inputs[name].agg(lit(name), count("*"), sum(map(count, SCHEMAS[name])))
        for name in CLOSE_INPUTS
    ]
    return union_by_name(
        df.toDF("table_name", "row_count", "filled_cells") for df in count_dfs
    )


def scan_period_table(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the rows of the three review lists that match the month-end's period suffix."""
    return reviews.read_review_entries(Inputs(spark, data), settings.as_of)


def stage_result(
    spark: SparkSession,
    data: InputData,
    settings: Settings = DEFAULT_SETTINGS,
    name: str = "open_loans",
) -> DataFrame:
    """Stage the month-end's open loans as the temporary view ``name`` and return that view."""
    stage(scope.filter_open_loans(Inputs(spark, data)["loans"], settings), name)
    return spark.table(name)


def replace_result(
    spark: SparkSession,
    data: InputData,
    settings: Settings = DEFAULT_SETTINGS,
    output: PathLike | None = None,
) -> DataFrame:
    """Overwrite the month-end's partition of the ``open_loans`` table and return its rows."""
    table = Table(resolve_output_folder(spark, output) / "open_loans", ["date_key"])
    partitions = [[settings.date_key]]
    table.replace_partitions(
        partitions, scope.filter_open_loans(Inputs(spark, data)["loans"], settings)
    )
    return table.read(partitions)


# Review lists


def conform_afs(spark: SparkSession, data: InputData) -> DataFrame:
    """Conform the commercial list, the only one with two distinct IDs, to the common schema."""
    return _load_conformed_reviews(spark, data, "AFS")


def conform_ml(spark: SparkSession, data: InputData) -> DataFrame:
    """Conform the mortgage list to the common schema."""
    return _load_conformed_reviews(spark, data, "ML")


def conform_il(spark: SparkSession, data: InputData) -> DataFrame:
    """Conform the instalment list to the common schema, using its final LTV as origination LTV."""
    return _load_conformed_reviews(spark, data, "IL")


def union_reviews(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union and deduplicate the three review lists for all month-ends."""
    reviews_df = reviews.read_review_entries(Inputs(spark, data))
    return reviews.deduplicate_reviews(reviews_df, settings.text_match)


# Population filters


def filter_as_of(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter the ledger to the as-of month-end."""
    return Inputs(spark, data)["loans"].filter(scope.in_month_ends(settings.as_of))


def filter_sources(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter the ledger to the configured source systems."""
    return Inputs(spark, data)["loans"].filter(scope.in_sources(settings))


def filter_open(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter the ledger to the configured loan status."""
    return Inputs(spark, data)["loans"].filter(scope.has_status(settings))


def filter_categories(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter the ledger to the configured categories, by default those secured by real estate."""
    effective_settings = replace(
        settings, categories=settings.categories or REAL_ESTATE_CATEGORIES
    )
    return Inputs(spark, data)["loans"].filter(scope.in_categories(effective_settings))


def classify_commercial(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether the commercial rules apply to each ledger row."""
    loans_df = Inputs(spark, data)["loans"]
    is_commercial = scope.is_commercial(settings)
    return project(
        loans_df, "date_key", *LOAN_ID_COLUMNS, "category", is_commercial=is_commercial
    )


# Join keys and joins


def customer_key(spark: SparkSession, data: InputData) -> DataFrame:
    """Derive each ledger row's join key for the origination and employee systems."""
    return _load_ledger_with_key(spark, data, "customer_key", DEFAULT_SETTINGS)


def loan_key(spark: SparkSession, data: InputData) -> DataFrame:
    """Derive each ledger row's join key for the loan facts."""
    return _load_ledger_with_key(spark, data, "loan_key", DEFAULT_SETTINGS)


def collateral_key(spark: SparkSession, data: InputData) -> DataFrame:
    """Derive each ledger row's join key for the collateral system."""
    return _load_ledger_with_key(spark, data, "collateral_key", DEFAULT_SETTINGS)


def review_key(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive each ledger row's join key for the review lists."""
    return _load_ledger_with_key(spark, data, "review_key", settings)


def join_origination(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join open loans to origination records, adding each match's lowest borrower score."""
    return _join_lookup(spark, data, "origination", settings)


def join_loan_facts(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join open loans to the loan facts, adding each match's standard LTV ratios."""
    return _join_lookup(spark, data, "loan_facts", settings)


def join_employee_facts(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join open loans to the employee facts, adding each match's LTV ratios."""
    return _join_lookup(spark, data, "employee_facts", settings)


def join_collateral(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join open loans to collateral records, adding each match's guarantor score and final LTV."""
    return _join_lookup(spark, data, "collateral", settings)


def join_reviews(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join open loans to all their matching reviews, from any list."""
    inputs = Inputs(spark, data)
    join = reviews.build_review_join(
        reviews.read_review_entries(inputs, settings.as_of), settings.text_match
    )
    review_columns = [f"review_{name}" for name in (*reviews.REVIEW_COLUMNS, "found")]
    joined_df = scope.join_loans(
        scope.open_loans_with_keys(inputs["loans"], settings), join
    )
    return joined_df.select(*LOAN_ID_COLUMNS, *review_columns)


# Business rules


def resolve_orig_fico(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open loan's resolved origination score with its two candidate scores."""
    candidate_columns = ["collateral_guarantor_fico", "origination_min_fico"]
    return _resolve_system_values(spark, data, settings).select(
        *LOAN_ID_COLUMNS, "category", *candidate_columns, "orig_fico"
    )


def employee_override(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open loan's LTV and CLTV, with employee records taking precedence."""
    inputs = Inputs(spark, data)
    lookup_names = ["employee_facts", "loan_facts"]
    joins = [
        snapshot.build_lookup_join(inputs, name, settings.text_match)
        for name in lookup_names
    ]
    return project(
        scope.join_loans(scope.open_loans_with_keys(inputs["loans"], settings), *joins),
        *LOAN_ID_COLUMNS,
        is_employee_loan=isnotnull("employee_facts_found"),
        ltv=snapshot.resolve_ltv_ratio("ltv"),
        cltv=snapshot.resolve_ltv_ratio("cltv"),
    )


def resolve_orig_ltv(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open loan's origination LTV with the category and lien that determined it."""
    resolved_df = _resolve_system_values(spark, data, settings)
    return resolved_df.select(*LOAN_ID_COLUMNS, "category", "lien_position", "orig_ltv")


def flag_included(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether each open loan is on a review list, and include its check status."""
    joined_df = join_reviews(spark, data, settings)
    included_flag = match_flag("review_found")
    return project(
        joined_df,
        *LOAN_ID_COLUMNS,
        check_status="review_check_status",
        included=included_flag,
    )


def fill_missing(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each snapshot row's three credit fields before and after filling nulls from its review."""
    system_columns = {f"system_{name}": col(name) for name in CREDIT_FIELDS}
    matched_df = snapshot.get_matched_loans(Inputs(spark, data), settings).withColumns(
        system_columns
    )
    return snapshot.fill_from_joined_review(matched_df).select(
        *LOAN_ID_COLUMNS, *system_columns, *CREDIT_FIELDS
    )


# Snapshot


def build_snapshot(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Lazily build the month-end snapshot, without backfilling from reviews."""
    return snapshot.build_snapshot(Inputs(spark, data), settings)


def project_snapshot(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project the open loans of all month-ends to the snapshot schema, without backfilling."""
    inputs = Inputs(spark, data)
    loans_df = scope.filter_open_loan_history(inputs["loans"], settings)
    reviews_df = reviews.read_review_entries(inputs)
    matched_df = snapshot.match_loans(
        loans_df, reviews_df, inputs, settings, history=True
    )
    return matched_df.select(*snapshot.snapshot_columns(settings))


def reconcile(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the reconciled snapshot as a single lazy plan, without persisting anything."""
    return snapshot.reconcile(Inputs(spark, data), settings)


def with_orig_balance(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the reconciled snapshot with each loan's original balance."""
    return reconcile(spark, data, replace(settings, include_balance=True))


def order_snapshot(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the reconciled snapshot sorted in report order."""
    snapshot_df = materialize(reconcile(spark, data, settings))
    return salted_sort(snapshot_df, report_sort_key(settings.text_match))


def backfill_from_reviews(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill the snapshot's missing values from one review per loan."""
    inputs = Inputs(spark, data)
    return _apply_review_updates(
        snapshot.build_snapshot(inputs, settings), inputs, settings
    )


def refresh_included(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply late-arriving reviews to the first-close snapshot's values and ``included`` flag."""
    inputs = Inputs(spark, data)
    return _apply_review_updates(
        _build_first_close_snapshot(inputs, settings),
        inputs,
        settings,
        refresh_flag=True,
    )


def refresh_check_status(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply late-arriving reviews to the first-close snapshot's values and ``check_status``."""
    inputs = Inputs(spark, data)
    return _apply_review_updates(
        _build_first_close_snapshot(inputs, settings),
        inputs,
        settings,
        refresh_status=True,
    )


# Extracts


def extract_afs(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the reviewed commercial loans."""
    return _build_source_extract(spark, data, "AFS", settings)


def extract_ml(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the reviewed mortgage loans."""
    return _build_source_extract(spark, data, "ML", settings)


def extract_il(
    spark: SparkSession, data: InputData, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the reviewed instalment loans."""
    return _build_source_extract(spark, data, "IL", settings)


def _load_conformed_reviews(
    spark: SparkSession, data: InputData, code: str
) -> DataFrame:
    layout = next(
        review_list for review_list in REVIEW_LISTS if review_list.code == code
    )
    return reviews.conform_review_list(Inputs(spark, data)[layout.table], layout)


def _load_ledger_with_key(
    spark: SparkSession, data: InputData, name: str, settings: Settings
) -> DataFrame:
    join_key = ledger_key(name, settings.text_match).alias(name)
    return Inputs(spark, data)["loans"].select("date_key", *LOAN_ID_COLUMNS, join_key)


def _join_lookup(
    spark: SparkSession, data: InputData, name: str, settings: Settings
) -> DataFrame:
    inputs = Inputs(spark, data)
    loans_df = scope.open_loans_with_keys(inputs["loans"], settings)
    joined_df = scope.join_loans(
        loans_df, snapshot.build_lookup_join(inputs, name, settings.text_match)
    )
    value_columns = {
        column: f"{name}_{column}" for column in lookup_value_columns(name)
    }
    return project(
        joined_df, *LOAN_ID_COLUMNS, **value_columns, matched=isnotnull(f"{name}_found")
    )


def _resolve_system_values(
    spark: SparkSession, data: InputData, settings: Settings
) -> DataFrame:
    inputs = Inputs(spark, data)
    loans_df = scope.filter_open_loans(inputs["loans"], settings)
    return snapshot.with_system_values(loans_df, inputs, settings)


def _build_first_close_snapshot(inputs: Inputs, settings: Settings) -> DataFrame:
    cutoff_inputs = inputs.loaded_before(
        settings.first_close, [review_list.table for review_list in REVIEW_LISTS]
    )
    return snapshot.build_snapshot(cutoff_inputs, settings)


def _apply_review_updates(
    snapshot_df: DataFrame, inputs: Inputs, settings: Settings, **options: bool
) -> DataFrame:
    reviews_df = reviews.read_review_entries(inputs, settings.as_of)
    return snapshot.update_from_reviews(
        materialize(snapshot_df), reviews_df, settings.text_match, **options
    )


def _build_source_extract(
    spark: SparkSession, data: InputData, source: str, settings: Settings
) -> DataFrame:
    """Build one source's extract, filtering first so that other sources' loans are never joined."""
    source_df = reconcile(spark, data, replace(settings, sources=(source,)))
    return snapshot.extract(source_df, source, settings.text_match)
