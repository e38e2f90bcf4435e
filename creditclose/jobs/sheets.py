"""Import the review teams' submitted spreadsheets and export their next worklists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit

from creditclose.functions.credit import CREDIT_FIELDS
from creditclose.functions.keys import ledger_key
from creditclose.functions.periods import suffix_to_month_end
from creditclose.functions.text import normalize_columns, concat_matching_names
from creditclose.operators.conform import project
from creditclose.plans.reviews import read_review_entries
from creditclose.plans.scope import LOAN_ID_COLUMNS, filter_open_loans
from creditclose.plans.snapshot import (
    fill_from_joined_review,
    is_included,
    match_loans,
    reconcile,
    snapshot_columns,
)
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.folders import Folder, PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.schemas import CLOSE_INPUTS, REVIEW_FIELDS, REVIEW_LISTS
from creditclose.sources.sheets import parse_sheets, write_sheet
from creditclose.sources.staging import materialize
from creditclose.sources.tables import FileBundle, Table

ACCEPTED_COLUMNS = ("line_no", "list_code", "period_suffix", *REVIEW_FIELDS)
REJECTED_COLUMNS = ("line_no", "list_code", "reason", "raw_line")


def partition_period() -> Column:
    """Parse the period suffix to a month-end; invalid suffixes give null to avoid extra partitions."""
    return suffix_to_month_end("period_suffix").alias("date_key")


def accepted_lines(lines: DataFrame, sheet_key: str) -> DataFrame:
    return lines.filter(isnull("reason")).select(
        sheet_key, *ACCEPTED_COLUMNS, partition_period()
    )


def rejected_lines(lines: DataFrame, sheet_key: str) -> DataFrame:
    return lines.filter(isnotnull("reason")).select(
        sheet_key, *REJECTED_COLUMNS, partition_period()
    )


def import_sheets(sheets_df: DataFrame, folder: Folder) -> tuple[Table, Table]:
    """Upsert valid lines and quarantine invalid ones, replacing earlier imports of the same sheets."""
    reviews = Table(folder / "sheet_reviews", ["date_key", "list_code"])
    quarantine = Table(folder / "sheet_quarantine", ["date_key"])
    lines = _materialize_parsed_lines(sheets_df)
    quarantine.upsert(sheets_df.select("sheet_id"), rejected_lines(lines, "sheet_id"))
    reviews.upsert(sheets_df.select("sheet_id"), accepted_lines(lines, "sheet_id"))
    return reviews, quarantine


def import_review_sheets(
    spark: SparkSession, data: InputData, *, output: PathLike | None = None
) -> DataFrame:
    """Load submitted sheets as typed review rows, regardless of header order and case.

    Accepted lines are written to ``sheet_reviews``, partitioned by period and list, and returned.
    Rejected lines go to ``sheet_quarantine``. Reimporting a sheet replaces its rows in both tables.
    """
    sheets_df = Inputs(spark, data)["review_sheets"]
    reviews, _ = import_sheets(sheets_df, resolve_output_folder(spark, output))
    return reviews.read().drop("date_key")


def review_sheet_rejects(
    spark: SparkSession, data: InputData, *, output: PathLike | None = None
) -> DataFrame:
    """Report invalid sheet lines and their rejection reasons, without importing any reviews.

    Upserts the rejected lines into ``sheet_quarantine`` by sheet ID and returns that table.
    """
    sheets_df = Inputs(spark, data)["review_sheets"]
    quarantine = Table(
        resolve_output_folder(spark, output) / "sheet_quarantine", ["date_key"]
    )
    quarantine.upsert(
        sheets_df.select("sheet_id"),
        rejected_lines(_materialize_parsed_lines(sheets_df), "sheet_id"),
    )
    return quarantine.read().drop("date_key")


def reconcile_with_sheets(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Preview the close with the month-end's submitted sheets added to the review lists.

    Accepted sheet lines are treated as review list entries, so a line that duplicates an existing
    entry or a line from another sheet has no effect.
    """
    inputs = Inputs(spark, data).open([*CLOSE_INPUTS, "review_sheets"])
    period_sheets_df = inputs["review_sheets"].filter(
        col("period_suffix") == settings.period_suffix
    )
    submitted_df = project(
        accepted_lines(_materialize_parsed_lines(period_sheets_df), "sheet_id"),
        *REVIEW_FIELDS,
        "period_suffix",
        source_code="list_code",
    )
    reviews_df = (
        read_review_entries(inputs, settings.as_of)
        .drop("loaded_at")
        .unionByName(submitted_df)
    )
    matched_df = match_loans(
        filter_open_loans(inputs["loans"], settings), reviews_df, inputs, settings
    )
    return fill_from_joined_review(matched_df).select(*snapshot_columns(settings))


def next_review_lists(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the review teams' next worklists from open loans still missing a score or ratio.

    Each team's list is written to ``worklists`` in that team's sheet layout, so that it can be
    completed and resubmitted.
    """
    snapshot_df = reconcile(Inputs(spark, data).check(as_of=settings.as_of), settings)
    loan_values_df = (
        snapshot_df.filter(isnotnull("account_id"))
        .withColumns(normalize_columns(*LOAN_ID_COLUMNS))
        .groupBy(*LOAN_ID_COLUMNS)
        .agg(
            F.max("orig_ltv").alias("orig_ltv"),
            F.min("orig_fico").alias("orig_fico"),
            F.min("curr_fico").alias("curr_fico"),
            bool_or(is_included()).alias("already_listed"),
        )
    )
    missing_fields = concat_matching_names(
        {name: isnull(name) for name in CREDIT_FIELDS}
    )
    incomplete_df = materialize(
        loan_values_df.withColumn("missing_fields", missing_fields)
        .filter(col("missing_fields") != "")
        .select(*LOAN_ID_COLUMNS, *CREDIT_FIELDS, "missing_fields", "already_listed")
    )

    null_string = lit(None).cast("string")
    requests_df = incomplete_df.withColumns(
        {"account_id": ledger_key("review_key"), "check_status": null_string}
    )
    bundle = FileBundle(resolve_output_folder(spark, output) / "worklists")
    with bundle.replacing(as_of=settings.as_of.isoformat()) as target:
        for layout in REVIEW_LISTS:
            worklist_df = requests_df.filter(col("source_code") == layout.code)
            write_sheet(worklist_df, layout, target / layout.code)
    return incomplete_df


def _materialize_parsed_lines(sheets_df: DataFrame) -> DataFrame:
    """Parse and materialize the lines; filtering the lazy plan would re-split them per predicate."""
    return materialize(parse_sheets(sheets_df.drop("received_at")))
