"""Streaming ingestion of submitted review sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, sha2

from creditclose.functions.aggregates import sum_counts
from creditclose.jobs.sheets import accepted_lines, partition_period, rejected_lines
from creditclose.operators.conform import project
from creditclose.sources.folders import PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.sheets import EMPTY_SHEET, parse_sheets
from creditclose.sources.tables import Table
from creditclose.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_input_stream,
    is_batch_pending,
    run_stream,
)

# Deduplication key, shared by all copies of a sheet.
_SHEET_KEY_COLUMNS = ("fingerprint", "date_key", "list_code", "period_suffix")
_COUNT_COLUMNS = ("copies", "accepted_lines", "rejected_lines")


def stream_sheet_intake(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest each sheet exactly once, deduplicating resubmissions, and return the receipts.

    ``sheet_intake`` contains the tables ``reviews``, ``quarantine`` and ``receipts``. Their join
    key is the sheet's ``fingerprint``, since its ID would depend on which copy arrived first.
    """
    folder = resolve_output_folder(spark, output) / "sheet_intake"
    reviews = Table(folder / "reviews", ["date_key", "list_code"])
    quarantine = Table(folder / "quarantine", ["date_key"])
    receipts = Table(folder / "receipts", ["date_key"])

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Receipts are committed last, so a replayed batch identifies the same sheets as new.
        if not is_batch_pending(receipts, batch_id):
            return
        periods = batch_df.select("date_key").distinct().collect()
        receipt_rows = project(
            batch_df,
            *_SHEET_KEY_COLUMNS,
            "sheet_id",
            first_received_at="received_at",
            copies=lit(1),
        )
        new_sheet_ids = batch_df.groupBy("fingerprint").agg(
            F.min("sheet_id").alias("sheet_id")
        )
        if receipts.exists:
            existing_receipts = receipts.read(periods)
            new_sheet_ids = new_sheet_ids.join(existing_receipts, "fingerprint", "anti")
            receipt_rows = existing_receipts.unionByName(
                receipt_rows, allowMissingColumns=True
            )

        new_sheets = batch_df.join(new_sheet_ids, "sheet_id", "semi").select(
            *_SHEET_KEY_COLUMNS, "content"
        )
        lines = parse_sheets(new_sheets).persist()
        try:
            for table, filter_lines in (
                (reviews, accepted_lines),
                (quarantine, rejected_lines),
            ):
                if is_batch_pending(table, batch_id):
                    table.append(filter_lines(lines, "fingerprint"), batch=batch_id)
            receipts.replace_partitions(
                periods, _build_receipts(receipt_rows, lines), batch=batch_id
            )
        finally:
            lines.unpersist()

    raw_sheets = read_input_stream(Inputs(spark, data), "review_sheets", pace)
    sheets = raw_sheets.select("*", _fingerprint(), partition_period())
    run_stream(sheets, ingest_batch, folder / "checkpoint", pace)
    output_columns = [
        "sheet_id",
        "list_code",
        "period_suffix",
        "first_received_at",
        *_COUNT_COLUMNS,
    ]
    return receipts.read().select(*output_columns)


def _fingerprint() -> Column:
    """Hash the list, period and content, so that full sheets need not be stored or compared."""
    column_hashes = (
        sha2(name, 256) for name in ("list_code", "period_suffix", "content")
    )
    return sha2(concat_ws("", *column_hashes), 256).alias("fingerprint")


def _build_receipts(receipt_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate existing receipts, new submissions and new line counts into one row per sheet."""
    line_counts = project(
        lines,
        *_SHEET_KEY_COLUMNS,
        accepted_lines=isnull("reason").cast("long"),
        rejected_lines=(col("reason") != EMPTY_SHEET).cast("long"),
    )
    return (
        receipt_rows.unionByName(line_counts, allowMissingColumns=True)
        .groupBy(*_SHEET_KEY_COLUMNS)
        .agg(
            *(F.min(name).alias(name) for name in ("sheet_id", "first_received_at")),
            *(sum_counts(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
