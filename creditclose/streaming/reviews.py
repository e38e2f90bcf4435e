"""Streaming jobs that process review list entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    xxhash64,
)

from creditclose.functions.aggregates import latest_first, sortable_struct
from creditclose.functions.credit import CREDIT_FIELDS, match_flag
from creditclose.functions.text import normalize_text, normalize_columns
from creditclose.operators.conform import project
from creditclose.operators.joins import Join, salted_join
from creditclose.operators.lookup import fill_missing
from creditclose.plans.reviews import (
    REVIEW_COLUMNS,
    REVIEW_PRECEDENCE,
    REVIEW_TEXT_COLUMNS,
)
from creditclose.plans.scope import filter_open_loans
from creditclose.plans.snapshot import snapshot_columns, with_system_values
from creditclose.session import shuffle_partitions
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.folders import PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.schemas import LOOKUP_KEYS
from creditclose.sources.tables import Table
from creditclose.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    is_batch_pending,
    read_review_stream,
    run_stream,
    aggregate_running_totals,
)


def stream_consolidate_reviews(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain ``all_reviews``, a deduplicated table of reviews across all month-ends.

    Text is normalized before it is stored, so the stored value does not depend on arrival order.
    """
    table = Table(resolve_output_folder(spark, output) / "all_reviews")
    entries = read_review_stream(Inputs(spark, data), pace).withColumns(
        normalize_columns(*REVIEW_TEXT_COLUMNS)
    )

    def append_new_reviews(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table, batch_id):
            table.append(batch_df.filter("is_new").drop("is_new"), batch=batch_id)

    deduplicated = aggregate_running_totals(entries, ["period_suffix", *REVIEW_COLUMNS])
    run_stream(
        deduplicated, append_new_reviews, table.root / "checkpoint", pace, stateful=True
    )
    return table.read()


def stream_review_progress(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain ``review_progress``.

    Counts entries, distinct accounts and incomplete entries by list, period and load day.
    """
    table = Table(resolve_output_folder(spark, output) / "review_progress")
    group_keys = ["review_list", "period_suffix", "load_day"]
    # Count each entry under a null account, which holds the daily totals, and under its own account.
    accounts = array_distinct(array(lit(None), normalize_text("account_id")))
    entries = project(
        read_review_stream(Inputs(spark, data), pace),
        "period_suffix",
        review_list="source_code",
        load_day=col("loaded_at").cast("date"),
        account=explode(accounts),
        is_incomplete=greatest(*map(isnull, ["account_id", *CREDIT_FIELDS])),
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(table, batch_id):
            return
        is_new_account = col("is_new") & isnotnull("account")
        counts = project(
            batch_df,
            *group_keys,
            "review_rows",
            "incomplete_rows",
            accounts=is_new_account.cast("long"),
        )
        if table.exists:
            counts = table.read().unionByName(counts)
        # Row counts are cumulative, so take the max; account counts are increments, so sum them.
        updated_counts = counts.groupBy(*group_keys).agg(
            F.max("review_rows").alias("review_rows"),
            F.sum("accounts").alias("accounts"),
            F.max("incomplete_rows").alias("incomplete_rows"),
        )
        table.replace(updated_counts, batch=batch_id)

    running_totals = aggregate_running_totals(
        entries,
        [*group_keys, "account"],
        count("*").alias("review_rows"),
        count_if("is_incomplete").alias("incomplete_rows"),
    )
    run_stream(
        running_totals, update_counts, table.root / "checkpoint", pace, stateful=True
    )
    return table.read()


def stream_review_backfill(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Merge each loan's latest review into ``live_snapshot`` and return the backfilled snapshot.

    System values and the latest review are stored in separate columns, so a newer review replaces
    previously backfilled values but never a system value. The table is partitioned by a hash
    bucket of the review key, and each batch rewrites only the buckets it has reviews for.
    """
    inputs = Inputs(spark, data)
    text_match = settings.text_match
    table = Table(
        resolve_output_folder(spark, output) / "live_snapshot" / f"{settings.as_of}",
        ["bucket"],
    )
    num_buckets = table.notes.get("buckets") or shuffle_partitions(spark)
    bucket = pmod(xxhash64("review_key"), lit(num_buckets))
    entries = project(
        read_review_stream(inputs, pace, settings.as_of).filter(
            isnotnull("account_id")
        ),
        review_key=text_match.key("account_id"),
        review=sortable_struct([latest_first("loaded_at"), *REVIEW_PRECEDENCE]),
    )

    if not table.exists:
        loans = filter_open_loans(
            inputs.check(["loans", *LOOKUP_KEYS])["loans"], settings
        )
        enriched_loans = with_system_values(loans, inputs, settings)
        initial_snapshot = project(
            enriched_loans,
            *(
                name
                for name in snapshot_columns(settings)
                if name in enriched_loans.columns
            ),
            "review_key",
            review=lit(None).cast(dict(entries.dtypes)["review"]),
            bucket=bucket,
        )
        table.replace(initial_snapshot.hint("rebalance", "bucket"), buckets=num_buckets)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(table, batch_id):
            return
        affected_buckets = batch_df.select(bucket).distinct().collect()
        latest_reviews = batch_df.groupBy("review_key").agg(
            F.min("review").alias("arrived")
        )
        joined = salted_join(
            table.read(affected_buckets),
            Join(latest_reviews, ["review_key"], unique=True),
        )
        merged = joined.withColumn("review", least("review", "arrived")).drop("arrived")
        table.replace_partitions(
            affected_buckets, merged.hint("rebalance", "bucket"), batch=batch_id
        )

    run_stream(entries, merge_batch, table.root / "checkpoint", pace)
    return to_snapshot(table.read(), settings)


def to_snapshot(
    live_snapshot: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill ``live_snapshot`` rows from their latest review and select the report columns."""
    filled = fill_missing(
        live_snapshot, {name: f"review.{name}" for name in CREDIT_FIELDS}
    )
    status_columns = {
        "check_status": col("review.check_status"),
        "included": match_flag("review"),
    }
    return filled.withColumns(status_columns).select(*snapshot_columns(settings))
