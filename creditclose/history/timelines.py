"""Per-loan history: latest versions, SCD Type 2 intervals, forward-filled scores and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lag, last, struct, when

from creditclose.functions.credit import valid_score_or_null
from creditclose.functions.periods import month_index
from creditclose.operators.conform import project
from creditclose.plans.ledger import (
    get_latest_versions,
    get_ledger_month_ends,
    loan_history_window,
    get_latest_loans,
)
from creditclose.plans.scope import LOAN_KEY_COLUMNS
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.folders import PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.tables import Table

TRACKED_ATTRIBUTES = ("formatted_id", "category", "lien_position", "loan_status")


def latest_loan_months(spark: SparkSession, data: InputData) -> DataFrame:
    """Deduplicate repeated and restated ledger rows to the latest version per loan and month-end."""
    return get_latest_versions(Inputs(spark, data)["loans"])


def loan_attribute_history(
    spark: SparkSession, data: InputData, *, output: PathLike | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a loan did not change.

    An interval ends when the id, category, lien or status changes, or a month is missing. The
    result overwrites the ``loan_history`` table.
    """
    loans_df = Inputs(spark, data)["loans"]
    max_date_key = get_ledger_month_ends(loans_df).agg(F.max("date_key")).first()[0]

    month = month_index("date_key")
    state = struct(*TRACKED_ATTRIBUTES)
    window = loan_history_window()
    is_same_interval = (lag(month).over(window) == month - 1) & (
        lag(state).over(window) == state
    )
    intervals_df = (
        get_latest_versions(loans_df, TRACKED_ATTRIBUTES)
        .withColumn("start", when(is_same_interval, None).otherwise(col("date_key")))
        .withColumn("from_key", F.max("start").over(window))
        .groupBy(*LOAN_KEY_COLUMNS, "from_key", *TRACKED_ATTRIBUTES)
        .agg(
            F.max("date_key").alias("to_key"),
            count("*").cast("int").alias("month_count"),
        )
    )
    columns = [
        *LOAN_KEY_COLUMNS,
        "from_key",
        "to_key",
        "month_count",
        *TRACKED_ATTRIBUTES,
    ]
    history_df = project(
        intervals_df, *columns, is_current=col("to_key") == max_date_key
    )
    return Table(resolve_output_folder(spark, output) / "loan_history").replace(
        history_df
    )


def carry_forward_scores(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forward-fill missing or invalid current scores of open loans, reporting their age in months."""
    scores_df = get_latest_loans(
        Inputs(spark, data)["loans"], settings, "curr_fico"
    ).withColumn("score", valid_score_or_null("curr_fico"))
    score_date_key = when(isnotnull("score"), col("date_key"))
    filled_df = scores_df.withColumns(
        {
            "carried_fico": last("score", ignorenulls=True).over(loan_history_window()),
            "from_key": F.max(score_date_key).over(loan_history_window()),
        }
    )
    return project(
        filled_df.filter(col("is_open") & isnull("score")),
        "date_key",
        *LOAN_KEY_COLUMNS,
        "carried_fico",
        "from_key",
        months_stale=month_index("date_key") - month_index("from_key"),
    )


def ledger_gaps(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find gaps where a loan is missing from the ledger between two month-ends at which it is open.

    These loans are absent from the reports for the missing month-ends, and appear in the
    roll-forward as an exit and an entry.
    """
    lag_columns = {
        "last_seen_key": lag("date_key").over(loan_history_window()),
        "was_open": lag("is_open").over(loan_history_window()),
    }
    lagged_df = get_latest_loans(Inputs(spark, data)["loans"], settings).withColumns(
        lag_columns
    )
    return project(
        lagged_df.filter(col("was_open") & col("is_open")),
        *LOAN_KEY_COLUMNS,
        "last_seen_key",
        seen_again_key="date_key",
        missing_months=month_index("date_key") - month_index("last_seen_key") - 1,
    ).filter(col("missing_months") > 0)
