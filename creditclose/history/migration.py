"""Score band migration matrices for open loans, and portfolio projections based on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    element_at,
    explode,
    isnotnull,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from creditclose.functions.credit import SCORE_BAND_NAMES, score_band
from creditclose.functions.periods import month_index, next_month_end
from creditclose.plans.ledger import (
    get_ledger_month_ends,
    loan_history_window,
    get_latest_loans,
)
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import InputData, Inputs

GONE = "gone"
STATES = (*SCORE_BAND_NAMES, GONE)


def score_band_migration(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly migration matrices of transitions between current-score bands, including exits."""
    from_band_window = Window.partitionBy("date_key", "from_band")
    return (
        _count_band_transitions(Inputs(spark, data)["loans"], settings)
        .filter("is_observed")
        .drop("is_observed")
        .withColumn(
            "move_share", col("loan_count") / F.sum("loan_count").over(from_band_window)
        )
    )


def score_band_projection(
    spark: SparkSession,
    data: InputData,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    months: int = 12,
) -> DataFrame:
    """Project the month-end's score band distribution ``months`` ahead using prior transition rates.

    Assumes no new loans. A band with no observed transitions is treated as an absorbing state.
    """
    transitions_df = _count_band_transitions(Inputs(spark, data)["loans"], settings)
    states = lit(list(STATES))
    origin, target = (
        array_position(states, col(name)) for name in ("from_band", "to_band")
    )
    is_past = col("is_observed") & (col("date_key") < settings.date_key)
    is_current = col("date_key") == settings.date_key

    def sum_by_state(position: Column, condition: Column) -> Column:
        loan_count = when(condition, col("loan_count").cast("double"))
        totals = (
            F.sum(when(position == index + 1, loan_count))
            for index in range(len(STATES))
        )
        return array(*map(zeroifnull, totals))

    totals_df = transitions_df.agg(
        sum_by_state(origin, is_current).alias("start"),
        array(
            *(
                sum_by_state(target, is_past & (origin == index + 1))
                for index in range(len(STATES))
            )
        ).alias("counts"),
    )
    distributions = aggregate(
        array_repeat(lit(0), months),
        array("start"),
        lambda acc, _: array_append(
            acc, _apply_transition(element_at(acc, -1), col("rates"))
        ),
    )
    return (
        totals_df.withColumn("rates", transform("counts", _transition_rates))
        .select(posexplode(distributions).alias("months_ahead", "mix"))
        .select(
            "months_ahead",
            explode(map_from_arrays(states, "mix")).alias(
                "score_band", "expected_loans"
            ),
        )
    )


def _count_band_transitions(loans: DataFrame, settings: Settings) -> DataFrame:
    """Count open loans by month-end, band and next band.

    ``is_observed`` is true once the following month has been loaded.
    """
    month = month_index("date_key")
    window = loan_history_window()
    has_next_month = lead(month).over(window) == month + 1
    to_band = when(has_next_month, lead("from_band").over(window)).otherwise(GONE)
    counts_df = (
        get_latest_loans(loans, settings, "curr_fico")
        .filter("is_open")
        .withColumn("from_band", score_band("curr_fico"))
        .withColumn("to_band", to_band)
        .groupBy("date_key", "from_band", "to_band")
        .agg(F.count("*").alias("loan_count"))
    )
    month_ends_df = broadcast(get_ledger_month_ends(loans).toDF("next_key"))
    return counts_df.join(
        month_ends_df, next_month_end("date_key") == col("next_key"), "left"
    ).select(*counts_df.columns, isnotnull("next_key").alias("is_observed"))


def _transition_rates(counts: Column, origin: Column) -> Column:
    """Normalize one state's transition counts to rates; return the identity row if all are zero."""
    total = _array_sum(counts)
    return transform(
        counts,
        lambda count, target: coalesce(
            try_divide(count, total), (target == origin).cast("double")
        ),
    )


def _apply_transition(distribution: Column, rates: Column) -> Column:
    """Advance the distribution one month by multiplying it by the transition matrix."""
    return transform(
        distribution,
        lambda _, target: _array_sum(
            zip_with(distribution, rates, lambda loans, row: loans * row[target])
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
