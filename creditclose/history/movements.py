"""Month-over-month changes in the loan book."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from creditclose.functions.aggregates import (
    MONEY_TYPE,
    sum_counts,
    sum_money,
    sortable_struct,
)
from creditclose.functions.periods import month_index, next_month_end
from creditclose.functions.text import concat_matching_names
from creditclose.operators.conform import unpivot_values, project
from creditclose.plans.book import (
    BOOK_COLUMNS,
    normalize_identified_loans,
    record_precedence,
)
from creditclose.plans.ledger import (
    get_ledger_month_ends,
    loan_history_window,
    get_latest_loans,
)
from creditclose.plans.scope import LOAN_PARTITION_KEYS, LOAN_KEY_COLUMNS, in_month_ends
from creditclose.plans.snapshot import reconcile
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import InputData, Inputs

# Origination attributes, which should not change between month-ends.
STATIC_ATTRIBUTES = (
    "category",
    "lien_position",
    "orig_balance",
    "orig_date",
    "orig_fico",
    "orig_ltv",
)


def month_over_month_changes(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return loans that were added, dropped or had origination attributes changed since last month.

    Both month-ends are reconciled in one pass. A single aggregation deduplicates each loan's
    records and pairs the old record with the new one.
    """
    month_ends = {"old": settings.previous_month_end, "new": settings.as_of}
    balance_settings = replace(settings, include_balance=True)
    reconciled_df = normalize_identified_loans(
        reconcile(Inputs(spark, data), balance_settings, list(month_ends.values()))
    )
    record = sortable_struct(record_precedence(), BOOK_COLUMNS)
    paired_df = reconciled_df.groupBy(*LOAN_PARTITION_KEYS).agg(
        *(
            F.min(when(in_month_ends(month_end), record)).alias(side)
            for side, month_end in month_ends.items()
        )
    )

    changed_columns = concat_matching_names(
        {n: ~equal_null(f"old.{n}", f"new.{n}") for n in STATIC_ATTRIBUTES}
    )
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "dropped")
        .when(changed_columns != "", "changed")
    )
    return project(
        paired_df.withColumn("change_kind", change_kind).filter(
            isnotnull("change_kind")
        ),
        *LOAN_KEY_COLUMNS,
        "change_kind",
        changed_columns=when(col("change_kind") == "changed", changed_columns),
        old_orig_fico="old.orig_fico",
        new_orig_fico="new.orig_fico",
        old_orig_ltv="old.orig_ltv",
        new_orig_ltv="new.orig_ltv",
    )


def book_roll_forward(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a monthly roll-forward of open loans per source: opening, entries, exits and closing."""
    loans_df = Inputs(spark, data)["loans"]
    month = month_index("date_key")
    balance = coalesce("orig_balance", lit(0))
    window = loan_history_window()
    brought_forward = when(
        lag(month).over(window) == month - 1, lag(balance).over(window)
    )
    closing_df = (
        get_latest_loans(loans_df, settings, "orig_balance")
        .filter("is_open")
        .withColumn("brought_forward", brought_forward)
        .groupBy("date_key", "source_code")
        .agg(
            count("*").alias("loans"),
            count("brought_forward").alias("stayed"),
            sum_money(balance).alias("balance"),
            sum_money("brought_forward").alias("stayed_then"),
            sum_money(balance, isnotnull("brought_forward")).alias("stayed_now"),
        )
    )

    # Each month's closing totals are also the next month's opening totals.
    date_keys_by_role = {
        "closing": ["date_key"],
        "opening": [next_month_end("date_key")],
    }
    is_opening = col("role") == "opening"
    is_closing = col("role") == "closing"
    monthly_df = (
        closing_df.select(
            *closing_df.columns[1:],
            unpivot_values(date_keys_by_role, "role", "date_key"),
        )
        .groupBy("date_key", "source_code")
        .agg(
            sum_counts("loans", is_opening).alias("opening_loans"),
            sum_counts("loans", is_closing).alias("closing_loans"),
            sum_counts("stayed", is_closing).alias("stayed"),
            sum_money("balance", is_opening).alias("opening_balance"),
            sum_money("balance", is_closing).alias("closing_balance"),
            sum_money("stayed_then", is_closing).alias("stayed_then"),
            sum_money("stayed_now", is_closing).alias("stayed_now"),
        )
        .join(broadcast(get_ledger_month_ends(loans_df)), "date_key", "semi")
    )
    return project(
        monthly_df,
        "date_key",
        "source_code",
        "opening_loans",
        entered_loans=monthly_df.closing_loans - monthly_df.stayed,
        exited_loans=monthly_df.opening_loans - monthly_df.stayed,
        closing_loans="closing_loans",
        opening_balance="opening_balance",
        entered_balance=(monthly_df.closing_balance - monthly_df.stayed_now).cast(
            MONEY_TYPE
        ),
        exited_balance=(monthly_df.opening_balance - monthly_df.stayed_then).cast(
            MONEY_TYPE
        ),
        restated_balance=(monthly_df.stayed_now - monthly_df.stayed_then).cast(
            MONEY_TYPE
        ),
        closing_balance="closing_balance",
    )
