"""Impact of loan renumbering on values that are looked up by servicing id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, lag, when

from creditclose.functions.text import normalize_text
from creditclose.operators.conform import unpivot_values
from creditclose.plans.ledger import loan_history_window, get_latest_loans
from creditclose.plans.scope import LOAN_KEY_COLUMNS
from creditclose.plans.snapshot import with_system_values
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.staging import materialize


def renumbering_effects(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each servicing id change of an open loan, with the system values for both ids.

    Lookup tables are not updated when a loan is renumbered, so it can lose its origination values
    or inherit those of the loan that previously had the id. If multiple rows match, the lowest
    score and the highest ratio are returned.
    """
    inputs = Inputs(spark, data)
    lag_columns = {"old_id": "new_id", "old_key": "date_key"}
    id_changes_df = materialize(
        get_latest_loans(
            inputs["loans"], settings, "formatted_id", "category", "lien_position"
        )
        .withColumnRenamed("formatted_id", "new_id")
        .withColumns(
            {
                name: lag(source).over(loan_history_window())
                for name, source in lag_columns.items()
            }
        )
        .filter(col("is_open") & isnotnull("old_key"))
        .filter(~equal_null(normalize_text("old_id"), normalize_text("new_id")))
    )
    unpivoted_ids = unpivot_values(
        {"old": ["old_id"], "new": ["new_id"]}, "under", "formatted_id"
    )

    def value_for(side: str, column_name: str) -> Column:
        return when(col("under") == side, col(column_name))

    comparison_df = (
        with_system_values(id_changes_df.select("*", unpivoted_ids), inputs, settings)
        .groupBy("date_key", *LOAN_KEY_COLUMNS, "old_id", "new_id")
        .agg(
            *(
                F.min(value_for(side, "orig_fico")).alias(f"{side}_orig_fico")
                for side in ("old", "new")
            ),
            *(
                F.max(value_for(side, "orig_ltv")).alias(f"{side}_orig_ltv")
                for side in ("old", "new")
            ),
        )
    )
    same_score = equal_null("old_orig_fico", "new_orig_fico")
    same_ratio = equal_null("old_orig_ltv", "new_orig_ltv")
    return comparison_df.withColumn("values_differ", ~(same_score & same_ratio))
