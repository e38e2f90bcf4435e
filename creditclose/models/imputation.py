"""Impute origination FICO scores that are missing from all source systems and reviews."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, greatest, least, lit, nvl2, sqrt

from creditclose.functions.credit import (
    SCORE_RANGE,
    valid_ratio_or_null,
    valid_score_or_null,
)
from creditclose.models import training
from creditclose.operators.conform import project
from creditclose.plans.book import build_loan_book
from creditclose.plans.scope import LOAN_KEY_COLUMNS
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.folders import PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.staging import materialize
from creditclose.sources.tables import Table


def impute_orig_fico(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate every loan's origination score with a ridge regression fit on loans that have one.

    Writes the estimates to a separate table, ``score_estimates``, and saves the model and its
    holdout RMSE to ``score_model``. Training takes a single pass over the loans.
    """
    credit_features = {
        "score": valid_score_or_null("curr_fico") - 700,
        "ratio": valid_ratio_or_null("orig_ltv") - 75,
    }
    features = training.balance_and_age_features(
        settings.as_of
    ) | training.impute_with_missing_flags(credit_features)
    split = nvl2(
        valid_score_or_null("orig_fico"),
        training.assign_split("account_id"),
        lit("missing"),
    )
    book_df = materialize(
        build_loan_book(Inputs(spark, data), settings).withColumn("split", split)
    )
    loans_df = book_df.withColumns(features)
    train_df = loans_df.filter(training.in_split("train"))

    model, estimate = None, lit(None).cast("double")
    if not train_df.isEmpty():
        regression = LinearRegression(
            labelCol="orig_fico", regParam=0.2, standardization=False, solver="normal"
        )
        model = training.build_model_pipeline(features, regression).fit(train_df)
        min_score, max_score = map(lit, SCORE_RANGE)
        loans_df = model.transform(loans_df)
        estimate = least(greatest("prediction", min_score), max_score)

    folder = resolve_output_folder(spark, output)
    estimates_df = Table(folder / "score_estimates").replace(
        project(
            loans_df, *LOAN_KEY_COLUMNS, "split", "orig_fico", fico_estimate=estimate
        )
    )
    error = col("fico_estimate") - col("orig_fico")
    metrics_df = estimates_df.filter(training.in_split("holdout")).agg(
        count("*").alias("holdout_rows"), sqrt(avg(error * error)).alias("holdout_rmse")
    )
    training.save_model(folder / "score_model", model, **metrics_df.first().asDict())
    return estimates_df
