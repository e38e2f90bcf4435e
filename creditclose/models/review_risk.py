"""Predict the loans for which a review is most likely to find incorrect source system values."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, nvl2

from creditclose.models import training
from creditclose.operators.conform import project
from creditclose.plans.book import deduplicate_loans
from creditclose.plans.scope import LOAN_KEY_COLUMNS
from creditclose.plans.snapshot import fill_from_joined_review, get_matched_loans
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.folders import PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.staging import materialize


def predict_review_differences(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict the probability that a review would contradict each loan's origination FICO or LTV.

    The logistic regression is trained on reviewed loans using only ledger attributes, so it also
    applies to unreviewed loans. Saves the model and its holdout AUC to ``review_risk_model``.
    """
    has_mismatch = greatest(
        *(col(n) != col(f"review_{n}") for n in ("orig_fico", "orig_ltv"))
    )
    compared_df = get_matched_loans(Inputs(spark, data), settings).withColumn(
        "differs", has_mismatch
    )
    labeled_df = deduplicate_loans(
        fill_from_joined_review(compared_df), label=F.max("differs").cast("int")
    )
    split = nvl2("label", training.assign_split("account_id"), lit("unlabelled"))
    features = training.balance_and_age_features(settings.as_of)
    loans_df = materialize(labeled_df.withColumn("split", split)).withColumns(features)
    train_df = loans_df.filter(training.in_split("train"))

    model = None
    probability = lit(None).cast("double")
    auc = None
    if not train_df.isEmpty():
        regression = LogisticRegression(
            family="binomial", regParam=0.002, standardization=False, tol=1e-4
        )
        model = training.build_model_pipeline(features, regression).fit(train_df)
        loans_df = model.transform(loans_df)
        probability = training.positive_probability()
        holdout_df = loans_df.filter(training.in_split("holdout"))
        if holdout_df.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator().evaluate(holdout_df)

    folder = resolve_output_folder(spark, output)
    training.save_model(folder / "review_risk_model", model, holdout_auc=auc)
    return project(
        loans_df, *LOAN_KEY_COLUMNS, "split", "label", probability=probability
    )
