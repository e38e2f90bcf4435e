"""Shared model utilities: train/holdout split, loan features and model persistence."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    least,
    lit,
    log,
    substring,
    to_date,
    when,
    zeroifnull,
)

from creditclose.functions.periods import is_known_date
from creditclose.sources.folders import Folder
from creditclose.sources.tables import FileBundle

# Hashed rather than indexed, so the model size stays fixed regardless of cardinality.
CATEGORICAL_COLUMNS = ("source_code", "category", "lien_position")
NUM_HASH_FEATURES = 256

MAX_AGE_YEARS = 40


def assign_split(account_id: str) -> Column:
    """Hold out a fixed fifth of the accounts from training, so holdout metrics are unbiased."""
    return when(substring(account_id, -1, 1).isin("0", "5"), "holdout").otherwise(
        "train"
    )


def in_split(split_name: str) -> Column:
    return col("split") == split_name


def impute_with_missing_flags(features: Mapping[str, Column]) -> dict[str, Column]:
    """Fill nulls with 0 and add a missing indicator per feature. Expects roughly centered inputs."""
    imputed = {
        name: zeroifnull(value.cast("double")) for name, value in features.items()
    }
    missing_flags = {
        f"no_{name}": value.isNull().cast("double") for name, value in features.items()
    }
    return imputed | missing_flags


def balance_and_age_features(as_of: date) -> dict[str, Column]:
    """Build the log balance and loan age (in years) features, treating invalid values as missing."""
    age = datediff(to_date(lit(as_of.isoformat())), "orig_date") / 365.25
    has_valid_date = is_known_date("orig_date") & (age >= 0)
    return impute_with_missing_flags(
        {
            "size": log("orig_balance") - math.log(100_000),
            "age": when(has_valid_date, least(age, lit(MAX_AGE_YEARS))),
        }
    )


def build_model_pipeline(
    numeric_columns: Iterable[str], estimator: Estimator
) -> Pipeline:
    """Build a pipeline that fits the estimator on the numeric columns and ``CATEGORICAL_COLUMNS``.

    The estimator should regularize unstandardized weights, which shrinks those of rare categories.
    """
    hasher = FeatureHasher(
        inputCols=list(CATEGORICAL_COLUMNS),
        categoricalCols=list(CATEGORICAL_COLUMNS),
        numFeatures=NUM_HASH_FEATURES,
        outputCol="kind",
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_columns, "kind"], outputCol="features"
    )
    return Pipeline(stages=[hasher, assembler, estimator])


def positive_probability() -> Column:
    """Extract the probability of label 1 from a classifier's output."""
    return vector_to_array(col("probability"))[1]


def save_model(folder: Folder, model: PipelineModel | None, **scores: Any) -> None:
    """Overwrite the saved model and its metrics together.

    ``model`` is ``None`` when there was no usable training data.
    """
    with FileBundle(folder).replacing(
        is_trained=model is not None, scores=scores
    ) as target:
        if model is not None:
            model.save(target.path)


def load_model(folder: Folder) -> tuple[PipelineModel | None, dict[str, Any]]:
    """Load the saved model, or ``None`` if none was trained, and its metrics."""
    bundle = FileBundle(folder)
    path = bundle.folder.path
    return (
        PipelineModel.load(path) if bundle.notes["is_trained"] else None
    ), bundle.notes["scores"]
