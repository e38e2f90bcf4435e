"""Cluster similar loans into segments for segment-level credit review."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
)

from creditclose.functions.credit import clean_credit_columns
from creditclose.operators.conform import project
from creditclose.plans.book import build_loan_book
from creditclose.plans.scope import LOAN_KEY_COLUMNS
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.folders import PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.staging import materialize
from creditclose.sources.tables import Table

FEATURES = ("orig_fico", "curr_fico", "orig_ltv", "log_balance")
SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)

# Number of k-means initializations to try before accepting a model with empty clusters.
MAX_STARTS = 3


def credit_segments(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    segments: int = 6,
) -> DataFrame:
    """Cluster loans with valid values by FICO scores, LTV and balance, using k-means.

    ``distance`` is a loan's distance from its segment centroid, in standard deviations. Overwrites
    the ``segment_profiles`` table with each segment's size and its raw and scaled feature means.
    """
    feature_exprs = {**clean_credit_columns(), "log_balance": log("orig_balance")}
    book_df = build_loan_book(Inputs(spark, data), settings)
    loans = materialize(
        project(
            book_df,
            *LOAN_KEY_COLUMNS,
            **{name: feature_exprs[name].cast("double") for name in FEATURES},
        ).dropna()
    )
    scaled_df = loans.withColumns(_standardize_features(loans))
    if loans.isEmpty():
        clustered_df = scaled_df.withColumn("segment", lit(0))
    else:
        features_df = VectorAssembler(
            inputCols=list(SCALED_FEATURES), outputCol="features"
        ).transform(scaled_df)
        clustered_df = _fit_kmeans(features_df, segments).transform(features_df)

    means = (avg(name).alias(f"mean_{name}") for name in (*FEATURES, *SCALED_FEATURES))
    profiles_df = Table(
        resolve_output_folder(spark, output) / "segment_profiles"
    ).replace(
        clustered_df.groupBy("segment").agg(count("*").alias("loan_count"), *means)
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in SCALED_FEATURES)
    )
    joined_df = clustered_df.join(broadcast(profiles_df), "segment")
    return project(joined_df, *LOAN_KEY_COLUMNS, "segment", distance=distance)


def _standardize_features(loans: DataFrame) -> dict[str, Column]:
    """Scale each feature to zero mean and unit variance; constant features become 0."""
    stat_exprs = (struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in FEATURES)
    stats = loans.agg(*stat_exprs).first()
    return {
        scaled_name: (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, scaled_name, (mean, stddev, has_variance) in zip(
            FEATURES, SCALED_FEATURES, stats
        )
    }


def _fit_kmeans(features_df: DataFrame, segments: int) -> KMeansModel:
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
        )
        model = kmeans.fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model
