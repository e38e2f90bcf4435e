"""Run the close for one month-end and publish its results."""

from __future__ import annotations

from dataclasses import replace
from enum import StrEnum, auto
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, struct

from creditclose.functions.aggregates import highest
from creditclose.functions.text import TextMatch
from creditclose.operators.ranking import sort_with_rank
from creditclose.plans.reviews import get_month_end_reviews, fingerprint_reviews
from creditclose.plans.snapshot import build_snapshot, is_included, reconcile
from creditclose.settings import DEFAULT_SETTINGS, REAL_ESTATE_CATEGORIES, Settings
from creditclose.sources.folders import Folder, PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.schemas import REVIEW_TABLES
from creditclose.sources.staging import materialize
from creditclose.sources.tables import FileBundle, Table


class SnapshotStage(StrEnum):
    """Processing stage of the ``snapshot`` table, which is shared by several jobs."""

    BUILT = auto()
    BACKFILLED = auto()
    BUILT_EARLY = auto()
    REFRESHED = auto()
    CLOSED = auto()
    AMENDED = auto()


def month_end_reconciliation(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full close: resolve every open loan's scores and LTV, and flag reviewed loans.

    Validates the eight inputs, writes the backfilled snapshot to ``snapshot``, publishes each
    source system's reviewed loans to ``extracts``, and returns the stored snapshot. Safe to rerun
    after a failure.
    """
    return close(Inputs(spark, data), resolve_output_folder(spark, output), settings)


def close(inputs: Inputs, folder: Folder, settings: Settings) -> DataFrame:
    """Run ``month_end_reconciliation`` on an existing ``Inputs`` instance."""
    reconciled_df = reconcile(inputs.check(as_of=settings.as_of), settings)
    metadata = build_snapshot_metadata(SnapshotStage.CLOSED, inputs, settings)
    snapshot_df = Table(folder / "snapshot").replace(reconciled_df, **metadata)
    deliver_extracts(folder)
    return snapshot_df


def build_snapshot_metadata(
    stage: SnapshotStage, inputs: Inputs, settings: Settings
) -> dict:
    """Build the metadata that downstream jobs use to check whether they can resume from a snapshot."""
    review_fingerprint = fingerprint_reviews(inputs, settings.as_of)
    return {
        "stage": stage,
        "settings": settings.as_note(),
        "reviews": review_fingerprint,
    }


def reviewed_loan_extracts(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the close and return the published reviewed-loan extracts, labelled by ``extract_name``."""
    folder = resolve_output_folder(spark, output)
    month_end_reconciliation(spark, data, output=folder.path, settings=settings)
    return read_extracts(folder)


def deliver_extracts(folder: Folder) -> None:
    """Overwrite all extracts together, in a single scan of the output folder's stored snapshot.

    A source without reviewed loans gets an empty extract.
    """
    table = Table(folder / "snapshot")
    snapshot_df = table.read()
    settings = table.notes["settings"]
    text_match = TextMatch(settings["text_match"])
    extracts_df = snapshot_df.filter(is_included()).select(
        text_match.key("source_code").alias("extract_name"), "*"
    )

    metadata = {
        "as_of": settings["as_of"],
        "snapshot": table.version,
        "schema": extracts_df.schema.toDDL(),
    }
    with FileBundle(folder / "extracts").replacing(**metadata) as target:
        extracts_df.write.partitionBy("extract_name").parquet(target.path)
        written_sources = {
            unquote(name.partition("=")[2]) for name in target.glob("extract_name=*")
        }
        for name in set(map(text_match.literal, settings["sources"])) - written_sources:
            snapshot_df.limit(0).write.parquet(
                (target / f"extract_name={quote(name, '')}").path
            )


def read_extracts(folder: Folder) -> DataFrame:
    """Read an output folder's latest published extracts, with ``extract_name`` as the first column."""
    bundle = FileBundle(folder / "extracts")
    path = bundle.folder.path
    extracts_df = folder.spark.read.schema(bundle.notes["schema"]).parquet(path)
    return extracts_df.select("extract_name", *extracts_df.drop("extract_name").columns)


def consolidate_reviews(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    name: str = "reviews",
) -> DataFrame:
    """Union and deduplicate the month-end's three review lists.

    The result overwrites the table and the temp view called ``name``.
    """
    inputs = Inputs(spark, data).check(REVIEW_TABLES, settings.as_of)
    return _save_table(
        get_month_end_reviews(inputs, settings),
        output,
        name,
        settings=settings.as_note(),
    )


def build_credit_snapshot(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    name: str = "snapshot",
) -> DataFrame:
    """Build the month-end snapshot from source system values only, before backfilling from reviews.

    The result overwrites the table and the temp view called ``name``. The update jobs resume
    from the ``snapshot`` table.
    """
    inputs = Inputs(spark, data).check(as_of=settings.as_of)
    metadata = build_snapshot_metadata(SnapshotStage.BUILT, inputs, settings)
    return _save_table(build_snapshot(inputs, settings), output, name, **metadata)


def real_estate_snapshot_with_balance(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile only loans secured by real estate, and include their original balance."""
    real_estate_settings = replace(
        settings, categories=REAL_ESTATE_CATEGORIES, include_balance=True
    )
    return reconcile(Inputs(spark, data), real_estate_settings)


def report_sort_key(match: TextMatch) -> Column:
    """Return the report's sort key: source, category (nulls first), LTV descending (nulls last)."""
    section_keys = [match.key("source_code"), match.key("category")]
    return struct(*section_keys, isnull("orig_ltv"), highest("orig_ltv"))


def ordered_snapshot_report(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the reconciled book as a report, sorted by descending LTV within each section.

    Reading the files in ``report`` in filename order preserves the sort order. ``report_rank``
    is a global rank, and tied rows share the same rank.
    """
    snapshot_df = materialize(
        reconcile(Inputs(spark, data).check(as_of=settings.as_of), settings)
    )
    report_df = sort_with_rank(
        snapshot_df, report_sort_key(settings.text_match), "report_rank"
    )
    bundle = FileBundle(resolve_output_folder(spark, output) / "report")
    with bundle.replacing(as_of=settings.as_of.isoformat()) as target:
        report_df.write.parquet(target.path)
    return spark.read.schema(report_df.schema).parquet(bundle.folder.path)


def _save_table(
    df: DataFrame, output: PathLike | None, name: str, **metadata: object
) -> DataFrame:
    table = Table(resolve_output_folder(df.sparkSession, output) / name)
    stored_df = table.replace(df, **metadata)
    stored_df.createOrReplaceTempView(name)
    return stored_df
