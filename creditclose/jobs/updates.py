"""Update a stored snapshot and its extracts from the review lists.

Several jobs write to the ``snapshot`` table, whose metadata records how it was built. An update
reuses the stored snapshot only if it matches the base snapshot that the update expects. A settings
mismatch raises an error, and a stage mismatch triggers a rebuild from the inputs.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditclose.jobs.month_end import (
    SnapshotStage,
    close,
    deliver_extracts,
    read_extracts,
    build_snapshot_metadata,
)
from creditclose.plans.reviews import read_review_entries, fingerprint_reviews
from creditclose.plans.snapshot import build_snapshot, update_from_reviews
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.folders import Folder, PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.schemas import REVIEW_TABLES
from creditclose.sources.tables import Table

log = logging.getLogger(__name__)


def backfill_stored_snapshot(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill the stored snapshot's missing scores and ratios from the review lists.

    Starts from the unfilled snapshot of ``build_credit_snapshot``, writing it first if needed.
    Never overwrites existing values or adds rows. Regenerates the extracts and returns the
    updated table.
    """
    inputs = Inputs(spark, data).check(REVIEW_TABLES, settings.as_of)
    folder = resolve_output_folder(spark, output)
    if not _snapshot_matches(
        folder, settings, (SnapshotStage.BUILT, SnapshotStage.BACKFILLED)
    ):
        _write_base_snapshot(folder, inputs, settings, SnapshotStage.BUILT)

    table = Table(folder / "snapshot")
    reviews_df = read_review_entries(inputs, settings.as_of)
    backfilled_df = update_from_reviews(table.read(), reviews_df, settings.text_match)
    table.replace(backfilled_df, stage=SnapshotStage.BACKFILLED)
    deliver_extracts(folder)
    return table.read()


def refresh_review_flags(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoff: datetime | None = None,
    refresh_flag: bool = True,
    refresh_status: bool = True,
) -> DataFrame:
    """Apply late-arriving reviews to the stored snapshot's flag, status and missing values.

    Starts from the unfilled snapshot built with the reviews loaded by ``cutoff`` (by default the
    first close), writing it first if needed. The update itself reads neither the ledger nor the
    lookups. Regenerates the extracts and returns the updated rows, with their previous flag in
    ``was_included``.
    """
    inputs = Inputs(spark, data).check(REVIEW_TABLES, settings.as_of)
    cutoff_inputs = inputs.loaded_before(cutoff or settings.first_close, REVIEW_TABLES)
    folder = resolve_output_folder(spark, output)
    if not _snapshot_matches(
        folder,
        settings,
        (SnapshotStage.BUILT, SnapshotStage.BUILT_EARLY, SnapshotStage.REFRESHED),
        cutoff_inputs,
    ):
        _write_base_snapshot(folder, cutoff_inputs, settings, SnapshotStage.BUILT_EARLY)

    table = Table(folder / "snapshot")
    refreshed_df = update_from_reviews(
        table.read().withColumn("was_included", col("included")),
        read_review_entries(inputs, settings.as_of),
        settings.text_match,
        refresh_flag=refresh_flag,
        refresh_status=refresh_status,
    )
    staged_write = table.write(refreshed_df)
    table.publish(
        staged_write.without("was_included"),
        replacing=[()],
        stage=SnapshotStage.REFRESHED,
    )
    deliver_extracts(folder)
    return table.scan(staged_write)


def redeliver_extracts(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Apply late-arriving reviews to a stored close and regenerate its extracts without a rebuild.

    Starts from the close built with the reviews loaded by ``cutoff`` (by default the first close),
    running it first if needed. Flags and statuses are refreshed from the current reviews, and
    values filled by the close are preserved. Returns the delivered extracts, labelled by name.
    """
    inputs = Inputs(spark, data).check(REVIEW_TABLES, settings.as_of)
    cutoff_inputs = inputs.loaded_before(cutoff or settings.first_close, REVIEW_TABLES)
    folder = resolve_output_folder(spark, output)
    if not _snapshot_matches(
        folder, settings, (SnapshotStage.CLOSED, SnapshotStage.AMENDED), cutoff_inputs
    ):
        close(cutoff_inputs, folder, settings)

    table = Table(folder / "snapshot")
    reviews_df = read_review_entries(inputs, settings.as_of)
    amended_df = update_from_reviews(
        table.read(),
        reviews_df,
        settings.text_match,
        refresh_flag=True,
        refresh_status=True,
    )
    table.replace(amended_df, stage=SnapshotStage.AMENDED)
    deliver_extracts(folder)
    return read_extracts(folder)


def _snapshot_matches(
    folder: Folder,
    settings: Settings,
    stages: Collection[SnapshotStage],
    expected_inputs: Inputs | None = None,
) -> bool:
    """Check the stored snapshot's stage and, given ``expected_inputs``, its review fingerprint."""
    table = Table(folder / "snapshot")
    if not table.exists:
        return False
    if table.notes.get("settings") != settings.as_note():
        raise ValueError(
            f"{table.root.path} has other settings: {table.notes.get('settings')}"
        )
    matches = table.notes["stage"] in stages
    if matches and expected_inputs is not None:
        matches = table.notes["reviews"] == fingerprint_reviews(
            expected_inputs, settings.as_of
        )
    if not matches:
        log.warning("rebuilding %s, which is not the one to update", table.root.path)
    return matches


def _write_base_snapshot(
    folder: Folder, inputs: Inputs, settings: Settings, stage: SnapshotStage
) -> None:
    snapshot_df = build_snapshot(inputs.check(), settings)
    Table(folder / "snapshot").replace(
        snapshot_df, **build_snapshot_metadata(stage, inputs, settings)
    )
