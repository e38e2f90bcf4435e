"""Find duplicate windows in a corpus without shuffling every window.

A window is a fixed number of consecutive units (bytes or words). Its minimiser is the smallest
hash among its shorter n-grams, so identical windows have the same minimiser and adjacent windows
usually do too. A run of windows that share a minimiser is a super-k-mer.

1. Shuffle only the minimisers. If a minimiser occurs once, its windows are unique. All other
   windows are duplicate candidates.
2. Shuffle the candidates as super-k-mers, one packed string each, and deduplicate the strings.
3. Split buckets with too many distinct strings by re-bucketing on longer minimisers, and finally
   on whole windows. This keeps every bucket small without dropping any window.
4. Pass complete buckets to the caller's ``judge`` predicate, which selects the windows to keep.
   The remaining candidates are the duplicates.

Hashes are used only for bucketing, so a collision adds work but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from creditclose.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_bytes,
    concat_ranges,
    hash_uint64,
    rebatch_by_key,
)
from creditclose.llm.frames import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    document_sort_key,
    doc_key_expressions,
    text_bytes,
)
from creditclose.operators.conform import project, union_by_name
from creditclose.operators.joins import Join, salted_join
from creditclose.sources.staging import materialize, materialize_if_nonempty

# Hash texts in batches small enough to fit in the CPU cache.
BATCH_BYTES = 1 << 16
# Periodic text can keep the same minimiser indefinitely, so cap runs at this many windows.
MAX_RUN_LENGTH = 256
# Approximate number of packed strings per keep-predicate call. Buckets are never split.
STRINGS_PER_SHARD = 4096

_STRINGS_SCHEMA = (
    "minimiser long, text binary, row_hash long, doc_id long, start int, copies long"
)


class UnitSequence(NamedTuple):
    """Multiple texts concatenated into one sequence of units.

    Attributes:
        codes: An unsigned 64-bit hash of each unit.
        bounds: The offsets of the texts in the unit sequence.
        packed: The concatenated bytes of the units.
        offsets: The offsets of the units in ``packed``.
    """

    codes: np.ndarray
    bounds: np.ndarray
    packed: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class WindowConfig:
    """The window ``length`` in units, and the ``split`` function that tokenises texts into units."""

    length: int
    split: Callable[[pa.Array], UnitSequence]

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a window must hold at least one unit")

    @property
    def minimiser_widths(self) -> list[int]:
        """Ascending widths. The first makes chance matches rare; the rest split large buckets."""
        return sorted(
            {max(1, self.length * percent // 100) for percent in (32, 64, 90, 100)}
        )


# Takes packed strings in corpus order and their occurrence counts. Returns one boolean per window,
# in order, indicating whether to keep that window in the string's first occurrence.
KeepPredicate = Callable[[pa.Array, np.ndarray], np.ndarray]


def with_repeated_spans(
    docs: DataFrame, windows: WindowConfig, judge: KeepPredicate, max_bucket: int
) -> DataFrame:
    """Add ``removed``: the maximal ``[start, end)`` unit spans covered by duplicate windows."""
    texts = project(docs, **doc_key_expressions(), text=text_bytes())
    candidates = materialize(_find_candidate_ranges(texts, windows))
    passages = _extract_passages(
        join_on_doc_key(texts, candidates).filter(isnotnull("starts")), windows
    )
    kept_ranges = _cleared_ranges(
        _split_oversized_buckets(passages, windows, max_bucket), windows, judge
    )
    spans = materialize(
        _compute_repeated_spans(candidates, kept_ranges, windows.length)
    )
    return join_on_doc_key(docs, spans).withColumn(
        "removed", coalesce("removed", array())
    )


class _WindowRuns(NamedTuple):
    """Window runs as offsets into the unit sequence. ``periodic`` runs may contain duplicates."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    minimiser: np.ndarray
    periodic: np.ndarray


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _find_minimiser_runs(units: UnitSequence, length: int, width: int) -> _WindowRuns:
    multipliers = iter(hash_uint64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1))
    hashes = hash_uint64(
        _sliding_reduce(
            units.codes, width, lambda left, right: left * next(multipliers) + right
        )
    )
    minimisers = _sliding_reduce(hashes, length - width + 1, np.minimum)

    stops = np.maximum(units.bounds[1:] - length + 1, units.bounds[:-1])
    change_points = np.flatnonzero(minimisers[1:] != minimisers[:-1]) + 1
    boundaries = np.sort(np.concatenate((change_points, units.bounds[:-1], stops)))
    text_idx = np.searchsorted(units.bounds[:-1], boundaries[:-1], "right") - 1
    run_counts = -(-np.diff(boundaries) // MAX_RUN_LENGTH) * (
        boundaries[:-1] < stops[text_idx]
    )
    start = (
        np.repeat(boundaries[:-1], run_counts)
        + concat_ranges(0, run_counts) * MAX_RUN_LENGTH
    )
    end = np.minimum(start + MAX_RUN_LENGTH, np.repeat(boundaries[1:], run_counts))

    # If a run continues after its minimiser slides out of the window, the minimiser occurs again.
    exit_positions = np.flatnonzero(hashes[: len(minimisers)] == minimisers)
    periodic = np.searchsorted(exit_positions, end - 1) > np.searchsorted(
        exit_positions, start
    )
    return _WindowRuns(
        np.repeat(text_idx, run_counts),
        start,
        end,
        minimisers[start].view(np.int64),
        periodic,
    )


def _pack_unit_ranges(
    units: UnitSequence, first: np.ndarray, stop: np.ndarray
) -> pa.Array:
    """Pack each ``[first, stop)`` range of units into one binary string."""
    sizes = units.offsets[stop] - units.offsets[first]
    return to_binary_array(
        units.packed[concat_ranges(units.offsets[first], sizes)],
        lengths_to_offsets(sizes),
    )


def _find_candidate_ranges(texts: DataFrame, windows: WindowConfig) -> DataFrame:
    """Find each document's window ranges whose minimiser occurs more than once in the corpus."""

    def sketch_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        units = windows.split(chunk["text"])
        runs = _find_minimiser_runs(units, windows.length, windows.minimiser_widths[0])
        return pa.record_batch(
            {
                "minimiser": runs.minimiser,
                "repeats": runs.periodic,
                **{name: chunk[name].take(runs.text) for name in DOC_KEY_COLUMNS},
                "start": (runs.start - units.bounds[runs.text]).astype(np.int32),
                "end": (runs.end - units.bounds[runs.text]).astype(np.int32),
            }
        )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sketches = map(sketch_chunk, rebatch_by_bytes([batch], "text", BATCH_BYTES))
            yield from _mark_batch_duplicates(
                pa.Table.from_batches(sketches)
            ).to_batches(1 << 16)

    schema = "minimiser long, repeats boolean, row_hash long, doc_id long, start int, end int"
    minimiser_count = count("*").over(Window.partitionBy("minimiser"))
    # A run's shuffle key depends on its batch, so a retried task must produce identical batches.
    sorted_texts = texts.sortWithinPartitions(*DOC_KEY_COLUMNS)
    runs = sorted_texts.mapInArrow(sketch_partition, schema).withColumn(
        "meetings", minimiser_count
    )
    return _merge_adjacent_runs(runs.filter(col("repeats") | (col("meetings") > 1)))


def _mark_batch_duplicates(runs: pa.Table) -> pa.Table:
    """Flag minimisers duplicated within a batch, and salt the key of all but each one's first run."""
    keys = runs["minimiser"].to_numpy()
    _, first_idx, inverse, counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    salted_keys = keys ^ (runs["row_hash"].to_numpy() + np.arange(len(keys)))
    salted_keys[first_idx] = keys[first_idx]
    is_repeated = runs["repeats"].to_numpy() | (counts[inverse] > 1)
    return runs.set_column(0, "minimiser", [salted_keys]).set_column(
        1, "repeats", [is_repeated]
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs into sorted ``starts`` and ``ends`` per document. Runs must not overlap."""
    endpoints = runs.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set("start").alias("starts"), collect_set("end").alias("ends")
    )
    return project(
        endpoints,
        *DOC_KEY_COLUMNS,
        starts=sort_array(array_except("starts", "ends")),
        ends=sort_array(array_except("ends", "starts")),
    )


def _extract_passages(candidate_docs: DataFrame, windows: WindowConfig) -> DataFrame:
    """Extract each candidate range's text, deduplicating before overlapping splits inflate it."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            units = windows.split(chunk["text"])
            text_idx = np.repeat(np.arange(len(chunk)), chunk["starts"].value_lengths())
            start, end = (
                chunk[name].flatten().to_numpy() for name in ("starts", "ends")
            )
            offset = units.bounds[text_idx]
            yield pa.record_batch(
                {
                    "text": _pack_unit_ranges(
                        units, offset + start, offset + end + windows.length - 1
                    ),
                    **{name: chunk[name].take(text_idx) for name in DOC_KEY_COLUMNS},
                    "start": start,
                }
            )

    passages = candidate_docs.mapInArrow(
        extract_partition, "text binary, row_hash long, doc_id long, start int"
    )
    return _deduplicate_strings(
        passages.withColumns({"minimiser": xxhash64("text"), "copies": lit(1)})
    )


def _split_super_kmers(
    strings: DataFrame, windows: WindowConfig, width: int
) -> DataFrame:
    """Split strings where the minimiser changes. ``start`` is the unit offset in the document."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            units = windows.split(chunk["text"])
            runs = _find_minimiser_runs(units, windows.length, width)
            offset = chunk["start"].to_numpy() - units.bounds[:-1]
            yield pa.record_batch(
                {
                    "minimiser": runs.minimiser,
                    "text": _pack_unit_ranges(
                        units, runs.start, runs.end + windows.length - 1
                    ),
                    **{name: chunk[name].take(runs.text) for name in DOC_KEY_COLUMNS},
                    "start": (offset[runs.text] + runs.start).astype(np.int32),
                    "copies": chunk["copies"].take(runs.text),
                }
            )

    return _deduplicate_strings(strings.mapInArrow(split_partition, _STRINGS_SCHEMA))


def _deduplicate_strings(strings: DataFrame) -> DataFrame:
    """Return one row per distinct string, with its first occurrence and total ``copies``."""
    grouped = strings.groupBy("minimiser", "text").agg(
        F.min(document_sort_key("start")).alias("first"),
        F.sum("copies").alias("copies"),
    )
    first_occurrence_cols = ("first.row_hash", "first.doc_id", "first.start")
    return materialize(
        grouped.select("minimiser", "text", *first_occurrence_cols, "copies")
    )


def _split_oversized_buckets(
    passages: DataFrame, windows: WindowConfig, max_bucket: int
) -> DataFrame:
    min_width, *longer_widths = windows.minimiser_widths
    finalized_dfs, strings = [], _split_super_kmers(passages, windows, min_width)
    for width in longer_widths:
        bucket_sizes = strings.groupBy("minimiser").count()
        oversized_buckets = materialize_if_nonempty(
            bucket_sizes.filter(col("count") > max_bucket)
        )
        if oversized_buckets is None:
            break
        within_limit_df, oversized_df = (
            salted_join(
                strings, Join(oversized_buckets, ["minimiser"], how, unique=True)
            )
            for how in ("anti", "semi")
        )
        finalized_dfs.append(within_limit_df)
        strings = _split_super_kmers(oversized_df, windows, width)
    return union_by_name([*finalized_dfs, strings])


def _cleared_ranges(
    strings: DataFrame, windows: WindowConfig, judge: KeepPredicate
) -> DataFrame:
    def find_kept_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "minimiser", STRINGS_PER_SHARD):
            shard = shard.sort_by(
                [(name, "ascending") for name in ("doc_id", "row_hash", "start")]
            )
            keep_mask = judge(shard["text"], shard["copies"].to_numpy())
            window_counts = (
                np.diff(windows.split(shard["text"]).bounds) - windows.length + 1
            )
            string_idx = np.repeat(np.arange(len(shard)), window_counts)[keep_mask]
            positions = concat_ranges(shard["start"].to_numpy(), window_counts)[
                keep_mask
            ].astype(np.int32)
            is_range_start = (np.diff(string_idx, prepend=-1) != 0) | (
                np.diff(positions, prepend=-1) != 1
            )
            yield pa.record_batch(
                {
                    **{
                        name: shard[name].take(string_idx[is_range_start])
                        for name in DOC_KEY_COLUMNS
                    },
                    "start": positions[is_range_start],
                    "end": positions[np.roll(is_range_start, -1)] + 1,
                }
            )

    buckets = strings.repartition("minimiser").sortWithinPartitions("minimiser")
    return _merge_adjacent_runs(
        buckets.mapInArrow(
            find_kept_ranges, "row_hash long, doc_id long, start int, end int"
        )
    )


def _compute_repeated_spans(
    candidates: DataFrame, kept_ranges: DataFrame, length: int
) -> DataFrame:
    """Subtract the kept ranges from the candidates and extend the rest to cover whole windows."""
    kept_ranges = kept_ranges.toDF(
        "cleared_hash", "cleared_id", "cleared_starts", "cleared_ends"
    )
    join_condition = expr("row_hash = cleared_hash AND doc_id <=> cleared_id")

    def array_difference(left: str, right: str) -> Column:
        return array_except(coalesce(left, array()), coalesce(right, array()))

    range_starts = concat(
        array_difference("starts", "cleared_starts"),
        array_difference("cleared_ends", "ends"),
    )
    range_ends = concat(
        array_difference("ends", "cleared_ends"),
        array_difference("cleared_starts", "starts"),
    )
    duplicate_ranges = project(
        candidates.join(kept_ranges, join_condition, "left"),
        *DOC_KEY_COLUMNS,
        starts=sort_array(range_starts),
        ends=transform(sort_array(range_ends), lambda end: end + length - 1),
    )
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("ends", i - 1))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(end < get("starts", i + 1), lit(True))
    )
    spans = zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    return project(duplicate_ranges, *DOC_KEY_COLUMNS, removed=spans)
