"""Deduplicate long byte substrings using per-shard suffix arrays, keeping the first occurrence."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditclose.llm.arrays import to_byte_buffers, concat_ranges
from creditclose.llm.frames import apply_arrow_udf, text_bytes
from creditclose.llm.minimisers import UnitSequence, WindowConfig, with_repeated_spans
from creditclose.llm.suffix_array import build_plcp_array, build_suffix_array


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, max_bucket: int = 1000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    The data is sharded by content, so all occurrences of a substring land in the same shard; see
    ``minimisers``. Each shard's suffix array then identifies the first occurrence of every
    substring. Substrings are evaluated on the original input, may overlap, and never cross
    document boundaries.

    Occurrences are ordered by document id, then by offset within the document. Null ids sort last,
    and different texts with the same id are ordered by a hash. Rows with the same id and text are
    treated as one document, and each receives the result. Nothing is removed from null, empty or
    short texts.

    Args:
        max_bucket: Maximum number of distinct strings in a minimiser's bucket before it is split.
            Bounds memory usage and does not affect the result.

    Returns:
        All input rows with ``removed`` (the maximal ``[start, end)`` ranges of removed UTF-8
        bytes) and ``kept_bytes`` (the remaining bytes). A range boundary may fall inside a
        multi-byte character.
    """
    keep_mask_fn = partial(_first_occurrence_mask, length=length)
    annotated = with_repeated_spans(
        docs, WindowConfig(length, _split_byte_units), keep_mask_fn, max_bucket
    )
    kept_bytes = apply_arrow_udf(_remove_spans, "binary", text_bytes(), col("removed"))
    return annotated.withColumn("kept_bytes", kept_bytes)


def _split_byte_units(texts: pa.Array) -> UnitSequence:
    data, bounds = to_byte_buffers(texts)
    return UnitSequence(data.astype(np.uint64), bounds, data, np.arange(len(data) + 1))


def _first_occurrence_mask(
    strings: pa.Array, _copies: np.ndarray, length: int
) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each distinct window in ``strings``."""
    data, bounds = to_byte_buffers(strings)
    suffix_array = build_suffix_array(data)
    lcp = build_plcp_array(data, suffix_array)[suffix_array]

    # Exclude suffixes whose first ``length`` bytes cross into the next string.
    starts = concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)
    window_ids = np.full(len(data), len(starts), np.int32)
    window_ids[starts] = np.arange(len(starts))
    is_first = np.zeros(len(starts) + 1, bool)
    is_first[
        np.minimum.reduceat(window_ids[suffix_array], np.flatnonzero(lcp < length))
    ] = True
    return is_first[:-1]


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends, strict=True))
