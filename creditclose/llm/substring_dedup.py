"""Remove all occurrences of long repeated word sequences, using minimiser buckets to count them."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditclose.llm.arrays import (
    to_byte_buffers,
    concat_ranges,
    run_start_mask,
    hash_uint64,
    split_words,
)
from creditclose.llm.frames import apply_arrow_udf, text_bytes, flatten_struct
from creditclose.llm.minimisers import UnitSequence, WindowConfig, with_repeated_spans


def remove_repeated_words(
    docs: DataFrame, length: int = 35, max_bucket: int = 1000
) -> DataFrame:
    """Remove every word covered by a ``length``-word window that occurs more than once.

    Consecutive windows that share a minimiser are packed into one string (a super-k-mer) and
    shuffled to that minimiser's bucket, where they are sorted and counted exactly; see
    ``minimisers``. Words are split on ASCII whitespace and compared without normalisation. Windows
    are evaluated on the original input and never cross document boundaries.

    All occurrences are removed, including the first, so ids are irrelevant and may be null.
    Duplicate rows count as repeats of each other. Nothing is removed from null, empty or short
    texts.

    Args:
        max_bucket: Maximum number of distinct strings in a bucket before it is split. Bounds
            memory usage and does not affect the result.

    Returns:
        All input rows with ``removed`` (the maximal ``[start, end)`` ranges of removed words),
        ``n_words`` (the input word count) and ``kept_text`` (the remaining words joined by single
        spaces).
    """
    keep_mask_fn = partial(_unique_window_mask, length=length)
    annotated = with_repeated_spans(
        docs, WindowConfig(length, _split_word_units), keep_mask_fn, max_bucket
    )
    deduplicated = apply_arrow_udf(
        _remove_spans, "n_words long, kept_text string", text_bytes(), col("removed")
    )
    return flatten_struct(annotated, deduplicated)


def _split_word_units(texts: pa.Array) -> UnitSequence:
    """Split texts into hashed word units, each packed with a trailing space."""
    words, bounds = split_words(texts)
    packed, offsets = to_byte_buffers(pc.binary_join_element_wise(words, "", " "))
    indexed_bytes = (concat_ranges(0, np.diff(offsets)) << 8 | packed).view(np.uint64)
    word_hashes = np.add.reduceat(hash_uint64(hash_uint64(indexed_bytes)), offsets[:-1])
    return UnitSequence(word_hashes, bounds, packed, offsets)


def _unique_window_mask(
    strings: pa.Array, copies: np.ndarray, length: int
) -> np.ndarray:
    """Return a boolean mask of the word windows in ``strings`` that occur exactly once."""
    words, bounds = split_words(strings)
    word_ids = words.dictionary_encode().indices.to_numpy()
    windows_per_string = np.diff(bounds) - length + 1
    windows = sliding_window_view(word_ids, length)[
        concat_ranges(bounds[:-1], windows_per_string)
    ]
    keys = windows.view(f"S{windows.itemsize * length}").ravel()

    order = np.argsort(keys)
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.cumsum(run_start_mask(keys[order]))
    return np.bincount(group_ids, np.repeat(copies, windows_per_string))[group_ids] == 1


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[int, str]:
    words, kept_words, cursor = text.split(), [], 0
    for span in spans:
        kept_words += words[cursor : span["start"]]
        cursor = span["end"]
    return len(words), b" ".join(kept_words + words[cursor:]).decode(errors="replace")
