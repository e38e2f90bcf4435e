"""Build a shard's suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array.

Based on Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting"
(DCC 2009), and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (CPM 2009).
"""

from __future__ import annotations

import numpy as np

from creditclose.llm.arrays import lengths_to_offsets, index_within_runs, run_start_mask

_UNFILLED = -1
# Below this block size, a Python loop is faster than vectorising with NumPy.
_MIN_BLOCK = 96


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int32)
    text[:-1] = data
    text[:-1] += 1
    return _sais(text)[1:]


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at
    the previous position. Only irreducible values are computed directly, eight bytes at a time.
    """
    size = len(data)
    positions = np.arange(size)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    prev_byte = np.concatenate(([-1], data[:-1], [-2]), dtype=np.int16)
    windows = _uint64_windows(data)

    match_end = np.zeros(size, np.int64)
    pending = np.flatnonzero(prev_byte[:size] != prev_byte[predecessor])
    pos, pred_pos = pending, predecessor[pending]
    while len(pending):
        prefix_len = _common_prefix_bytes(windows[pos], windows[pred_pos])
        step = np.minimum(prefix_len, size - np.maximum(pos, pred_pos))
        match_end[pending] = pos + step
        active = np.flatnonzero(step == 8)
        pending = pending[active]
        pos = pos[active] + 8
        pred_pos = pred_pos[active] + 8
    return np.maximum.accumulate(match_end) - positions


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset, including the end, as a zero-padded uint64."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bytes of each pair of little-endian uint64 values."""
    difference = left ^ right
    return np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3


def _sais(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique zero sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text)
    is_s_type = _classify_suffix_types(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    sorted_lms = lms_positions[_sais(_rank_lms_substrings(text, lms_positions))]
    return _InducedSorter(text, is_s_type, counts).induce(sorted_lms)


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: the last one, and each one smaller than the next."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = (text[:-1] < text[1:])[run_ends]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(text: np.ndarray, lms_positions: np.ndarray) -> np.ndarray:
    """Return the rank of each leftmost S-type (LMS) substring, in text order.

    Most LMS substrings are short, so they are sorted by as many symbols as fit in one integer key,
    and further symbols are read only to break ties. A substring that is a prefix of another sorts
    after it, because its last symbol is S-type while the longer one's symbol there is L-type.
    """
    pad_symbol = int(text.max()) + 1
    symbol_bits = pad_symbol.bit_length()
    symbols_per_key = (63 - len(lms_positions).bit_length()) // symbol_bits
    ranks = np.zeros(len(lms_positions), np.int64)
    tied = np.arange(len(lms_positions))
    pos = lms_positions
    remaining = np.diff(lms_positions, append=lms_positions[-1]) + 1
    while len(tied):
        keys = ranks[tied]
        for step in range(symbols_per_key):
            keys <<= symbol_bits
            keys |= np.where(
                remaining > step, text.take(pos + step, mode="clip"), pad_symbol
            )
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        ranks[tied] += index_within_runs(
            keys >> symbol_bits * symbols_per_key
        ) - index_within_runs(keys)

        is_run_start = run_start_mask(keys)
        active = np.flatnonzero(
            ~(is_run_start & np.roll(is_run_start, -1))
            & (remaining[order] >= symbols_per_key)
        )
        tied, order = tied[active], order[active]
        pos = pos[order] + symbols_per_key
        remaining = remaining[order] - symbols_per_key
    return lengths_to_offsets(np.bincount(ranks) > 0).astype(np.int32)[ranks]


class _InducedSorter:
    """Induces the full suffix array from the sorted LMS suffixes."""

    def __init__(
        self, text: np.ndarray, is_s_type: np.ndarray, counts: np.ndarray
    ) -> None:
        self.text = text
        self.bounds = lengths_to_offsets(counts)
        l_type_counts = np.bincount(text[~is_s_type], minlength=len(counts))
        sub_bucket_sizes = np.column_stack(
            (l_type_counts, counts - l_type_counts)
        ).ravel()
        self.holds_larger = np.repeat(
            np.tile([True, False], len(counts)), sub_bucket_sizes
        )
        # For each suffix, the bucket of the preceding suffix if it is L-type (``larger_before``)
        # or S-type (``smaller_before``), and -1 otherwise.
        downcast_text = text.astype(np.min_scalar_type(-len(counts)))
        self.larger_before = np.insert(
            np.where(is_s_type, -1, downcast_text)[:-1], 0, -1
        )
        self.smaller_before = np.insert(
            np.where(is_s_type, downcast_text, -1)[:-1], 0, -1
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        # Slots that the L-type pass never fills hold suffix 0, which induces nothing.
        suffix_array = self.holds_larger * _UNFILLED
        symbols = self.text[sorted_lms[::-1]]
        suffix_array[self.bounds[symbols + 1] - 1 - index_within_runs(symbols)] = (
            sorted_lms[::-1]
        )
        _induce_pass(suffix_array, self.larger_before, self.bounds[:-1].copy())

        reversed_array = np.where(self.holds_larger, suffix_array, _UNFILLED)[
            ::-1
        ].copy()
        _induce_pass(
            reversed_array, self.smaller_before, len(suffix_array) - self.bounds[1:]
        )
        return reversed_array[::-1]


def _induce_pass(
    suffix_array: np.ndarray, prev_bucket: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan the array once, inserting the suffix that precedes each entry into its bucket in place.

    Slots up to the next unfilled one are independent, so they are processed as a vectorised block.
    """
    slots = memoryview(suffix_array)
    buckets = memoryview(prev_bucket)
    next_free = memoryview(bucket_heads)
    cursor, block_size = 0, _MIN_BLOCK
    while cursor < len(suffix_array):
        block = suffix_array[cursor : cursor + 2 * block_size + 1024]
        first_unfilled = block.argmin()
        block_size = (
            first_unfilled if block[first_unfilled] == _UNFILLED else len(block)
        )
        if block_size < _MIN_BLOCK:
            block_size = _MIN_BLOCK
            for suffix in slots[cursor : cursor + block_size]:
                if (bucket := buckets[suffix]) >= 0:
                    slot = next_free[bucket]
                    slots[slot] = suffix - 1
                    next_free[bucket] = slot + 1
        else:
            target_buckets = prev_bucket.take(block[:block_size])
            sources = (target_buckets >= 0).nonzero()[0]
            sources = sources.take(target_buckets.take(sources).argsort(kind="stable"))
            target_buckets = target_buckets.take(sources)
            run_starts = run_start_mask(target_buckets).nonzero()[0]
            bucket_ids = target_buckets.take(run_starts)
            counts = np.append(run_starts[1:], len(sources)) - run_starts
            target_slots = (bucket_heads.take(bucket_ids) - run_starts).repeat(
                counts
            ) + np.arange(len(sources))
            suffix_array[target_slots] = block.take(sources) - 1
            bucket_heads[bucket_ids] += counts
        cursor += block_size
