"""Tests for byte- and word-level span deduplication and suffix arrays against naive references."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditclose.llm import minimisers
from creditclose.llm.frames import doc_key_expressions
from creditclose.llm.substring_dedup import remove_repeated_words
from creditclose.llm.suffix_array import build_plcp_array, build_suffix_array
from creditclose.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 255]), min_size=1, max_size=60),
    st.integers(1, 8),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats):
    text = bytes(pattern * repeats)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected_lcp


def test_blockwise_induced_sort_handles_long_text():
    text = generate_text(0, 2500).encode()
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@pytest.mark.parametrize("seed", range(5))
def test_suffix_array_resolves_ties_longer_than_one_sort_key(seed):
    rng = random.Random(seed)
    segments = [
        b"a"
        + b"z" * rng.randint(1, 40)
        + b"m" * rng.randint(0, 2)
        + rng.choice([b"", b"n", b"b"])
        for _ in range(200)
    ]
    text = b"".join(segments) + rng.randbytes(500) * 3
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def assert_later_bytes_removed(cleaned, length: int) -> list:
    rows = cleaned.withColumn("order", doc_key_expressions()["row_hash"]).collect()
    seen, expected_masks = set(), {}
    for row in sorted(
        rows, key=lambda row: (row.doc_id is None, row.doc_id, row.order)
    ):
        text = (row.text or "").encode()
        if (row.doc_id, text) not in expected_masks:
            removed_mask = expected_masks[row.doc_id, text] = bytearray(len(text))
            for start in range(len(text) - length + 1):
                if text[start : start + length] in seen:
                    removed_mask[start : start + length] = b"\1" * length
                seen.add(text[start : start + length])
        removed_mask = expected_masks[row.doc_id, text]
        assert list(map(tuple, row.removed)) == [
            run.span() for run in re.finditer(b"\1+", removed_mask)
        ]
        assert row.kept_bytes == bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
    return rows


def assert_repeated_words_removed(cleaned, length: int) -> list:
    def build_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]

    rows = cleaned.collect()
    counts = Counter(
        ngram for row in rows for ngram in build_ngrams(split_words(row.text))
    )
    for row in rows:
        words = split_words(row.text)
        duplicate_starts = [
            i for i, ngram in enumerate(build_ngrams(words)) if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        assert row.n_words == len(words)
        assert [i for span in row.removed for i in range(*span)] == sorted(
            removed_indices
        )
        assert row.kept_text == " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
    return rows


OPERATORS = pytest.mark.parametrize(
    ("remove", "assert_removed", "length"),
    [
        (remove_repeated_bytes, assert_later_bytes_removed, 100),
        (remove_repeated_words, assert_repeated_words_removed, 35),
    ],
    ids=["bytes", "words"],
)


@OPERATORS
def test_handles_edge_case_rows_and_column_name_collisions(
    spark, remove, assert_removed, length
):
    docs_df = make_edge_case_documents(
        spark, "REMOVED", "kept_bytes", "kept_text", "n_words"
    )
    assert_edge_case_rows_preserved(assert_removed(remove(docs_df), length))


@OPERATORS
def test_handles_empty_input(spark, remove, assert_removed, length):
    assert assert_removed(remove(make_documents(spark, [])), length) == []


@OPERATORS
def test_oversized_buckets_are_split_without_missing_duplicates(
    spark, monkeypatch, remove, assert_removed, length
):
    rng = random.Random(0)
    passage = generate_text(0, 90)
    spans = [sorted(rng.sample(range(len(passage)), 2)) for _ in range(150)]
    rows = [
        (
            rng.randrange(10**6),
            f"{generate_text(n + 1, 40)} {passage[a:b]} {generate_text(-n - 999, 40)}",
        )
        for n, (a, b) in enumerate(spans)
    ]
    max_bucket_sizes = []
    original_cleared_ranges = minimisers._cleared_ranges

    def record_max_bucket_size(strings_df, *args):
        max_bucket_sizes.append(
            strings_df.groupBy("minimiser").count().agg(F.max("count")).first()[0]
        )
        return original_cleared_ranges(strings_df, *args)

    monkeypatch.setattr(minimisers, "_cleared_ranges", record_max_bucket_size)
    cleaned = assert_removed(remove(make_documents(spark, rows), max_bucket=3), length)
    assert max_bucket_sizes[0] <= 3 and 30 < sum(
        bool(row.removed) for row in cleaned
    ) < len(rows)


@OPERATORS
def test_removes_frequent_random_repeats_across_small_arrow_batches(
    spark, set_conf, remove, assert_removed, length
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng, length = random.Random(1), length // 4
    rows = [
        (n, rng.choice(" \n").join(rng.choices(["a", "b", "é"], k=rng.randrange(150))))
        for n in range(60)
    ]
    cleaned = assert_removed(remove(make_documents(spark, rows), length), length)
    assert any(row.removed for row in cleaned)
