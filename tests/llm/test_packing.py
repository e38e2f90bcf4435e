"""Test that sequence packing preserves tokens and that the genetic search outperforms best fit."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from creditclose.llm import tokens
from creditclose.llm.genetic import Island
from creditclose.llm.packing import EvolutionConfig, build_sequences, pack_documents
from creditclose.llm.queries import TOKENIZER_FILENAME
from creditclose.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents


def generate_triplet_lengths(num_bins: int, capacity: int) -> list[int]:
    """Generate triplets of lengths that each fill a bin exactly, a packing best-fit decreasing misses."""
    rng = random.Random(0)
    pairs = [
        [rng.randint(capacity // 4, capacity * 3 // 8) for _ in "ab"]
        for _ in range(num_bins)
    ]
    return [length for pair in pairs for length in (*pair, capacity - sum(pair))]


def count_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_cached_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 500)
    path = resolve_tokenizer_path(name)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = Encoder(path.read_text())
    fragments = [
        *" \t\n\x0b\x1c\x85\u00a0\u0301\u0308\x00.,'!İΣẞßÿÀ×÷ªµ東7\U0001d11e",
        "  ",
        " ",
        " ",
    ]
    fragments += [
        "the",
        "Über",
        "É",
        "e",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "ﬁ",
    ]
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(50)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_crossover_inherits_whole_donor_bins_and_assigns_each_item_once():
    island = Island(
        np.array(generate_triplet_lengths(30, 200)), 200, 4, np.random.default_rng(0)
    )
    recipient, *_, donor = island.founders()
    partial_child = island.cross(recipient, donor)
    injected = partial_child > recipient.max()
    assert injected.any() and (np.isin(donor, donor[injected]) == injected).all()
    bin_loads = np.bincount(island.best_fit(partial_child), island.lengths)
    assert (
        0 < bin_loads.min() and bin_loads.max() <= 200 and bin_loads.sum() == 30 * 200
    )


def test_genetic_search_uses_fewer_sequences_than_best_fit(spark):
    lengths = generate_triplet_lengths(60, 200)
    docs = make_documents(
        spark, [(n, "a " * (length - 1)) for n, length in enumerate(lengths)]
    )
    config = EvolutionConfig(generations=60)
    rows = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), 200, evolution=config
    ).collect()

    best_fit_bins = Island(
        np.array(lengths), 200, 1, np.random.default_rng(0)
    ).founders()[0]
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert 60 <= count_sequences(rows, 200) < best_fit_bins.max() + 1


def test_edge_case_rows_round_trip_across_multiple_pools(spark):
    path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    config = EvolutionConfig(pool_size=6)
    packed_df = pack_documents(
        make_edge_case_documents(spark, "piece", "offset"), path, evolution=config
    )
    rows = packed_df.collect()
    tokenizer = Tokenizer.from_file(str(path))
    count_sequences(rows, 2048)

    expected = Counter(
        (doc_id, piece, 2048 * piece, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for doc_tokens in [tokenizer.encode(text or "", add_special_tokens=False).ids]
        for piece, ids in enumerate(batched([*doc_tokens, 0], 2048))
    )
    assert Counter(row[:5] for row in rows) == expected
    sequences = {
        row.sequence_id: row.token_ids for row in build_sequences(packed_df).collect()
    }
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(row.token_ids)
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            make_documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILENAME)
        ).collect()
        == []
    )
