"""Tests for SimHash fingerprints, masks and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash

from creditclose.llm.queries import near_duplicate_groups
from creditclose.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.building import make_dataframe
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for base_mask in (0, covering_masks(0, radius)[0]):
        masks = covering_masks(base_mask, radius)
        unset_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
        assert len(masks) < 2 ** (radius + 1) and all(
            mask & base_mask == base_mask for mask in masks
        )
        assert all(
            any(not m & sum(bits) for m in masks)
            for bits in combinations(unset_bits, radius)
        )


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_refining_a_mask_always_sets_more_bits(radius):
    for num_unset_bits in range(radius + 1, 20):
        assert -1 << num_unset_bits not in covering_masks(-1 << num_unset_bits, radius)


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    rng = random.Random(0)
    centre = rng.getrandbits(63)
    bit_flips = (rng.sample(range(63), rng.choice([1, 2, 4, 5])) for _ in range(1500))
    fingerprints = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    pairs = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2
    ]

    fingerprints_df = make_dataframe(
        spark, [(value,) for value in fingerprints], fingerprint="bigint"
    )
    for max_bucket in (8, 512):
        edges = find_near_duplicate_edges(fingerprints_df, 2, max_bucket).collect()
        assert reference_components(fingerprints, edges) == reference_components(
            fingerprints, pairs
        )
        assert len(edges) < len(pairs) / 2


def test_groups_include_transitive_near_duplicates(spark, tmp_path):
    texts = [generate_text(seed, 900) for seed in range(4)]
    for n in range(60):
        words = texts[-4].split()
        words[13 * n] = f"edit{n}"
        texts.append(" ".join(words))
    texts += [
        texts[5].replace("the", "THE").replace(" ", "\t "),
        "two words",
        "Two  words",
    ]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    fingerprints = list(map(fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = reference_components(ids, edges)
    assert any(
        (fingerprints[n] ^ fingerprints[components[n]]).bit_count() > 2 for n in ids
    )
    expected = [(n, f"{fingerprints[n]:016x}", components[n]) for n in ids]
    assert sorted(near_duplicate_groups(spark, tmp_path).collect()) == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark, no_broadcasts):
    docs_df = make_edge_case_documents(spark, "Fingerprint", "component_id")
    rows = find_near_duplicates(docs_df).collect()
    assert_edge_case_rows_preserved(rows)
    assert all(row.fingerprint % 2**64 == fingerprint(row.text) for row in rows)
    assert {row.component_id for row in rows if not split_words(row.text)} == {3}
    assert [row.component_id for row in rows if row.text == generate_text(3)] == [None]

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {(row.fingerprint % 2**64, row.component_id) for row in rows}
    assert sorted(
        (fingerprint(row.text), row.doc_id) for row in deduplicated_df.collect()
    ) == sorted(expected)


def test_handles_empty_input(spark):
    assert (
        find_near_duplicates(make_documents(spark, [])).select("component_id").collect()
        == []
    )
