"""Cluster near-duplicate documents using SimHash and covering LSH, which has no false negatives.

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (SODA 2016). Each bit
position is labelled with a non-zero binary vector of length ``radius + 1``. Each non-zero vector
of that length defines one mask, which selects the bits whose labels have an odd dot product with
it. Any ``radius`` labels are orthogonal to at least one such vector, so its mask excludes every
bit in which a near-duplicate pair differs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, xxhash64

from creditclose.llm.arrays import index_within_runs, rebatch_by_key
from creditclose.llm.frames import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    document_sort_key,
    doc_key_expressions,
    apply_arrow_udf,
    temp_column_name,
    text_bytes,
)
from creditclose.operators.components import connected_components
from creditclose.operators.conform import project, union_by_name
from creditclose.operators.joins import Join, salted_join
from creditclose.sources.staging import materialize, materialize_if_nonempty

HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, max_bucket: int = 512
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``radius``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word
    shingles, after ASCII lowercasing. A text shorter than ``shingle_words`` words is a single
    shingle. Null and empty texts have fingerprint zero and are matched like any other. Duplicate
    rows each receive the result.

    Args:
        max_bucket: Maximum number of distinct fingerprints compared pairwise in one bucket. Larger
            buckets are split with additional covering masks over their masked-out bits, so no
            matches are lost.

    Returns:
        All input rows with ``fingerprint`` (a signed 64-bit integer) and ``component_id`` (the
        smallest id in the component, null only if all of its ids are null).
    """
    groups = _assign_duplicate_groups(docs, shingle_words, radius, max_bucket)
    return join_on_doc_key(
        docs,
        project(groups, *DOC_KEY_COLUMNS, "fingerprint", component_id="first.doc_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, max_bucket: int = 512
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving the input schema.

    The row with the smallest id is kept. Ties are broken by a hash of the row's columns.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, radius, max_bucket)
    key_col = temp_column_name()
    rank_col = temp_column_name()
    canonical_keys = groups.filter(document_sort_key() == col("first")).select(
        struct(*DOC_KEY_COLUMNS)
    )
    doc_key = struct(
        *(column.alias(name) for name, column in doc_key_expressions().items())
    )
    keyed = docs.withColumns(
        {key_col: doc_key, rank_col: xxhash64(struct("*").cast("string"))}
    )

    # Spark also applies the rank limit before the shuffle, so duplicate rows do not cause skew.
    # The join reuses the window's partitioning, so the texts are shuffled only once.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    deduplicated = keyed.withColumn(rank_col, row_number).filter(col(rank_col) == 1)
    return deduplicated.join(canonical_keys.toDF(key_col), key_col, "semi").drop(
        key_col, rank_col
    )


def covering_masks(known: int, radius: int) -> list[int]:
    """Return masks extending ``known`` such that any ``radius`` other bits are all unset in one."""
    free_bits = [bit for bit in range(64) if not known >> bit & 1]
    # Assign the unit vectors first: with more than ``radius`` free bits, no mask excludes them all.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    labelled = [
        (1 << bit, vectors[index % len(vectors)]) for index, bit in enumerate(free_bits)
    ]
    selected_bits = (
        sum(bit for bit, label in labelled if (label & v).bit_count() % 2)
        for v in vectors
    )
    return sorted({_to_signed_int64(known | bits) for bits in selected_bits})


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return edges ``(one, other)`` between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``radius``.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", 1 << 14):
            endpoints = _build_spanning_forest(
                batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy(), radius
            )
            yield pa.record_batch(list(endpoints), names=["one", "other"])

    entries = _assign_lsh_buckets(fingerprints, radius, max_bucket).select(
        "bucket", "fingerprint"
    )
    buckets = entries.repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(generate_edges, "one long, other long")


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(b" ".join(shingle), HASH_SEED) for shingle in zip(*shifted)]
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(0, dtype=np.int32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    """Return each distinct document with its ``fingerprint`` and its group's ``first`` document."""
    simhash = apply_arrow_udf(
        partial(_compute_simhash, shingle_words=shingle_words), "long", text_bytes()
    )
    hashed_docs = materialize(
        project(docs, **doc_key_expressions(), fingerprint=simhash).distinct()
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(document_sort_key()).alias("own"))
    )

    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint"), radius, max_bucket
    )
    components = connected_components(edges, "one", "other").toDF(
        "fingerprint", "component"
    )
    components = materialize(components.join(fingerprints, "fingerprint"))
    canonical_docs = components.groupBy("component").agg(F.min("own").alias("first"))
    components = salted_join(
        components.drop("own"), Join(canonical_docs, ["component"], unique=True)
    )

    fingerprints = fingerprints.join(components, "fingerprint", "left")
    fingerprints = project(fingerprints, "fingerprint", first=coalesce("first", "own"))
    return salted_join(hashed_docs, Join(fingerprints, ["fingerprint"], unique=True))


def _assign_lsh_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return ``fingerprint``, ``mask`` and ``bucket`` rows so near duplicates share a bucket.

    Oversized buckets are split repeatedly. Each round roughly halves the number of masked-out
    bits, which bounds the number of distinct fingerprints a bucket can hold.
    """

    def apply_masks(df: DataFrame, masks: Column) -> DataFrame:
        df = df.select("fingerprint", explode(masks).alias("mask"))
        selected_bits = col("fingerprint").bitwiseAND(col("mask"))
        return df.withColumn("bucket", xxhash64("mask", selected_bits))

    masks = covering_masks(0, radius)
    finalized, entries = [], apply_masks(fingerprints, lit(masks).cast("array<long>"))
    while 2 ** _count_masked_bits(
        coarsest_mask := max(masks, key=_count_masked_bits)
    ) > max(max_bucket, 2**radius):
        bucket_sizes = entries.groupBy("bucket").count()
        oversized_buckets = materialize_if_nonempty(
            bucket_sizes.filter(col("count") > max_bucket)
        )
        if oversized_buckets is None:
            break
        within_limit, over_limit = (
            salted_join(entries, Join(oversized_buckets, ["bucket"], how, unique=True))
            for how in ("anti", "semi")
        )
        finalized.append(within_limit)
        refined_masks = apply_arrow_udf(
            partial(covering_masks, radius=radius), "array<long>", col("mask")
        )
        entries = materialize(
            apply_masks(over_limit.withColumn("finer", refined_masks), col("finer"))
        )
        masks = covering_masks(coarsest_mask, radius)
    return union_by_name([*finalized, entries])


def _count_masked_bits(mask: int) -> int:
    return 64 - (mask % 2**64).bit_count()


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on near duplicates in sorted buckets and return fingerprint-to-root edges."""
    values, node_ids = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(values))
    bits = fingerprints.view(np.uint64)
    index_in_bucket = index_within_runs(buckets)
    rows = np.arange(len(fingerprints))
    for lag in range(1, index_in_bucket.max() + 1):
        rows = rows[index_in_bucket[rows] >= lag]
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows - lag]) <= radius]
        src = node_ids[matches]
        dst = node_ids[matches - lag]
        while (root[src] != root[dst]).any():
            edge_roots = root[src], root[dst]
            np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (root != root[root]).any():
                root = root[root]
    has_parent = root != np.arange(len(values))
    return values[has_parent], values[root[has_parent]]
