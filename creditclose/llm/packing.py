"""Bin-pack tokenised documents into training sequences, splitting only those that are too long."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from creditclose.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    index_within_runs,
    rebatch_by_bytes,
    concat_ranges,
)
from creditclose.llm.frames import text_or_empty
from creditclose.llm.genetic import Island
from creditclose.llm.tokens import Encoder, broadcast_encoder
from creditclose.operators.conform import project
from creditclose.session import shuffle_partitions
from creditclose.sources.staging import materialize

# Bytes of text to tokenise per batch.
BATCH_BYTES = 1 << 22

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PACKINGS_SCHEMA = "pool long, island int, packing array<int>, bins long, evenness long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search parameters for the island-model genetic algorithm.

    Attributes:
        pool_size: Approximate number of pieces per hash-partitioned pool. Pools are packed
            independently, which bounds task size and costs at most one partial sequence per pool.
        islands: Number of populations evolved in parallel for each pool.
        epochs: Number of rounds. After each, every island's best packing migrates along a ring.
        generations: Number of generations per island per epoch.
        population: Number of packings retained on each island.
    """

    pool_size: int = 4096
    islands: int = 3
    epochs: int = 3
    generations: int = 5
    population: int = 4
    seed: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    capacity: int = 2048,
    separator: int = 0,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Pack each document's tokens, followed by ``separator``, into sequences of ``capacity`` tokens.

    A longer document is split into full-length pieces, each its own sequence, and a remainder. All
    other pieces are packed by a grouping genetic algorithm, which never does worse on a pool than
    best-fit decreasing. The packing is deterministic for the same input files.

    A null or empty text yields only the separator. Ids are passed through and may be null. Every
    row is treated as a document, so duplicate rows are packed separately. Other columns are
    dropped. The tokenizer file is read once, on the driver.

    Returns:
        One row per piece: ``doc_id``, 0-based ``piece``, ``start`` token offset in the document,
        ``length``, ``token_ids`` as little-endian uint32 values with their checksum ``ids_crc32``,
        an arbitrary ``sequence_id``, and the ``offset`` in that sequence, contiguous from 0.
    """
    pieces = _tokenize_into_pieces(
        docs, broadcast_encoder(docs.sparkSession, tokenizer_path), capacity, separator
    )
    extra_columns = {
        "ids_crc32": crc32("token_ids"),
        "item": monotonically_increasing_id(),
    }
    pieces = materialize(pieces.withColumns(extra_columns))

    is_full = col("length") == capacity
    full_pieces = pieces.filter(is_full)
    short_pieces = pieces.filter(~is_full)
    full_sequences = full_pieces.withColumns(
        {"sequence_id": col("item"), "offset": lit(0)}
    )
    return full_sequences.unionByName(
        short_pieces.join(_search_packings(short_pieces, capacity, evolution), "item")
    ).drop("item")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    piece = struct("offset", "doc_id", "token_ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    tokens = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return project(
        grouped,
        "sequence_id",
        token_ids=tokens,
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
    )


def _tokenize_into_pieces(
    docs: DataFrame, get_encoder: Callable[[], Encoder], capacity: int, separator: int
) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], separator)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": piece_lengths,
                    "token_ids": to_binary_array(
                        token_ids,
                        lengths_to_offsets(piece_lengths) * token_ids.itemsize,
                    ),
                }
            )

    texts = project(docs, doc_id=col("doc_id").cast("long"), text=text_or_empty())
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _search_packings(
    pieces: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each piece's ``item``, ``sequence_id`` and ``offset`` from its pool's best packing."""
    num_pools = max(1, math.ceil(pieces.count() / config.pool_size))
    members = sort_array(collect_list(struct("length", "item"))).alias("members")
    pools = pieces.groupBy(pmod(xxhash64("item"), lit(num_pools)).alias("pool")).agg(
        members
    )
    pools = materialize(
        project(pools, "pool", items="members.item", lengths="members.length")
    )

    island_ids = explode(sequence(lit(0), lit(config.islands - 1)))
    num_partitions = min(
        num_pools * config.islands, shuffle_partitions(pieces.sparkSession)
    )
    epoch_input = islands = project(pools, "pool", "lengths", island=island_ids)
    for epoch in range(config.epochs):
        by_island = epoch_input.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        packings = by_island.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), _PACKINGS_SCHEMA
        )
        epoch_input = islands.unionByName(packings, allowMissingColumns=True)

    best_packing = F.min(struct("bins", "evenness", "packing"))["packing"].alias(
        "packing"
    )
    packed_pools = pools.join(packings.groupBy("pool").agg(best_packing), "pool")
    return packed_pools.mapInArrow(
        _assign_sequence_offsets, "item long, sequence_id long, offset long"
    )


def _make_epoch_fn(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[tuple, pa.Table], pa.Table]:
    """Build a function that evolves one island, given a ``lengths`` row and one row per packing."""

    def evolve(key: tuple, table: pa.Table) -> pa.Table:
        pool_id, island_id = (part.as_py() for part in key)
        lengths = table["lengths"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, config.population, rng)
        initial_population = (
            sorted(table["packing"].drop_null().to_pylist())
            if epoch
            else island.founders()
        )
        population = island.evolve(
            list(map(np.array, initial_population)), config.generations
        )

        output_packings = [*population, population[0]]
        bins, evenness = np.array(
            [island.cost(packing) for packing in output_packings]
        ).T
        return pa.table(
            {
                "pool": [pool_id] * len(output_packings),
                "island": np.int32(
                    [island_id] * len(population) + [(island_id + 1) % config.islands]
                ),
                "packing": [packing.astype(np.int32) for packing in output_packings],
                "bins": bins,
                "evenness": evenness,
            }
        )

    return evolve


def _assign_sequence_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Use each bin's first item as its ``sequence_id`` and assign its items contiguous offsets."""
    for batch in batches:
        for row in zip(batch["items"], batch["lengths"], batch["packing"], strict=True):
            order = np.argsort(row[2].values.to_numpy(), kind="stable")
            items, lengths, packing = (field.values.to_numpy()[order] for field in row)
            bin_start = np.arange(len(items)) - index_within_runs(packing)
            offsets = lengths_to_offsets(lengths)[:-1]
            yield pa.record_batch(
                {
                    "item": items,
                    "sequence_id": items[bin_start],
                    "offset": offsets - offsets[bin_start],
                }
            )
