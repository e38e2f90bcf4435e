"""Compute connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration maps every node to the node with the smallest hash among itself and its neighbors. This
removes a constant fraction of the nodes on average, so even a long chain takes a logarithmic number
of iterations over shrinking tables. Neighbors are only aggregated with ``min``, never collected.

The first iteration compares node values instead of hashes, so a component given as edges to its
smallest node collapses in one step, regardless of its size.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from creditclose.operators.conform import project
from creditclose.operators.joins import Join, salted_join, fits_broadcast
from creditclose.sources.staging import materialize, materialize_if_nonempty


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    Nodes may be of any orderable type. Each component is labeled with an arbitrary one of its
    nodes. The result is a chain of joins; materialize it if it is read more than once.
    """
    edges_df = _materialize_edges(df, src_column, dst_column)
    mappings = []
    while edges_df is not None:
        mapping_df = materialize(_contraction_targets(edges_df, seed=len(mappings)))
        endpoint_joins = [
            Join(mapping_df.toDF(end, f"new_{end}"), [end], unique=True)
            for end in ("low", "high")
        ]
        edges_df = _materialize_edges(
            salted_join(edges_df, *endpoint_joins), "new_low", "new_high"
        )
        mappings.append(mapping_df)

    labels_df = mappings[-1] if mappings else df.select(src_column, dst_column).limit(0)
    for next_mapping_df, mapping_df in pairwise(reversed(mappings)):
        next_labels_df = labels_df.toDF("target", "final")
        # Spark cannot estimate the size of the labels, so check the materialized mapping instead,
        # which has the same row count.
        if fits_broadcast(next_mapping_df):
            joined_df = mapping_df.join(broadcast(next_labels_df), "target", "left")
        else:
            joined_df = salted_join(
                mapping_df, Join(next_labels_df, ["target"], unique=True)
            )
        labels_df = project(joined_df, "node", final=coalesce("final", "target"))
    return labels_df.toDF("node", "component")


def _materialize_edges(
    df: DataFrame, src_column: str, dst_column: str
) -> DataFrame | None:
    """Materialize the distinct undirected edges without self-loops; return ``None`` if empty."""
    non_loop_df = df.filter(col(src_column) != col(dst_column))
    canonical_df = project(
        non_loop_df,
        low=least(src_column, dst_column),
        high=greatest(src_column, dst_column),
    )
    return materialize_if_nonempty(canonical_df.distinct())


def _contraction_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` node it is contracted into in this iteration."""

    def sort_key(endpoint: str) -> Column:
        node_hash = xxhash64(lit(seed), endpoint) if seed else lit(0)
        return struct(node_hash.alias("draw"), col(endpoint).alias("holder"))

    candidates_df = project(
        edges_df,
        node=explode(array("low", "high")),
        offer=least(sort_key("low"), sort_key("high")),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["holder"].alias("target"))
