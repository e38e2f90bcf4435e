"""Find strings that are one edit apart, using an equi-join instead of pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    overlay,
    reverse,
    sequence,
    substring,
    when,
)

from creditclose.operators.conform import unpivot_values, project


def delete_char_at(text: Column, position: Column) -> Column:
    """Remove the character at a one-based position."""
    return overlay(text, lit(""), position, 1)


def transpose_chars_at(text: Column, position: Column) -> Column:
    """Swap the character at a one-based position with the next one."""
    return overlay(text, reverse(substring(text, position, 2)), position, 2)


def find_single_edit_pairs(queries_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return each query (``typed``) and ``target`` that are one edit apart, with the ``edit_kind``.

    Both inputs must be a single column of distinct non-null strings. Each target is indexed once
    unchanged and once per position with that character deleted. Each possible edit of a query
    probes exactly one index key, so there are no false positives. Targets that share a key differ
    in a single character, so the number of targets per key is bounded by the alphabet size.
    """
    text = col("target")
    position = col("position")
    index_df = project(
        targets_df.toDF("target").withColumn(
            "position", _explode_positions(0, F.length(text))
        ),
        "target",
        gap=position,
        rest=when(position == 0, text).otherwise(delete_char_at(text, position)),
    )
    # Force a sort-merge join: Spark would decide whether to broadcast from the pre-explode sizes.
    probes_df = _build_probe_keys(queries_df.toDF("typed")).hint("merge")
    matches_df = index_df.join(probes_df, ["rest", "gap"]).filter(col("typed") != text)
    return matches_df.select("typed", "target", "edit_kind").distinct()


def _build_probe_keys(queries_df: DataFrame) -> DataFrame:
    """Return the index key to probe for each possible edit of each query string."""
    text = col("typed")
    position = col("position")
    length = F.length("typed")
    no_gap = lit(0)
    edits = {
        "insert": (position, text, lit(True)),
        "replace": (position, delete_char_at(text, position), position <= length),
        "delete": (no_gap, delete_char_at(text, position), position <= length),
        "swap": (no_gap, transpose_chars_at(text, position), position < length),
    }
    return (
        queries_df.withColumn("position", _explode_positions(1, length + 1))
        .select(
            "typed", unpivot_values(edits, "edit_kind", "gap", "rest", "is_possible")
        )
        .filter("is_possible")
        .drop("is_possible")
    )


def _explode_positions(start: int, stop: Column) -> Column:
    return explode(sequence(lit(start), stop))
