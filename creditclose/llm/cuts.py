"""Compute exact weighted quantiles for many groups at once, without sorting their rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

# Keys must be in the range [0, KEY_LIMIT).
KEY_LIMIT = 1 << 62
# Total bins per pass, divided among the groups with a minimum of 16 each.
HISTOGRAM_BINS = 1 << 14


@dataclass(frozen=True)
class Cut:
    """A cut point, where ``weight`` is the total weight of the rows with keys below ``key``."""

    key: int
    weight: int


def find_weighted_cuts(
    df: DataFrame, target_weights: Mapping[int, float]
) -> dict[int, Cut]:
    """Find the cut point in each group whose cumulative weight is closest to the group's target.

    ``df`` has integer columns ``group``, ``key`` and ``weight``, and is scanned once per pass. Each
    pass builds a weighted histogram of the key range containing the cut, then narrows the range to
    one bin. Map-side aggregation allows groups of any size. Rows with equal keys stay on the same
    side of the cut, and ties go to the lower cut.
    """
    cuts = {group: Cut(0, 0) for group in target_weights}
    upper_bounds = dict.fromkeys(target_weights, KEY_LIMIT - 1)
    while upper_bounds:
        bins = _collect_histogram(
            df, {group: (cuts[group].key, end) for group, end in upper_bounds.items()}
        )
        upper_bounds = {}
        for group, group_bins in groupby(bins, key=lambda row: row.group):
            for _, low, high, weight in group_bins:
                cumulative_weight = cuts[group].weight
                if cumulative_weight + weight > target_weights[group] and low < high:
                    cuts[group], upper_bounds[group] = Cut(low, cumulative_weight), high
                    break
                if cumulative_weight + weight / 2 >= target_weights[group]:
                    break
                cuts[group] = Cut(high + 1, cumulative_weight + weight)
    return cuts


def _collect_histogram(
    df: DataFrame, key_ranges: Mapping[int, tuple[int, int]]
) -> list[Row]:
    """Collect the group, min key, max key and total weight of each non-empty bin, in sorted order."""
    num_bins = max(16, HISTOGRAM_BINS // len(key_ranges))
    bin_specs = [
        {"group": group, "low": low, "high": high, "step": (high - low) // num_bins + 1}
        for group, (low, high) in key_ranges.items()
    ]
    bin_specs_df = broadcast(
        df.sparkSession.createDataFrame(pa.Table.from_pylist(bin_specs))
    )
    in_range_df = df.join(bin_specs_df, "group").filter(
        col("key").between(col("low"), col("high"))
    )
    binned = in_range_df.groupBy("group", expr("(key - low) div step").alias("bin"))
    return sorted(
        binned.agg(F.min("key"), F.max("key"), F.sum("weight")).drop("bin").collect()
    )
