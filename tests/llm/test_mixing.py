"""Test that source mixing meets its targets, preserves the length distribution and is deterministic."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from creditclose.llm.mixing import mix_sources, explode_copies, allocate_budget
from creditclose.llm.queries import MIX_PARAMS
from tests.building import make_dataframe
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
    split_words,
)


def group_by_source(rows: list) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def uneven(spark):
    """A skewed corpus with one large source of short texts and smaller sources of longer texts."""
    rng = random.Random(0)
    doc_specs = [("short", 30)] * 1500 + [("long", 200)] * 300
    doc_specs += [("rare", 90)] * 40 + [(None, 90)] * 200
    rows = [
        (
            n,
            "w " * math.ceil(rng.lognormvariate(math.log(median_words), 0.8)),
            "en",
            source,
        )
        for n, (source, median_words) in enumerate(doc_specs)
    ]
    return make_documents(spark, rows)


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    def compute_targets(*sources: tuple) -> list[float]:
        sources_df = make_dataframe(
            spark, sources, source_size="bigint", weight="double"
        )
        target_by_source = {
            row[:2]: row.target for row in allocate_budget(sources_df, 1.5, 2).collect()
        }
        return [target_by_source[source] for source in sources]

    assert compute_targets((10, 5.0), (30, 2.0), (160, 1.0), (0, 5.0)) == [
        20,
        60,
        220,
        0,
    ]
    assert compute_targets((10, 1.0), (90, 0.0)) == [20, 0]


def test_rates_meet_targets_and_copies_are_within_tolerance(spark, uneven):
    weights = {"short": 6, "long": 2, "rare": 3, None: 1}
    mixed_df = mix_sources(uneven, weights)
    rows = mixed_df.collect()
    for source_rows in group_by_source(rows).values():
        target = source_rows[0].target
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, rel=0.015
        )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in rows
    )
    assert {row.copies for row in rows if row.source == "rare"} == {2}
    assert explode_copies(mixed_df).count() == sum(row.copies for row in rows)

    # At the optimum, uncapped log rates are linear in the features, and the feature means
    # equal -slack times their dual coefficients.
    sizes, rates = np.array([(row.size, row.rate) for row in rows]).T
    log_lengths = np.log(sizes) - np.average(np.log(sizes), weights=sizes)
    log_lengths /= np.sqrt(np.average(log_lengths**2, weights=sizes))
    features = np.column_stack([log_lengths, (log_lengths**2 - 1) / 4])
    design = np.column_stack(
        [features, [[row.source == name for name in weights] for row in rows]]
    )
    dual = np.linalg.lstsq(design[rates < 2], np.log(rates[rates < 2]))[0]
    assert np.exp(design @ dual)[rates < 2] == pytest.approx(rates[rates < 2])
    drift = np.average(features, axis=0, weights=sizes * rates)
    assert drift == pytest.approx(-0.25 * dual[:2], abs=1e-4)
    uniform_rate_weights = [row.size * row.target / row.source_size for row in rows]
    assert abs(drift[0]) < abs(np.average(log_lengths, weights=uniform_rate_weights))

    repartitioned_df = mix_sources(uneven.repartition(5), weights).select(
        "doc_id", "copies"
    )
    assert dict(repartitioned_df.collect()) == {row.doc_id: row.copies for row in rows}


def test_handles_high_cardinality_sources_with_hot_key(spark, no_broadcasts):
    rng = random.Random(0)
    names = [None] * 20_000 + [f"{'aZé𝄞'[n % 4]}{n % 21_000}" for n in range(40_000)]
    texts = ["w " * rng.randint(1, 60 if name else 9) for name in names]
    rows = [(n, texts[n], "en", name) for n, name in enumerate(names)]
    groups = group_by_source(
        mix_sources(make_documents(spark, rows), **MIX_PARAMS).drop("text").collect()
    )
    assert len(groups) == 21_001 and sum(map(len, groups.values())) == len(rows)

    sorted_groups = [groups[name] for name in [*sorted(groups.keys() - {None}), None]]
    sizes, targets = np.array(
        [(group[0].source_size, group[0].target) for group in sorted_groups]
    ).T
    weights = np.resize([5, 2, 1], len(sorted_groups))
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    assert np.allclose(
        targets, np.minimum(2 * sizes, (targets / weights).max() * weights)
    )
    for group, target in zip(sorted_groups, targets, strict=True):
        assert abs(sum(row.size * row.rate for row in group) - target) < 1e-4 * target
        rounding_error = abs(sum(row.size * row.copies for row in group) - target)
        assert rounding_error <= max(row.size for row in group) / 2


@pytest.mark.parametrize("weights", [[], [1, -1], {"short": -1}])
def test_rejects_empty_or_negative_weights(uneven, weights):
    with pytest.raises(ValueError, match="weight"):
        mix_sources(uneven, weights)


def test_excludes_sources_without_weight(spark, uneven):
    rows = mix_sources(uneven, {"long": 1}, budget=0.2).collect()
    assert {row.source for row in rows if row.copies} == {"long"}


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = mix_sources(
        make_edge_case_documents(spark, "Size", "rate", "copies", "target"),
        **MIX_PARAMS,
    ).collect()
    assert_edge_case_rows_preserved(rows)
    assert all(
        row.size == len(split_words(row.text)) and 0 <= row.copies <= 2 for row in rows
    )
    assert not any(row.copies for row in rows if not row.size)
    for source_rows in group_by_source(rows).values():
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_input_yields_no_copies(spark, rows):
    mixed_df = mix_sources(make_documents(spark, rows), **MIX_PARAMS)
    assert [row.copies for row in mixed_df.collect()] == [0] * len(rows)
