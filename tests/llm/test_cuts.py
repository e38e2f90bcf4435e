"""Test weighted cuts against a brute-force search over all keys."""

import random

from creditclose.llm.cuts import KEY_LIMIT, find_weighted_cuts
from tests.building import make_dataframe


def test_cuts_minimize_distance_to_target_weight(spark):
    rng = random.Random(0)
    keys = [
        0,
        1,
        2,
        3,
        1 << 31,
        KEY_LIMIT - 1,
        *(rng.randrange(1 << 40) for _ in range(300)),
    ]
    rows = [
        (rng.randrange(5), rng.choice(keys), rng.randint(1, 50)) for _ in range(3000)
    ]
    targets = {0: -1, 1: 100.25, 2: 7000.25, 3: 10**9, 9: 5}
    cuts = find_weighted_cuts(
        make_dataframe(spark, rows, group="int", key="bigint", weight="bigint"), targets
    )

    def sum_weight_below(group: int, cut: int) -> int:
        return sum(weight for g, key, weight in rows if g == group and key < cut)

    for group, target in targets.items():
        assert cuts[group].weight == sum_weight_below(group, cuts[group].key)
        min_error = min(
            abs(sum_weight_below(group, key) - target) for key in [*keys, KEY_LIMIT]
        )
        assert abs(cuts[group].weight - target) == min_error
