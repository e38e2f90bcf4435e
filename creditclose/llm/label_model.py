"""Learn how far to trust each of several noisy voters, from their agreement alone.

This is the independent generative model of Ratner et al., "Data programming" (NeurIPS 2016). A
voter says 1, says -1 or abstains with 0, and a vote is right with that voter's accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

# Every voter starts as if it had been right in this share of this many votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10
# No vote is read as its opposite, and none is beyond being outvoted.
ACCURACY_RANGE = (0.55, 0.99)


@dataclass(frozen=True)
class LabelModel:
    """The voters' accuracies by name, in the order of their votes. Both labels start level."""

    accuracies: dict[str, float]

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """The posterior probability of label 1 for each row of votes."""
        return sigmoid(votes @ self.weights)

    def probability_column(self, votes: Column) -> Column:
        """``probability`` for a column of vote arrays."""
        score = sum(
            votes[index] * float(weight) for index, weight in enumerate(self.weights)
        )
        return 1 / (1 + exp(-score))

    @property
    def weights(self) -> np.ndarray:
        """What one vote of each voter adds to the log odds."""
        accuracies = np.array(list(self.accuracies.values()))
        return np.log(accuracies / (1 - accuracies))


def sigmoid(score: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(score / 2)) / 2


def fit_label_model(
    voters: Sequence[str],
    patterns: Sequence[tuple[Sequence[int], int]],
    iterations: int = 200,
) -> LabelModel:
    """Expectation-maximisation over ``(votes, count)`` pairs, which are all that it needs."""
    patterns = sorted(patterns)
    votes = np.array([votes for votes, _ in patterns]).reshape(-1, len(voters))
    counts = np.array([count for _, count in patterns])
    cast = counts @ np.abs(votes) + PRIOR_VOTES

    model = LabelModel(dict.fromkeys(voters, PRIOR_ACCURACY))
    for _ in range(iterations):
        positive = model.probability(votes)[:, None]
        right = counts @ ((votes > 0) * positive + (votes < 0) * (1 - positive))
        accuracies = np.clip(
            (right + PRIOR_ACCURACY * PRIOR_VOTES) / cast, *ACCURACY_RANGE
        )
        model = LabelModel(dict(zip(voters, accuracies.tolist(), strict=True)))
    return model
