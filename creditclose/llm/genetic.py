"""A single island of the island-model grouping genetic algorithm for bin packing.

Based on Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (Journal of Heuristics,
1996). A packing is an array of each item's bin index, numbered consecutively from 0. Each gene is
a whole bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1


@dataclass(frozen=True)
class Island:
    """Evolves packings for items of the given lengths, keeping the ``size`` fittest."""

    lengths: np.ndarray
    capacity: int
    size: int
    random: np.random.Generator

    def founders(self) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing with increasing sort-order noise."""
        population = []
        empty_packing = np.full(len(self.lengths), _UNASSIGNED)
        while len(population) < self.size and not any(map(self.is_optimal, population)):
            population.append(
                self.best_fit(empty_packing, disorder=0.05 * len(population))
            )
        return population

    def evolve(
        self, population: list[np.ndarray], generations: int
    ) -> list[np.ndarray]:
        """Return the evolved population, fittest first. Stop early if a packing is optimal."""
        population = self._survivors(population)
        for _ in range(generations):
            if self.is_optimal(population[0]):
                return population[:1]
            tournaments = self.random.integers(len(population), size=(self.size, 2, 2))
            parents = (
                (population[a], population[b]) for a, b in tournaments.min(axis=2)
            )
            children = [
                self.best_fit(self._mutate(self.cross(*pair))) for pair in parents
            ]
            population = self._survivors(population + children)
        return population

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by fewest bins, then most uneven loads, since a light bin is easier to eliminate."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        volume_bound = -(-self.lengths.sum() // self.capacity)
        return packing.max() + 1 <= max(
            volume_bound, (2 * self.lengths > self.capacity).sum()
        )

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some well-filled donor bins and unassign the recipient bins that overlap them."""
        loads = self._fills(donor)
        well_filled_bins = np.flatnonzero(loads >= loads.mean())
        is_injected = np.isin(
            donor, self.random.choice(well_filled_bins, self.random.integers(1, 9))
        )
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _UNASSIGNED, recipient
        )
        child[is_injected] = recipient.max() + 1 + donor[is_injected]
        return child

    def best_fit(self, partial: np.ndarray, disorder: float = 0.05) -> np.ndarray:
        """Place each unassigned item, roughly longest first, in the tightest bin that fits it."""
        unassigned = np.flatnonzero(partial == _UNASSIGNED)
        loads = self._fills(partial)
        noise = 1 + disorder * self.random.standard_normal(len(unassigned))
        unassigned = unassigned[
            np.argsort(-self.lengths[unassigned] * noise, kind="stable")
        ]
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        residuals = sorted(
            zip(
                (self.capacity - loads[open_bins]).tolist(),
                open_bins.tolist(),
                strict=True,
            )
        )

        num_bins, assignments = len(loads), []
        for length in self.lengths[unassigned].tolist():
            index = bisect_left(residuals, (length, 0))
            if index < len(residuals):
                residual, bin_id = residuals.pop(index)
            else:
                residual = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if residual > length:
                insort(residuals, (residual - length, bin_id))
            assignments.append(bin_id)

        packing = partial.copy()
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _mutate(self, partial: np.ndarray) -> np.ndarray:
        """Unassign the items of the least-loaded bin and of a few random non-full bins."""
        loads = self._fills(partial)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        if not len(open_bins):
            return partial
        bins_to_empty = [
            open_bins[loads[open_bins].argmin()],
            *self.random.choice(open_bins, 4),
        ]
        return np.where(np.isin(partial, bins_to_empty), _UNASSIGNED, partial)

    def _survivors(self, packings: list[np.ndarray]) -> list[np.ndarray]:
        by_cost = {self.cost(packing): packing for packing in packings}
        return [by_cost[cost] for cost in sorted(by_cost)[: self.size]]

    def _fills(self, partial: np.ndarray) -> np.ndarray:
        return np.bincount(partial + 1, self.lengths)[1:].astype(np.int64)
