"""Compute sort keys for unit vectors along randomly rotated and shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of grid coordinates, all below ``2 ** bits``.

    Based on Skilling, "Programming the Hilbert curve" (2004). Keys must fit in 63 bits.
    """
    axes = coordinates.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = -(axis >> level & 1) & low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    keys = np.zeros(axes.shape[1:], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """``count`` Hilbert curves, each with its own random projection to at most ``dimensions`` axes.

    Neighbours on opposite sides of a major cell boundary can be far apart on a curve. Each
    curve's grid has a different random shift, so the boundaries fall in different places.
    """

    count: int = 16
    dimensions: int = 15
    seed: int = 0

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a key matrix with one row per unit vector and one column per curve."""
        input_dim = unit_vectors.shape[1]
        projected_dim = min(self.dimensions, input_dim)
        bits = min(62 // projected_dim, 20)
        rng = np.random.default_rng(self.seed)
        keys = np.empty((len(unit_vectors), self.count), np.int64)
        for curve in range(self.count):
            basis = np.linalg.qr(rng.standard_normal((input_dim, projected_dim))).Q
            # Projections are roughly normal, so an approximate CDF makes them uniform on [0, 1].
            uniform = (
                1 + np.tanh(0.85 * np.sqrt(input_dim) * (unit_vectors @ basis))
            ) / 2
            shifted = 0.8 * uniform + rng.uniform(0, 0.2, projected_dim)
            keys[:, curve] = hilbert_keys((shifted * 2**bits).T.copy(), bits)
        return keys
