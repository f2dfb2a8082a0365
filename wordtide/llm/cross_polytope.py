"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., NIPS 2015)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ROTATION_ROUNDS = 3


class CrossPolytopeLSH(NamedTuple):
    """LSH tables with `2 ** bits` buckets each. `dimensions` must be a power of two.

    A hash is the signed axis nearest to a pseudo-randomly rotated vector. A bucket ID concatenates
    enough hashes to fill `bits`, so the last hash may use fewer axes.
    """

    dimensions: int
    bits: int
    tables: int
    seed: int

    def probes(self, vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return the `n_probes` buckets most likely to contain a neighbour of each vector.

        The vector's own bucket comes first.
        """
        normalized = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
        rng = np.random.default_rng([self.seed, table])
        buckets = np.zeros((len(normalized), 1), np.int64)
        scores = np.zeros((len(normalized), 1))
        for bits_used in range(0, self.bits, self.dimensions.bit_length()):
            n_axes = min(self.dimensions, 1 << self.bits - bits_used - 1)
            rotated = normalized
            for signs in rng.choice([-1.0, 1.0], (_ROTATION_ROUNDS, self.dimensions)):
                rotated = hadamard_transform(rotated * signs)
            projections = np.hstack([rotated[:, :n_axes], -rotated[:, :n_axes]])
            # Pruning here is lossless: the top scores can only extend the top partial scores.
            sums = (scores[:, :, None] + projections[:, None, :]).reshape(
                len(normalized), -1
            )
            top_indices = _top_k_indices(sums, n_probes)
            prefix_indices, axis = np.divmod(top_indices, 2 * n_axes)
            buckets = (
                np.take_along_axis(buckets, prefix_indices, axis=1) * 2 * n_axes + axis
            )
            scores = np.take_along_axis(sums, top_indices, axis=1)
        return buckets


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row in log2(d) butterfly stages."""
    columns = vectors.T.copy()
    for level in range(len(columns).bit_length() - 1):
        pairs = columns.reshape(-1, 2, len(vectors) << level)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
    return columns.T / np.sqrt(len(columns))


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return values.argmax(axis=1, keepdims=True)
    return np.argsort(-values, axis=1, kind="stable")[:, :k]
