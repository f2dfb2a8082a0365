"""Segmentation lattice of all tokenizations of a batch of byte strings under a vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd

from wordtide.llm import arrays

_PROBABILITY_SCALE = 1 << 32


class PieceTrie:
    """Trie that matches pieces at every byte position. `vocab` must include every single byte."""

    def __init__(self, vocab: Mapping[bytes, int]):
        nodes = {b"": 0}
        # Marks byte pairs that occur within a piece. Any other pair is always a token boundary.
        self.bridged = np.zeros(1 << 16, bool)
        for piece in vocab:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self.bridged[[int.from_bytes(path[-2:]) for path in nodes if len(path) > 1]] = (
            True
        )
        self._steps = pd.Index(
            [nodes[path[:-1]] << 8 | path[-1] if path else -1 for path in nodes]
        )
        self._ids = np.array([vocab.get(path, -1) for path in nodes], np.int32)

    def matches(
        self, data: np.ndarray, remaining: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the last-byte positions and ids of the pieces in `data`, for lengths 1, 2, etc.

        `remaining` is the number of bytes after each position within the same string.
        """
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(positions):
            nodes = self._steps.get_indexer(nodes << 8 | data[positions])
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            ids = self._ids[nodes]
            yield positions[ids >= 0], ids[ids >= 0]
            has_next = remaining[positions] > 0
            positions = positions[has_next] + 1
            nodes = nodes[has_next]


class Lattice(NamedTuple):
    """The pieces ending at each byte, longest first, with their probability of ending that prefix.

    The edges of byte `i` start at `first_edges[i]`. `limits` holds cumulative probabilities scaled
    by 2 ** 32.
    """

    first_edges: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    limits: np.ndarray

    @classmethod
    def filter_forward(
        cls,
        data: np.ndarray,
        sizes: np.ndarray,
        trie: PieceTrie,
        log_weights: np.ndarray,
    ) -> Lattice:
        """Build the lattice with a forward pass that sums over the tokenizations of every prefix.

        `data` holds the concatenated strings and `sizes` their lengths.
        """
        depths = arrays.ranges(0, sizes)
        matches_by_length = list(
            trie.matches(data, np.repeat(sizes, sizes) - depths - 1)
        )
        in_degrees = np.zeros(len(data), np.int64)
        for positions, _ in matches_by_length:
            in_degrees[positions] += 1

        # Order edges by depth so that each vectorized step advances all strings by one byte.
        order = np.argsort(
            depths.astype(np.min_scalar_type(sizes.max())), kind="stable"
        )
        edge_offsets = arrays.lengths_to_offsets(in_degrees[order])
        first_edges = np.empty(len(data), np.int64)
        first_edges[order] = edge_offsets[1:]
        ids, lengths, sources = np.empty((3, edge_offsets[-1]), np.int32)
        for length, (positions, piece_ids) in enumerate(matches_by_length, 1):
            first_edges[positions] = edges = first_edges[positions] - 1
            ids[edges], lengths[edges] = piece_ids, length
            sources[edges] = np.where(
                depths[positions] < length, -1, positions - length
            )

        # The extra last entry, 0, is the forward log score of the empty prefix.
        log_alpha = np.zeros(len(data) + 1)
        log_probs = log_weights[ids]
        depth_offsets = arrays.lengths_to_offsets(np.bincount(depths)).tolist()
        for start, end in zip(depth_offsets, depth_offsets[1:]):
            edges = slice(edge_offsets[start], edge_offsets[end])
            log_probs[edges] += log_alpha[sources[edges]]
            edge_starts = edge_offsets[start:end] - edges.start
            log_alpha[order[start:end]] = np.logaddexp.reduceat(
                log_probs[edges], edge_starts
            )
        log_probs -= np.repeat(log_alpha[order], in_degrees[order])

        # Integer sums are exact, so a string's limits do not depend on the rest of the batch.
        limits = arrays.lengths_to_offsets(
            np.rint(np.exp(log_probs) * _PROBABILITY_SCALE).astype(np.int64)
        )
        start_sums = limits[edge_offsets[:-1]]
        end_sums = limits[edge_offsets[1:]]
        reaches_total = limits[1:] == np.repeat(end_sums, in_degrees[order])
        limits = limits[1:] - np.repeat(start_sums, in_degrees[order])
        limits[reaches_total] = _PROBABILITY_SCALE
        return cls(first_edges, ids, lengths, limits)

    def sample_backward(
        self, starts: np.ndarray, sizes: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Backward-sample a tokenization for each string occurrence, using its own 64-bit seed.

        Return one value per byte of each occurrence: the id of the piece ending there, or -1.
        """
        ends = np.cumsum(sizes)
        sampled_ids = np.full(ends[-1], -1, np.int32)
        positions = starts + sizes - 1
        shifts = ends - sizes - starts
        while len(positions):
            seeds = arrays.mix64(seeds)
            draws = seeds & (_PROBABILITY_SCALE - 1)
            edges = self.first_edges[positions]
            pending = np.flatnonzero(draws >= self.limits[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self.limits[edges[pending]]]
            sampled_ids[positions + shifts] = self.ids[edges]
            positions = positions - self.lengths[edges]
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            starts = starts[active]
            shifts = shifts[active]
            seeds = seeds[active]
        return sampled_ids
