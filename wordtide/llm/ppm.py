"""Byte-level prediction by partial matching, with escape method C and exclusion (Moffat, 1990).

An n-gram is a symbol plus its context, packed into an integer at nine bits per symbol with the
predicted symbol in the lowest bits. Symbol 256 pads the context before a text and is predicted at
its end. Each level of the context trie is a sorted array of n-grams, in which the children of a
context are adjacent.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wordtide.llm import arrays
from wordtide.llm.texts import TextBatch

SYMBOL_BITS = 9
BOUNDARY_SYMBOL = 256
ALPHABET_SIZE = 257


def grams_of(texts: TextBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte and end-of-text symbol, and the n-gram count per text."""
    sizes = texts.lengths + 1
    symbols = np.insert(
        texts.data.astype(np.int16), np.repeat(texts.offsets, order), BOUNDARY_SYMBOL
    )
    ngrams = symbols[:-order].astype(np.int64)
    for offset in range(1, order + 1):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[offset : offset + len(ngrams)]
    padding = np.full(len(sizes), order - 1)
    return (
        np.delete(ngrams, arrays.ranges(np.cumsum(sizes + padding) - padding, padding)),
        sizes,
    )


def truncate_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate the context of each n-gram to its last `order` symbols."""
    return ngrams & ((1 << SYMBOL_BITS * (order + 1)) - 1)


class NgramLevel(NamedTuple):
    """The sorted, distinct n-grams of one order and their positive counts."""

    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> NgramLevel:
        """Build the level for `order` by aggregating counts of n-grams of that order or higher."""
        distinct, inverse = np.unique(
            truncate_context(ngrams[counts > 0], order), return_inverse=True
        )
        return cls(distinct, np.bincount(inverse, counts[counts > 0]))


def log10_probabilities(levels: Sequence[NgramLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return log10 P(symbol | context) for each n-gram, using the `levels` of order 0 and up.

    Starting from the longest context, each level either predicts the symbol or escapes to the next
    lower order. The escape count is the number of distinct symbols the context predicts. Symbols
    seen in longer contexts are excluded. A shorter context has seen every symbol of a longer one,
    so the exclusion set is just the symbols of the previous context.
    """
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded_count, excluded_symbols = np.zeros((2, len(ngrams)))
    for order in reversed(range(len(levels))):
        level = levels[order]
        queries = truncate_context(ngrams[pending], order)
        starts, num_symbols = arrays.find_runs(level.grams >> SYMBOL_BITS)
        backoff_counts = level.counts
        if order:
            backoff_counts = _look_up(
                *levels[order - 1], truncate_context(level.grams, order - 1)
            )
        context_stats = np.vstack(
            [
                np.add.reduceat([level.counts, backoff_counts], starts, axis=1),
                num_symbols,
            ]
        )
        total, backoff_total, num_symbols = _look_up(
            level.grams[starts] >> SYMBOL_BITS, context_stats, queries >> SYMBOL_BITS
        )

        count = _look_up(*level, queries)
        escapes = num_symbols - excluded_symbols
        numerator = np.where(count > 0, count, escapes)
        denominator = total - excluded_count + escapes
        log_probs[pending] += np.log10(
            np.where(escapes > 0, numerator / np.maximum(denominator, 1), 1)
        )
        escaped = count == 0
        pending = pending[escaped]
        excluded_count = backoff_total[escaped]
        excluded_symbols = num_symbols[escaped]
    log_probs[pending] -= np.log10(ALPHABET_SIZE - excluded_symbols)
    return log_probs


def _look_up(keys: np.ndarray, values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Look up `queries` in the sorted `keys` and return their last-axis `values`, or 0 if missing."""
    if not len(keys):
        return np.zeros((*values.shape[:-1], len(queries)))
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return values[..., indices] * (keys[indices] == queries)
