"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for a single shard.

The suffix array is sampled only at the first and last position of each BWT run (Gagie, Navarro and
Prezza, JACM 2020). Within a run, two adjacent suffixes are preceded by the same symbol, so the
suffixes one position earlier are also adjacent, with a longest common prefix (LCP) one symbol
longer. In text order, the LCP therefore only needs computing at samples, and decreases by one per
position in between. Repetitive text has few runs, so it needs few LCP computations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wordtide.llm.arrays import find_runs

# Two ranks and a position are packed into one 64-bit sort key.
_INDEX_BITS = 21
MAX_SYMBOLS = (1 << _INDEX_BITS) - 2
_SYMBOL_BITS = 9
_FIRST_DEPTH = 4
_COMPARISON_BATCH_SIZE = 1 << 21


class RunIndex(NamedTuple):
    """The run-length encoded BWT of `text`, with the first and last suffix of each run."""

    text: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> RunIndex:
        """Index up to `MAX_SYMBOLS` symbols in the range 1 to 511, appending a 0 sentinel."""
        if len(symbols) > MAX_SYMBOLS:
            raise ValueError(
                f"a shard holds {MAX_SYMBOLS} symbols at most, not {len(symbols)}"
            )
        text = np.append(symbols.astype(np.uint16), np.uint16(0))
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        starts, lengths = find_runs(bwt)
        samples = suffixes[starts], suffixes[starts + lengths - 1]
        return cls(text, bwt[starts], lengths, *samples)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's LCP length with the previous and next suffix in sorted order.

        Their maximum is the length of the longest repeated substring starting at that position.
        """
        boundary_lcp = _common_prefix_lengths(
            self.text, self.last_suffixes[:-1], self.first_suffixes[1:]
        )
        return (
            self._count_down(self.first_suffixes, np.append(0, boundary_lcp)),
            self._count_down(self.last_suffixes, np.append(boundary_lcp, 0)),
        )

    def _count_down(self, samples: np.ndarray, match_lengths: np.ndarray) -> np.ndarray:
        match_ends = np.zeros(len(self.text), np.int32)
        match_ends[samples] = samples + match_lengths
        return (
            np.maximum.accumulate(match_ends)
            - np.arange(len(self.text), dtype=np.int32)
        )[:-1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end in a unique 0 sentinel.

    Each round sorts only the suffixes that are still tied.
    """
    padded = np.append(text, np.zeros(_FIRST_DEPTH, text.dtype))
    keys = np.zeros(len(text), np.int64)
    for offset in range(_FIRST_DEPTH):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + len(text)]

    ranks = np.empty(len(text), np.int32)
    tied = np.arange(len(text))
    slots = np.arange(len(text), dtype=np.int32)
    depth = _FIRST_DEPTH
    while len(tied):
        keys <<= _INDEX_BITS
        keys |= tied
        keys.sort()
        tied = keys & ((1 << _INDEX_BITS) - 1)
        keys >>= _INDEX_BITS
        is_group_start = np.ones(len(tied) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        ranks[tied] = group_ranks = np.maximum.accumulate(slots * is_group_start[:-1])
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied, slots = tied[still_tied], slots[still_tied]
        keys = (
            group_ranks[still_tied].astype(np.int64) << _INDEX_BITS
            | ranks[depth:][tied]
        )
        depth *= 2

    suffixes = np.empty(len(text), np.int64)
    suffixes[ranks] = np.arange(len(text))
    return suffixes


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes in `left` and `right`."""
    padded = np.append(text, np.zeros(len(text), text.dtype))
    lcp = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    depth = 0
    while len(pending):
        width = min(
            max(8, min(depth, _COMPARISON_BATCH_SIZE // len(pending))), len(text)
        )
        windows = sliding_window_view(padded[depth:], width)
        mismatches = windows[left[pending]] != windows[right[pending]]
        first_mismatch = mismatches.argmax(axis=1)
        lcp[pending] = depth + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        depth += width
    return lcp
