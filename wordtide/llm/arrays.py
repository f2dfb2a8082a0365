"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers, preserving the dtype."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed.view(values.dtype)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Map each element of consecutive ranges to the index of the range that contains it."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of rows that are equal in all `columns`."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` within each range defined by `offsets`, which must cover the whole array."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based integer codes for `keys` and the index of one occurrence of each code."""
    codes, unique_keys = pd.factorize(keys)
    indices = np.empty(len(unique_keys), np.int64)
    indices[codes] = np.arange(len(keys))
    return codes, indices


def is_duplicate_in_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the `hashes` that already occurred earlier in the same group."""
    return pd.Index(hashes + groups, copy=False).duplicated()


def chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive ranges that total at most `max_size` elements.

    A range longer than `max_size` gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and lengths of `lists`, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by the integer columns `keys` into one batch per key.

    Consecutive keys are combined until the batch reaches `min_rows` rows.
    """
    buffer: list[pa.RecordBatch] = []
    last_key, buffered_rows = None, 0
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, length in zip(*find_runs(*columns)):
            key = [column[start] for column in columns]
            if buffered_rows >= min_rows and key != last_key:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
            buffer.append(batch.slice(start, length))
            last_key = key
            buffered_rows = buffered_rows + length
    if buffer:
        yield pa.concat_batches(buffer)
