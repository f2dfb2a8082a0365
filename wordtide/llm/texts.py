"""Stores a batch of texts as a single UTF-8 byte array for vectorized processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wordtide.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    chunk_ranges,
    ranges,
)

CHUNK_BYTES = 1 << 21

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class ByteSlices(NamedTuple):
    """Byte slices grouped by text. Text `i` has the slices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


class TextBatch(NamedTuple):
    """Texts in a contiguous byte buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from an Arrow string or binary array, treating nulls as empty texts."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def chunks(
        self, chunk_bytes: int = CHUNK_BYTES
    ) -> Iterator[tuple[slice, TextBatch]]:
        """Yield (row slice, texts) chunks of about `chunk_bytes`, never splitting a text."""
        for row_slice in chunk_ranges(self.offsets, chunk_bytes):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield row_slice, TextBatch(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def lowered(self) -> TextBatch:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBatch(self.data + is_upper * np.uint8(32), self.offsets)

    def words(self) -> ByteSlices:
        """Split each text on ASCII whitespace (space, and tab through carriage return)."""
        return self.runs_of(
            (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        )

    def runs_of(self, mask: np.ndarray) -> ByteSlices:
        """Return the maximal runs of bytes where `mask` is true, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        last_indices = np.flatnonzero(mask & ~continues_run[1:])
        return ByteSlices(
            starts, last_indices + 1 - starts, np.searchsorted(starts, self.offsets)
        )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Split `batches` into (rows, texts) chunks with about `chunk_bytes` in the `text` column."""
    for batch in batches:
        for row_slice, texts in TextBatch.of(batch["text"]).chunks(chunk_bytes):
            yield batch[row_slice], texts


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a signed 64-bit hash of each slice of `data`, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_indices] - 1) >> 3
    slice_indices = np.repeat(long_indices, tail_counts)
    byte_offsets = 8 * ranges(1, tail_counts)
    tail_blocks = blocks[starts[slice_indices] + byte_offsets]
    tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[slice_indices] - byte_offsets, 8)]
    tail_blocks = mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_indices] += np.add.reduceat(
        tail_blocks, lengths_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes.view(np.int64) + lengths)


def hash_windows(data: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Compute a signed 64-bit hash of every full sliding window of `width` bytes."""
    hashes = mix64(np.arange(256, dtype=np.uint64) + np.uint64(256 * seed))[data]
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes.view(np.int64)
