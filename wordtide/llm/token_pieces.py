"""Tokenizes documents and splits the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordtide.llm import arrays
from wordtide.llm.frames import limit_arrow_batches
from wordtide.llm.texts import ByteSlices, TextBatch, hash_slices, text_chunks

_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_CACHE_SLOTS = 1 << 21
_CACHE_IDS = 1 << 23
_PUNCTUATION = b".,;:!?#$%&*"
_PROBE_TEXT = (
    "  It's 12.5%, isn't\tit?\n\nYes!! A.b;c:d#e$f&g*h \r\n(Über) naïve 漢字 end. "
)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id` and split the ids into pieces of `max_length`.

    The last piece of a document may be shorter. Output columns are `doc_id`, `piece` (0-based),
    `start` (token offset in the document), `length` and `ids` (little-endian 32-bit integers).
    `tokenizer_file` is a `tokenizers` library file and only needs to be readable on the driver.

    A null or empty text yields only `end_id`, and texts are never truncated. Every row is
    tokenized, including duplicates and rows with a null id. Other input columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    limit_arrow_batches(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        for batch, texts in text_chunks(batches):
            ids, offsets = broadcast.value["encoder"].encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_length)
            doc_indices = arrays.lengths_to_parent_indices(piece_counts)
            piece_indices = arrays.ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * max_length, max_length
            )
            buffers = arrays.lengths_to_offsets(4 * lengths), ids.astype("<u4")
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(),
                len(piece_indices),
                [None, *map(pa.py_buffer, buffers)],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": lengths,
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _SCHEMA
    )


class CachingEncoder:
    """Tokenizer wrapper with a bounded per-word cache, so that only cache misses are tokenized.

    Per-word encoding is correct for tokenizers that drop whitespace and split letters from trailing
    punctuation. If a check on a probe text fails, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._is_mark = np.isin(
            np.arange(256), list(set(_PUNCTUATION) - set(added_tokens.encode()))
        )
        self._forget()
        per_word_ids, _ = self._encode_words(TextBatch.of(pa.array([_PROBE_TEXT])))
        self._by_word = (
            " " not in added_tokens
            and per_word_ids.tolist() == self._ask([_PROBE_TEXT])[0].tolist()
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text."""
        if self._by_word:
            return self._encode_words(texts)
        ids, token_counts = self._ask(
            _decode_slices(texts.data, texts.offsets[:-1], texts.lengths)
        )
        return ids, arrays.lengths_to_offsets(token_counts)

    def _encode_words(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > _CACHE_IDS:
            self._forget()
        words = self._words(texts)
        hashes = hash_slices(texts.data, words.starts, words.lengths)
        codes, unique_indices = arrays.factorize(hashes)
        slots = hashes[unique_indices] & (_CACHE_SLOTS - 1)
        entries = self._cache[slots]

        misses = np.flatnonzero(entries["hash"] != hashes[unique_indices])
        uncached = unique_indices[misses]
        ids, token_counts = self._ask(
            _decode_slices(texts.data, words.starts[uncached], words.lengths[uncached])
        )
        entries["hash"][misses], entries["size"][misses] = (
            hashes[uncached],
            token_counts,
        )
        entries["start"][misses] = (
            len(self._ids) + arrays.lengths_to_offsets(token_counts)[:-1]
        )
        self._cache[slots[misses]] = entries[misses]
        self._ids = np.concatenate([self._ids, ids])

        starts = entries["start"][codes]
        token_counts = entries["size"][codes]
        return (
            self._ids[arrays.ranges(starts, token_counts)],
            arrays.lengths_to_offsets(token_counts)[words.offsets],
        )

    def _words(self, texts: TextBatch) -> ByteSlices:
        before_punct = np.flatnonzero(self._is_mark[texts.data[1:]])
        split_points = (
            before_punct[(texts.data[before_punct] | 32) - np.uint8(ord("a")) < 26] + 1
        )
        starts, lengths, _ = TextBatch(
            texts.data, np.sort(np.append(texts.offsets, split_points))
        ).words()
        return ByteSlices(starts, lengths, np.searchsorted(starts, texts.offsets))

    def _ask(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        id_lists = [encode(string, add_special_tokens=False).ids for string in strings]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
            map(len, id_lists), int
        )

    def _forget(self) -> None:
        self._cache = np.zeros(
            _CACHE_SLOTS, [("hash", "i8"), ("start", "i4"), ("size", "i4")]
        )
        self._ids = np.zeros(0, np.uint32)


def _decode_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[str]:
    raw_bytes = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return [raw_bytes[start:end].decode(errors="replace") for start, end in bounds]
