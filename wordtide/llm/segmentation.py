"""Reproducible sampled SentencePiece segmentations (Kudo, ACL 2018), and their decoding.

A segmentation is drawn with a probability in proportion to the product of its pieces'
probabilities, each to the power `alpha`. Texts are not normalised, so decoding restores every byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor

from wordtide.llm import arrays
from wordtide.llm.frames import limit_arrow_batches
from wordtide.llm.lattice import Lattice, PieceTrie
from wordtide.llm.texts import TextBatch, hash_slices, text_chunks

_SPACE_MARK = "\u2581"
# So far below every piece that a byte is drawn only for a character that has no piece.
_BYTE_PENALTY = 50.0
_LATTICE_BYTES = 1 << 20


class PieceModel(NamedTuple):
    """By id, the bytes of each piece and its log probability; and the ids of the raw bytes."""

    surfaces: Sequence[bytes]
    log_probabilities: np.ndarray
    byte_ids: Sequence[int]

    @classmethod
    def load(cls, model_file: str) -> PieceModel:
        """Read a SentencePiece model that has byte fallback.

        A unigram model's scores are log probabilities. A BPE model has only whole-number ranks, so
        its pieces get the probabilities that Zipf's law gives to their places in the vocabulary.
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot spell every text"
            )

        special = [
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids
        ]
        surfaces = [
            (
                b""
                if special[i]
                else model.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
            )
            for i in ids
        ]
        for byte, i in enumerate(byte_ids):
            surfaces[i] = bytes([byte])
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == np.rint(scores)).all():
            shares = 1 / (1 + np.cumsum(np.logical_not(special)))
            scores = np.log(shares / shares[np.logical_not(special)].sum())
        return cls(surfaces, scores, byte_ids)


class Sampler:
    """Draws segmentations inside a task."""

    def __init__(self, model: PieceModel, alpha: float):
        raw = set(model.byte_ids)
        pieces = {model.surfaces[i]: i for i in raw}
        pieces |= {
            text: i for i, text in enumerate(model.surfaces) if text and i not in raw
        }
        self._trie = PieceTrie(pieces)
        self._log_weights = alpha * model.log_probabilities
        self._log_weights[list(raw)] = self._log_weights.min() - _BYTE_PENALTY

    def sample(
        self, texts: TextBatch, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all `texts`, and how many each has. A text gets a space in front."""
        filled = texts.lengths > 0
        data = np.insert(texts.data, texts.offsets[:-1][filled], ord(" "))
        offsets = arrays.lengths_to_offsets(texts.lengths + filled)

        # The lattice falls apart where no piece bridges two bytes. Equal parts share their sums.
        opens = np.ones(len(data) + 1, bool)
        opens[1:-1] = ~self._trie.bridged[data[:-1].astype(np.uint16) << 8 | data[1:]]
        opens[offsets] = True
        bounds = np.flatnonzero(opens)
        parts = np.diff(np.searchsorted(bounds, offsets))
        seeds = np.repeat(seeds - offsets[:-1], parts) + bounds[:-1]

        chosen = np.empty(len(data), np.int32)
        for some in arrays.chunk_ranges(bounds, _LATTICE_BYTES):
            starts = bounds[some]
            sizes = np.diff(bounds[some.start : some.stop + 1])
            codes, distinct = arrays.factorize(hash_slices(data, starts, sizes))
            lengths = sizes[distinct]
            content = data[arrays.ranges(starts[distinct], lengths)]
            lattice = Lattice.filter_forward(
                content, lengths, self._trie, self._log_weights
            )
            chosen[starts[0] : bounds[some.stop]] = lattice.sample_backward(
                arrays.lengths_to_offsets(lengths)[codes], sizes, seeds[some]
            )
        ends = np.flatnonzero(chosen >= 0)
        return chosen[ends], np.diff(np.searchsorted(ends, offsets))


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Each row's `key` columns, its sampled piece `ids`, and whether they decode `lossless`.

    The draw depends on the key, the text and `seed` alone, so a retried task or another
    partitioning gives the same ids; take a new seed for each epoch. A larger `alpha` favours the
    likeliest segmentation, and 0 makes all equally likely. A null text has null ids and an empty
    one none. Long texts are encoded whole. Null keys are keys like any other, and repeated rows get
    equal ids. Other columns are ignored.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    limit_arrow_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(model, alpha)
        surfaces = pa.array(model.surfaces, pa.binary())
        for rows, texts in text_chunks(batches, _LATTICE_BYTES):
            ids, counts = sampler.sample(texts, rows["seed"].to_numpy())
            offsets = pa.array(arrays.lengths_to_offsets(counts), pa.int32())
            ids = pa.ListArray.from_arrays(offsets, ids, mask=rows["text"].is_null())
            restored = _decode(ids, surfaces).to_pylist()
            lossless = [a == b for a, b in zip(restored, rows["text"].to_pylist())]
            yield pa.record_batch(
                {"key": rows["key"], "ids": ids, "lossless": lossless}
            )

    keyed = docs.select(
        F.struct(*key).alias("key"),
        F.xxhash64(F.lit(seed), *key).alias("seed"),
        F.col("text").cast("binary"),
    )
    schema = keyed.select("key").schema.toNullable()
    schema = schema.add("ids", ArrayType(IntegerType())).add("lossless", "boolean")
    return keyed.mapInArrow(encode, schema).select("key.*", "ids", "lossless")


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """The text that the piece `ids` spell, or null for a null list.

    Control pieces, null ids and ids outside the vocabulary spell nothing, and bytes that are not
    UTF-8 become U+FFFD.
    """

    def decode(lists: pa.Array) -> pa.Array:
        surfaces = pa.array(model.surfaces, pa.binary())
        some = arrays.chunk_ranges(lists.offsets.to_numpy(), _LATTICE_BYTES)
        return pa.concat_arrays(
            [surfaces[:0], *(_decode(lists[rows], surfaces) for rows in some)]
        )

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))


def _decode(lists: pa.Array, surfaces: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    pieces = TextBatch.of(
        surfaces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces))))
    )
    bounds = pieces.offsets[
        arrays.lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    ]
    content = pieces.data.tobytes()
    texts = [
        content[start:end].removeprefix(b" ") for start, end in zip(bounds, bounds[1:])
    ]
    return pa.array(
        texts, pa.binary(), mask=lists.is_null().to_numpy(zero_copy_only=False)
    )
