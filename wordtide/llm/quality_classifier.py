"""Scores document quality with boosted trees, using only text statistics as features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm import arrays
from wordtide.llm.boosting import BoostingConfig, Forest, fit_forest
from wordtide.llm.frames import limit_arrow_batches
from wordtide.llm.texts import ByteSlices, TextBatch, hash_slices, text_chunks

ACCEPT_SCORE = 0.7

_SEGMENT_WORDS = 256
# Byte classes whose share of a text is used as a feature.
_BYTE_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&<>=@^~_\\",
    "bar": b"|",
    "bracket": b'()[]{}"',
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *(f"{kind}_share" for kind in _BYTE_KINDS),
    "words",
    "word_bytes",
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_triple_share",
    "words_per_line",
    "finished_line_share",
    "repeated_line_share",
    "repeated_line_byte_share",
)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a classifier to predict `labels.quality` (0 or 1) from text, joining on `doc_id`.

    Training uses at most `max_rows` labeled documents, sampled by a hash of their id. Only their
    features are collected to the driver. Other label values, null ids and labels with no matching
    document are ignored. If a document has several labels, the lowest is used. With no training
    examples, every text scores 0.5.
    """
    limit_arrow_batches(docs.sparkSession)
    sample_key = F.xxhash64("doc_id")
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_rows)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            widths = np.full(rows.num_rows, len(STATISTICS))
            features = arrays.to_list_array(text_statistics(texts).ravel(), widths)
            yield rows.drop_columns("text").append_column("statistics", features)

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(sample_key.alias("draw"), "label", "text")
        .mapInArrow(
            extract_features, "draw BIGINT, label INT, statistics ARRAY<DOUBLE>"
        )
        .orderBy("draw", "statistics")
        .limit(max_rows)
        .toArrow()
    )
    features, _ = arrays.flatten_list_array(examples["statistics"].combine_chunks())
    return fit_forest(
        features.reshape(-1, len(STATISTICS)), examples["label"].to_numpy(), config
    )


def quality_score(text: Column | str, forest: Forest) -> Column:
    """Return the predicted probability, from 0 to 1, that `text` is high quality.

    Null text is scored as empty text, whose features are all 0. Long texts are not truncated.
    Identical texts get the same score regardless of other columns.
    """

    def score_batch(column: pa.Array) -> pa.Array:
        scores = np.zeros(len(column))
        for rows, texts in TextBatch.of(column).chunks():
            scores[rows] = forest.predict(text_statistics(texts))
        return pa.array(scores)

    return F.arrow_udf(score_batch, "double")(text)


def text_statistics(texts: TextBatch) -> np.ndarray:
    """Compute a feature matrix with one row per text and one column per entry in `STATISTICS`."""
    byte_to_kind = np.full(256, len(_BYTE_KINDS), np.uint8)
    for kind, members in enumerate(_BYTE_KINDS.values()):
        byte_to_kind[list(members)] = kind
    num_kinds = len(_BYTE_KINDS) + 1
    sizes = np.maximum(texts.lengths, 1)
    bin_indices = np.repeat(num_kinds * np.arange(len(sizes)), texts.lengths)
    bin_indices += byte_to_kind[texts.data]
    byte_counts = np.bincount(bin_indices, minlength=num_kinds * len(sizes)).reshape(
        -1, num_kinds
    )

    words = texts.words()
    word_hashes = hash_slices(texts.lowered().data, words.starts, words.lengths)
    # Long texts naturally reuse words, so count duplicate unigrams and bigrams per segment only.
    text_indices = arrays.lengths_to_parent_indices(words.counts)
    segment_ids = text_indices + len(sizes) * (
        arrays.ranges(0, words.counts) // _SEGMENT_WORDS
    )
    ngram_hashes, duplicate_shares = word_hashes, []
    for group_ids in (segment_ids, segment_ids, text_indices):
        duplicate_shares.append(
            _mean_per_text(arrays.is_duplicate_in_group(ngram_hashes, group_ids), words)
        )
        prev_hashes = np.roll(ngram_hashes, 1)
        prev_hashes[words.offsets[:-1][words.counts > 0]] = 0
        ngram_hashes = arrays.mix64(prev_hashes) + word_hashes

    lines = texts.runs_of((texts.data != ord("\n")) & (texts.data != ord("\r")))
    line_hashes = hash_slices(texts.data, lines.starts, lines.lengths)
    is_duplicate_line = arrays.is_duplicate_in_group(
        line_hashes, arrays.lengths_to_parent_indices(lines.counts)
    )
    return np.column_stack(
        [
            byte_counts[:, :-1] / sizes[:, None],
            words.counts,
            _mean_per_text(words.lengths, words),
            _mean_per_text(words.lengths <= 3, words),
            _mean_per_text(words.lengths > 12, words),
            *duplicate_shares,
            words.counts / np.maximum(lines.counts, 1),
            _mean_per_text(
                np.isin(texts.data[lines.starts + lines.lengths - 1], list(b'.?"')),
                lines,
            ),
            _mean_per_text(is_duplicate_line, lines),
            arrays.range_sums(is_duplicate_line * lines.lengths, lines.offsets) / sizes,
        ]
    )


def _mean_per_text(values: np.ndarray, slices: ByteSlices) -> np.ndarray:
    return arrays.range_sums(values, slices.offsets) / np.maximum(slices.counts, 1)
