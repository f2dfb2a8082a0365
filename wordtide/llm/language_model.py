"""Score documents with a byte-level PPM model and a unigram baseline trained on the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm import arrays, ppm
from wordtide.llm.frames import limit_arrow_batches
from wordtide.llm.key_counts import KeyLookupTable, count_keys, sum_lookup_values
from wordtide.llm.texts import TextBatch, hash_slices
from wordtide.session import get_shuffle_partitions
from wordtide.workspace import materialize, materialize_with_metrics

_END_OF_TEXT = 0
_PSEUDO_COUNT = 0.5
# Each task holds the last three levels of one trie branch: at most 257 ** 3 n-grams.
_BRANCH_LEVELS = 3


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 4, head_keys: int = 1 << 19
) -> DataFrame:
    """Train on all rows that are not `held_out`, then score every row.

    `score` is the log10 probability of the text's UTF-8 bytes and end-of-text marker under PPM with
    contexts of `order` bytes. Multiply it by -log2(10) to get the code length in bits. `base_score`
    is the unigram log10 probability of the text's `n_tokens` tokens (ASCII-lowercased words plus an
    end-of-text token), estimated from `train_tokens` training tokens with add-0.5 smoothing.
    `n_known` is the number of the text's tokens that occur in the training data.

    Counts are never pruned: `head_keys` only limits the broadcast size. Null text is treated as
    empty and has only the end-of-text token. Long texts are not truncated. Duplicate rows and rows
    with a null ID are included in both training and scoring, and a null `held_out` is treated as
    false. With no training data, all bytes are equally likely. Other columns are ignored.
    """
    if not 1 <= order <= 5:
        raise ValueError("order must be from 1 to 5")
    limit_arrow_batches(docs.sparkSession)
    docs = docs.select("doc_id", held_out.eqNullSafe(True).alias("held_out"), "text")

    word_counts, train_stats = materialize_with_metrics(
        count_keys(docs, _hash_tokens),
        tokens=F.zeroifnull(F.sum("count")),
        distinct=F.count_if(F.col("count") > 0),
    )
    log_total = math.log10(
        train_stats["tokens"] + _PSEUDO_COUNT * (train_stats["distinct"] + 1)
    )
    word_cols = {
        "n_tokens": F.lit(1),
        "n_known": F.col("count") > 0,
        "base_score": F.log10(F.col("count") + _PSEUDO_COUNT) - log_total,
    }
    extract_ngrams = partial(ppm.grams_of, order=order)
    ngram_scores = materialize(
        _with_scores(materialize(count_keys(docs, extract_ngrams)), order)
    )
    tables = [
        KeyLookupTable(
            word_counts.withColumns(word_cols), _hash_tokens, list(word_cols), head_keys
        ),
        KeyLookupTable(ngram_scores, extract_ngrams, ["score"], head_keys),
    ]
    return sum_lookup_values(docs, tables).select(
        "doc_id",
        "held_out",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(train_stats["tokens"]).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _hash_tokens(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    hashes = hash_slices(texts.lowered().data, words.starts, words.lengths)
    return np.insert(hashes, words.offsets[1:], _END_OF_TEXT), words.counts + 1


def _with_scores(ngrams: DataFrame, order: int) -> DataFrame:
    """Score each n-gram, returning its `key`, `uses` and `score`.

    The trie is partitioned by the last `split_depth` bytes of the context. The lower-order levels
    contain at most 257 ** split_depth n-grams and are broadcast to every task.
    """
    split_depth = max(0, order + 1 - _BRANCH_LEVELS)
    suffix_mask = (1 << ppm.SYMBOL_BITS * split_depth) - 1
    suffix_counts = (
        ngrams.groupBy(F.col("key").bitwiseAND(suffix_mask))
        .agg(F.sum("count"))
        .toArrow()
    )
    suffix_counts = ngrams.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in suffix_counts.columns]
    )

    def score_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_levels = [
            ppm.NgramLevel.of(*suffix_counts.value, level)
            for level in range(split_depth)
        ]
        for branch in arrays.rebatch_by_key(batches, ["branch"], min_rows=1 << 16):
            keys, counts = branch["key"].to_numpy(), branch["count"].to_numpy()
            branch_levels = [
                ppm.NgramLevel.of(keys, counts, level)
                for level in range(split_depth, order + 1)
            ]
            scores = ppm.log10_probabilities(shared_levels + branch_levels, keys)
            yield branch.select(["key", "uses"]).append_column(
                "score", pa.array(scores)
            )

    return (
        ngrams.withColumn(
            "branch", F.shiftright("key", ppm.SYMBOL_BITS).bitwiseAND(suffix_mask)
        )
        .repartition(get_shuffle_partitions(ngrams.sparkSession), "branch")
        .sortWithinPartitions("branch")
        .mapInArrow(score_branches, "key BIGINT, uses BIGINT, score DOUBLE")
    )
