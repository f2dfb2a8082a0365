"""Word frequency and cardinality sketches whose size is independent of the vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import SlidingWindow
from wordtide.operators.skew import join_skewed
from wordtide.operators.windows import Combiner, explode_to_windows, reduce_by_key
from wordtide.workspace import materialize

DISTINCT_COMBINERS: Mapping[str, Combiner] = {
    "word_count": F.sum,
    "sketch": F.hll_union_agg,
}

# 2 ** 15 registers give a standard error of 0.6% in at most 32 KiB.
_HLL_BITS = 15


def build_distinct_sketches(words: DataFrame) -> DataFrame:
    """Return each batch's exact `word_count` and a HyperLogLog `sketch` of its distinct words."""
    # Hash the words first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("word"), _HLL_BITS)
    return words.groupBy("batch_ms").agg(
        F.count("*").alias("word_count"), sketch.alias("sketch")
    )


def estimate_distinct_per_window(
    sketches: DataFrame, window: SlidingWindow
) -> DataFrame:
    """Return each window's exact `word_count` and estimated `distinct_words`."""
    merged = reduce_by_key(
        explode_to_windows(sketches, window), ["batch_ms"], DISTINCT_COMBINERS
    )
    estimate = F.hll_sketch_estimate("sketch").alias("distinct_words")
    return merged.select("batch_ms", "word_count", estimate)


@dataclass(frozen=True)
class MisraGriesSummary:
    """The mergeable Misra-Gries summary (Agarwal et al., PODS 2012), as rows of `word, count`.

    It has at most `counters` words, plus a null-word row holding n, the total occurrence count.
    Counts are never overestimated, and are underestimated by at most n / (counters + 1).
    """

    counters: int = 2000

    def merge(self, summary: DataFrame, words: DataFrame) -> DataFrame:
        """Merge the occurrences in `words` into `summary`, pre-aggregating each partition first."""
        partials = words.select("word").mapInArrow(
            self._summarise, "word STRING, count BIGINT"
        )
        counts = materialize(reduce_by_key(summary.unionByName(partials), ["word"]))
        sorted_counts = (
            counts.dropna(subset="word").select("count").orderBy(F.desc("count"))
        )
        first_evicted = sorted_counts.offset(self.counters).first()
        threshold = first_evicted["count"] if first_evicted else 0
        decrement = F.when(F.col("word").isNull(), 0).otherwise(threshold)
        return counts.withColumn("count", F.col("count") - decrement).filter(
            F.col("count") > 0
        )

    def report(self, summary: DataFrame, min_share: float) -> DataFrame:
        """Return heavy hitters that may reach `min_share`, as `word, estimate, all_words`."""
        total = summary.filter(F.col("word").isNull()).agg(F.max("count")).scalar()
        return (
            summary.dropna(subset="word")
            .select("word", F.col("count").alias("estimate"), total.alias("all_words"))
            .filter(F.col("estimate") >= (min_share - self.error) * F.col("all_words"))
        )

    @property
    def error(self) -> float:
        """The maximum undercount, as a fraction of all occurrences."""
        return 1 / (self.counters + 1)

    def _summarise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.array([], pa.string())
        counts = np.zeros(0, np.int64)
        total = 0
        for batch in batches:
            encoded = pa.concat_arrays(
                [words, batch["word"].cast(words.type)]
            ).dictionary_encode()
            previous_counts = counts
            counts = np.bincount(encoded.indices.to_numpy())
            # Tracked words come first in the dictionary; prepending them added 1 to each count.
            counts[: len(previous_counts)] += previous_counts - 1
            if len(counts) > self.counters:
                counts -= np.partition(counts, -self.counters - 1)[-self.counters - 1]
            words = encoded.dictionary.filter(counts > 0)
            counts = counts[counts > 0]
            total += batch.num_rows
        yield pa.record_batch({"word": words, "count": counts})
        yield pa.record_batch({"word": pa.nulls(1, words.type), "count": [total]})


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) per key, as rows of `lane, cell, count`.

    It never underestimates. The probability of overestimating by more than a fraction e of the
    key's occurrences is at most (e * width) ** -depth: by default, 2e-7 for e = 0.0001.
    """

    width: int = 1 << 17
    depth: int = 6

    def summarise(self, words: DataFrame, key: str) -> DataFrame:
        """Return the non-zero cells of each key's sketch. Sketches merge by summing their cells."""
        return words.select(key, self._cells()).groupBy(key, "lane", "cell").count()

    def estimate(
        self, sketches: DataFrame, key: str, query_words: DataFrame
    ) -> DataFrame:
        """Return the count `estimate` for each key and query word, with the key's exact `total`."""
        probes = query_words.select("word", self._cells())
        estimates = (
            probes.join(sketches, ["lane", "cell"])
            .groupBy(key, "word")
            .agg(F.when(F.count("*") == self.depth, F.min("count")).alias("estimate"))
        )
        # Each lane sums to its key's total. Joining on lane 0 yields one output row per key and
        # query word, even when the word's cells are empty.
        first_lane = sketches.filter(F.col("lane") == 0).groupBy(key, "lane")
        key_word_pairs = join_skewed(
            probes, first_lane.agg(F.sum("count").alias("total")), ["lane"]
        )
        joined = key_word_pairs.join(estimates, [key, "word"], "left")
        return joined.select(
            key, "word", F.zeroifnull("estimate").alias("estimate"), "total"
        )

    def _cells(self) -> Column:
        cells = (
            F.pmod(F.xxhash64(F.lit(lane), "word"), self.width)
            for lane in range(self.depth)
        )
        return F.posexplode(F.array(*cells)).alias("lane", "cell")
