"""Jobs that persist word frequency summaries and query them without rereading the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_MS
from wordtide.operators.blocklist import listed_words
from wordtide.operators.sketches import CountMinSketch
from wordtide.operators.skew import join_skewed
from wordtide.operators.words import (
    count_words_per_batch,
    explode_words,
    decode_record_lines,
)
from wordtide.sinks.parts import PartFolder
from wordtide.workspace import materialize

_SKETCH = CountMinSketch()
_SKETCH_SCHEMA = "topic STRING, lane INT, cell BIGINT, count BIGINT"
_SHARES_SCHEMA = "word STRING, share DOUBLE"


def summarise_topics(records: DataFrame, folder: str) -> DataFrame:
    """Write a count-min sketch of word frequencies per topic and return the sketch cells."""
    words = explode_words(decode_record_lines(records), "topic")
    sketch_table = PartFolder(records.sparkSession, f"{folder}/sketches")
    return sketch_table.put_next(_SKETCH.summarise(words, "topic"))


def look_up_words(asked: DataFrame, folder: str) -> DataFrame:
    """Estimate the per-topic count of each `word` in `asked` from the sketches in `folder`.

    Returns `topic, word, estimate, topic_words`; `topic_words` is the topic's exact word count.
    """
    sketch_table = PartFolder(
        asked.sparkSession, f"{folder}/sketches", schema=_SKETCH_SCHEMA
    )
    if not sketch_table.parts():
        raise LookupError(f"no topics have been summarised in {folder}")
    estimates = _SKETCH.estimate(
        sketch_table.read_latest(), "topic", listed_words(asked)
    )
    return estimates.withColumnRenamed("total", "topic_words")


def learn_usual_shares(stored: DataFrame, folder: str) -> DataFrame:
    """Compute and write each word's baseline relative frequency from stored counts.

    Applies add-one (Laplace) smoothing, with a null word representing all out-of-vocabulary words.
    Duplicates from retried inserts and counts below 1 are ignored.

    Returns `word, share`.
    """
    spark = stored.sparkSession
    deduped_df = (
        stored.filter(F.col("word_count") > 0)
        .select("ts", "word", "word_count")
        .distinct()
    )
    observed_df = deduped_df.groupBy("word").agg(
        (F.sum("word_count") + 1).alias("weight")
    )
    oov_df = spark.sql("SELECT CAST(NULL AS STRING) AS word, 1L AS weight")
    weights = materialize(observed_df.unionByName(oov_df))
    share = (F.col("weight") / weights.agg(F.sum("weight")).scalar()).alias("share")
    return PartFolder(spark, f"{folder}/shares").put_next(weights.select("word", share))


def score_surprise(
    lines: DataFrame, folder: str, *, min_count: int = 5, interval_ms: int = MINUTE_MS
) -> DataFrame:
    """Score per-batch word counts of at least `min_count` against the baseline in `folder`.

    Returns `batch_ms, word, count, expected, surprise`; `surprise` is `count / expected`.
    """
    baseline_table = PartFolder(
        lines.sparkSession, f"{folder}/shares", schema=_SHARES_SCHEMA
    )
    if not baseline_table.parts():
        raise LookupError(f"no shares have been learned in {folder}")
    baseline_df = baseline_table.read_latest()
    oov_share = baseline_df.filter(F.col("word").isNull()).agg(F.max("share")).scalar()

    counts = materialize(count_words_per_batch(lines, interval_ms))
    batch_totals = counts.groupBy("batch_ms").agg(F.sum("count").alias("volume"))
    frequent_words = join_skewed(
        counts.filter(F.col("count") >= min_count), batch_totals, ["batch_ms"]
    )
    expected = (F.coalesce("share", oov_share) * F.col("volume")).alias("expected")
    return (
        frequent_words.join(baseline_df, "word", "left")
        .select("batch_ms", "word", "count", expected)
        .withColumn("surprise", F.col("count") / F.col("expected"))
    )
