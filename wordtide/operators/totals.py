"""Running total history, computed from per-batch counts.

Every window here runs over one word's batches after aggregation, so its size is bounded by the
number of clock ticks regardless of how often the word occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import batch_end, floor_div
from wordtide.functions.text import words_of
from wordtide.operators.prefix import with_prior_batch_aggregate
from wordtide.operators.words import explode_batch_words, count_words
from wordtide.workspace import materialize_with_span


def compute_total_changes(counts: DataFrame) -> DataFrame:
    """Return one row per change in a word's total: delta `added`, new `count`, and `until_ms`."""
    word_window = Window.partitionBy("word").orderBy("batch_ms")
    return counts.select(
        "batch_ms",
        "word",
        F.col("count").alias("added"),
        F.sum("count")
        .over(word_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("count"),
        F.lead("batch_ms").over(word_window).alias("until_ms"),
    )


def totals_at_batches(counts: DataFrame, final_totals: DataFrame) -> DataFrame:
    """Return the running total at each row of `counts`, working backward from `final_totals`."""
    latest_first = Window.partitionBy("word").orderBy(F.desc_nulls_first("batch_ms"))
    negated_counts = counts.withColumn("count", -F.col("count"))
    return (
        negated_counts.unionByName(
            final_totals.select("word", "count"), allowMissingColumns=True
        )
        .withColumn(
            "count",
            F.sum("count").over(
                latest_first.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .dropna(subset="batch_ms")
    )


def compute_total_snapshots(lines: DataFrame, interval_ms: int) -> DataFrame:
    """Return the total of every word seen so far, at each tick up to the last line's batch."""
    words = explode_batch_words(lines, interval_ms, keep_wordless=True)
    counts, span = materialize_with_span(count_words(words, "batch_ms"))
    last_tick = F.coalesce(F.col("until_ms") - interval_ms, F.lit(span.last))
    ticks = F.explode(F.sequence("batch_ms", last_tick, F.lit(interval_ms)))
    changes = compute_total_changes(counts.dropna(subset="word"))
    return changes.select(ticks.alias("batch_ms"), "word", "count")


def build_tick_report(lines: DataFrame, interval_ms: int) -> DataFrame:
    """Report input counts and cumulative distinct words for each tick from first to last batch."""
    exploded_words = F.posexplode_outer(words_of(F.col("line"))).alias("pos", "word")
    # Count each line once: on its first word, or on the null word if it has none.
    counts = (
        lines.select(
            batch_end("received_at", interval_ms).alias("batch_ms"), exploded_words
        )
        .groupBy("batch_ms", "word")
        .agg(
            F.count("word").alias("count"),
            F.count_if(F.zeroifnull("pos") == 0).alias("lines"),
        )
    )
    is_new = F.col("batch_ms") == F.min("batch_ms").over(Window.partitionBy("word"))
    batch_stats, span = materialize_with_span(
        counts.withColumn("new_word", F.when(is_new, F.col("word")))
        .groupBy("batch_ms")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("count").alias("word_count"),
            F.count("word").alias("distinct_words"),
            F.count("new_word").alias("new_words"),
        )
    )
    ticks = lines.sparkSession.range(span.first, span.last + 1, interval_ms).toDF(
        "batch_ms"
    )
    report = ticks.join(batch_stats, "batch_ms", "left").fillna(0)
    return (
        with_prior_batch_aggregate(report, span, "known_words", F.sum, "new_words")
        .withColumn("state_words", F.zeroifnull("known_words") + F.col("new_words"))
        .drop("known_words", "new_words")
    )


def build_partial_sessions(words: DataFrame, idle_timeout_ms: int) -> DataFrame:
    """Aggregate words into partial sessions per `idle_timeout_ms` bucket, where none can expire."""
    return (
        words.groupBy(
            "word", floor_div(F.col("batch_ms"), idle_timeout_ms).alias("cell")
        )
        .agg(
            F.min("batch_ms").alias("first_ms"),
            F.max("batch_ms").alias("last_ms"),
            F.count("word").alias("count"),
        )
        .drop("cell")
    )


def merge_sessions(sessions: DataFrame, idle_timeout_ms: int) -> DataFrame:
    """Merge each word's sessions that overlap or are at most `idle_timeout_ms` apart."""
    word_window = Window.partitionBy("word").orderBy("first_ms", "last_ms")
    max_prior_end_ms = F.max("last_ms").over(
        word_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("first_ms") - max_prior_end_ms > idle_timeout_ms, F.lit(True)
    )
    return (
        sessions.withColumn("begun_ms", F.when(is_new_session, F.col("first_ms")))
        .withColumn("begun_ms", F.max("begun_ms").over(word_window))
        .groupBy("word", F.col("begun_ms").alias("first_ms"))
        .agg(F.max("last_ms").alias("last_ms"), F.sum("count").alias("count"))
    )
