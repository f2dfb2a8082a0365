"""Apply a blocklist to a line stream, and keep the blocklist up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import LINE_BATCH_MS, MINUTE_MS, SlidingWindow
from wordtide.operators.blocklist import (
    DEFAULT_BLOCKED,
    Blocklist,
    Entries,
    deciding_edits,
    lookup_table,
)
from wordtide.operators.skew import LookupTable
from wordtide.operators.windows import reduce_by_window
from wordtide.operators.words import (
    explode_batch_words,
    explode_words,
    with_unit_weight,
)
from wordtide.sinks.batches import BatchTable, PartialAggregates
from wordtide.sinks.console import Show, show_batches, show_nothing
from wordtide.sinks.keyed import KeyedTable
from wordtide.sinks.parts import PartFolder
from wordtide.sources.base import Source
from wordtide.sources.lines import LineSource
from wordtide.streaming.job import Job


def remove_blocked(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    blocklist: Entries = DEFAULT_BLOCKED,
    interval_ms: int = LINE_BATCH_MS,
    show: Show = show_batches,
) -> Job:
    """Filter out blocked words and emit one row per remaining occurrence, without aggregating.

    Result: `line_id, batch_ms, word, count`; the count is always 1.
    """
    job = Job(spark, folder, interval_ms)
    word_filter = Blocklist(spark, blocklist)
    sink = PartFolder(spark, job.path("passed"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        words = word_filter.passed(
            explode_batch_words(batch_df, interval_ms, "line_id")
        )
        show(sink.put(batch_id, with_unit_weight(words)).drop("line_id"))

    return job.start(
        job.read(source, "line_id", "received_at", "line"),
        process_batch,
        result=sink.read,
    )


def flag_words(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    blocklist: Entries = DEFAULT_BLOCKED,
    interval_ms: int = LINE_BATCH_MS,
) -> Job:
    """Left join each word occurrence to the blocklist, emitting one row per matching entry.

    Result: `line_id, word, blocked`; `blocked` is null for unmatched words.
    """
    job = Job(spark, folder, interval_ms)
    flag_lookup = LookupTable(
        lookup_table(spark, blocklist).dropna(subset="word"), ["word"]
    )
    sink = PartFolder(spark, job.path("flagged"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        words = flag_lookup.join(explode_words(batch_df, "line_id"), "left")
        sink.put(batch_id, words.select("line_id", "word", "blocked"))

    return job.start(
        job.read(source, "line_id", "line"), process_batch, result=sink.read
    )


def merge_edits(
    spark: SparkSession,
    edits: Source,
    folder: str | None = None,
    *,
    blocklist: Entries = DEFAULT_BLOCKED,
    interval_ms: int = LINE_BATCH_MS,
) -> Job:
    """Seed a table from `blocklist` and merge a stream of upserts and deletes into it.

    The state store keeps each word's latest edit, including deletes, so a stale edit that arrives
    late has no effect.

    Result: `word, edit_id, added`, where `added` marks words absent from the initial blocklist.
    """
    job = Job(spark, folder, interval_ms)
    initial_words = Blocklist(spark, blocklist).words.withColumn("added", F.lit(False))
    table = KeyedTable(
        spark,
        job.path("blocklist"),
        ["word"],
        "word STRING, edit_id BIGINT, added BOOLEAN",
    )
    table.seed(initial_words.withColumn("edit_id", F.lit(None)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.join(initial_words, "word", "left").fillna({"added": True})
        table.apply(batch_id, updates, delete=~F.col("blocked"))

    stream = job.read(edits, "edit_id", "word", "blocked", "edited_at")
    return job.start_aggregated(
        deciding_edits(stream), process_batch, result=table.read
    )


def alert_on_blocked_share(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    blocklist: Entries = DEFAULT_BLOCKED,
    window: SlidingWindow = SlidingWindow(5 * MINUTE_MS, MINUTE_MS),
    min_words: int = 20,
    min_share: float = 0.25,
    show: Show = show_nothing,
) -> Job:
    """Alert on feeds with at least `min_words` words in a window and at least `min_share` blocked.

    Result: `batch_ms, feed, word_count, blocked_count`.
    """
    job = Job(spark, folder, window.slide_ms)
    word_filter = Blocklist(spark, blocklist)
    combiners = {"word_count": F.sum, "blocked_count": F.sum}
    panes = PartialAggregates(spark, job.path("panes"), ["batch_ms", "feed"], combiners)
    alerts = BatchTable(spark, job.path("alerts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed_counts = (
            word_filter.mark(explode_batch_words(batch_df, window.pane_ms, "feed"))
            .groupBy("batch_ms", "feed")
            .agg(
                F.count("*").alias("word_count"),
                F.count_if("listed").alias("blocked_count"),
            )
        )
        affected_windows = panes.add(batch_id, feed_counts).windows(window)
        new_alerts = (
            reduce_by_window(
                panes.read(affected_windows.panes(window)), window, ["feed"], combiners
            )
            .filter(F.col("word_count") >= min_words)
            .filter(F.col("blocked_count") >= min_share * F.col("word_count"))
        )
        show(
            alerts.replace(
                batch_id, affected_windows, affected_windows.select(new_alerts)
            )
        )

    lines = job.read(source, "feed", "received_at", "line").filter(
        F.col("feed").isNotNull()
    )
    return job.start(lines, process_batch, result=alerts.read)
