"""Streaming jobs for top-N word ranking and trend detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_MS, SECOND_MS, SlidingWindow
from wordtide.operators.blocklist import DEFAULT_BLOCKED, Blocklist, Entries
from wordtide.operators.ranking import jumps, top_words_per_window
from wordtide.operators.words import count_words_per_batch
from wordtide.sinks.batches import BatchTable, PartialAggregates
from wordtide.sinks.console import Show, show_nothing
from wordtide.sources.lines import LineSource
from wordtide.streaming.job import Job


def rank_top_words(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    blocklist: Entries = DEFAULT_BLOCKED,
    window: SlidingWindow = SlidingWindow(10 * MINUTE_MS, 10 * SECOND_MS),
    places: int = 10,
    show: Show = show_nothing,
) -> Job:
    """Rank the most frequent words in each sliding window, excluding blocklisted and empty words.

    Output columns: `batch_ms, place, word, count`.
    """
    job = Job(spark, folder, window.slide_ms)
    word_filter = Blocklist(spark, blocklist)
    panes = PartialAggregates(spark, job.path("panes"))
    top_words = BatchTable(spark, job.path("top_words"))

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        counts = count_words_per_batch(lines, window.pane_ms).filter(
            F.col("word") != ""
        )
        affected_windows = panes.add(batch_id, word_filter.passed(counts)).windows(
            window
        )
        ranked_words = top_words_per_window(
            panes.read(affected_windows.panes(window)), window, places
        )
        show(
            top_words.replace(
                batch_id, affected_windows, affected_windows.select(ranked_words)
            )
        )

    return job.start(
        job.read(source, "received_at", "line"), process_batch, result=top_words.read
    )


def spot_trends(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    min_count: int = 5,
    factor: float = 4.0,
    interval_ms: int = MINUTE_MS,
    show: Show = show_nothing,
) -> Job:
    """Report words whose count reaches both `min_count` and `factor` times the previous batch's.

    The earliest batch in the stream is excluded because it has no baseline for comparison.

    Output columns: `batch_ms, word, count, previous_count`.
    """
    job = Job(spark, folder, interval_ms)
    counts = PartialAggregates(spark, job.path("counts"))
    trends = BatchTable(spark, job.path("trends"))

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        previous_span = counts.span(before=batch_id)
        input_batches = counts.add(
            batch_id, count_words_per_batch(lines, interval_ms, keep_wordless=True)
        )
        affected_batches = input_batches.around(interval_ms, after=interval_ms)
        if previous_span and counts.span().first < previous_span.first:
            # Late data gives the previously earliest batch a baseline, so recompute it too.
            affected_batches = affected_batches.including(previous_span.first)
        comparison_counts = counts.read(
            affected_batches.around(interval_ms, before=interval_ms)
        )
        trending_words = affected_batches.select(
            jumps(comparison_counts, interval_ms, min_count, factor)
        )
        show(
            trends.replace(
                batch_id,
                affected_batches,
                trending_words.filter(F.col("batch_ms") > counts.span().first),
            )
        )

    return job.start(
        job.read(source, "received_at", "line"), process_batch, result=trends.read
    )
