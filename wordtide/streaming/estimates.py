"""Approximate statistics for a line stream, using sketches that do not grow with its vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.clock import LINE_BATCH_MS, MINUTE_MS, SlidingWindow
from wordtide.operators.sketches import (
    DISTINCT_COMBINERS,
    MisraGriesSummary,
    estimate_distinct_per_window,
    build_distinct_sketches,
)
from wordtide.operators.words import explode_batch_words, explode_words
from wordtide.sinks.batches import BatchTable, PartialAggregates
from wordtide.sinks.parts import PartFolder
from wordtide.sources.lines import LineSource
from wordtide.streaming.job import Job


def estimate_vocabulary(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    window: SlidingWindow = SlidingWindow(10 * MINUTE_MS, MINUTE_MS),
) -> Job:
    """Estimate the number of distinct words in each sliding window, to size the counting jobs.

    Result: `batch_ms, word_count, distinct_words`. The `summaries` output has one sketch per pane,
    which `estimate_distinct_per_window` can merge to cover any longer period.
    """
    job = Job(spark, folder, window.slide_ms)
    summaries = PartialAggregates(
        spark, job.path("summaries"), ["batch_ms"], DISTINCT_COMBINERS
    )
    estimates = BatchTable(spark, job.path("estimates"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        words = explode_batch_words(batch_df, window.pane_ms)
        affected_windows = summaries.add(
            batch_id, build_distinct_sketches(words)
        ).windows(window)
        new_estimates = estimate_distinct_per_window(
            summaries.read(affected_windows.panes(window)), window
        )
        estimates.replace(
            batch_id, affected_windows, affected_windows.select(new_estimates)
        )

    lines = job.read(source, "received_at", "line")
    return job.start(
        lines, process_batch, result=estimates.read, summaries=summaries.read
    )


def track_frequent_words(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    share: float = 0.005,
    counters: int = 2000,
    interval_ms: int = LINE_BATCH_MS,
) -> Job:
    """Track heavy hitters in an unbounded stream with a Misra-Gries summary of `counters` words.

    Every word with a relative frequency of at least `share` is reported, and the error of each
    estimate is at most 1 / `counters` of the total word count.

    Result: `word, estimate, all_words`.
    """
    sketch = MisraGriesSummary(counters)
    if share <= sketch.error:
        raise ValueError(
            f"{counters} counters cannot find every word with a share of {share}"
        )
    job = Job(spark, folder, interval_ms)
    summaries = PartFolder(
        spark, job.path("summary"), schema="word STRING, count BIGINT"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_summary = summaries.read_latest(before=batch_id)
        summaries.put(batch_id, sketch.merge(previous_summary, explode_words(batch_df)))
        summaries.discard(before=batch_id - 1)

    def read_result() -> DataFrame:
        return sketch.report(summaries.read_latest(), share)

    return job.start(
        job.read(source, "line"),
        process_batch,
        result=read_result,
        summary=summaries.read_latest,
    )
