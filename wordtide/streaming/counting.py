"""Word counts for a line stream, per batch and over sliding windows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import LINE_BATCH_MS, SECOND_MS, SlidingWindow
from wordtide.operators.arrivals import (
    clock_fault_reason,
    track_earliest_batches,
    with_message_digest,
)
from wordtide.operators.windows import (
    Reducer,
    reduce_by_key,
    reduce_by_window,
    extract_word_values,
)
from wordtide.operators.words import (
    explode_batch_words,
    count_words_per_batch,
    explode_words,
    with_unit_weight,
)
from wordtide.sinks.batches import PartialAggregates
from wordtide.sinks.console import Show, show_batches, show_nothing
from wordtide.sinks.parts import PartFolder
from wordtide.sources.lines import LINE_COLUMNS, LineSource
from wordtide.streaming.job import IS_INPUT, Job


def count_per_batch(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    interval_ms: int = LINE_BATCH_MS,
    show: Show = show_batches,
) -> Job:
    """Count words in each batch independently, with no running total.

    Result: `batch_ms, word, count`.
    """
    job = Job(spark, folder, interval_ms)
    counts = PartialAggregates(spark, job.path("counts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_batches = counts.add(
            batch_id, count_words_per_batch(batch_df, interval_ms)
        )
        show(counts.read(affected_batches))

    return job.start(
        job.read(source, "received_at", "line"), process_batch, result=counts.read
    )


def count_per_window(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    window: SlidingWindow = SlidingWindow(),
    interval_ms: int = LINE_BATCH_MS,
    show: Show = show_batches,
) -> Job:
    """Count words in sliding windows of arrival time.

    Result: `batch_ms, word, count`, where `batch_ms` is the window's end time.
    """
    reducers = {"count": Reducer(F.lit(1), F.sum)}
    return reduce_per_window(
        spark,
        source,
        reducers,
        folder,
        window=window,
        interval_ms=interval_ms,
        show=show,
    )


def reduce_per_window(
    spark: SparkSession,
    source: LineSource,
    reducers: Mapping[str, Reducer],
    folder: str | None = None,
    *,
    window: SlidingWindow = SlidingWindow(),
    interval_ms: int = LINE_BATCH_MS,
    show: Show = show_nothing,
) -> Job:
    """Aggregate each word's values over sliding windows using `reducers`.

    A tumbling window (length equal to slide) aggregates each batch independently.

    Result: `batch_ms, word`, and one column per reducer.
    """
    job = Job(spark, folder, interval_ms)
    window.require_multiple_of(interval_ms)
    combiners = {name: reducer.combine for name, reducer in reducers.items()}
    aggregates = PartialAggregates(spark, job.path("windows"), combiners=combiners)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        values = extract_word_values(batch_df, window.pane_ms, reducers)
        affected_windows = aggregates.add(
            batch_id, reduce_by_window(values, window, ["word"], combiners)
        )
        show(aggregates.read(affected_windows))

    return job.start(
        job.read(source, "received_at", "line"), process_batch, result=aggregates.read
    )


def count_by_sender_time(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    window: SlidingWindow = SlidingWindow(),
    allowed_delay_ms: int = 10 * SECOND_MS,
) -> Job:
    """Count words in sliding windows over `sent_at`, quarantining lines with invalid timestamps.

    Result: `batch_ms, word, count`. The `quarantine` output holds rejected lines with a `reason`.
    """
    job = Job(spark, folder, window.slide_ms)
    window_counts = PartialAggregates(spark, job.path("windows"))
    quarantine = PartFolder(spark, job.path("quarantine"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.put(batch_id, batch_df.filter(F.col("reason").isNotNull()))
        words = explode_batch_words(
            batch_df.filter(F.col("reason").isNull()), window.pane_ms, time="sent_at"
        )
        window_counts.add(
            batch_id, reduce_by_window(with_unit_weight(words), window, ["word"])
        )

    lines = job.read(source, *LINE_COLUMNS).withColumn(
        "reason", clock_fault_reason(allowed_delay_ms)
    )
    return job.start(
        lines, process_batch, result=window_counts.read, quarantine=quarantine.read
    )


def count_without_resends(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    interval_ms: int = LINE_BATCH_MS,
) -> Job:
    """Count words per batch, deduplicating resent lines by keeping the earliest arrival.

    The state store holds only each message's digest and batches. If an earlier arrival is
    processed out of order, its word counts are retracted from the later batch.

    Result: `batch_ms, word, count`.
    """
    job = Job(spark, folder, interval_ms)
    counts = PartialAggregates(spark, job.path("counts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Input rows give a new message's earliest batch, so only known messages need state rows.
        earliest_arrivals = (
            batch_df.filter(F.col(IS_INPUT) | F.col("previous_ms").isNotNull())
            .groupBy("message")
            .agg(
                F.min("batch_ms").alias("batch_ms"),
                F.min("previous_ms").alias("previous_ms"),
                # Lines that differ only in invalid UTF-8 bytes share a digest.
                F.collect_set("line").alias("lines"),
            )
        )
        deltas = F.array(
            F.struct("batch_ms", F.lit(1).alias("count")),
            F.struct(F.col("previous_ms").alias("batch_ms"), F.lit(-1).alias("count")),
        )
        line_deltas = (
            earliest_arrivals.filter("previous_ms IS NULL OR batch_ms < previous_ms")
            .withColumn("line", F.explode("lines"))
            .select("line", F.inline(deltas))
            .dropna(subset="batch_ms")
        )
        words = explode_words(line_deltas, "batch_ms", "count")
        counts.add(batch_id, reduce_by_key(words, ["batch_ms", "word"]))

    def read_result() -> DataFrame:
        return counts.read().filter(F.col("count") > 0)

    arrivals = with_message_digest(job.read(source, *LINE_COLUMNS), interval_ms)
    return job.start_with_input(
        track_earliest_batches(arrivals), arrivals, process_batch, result=read_result
    )
