"""Word counts over broker topics by record time or record key, and consumer offset tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import TOPIC_BATCH_MS, SlidingWindow
from wordtide.operators.blocklist import DEFAULT_BLOCKED, Blocklist, Entries
from wordtide.operators.log import RECORD_ORDER, RECORD_KEY, track_latest_value_changes
from wordtide.operators.offsets import GROUP_PARTITION_KEY, latest_commits
from wordtide.operators.windows import reduce_by_key, reduce_by_window
from wordtide.operators.words import (
    explode_batch_words,
    count_words_per_batch,
    explode_words,
    decode_record_lines,
    with_unit_weight,
)
from wordtide.sinks.batches import PartialAggregates
from wordtide.sinks.console import Show, show_batches
from wordtide.sinks.keyed import KeyedTable
from wordtide.sources.base import Source
from wordtide.sources.topics import TopicSource
from wordtide.streaming.job import Job


def count_topics(
    spark: SparkSession,
    source: TopicSource,
    folder: str | None = None,
    *,
    interval_ms: int = TOPIC_BATCH_MS,
    show: Show = show_batches,
) -> Job:
    """Count words across all subscribed topics, batched by record time.

    Result: `batch_ms, word, count`.
    """
    job = Job(spark, folder, interval_ms)
    counts = PartialAggregates(spark, job.path("counts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_batches = counts.add(
            batch_id, count_words_per_batch(batch_df, interval_ms, time="record_ts")
        )
        show(counts.read(affected_batches))

    lines = decode_record_lines(job.read(source, "record_ts", "record_value"))
    return job.start(lines, process_batch, result=counts.read)


def count_topic_windows(
    spark: SparkSession,
    source: TopicSource,
    folder: str | None = None,
    *,
    blocklist: Entries = DEFAULT_BLOCKED,
    window: SlidingWindow = SlidingWindow(2 * TOPIC_BATCH_MS, TOPIC_BATCH_MS),
) -> Job:
    """Count each topic's non-blocked words in sliding windows of record time.

    Result, partitioned by topic: `topic, batch_ms, word, count`.
    """
    job = Job(spark, folder, window.slide_ms)
    word_filter = Blocklist(spark, blocklist)
    keys = ["topic", "batch_ms", "word"]
    schema = "topic STRING, batch_ms BIGINT, word STRING, count BIGINT"
    window_counts = PartialAggregates(
        spark, job.path("windows"), keys, schema=schema, partition_by=["topic"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        words = word_filter.passed(
            explode_batch_words(batch_df, window.pane_ms, "topic", time="record_ts")
        )
        partial_counts = reduce_by_window(
            with_unit_weight(words), window, ["topic", "word"]
        )
        window_counts.add(batch_id, partial_counts.select(*keys, "count"))

    lines = decode_record_lines(job.read(source, "topic", "record_ts", "record_value"))
    return job.start(lines, process_batch, result=window_counts.read)


def count_latest_values(
    spark: SparkSession,
    source: TopicSource,
    folder: str | None = None,
    *,
    interval_ms: int = TOPIC_BATCH_MS,
) -> Job:
    """Maintain word counts over the latest value of each record key.

    When a value is replaced, its word counts are retracted and those of the new value are added.
    A null value (tombstone) deletes the key.

    Result: `topic, word, count`.
    """
    job = Job(spark, folder, interval_ms)
    counts = KeyedTable(
        spark,
        job.path("counts"),
        ["topic", "word"],
        "topic STRING, word STRING, count BIGINT",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.apply(batch_id, batch_df, delete=F.col("count") == 0)

    lines = decode_record_lines(
        track_latest_value_changes(
            job.read(source, *RECORD_KEY, *RECORD_ORDER, "record_value")
        )
    )
    totals = reduce_by_key(explode_words(lines, "topic", "count"), ["topic", "word"])
    return job.start_aggregated(totals, process_batch, result=counts.read)


def track_positions(
    spark: SparkSession,
    commits: Source,
    folder: str | None = None,
    *,
    interval_ms: int = TOPIC_BATCH_MS,
) -> Job:
    """Maintain a table of each consumer group's current offset per partition from a commit stream.

    A commit with a null offset deletes the row from the table but remains in the state store, so a
    stale commit that arrives late cannot restore the row.

    Result: `group_name, topic, partition_no, next_offset, commit_id, rewound`.
    """
    job = Job(spark, folder, interval_ms)
    table = KeyedTable(
        spark,
        job.path("positions"),
        GROUP_PARTITION_KEY,
        "group_name STRING, topic STRING, partition_no BIGINT, next_offset BIGINT,"
        " commit_id BIGINT, rewound BOOLEAN",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, batch_df, delete=F.col("next_offset").isNull())

    stream = job.read(
        commits, *GROUP_PARTITION_KEY, "next_offset", "commit_id", "committed_at"
    )
    return job.start_aggregated(
        latest_commits(stream), process_batch, result=table.read
    )
