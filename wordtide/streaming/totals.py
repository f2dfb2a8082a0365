"""Running totals and other per-word state maintained across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import LINE_BATCH_MS, MINUTE_MS, Span, batch_end
from wordtide.operators.skew import LookupTable
from wordtide.operators.state import StateFunction, advance
from wordtide.operators.totals import (
    merge_sessions,
    build_partial_sessions,
    totals_at_batches,
)
from wordtide.operators.windows import reduce_by_key
from wordtide.operators.words import (
    explode_batch_words,
    count_words_per_batch,
    explode_words,
    decode_record_lines,
)
from wordtide.sinks.batches import PartialAggregates
from wordtide.sinks.console import Show, show_batches, show_nothing
from wordtide.sinks.keyed import KeyedTable
from wordtide.sinks.parts import PartFolder
from wordtide.sources.base import TableStream
from wordtide.sources.lines import LineSource
from wordtide.sources.topics import TopicSource
from wordtide.streaming.job import IS_INPUT, Job
from wordtide.workspace import cached, materialize_with_span

# Known words with at least this share of all saved occurrences are filtered out before the shuffle.
_COMMON_SHARE = 1e-5


def keep_totals(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    interval_ms: int = LINE_BATCH_MS,
    show: Show = show_batches,
) -> Job:
    """Maintain a running total for each word, with no state expiration.

    If `folder` is set, totals and source offsets persist across restarts. Otherwise, each run
    starts from zero. Only updated totals are written. For each batch, `show` receives the words in
    that batch with their running totals as of the end of the batch.

    Output columns: `word, count`.
    """
    job = Job(spark, folder, interval_ms)
    table = KeyedTable(spark, job.path("totals"), ["word"], "word STRING, count BIGINT")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            updated_totals = batch_df.filter(~F.col(IS_INPUT))
            lines = batch_df.filter(F.col(IS_INPUT))
            table.apply(batch_id, updated_totals)
            show(
                totals_at_batches(
                    count_words_per_batch(lines, interval_ms), updated_totals
                )
            )

    lines = job.read(source, "received_at", "line")
    totals = explode_words(lines).groupBy("word").count()
    if show is show_nothing:
        # Skip the preview columns, but keep the plan shape so the job can resume with previews on.
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in lines.schema
        }
        lines = lines.withColumns(null_columns).filter(F.lit(False))
    return job.start_with_input(totals, lines, process_batch, result=table.read)


def keep_combined_totals(
    spark: SparkSession,
    source: LineSource,
    topics: TopicSource,
    folder: str | None = None,
    *,
    interval_ms: int = LINE_BATCH_MS,
) -> Job:
    """Maintain running word totals over the union of a line stream and broker topics.

    Output columns: `word, socket_count, topic_count, count`.
    """
    job = Job(spark, folder, interval_ms)
    schema = "word STRING, socket_count BIGINT, topic_count BIGINT, count BIGINT"
    table = KeyedTable(spark, job.path("totals"), ["word"], schema)

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, updated_totals)

    socket_lines = job.read(source, "line").withColumn("from_topic", F.lit(False))
    records = job.read(topics, "record_value").withColumn("from_topic", F.lit(True))
    totals = (
        explode_words(
            socket_lines.unionByName(decode_record_lines(records)), "from_topic"
        )
        .groupBy("word")
        .agg(
            F.count_if(~F.col("from_topic")).alias("socket_count"),
            F.count_if("from_topic").alias("topic_count"),
            F.count("*").alias("count"),
        )
    )
    return job.start_aggregated(totals, process_batch, result=table.read)


def continue_totals(
    spark: SparkSession,
    source: LineSource,
    saved: DataFrame,
    folder: str | None = None,
    *,
    interval_ms: int = LINE_BATCH_MS,
) -> Job:
    """Initialize a table from `saved` totals (`word, total`) and upsert each batch's words into it.

    The saved totals are loaded into streaming state once, so later micro-batches do not read them.

    Output columns: `word, total, outcome`, where `outcome` is `inserted`, `updated` or `unchanged`.
    """
    job = Job(spark, folder, interval_ms)
    table = KeyedTable(
        spark, job.path("totals"), ["word"], "word STRING, total BIGINT, outcome STRING"
    )
    saved_snapshot = PartFolder(spark, job.path("saved"))
    saved_snapshot.put(
        0, saved.select("word", F.zeroifnull("total").cast("long").alias("saved"))
    )

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, updated_totals)

    saved_stream = job.read(
        TableStream(saved_snapshot.latest_path(), "word STRING, saved BIGINT"),
        "word",
        "saved",
    )
    initial_total = F.sum("saved")
    new_count = F.count_if(F.col("saved").isNull())
    outcome = (
        F.when(initial_total.isNull(), "inserted")
        .when(new_count > 0, "updated")
        .otherwise("unchanged")
    )
    totals = (
        explode_words(job.read(source, "line"))
        .unionByName(saved_stream, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            (F.zeroifnull(initial_total) + new_count).alias("total"),
            outcome.alias("outcome"),
        )
    )
    return job.start_aggregated(totals, process_batch, result=table.read)


def report_new_words(
    spark: SparkSession,
    source: LineSource,
    saved: DataFrame,
    folder: str | None = None,
    *,
    interval_ms: int = LINE_BATCH_MS,
) -> Job:
    """Report the first occurrence of each word that is not in the `saved` totals.

    Output columns: `word, batch_ms, line_id, feed`.
    """
    job = Job(spark, folder, interval_ms)
    schema = "word STRING, batch_ms BIGINT, line_id BIGINT, feed STRING"
    table = KeyedTable(spark, job.path("new_words"), ["word"], schema)

    def process_batch(first_occurrences: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, first_occurrences.join(saved, "word", "left_anti"))

    lines = job.read(source, "received_at", "line_id", "feed", "line")
    words = explode_words(lines, "received_at", "line_id", "feed")
    # Pre-filter the few known words that make up most occurrences. `process_batch` drops the rest.
    min_total = (
        saved.filter(F.col("total") > 0).agg(F.sum("total") * _COMMON_SHARE).scalar()
    )
    common_words = LookupTable(
        saved.filter(F.col("total") >= min_total).select("word"), ["word"]
    )
    if common_words.is_small:
        words = common_words.join(words, "left_anti")
    first_occurrences = (
        words.groupBy("word")
        .agg(F.min(F.struct("received_at", "line_id", "feed")).alias("first"))
        .select("word", "first.*")
        .withColumn("batch_ms", batch_end("received_at", interval_ms))
    )
    return job.start_aggregated(first_occurrences, process_batch, result=table.read)


def track_spells(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    idle_ms: int = MINUTE_MS,
    interval_ms: int = LINE_BATCH_MS,
) -> Job:
    """Count occurrences in per-word sessions that expire after `idle_ms` of inactivity.

    A micro-batch reopens only the sessions within `idle_ms` of its own occurrences of each word,
    so a live stream processes only the last `idle_ms` of state. When a session is extended, the
    old row is retracted with a negative count and the merged session is written.

    Output columns: `word, first_ms, last_ms, count, expired`, with one row per session.
    """
    job = Job(spark, folder, interval_ms)
    schema = "word STRING, first_ms BIGINT, last_ms BIGINT, count BIGINT"
    keys = ["word", "first_ms", "last_ms"]
    sessions = PartialAggregates(
        spark, job.path("spells"), keys, clock="last_ms", schema=schema
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        words = explode_batch_words(lines, interval_ms, keep_wordless=True)
        new_sessions, input_span = materialize_with_span(
            build_partial_sessions(words, idle_ms), "first_ms", "last_ms"
        )
        lookup_span = input_span.widened(
            before=idle_ms, after=sessions.span(batch_id).last - input_span.last
        )
        merge_bounds = new_sessions.groupBy("word").agg(
            (F.min("first_ms") - idle_ms).alias("low"),
            (F.max("last_ms") + idle_ms).alias("high"),
        )
        reopened_sessions = (
            sessions.read_span(lookup_span, before=batch_id)
            .join(merge_bounds, "word")
            .filter("count > 0 AND low <= last_ms AND first_ms <= high")
            .select(*keys, "count")
        )
        merged_sessions = merge_sessions(
            reopened_sessions.unionByName(new_sessions), idle_ms
        )
        retractions = reopened_sessions.withColumn("count", -F.col("count"))
        sessions.add(
            batch_id, reduce_by_key(merged_sessions.unionByName(retractions), keys)
        )

    def read_result() -> DataFrame:
        is_expired = F.col("last_ms") <= sessions.span().last - idle_ms
        return (
            sessions.read().filter(F.col("count") > 0).withColumn("expired", is_expired)
        )

    return job.start(
        job.read(source, "received_at", "line"), process_batch, result=read_result
    )


def run_state_function(
    spark: SparkSession,
    source: LineSource,
    function: StateFunction,
    folder: str | None = None,
    *,
    interval_ms: int = MINUTE_MS,
    open_batches: int = 3,
) -> Job:
    """Apply a state function to every word in every batch, including idle words and empty batches.

    Batches are always applied in time order. State snapshots exclude the latest `open_batches`,
    which are applied on read, so late data for those batches adds no cost. Late data for older
    batches triggers a recomputation of state for the affected words only.

    Output columns: `word, state`.
    """
    job = Job(spark, folder, interval_ms)
    count_schema = "batch_ms BIGINT, word STRING, count BIGINT"
    state_schema = f"word STRING, state {function.state_type}"
    counts = PartialAggregates(spark, job.path("counts"), schema=count_schema)
    snapshots = PartFolder(spark, job.path("state"), schema=state_schema)

    def apply_batches(
        states: DataFrame, span: Span, word_filter: LookupTable | None = None
    ) -> DataFrame:
        batch_counts = counts.read_span(span).dropna(subset="word")
        batch_counts = (
            word_filter.join(batch_counts, "left_semi") if word_filter else batch_counts
        )
        return advance(states, batch_counts, span, interval_ms, function)

    def get_pending_span(span: Span, applied_span: Span) -> Span:
        return (
            Span(applied_span.last + interval_ms, span.last) if applied_span else span
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        affected_batches = counts.add(
            batch_id, count_words_per_batch(lines, interval_ms, keep_wordless=True)
        )
        previous_parts = snapshots.parts(before=batch_id)[-1:]
        applied_span = Span.covering(part.span for part in previous_parts)
        states = snapshots.read_parts(previous_parts)
        target_span = counts.span().widened(after=-open_batches * interval_ms)
        if (
            applied_span
            and affected_batches.span
            and affected_batches.span.first <= applied_span.last
        ):
            late_counts = counts.read_part(batch_id).filter(
                F.col("batch_ms") <= applied_span.last
            )
            late_words = LookupTable(late_counts.select("word").distinct(), ["word"])
            recomputed_states = apply_batches(
                states.limit(0), Span(target_span.first, applied_span.last), late_words
            )
            states = late_words.join(states, "left_anti").union(recomputed_states)
        elif not get_pending_span(target_span, applied_span):
            return
        snapshots.put(
            batch_id,
            apply_batches(states, get_pending_span(target_span, applied_span)),
            target_span,
        )
        snapshots.discard(before=previous_parts[0].number if previous_parts else 0)

    def read_result() -> DataFrame:
        latest_parts = snapshots.parts()[-1:]
        applied_span = Span.covering(part.span for part in latest_parts)
        return apply_batches(
            snapshots.read_parts(latest_parts),
            get_pending_span(counts.span(), applied_span),
        )

    return job.start(
        job.read(source, "received_at", "line"), process_batch, result=read_result
    )
