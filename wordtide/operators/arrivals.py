"""Arrival analysis: late data, clock skew, missing timestamps and duplicate deliveries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import batch_end
from wordtide.functions.text import digest
from wordtide.operators.prefix import with_prior_batch_aggregate
from wordtide.operators.skew import join_skewed
from wordtide.workspace import materialize_with_metrics, materialize_with_span

DELAY_QUANTILES: Mapping[str, float] = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}

_MAX_EXACT_DOUBLE_INT = 2**53


def delay_us() -> Column:
    """Return `received_at - sent_at` in microseconds; negative if the sender's clock is ahead."""
    return F.unix_micros("received_at") - F.unix_micros("sent_at")


def clock_fault_reason(allowed_delay_ms: int) -> Column:
    """Return the reason a line's `sent_at` is invalid, or null if it is valid."""
    allowed_delay_us = allowed_delay_ms * 1000
    return (
        F.when(F.col("sent_at").isNull(), "no time")
        .when(delay_us() > allowed_delay_us, "too late")
        .when(delay_us() < -allowed_delay_us, "ahead of the clock")
    )


def find_late_lines(
    lines: DataFrame, interval_ms: int, allowed_delay_ms: int
) -> DataFrame:
    """Return the lines that a watermark on `sent_at` would drop, and how far each is behind it.

    A batch's watermark is the maximum `sent_at` of all earlier batches minus the allowed delay.
    Lines with `sent_at` later than `received_at` do not advance the watermark.
    """
    line_times = lines.select(
        "line_id",
        batch_end("received_at", interval_ms).alias("batch_ms"),
        F.unix_micros("sent_at").alias("sent_us"),
        (delay_us() >= 0).alias("credible"),
    )
    max_event_time = F.max(F.when(F.col("credible"), F.col("sent_us"))).alias(
        "newest_us"
    )
    batches, span = materialize_with_span(
        line_times.groupBy("batch_ms").agg(max_event_time)
    )
    watermarks = with_prior_batch_aggregate(
        batches, span, "reached_us", F.max, "newest_us"
    ).select(
        "batch_ms", (F.col("reached_us") - allowed_delay_ms * 1000).alias("horizon_us")
    )
    return (
        join_skewed(line_times, watermarks, ["batch_ms"])
        .select(
            "line_id",
            "batch_ms",
            (F.col("horizon_us") - F.col("sent_us")).alias("behind_us"),
        )
        .filter(F.col("behind_us") > 0)
        .distinct()
    )


def with_message_digest(lines: DataFrame, interval_ms: int) -> DataFrame:
    """Return the `message` digest (the deduplication key), `line` and `batch_ms` of each arrival.

    Rows share a digest if their `feed`, `sent_at` and `line` are equal. When `feed` or `sent_at` is
    null, `line_id` must match as well. Null lines contain no words and are dropped.
    """
    fallback_id = F.when(
        F.col("feed").isNull() | F.col("sent_at").isNull(), F.col("line_id")
    )
    message_digest = F.unhex(
        digest(F.col("feed"), F.unix_micros("sent_at"), F.col("line"), fallback_id)
    )
    return lines.filter(F.col("line").isNotNull()).select(
        message_digest.alias("message"),
        "line",
        batch_end("received_at", interval_ms).alias("batch_ms"),
    )


def track_earliest_batches(arrivals: DataFrame) -> DataFrame:
    """Track the earliest `batch_ms` of each message in a stream from `with_message_digest`.

    `previous_ms` is the value before this micro-batch, or null for a new message. The state
    identifies micro-batches by `current_timestamp`, which Spark checkpoints and reuses on replay.
    """
    timestamped = arrivals.withColumn("step", F.current_timestamp())
    history = timestamped.groupBy("message").agg(
        F.collect_set(F.struct("step", "batch_ms")).alias("seen")
    )
    prior_arrivals = F.filter("seen", lambda arrival: arrival.step != F.col("now"))
    return history.withColumn("now", F.current_timestamp()).select(
        "message",
        F.array_min("seen.batch_ms").alias("batch_ms"),
        F.array_min(prior_arrivals["batch_ms"]).alias("previous_ms"),
    )


def delay_quantiles(
    lines: DataFrame,
    quantiles: Mapping[str, float] = DELAY_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return `line_count` and approximate delay quantiles per feed; each is an observed delay.

    Each task builds mergeable sketches, so a feed's delays are never collected in one partition.
    """
    delays = lines.select("feed", delay_us().alias("delay")).dropna()
    estimates = F.percentile_approx(
        "delay", list(quantiles.values()), round(1 / rank_error)
    )
    report = (
        delays.groupBy("feed")
        .agg(F.count("*").alias("line_count"), estimates.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(quantiles)})
        .drop("estimates")
    )
    max_abs_quantile = F.max(F.array_max(F.array(*map(F.abs, quantiles))))
    report, metrics = materialize_with_metrics(report, largest=max_abs_quantile)
    if (metrics["largest"] or 0) < _MAX_EXACT_DOUBLE_INT:
        return report

    # Sketches store doubles, which lose precision on delays of centuries. Recover the exact values.
    def recover_exact_delay(name: str) -> Column:
        matches = F.col("delay").cast("double") == F.col(name).cast("double")
        return F.max(F.when(matches, F.col("delay"))).alias(name)

    joined = join_skewed(delays, report, ["feed"])
    return joined.groupBy("feed", "line_count").agg(
        *map(recover_exact_delay, quantiles)
    )
