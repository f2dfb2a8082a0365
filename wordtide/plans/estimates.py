"""Approximate queries using bounded-size sketches. Tests check error bounds, not exact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.batch import frequencies
from wordtide.operators.arrivals import delay_quantiles
from wordtide.plans.inputs import line_stream
from wordtide.sources.tables import read_table
from wordtide.streaming import estimates
from wordtide.workspace import new_scratch_path


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count over a 10-minute window that slides every minute."""
    return estimates.estimate_vocabulary(spark, line_stream(data_dir)).result()


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: words that make up roughly 0.5% or more of the line stream."""
    return estimates.track_frequent_words(spark, line_stream(data_dir)).result()


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each blocklist word's frequency per topic from that topic's sketch."""
    sketch_dir = new_scratch_path(spark, "topic-sketches")
    frequencies.summarise_topics(
        read_table(spark, data_dir, "topic_records"), sketch_dir
    )
    return frequencies.look_up_words(
        read_table(spark, data_dir, "blocklist"), sketch_dir
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 arrival delay per feed."""
    return delay_quantiles(read_table(spark, data_dir, "socket_lines"))
