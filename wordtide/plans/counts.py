"""Queries that count words in the line stream per batch and per window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import LINE_BATCH_MS, SECOND_MS
from wordtide.operators.arrivals import find_late_lines
from wordtide.operators.ranking import preview
from wordtide.operators.windows import Reducer
from wordtide.operators.words import count_words_per_batch
from wordtide.plans.inputs import line_stream
from wordtide.plans.sql_parts import (
    LINE_WORDS,
    IN_BLOCKLIST,
    WORDS,
    batch_counts_ctes,
    batch_end_sql,
    clock,
    window_ends_sql,
)
from wordtide.sources.tables import read_table
from wordtide.streaming import counting, trends


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per 2-second batch."""
    return counting.count_per_batch(spark, line_stream(data_dir)).result()


BATCH_WORD_COUNT_SQL = f"WITH {batch_counts_ctes(2000)} SELECT * FROM counts"


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words per 2-second batch, flagging batches that have more."""
    return preview(
        count_words_per_batch(
            read_table(spark, data_dir, "socket_lines"), LINE_BATCH_MS
        )
    )


BATCH_PREVIEW_SQL = f"""
WITH {batch_counts_ctes(2000)}
SELECT batch_ms, (row_number() OVER (PARTITION BY batch_ms ORDER BY count DESC, word))::INT AS slot,
    word, count, count(*) OVER (PARTITION BY batch_ms) > 10 AS has_more
FROM counts QUALIFY slot <= 10
"""


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word over a 4-second window that slides every 2 seconds."""
    return counting.count_per_window(spark, line_stream(data_dir)).result()


SLIDING_WORD_COUNT_SQL = f"""
WITH {LINE_WORDS}
SELECT batch_ms, word, count(*) AS count
FROM (SELECT {window_ends_sql("received_at", 4000, 2000)} AS batch_ms, word FROM line_words)
GROUP BY ALL
"""


def sliding_custom_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, earliest arrival and max words per line, by 4-second window and word."""
    reducers = {
        "count": Reducer(F.lit(1), F.sum),
        "first_us": Reducer(F.unix_micros("received_at"), F.min),
        "widest_line": Reducer(F.col("line_words"), F.max),
    }
    return counting.reduce_per_window(spark, line_stream(data_dir), reducers).result()


SLIDING_CUSTOM_REDUCE_SQL = f"""
WITH occurrences AS (
    SELECT received_at, len({WORDS}) AS width, unnest({WORDS}) AS word FROM socket_lines
)
SELECT batch_ms, word, count(*) AS count, min(epoch_us(received_at)) AS first_us,
    max(width) AS widest_line
FROM (SELECT *, {window_ends_sql("received_at", 4000, 2000)} AS batch_ms FROM occurrences)
GROUP BY ALL
"""


def event_time_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words over sliding event-time windows.

    Only includes lines whose `sent_at` is within 10 seconds of `received_at`.
    """
    return counting.count_by_sender_time(spark, line_stream(data_dir)).result()


EVENT_TIME_WORD_COUNT_SQL = f"""
WITH {LINE_WORDS}
SELECT batch_ms, word, count(*) AS count
FROM (
    SELECT {window_ends_sql("sent_at", 4000, 2000)} AS batch_ms, word FROM line_words
    WHERE abs(epoch_us(received_at) - epoch_us(sent_at)) <= 10000000)
GROUP BY ALL
"""


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that a 10-second watermark on `sent_at` would drop."""
    lines = read_table(spark, data_dir, "socket_lines")
    return find_late_lines(lines, LINE_BATCH_MS, allowed_delay_ms=10 * SECOND_MS)


LATE_LINES_SQL = f"""
WITH timed AS (
    SELECT *, {batch_end_sql("received_at", 2000)} AS batch_ms FROM socket_lines
), horizons AS (
    SELECT batch_ms, max(max(epoch_us(sent_at)) FILTER (sent_at <= received_at)) OVER (
        ORDER BY batch_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS horizon
    FROM timed GROUP BY batch_ms
)
SELECT DISTINCT line_id, batch_ms, horizon - epoch_us(sent_at) AS behind_us
FROM timed JOIN horizons USING (batch_ms)
WHERE epoch_us(sent_at) < horizon
"""


def resent_lines_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per 2-second batch after deduplicating resent lines."""
    return counting.count_without_resends(spark, line_stream(data_dir)).result()


RESENT_LINES_WORD_COUNT_SQL = f"""
WITH messages AS (
    SELECT * FROM (SELECT DISTINCT * FROM socket_lines)
    QUALIFY feed IS NULL OR sent_at IS NULL
        OR row_number() OVER (PARTITION BY feed, sent_at, line ORDER BY received_at) = 1
)
SELECT batch_ms, word, count(*) AS count
FROM (SELECT {batch_end_sql("received_at", 2000)} AS batch_ms, unnest({WORDS}) AS word FROM messages)
GROUP BY ALL
"""


def sliding_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 non-blocklisted words per 10-minute window, sliding every 10 seconds."""
    blocklist = read_table(spark, data_dir, "blocklist")
    return trends.rank_top_words(
        spark, line_stream(data_dir), blocklist=blocklist
    ).result()


SLIDING_TOP_WORDS_SQL = f"""
WITH {batch_counts_ctes(10_000)}, windows AS (
    SELECT batch_ms + shift AS batch_ms, word, sum(count)::BIGINT AS count
    FROM (
        SELECT *, unnest(range(0, 600000, 10000)) AS shift FROM counts
        WHERE word <> '' AND NOT {IN_BLOCKLIST})
    GROUP BY 1, 2
)
SELECT batch_ms,
    (row_number() OVER (PARTITION BY batch_ms ORDER BY count DESC, word))::INT AS place, word, count
FROM windows QUALIFY place <= 10
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose count in a minute is at least 5 and at least 4x the previous minute's."""
    return trends.spot_trends(spark, line_stream(data_dir)).result()


TRENDING_WORDS_SQL = f"""
WITH {batch_counts_ctes(60_000)}, {clock(60_000)}
SELECT now.*, coalesce(earlier.count, 0) AS previous_count
FROM counts AS now
LEFT JOIN counts AS earlier ON earlier.word = now.word AND earlier.batch_ms = now.batch_ms - 60000
WHERE now.count >= 5 AND now.count >= 4 * coalesce(earlier.count, 0)
    AND now.batch_ms > (SELECT first_tick FROM clock)
"""
