"""Queries that apply, audit and maintain the blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.blocklist import Blocklist, count_as_of, hits_per_entry
from wordtide.plans.inputs import line_stream, table_stream
from wordtide.plans.sql_parts import (
    LINE_WORDS,
    IN_BLOCKLIST,
    batch_end_sql,
    epoch_millis_sql,
    window_ends_sql,
)
from wordtide.sources.tables import read_table
from wordtide.streaming import filtering


def blocklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all word occurrences in the line stream except `!` and `?`."""
    return filtering.remove_blocked(spark, line_stream(data_dir)).result()


BLOCKLIST_FILTER_SQL = f"""
WITH {LINE_WORDS}
SELECT line_id, {batch_end_sql("received_at", 2000)} AS batch_ms, word, 1::BIGINT AS count
FROM line_words WHERE word NOT IN ('!', '?')
"""


def blocklist_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join occurrences to the blocklist: one row per match, or a null flag if unmatched."""
    blocklist = read_table(spark, data_dir, "blocklist")
    return filtering.flag_words(
        spark, line_stream(data_dir), blocklist=blocklist
    ).result()


BLOCKLIST_FLAG_SQL = f"""
WITH {LINE_WORDS} SELECT line_id, word, blocked FROM line_words LEFT JOIN blocklist USING (word)
"""


def blocklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matches in the stored lines per blocklist entry, including unmatched entries."""
    blocklist = Blocklist(spark, read_table(spark, data_dir, "blocklist"))
    return hits_per_entry(read_table(spark, data_dir, "socket_lines"), blocklist)


BLOCKLIST_HITS_SQL = f"""
WITH {LINE_WORDS}
SELECT word, count(line_id) AS hits, count(DISTINCT line_id) AS line_count,
    count(DISTINCT feed) AS feed_count, max({epoch_millis_sql("received_at")}) AS last_ms
FROM (SELECT DISTINCT word FROM blocklist WHERE word IS NOT NULL) LEFT JOIN line_words USING (word)
GROUP BY word
"""


def blocklist_merge_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocklist after merging the entire edit stream into it."""
    edits = table_stream(data_dir, "blocklist_edits")
    blocklist = read_table(spark, data_dir, "blocklist")
    return filtering.merge_edits(spark, edits, blocklist=blocklist).result()


BLOCKLIST_MERGE_EDITS_SQL = f"""
WITH decided AS (
    SELECT * FROM blocklist_edits
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT word, edit_id, NOT {IN_BLOCKLIST} AS added
FROM (SELECT * FROM (SELECT DISTINCT word FROM blocklist) FULL JOIN decided USING (word))
WHERE word IS NOT NULL AND blocked IS NOT FALSE
"""


def blocklist_as_of_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and removed occurrences per word, using the blocklist as of arrival time."""
    return count_as_of(
        read_table(spark, data_dir, "socket_lines"),
        Blocklist(spark, read_table(spark, data_dir, "blocklist")),
        read_table(spark, data_dir, "blocklist_edits"),
    )


BLOCKLIST_AS_OF_COUNT_SQL = f"""
WITH {LINE_WORDS}, decisions AS (
    SELECT word AS edited, edited_at, arg_max(blocked, edit_id) AS blocked
    FROM blocklist_edits GROUP BY ALL
), judged AS (
    SELECT word, coalesce(blocked, {IN_BLOCKLIST}) AS gone
    FROM line_words ASOF LEFT JOIN decisions ON word = edited AND received_at >= edited_at
)
SELECT word, count(*) FILTER (NOT gone) AS passed, count(*) FILTER (gone) AS removed
FROM judged GROUP BY word
"""


def blocked_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on feeds with at least 20 words in a window, of which at least 25% are blocklisted.

    Uses a 5-minute window that slides every minute.
    """
    blocklist = read_table(spark, data_dir, "blocklist")
    job = filtering.alert_on_blocked_share(
        spark, line_stream(data_dir), blocklist=blocklist
    )
    return job.result()


BLOCKED_SHARE_ALERTS_SQL = f"""
WITH {LINE_WORDS}
SELECT batch_ms, feed, count(*) AS word_count, count(*) FILTER (listed) AS blocked_count
FROM (
    SELECT {window_ends_sql("received_at", 300_000, 60_000)} AS batch_ms, feed, {IN_BLOCKLIST} AS listed
    FROM line_words WHERE feed IS NOT NULL)
GROUP BY ALL HAVING word_count >= 20 AND 4 * blocked_count >= word_count
"""
