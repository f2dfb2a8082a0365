"""Queries for running totals and other per-word state."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wordtide.batch.snapshots import snapshot_totals
from wordtide.functions.clock import LINE_BATCH_MS
from wordtide.operators.state import ArrayStateFunction, halving_score, longest_streak
from wordtide.operators.totals import build_tick_report, compute_total_changes
from wordtide.operators.words import count_words_per_batch
from wordtide.plans.inputs import line_stream, topic_stream
from wordtide.plans.sql_parts import (
    LINE_WORDS,
    RECORD_WORDS,
    batch_counts_ctes,
    batch_end_sql,
    clock,
)
from wordtide.sources.tables import read_table
from wordtide.streaming import totals
from wordtide.workspace import new_scratch_path


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final running total for each word in the line stream."""
    return totals.keep_totals(spark, line_stream(data_dir)).result()


RUNNING_WORD_COUNT_SQL = f"""
WITH {LINE_WORDS} SELECT word, count(*) AS count FROM line_words GROUP BY word
"""


def all_sources_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals over the line stream and all topics, with per-source subtotals."""
    job = totals.keep_combined_totals(
        spark, line_stream(data_dir), topic_stream(data_dir)
    )
    return job.result()


ALL_SOURCES_WORD_COUNT_SQL = f"""
WITH {LINE_WORDS}, {RECORD_WORDS}
SELECT word, count(*) FILTER (side = 'socket') AS socket_count,
    count(*) FILTER (side = 'topic') AS topic_count, count(*) AS count
FROM (
    SELECT word, 'socket' AS side FROM line_words UNION ALL SELECT word, 'topic' FROM record_words)
GROUP BY word
"""


def totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the line stream's word counts into the saved totals."""
    saved_totals_df = read_table(spark, data_dir, "saved_totals")
    return totals.continue_totals(
        spark, line_stream(data_dir), saved_totals_df
    ).result()


TOTALS_UPSERT_SQL = f"""
SELECT word, coalesce(total, 0) + coalesce(count, 0) AS total,
    CASE WHEN total IS NULL THEN 'inserted' WHEN count IS NULL THEN 'unchanged' ELSE 'updated' END
        AS outcome
FROM saved_totals FULL JOIN ({RUNNING_WORD_COUNT_SQL}) USING (word)
"""


def new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words missing from the saved totals, each with the line where it first appeared."""
    saved_totals_df = read_table(spark, data_dir, "saved_totals")
    return totals.report_new_words(
        spark, line_stream(data_dir), saved_totals_df
    ).result()


NEW_WORDS_SQL = f"""
WITH {LINE_WORDS}
SELECT word, {batch_end_sql("received_at", 2000)} AS batch_ms, line_id, feed
FROM line_words ANTI JOIN saved_totals USING (word)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY received_at, line_id) = 1
"""


def running_total_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each running total's full history, with one row per 2-second batch that changes it."""
    return compute_total_changes(
        count_words_per_batch(
            read_table(spark, data_dir, "socket_lines"), LINE_BATCH_MS
        )
    )


RUNNING_TOTAL_CHANGES_SQL = f"""
WITH {batch_counts_ctes(2000)}
SELECT batch_ms, word, count AS added, (sum(count) OVER history)::BIGINT AS count,
    lead(batch_ms) OVER history AS until_ms
FROM counts WINDOW history AS (PARTITION BY word ORDER BY batch_ms)
"""


def running_total_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot all running totals at every 5-minute tick, including idle words."""
    lines_df = read_table(spark, data_dir, "socket_lines")
    return snapshot_totals(lines_df, new_scratch_path(spark, "snapshots"))


RUNNING_TOTAL_SNAPSHOTS_SQL = f"""
WITH {batch_counts_ctes(300_000)}, {clock(300_000)}
SELECT tick AS batch_ms, word, sum(count)::BIGINT AS count
FROM (SELECT *, unnest(generate_series(batch_ms, (SELECT last_tick FROM clock), 300000)) AS tick
    FROM counts)
GROUP BY tick, word
"""


def batch_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input counts and state size for every 2-second tick, including idle ticks."""
    return build_tick_report(read_table(spark, data_dir, "socket_lines"), LINE_BATCH_MS)


BATCH_CLOCK_SQL = f"""
WITH {batch_counts_ctes(2000)}, {clock(2000)}, lines AS (
    SELECT {batch_end_sql("received_at", 2000)} AS batch_ms, count(*) AS n FROM socket_lines GROUP BY ALL
), words AS (
    SELECT batch_ms, sum(count) AS n, count(*) AS different FROM counts GROUP BY batch_ms
), debuts AS (
    SELECT batch_ms, count(*) AS n
    FROM (SELECT min(batch_ms) AS batch_ms FROM counts GROUP BY word) GROUP BY batch_ms
)
SELECT batch_ms, coalesce(lines.n, 0) AS line_count, coalesce(words.n, 0)::BIGINT AS word_count,
    coalesce(different, 0) AS distinct_words,
    coalesce(sum(debuts.n) OVER (ORDER BY batch_ms), 0)::BIGINT AS state_words
FROM (SELECT unnest(generate_series(first_tick, last_tick, 2000)) AS batch_ms FROM clock)
LEFT JOIN lines USING (batch_ms) LEFT JOIN words USING (batch_ms) LEFT JOIN debuts USING (batch_ms)
"""


def decaying_word_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's popularity score, halved every minute, and when it last became nonzero."""
    states_df = totals.run_state_function(
        spark, line_stream(data_dir), halving_score()
    ).result()
    return states_df.select("word", "state.score", "state.since_ms")


DECAYING_WORD_SCORE_SQL = f"""
WITH RECURSIVE {batch_counts_ctes(60_000)}, {clock(60_000)}, states AS (
    SELECT word, min(batch_ms) - 60000 AS tick, 0::BIGINT AS score, NULL::BIGINT AS since_ms
    FROM counts GROUP BY word
    UNION ALL
    SELECT states.word, tick + 60000, score // 2 + 100 * coalesce(count, 0),
        CASE WHEN score = 0 THEN tick + 60000 ELSE since_ms END
    FROM states LEFT JOIN counts ON counts.word = states.word AND batch_ms = tick + 60000
    WHERE tick < (SELECT last_tick FROM clock)
)
SELECT word, score, since_ms FROM states WHERE tick = (SELECT last_tick FROM clock) AND score > 0
"""


def custom_state_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running totals with a custom Python state function."""

    def update_totals(
        occurrences: np.ndarray, state: pa.Array, batch_ms: int
    ) -> pa.Array:
        return pa.array(occurrences + state.fill_null(0).to_numpy())

    state_function = ArrayStateFunction(update_totals, "BIGINT")
    job = totals.run_state_function(spark, line_stream(data_dir), state_function)
    return job.result().withColumnRenamed("state", "count")


CUSTOM_STATE_TOTAL_SQL = RUNNING_WORD_COUNT_SQL


def word_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and longest streak of consecutive minutes in which each word occurred."""
    states_df = totals.run_state_function(
        spark, line_stream(data_dir), longest_streak()
    ).result()
    return states_df.select("word", "state.*").toDF(
        "word", "current_streak", "longest_streak"
    )


WORD_STREAKS_SQL = f"""
WITH {batch_counts_ctes(60_000)}, {clock(60_000)}, streaks AS (
    SELECT word, count(*) AS length, max(batch_ms) = (SELECT last_tick FROM clock) AS is_current
    FROM (
        SELECT *, batch_ms - 60000 * row_number() OVER (PARTITION BY word ORDER BY batch_ms) AS run
        FROM counts)
    GROUP BY word, run
)
SELECT word, coalesce(max(length) FILTER (is_current), 0) AS current_streak,
    max(length) AS longest_streak
FROM streaks GROUP BY word
"""


def word_idle_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's totals per session, where sessions expire after a minute of inactivity."""
    return totals.track_spells(spark, line_stream(data_dir)).result()


WORD_IDLE_EXPIRY_SQL = f"""
WITH {batch_counts_ctes(2000)}, {clock(2000)}, gaps AS (
    SELECT *, batch_ms - lag(batch_ms) OVER (PARTITION BY word ORDER BY batch_ms) AS gap FROM counts
), spells AS (
    SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY word ORDER BY batch_ms) AS spell
    FROM gaps
)
SELECT word, min(batch_ms) AS first_ms, max(batch_ms) AS last_ms, sum(count)::BIGINT AS count,
    (SELECT last_tick FROM clock) - max(batch_ms) >= 60000 AS expired
FROM spells GROUP BY word, spell
"""
