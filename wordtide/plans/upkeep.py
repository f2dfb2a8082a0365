"""Queries that repair, validate and aggregate the stored table of per-second counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.batch import count_jobs
from wordtide.plans.sql_parts import IN_BLOCKLIST, batch_counts_ctes, batch_end_sql
from wordtide.sources.tables import read_table
from wordtide.workspace import new_scratch_path


def stored_counts_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried inserts and compact the stored counts to one row per batch and word."""
    stored_df = read_table(spark, data_dir, "stored_counts")
    return count_jobs.compact_counts(stored_df, new_scratch_path(spark, "compact"))


STORED_COUNTS_COMPACT_SQL = """
SELECT ts, word, sum(DISTINCT word_count)::BIGINT AS count, count(*) AS source_rows
FROM stored_counts GROUP BY ts, word
"""


def stored_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored counts by minute, hour and day."""
    stored_df = read_table(spark, data_dir, "stored_counts")
    return count_jobs.roll_up_counts(stored_df, new_scratch_path(spark, "rollup"))


STORED_COUNTS_ROLLUP_SQL = f"""
SELECT grain, epoch_ms(date_trunc(grain, make_timestamp((ts - 1) * 1000))) AS period_ms, word,
    sum(count)::BIGINT AS count, count(DISTINCT ts) AS batches
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM ({STORED_COUNTS_COMPACT_SQL}))
GROUP BY ALL
"""


def stored_counts_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each second's stored counts against a recount of the source lines."""
    return count_jobs.reconcile_counts(
        read_table(spark, data_dir, "stored_counts"),
        read_table(spark, data_dir, "socket_lines"),
        new_scratch_path(spark, "reconcile"),
    )


STORED_COUNTS_RECONCILE_SQL = f"""
WITH {batch_counts_ctes(1000)}, recount AS (SELECT batch_ms AS ts, word, count FROM counts)
SELECT ts, count(*) FILTER (held.count = recount.count) AS equal_words,
    count(*) FILTER (held.count <> recount.count) AS differing_words,
    count(*) - count(held.count) AS missing_words, count(*) - count(recount.count) AS extra_words
FROM ({STORED_COUNTS_COMPACT_SQL}) AS held FULL JOIN recount USING (ts, word)
GROUP BY ts
"""


def stored_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored counts, replacing every second that has source lines with its recount."""
    return count_jobs.backfill_counts(
        read_table(spark, data_dir, "stored_counts"),
        read_table(spark, data_dir, "socket_lines"),
        new_scratch_path(spark, "backfill"),
    )


STORED_COUNTS_BACKFILL_SQL = f"""
WITH {batch_counts_ctes(1000)}
SELECT batch_ms AS ts, word, count FROM counts WHERE length(word) <= 1024
UNION ALL
SELECT ts, word, word_count FROM stored_counts
WHERE ts NOT IN (SELECT {batch_end_sql("received_at", 1000)} FROM socket_lines)
"""


def stored_counts_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counts with blocklisted words removed."""
    return count_jobs.purge_counts(
        read_table(spark, data_dir, "stored_counts"),
        read_table(spark, data_dir, "blocklist"),
        new_scratch_path(spark, "purge"),
    )


STORED_COUNTS_PURGE_SQL = f"""
SELECT ts, word, word_count::BIGINT AS count FROM stored_counts WHERE NOT {IN_BLOCKLIST}
"""
