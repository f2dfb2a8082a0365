"""Offset queries covering consumer positions, processing gaps and log health."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wordtide.batch import log_jobs
from wordtide.functions.clock import MINUTE_MS, TOPIC_BATCH_MS
from wordtide.operators import ledger, log, offsets
from wordtide.plans.inputs import table_stream
from wordtide.plans.sql_parts import LATEST_COMMITS, batch_end_sql, epoch_millis_sql
from wordtide.sources.tables import read_table
from wordtide.streaming.topics import track_positions
from wordtide.workspace import new_scratch_path

# Splits offsets into segments at every range boundary, per consumer group and partition, then
# counts the attempts and successful batches covering each segment.
_STRETCHES = """
ranges AS (
    SELECT * FROM batch_ranges
    WHERE topic IS NOT NULL AND partition_no IS NOT NULL AND from_offset < until_offset
), cuts AS (
    SELECT DISTINCT group_name, topic, partition_no, unnest([from_offset, until_offset]) AS cut
    FROM ranges
), stretches AS (
    SELECT cuts.group_name, cuts.topic, cuts.partition_no, cut, count(batch_ms) AS attempts,
        count(DISTINCT batch_ms) FILTER (succeeded) AS successes
    FROM cuts LEFT JOIN ranges
        ON ranges.group_name = cuts.group_name AND ranges.topic = cuts.topic
        AND ranges.partition_no = cuts.partition_no AND from_offset <= cut AND cut < until_offset
    GROUP BY ALL
)"""


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger of offset ranges, with each batch reading 25 offsets per partition."""
    records = read_table(spark, data_dir, "topic_records")
    return log_jobs.record_ranges(records, new_scratch_path(spark, "ranges"))


OFFSET_RANGES_SQL = """
WITH bounded AS (
    SELECT *, min(log_offset) OVER log AS low, max(log_offset) OVER log + 1 AS end_offset
    FROM topic_records WINDOW log AS (PARTITION BY topic, partition_no)
), batched AS (
    SELECT *, (log_offset - low) // 25 AS batch_no FROM bounded
)
SELECT batch_no, topic, partition_no, low + 25 * batch_no AS from_offset,
    least(low + 25 * batch_no + 25, end_offset) AS until_offset, count(*) AS records
FROM batched GROUP BY ALL
"""


def rate_limit_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backlog and delay per partition at a rate limit of 25 records per 5-second batch."""
    records = read_table(spark, data_dir, "topic_records")
    return log.partition_backlog(records, TOPIC_BATCH_MS, offsets.offsets_per_batch())


RATE_LIMIT_BACKLOG_SQL = f"""
WITH queued AS (
    SELECT topic, partition_no, {epoch_millis_sql("record_ts")} AS record_ms,
        {batch_end_sql("record_ts", 5000)} AS ready_ms,
        row_number() OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS place
    FROM topic_records
), served AS (
    SELECT topic, partition_no, own.record_ms,
        max(ahead.ready_ms + (own.place - ahead.place) // 25 * 5000) AS batch_ms
    FROM queued AS own JOIN queued AS ahead USING (topic, partition_no)
    WHERE ahead.place <= own.place GROUP BY topic, partition_no, own.place, own.record_ms
)
SELECT topic, partition_no, batch.batch_ms,
    count(*) FILTER (served.batch_ms = batch.batch_ms) AS taken,
    count(*) FILTER (served.batch_ms > batch.batch_ms AND record_ms < batch.batch_ms) AS waiting,
    batch.batch_ms - min(record_ms) FILTER (served.batch_ms = batch.batch_ms) AS max_wait_ms
FROM (SELECT DISTINCT topic, partition_no, batch_ms FROM served) AS batch
JOIN served USING (topic, partition_no)
GROUP BY topic, partition_no, batch.batch_ms
"""


def consumer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committed offset per consumer group and partition after all commits."""
    return track_positions(spark, table_stream(data_dir, "offset_commits")).result()


CONSUMER_POSITIONS_SQL = f"""
WITH {LATEST_COMMITS}, peaks AS (
    SELECT group_name, topic, partition_no, max(next_offset) AS peak
    FROM offset_commits GROUP BY ALL
)
SELECT group_name, topic, partition_no, next_offset, commit_id, peak > next_offset AS rewound
FROM latest_commits JOIN peaks USING (group_name, topic, partition_no)
WHERE next_offset IS NOT NULL
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag per consumer group and partition, and flag out-of-range offsets."""
    records = read_table(spark, data_dir, "topic_records")
    return offsets.compute_consumer_lag(
        records, read_table(spark, data_dir, "offset_commits")
    )


CONSUMER_LAG_SQL = f"""
WITH {LATEST_COMMITS}, followed AS (
    SELECT *, log_offset >= coalesce(next_offset, log_offset) AS unread
    FROM (SELECT DISTINCT group_name, topic FROM offset_commits)
    JOIN topic_records USING (topic)
    LEFT JOIN latest_commits USING (group_name, topic, partition_no)
)
SELECT group_name, topic, partition_no, next_offset, max(log_offset) + 1 AS end_offset,
    CASE WHEN next_offset IS NULL THEN 'none' WHEN next_offset < min(log_offset) THEN 'expired'
        WHEN next_offset > max(log_offset) + 1 THEN 'ahead' ELSE 'ok' END AS verdict,
    count(*) FILTER (unread) AS pending, min({epoch_millis_sql("record_ts")}) FILTER (unread) AS oldest_ms
FROM followed GROUP BY group_name, topic, partition_no, next_offset
"""


def safe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest submitted and safe-to-commit offsets per consumer group and partition."""
    batch_ranges = read_table(spark, data_dir, "batch_ranges")
    return log_jobs.store_safe_positions(
        batch_ranges, new_scratch_path(spark, "safe-positions")
    )


SAFE_POSITIONS_SQL = f"""
WITH {_STRETCHES}
SELECT group_name, topic, partition_no, max(cut) AS submitted_offset,
    min(cut) FILTER (successes = 0) AS safe_offset
FROM stretches GROUP BY ALL
"""


def premature_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current commits that are past offsets that were never processed successfully."""
    batch_ranges = read_table(spark, data_dir, "batch_ranges")
    return ledger.find_unsafe_commits(
        batch_ranges, read_table(spark, data_dir, "offset_commits")
    )


PREMATURE_COMMITS_SQL = f"""
WITH {LATEST_COMMITS}
SELECT group_name, topic, partition_no, commit_id, next_offset, safe_offset
FROM latest_commits JOIN ({SAFE_POSITIONS_SQL}) USING (group_name, topic, partition_no)
WHERE next_offset > safe_offset
"""


def offset_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skipped, failed and reprocessed offset ranges of each consumer group."""
    return ledger.audit_offsets(read_table(spark, data_dir, "batch_ranges"))


OFFSET_LEDGER_AUDIT_SQL = f"""
WITH {_STRETCHES}, judged AS (
    SELECT *, lead(cut) OVER log AS next_cut, row_number() OVER log AS place,
        CASE WHEN attempts = 0 THEN 'skipped' WHEN successes = 0 THEN 'failed'
            WHEN successes > 1 THEN 'repeated' END AS finding
    FROM stretches WINDOW log AS (PARTITION BY group_name, topic, partition_no ORDER BY cut)
), runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY group_name, topic, partition_no, finding ORDER BY cut) AS run
    FROM judged WHERE finding IS NOT NULL AND next_cut IS NOT NULL
)
SELECT group_name, topic, partition_no, min(cut) AS from_offset, max(next_cut) AS until_offset,
    finding
FROM runs GROUP BY group_name, topic, partition_no, finding, run
"""


def rewind_to_time(
    spark: SparkSession,
    data_dir: str,
    first: datetime = datetime(2025, 2, 28, 23, 30, tzinfo=UTC),
    last: datetime = datetime(2025, 3, 1, 0, 30, tzinfo=UTC),
) -> DataFrame:
    """Find restart offsets at 5-minute intervals from `first` to `last`, inclusive."""
    first_ms, last_ms = (round(dt.timestamp() * 1000) for dt in (first, last))
    records = read_table(spark, data_dir, "topic_records")
    return offsets.find_restart_offsets(
        records, range(first_ms, last_ms + 1, 5 * MINUTE_MS)
    )


REWIND_TO_TIME_SQL = f"""
WITH pointed AS (
    SELECT topic, partition_no, log_offset, {epoch_millis_sql("record_ts")} AS record_ms,
        epoch_ms(TIMESTAMP '2025-02-28 23:30:00') + 300000 * unnest(range(13)) AS point_ms
    FROM topic_records
), started AS (
    SELECT *, coalesce(min(log_offset) FILTER (record_ms >= point_ms) OVER log,
        max(log_offset) OVER log + 1) AS start_offset
    FROM pointed WINDOW log AS (PARTITION BY point_ms, topic, partition_no)
)
SELECT point_ms, topic, partition_no, start_offset,
    count(*) FILTER (log_offset >= start_offset) AS replayed,
    count(*) FILTER (log_offset >= start_offset AND record_ms < point_ms) AS older
FROM started GROUP BY ALL
"""


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, skew, offset gaps, null values and out-of-order records per partition."""
    return log.health(read_table(spark, data_dir, "topic_records"))


PARTITION_HEALTH_SQL = """
WITH ordered AS (
    SELECT *, max(log_offset) OVER earlier AS previous_offset, max(record_ts) OVER earlier AS latest
    FROM topic_records
    WINDOW earlier AS (PARTITION BY topic, partition_no ORDER BY log_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, partition_no, count(*) AS records, min(log_offset) AS first_offset,
    max(log_offset) + 1 AS end_offset, count(*) FILTER (log_offset > previous_offset + 1) AS holes,
    count(*) - count(record_value) AS null_values,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
    count(*) FILTER (record_ts < latest) AS out_of_order,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM ordered GROUP BY topic, partition_no
"""
