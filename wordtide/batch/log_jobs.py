"""Batch jobs for processing a stored broker log and managing consumer offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import TOPIC_BATCH_MS
from wordtide.operators import offsets
from wordtide.operators.ledger import safe_offsets
from wordtide.operators.log import decode_records
from wordtide.operators.offsets import DEFAULT_RATE, GROUP_PARTITION_KEY, PARTITION_KEY
from wordtide.operators.words import decode_record_lines
from wordtide.sinks.keyed import KeyedTable
from wordtide.sinks.parts import PartFolder
from wordtide.sources.tables import SCHEMAS, require_schema


def decode_log(records: DataFrame, folder: str) -> DataFrame:
    """Decode a log into `decoded`, partitioned by topic, and copy malformed rows to `quarantine`.

    Returns the written rows: `topic, partition_no, log_offset, key_text, line, verdict`.
    """
    require_schema(records, SCHEMAS["topic_records"])
    spark = records.sparkSession
    decoded_df = decode_records(records)
    malformed_df = decoded_df.filter(F.col("verdict") == "malformed").select(
        *records.columns
    )
    PartFolder(spark, f"{folder}/quarantine").put_next(malformed_df)
    output_df = decoded_df.select(
        *PARTITION_KEY, "log_offset", "key_text", "line", "verdict"
    )
    return PartFolder(spark, f"{folder}/decoded", partition_by=["topic"]).put_next(
        output_df
    )


def record_ranges(
    records: DataFrame,
    folder: str,
    *,
    rate: int = DEFAULT_RATE,
    interval_ms: int = TOPIC_BATCH_MS,
) -> DataFrame:
    """Upsert the offset ranges of rate-limited batches into a ledger keyed by batch and partition.

    Returns the ledger: `batch_no, topic, partition_no, from_offset, until_offset, records`.
    """
    ledger = KeyedTable(
        records.sparkSession,
        f"{folder}/ledger",
        ["batch_no", *PARTITION_KEY],
        "batch_no BIGINT, topic STRING, partition_no BIGINT, from_offset BIGINT,"
        " until_offset BIGINT, records BIGINT",
    )
    batch_size = offsets.offsets_per_batch(rate, interval_ms)
    ledger.apply(ledger.next_number, offsets.rate_limited_ranges(records, batch_size))
    return ledger.read()


def deliver_unread(
    records: DataFrame, commits: DataFrame, folder: str, *, group: str
) -> DataFrame:
    """Write the records `group` has not consumed to `deliveries`, then its offsets to `positions`.

    The first run starts from the group's `commits`; later runs resume from the saved offsets. If a
    run fails between the two writes, the next run completes it.

    Returns the records delivered by this run: `topic, partition_no, log_offset, line`.
    """
    spark = records.sparkSession
    deliveries = PartFolder(spark, f"{folder}/deliveries")
    positions = PartFolder(spark, f"{folder}/positions")
    run_number = positions.next_number
    start_offsets = (
        positions.read_latest()
        if run_number
        else offsets.group_positions(commits, group)
    )

    unread_df = offsets.filter_unread_records(
        records.select(*PARTITION_KEY, "log_offset", "record_value"), start_offsets
    )
    delivered_df = deliveries.put(run_number, decode_record_lines(unread_df))
    positions.put(
        run_number,
        offsets.with_fallback(offsets.end_positions(delivered_df), start_offsets),
    )
    return delivered_df


def store_safe_positions(reports: DataFrame, folder: str) -> DataFrame:
    """Compute from batch reports the offsets each group can commit without skipping records.

    The offsets are written to `positions` along with the commit columns, so a consumer can use that
    directory as its `commits` input.

    Returns `group_name, topic, partition_no, submitted_offset, safe_offset`.
    """
    table = PartFolder(reports.sparkSession, f"{folder}/positions")
    commit_columns = {
        "next_offset": F.col("safe_offset"),
        "commit_id": F.lit(table.next_number).cast("long"),
        "committed_at": F.current_timestamp(),
    }
    written_df = table.put_next(safe_offsets(reports).withColumns(commit_columns))
    return written_df.select(*GROUP_PARTITION_KEY, "submitted_offset", "safe_offset")
