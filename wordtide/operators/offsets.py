"""Consumer positions in a broker's log, and the offset ranges of rate-limited batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import SECOND_MS, TOPIC_BATCH_MS, floor_div
from wordtide.operators.prefix import block_index
from wordtide.operators.skew import LookupTable, join_skewed
from wordtide.workspace import materialize

PARTITION_KEY = ["topic", "partition_no"]
GROUP_PARTITION_KEY = ["group_name", *PARTITION_KEY]

# Default consumer rate limit, in records per second per partition.
DEFAULT_RATE = 5


def offsets_per_batch(
    rate: int = DEFAULT_RATE, interval_ms: int = TOPIC_BATCH_MS
) -> int:
    """Return the maximum offsets per partition in one batch at `rate` records per second."""
    batch_size = rate * interval_ms // SECOND_MS
    if batch_size < 1:
        raise ValueError(
            f"{rate} records per second leave no room in a batch of {interval_ms} ms"
        )
    return batch_size


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest commit per partition, by commit time and then ID.

    A null `next_offset` means that the position was cleared. `rewound` indicates whether the group
    has ever committed a higher offset. Supports streaming DataFrames.
    """
    latest = F.max(F.struct("committed_at", "commit_id", "next_offset")).alias("latest")
    rewound = (F.col("highest") > F.col("latest.next_offset")).alias("rewound")
    return (
        commits.groupBy(*GROUP_PARTITION_KEY)
        .agg(latest, F.max("next_offset").alias("highest"))
        .select(*GROUP_PARTITION_KEY, "latest.next_offset", "latest.commit_id", rewound)
    )


def group_positions(commits: DataFrame, group_name: str) -> DataFrame:
    """Return a consumer group's `next_offset` for each partition where it has a position."""
    latest = latest_commits(commits.filter(F.col("group_name") == group_name))
    return latest.select(*PARTITION_KEY, "next_offset").dropna(subset="next_offset")


def with_fallback(positions: DataFrame, fallback: DataFrame) -> DataFrame:
    """Return `positions` with missing partitions filled in from `fallback`."""
    joined = positions.join(
        fallback.withColumnRenamed("next_offset", "other"), PARTITION_KEY, "full"
    )
    return joined.select(
        *PARTITION_KEY, F.coalesce("next_offset", "other").alias("next_offset")
    )


def partition_bounds(records: DataFrame) -> DataFrame:
    """Return each partition's `first_offset` (inclusive) and `end_offset` (exclusive)."""
    return records.groupBy(*PARTITION_KEY).agg(
        F.min("log_offset").alias("first_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
    )


def end_positions(records: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each partition's end offset as a position, using records before `as_of` if given."""
    if as_of is not None:
        records = records.filter(F.col("record_ts") < F.lit(as_of))
    return partition_bounds(records).select(
        *PARTITION_KEY, F.col("end_offset").alias("next_offset")
    )


def filter_unread_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep records at or after their partition's position, or all records if it has none."""
    joined = join_skewed(
        records, positions.select(*PARTITION_KEY, "next_offset"), PARTITION_KEY, "left"
    )
    is_unread = F.col("next_offset").isNull() | (
        F.col("log_offset") >= F.col("next_offset")
    )
    return joined.filter(is_unread).select(*records.columns)


def plan_commit_steps(
    records: DataFrame, positions: DataFrame, block_size: int | None
) -> DataFrame:
    """Split unread `records` into steps of one block of `block_size` offsets per partition.

    Each row has a partition, a `step`, the `block` and its unread `first_offset` and `end_offset`.
    Step numbers stay stable as earlier blocks are consumed. Without `block_size` there is one step.
    """
    offset = F.col("log_offset")
    joined = join_skewed(
        records, positions.select(*PARTITION_KEY, "next_offset"), PARTITION_KEY, "left"
    )
    unread_offset = F.when(
        F.col("next_offset").isNull() | (offset >= F.col("next_offset")), offset
    )
    step = F.row_number().over(Window.partitionBy(*PARTITION_KEY).orderBy("block")) - 1
    return (
        joined.groupBy(*PARTITION_KEY, offset_block_id(block_size).alias("block"))
        .agg(
            F.min(unread_offset).alias("first_offset"),
            (F.max(unread_offset) + 1).alias("end_offset"),
        )
        .withColumn("step", step)
        .dropna(subset="first_offset")
    )


def offset_block_id(block_size: int | None) -> Column:
    """Return the ID of the offset block containing a record, or 0 if `block_size` is not set."""
    return (
        floor_div(F.col("log_offset"), block_size)
        if block_size
        else F.lit(0).cast("long")
    )


def assign_batches(records: DataFrame, batch_size: int) -> DataFrame:
    """Add `batch_no`, `from_offset` and `until_offset` to records joined to `partition_bounds`.

    Batches cover consecutive ranges of `batch_size` offsets, starting at `first_offset` and capped
    at `end_offset`. Offset gaps count toward the batch size.
    """
    batch_no = floor_div(F.col("log_offset") - F.col("first_offset"), batch_size)
    start = F.col("first_offset") + batch_no * batch_size
    stop = start + F.least(F.lit(batch_size), F.col("end_offset") - start)
    return records.withColumns(
        {"batch_no": batch_no, "from_offset": start, "until_offset": stop}
    )


def batch_offset_ranges(batched_records: DataFrame) -> DataFrame:
    """Return the offset range and number of `records` for each batch and partition."""
    grouped = batched_records.groupBy(
        "batch_no", *PARTITION_KEY, "from_offset", "until_offset"
    )
    return grouped.agg(F.count("*").alias("records"))


def rate_limited_ranges(records: DataFrame, batch_size: int) -> DataFrame:
    """Return the offset ranges that consume a whole log at `batch_size` offsets per partition."""
    offsets = records.select(*PARTITION_KEY, "log_offset")
    with_bounds = join_skewed(offsets, partition_bounds(offsets), PARTITION_KEY)
    return batch_offset_ranges(assign_batches(with_bounds, batch_size))


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag in every partition of the topics it has committed to.

    The log is pre-aggregated per block of offsets. Blocks after a position are counted from these
    aggregates; only the block containing the position is compared record by record.
    """
    records = records.select(
        *PARTITION_KEY,
        "log_offset",
        block_index("log_offset").alias("block"),
        F.unix_millis("record_ts").alias("oldest_ms"),
    )
    block_stats = materialize(
        records.groupBy(*PARTITION_KEY, "block").agg(
            F.count("*").alias("pending"),
            F.min("oldest_ms").alias("oldest_ms"),
            F.min("log_offset").alias("low"),
            F.max("log_offset").alias("high"),
        )
    )
    latest = latest_commits(commits).select(*GROUP_PARTITION_KEY, "next_offset")
    positions = LookupTable(latest, GROUP_PARTITION_KEY)
    group_topics = positions.table.select("group_name", "topic").distinct()

    position = F.col("next_offset")
    is_later_block = position.isNull() | (F.col("block") > block_index(position))
    later_blocks_lag = positions.join(
        join_skewed(block_stats, group_topics, ["topic"]), "left"
    ).withColumns(
        {name: F.when(is_later_block, F.col(name)) for name in ("pending", "oldest_ms")}
    )
    current_blocks = positions.table.withColumn("block", block_index(position))
    current_block_lag = (
        join_skewed(records, current_blocks, [*PARTITION_KEY, "block"])
        .filter(F.col("log_offset") >= position)
        .withColumn("pending", F.lit(1))
    )
    end_offset = F.max("high") + 1
    status = (
        F.when(position.isNull(), "none")
        .when(position < F.min("low"), "expired")
        .when(position > end_offset, "ahead")
        .otherwise("ok")
    )
    return (
        later_blocks_lag.unionByName(current_block_lag, allowMissingColumns=True)
        .groupBy(*GROUP_PARTITION_KEY, "next_offset")
        .agg(
            end_offset.alias("end_offset"),
            status.alias("verdict"),
            F.zeroifnull(F.sum("pending")).alias("pending"),
            F.min("oldest_ms").alias("oldest_ms"),
        )
    )


def find_restart_offsets(records: DataFrame, timestamps_ms: Sequence[int]) -> DataFrame:
    """Find the offset in each partition from which to replay all records since each timestamp.

    Timestamps can be out of order, so some `replayed` records may be `older` than the cutoff.
    Each timestamp adds a column to two aggregations; this is meant for dozens, not thousands.
    """
    cutoffs = sorted(set(timestamps_ms))
    if not cutoffs:
        raise ValueError("name at least one point in time")
    offset = F.col("log_offset")
    record_ms = F.col("record_ms")
    records = records.select(
        *PARTITION_KEY, offset, F.unix_millis("record_ts").alias("record_ms")
    )
    cutoff_by_column = {
        f"start_{index}": cutoff for index, cutoff in enumerate(cutoffs)
    }
    start_offsets = records.groupBy(*PARTITION_KEY).agg(
        *(
            F.coalesce(
                F.min(F.when(record_ms >= cutoff, offset)), F.max(offset) + 1
            ).alias(name)
            for name, cutoff in cutoff_by_column.items()
        )
    )
    replay_stats = [
        F.struct(
            F.lit(cutoff).cast("long").alias("point_ms"),
            F.max(name).alias("start_offset"),
            F.count_if(offset >= F.col(name)).alias("replayed"),
            F.count_if((offset >= F.col(name)) & (record_ms < cutoff)).alias("older"),
        )
        for name, cutoff in cutoff_by_column.items()
    ]
    return (
        join_skewed(records, start_offsets, PARTITION_KEY)
        .groupBy(*PARTITION_KEY)
        .agg(F.array(*replay_stats).alias("answers"))
        .select(*PARTITION_KEY, F.inline("answers"))
        .select("point_ms", *PARTITION_KEY, "start_offset", "replayed", "older")
    )
