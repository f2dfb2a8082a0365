"""Operators for inspecting a broker's log and simulating rate-limited consumption.

No operator here sorts a whole partition in one task: the largest may be a third of the log.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wordtide.functions.clock import floor_div
from wordtide.functions.text import decode_utf8, is_malformed
from wordtide.operators.offsets import PARTITION_KEY
from wordtide.operators.prefix import block_index, with_prefix_aggregates
from wordtide.operators.skew import join_skewed
from wordtide.workspace import materialize

RECORD_KEY = ["topic", "record_key"]
RECORD_ORDER = ["record_ts", "partition_no", "log_offset"]
_STATE_COLUMNS = [*RECORD_KEY, *RECORD_ORDER, "record_value"]
# Checkpointed state is keyed by key group, so a job cannot resume if this value changes.
_NUM_KEY_GROUPS = 1 << 14
_OLDEST_SENTINEL = -(1 << 63)


def decode_records(records: DataFrame) -> DataFrame:
    """Add the decoded `key_text` and `line`, and a `verdict` of `no_value`, `malformed` or `ok`."""
    key = F.col("record_key")
    value = F.col("record_value")
    status = (
        F.when(value.isNull(), "no_value")
        .when(is_malformed(key) | is_malformed(value), "malformed")
        .otherwise("ok")
    )
    return records.withColumns(
        {"key_text": decode_utf8(key), "line": decode_utf8(value), "verdict": status}
    )


def track_latest_value_changes(records: DataFrame) -> DataFrame:
    """Emit a changelog of the latest `record_value` per topic and non-null key in a stream.

    `count` is 1 for an insertion and -1 for a retraction. The latest record is chosen by timestamp,
    then partition, then offset, and is kept in state. Records are deduplicated locally before the
    shuffle to limit skew from hot keys. A Python call costs far more than processing a record, so
    keys are hashed into groups that share state, and a micro-batch only visits groups with input.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(
                batch.sort_by([(name, "ascending") for name in RECORD_ORDER])
            )
            table = table.append_column("place", pa.array(np.arange(len(table))))
            latest = table.group_by(RECORD_KEY, use_threads=False).aggregate(
                [("place", "max")]
            )
            yield from table.take(latest["place_max"]).drop_columns(
                "place"
            ).to_batches()

    def upsert_latest(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        latest = {}
        for topic, record_key, *version, value in zip(*(state.getOption or ())):
            latest[_to_bytes(topic), _to_bytes(record_key)] = version, _to_bytes(value)
        old_values = {}
        candidates = (
            zip(*(frame[name].tolist() for name in _STATE_COLUMNS)) for frame in frames
        )
        for topic, record_key, *version, value in chain.from_iterable(candidates):
            existing = latest.get((topic, record_key))
            if existing is None or version > existing[0]:
                old_values.setdefault((topic, record_key), existing and existing[1])
                latest[topic, record_key] = version, value
        if old_values:
            rows = (
                (*state_key, *version, value)
                for state_key, (version, value) in latest.items()
            )
            state.update(tuple(map(list, zip(*rows))))
            insertions = [
                (state_key[0], latest[state_key][1], 1) for state_key in old_values
            ]
            retractions = [
                (state_key[0], value, -1) for state_key, value in old_values.items()
            ]
            yield pd.DataFrame(
                insertions + retractions, columns=["topic", "record_value", "count"]
            )

    # In pandas, a null would change the dtype of a string or numeric column for the whole group.
    keyed = (
        records.where(F.col("record_key").isNotNull())
        .select(*_STATE_COLUMNS)
        .withColumn("topic", F.col("topic").cast("binary"))
        .withColumn("record_ts", F.unix_micros("record_ts"))
        .withColumns(
            {name: F.coalesce(name, F.lit(_OLDEST_SENTINEL)) for name in RECORD_ORDER}
        )
    )
    return (
        keyed.mapInArrow(deduplicate_batches, keyed.schema)
        .withColumn("key_group", F.pmod(F.xxhash64(*RECORD_KEY), _NUM_KEY_GROUPS))
        .groupBy("key_group")
        .applyInPandasWithState(
            upsert_latest,
            outputStructType="topic BINARY, record_value BINARY, count BIGINT",
            stateStructType=", ".join(
                f"{name} ARRAY<{dtype}>" for name, dtype in keyed.dtypes
            ),
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .withColumn("topic", F.col("topic").cast("string"))
    )


def _to_bytes(data: bytes | bytearray | None) -> bytes | None:
    return None if data is None else bytes(data)


def health(records: DataFrame) -> DataFrame:
    """Report per-partition size, offset gaps, null values, out-of-order records and topic share."""
    offset = F.col("log_offset")
    timestamp = F.col("record_ts")
    projected = records.select(
        *PARTITION_KEY,
        offset,
        timestamp,
        F.octet_length("record_value").alias("size"),
        block_index(offset).alias("block"),
    )
    with_maxima = with_prefix_aggregates(
        projected,
        PARTITION_KEY,
        [offset],
        maxima={"previous_offset": offset, "latest_ts": timestamp},
    )
    partition_stats = with_maxima.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("records"),
        F.min(offset).alias("first_offset"),
        (F.max(offset) + 1).alias("end_offset"),
        F.count_if(offset > F.col("previous_offset") + 1).alias("holes"),
        F.count_if(F.col("size").isNull()).alias("null_values"),
        F.zeroifnull(F.sum("size")).alias("value_bytes"),
        F.count_if(timestamp < F.col("latest_ts")).alias("out_of_order"),
    )
    topic_counts = records.groupBy("topic").agg(F.count("*").alias("topic_records"))
    return join_skewed(partition_stats, topic_counts, ["topic"]).select(
        *partition_stats.columns,
        (F.col("records") / F.col("topic_records")).alias("topic_share"),
    )


def partition_backlog(
    records: DataFrame, interval_ms: int, batch_size: int
) -> DataFrame:
    """Compute records consumed (at most `batch_size`) and backlog for each batch and partition.

    `max_wait_ms` is how long the oldest consumed record had been available.
    """
    scheduled = _with_ticks(records, interval_ms, batch_size)
    # Each record emits an enqueue and a dequeue event; their running difference is the backlog.
    events = F.inline(
        F.array(
            F.struct(
                F.col("ready").alias("tick"), F.lit(None).cast("long").alias("taken_ms")
            ),
            F.struct(
                F.col("served").alias("tick"), F.col("record_ms").alias("taken_ms")
            ),
        )
    )
    tick_stats = materialize(
        scheduled.select(*PARTITION_KEY, events)
        .groupBy(*PARTITION_KEY, "tick")
        .agg(
            F.count("taken_ms").alias("taken"),
            (F.count("*") - 2 * F.count("taken_ms")).alias("growth"),
            F.min("taken_ms").alias("oldest_ms"),
        )
        .withColumn("block", block_index("tick"))
    )
    batch_ms = F.col("tick") * interval_ms
    return (
        with_prefix_aggregates(
            tick_stats, PARTITION_KEY, ["tick"], sums={"queued": F.col("growth")}
        )
        .where(F.col("taken") > 0)
        .select(
            *PARTITION_KEY,
            batch_ms.alias("batch_ms"),
            "taken",
            (F.col("queued") + F.col("growth")).alias("waiting"),
            (batch_ms - F.col("oldest_ms")).alias("max_wait_ms"),
        )
    )


def _with_ticks(records: DataFrame, interval_ms: int, batch_size: int) -> DataFrame:
    """Add the ticks at which each record becomes available (`ready`) and is consumed (`served`).

    The slots of tick t start at t * batch_size. A record gets the first slot of its ready tick or
    the slot after the previous record's, whichever is later. Unrolling this recurrence gives record
    i the slot i + max(ready(j) * batch_size - j) over all j <= i, so a running maximum replaces a
    loop over batches.
    """
    projected = records.select(
        *PARTITION_KEY,
        "log_offset",
        block_index("log_offset").alias("block"),
        F.unix_millis("record_ts").alias("record_ms"),
    ).withColumn("ready", floor_div(F.col("record_ms"), interval_ms) + 1)
    ranked = materialize(
        with_prefix_aggregates(
            projected, PARTITION_KEY, ["log_offset"], sums={"rank": F.lit(1)}
        )
    )
    slot_shift = F.col("ready") * batch_size - F.col("rank")
    with_max_shift = with_prefix_aggregates(
        ranked, PARTITION_KEY, ["log_offset"], maxima={"lead": slot_shift}
    )
    return with_max_shift.withColumn(
        "served", floor_div(F.col("rank") + F.greatest(slot_shift, "lead"), batch_size)
    )
