"""Write a line stream to an archive that downstream jobs can replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_MS, utc_day, utc_hour
from wordtide.operators.batch_sets import BatchSet
from wordtide.sinks.batches import BatchLog
from wordtide.sources.lines import LINE_COLUMNS, LineSource
from wordtide.sources.tables import SCHEMAS
from wordtide.streaming.job import Job

_HOUR_COLUMNS = ["utc_day", "utc_hour"]
_SCHEMA = f"{SCHEMAS['socket_lines']}, utc_day DATE, utc_hour INT"


def archive_lines(
    spark: SparkSession,
    source: LineSource,
    folder: str | None = None,
    *,
    interval_ms: int = MINUTE_MS,
) -> Job:
    """Write deduplicated lines to `archive` by UTC day and hour, and null lines to `quarantine`.

    Duplicates share an arrival time, so deduplication scans only the stored lines from the same
    seconds. No IDs are held in memory, and duplicates are detected however late they arrive.

    Result, computed from the written data: `utc_day, utc_hour, archived, quarantined, line_bytes`.
    """
    job = Job(spark, folder, interval_ms)
    layout = {
        "clock": "unix_seconds(received_at)",
        "schema": _SCHEMA,
        "partition_by": _HOUR_COLUMNS,
    }
    archive = BatchLog(spark, job.path("archive"), **layout)
    quarantine = BatchLog(spark, job.path("quarantine"), **layout)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_new_lines(archive, batch_id, batch_df.filter(F.col("line").isNotNull()))
        _append_new_lines(quarantine, batch_id, batch_df.filter(F.col("line").isNull()))

    def read_result() -> DataFrame:
        stored_lines = archive.read().unionByName(quarantine.read())
        return stored_lines.groupBy(*_HOUR_COLUMNS).agg(
            F.count("line").alias("archived"),
            F.count_if(F.col("line").isNull()).alias("quarantined"),
            F.zeroifnull(F.sum(F.octet_length("line"))).alias("line_bytes"),
        )

    partition_cols = {
        "utc_day": utc_day("received_at"),
        "utc_hour": utc_hour("received_at"),
    }
    lines = job.read(source, *LINE_COLUMNS).withColumns(partition_cols)
    return job.start(
        lines,
        process_batch,
        result=read_result,
        archive=archive.read,
        quarantine=quarantine.read,
    )


def _append_new_lines(log: BatchLog, batch_id: int, lines: DataFrame) -> None:
    new_lines = lines.distinct()
    if log.span(before=batch_id):
        stored_lines = log.read(BatchSet.of(lines, log.clock), before=batch_id)
        new_lines = new_lines.join(
            stored_lines, ["line_id", "received_at"], "left_anti"
        ).select(*lines.columns)
    log.add(batch_id, new_lines)
