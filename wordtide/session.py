"""SparkSession setup with the configuration used by the CLI."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

TASK_BYTES_SETTING = "spark.wordtide.lineBytesPerTask"
_TASK_BYTES = 4 * 1024 * 1024

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streams checkpoint small tables in every micro-batch; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch builds and compiles the same plans. Skip per-column call site capture, and
    # reuse the previous micro-batch's generated classes from the codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "wordtide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session in UTC. If `master` is omitted, defer to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_small_scans(spark: SparkSession) -> SparkSession:
    """Clone `spark` with read and write settings that limit a scan task to a few MB of lines.

    Spark sizes tasks by compressed bytes, but exploding lines into one row per word takes many
    times that in memory.
    """
    task_bytes = _get_task_bytes(spark)
    limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        # Keep Spark's default ratio so that small files are still packed into the same task.
        "spark.sql.files.openCostInBytes": task_bytes // 32,
        # Parquet files can only be split at row group boundaries.
        "parquet.block.size": task_bytes // 4,
    }
    return _with_size_limits(spark, limits)


def with_small_shuffles(spark: SparkSession) -> SparkSession:
    """Clone `spark`, limiting AQE partition coalescing to the size of one small scan's words."""
    limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * _get_task_bytes(spark)
    }
    return _with_size_limits(spark, limits)


def shuffle_partitions_for_bytes(spark: SparkSession, line_bytes: int) -> int:
    """Like `get_shuffle_partitions`, but at least one per scan task for `line_bytes` of input."""
    return max(
        get_shuffle_partitions(spark), math.ceil(line_bytes / _get_task_bytes(spark))
    )


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, None) or _TASK_BYTES)


def _with_size_limits(spark: SparkSession, limits: Mapping[str, int]) -> SparkSession:
    """Clone `spark` with the given byte limits, keeping any lower values set by the caller."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, limit in limits.items():
        current_value = spark.conf.get(key, None)
        if current_value is None or parse_bytes(current_value) > limit:
            session.conf.set(key, limit)
    return session
