"""Table schemas, and readers for Parquet files and directories."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wordtide.filesystem import FileSystem

SCHEMAS = {
    "socket_lines": (
        "line_id BIGINT, feed STRING, sent_at TIMESTAMP, received_at TIMESTAMP, line STRING"
    ),
    "topic_records": (
        "topic STRING, partition_no BIGINT, log_offset BIGINT, record_key BINARY,"
        " record_value BINARY, record_ts TIMESTAMP, ts_type INT"
    ),
    "text_files": "file_id BIGINT, file_name STRING, landed_at TIMESTAMP, file_bytes BINARY",
    "documents": "doc_id BIGINT, text STRING",
    "blocklist": "word STRING, blocked BOOLEAN",
    "blocklist_edits": "edit_id BIGINT, word STRING, blocked BOOLEAN, edited_at TIMESTAMP",
    "batch_ranges": (
        "group_name STRING, batch_ms BIGINT, stream_no INT, topic STRING, partition_no BIGINT,"
        " from_offset BIGINT, until_offset BIGINT, succeeded BOOLEAN"
    ),
    "offset_commits": (
        "commit_id BIGINT, group_name STRING, topic STRING, partition_no BIGINT,"
        " next_offset BIGINT, committed_at TIMESTAMP"
    ),
    "stored_counts": "ts BIGINT, word STRING, word_count INT",
    "saved_totals": "word STRING, total INT",
}

# By default Spark skips files that are over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`, either a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def require_schema(df: DataFrame, schema: str) -> None:
    """Raise `ValueError` if a column in `schema` is missing from `df` or has a different type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = [
        f"{field.name} {field.dataType.simpleString()}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatched_fields:
        raise ValueError(
            f"expected {', '.join(mismatched_fields)} in {df.schema.simpleString()}"
        )


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None, open_cost_bytes: int | None = None
) -> DataStreamReader:
    """Build a stream reader that reads each file once, at most `files_per_batch` per trigger.

    A file source rereads its session's config in every micro-batch, so the reader uses a clone of
    `spark`. The caller's settings are preserved. Pass the loaded DataFrame to `bind_to_session`.
    """
    defaults = {
        # The driver has already listed the files. Parallel listing would stat each one again and
        # return kilobytes of metadata, which is more than the content of a small file.
        f"{_PARTITION_DISCOVERY_PREFIX}.threshold": 2**31 - 1,
        f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": open_cost_bytes,
    }
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in defaults.items():
        if value is not None and spark.conf.get(key, None) is None:
            cloned_session.conf.set(key, value)
    reader = cloned_session.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` from another session, so that queries on it start and are listed in `spark`."""
    view_name = f"stream_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    if FileSystem(spark, path).is_file(path):
        # The file stream source requires a directory or glob, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return bind_to_session(
        spark,
        build_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path),
    )
