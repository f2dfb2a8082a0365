"""Text line sources: a socket, a directory of text files, or a stored table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.filesystem import FileSystem
from wordtide.functions.text import decode_utf8, lines_of_file
from wordtide.sources.base import TableStream
from wordtide.sources.tables import SCHEMAS, build_file_stream_reader, bind_to_session

# Columns that every line source provides.
LINE_COLUMNS = ("line_id", "feed", "sent_at", "received_at", "line")

# Spark's default file open cost is 4 MiB, which packs only a few small files into each task.
_TEXT_OPEN_COST_BYTES = 64 * 1024


@dataclass(frozen=True)
class LineTable(TableStream):
    """A table of stored lines, such as an archive, replayed with their original timestamps."""

    schema: str = field(default=SCHEMAS["socket_lines"], kw_only=True)


@dataclass(frozen=True)
class TextFolder:
    """A directory of UTF-8 text files. `feed` is the file name and `received_at` is its mtime."""

    path: str
    files_per_batch: int | None = None
    follow: bool = False

    def stream(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        # Generating line IDs requires whole-file reads. Without IDs, large files can be split.
        needs_line_id = "line_id" in columns
        reader = build_file_stream_reader(
            spark, self.files_per_batch, _TEXT_OPEN_COST_BYTES
        )
        text_df = reader.text(self.path, wholetext=needs_line_id)
        df = text_df.select(
            "value",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("feed"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.lit(None).cast("timestamp").alias("sent_at"),
        )
        if needs_line_id:
            line_cols = F.posexplode(lines_of_file(F.col("value"))).alias("pos", "line")
            df = df.select("*", line_cols).withColumn(
                "line_id", F.xxhash64("file_path", "pos")
            )
        else:
            df = df.withColumn("line", decode_utf8(F.col("value")))
        return bind_to_session(spark, df.select(*columns))


@dataclass(frozen=True)
class Socket:
    """Lines read from a TCP connection to `host` and `port`.

    A socket is not replayable, so lines are first spooled to a directory and the job streams from
    there. Stopping the job loses only the lines that have not been spooled yet.
    """

    host: str = "localhost"
    port: int = 9999
    follow: ClassVar[bool] = True

    def connect(self, spark: SparkSession) -> DataFrame:
        """Return the raw socket stream, with each line's `value` and arrival `timestamp`."""
        reader = spark.readStream.format("socket")
        return reader.options(
            host=self.host, port=self.port, includeTimestamp=True
        ).load()

    def spooled(self, spark: SparkSession, spool_dir: str) -> LineTable:
        """Return a source for the lines that `receive` writes to `spool_dir`."""
        FileSystem(spark, spool_dir).make_folder(f"{spool_dir}/lines")
        return LineTable(f"{spool_dir}/lines", follow=True)

    def receive(
        self, spark: SparkSession, spool_dir: str, interval_ms: int
    ) -> StreamingQuery:
        """Connect to the socket and start a query that writes its lines to `spool_dir`."""
        fs = FileSystem(spark, spool_dir)

        def spool_batch(batch_df: DataFrame, batch_id: int) -> None:
            staging_dir = fs.pending_folder(spool_dir)
            batch_df.write.parquet(staging_dir)
            for name in fs.names_in(staging_dir):
                if name.endswith(".parquet"):
                    fs.rename(f"{staging_dir}/{name}", f"{spool_dir}/lines/{name}")
            fs.remove_own(staging_dir)

        lines = self.connect(spark).select(
            F.xxhash64(F.expr("uuid()")).alias("line_id"),
            F.lit(self.host).alias("feed"),
            F.lit(None).cast("timestamp").alias("sent_at"),
            F.col("timestamp").alias("received_at"),
            F.col("value").alias("line"),
        )
        # Offsets reset with each new connection, so a checkpoint cannot be reused.
        return (
            lines.writeStream.foreachBatch(spool_batch)
            .option("checkpointLocation", f"{spool_dir}/connections/{uuid.uuid4().hex}")
            .trigger(processingTime=f"{interval_ms} milliseconds")
            .start()
        )


LineSource = LineTable | TextFolder | Socket


def line_source(
    address: str, files_per_batch: int | None = None, follow: bool = False
) -> LineSource:
    """Parse a `socket:HOST:PORT`, `folder:PATH` or `table:PATH` address into a line source."""
    scheme, _, location = address.partition(":")
    host, _, port = location.rpartition(":")
    if scheme == "socket" and host and port.isdigit():
        return Socket(host, int(port))
    if scheme == "folder" and location:
        return TextFolder(location, files_per_batch, follow)
    if scheme == "table" and location:
        return LineTable(location, files_per_batch, follow)
    raise ValueError(
        f"expected socket:HOST:PORT, folder:PATH or table:PATH, not {address!r}"
    )
