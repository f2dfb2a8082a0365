"""Helpers for writing whole files as raw bytes from the executors."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.filesystem import FileSystem
from wordtide.operators.skew import join_skewed


@contextmanager
def new_file(files: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a staging file that is moved to `path` once the write completes."""
    staging_path = posixpath.join(
        posixpath.dirname(path), f"_pending-{uuid.uuid4().hex}"
    )
    with files.open_output_stream(staging_path, compression=None) as stream:
        yield stream
    files.move(staging_path, path)


def land_files(deliveries_df: DataFrame, folder: str) -> None:
    """Write the first readable delivery of each `file_name` to `folder`, skipping existing files.

    Output files are named by a hash of `file_name`. The raw name could allow path traversal, make
    Spark treat the file as hidden, or have an extension that implies compression.
    """
    filesystem = FileSystem(deliveries_df.sparkSession, folder)
    filesystem.make_folder(folder)
    folder_uri = filesystem.arrow_uri(folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, path = fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["file_bytes"]):
                if (
                    target_fs.get_file_info(f"{path}/{name}").type
                    == fs.FileType.NotFound
                ):
                    with new_file(target_fs, f"{path}/{name}") as stream:
                        stream.write(content.as_buffer())
        return iter(())

    readable_df = deliveries_df.filter(F.col("file_bytes").isNotNull())
    first_file_id = F.min(F.struct("landed_at", "file_id"))["file_id"].alias("file_id")
    first_ids_df = readable_df.groupBy("file_name").agg(first_file_id).select("file_id")
    output_df = join_skewed(readable_df, first_ids_df, ["file_id"], "left_semi").select(
        F.concat(F.sha2("file_name", 256), F.lit(".txt")).alias("name"), "file_bytes"
    )
    output_df.mapInArrow(write_partition, output_df.schema).write.format("noop").mode(
        "append"
    ).save()
