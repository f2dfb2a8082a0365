"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `path`, using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def arrow_uri(self, path: str) -> str:
        """Return `path` as a fully qualified URI that Arrow can open on any node."""
        uri = self._files.makeQualified(self._path(path)).toUri().toASCIIString()
        return re.sub("^s3a:", "s3:", uri)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def size(self, path: str) -> int:
        return self._files.getContentSummary(self._path(path)).getLength()

    def names_in(self, directory: str) -> list[str]:
        """Return the entry names directly under `directory`, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        ]

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def pending_folder(self, parent: str) -> str:
        """Return a unique staging path under `parent` that Spark's readers ignore."""
        staging_dir = f"{parent}/_pending-{uuid.uuid4().hex}"
        self._own.add(staging_dir)
        return staging_dir

    def checkpoint(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Checkpoint `df` and return the checkpointed DataFrame and its new directory."""
        checkpointed_df = df.checkpoint()
        checkpoint_dir = (
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        self._own.add(checkpoint_dir)
        return checkpointed_df, checkpoint_dir

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not already exist."""
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"could not rename {source} to {target}; is another job writing there?"
            )
        if source in self._own:
            self._own.remove(source)
            self._own.add(target)

    def remove_own(self, directory: str) -> None:
        """Delete a staging or checkpoint directory owned by this instance; reject other paths."""
        if directory not in self._own:
            raise PermissionError(f"{directory} was not made by this run")
        self._own.remove(directory)
        self._files.delete(self._path(directory), True)
