"""The streaming source protocol and a basic implementation backed by a stored table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wordtide.sources.tables import stream_parquet


class Source(Protocol):
    """A streaming source that can be replayed after a failure."""

    follow: bool
    """Whether a job keeps waiting for new input instead of stopping after the available data."""

    def stream(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Return the given columns as a streaming DataFrame."""


@dataclass(frozen=True)
class TableStream:
    """A Parquet file or folder with an explicit `schema`, streamed file by file."""

    path: str
    schema: str
    files_per_batch: int | None = None
    follow: bool = False

    def stream(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        return stream_parquet(
            spark, self.path, self.schema, self.files_per_batch
        ).select(*columns)
