"""Parquet folders that append one numbered part per micro-batch or run.

Each part is written to a hidden staging folder and committed by rename, so readers never see a
partial write. Writing an existing part number is a no-op, which makes micro-batch replays
idempotent. As with Spark's streaming checkpoints, this requires a file system with atomic renames
and a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wordtide.filesystem import FileSystem
from wordtide.functions.clock import Span

_PART = "part"


class Part(NamedTuple):
    """A numbered part of a folder and the span of batches it covers, if any."""

    number: int
    span: Span = Span()

    @property
    def name(self) -> str:
        span_suffix = f"_{self.span.first}_{self.span.last}" if self.span else ""
        return f"{_PART}={self.number}{span_suffix}"

    @classmethod
    def named(cls, name: str) -> Part:
        part_number, *bounds = map(int, name.removeprefix(f"{_PART}=").split("_"))
        return cls(part_number, Span(*bounds))


class PartFolder:
    """An append-only sink. Each part is partitioned by the `partition_by` columns.

    `schema` is needed only to read the folder before anything has been written to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if schema else None
        self._partition_by = list(partition_by)
        self._files = FileSystem(spark, path)
        part_names = (
            name for name in self._files.names_in(path) if name.startswith(f"{_PART}=")
        )
        existing_parts = sorted(
            map(Part.named, part_names), key=lambda part: part.number
        )
        self._parts = {part.number: part for part in existing_parts}
        self._written_here: list[Part] = []
        self._sizes: dict[int, int] = {}

    def __contains__(self, part_number: int) -> bool:
        return part_number in self._parts

    @property
    def next_number(self) -> int:
        return next(reversed(self._parts), -1) + 1

    def parts(self, before: int | None = None) -> list[Part]:
        """Return the parts from oldest to newest, optionally only those numbered below `before`."""
        return [
            p for p in list(self._parts.values()) if before is None or p.number < before
        ]

    def put(self, part_number: int, df: DataFrame, span: Span = Span()) -> DataFrame:
        """Write `df` as part `part_number` unless it exists, and return the stored rows."""
        self._schema = df.schema
        if part_number not in self:
            self.publish(self.stage(df), Part(part_number, span))
        return self.read_part(part_number)

    def put_next(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new part, for jobs that have no micro-batch ID."""
        return self.put(self.next_number, df)

    def pending_path(self) -> str:
        """Return a new hidden staging path for a part."""
        return self._files.pending_folder(self.path)

    def stage(self, df: DataFrame) -> str:
        """Write `df` to a hidden staging folder and return its path."""
        staging_path = self.pending_path()
        df.write.partitionBy(*self._partition_by).parquet(staging_path)
        return staging_path

    def publish(self, staging_path: str, part: Part) -> None:
        """Commit `staging_path` as `part`, or delete it if that part number already exists."""
        if part.number in self:
            self._files.remove_own(staging_path)
            return
        if self._parts and part.number < self.next_number:
            raise ValueError(f"{self.path} is already past part {part.number}")
        self._files.rename(staging_path, f"{self.path}/{part.name}")
        self._parts[part.number] = part
        self._written_here.append(part)

    def discard(self, before: int) -> None:
        """Delete parts below `before` written by this instance. Parts from other runs are kept."""
        while self._written_here and self._written_here[0].number < before:
            part = self._written_here.pop(0)
            del self._parts[part.number]
            self._sizes.pop(part.number, None)
            self._files.remove_own(f"{self.path}/{part.name}")

    def size(self, parts: Sequence[Part]) -> int:
        """Return the total storage size of `parts` in bytes."""
        for part in parts:
            if part.number not in self._sizes:
                self._sizes[part.number] = self._files.size(f"{self.path}/{part.name}")
        return sum(self._sizes[part.number] for part in parts)

    def latest_path(self) -> str:
        """Return the path of the latest part, for use by external readers."""
        if not self._parts:
            raise LookupError(f"nothing has been written to {self.path} yet")
        return f"{self.path}/{self.parts()[-1].name}"

    def read(self) -> DataFrame:
        """Read all parts."""
        return self.read_parts(self.parts())

    def read_part(self, part_number: int) -> DataFrame:
        """Read the part with the given number."""
        return self.read_parts([self._parts[part_number]])

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest part, for folders in which each part replaces the previous one."""
        return self.read_parts(self.parts(before)[-1:])

    def read_parts(
        self, parts: Sequence[Part], number_as: str | None = None
    ) -> DataFrame:
        """Read the given parts, optionally adding the part number as column `number_as`."""
        schema = self._row_schema()
        read_schema = StructType([*schema, StructField(_PART, StringType())])
        if parts:
            reader = self.spark.read.schema(read_schema).option("basePath", self.path)
            df = reader.parquet(*(f"{self.path}/{part.name}" for part in parts))
        else:
            df = self.spark.createDataFrame([], read_schema).limit(0)
        columns = [self._restored(field) for field in schema]
        if number_as:
            columns.append(
                F.substring_index(_PART, "_", 1).cast("long").alias(number_as)
            )
        return df.select(*columns)

    def _restored(self, field: StructField) -> Column:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        if field.name in self._partition_by and isinstance(field.dataType, StringType):
            # Partition paths encode empty strings as null. Partition columns are never null here,
            # so it is safe to restore the empty string.
            return F.coalesce(column, F.lit("")).alias(field.name)
        return column

    def _row_schema(self) -> StructType:
        if self._schema is None:
            self._schema = self.spark.read.parquet(self.latest_path()).schema
        return self._schema
