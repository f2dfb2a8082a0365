"""Sinks indexed by batch time.

Each part's name records the span of batches it covers. Reads are pruned to the overlapping parts,
however long the job has run, and late data can still update a batch of any age. As a result, jobs
need no watermarks and keep no per-batch state in memory.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import Span
from wordtide.operators.batch_sets import BatchSet
from wordtide.operators.skew import join_skewed
from wordtide.operators.windows import COUNT_COMBINERS, Combiner, reduce_by_key
from wordtide.sinks.parts import Part, PartFolder


class _PartIndexEntry(NamedTuple):
    """A part and the cumulative span of all parts up to and including it."""

    part: Part
    covered: Span


class TimeIndexedFolder(PartFolder):
    """A part folder indexed by `clock`, an integer-valued SQL expression."""

    def __init__(
        self, spark: SparkSession, path: str, *, clock: str = "batch_ms", **kwargs
    ):
        super().__init__(spark, path, **kwargs)
        self.clock = F.expr(clock)
        self._last_written: tuple[BatchSet, list[Part]] | None = None
        self._index_parts()

    def publish(self, staging_path: str, part: Part) -> None:
        is_new = part.number not in self
        super().publish(staging_path, part)
        if is_new:
            self._index(part)

    def discard(self, before: int) -> None:
        super().discard(before)
        self._index_parts()

    def span(self, before: int | None = None) -> Span:
        """Return the span of all parts, or of those numbered below `before`."""
        count = self._count_before(before)
        return self._entries[count - 1].covered if count else Span()

    def read(
        self, batches: BatchSet | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all rows or those in `batches`, optionally as they were before part `before`."""
        parts = self._parts_in(self.span() if batches is None else batches.span, before)
        if batches is None or not parts or (batches, parts) == self._last_written:
            return self._combine(parts)
        parts = [part for part in parts if any(map(part.span.overlaps, batches.cover))]
        return batches.select(self._combine(parts), self.clock)

    def read_span(self, span: Span, before: int | None = None) -> DataFrame:
        """Like `read`, for all batches in `span`."""
        return self._combine(self._parts_in(span, before)).filter(
            span.holds(self.clock)
        )

    def size_of_span(self, span: Span) -> int:
        """Return the size in bytes of the parts that `read_span` scans."""
        return self.size(self._parts_in(span, None))

    def _parts_in(self, span: Span, before: int | None) -> list[Part]:
        def reaches_start(entry: _PartIndexEntry) -> bool:
            return bool(entry.covered) and entry.covered.last >= span.first

        if not span:
            return []
        candidates = slice(
            bisect_left(self._entries, True, key=reaches_start),
            self._count_before(before),
        )
        return [
            part for part, _ in self._entries[candidates] if part.span.overlaps(span)
        ]

    def _count_before(self, before: int | None) -> int:
        if before is None:
            return len(self._entries)
        return bisect_left(self._entries, before, key=lambda entry: entry.part.number)

    def _index_parts(self) -> None:
        self._entries: list[_PartIndexEntry] = []
        for part in self.parts():
            self._index(part)

    def _index(self, part: Part) -> None:
        self._entries.append(
            _PartIndexEntry(part, Span.covering([self.span(), part.span]))
        )

    def _combine(self, parts: Sequence[Part]) -> DataFrame:
        return self.read_parts(parts)


class BatchLog(TimeIndexedFolder):
    """An append-only log in which a batch consists of all rows ever added for it."""

    def add(self, part_number: int, df: DataFrame) -> BatchSet:
        """Write `df` as part `part_number` unless it exists, and return the affected batches."""
        self._schema = df.schema
        if part_number not in self:
            metrics = Observation()
            bounds = F.min(self.clock).alias("first"), F.max(self.clock).alias("last")
            # Sort by time so that later reads can skip data using Parquet page statistics.
            staging_path = self.stage(
                df.sortWithinPartitions(self.clock).observe(metrics, *bounds)
            )
            self.publish(staging_path, Part(part_number, Span.of(**metrics.get)))
        affected_batches = BatchSet(
            self.read_part(part_number).select(self.clock),
            self._parts[part_number].span,
        )
        self._last_written = affected_batches, [self._parts[part_number]]
        return affected_batches


class PartialAggregates(BatchLog):
    """Partial aggregates that are merged on read. Each part has one row per key.

    `keys` includes the clock column. When no two parts share a batch, reading is a plain scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = ("batch_ms", "word"),
        combiners: Mapping[str, Combiner] = COUNT_COMBINERS,
        **kwargs,
    ):
        super().__init__(spark, path, **kwargs)
        self._keys = keys
        self._combiners = combiners

    def _combine(self, parts: Sequence[Part]) -> DataFrame:
        df = self.read_parts(parts)
        if _are_disjoint(parts):
            return df
        return reduce_by_key(df, self._keys, self._combiners).select(*df.columns)


class BatchTable(TimeIndexedFolder):
    """A table in which each part overwrites the rows of earlier parts for the same batches.

    A batch may be overwritten with no rows, so a second folder tracks which batches each part
    replaces.
    """

    def __init__(self, spark: SparkSession, path: str, **kwargs):
        super().__init__(spark, path, **kwargs)
        self._restated = PartFolder(spark, f"{path}_restated", schema="batch BIGINT")

    def replace(self, part_number: int, batches: BatchSet, df: DataFrame) -> DataFrame:
        """Overwrite `batches` with `df`, whose rows must belong to them. Return the stored rows."""
        self._schema = df.schema
        if part_number not in self:
            self.replace_with_folder(part_number, batches, self.stage(df))
        self._last_written = batches, [self._parts[part_number]]
        return self.read_part(part_number)

    def replace_with_folder(
        self, part_number: int, batches: BatchSet, staging_path: str
    ) -> None:
        """Like `replace`, for rows already written to the hidden folder `staging_path`."""
        if self._parts_in(batches.span, before=part_number):
            self._restated.put(part_number, batches.times)
        self.publish(staging_path, Part(part_number, batches.span))

    def _combine(self, parts: Sequence[Part]) -> DataFrame:
        if _are_disjoint(parts):
            return self.read_parts(parts)
        restated_parts = [
            Part(part.number) for part in parts if part.number in self._restated
        ]
        latest_versions_df = (
            self._restated.read_parts(restated_parts, number_as="_newest")
            .groupBy(F.col("batch").alias("_batch"))
            .agg(F.max("_newest").alias("_newest"))
        )
        df = self.read_parts(parts, number_as="_number").withColumn(
            "_batch", self.clock
        )
        return (
            join_skewed(df, latest_versions_df, ["_batch"], "left")
            .filter("_newest IS NULL OR _newest <= _number")
            .drop("_batch", "_number", "_newest")
        )


def _are_disjoint(parts: Sequence[Part]) -> bool:
    spans = sorted((part.span for part in parts), key=lambda span: span.first)
    return all(earlier.last < later.first for earlier, later in pairwise(spans))
