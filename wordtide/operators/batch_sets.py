"""Sets of batches, such as those affected by a micro-batch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import islice
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import SlidingWindow, Span, floor_div, floor_to
from wordtide.operators.skew import LookupTable

# Maximum number of batch timestamps or time ranges in a filter predicate.
_MAX_FILTER_TERMS = 64


class BatchSet:
    """A set of batch timestamps from the single-column `times_df`, all of which lie in `span`.

    The set is backed by a DataFrame, so it can be arbitrarily large and is evaluated lazily.
    """

    def __init__(self, times_df: DataFrame, span: Span):
        self.times = times_df.toDF("batch").distinct()
        self.span = span

    @classmethod
    def of(cls, df: DataFrame, clock: Column | str = "batch_ms") -> BatchSet:
        """Build a set from the batch timestamps in the `clock` column of `df`."""
        return cls(
            df.select(clock), Span.of(*df.agg(F.min(clock), F.max(clock)).first())
        )

    def select(self, df: DataFrame, clock: Column | str = "batch_ms") -> DataFrame:
        """Filter `df` to rows whose `clock` timestamp is in this set."""
        clock = F.col(clock) if isinstance(clock, str) else clock
        if all(span.first == span.last for span in self.cover):
            return df.filter(clock.isin([span.first for span in self.cover]))
        candidates_df = df.filter(
            reduce(or_, (span.holds(clock) for span in self.cover))
        )
        return self._lookup.join(
            candidates_df.withColumn("_batch", clock), "left_semi"
        ).drop("_batch")

    @cached_property
    def cover(self) -> list[Span]:
        """Time ranges covering the set: one per batch, or bucketed above `_MAX_FILTER_TERMS`."""
        if self.span.first >= self.span.last:
            return [self.span] if self.span else []
        head_rows = self.times.limit(_MAX_FILTER_TERMS + 1).collect()
        if len(head_rows) <= _MAX_FILTER_TERMS:
            return [Span(batch_ms, batch_ms) for (batch_ms,) in head_rows]
        width_ms = (self.span.last - self.span.first) // _MAX_FILTER_TERMS + 1
        buckets = self._lookup.table.groupBy(
            floor_div(F.col("_batch") - self.span.first, width_ms)
        )
        return [
            Span(*row[1:])
            for row in buckets.agg(F.min("_batch"), F.max("_batch")).collect()
        ]

    def groups(self, chunk_size: int) -> Iterator[list[int]]:
        """Yield the batch timestamps in ascending order, in chunks of at most `chunk_size`."""
        timestamps = (
            batch_ms for (batch_ms,) in self.times.orderBy("batch").toLocalIterator()
        )
        while chunk := list(islice(timestamps, chunk_size)):
            yield chunk

    def around(self, step_ms: int, before: int = 0, after: int = 0) -> BatchSet:
        """Return the multiples of `step_ms` in `[batch - before, batch + after]` for any batch."""
        start = floor_to(F.col("batch") - before - 1, step_ms) + step_ms
        end = F.col("batch") + after
        batch_col = F.explode(
            F.when(start <= end, F.sequence(start, end, F.lit(step_ms)))
        )
        return BatchSet(self.times.select(batch_col), self.span.widened(before, after))

    def including(self, batch_ms: int) -> BatchSet:
        """Return the union of this set and the batch at `batch_ms`."""
        batch_df = self.times.sparkSession.range(
            batch_ms, batch_ms + 1, numPartitions=1
        )
        return BatchSet(
            self.times.union(batch_df),
            Span.covering([self.span, Span(batch_ms, batch_ms)]),
        )

    def windows(self, window: SlidingWindow) -> BatchSet:
        """Return the windows that contain any pane in this set."""
        return self.around(window.slide_ms, after=window.reach_ms)

    def panes(self, window: SlidingWindow) -> BatchSet:
        """Return the panes contained in any window in this set."""
        return self.around(window.pane_ms, before=window.reach_ms)

    @cached_property
    def _lookup(self) -> LookupTable:
        return LookupTable(self.times.toDF("_batch"), ["_batch"])
