"""Batch time utilities. Intervals are epoch-aligned and identified by their end time in ms."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Default batch intervals for line streams, database output and broker topics.
LINE_BATCH_MS = 2 * SECOND_MS
DATABASE_BATCH_MS = SECOND_MS
TOPIC_BATCH_MS = 5 * SECOND_MS


def floor_to(value: Column, step: Column | int) -> Column:
    """Round `value` down to a multiple of `step` using exact integer arithmetic."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide `value` by `divisor` using exact integer arithmetic."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def batch_end(timestamp: Column | str, interval_ms: int) -> Column:
    """Return the batch end time: the first multiple of the interval strictly after `timestamp`."""
    if interval_ms <= 0:
        raise ValueError(f"the batch interval must be positive, not {interval_ms} ms")
    return floor_to(F.unix_millis(timestamp), interval_ms) + interval_ms


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        floor_div(F.unix_millis(timestamp), DAY_MS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, regardless of the session time zone."""
    return F.pmod(floor_div(F.unix_millis(timestamp), HOUR_MS), F.lit(24)).cast("int")


@dataclass(frozen=True)
class Span:
    """An inclusive range of batch times from `first` to `last`. `Span()` is empty and falsy."""

    first: int = 0
    last: int = -1

    @classmethod
    def of(cls, first: int | None, last: int | None) -> Span:
        """Build a span from min and max aggregates. Null bounds (no rows) give an empty span."""
        return cls() if first is None or last is None else cls(first, last)

    @classmethod
    def covering(cls, spans: Iterable[Span]) -> Span:
        """Return the smallest span that contains all of `spans`."""
        non_empty = [span for span in spans if span]
        if not non_empty:
            return cls()
        return cls(
            min(span.first for span in non_empty), max(span.last for span in non_empty)
        )

    def __bool__(self) -> bool:
        return self.first <= self.last

    def overlaps(self, other: Span) -> bool:
        return max(self.first, other.first) <= min(self.last, other.last)

    def widened(self, before: int = 0, after: int = 0) -> Span:
        return Span(self.first - before, self.last + after) if self else self

    def holds(self, batch_time: Column) -> Column:
        return batch_time.between(self.first, self.last)


@dataclass(frozen=True)
class SlidingWindow:
    """Sliding windows of `length_ms` that end at every multiple of `slide_ms`.

    Rows are first bucketed into *panes*, the longest intervals that never cross a window boundary.
    """

    length_ms: int = 4 * SECOND_MS
    slide_ms: int = 2 * SECOND_MS

    def __post_init__(self) -> None:
        if self.length_ms <= 0 or self.slide_ms <= 0:
            raise ValueError("a window's length and slide must be positive")

    @property
    def pane_ms(self) -> int:
        return math.gcd(self.length_ms, self.slide_ms)

    @property
    def reach_ms(self) -> int:
        """The maximum time from the end of a pane to the end of a window that contains it."""
        return self.length_ms - self.pane_ms

    def require_multiple_of(self, interval_ms: int) -> None:
        """Raise `ValueError` unless the length and slide are multiples of the batch interval."""
        for name, value in (("length", self.length_ms), ("slide", self.slide_ms)):
            if value % interval_ms:
                raise ValueError(
                    f"the window {name} of {value} ms is no multiple"
                    f" of the batch interval of {interval_ms} ms"
                )

    def ends(self, pane_end: Column) -> Column:
        """Return the end times of all windows containing a pane, or null if there are none."""
        first = floor_to(pane_end - 1, self.slide_ms) + self.slide_ms
        last = pane_end + self.reach_ms
        return F.when(first <= last, F.sequence(first, last, F.lit(self.slide_ms)))
