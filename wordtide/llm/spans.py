"""Labelled spans of text, found and replaced with built-in functions only.

A span has a `kind`, a `start` and an `end`, in code points from 0 with the end excluded. The time
that these expressions take is about linear in the text, however many spans it has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.llm.frames import let

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"

_UTF32_BOM = b"\x00\x00\xfe\xff"


class Rule(NamedTuple):
    """The leftmost, non-overlapping matches of `pattern`, less those that fail `accepts`.

    Raise `version` whenever the rule changes, so that stored findings are not reused.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda match: F.lit(True)
    version: int = 1

    def find(self, text: Column) -> Column:
        """The rule's spans in `text`, in order."""

        def located(values: Column) -> Column:
            accepted = F.filter(
                locate_matches(text, self.pattern, values),
                lambda m: self.accepts(m.value),
            )
            spans = F.transform(accepted, lambda match: span(F.lit(self.kind), match))
            return F.when(F.exists(values, self.accepts), spans).otherwise(
                empty_spans()
            )

        return let(matches(text, self.pattern), located)


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def span(kind: Column, place: Column) -> Column:
    return F.struct(
        kind.alias("kind"), place["start"].alias("start"), place["end"].alias("end")
    )


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def locate_matches(text: Column, pattern: str, values: Column) -> Column:
    """The `matches` of `pattern`, which are `values`, with their places and surroundings.

    Each has its `value`, `start` and `end`, and the text `before` and `after` it up to the next.
    """

    def among(gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(steps, lambda a, b: a + b),
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    return let(F.split(text, pattern), among)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """`spans` by their start, and then by the place of their kind in `kinds`."""
    listed = F.array(*map(F.lit, kinds)).cast("array<string>")
    keyed = F.transform(
        spans,
        lambda s: F.struct(s.start, F.array_position(listed, s.kind), s.alias("span")),
    )
    return F.sort_array(keyed)["span"]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """`kind:start:end` for each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def redact_spans(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """`text` with one `mask` in place of each group of overlapping `spans`, which are in order."""

    def masked(wide: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.when(
                start <= end, F.decode(F.concat(F.lit(_UTF32_BOM), piece), "UTF-32")
            )

        starts = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
        ends = F.array_append(spans["start"], F.length(text))
        return F.array_join(F.zip_with(starts, ends, gap), mask)

    # With four bytes for every code point, a place is found without walking up to it.
    wide = F.encode(F.make_valid_utf8(text), "UTF-32")
    return F.when(F.size(spans) > 0, let(wide, masked)).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, in rounds that double the distance covered."""

    def extend(partial: Column, power: Column) -> Column:
        step = F.pow(2, power).cast("int")
        return F.transform(
            partial,
            lambda x, i: F.when(i < step, x).otherwise(combine(partial[i - step], x)),
        )

    powers = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(powers, values.cast("array<int>"), extend)
