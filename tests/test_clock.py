"""Tests for batch times, time spans and sliding windows."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.samples import MIDNIGHT_MS, from_epoch_ms, make_df, make_line, collect_sorted
from wordtide.functions.clock import (
    SlidingWindow,
    Span,
    batch_end,
    floor_div,
    utc_day,
    utc_hour,
)
from wordtide.operators.windows import reduce_by_window
from wordtide.operators.words import explode_batch_words, with_unit_weight


def test_batch_end_is_exclusive(spark):
    cases = {-2000.001: -2000, -0.001: 0, 0: 2000, 1999.999: 2000, 2000: 4000}
    times = make_df(spark, "time TIMESTAMP", ([from_epoch_ms(ms)] for ms in cases))
    assert collect_sorted(times.select(batch_end("time", 2000))) == [
        (end,) for end in cases.values()
    ]


def test_floor_div_is_exact_beyond_double_precision(spark):
    values = [-26, -1, 24, 2**62 + 24]
    numbers = make_df(spark, "n BIGINT", ([value] for value in values))
    assert collect_sorted(numbers.select(floor_div(F.col("n"), 25))) == [
        (n // 25,) for n in values
    ]


def test_day_and_hour_are_in_utc(spark):
    times = make_df(
        spark,
        "time TIMESTAMP",
        [
            [from_epoch_ms(MIDNIGHT_MS - 1)],
            [from_epoch_ms(MIDNIGHT_MS)],
            [from_epoch_ms(-1)],
        ],
    )
    assert collect_sorted(times.select(utc_day("time"), utc_hour("time"))) == [
        (date(1969, 12, 31), 23),
        (date(2025, 2, 28), 23),
        (date(2025, 3, 1), 0),
    ]


def test_span_operations_handle_empty_spans():
    assert not Span.of(None, None)
    assert not Span().widened(5, 5)
    assert not Span().overlaps(Span(-5, 5))
    assert Span.covering([Span(), Span(3, 4), Span(8, 8)]) == Span(3, 8)


@pytest.mark.parametrize("length, slide", [(4, 2), (2, 2), (6, 4), (2, 6), (10, 1)])
def test_windows_aggregate_rows_within_bounds(spark, length, slide):
    times = range(-7, 15)
    window = SlidingWindow(length, slide)
    lines = make_df(spark, "socket_lines", (make_line(ms, ms, "a") for ms in times))
    words = with_unit_weight(explode_batch_words(lines, window.pane_ms))
    expected = Counter(
        end for ms in times for end in range(-24, 36, slide) if end - length <= ms < end
    )
    assert collect_sorted(reduce_by_window(words, window, [])) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("length, slide", [(3000, 2000), (4000, 1000), (0, 2000)])
def test_rejects_windows_incompatible_with_batch_interval(length, slide):
    with pytest.raises(ValueError):
        SlidingWindow(length, slide).require_multiple_of(2000)
