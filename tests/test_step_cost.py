"""Tests that a micro-batch's cost depends on its own input, not on the job's history."""

from __future__ import annotations

import pytest

from tests.comparing import count_input_rows
from tests.samples import make_line, collect_sorted
from wordtide.functions.clock import SlidingWindow
from wordtide.operators.state import halving_score
from wordtide.sinks.parts import PartFolder
from wordtide.sources.lines import LineTable
from wordtide.streaming import counting, filtering, topics, totals, trends

FIRST, LAST = 2000, 3_600_000


@pytest.fixture
def hour_and_stragglers(inbox):
    """An hour of lines, then a micro-batch with one late line each for the first and last batch."""
    inbox.add(*(make_line(n, 2000 * n, f"a,!,w{n}") for n in range(1800)))
    inbox.add(make_line(-1, FIRST - 1, "old"), make_line(-2, LAST - 1, "new"))
    return LineTable(inbox.path, files_per_batch=1)


@pytest.mark.parametrize(
    "job, settings, redone",
    [
        (counting.count_per_batch, {}, {FIRST, LAST}),
        (counting.count_per_window, {}, {FIRST, 4000, LAST, LAST + 2000}),
        (
            trends.rank_top_words,
            {"window": SlidingWindow()},
            {FIRST, 4000, LAST, LAST + 2000},
        ),
        (trends.spot_trends, {"min_count": 1, "interval_ms": 2000}, {4000, LAST}),
        (
            filtering.alert_on_blocked_share,
            {"window": SlidingWindow(), "min_words": 1},
            {FIRST, 4000, LAST, LAST + 2000},
        ),
    ],
)
def test_late_data_reemits_only_affected_batches(
    spark, hour_and_stragglers, job, settings, redone
):
    previews = []
    job(spark, hour_and_stragglers, show=previews.append, **settings).wait()
    assert {row[0] for row in collect_sorted(previews[1])} == redone


def test_late_data_rewrites_only_affected_word_sessions(spark, hour_and_stragglers):
    job = totals.track_spells(spark, hour_and_stragglers).wait()
    written_df = PartFolder(spark, job.path("spells")).read_latest()
    assert collect_sorted(written_df) == [
        ("new", LAST, LAST, 1),
        ("old", FIRST, FIRST, 1),
    ]


@pytest.mark.parametrize("late_ms, refolded", [(100 * 60_000, []), (0, [2])])
def test_late_data_recomputes_state_only_for_affected_words(
    spark, inbox, monkeypatch, late_ms, refolded
):
    distinct_word_counts = []
    original_advance = totals.advance

    def advance_spy(states, counts, span, *args):
        if span:
            distinct_word_counts.append(counts.select("word").distinct().count())
        return original_advance(states, counts, span, *args)

    monkeypatch.setattr(totals, "advance", advance_spy)
    inbox.add(*(make_line(n, 60_000 * n, f"a,w{n}") for n in range(103))).add(
        make_line(-1, late_ms, "a,b")
    )
    totals.run_state_function(spark, LineTable(inbox.path, 1), halving_score()).wait()
    assert distinct_word_counts == [101, *refolded]


def test_preview_does_not_reread_newly_written_totals(spark, inbox):
    inbox.add(*(make_line(n, n, f"a{n},b{n}") for n in range(1000)))
    job = totals.keep_totals(spark, LineTable(inbox.path)).wait()
    assert count_input_rows(job) // 1000 == 2
