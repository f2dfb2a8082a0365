"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.comparing import query_duckdb
from tests.samples import from_epoch_ms, make_df, make_line, collect_sorted
from wordtide.operators.arrivals import delay_quantiles
from wordtide.operators.sketches import CountMinSketch
from wordtide.plans import estimates
from wordtide.plans.sql_parts import LINE_WORDS, RECORD_WORDS, window_ends_sql
from wordtide.plans.totals import RUNNING_WORD_COUNT_SQL
from wordtide.sources.lines import LineTable
from wordtide.streaming.estimates import estimate_vocabulary, track_frequent_words

VOCABULARY_PER_WINDOW_SQL = f"""
WITH {LINE_WORDS}
SELECT batch_ms, count(*) AS words, count(DISTINCT word) AS different
FROM (SELECT {window_ends_sql("received_at", 600_000, 60_000)} AS batch_ms, word FROM line_words)
GROUP BY batch_ms ORDER BY batch_ms
"""


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in query_duckdb(data_dir, sql).to_pylist()]


def assert_vocabulary_is_close(result, data_dir):
    for actual, expected in zip(
        collect_sorted(result),
        query_exact_rows(data_dir, VOCABULARY_PER_WINDOW_SQL),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert abs(actual[2] - expected[2]) <= max(2, 0.05 * expected[2])


def test_approx_distinct_words_is_within_five_percent(spark, data_dir):
    assert_vocabulary_is_close(
        estimates.approx_distinct_words(spark, data_dir), data_dir
    )


def test_per_minute_sketches_merge_across_micro_batches(spark, awkward_dir):
    source = LineTable(f"{awkward_dir}/socket_lines.parquet", files_per_batch=1)
    assert_vocabulary_is_close(estimate_vocabulary(spark, source).result(), awkward_dir)


def test_finds_all_heavy_hitters_and_excludes_infrequent_words(spark, data_dir):
    counts = dict(query_exact_rows(data_dir, RUNNING_WORD_COUNT_SQL))
    total = sum(counts.values())
    heavy_hitters = collect_sorted(estimates.approx_heavy_words(spark, data_dir))
    assert {word for word, n in counts.items() if n >= 0.005 * total} <= {
        r[0] for r in heavy_hitters
    }
    for word, estimate, reported_total in heavy_hitters:
        assert reported_total == total and counts[word] >= 0.004 * total
        assert abs(estimate - counts[word]) <= 0.001 * total


def test_small_summary_finds_heavy_hitter_spread_across_batches(spark, inbox):
    batches = [
        ["thin"] * 12 + [f"{n}-{k}" for k in range(9) for _ in range(k)]
        for n in range(4)
    ]
    for line_id, words in enumerate(batches):
        inbox.add(make_line(line_id, 0, ",".join(words)))
    source = LineTable(inbox.path, files_per_batch=1)
    job = track_frequent_words(spark, source, share=0.25, counters=5).wait()
    counts = Counter(word for words in batches for word in words)
    estimates_by_word = {
        word: estimate for word, estimate, _ in collect_sorted(job.output())
    }
    assert 0 <= counts["thin"] - estimates_by_word["thin"] <= counts.total() / 6
    assert job.output("summary").count() <= 6


def test_word_lookup_never_underestimates_and_stays_within_error_bound(spark, data_dir):
    topic_word_pairs = query_exact_rows(
        data_dir, f"WITH {RECORD_WORDS} SELECT topic, word FROM record_words"
    )
    counts = Counter(topic_word_pairs)
    totals = Counter(topic for topic, _ in topic_word_pairs)
    lookup_words = query_exact_rows(
        data_dir, "SELECT DISTINCT word FROM blocklist WHERE word IS NOT NULL"
    )
    actual = collect_sorted(estimates.approx_word_lookup(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (t, word) for t in totals for (word,) in lookup_words
    )
    for topic, word, estimate, topic_total in actual:
        assert topic_total == totals[topic]
        assert 0 <= estimate - counts[topic, word] <= math.ceil(0.0001 * topic_total)


def test_count_min_sketch_never_underestimates_with_hash_collisions(spark):
    words = make_df(
        spark, "key STRING, word STRING", (("k", f"w{n % 200}") for n in range(1000))
    )
    sketch = CountMinSketch(width=32, depth=3)
    cells = sketch.summarise(words, "key")
    actual = sketch.estimate(cells, "key", words.select("word").distinct()).collect()
    assert cells.count() <= 96
    assert len(actual) == 200 and all(5 <= row.estimate < 100 for row in actual)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """SELECT feed, list(epoch_us(received_at) - epoch_us(sent_at)) FROM socket_lines
        WHERE feed IS NOT NULL AND sent_at IS NOT NULL GROUP BY feed ORDER BY feed"""
    actual = collect_sorted(estimates.approx_delay_quantiles(spark, data_dir))
    for (feed, row_count, *values), expected in zip(
        actual, query_exact_rows(data_dir, sql), strict=True
    ):
        delays = expected[1]
        assert (feed, row_count) == (expected[0], len(delays)) and values == sorted(
            values
        )
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            assert value in delays
            assert (
                sum(delay < value for delay in delays) <= (quantile + 0.005) * row_count
            )
            assert (
                sum(delay <= value for delay in delays)
                >= (quantile - 0.005) * row_count
            )


def test_very_large_delay_keeps_full_precision(spark):
    lines = make_df(
        spark,
        "socket_lines",
        [(1, "f", from_epoch_ms(-(10**13)), from_epoch_ms(0.001), "a")],
    )
    assert collect_sorted(delay_quantiles(lines)) == [("f", 1, *[10**16 + 1] * 3)]
