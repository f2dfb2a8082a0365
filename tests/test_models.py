"""Tests for trained models, evaluated on held-out data."""

from __future__ import annotations

import random

import pytest
from tests.samples import make_df, make_line, collect_sorted
from wordtide.batch.suggestions import is_held_out, learn_suggestions, score_suggestions
from wordtide.plans.sql_parts import LINE_WORDS, IN_BLOCKLIST, batch_end_sql
from wordtide.sinks.parts import PartFolder
from wordtide.sources.tables import read_table

FREQUENT_WORDS_SQL = f"""
WITH {LINE_WORDS}
SELECT word, count(*) AS count, {IN_BLOCKLIST} AS listed, strlen(word) % 3 = 0 AS held_out
FROM line_words WHERE word <> '' GROUP BY word HAVING count(*) >= 5
"""

WORDS_PER_MINUTE_SQL = f"""
WITH {LINE_WORDS}
SELECT {batch_end_sql("received_at", 60_000)} AS batch_ms, count(*) AS words
FROM line_words WHERE word <> '' GROUP BY ALL
"""


def collect_scores(df):
    return dict(collect_sorted(df.select("word", "score")))


def test_held_out_labels_do_not_leak_and_saved_model_reproduces_scores(
    spark, awkward_dir, tmp_path
):
    lines = read_table(spark, awkward_dir, "socket_lines")
    blocklist = make_df(
        spark, "blocklist", [("!", True), ("w3", True), ("chain4", True)]
    )
    with_holdout = learn_suggestions(lines, blocklist, f"{tmp_path}/with")
    assert with_holdout.filter("held_out AND listed").count() == 1

    without_holdout = learn_suggestions(
        lines, blocklist.filter(~is_held_out()), f"{tmp_path}/without"
    )
    assert collect_scores(without_holdout) == pytest.approx(
        collect_scores(with_holdout)
    )
    assert PartFolder(spark, f"{tmp_path}/without/quality").read().first().auc is None
    rescored = score_suggestions(lines, blocklist, f"{tmp_path}/with")
    assert collect_scores(rescored) == pytest.approx(collect_scores(with_holdout))


def make_topic_lines(spark, num_lines, seed):
    """Generate lines across three topics, each half topic-specific words and half shared words."""
    rng = random.Random(seed)
    rows = []
    for line_id in range(num_lines):
        topic = rng.choice("xyz")
        words = [f"{prefix}{rng.randrange(20)}" for prefix in [topic, "common"] * 3]
        rows.append(make_line(line_id, 50 * line_id, ",".join(words), feed=topic))
    return make_df(
        spark,
        "socket_lines",
        [*rows, make_line(-1, 0, None, None), make_line(-2, 0, ",,", None)],
    )
