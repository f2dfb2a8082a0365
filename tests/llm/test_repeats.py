"""Tests for the run-length index and substring deduplication against brute-force search."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from wordtide.llm.postings import RoutingConfig
from wordtide.llm.repeats import PAGE_BYTES, remove_byte_spans, remove_repeats
from wordtide.llm.run_index import RunIndex, suffix_array


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 257]), min_size=1, max_size=30),
    st.integers(1, 5),
)
def test_matching_statistics_agree_with_naive_suffix_sort(symbols, repeats):
    text = [*symbols * repeats, 0]
    suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
    index = RunIndex.of(np.array(text[:-1]))
    assert suffix_array(index.text).tolist() == suffix_order
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        text[i - 1] for i in suffix_order
    ]

    lcp_prev = [0] * len(text)
    lcp_next = [0] * len(text)
    for left, right in zip(suffix_order, suffix_order[1:]):
        lcp_prev[right] = lcp_next[left] = len(
            commonprefix([text[left:], text[right:]])
        )
    assert [lcp.tolist() for lcp in index.matching_statistics()] == [
        lcp_prev[:-1],
        lcp_next[:-1],
    ]


def brute_force_repeated_spans(texts, width):
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[i : i + width] for c in contents for i in range(len(c) - width + 1)
    )
    for content in contents:
        spans = []
        for start in range(len(content) - width + 1):
            if counts[content[start : start + width]] > 1:
                if spans and start <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], start + width)
                else:
                    spans.append((start, start + width))
        bounds = [0, *(bound for span in spans for bound in span), len(content)]
        yield spans, b"".join(content[a:b] for a, b in zip(bounds[::2], bounds[1::2]))


def make_repetitive_texts(width):
    rng = random.Random(width)

    def random_text(size):
        return "".join(rng.choices("abcdefgh", k=size))

    passage = prose(rng, 90)
    original = prose(rng, 400)
    long_text = random_text(3 * PAGE_BYTES)
    texts = [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(40)]
    texts += [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(30)]
    texts += [
        long_text,
        long_text[1000 : 2 * PAGE_BYTES + 7],
        "z" * (2 * PAGE_BYTES + 500),
    ]
    texts += ["y" * width, "x" * (width + 1), "é" * (width // 2 + 1)]
    for size in (width - 1, width, width + 1):
        cross_doc = random_text(size)
        within_doc = random_text(size)
        texts += [f"1{cross_doc}2", f"3{cross_doc}4", f"{within_doc}-{within_doc}"]
    for period in (3, 17, width // 3, width - 1):
        for extra in (period - 1, period):
            texts.append(f"<{(random_text(period) * (width + 2))[: width + extra]}>")
    window = random_text(width)
    return [
        *texts,
        window,
        window[: width // 2],
        window[width // 2 :],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    ("width", "tuning"),
    [
        (400, {}),
        (
            200,
            {
                "shard_bytes": 3000,
                "routing": RoutingConfig(50_000, 2, 2, 50, fan_out=3),
            },
        ),
        (20, {"shard_bytes": 20_000}),
    ],
)
def test_removed_spans_match_brute_force(spark, width, tuning):
    texts = make_repetitive_texts(width)
    actual = collect_by_id(
        remove_repeats(
            with_conflicting_columns(make_documents(spark, texts)), width, **tuning
        )
    )
    for doc_id, expected in enumerate(brute_force_repeated_spans(texts, width)):
        assert (
            list(map(tuple, actual[doc_id].removed)),
            actual[doc_id].kept,
        ) == expected
    assert actual[0].home == "extra"


def test_handles_split_multibyte_characters_and_duplicate_or_null_ids(
    spark, no_broadcast
):
    # In UTF-8, the two accented letters share their first byte, and U+20AC and U+30AC share their
    # last two bytes.
    texts = [
        "a€ shared é",
        "b₂ shared è",
        "cガ shared 😀",
        "alone here",
        "alone here",
        None,
    ]
    annotated = remove_repeats(make_documents(spark, texts, [1, 2, 3, 4, 4, None]), 8)
    actual = annotated.select(
        "doc_id", remove_byte_spans(F.col("text"), F.col("removed"))
    ).collect()
    expected = [
        (1, "a"),
        (2, "b₂"),
        (3, "c😀"),
        (4, "alone here"),
        (4, "alone here"),
        (None, None),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_removes_repeats_per_row_with_duplicate_or_null_ids(spark):
    texts = [
        "zz:a passage",
        "clean and unique",
        "a passage!",
        "(a passage)",
        "no id either",
        None,
    ]
    docs = make_documents(spark, texts, [1, 1, 1, None, None, 1])
    actual = {row.text: row.kept for row in remove_repeats(docs, 8).collect()}
    expected = [b"zz:", b"clean and unique", b"!", b"()", b"no id either", b""]
    assert actual == dict(zip(texts, expected))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
