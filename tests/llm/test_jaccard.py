"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    lowered_words,
    prose,
    with_conflicting_columns,
)
from wordtide.llm.jaccard import jaccard_components
from wordtide.llm.postings import RoutingConfig


def brute_force_components(texts, width, percent):
    shingles = []
    for words in map(lowered_words, texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({tuple(words[start : start + width]) for start in starts})
    components, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            degrees[a] += 1
            degrees[b] += 1
            low, high = sorted((components[a], components[b]))
            components = [low if label == high else label for label in components]
    return list(zip(range(len(texts)), map(len, shingles), components, degrees))


def make_near_duplicate_texts():
    rng = random.Random(1)
    footer = prose(rng, 40)
    texts = [f"{prose(rng, rng.randrange(1, 90))} {footer}" for _ in range(60)]
    for num_words, cluster_size in ((30, 6), (120, 70), (400, 12)):
        original = prose(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(5))
            for _ in range(cluster_size)
        ]
    revision = prose(rng, 100)
    texts += [revision := apply_random_edits(rng, revision, 1) for _ in range(25)]
    long_text = prose(rng, 60_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        "x " * 5000,
        "x x x x x x",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "tuning"),
    [
        (4, 85, {}),
        (
            5,
            80,
            {"tile_rows": 16, "routing": RoutingConfig(50_000, 2, 3, 100, fan_out=3)},
        ),
        (1, 50, {"tile_rows": 40, "routing": RoutingConfig(1 << 20, 1, 2)}),
    ],
)
def test_components_and_degrees_match_brute_force(spark, width, percent, tuning):
    texts = make_near_duplicate_texts()
    docs = with_conflicting_columns(make_documents(spark, texts))
    actual = jaccard_components(docs, width, percent / 100, **tuning)
    assert sorted(map(tuple, actual.collect())) == brute_force_components(
        texts, width, percent
    )


def test_similarity_threshold_is_inclusive(spark, no_broadcast):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    actual = jaccard_components(
        make_documents(spark, texts), shingle_words=1, threshold=0.85
    )
    assert sorted(map(tuple, actual.collect())) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 16, 2, 0),
    ]


def test_templated_documents_form_direct_transitive_or_singleton_components(spark):
    def fill_template(prefix, num_slots):
        words = [f"{prefix}{i}" for i in range(40)]
        return [
            " ".join(words + [f"{prefix}{n}-{k}" for k in range(num_slots)])
            for n in range(5)
        ]

    texts = [
        *fill_template("a", 3),
        *fill_template("b", 4),
        *fill_template("c", 4),
        *fill_template("c", 0)[:1],
    ]
    actual = sorted(
        map(tuple, jaccard_components(make_documents(spark, texts), 1, 0.85).collect())
    )
    assert actual == brute_force_components(texts, 1, 85)
    assert [row[2:] for row in actual[4::5]] == [(0, 4), (9, 0), (10, 1)]


def test_deduplicates_by_id_and_drops_null_ids(spark):
    docs = make_documents(
        spark, ["a b", "a b", "a", "A B", "a b"], [7, 7, 7, -(2**63), None]
    )
    actual = sorted(map(tuple, jaccard_components(docs).collect()))
    assert actual == [(-(2**63), 1, -(2**63), 1), (7, 1, -(2**63), 1)]


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(make_documents(spark, [])).collect() == []
