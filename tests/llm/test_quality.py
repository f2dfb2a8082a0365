"""Tests for the quality classifier on held-out data and quality rules against reference counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_id,
    make_documents,
    junk,
    prose,
    with_conflicting_columns,
)
from wordtide.llm.boosting import fit_forest
from wordtide.llm.quality_classifier import (
    STATISTICS,
    fit_quality_classifier,
    quality_score,
    text_statistics,
)
from wordtide.llm.quality_rules import apply_quality_rules, fit_log_ratios
from wordtide.llm.texts import TextBatch

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def make_mixed_quality_texts():
    """Generate synthetic documents in which every fourth text is low quality."""
    rng = random.Random(0)
    return [(prose if n % 4 else junk)(rng, rng.randrange(30, 200)) for n in range(400)]


def reference_statistics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeats = {
        i + step
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for step in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeats),
        "base_failed": len(words) < 10 or 100 * len(repeats) > 20 * len(words),
    }


def test_forest_learns_interaction_and_matches_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(4000, 3))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.3)).astype(int)
    forest = fit_forest(samples[:3000], labels[:3000])
    assert ((forest.predict(samples[3000:]) > 0.5) == labels[3000:]).mean() > 0.96

    for sample in samples[:20]:
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert forest.predict(sample[None])[0] == pytest.approx(
            1 / (1 + math.exp(-margin))
        )


def test_text_statistics_are_independent_of_batching():
    texts = ["a b a b\na b a b", *EDGE_CASE_TEXTS, "b a b."]
    batched = text_statistics(TextBatch.of(pa.array(texts)))
    unbatched = [
        text_statistics(TextBatch.of(pa.array([text], pa.string())))[0]
        for text in texts
    ]
    assert (batched == unbatched).all()
    first_stats = dict(zip(STATISTICS, batched[0], strict=True))
    assert (first_stats["words"], first_stats["repeated_word_share"]) == (8, 0.75)
    assert first_stats["repeated_line_share"] == 0.5


def test_classifies_held_out_documents_correctly(spark):
    texts = [
        *make_mixed_quality_texts(),
        prose(random.Random(1), 400_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 0),
    ]
    forest = fit_quality_classifier(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_rows=150
    )
    actual = collect_by_id(docs.withColumn("score", quality_score("text", forest)))

    assert forest.examples == 150
    assert all((actual[n].score >= 0.7) == (n % 4 > 0) for n in range(200, 400))
    assert actual[400].score >= 0.7 and actual[401].score == actual[402].score
    assert all(0 <= row.score <= 1 for row in actual.values())


def test_score_defaults_to_one_half_without_labels(spark):
    forest = fit_quality_classifier(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    docs = make_documents(spark, ["a", "a", None], [1, 1, None])
    assert docs.select(quality_score("text", forest)).collect() == [(0.5,)] * 3


def test_rule_statistics_match_reference(spark):
    rng = random.Random(2)
    parts = [
        "a",
        "b",
        "a ",
        "b ",
        "😀 ",
        "#<",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\u00a0",
        " ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 6,
        "x " * 100_000,
        prose(rng, 50_000, vocabulary=30),
    ]
    result = apply_quality_rules(
        with_conflicting_columns(make_documents(spark, texts)), [0]
    )
    actual = collect_by_id(result)
    for doc_id, text in enumerate(texts):
        expected = reference_statistics(text or "")
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert actual[doc_id].kept != expected["base_failed"]
    assert not corpora.uses_python_udf(result)


def test_log_ratio_keeps_unseen_prose_and_rejects_low_quality_text(spark):
    docs = make_documents(spark, make_mixed_quality_texts())
    log_ratios = fit_log_ratios(docs.filter("doc_id < 200 AND doc_id % 4 > 0"), docs)
    actual = collect_by_id(apply_quality_rules(docs, log_ratios))
    assert [actual[n].kept for n in range(400)] == [n % 4 > 0 for n in range(400)]


def test_log_ratio_matches_smoothed_multinomials(spark):
    trusted = make_documents(spark, ["a b"] * 10)
    raw = make_documents(spark, ["a b"] * 10 + ["a c"] * 30)
    result = apply_quality_rules(
        make_documents(spark, ["a c"]), fit_log_ratios(trusted, raw)
    )
    # "a" has the same relative frequency in both corpora. "c" and "a c" each have an expected
    # count of 7.5 in the trusted corpus but never occur there.
    assert result.first().log_ratio == pytest.approx(
        2 * math.log(5 / 12.5) / 43, abs=1e-4
    )


def test_only_base_rules_apply_without_trusted_text(spark):
    empty = make_documents(spark, [])
    docs = make_documents(spark, make_mixed_quality_texts()[:3], [1, 1, None])
    assert not any(fit_log_ratios(empty, empty))
    result = apply_quality_rules(docs, fit_log_ratios(empty, docs))
    assert [row.kept for row in result.collect()] == [True] * 3
    assert apply_quality_rules(empty, [0]).collect() == []
