"""Tests for document scoring against reference PPM and unigram models."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    junk,
    lowered_words,
    prose,
    with_conflicting_columns,
)
from wordtide.llm.language_model import score_documents

END_SYMBOL = 256


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.seen[context[start:]][symbol] += 1

    def events(self, text):
        symbols = (END_SYMBOL,) * self.order + (*(text or "").encode(), END_SYMBOL)
        return [
            (symbols[i - self.order : i], symbols[i])
            for i in range(self.order, len(symbols))
        ]

    def probability(self, context, symbol):
        prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: n for s, n in self.seen[context[start:]].items() if s not in excluded
            }
            if counts:
                prob *= counts.get(symbol, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
                if symbol in counts:
                    return prob
                excluded |= set(counts)
        return prob / (257 - len(excluded))

    def score(self, text):
        events = Counter(self.events(text))
        return sum(
            n * math.log10(self.probability(*event)) for event, n in events.items()
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(["abracadabra", "abba"], 2)
    for context, _ in model.events("abrax"):
        assert sum(model.probability(context, s) for s in range(257)) == pytest.approx(
            1
        )


@pytest.mark.parametrize(("order", "head_keys"), [(4, 1 << 19), (5, 50), (1, 0)])
def test_scores_match_reference_models(spark, order, head_keys):
    rng = random.Random(0)
    texts = [prose(rng, rng.randrange(60)) for _ in range(40)]
    texts += [*EDGE_CASE_TEXTS, junk(rng, 20), *EDGE_CASE_TEXTS, prose(rng, 20_000)]
    docs = with_conflicting_columns(make_documents(spark, texts))
    actual = collect_by_id(
        score_documents(docs, F.col("doc_id") % 2 == 0, order, head_keys)
    )

    model = ReferenceModel(texts[1::2], order)
    counts = Counter(
        token for text in texts[1::2] for token in [*lowered_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in enumerate(texts):
        freqs = [counts[token] for token in [*lowered_words(text), None]]
        expected = (
            doc_id,
            doc_id % 2 == 0,
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
        )
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in freqs)
        assert actual[doc_id][:5] == expected
        assert actual[doc_id][5:] == pytest.approx(
            (base_score, model.score(text)), rel=1e-9
        )


def test_byte_probabilities_are_uniform_without_training_data(spark, no_broadcast):
    docs = make_documents(spark, ["ab"] * 3, [1, 1, None])
    rows = score_documents(docs, F.lit(True), head_keys=0).collect()
    assert [row[2:] for row in rows] == [
        (2, 0, 0, 0.0, pytest.approx(-3 * math.log10(257)))
    ] * 3


def test_empty_input_returns_no_scores(spark):
    assert score_documents(make_documents(spark, []), F.lit(False)).collect() == []
