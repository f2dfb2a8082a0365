"""Tests that sampled segmentations follow the exact distribution and round-trip losslessly."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from wordtide.llm.segmentation import PieceModel, Sampler, decode_pieces, sample_pieces
from wordtide.llm.tables import vocabulary_file
from wordtide.llm.texts import TextBatch


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary_file("piece_bpe_32k.model"))


def enumerate_segmentations(text, vocab):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in vocab:
            yield from (
                (vocab[text[:end]], *rest)
                for rest in enumerate_segmentations(text[end:], vocab)
            )


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_samples_follow_exact_segmentation_distribution(model, alpha):
    vocab = {
        text: i
        for i, text in enumerate(model.surfaces)
        if text and i > max(model.byte_ids)
    }
    weights = {
        ids: math.exp(alpha * model.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations(" there é".encode(), vocab)
    }
    num_samples = 40_000
    texts = TextBatch.of(pa.array(["there é"] * num_samples))
    ids, counts = Sampler(model, alpha).sample(texts, 1000 * np.arange(num_samples))
    observed = Counter(map(tuple, np.split(ids, np.cumsum(counts)[:-1])))

    assert len(weights) > 20 and set(observed) <= set(weights)
    for segmentation, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[segmentation] - expected) <= 5 * math.sqrt(expected) + 2


def test_round_trip_is_lossless(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random.Random(0), 250_000),
        "a" * 5000,
        " " * 70,
        "<s> <0x41> 𓀀",
    ]
    sampled = sample_pieces(
        with_conflicting_columns(make_documents(spark, texts)), model
    )
    actual = collect_by_id(sampled.withColumn("text", decode_pieces("ids", model)))
    assert [actual[doc_id].text for doc_id in range(len(texts))] == texts
    assert all(row.lossless for row in actual.values())
    assert (actual[0].ids, actual[1].ids) == (None, [])

    processor = SentencePieceProcessor(
        model_file=vocabulary_file("piece_bpe_32k.model")
    )
    for doc_id, text in enumerate(texts):
        if text and not text.startswith(" "):
            assert processor.decode(actual[doc_id].ids) == text


def test_sampling_depends_only_on_key_text_and_seed(spark, model):
    text = prose(random.Random(1), 200)
    docs = make_documents(spark, [text] * 5, [1, 1, 2, None, None])

    def collect_samples(df, **options):
        return {
            (r.doc_id, tuple(r.ids))
            for r in sample_pieces(df, model, **options).collect()
        }

    baseline = collect_samples(docs)
    assert len(baseline) == len({ids for _, ids in baseline}) == 3
    assert collect_samples(docs.coalesce(1)) == baseline
    assert not collect_samples(docs, seed=1) & baseline


def test_decodes_invalid_token_ids_and_encodes_empty_input(spark, model):
    ids = [1, None, -5, 10**6, model.byte_ids[0xFF], model.byte_ids[ord("a")]]
    ids_df = spark.createDataFrame([(ids,)], "ids ARRAY<INT>")
    assert ids_df.select(decode_pieces("ids", model)).first()[0] == "\ufffda"
    assert sample_pieces(make_documents(spark, []), model).collect() == []
