"""Tests for tokenization against the reference tokenizer and for sequence packing bounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from wordtide.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_sequences,
    plan_layouts,
)
from wordtide.llm.tables import vocabulary_file
from wordtide.llm.token_pieces import tokenize_pieces


def sequence_sizes(rows):
    """Return the size of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return list(sizes.values())


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, vocabulary):
    rng = random.Random(0)
    alphabet = [
        *"aZs'.,!*|<>9 \n",
        "\u0301",
        "Σ",
        "İ",
        "<|endoftext|>",
        "'ll",
        "\u00a0",
        "😀",
    ]
    texts = [*EDGE_CASE_TEXTS, prose(rng, 30_000), "a " * 63, "a " * 64]
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    path = vocabulary_file(vocabulary)
    actual = tokenize_pieces(
        with_conflicting_columns(make_documents(spark, texts)), path, 64, end_id=0
    )

    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            chunk = ids[start : start + 64]
            expected.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    assert sorted(map(tuple, actual.collect())) == expected


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 20), st.integers(0, 5), max_size=4),
    st.integers(0, 40),
)
def test_subset_sum_is_optimal(available, capacity):
    choices = product(
        *(range(0, length * n + 1, length) for length, n in available.items())
    )
    subset = solve_subset_sum(available, capacity)
    assert subset <= Counter(available)
    assert sum(subset.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def test_layout_count_is_bounded_for_large_corpus():
    counts = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    layouts = list(plan_layouts(counts, 2048))
    total_tokens = sum(length * count for length, count in counts.items())
    assert len(layouts) < 3 * 2048
    assert (
        sum(sum(layout.elements()) * repeats for layout, repeats in layouts)
        == total_tokens
    )
    assert sum(repeats for _, repeats in layouts) < 1.001 * total_tokens / 2048


def test_avoids_padding_left_by_greedy_longest_first_packing():
    assert sum(repeats for _, repeats in plan_layouts({3: 200, 2: 400}, 7)) == 200


def test_packs_all_pieces_densely_without_overlap(spark):
    rng = random.Random(2)
    lengths = [min(100, int(rng.lognormvariate(3.3, 1)) + 1) for _ in range(3000)]
    rows = [(i % 50 or None, length) for i, length in enumerate(lengths)]
    pieces = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id BIGINT, length BIGINT")
    )
    packed = pack_sequences(pieces, 100).collect()

    assert Counter((row.doc_id, row.length) for row in packed) == Counter(rows)
    sizes = sequence_sizes(packed)
    assert max(sizes) <= 100 and len(sizes) <= 1.005 * sum(lengths) / 100 + 1
    assert Counter(pack_sequences(pieces.repartition(5), 100).collect()) == Counter(
        packed
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = make_documents(spark, [prose(random.Random(n), n) for n in range(40)])
    pieces = tokenize_pieces(docs, vocabulary_file("word_bpe_49k.json"), 32, end_id=0)
    packed = pack_sequences(pieces, 32)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in packed.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert (row.offset, row.doc_id) in sequence.pieces


def test_handles_invalid_lengths_and_empty_input(spark):
    pieces = spark.createDataFrame([(None,), (0,), (11,), (10,)], "length INT")
    expected = {(None, None, None), (0, None, None), (11, None, None), (10, 0, 0)}
    assert set(map(tuple, pack_sequences(pieces, 10).collect())) == expected
    empty = tokenize_pieces(
        make_documents(spark, []), vocabulary_file("word_bpe_49k.json"), 8, 0
    )
    assert pack_sequences(empty, 8).collect() == []
