"""Tests for nearest neighbour search, compared against brute-force results."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from wordtide.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from wordtide.llm.vector_search import SearchConfig, nearest_neighbours

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def brute_force_neighbours(matrix, query_id, k):
    scores = (matrix.astype(float) * matrix[query_id]).cumsum(axis=1)[:, -1]
    ranked_ids = sorted(
        set(range(len(matrix))) - {query_id}, key=lambda i: (-scores[i], i)
    )
    return ranked_ids[:k], scores


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array([[(-1) ** (a & b).bit_count() for b in range(16)] for a in range(16)])
        / 4
    )
    vectors = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(hadamard_transform(vectors), vectors @ matrix)


def test_probe_sequence_is_prefix_stable_and_covers_all_cells():
    lsh = CrossPolytopeLSH(dimensions=8, bits=6, tables=1, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 8))
    all_probes = lsh.probes(vectors, 0, 64)
    assert (np.sort(all_probes) == np.arange(64)).all()
    for depth in (1, 5):
        assert (lsh.probes(3 * vectors, 0, depth) == all_probes[:, :depth]).all()


@pytest.mark.parametrize("shape", ["uniform", "uneven lengths", "one crowd"])
def test_recall_is_high_and_scores_are_exact(spark, shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24))
    if shape == "uneven lengths":
        matrix *= rng.lognormal(size=(3000, 1))
    if shape == "one crowd":
        matrix[:500] = matrix[0]
        matrix[500:1000] = matrix[0] + rng.normal(size=(500, 24)) / 100
    matrix = matrix.astype(np.float32)
    vectors = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    )
    config = SearchConfig(sample_queries=40, rows_per_cell=64, rows_per_slice=200)
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 10, config
    ).collect()

    hits = 0
    for query_id in range(0, 3000, 20):
        expected_ids, scores = brute_force_neighbours(matrix, query_id, 10)
        rows = sorted(
            (row for row in neighbours if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == [scores[row.vec_id] for row in rows]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len({row.vec_id for row in rows} & set(expected_ids))
    assert hits / len(neighbours) >= 0.9


def test_duplicates_and_tied_scores_are_ranked_by_ascending_id(spark, no_broadcast):
    matrix = np.random.default_rng(2).integers(1, 3, size=(300, 3)).astype(np.float32)
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    config = SearchConfig(recall=1, rows_per_cell=4, rows_per_slice=16)
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 5, config
    ).collect()
    assert sorted(row[:3] for row in neighbours) == [
        (query_id, rank, neighbour_id)
        for query_id in range(0, 300, 20)
        for rank, neighbour_id in enumerate(
            brute_force_neighbours(matrix, query_id, 5)[0], 1
        )
    ]


def test_query_far_from_populated_cells_returns_k_neighbours(spark):
    matrix = (1 + np.random.default_rng(3).normal(size=(200, 16)) / 1000).astype(
        np.float32
    )
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    queries = vectors.union(spark.createDataFrame([(200, [-1.0] * 16)], SCHEMA))
    neighbours = nearest_neighbours(
        vectors, queries, 3, SearchConfig(rows_per_cell=4)
    ).collect()
    assert len(neighbours) == 3 * 201
    expected_ids, _ = brute_force_neighbours(
        np.vstack([matrix, np.full(16, -1.0)]), 200, 3
    )
    assert [
        row.vec_id for row in sorted(neighbours) if row.query_id == 200
    ] == expected_ids


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [0.5]),
        (3, [0.5, 2.0]),
        (3, [0.5, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    vectors = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])], SCHEMA
    )
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(map(tuple, neighbours.collect())) == [
        (0, 1, 2, 0.5),
        (0, 2, 3, 0.5),
        (0, 3, 1, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty_df, empty_df, 3).collect() == []
