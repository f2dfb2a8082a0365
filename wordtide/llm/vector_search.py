"""Approximate maximum inner product search (MIPS) using multi-probe cross-polytope LSH.

Each vector is hashed to one cell per table, and each query probes its most likely cells. The
vectors in a probed cell are ranked exactly. Adjacent cells form a shard, and a query is shuffled
to a shard only once, regardless of how many of its cells it probes.

More tables need fewer probes, but each table stores another copy of the vectors. The trade-off
depends on the data, so it is tuned against brute-force results for a sample of queries: the search
uses the cheapest table count and probe depth that reach the target recall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm import arrays
from wordtide.llm.cross_polytope import CrossPolytopeLSH
from wordtide.operators.skew import LookupTable, join_skewed
from wordtide.session import get_shuffle_partitions
from wordtide.workspace import materialize_with_metrics

_CANDIDATE_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_MAX_BATCH_ELEMENTS = 1 << 21


class SearchConfig(NamedTuple):
    """Search parameters. `recall` is the target recall, measured on `sample_queries` queries."""

    recall: float = 0.97
    sample_queries: int = 128
    min_tables: int = 2
    max_tables: int = 8
    rows_per_cell: int = 512
    rows_per_slice: int = 16384
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Output columns are
    `query_id`, `rank` (1-based), `vec_id` and `score`, the exact double-precision inner product.
    Ties go to the smaller id, and a query never matches its own id. Each query gets `k` rows
    whenever that many candidates exist.

    Rows with a null id are dropped, as are vectors that are null, empty, all zeros or have a null
    or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the greatest vector.
    """
    if (
        k < 1
        or not 0 < config.recall <= 1
        or not 0 < config.min_tables <= config.max_tables
    ):
        raise ValueError(
            "expected k >= 1, 0 < recall <= 1 and 0 < min_tables <= max_tables"
        )
    shape_aggs = {"size": F.count("*"), "width": F.zeroifnull(F.max(F.size("vector")))}
    vectors, vector_metrics = materialize_with_metrics(
        _limit_duplicate_vectors(_prepare_vectors(vectors), k + 1), **shape_aggs
    )
    queries, query_metrics = materialize_with_metrics(
        _prepare_vectors(queries), **shape_aggs
    )
    dimensions = (
        1 << (max(vector_metrics["width"], query_metrics["width"], 1) - 1).bit_length()
    )
    bits = max(3, (vector_metrics["size"] // config.rows_per_cell).bit_length())
    lsh = CrossPolytopeLSH(dimensions, bits, config.max_tables, config.seed)

    sampled_queries = queries.orderBy(F.xxhash64("id")).limit(config.sample_queries)
    sample = _VectorBlock.of(_collect_as_batch(sampled_queries), dimensions)
    ground_truth = _collect_as_batch(_exact_neighbours(vectors, sample, k))
    queries_per_vector = query_metrics["size"] / max(1, vector_metrics["size"])
    num_tables, depth = _tune_probing(
        sample, ground_truth, lsh, queries_per_vector, config
    )
    index = _ShardedIndex(vectors, lsh._replace(tables=num_tables), config)

    complete_count = F.count_if(F.col("rank") == k)
    neighbours, search_metrics = materialize_with_metrics(
        index.search(queries, num_tables, depth, k), answered=complete_count
    )
    if search_metrics["answered"] < query_metrics["size"]:
        # Queries with fewer than k results fall back to probing every cell of one table.
        complete_ids = neighbours.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id")
        )
        fallback_neighbours = index.search(
            queries.join(complete_ids, "id", "left_anti"), 1, 1 << bits, k
        )
        neighbours = _top_k_per_query(neighbours.union(fallback_neighbours), k)
    return neighbours.select("query_id", "rank", "vec_id", "score")


class _VectorBlock(NamedTuple):
    """A dense matrix of row vectors and their `ids`. `largest` is the maximum absolute value."""

    ids: np.ndarray
    matrix: np.ndarray
    largest: float

    @classmethod
    def of(cls, batch: pa.RecordBatch, dimensions: int) -> _VectorBlock:
        values, lengths = arrays.flatten_list_array(batch["vector"])
        matrix = np.zeros((len(lengths), dimensions))
        matrix[np.arange(dimensions) < lengths[:, None]] = values
        return cls(batch["id"].to_numpy(), matrix, float(np.abs(values).max(initial=0)))


class _ShardedIndex:
    """Sharded LSH index. Large shards are salted into slices, with queries replicated to each."""

    def __init__(self, vectors: DataFrame, lsh: CrossPolytopeLSH, config: SearchConfig):
        self._hashing = lsh
        cells_per_shard = max(1, config.rows_per_slice // config.rows_per_cell)
        self._shard_bits = min(lsh.bits, cells_per_shard.bit_length() - 1)
        self._residents = self._routed(vectors, lsh.tables, depth=1)
        num_slices = F.ceil(F.count("*") / config.rows_per_slice).alias("slices")
        large_shards = (
            self._residents.groupBy("shard").agg(num_slices).filter(F.col("slices") > 1)
        )
        self._large = LookupTable(large_shards, ["shard"])

    def search(
        self, queries: DataFrame, num_tables: int, depth: int, k: int
    ) -> DataFrame:
        """Return the top `k` per query, probing `depth` cells in each of the first `num_tables`."""
        num_slices = F.coalesce("slices", F.lit(1))
        salted_vectors = self._large.join(self._residents, "left").withColumns(
            {"slice": F.pmod(F.xxhash64("id"), num_slices), "asks": F.lit(0)}
        )
        replicated_queries = self._large.join(
            self._routed(queries, num_tables, depth), "left"
        ).withColumns(
            {"slice": F.explode(F.sequence(F.lit(0), num_slices - 1)), "asks": F.lit(1)}
        )
        candidates = (
            salted_vectors.unionByName(replicated_queries)
            .drop("slices")
            .repartition(get_shuffle_partitions(queries.sparkSession), "shard", "slice")
            .sortWithinPartitions("shard", "slice", "asks", F.col("cells")[0])
            .mapInArrow(
                partial(_search_slices, dimensions=self._hashing.dimensions, k=k),
                _CANDIDATE_SCHEMA,
            )
        )
        return _top_k_per_query(candidates, k)

    def _routed(self, df: DataFrame, num_tables: int, depth: int) -> DataFrame:
        """Emit each row once per `shard` it probes, with the `cells` probed in that shard."""
        lsh, shard_bits = self._hashing, self._shard_bits

        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, 2 * lsh.dimensions * depth):
                matrix = _VectorBlock.of(batch, lsh.dimensions).matrix
                for table in range(num_tables):
                    probes = np.sort(lsh.probes(matrix, table, depth))
                    cells = table << lsh.bits | probes.ravel()
                    row_indices = arrays.lengths_to_parent_indices(
                        np.full(*probes.shape)
                    )
                    shards = cells >> shard_bits
                    starts, lengths = arrays.find_runs(row_indices, shards)
                    yield (
                        batch.take(row_indices[starts])
                        .append_column("shard", pa.array(shards[starts]))
                        .append_column("cells", arrays.to_list_array(cells, lengths))
                    )

        shard_columns = {
            "shard": F.lit(None).cast("long"),
            "cells": F.lit(None).cast("array<bigint>"),
        }
        return df.mapInArrow(assign_shards, df.withColumns(shard_columns).schema)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return one valid `vector` per `id`, avoiding a shuffle of the vectors if ids are unique."""

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    df = df.select(F.col("vec_id").cast("long"), "embedding").toDF("id", "vector")
    df = df.filter(F.col("id").isNotNull())
    valid_vectors = df.filter(
        F.forall("vector", is_finite) & F.exists("vector", lambda x: x != 0)
    )
    if df.groupBy("id").count().agg(F.max("count")).first()[0] in (None, 1):
        return valid_vectors
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per distinct vector, since larger ids cannot win a tie.

    Duplicates are detected by two 64-bit hashes to avoid shuffling the vectors themselves.
    """
    digests = {f"digest_{seed}": F.xxhash64(F.lit(seed), "vector") for seed in range(2)}
    hashed = vectors.withColumns(digests)
    copy_number = F.row_number().over(Window.partitionBy(*digests).orderBy("id"))
    ranked_ids = hashed.select(
        *digests, F.col("id").alias("last"), copy_number.alias("copy")
    )
    with_cutoff = join_skewed(
        hashed, ranked_ids.filter(F.col("copy") == max_copies), list(digests), "left"
    )
    return with_cutoff.filter(F.col("id") <= F.coalesce("last", "id")).select(
        "id", "vector"
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` per query with their `rank`. Each task shuffles only its local top `k`."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _collect_as_batch(df: DataFrame) -> pa.RecordBatch:
    """Collect a small DataFrame to the driver as a single record batch sorted by `id`."""
    table = df.toArrow().sort_by("id")
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _exact_neighbours(vectors: DataFrame, sample: _VectorBlock, k: int) -> DataFrame:
    """Find the `id` and `vector` of the top `k` for each sampled `query_id` by brute force."""
    dimensions = sample.matrix.shape[1]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_pairs = [(np.arange(len(sample.ids)), slice(0, None))]
        for batch in _split_batches(batches, max(sample.matrix.shape)):
            yield _rank_exactly(
                sample, _VectorBlock.of(batch, dimensions), all_pairs, k
            )

    ground_truth = _top_k_per_query(
        vectors.mapInArrow(score_partition, _CANDIDATE_SCHEMA), k
    ).withColumnRenamed("vec_id", "id")
    return vectors.join(F.broadcast(ground_truth), "id")


def _tune_probing(
    sample: _VectorBlock,
    ground_truth: pa.RecordBatch,
    lsh: CrossPolytopeLSH,
    queries_per_vector: float,
    config: SearchConfig,
) -> tuple[int, int]:
    """Return the cheapest (table count, probe depth) with the target recall on `ground_truth`."""

    def estimate_cost(option: tuple[int, int]) -> float:
        # Ranking one cell for a query costs about as much as shuffling one vector.
        num_tables, depth = option
        return num_tables * (1 + queries_per_vector * depth)

    if not ground_truth.num_rows:
        return config.min_tables, 1
    # Probing every cell always meets the target. Raise the depth limit while that could be cheaper.
    best, max_depth = (config.min_tables, 1 << lsh.bits), 0
    while estimate_cost((config.min_tables, max_depth + 1)) < estimate_cost(best):
        max_depth = max(16, 4 * max_depth)
        required_depths = np.minimum.accumulate(
            _required_probe_depths(sample, ground_truth, lsh, max_depth)
        )
        depths = np.quantile(
            required_depths, config.recall, axis=1, method="higher"
        ).tolist()
        options = enumerate(depths[config.min_tables - 1 :], config.min_tables)
        best = min(
            [best, *(option for option in options if option[1] <= max_depth)],
            key=estimate_cost,
        )
    return best


def _required_probe_depths(
    sample: _VectorBlock,
    ground_truth: pa.RecordBatch,
    lsh: CrossPolytopeLSH,
    depth: int,
) -> np.ndarray:
    """Return the probe depth needed per table and true neighbour, or `depth + 1` if not found."""
    required_depths = np.full((lsh.tables, ground_truth.num_rows), depth + 1)
    query_indices = np.searchsorted(sample.ids, ground_truth["query_id"].to_numpy())
    neighbours = _VectorBlock.of(ground_truth, lsh.dimensions).matrix
    chunk_size = max(1, _MAX_BATCH_ELEMENTS // (2 * lsh.dimensions * depth))
    for table in range(lsh.tables):
        neighbour_cells = lsh.probes(neighbours, table, 1)
        for start in range(0, len(sample.ids), chunk_size):
            neighbour_indices = np.flatnonzero(
                (query_indices >= start) & (query_indices < start + chunk_size)
            )
            probes = lsh.probes(sample.matrix[start : start + chunk_size], table, depth)
            hits, probe_indices = np.nonzero(
                probes[query_indices[neighbour_indices] - start]
                == neighbour_cells[neighbour_indices]
            )
            required_depths[table, neighbour_indices[hits]] = probe_indices + 1
    return required_depths


def _search_slices(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer the vectors of one slice at a time and score its queries as they stream in."""
    current_key = None
    vector_batches = []
    block = None
    for batch in batches:
        shards, slices, is_query = (
            batch[name].to_numpy() for name in ("shard", "slice", "asks")
        )
        for start, length in zip(*arrays.find_runs(shards, slices, is_query)):
            if current_key != (shards[start], slices[start]):
                current_key = (shards[start], slices[start])
                vector_batches = []
                block = None
            rows = batch.slice(start, length)
            if not is_query[start]:
                vector_batches.append(rows)
            elif vector_batches:
                if block is None:
                    vectors = pa.concat_batches(vector_batches)
                    block = _VectorBlock.of(vectors, dimensions)
                    vector_cells = vectors["cells"].flatten()
                for query_batch in _split_batches([rows], max(block.matrix.shape)):
                    cell_matches = _match_probes_to_cells(
                        query_batch["cells"], vector_cells.to_numpy()
                    )
                    yield _rank_exactly(
                        _VectorBlock.of(query_batch, dimensions), block, cell_matches, k
                    )


def _match_probes_to_cells(
    probes: pa.Array, vector_cells: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """For each probed cell, yield its query indices and its slice of the sorted `vector_cells`."""
    cells, lengths = arrays.flatten_list_array(probes)
    query_indices = arrays.lengths_to_parent_indices(lengths)
    for cell in np.unique(cells):
        yield query_indices[cells == cell], slice(
            *np.searchsorted(vector_cells, [cell, cell + 1])
        )


def _rank_exactly(
    queries: _VectorBlock,
    vectors: _VectorBlock,
    cell_matches: Iterable[tuple[np.ndarray, slice]],
    k: int,
) -> pa.RecordBatch:
    """Return each query's top `k`, including ties, among its vector ranges in `cell_matches`.

    Rounding in a matrix product depends on the operand shapes, so it is only used to shortlist
    candidates within a small tolerance. These are rescored by summing left to right, which makes
    the score of each pair deterministic.
    """
    tolerance = 1e-12 * np.abs(queries.matrix).sum(axis=1) * vectors.largest
    # Running top `k` approximate scores per query, with the lowest in column 0.
    top_scores = np.full((len(queries.ids), k), -np.inf)
    shortlist = []
    for query_indices, vector_range in cell_matches:
        approx_scores = queries.matrix[query_indices] @ vectors.matrix[vector_range].T
        is_self_match = queries.ids[query_indices, None] == vectors.ids[vector_range]
        approx_scores[is_self_match] = -np.inf
        top_scores[query_indices] = np.partition(
            np.hstack([top_scores[query_indices], approx_scores]), -k
        )[:, -k:]
        rows, columns = np.nonzero(
            (
                approx_scores
                >= top_scores[query_indices, :1] - tolerance[query_indices, None]
            )
            & ~is_self_match
        )
        shortlist.append(
            (
                query_indices[rows],
                vector_range.start + columns,
                approx_scores[rows, columns],
            )
        )
    rows, columns, approx_scores = map(np.concatenate, zip(*shortlist))
    meets_cutoff = approx_scores >= (top_scores[:, 0] - tolerance)[rows]
    rows = rows[meets_cutoff]
    columns = columns[meets_cutoff]

    scores = np.empty(len(rows))
    chunk_size = max(1, _MAX_BATCH_ELEMENTS // vectors.matrix.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        products = queries.matrix[rows[chunk]] * vectors.matrix[columns[chunk]]
        scores[chunk] = products.cumsum(axis=1)[:, -1]
    return pa.record_batch(
        {"query_id": queries.ids[rows], "vec_id": vectors.ids[columns], "score": scores}
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], elements_per_row: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(1, _MAX_BATCH_ELEMENTS // elements_per_row)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield batch.slice(start, chunk_size)
