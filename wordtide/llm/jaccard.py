"""Exact Jaccard similarity self-join on word shingles, using a blocked sparse matrix product.

If `A` is the document-by-shingle incidence matrix, `A @ A.T` contains every intersection size.
Only the blocks of that product that can contain a similar pair are computed:

1. Drop columns with a single entry, and merge identical columns into one weighted column.
2. A set of size `n` needs an overlap of `ceil(threshold * n)`, so drop rows with less remaining
   weight. Merge rows with the same size and remaining columns, such as duplicates and filled-in
   templates.
3. Apply prefix filtering. With columns in ascending frequency order, the suffix starting at the
   first column shared by two similar rows has at least that much weight in both. Send each row to
   the blocks of its prefix columns. A block groups the columns with the same value in
   `SharedPostings.homes`, so a cluster of near-duplicates spans very few blocks.
4. Split large blocks into tiles. Each tile accumulates overlaps, keeps the pairs that meet the
   threshold for their sizes, and returns a spanning forest and link counts instead of the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm import arrays
from wordtide.llm.frames import Corpus
from wordtide.llm.postings import (
    PostingSpec,
    RoutingConfig,
    SharedPostings,
    map_shared_postings,
)
from wordtide.llm.texts import TextBatch, hash_slices
from wordtide.operators.components import connected_components
from wordtide.operators.skew import join_skewed
from wordtide.session import get_shuffle_partitions
from wordtide.workspace import materialize

_ROW_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, set_key BIGINT, alike BOOLEAN,"
    " columns ARRAY<BIGINT>, weights ARRAY<BIGINT>, blocks ARRAY<BIGINT>"
)
_SET_KEY_COLUMNS = ["set_key", "n_shingles"]
_TILE_KEY_COLUMNS = ["block", "low_slice", "high_slice"]
_ENTRIES_PER_TILE_ROW = 512
# A column with more entries than this in a tile is cheaper to multiply in dense form.
_SPARSE_ENTRIES = 8
_DENSE_COLUMNS = 512


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    tile_rows: int = 1024,
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links`.

    Each document is represented by its distinct shingles of `shingle_words` words, compared by
    64-bit hash after ASCII lowercasing. A shorter text forms a single shingle. Two documents are
    linked if their Jaccard similarity is at least `threshold`, and a component's ID is its minimum
    document ID. Null, empty and blank texts have no shingles and no links. Long texts are not
    truncated. Rows with a null ID are dropped, rows are deduplicated by ID, and other columns are
    ignored.

    Texts that differ only in shingles unique to them take linear time. Other near-duplicate
    clusters take quadratic time because every link is counted, in tiles of about `tile_rows ** 2`.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("expected shingle_words >= 1 and 0 < threshold <= 1")
    bound = Fraction(threshold).limit_denominator(1_000_000)
    spec = PostingSpec(
        partial(_build_shingle_sets, width=shingle_words),
        origin=lambda doc_ids: doc_ids,
    )
    build_rows = partial(_build_matrix_rows, bound=bound)
    rows = materialize(
        map_shared_postings(Corpus.of(docs), spec, build_rows, _ROW_SCHEMA, routing)
    )

    array_aggs = (
        F.first(name).alias(name) for name in ("columns", "weights", "blocks")
    )
    sets = materialize(
        rows.filter(F.size("blocks") > 0)
        .groupBy(*_SET_KEY_COLUMNS)
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), *array_aggs)
    )
    forest = materialize(
        _partition_into_tiles(sets, tile_rows).mapInArrow(
            partial(_multiply_tiles, bound=bound),
            "node BIGINT, root BIGINT, links BIGINT",
        )
    )
    members = rows.select("doc_id", "alike", *_SET_KEY_COLUMNS)
    labelled = join_skewed(
        members, _label_components(sets, forest), _SET_KEY_COLUMNS, "left"
    )
    n_links = F.zeroifnull("links") + F.zeroifnull(
        F.when(F.col("alike"), F.col("copies") - 1)
    )
    component_id = F.when(n_links > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        n_links.alias("n_links"),
    )


def _build_shingle_sets(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct shingles per text and their flattened hashes."""
    words = texts.words()
    # Zero padding stops shingles from spanning two texts and completes a short text's only shingle.
    text_starts = words.offsets[:-1] + width * np.arange(len(words.counts))
    padded = np.zeros(len(words.starts) + width * (len(text_starts) + 1), np.int64)
    padded[arrays.ranges(text_starts, words.counts)] = hash_slices(
        texts.lowered().data, words.starts, words.lengths
    )
    hashes = padded[:-width]
    for step in range(1, width):
        hashes = arrays.mix64(hashes) + padded[step : step - width]

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = hashes[arrays.ranges(text_starts, counts)]
    text_indices = arrays.lengths_to_parent_indices(counts)
    is_dup = arrays.is_duplicate_in_group(hashes, text_indices)
    return (
        counts - np.bincount(text_indices[is_dup], minlength=len(counts)),
        hashes[~is_dup],
    )


def _build_matrix_rows(
    doc_ids: np.ndarray, sizes: np.ndarray, shared: SharedPostings, bound: Fraction
) -> pa.Table:
    """Build each document's weighted columns and blocks, both empty if it cannot have a match."""
    codes, indices = arrays.factorize(arrays.mix64(shared.signatures) + shared.doc_ids)
    rows = np.searchsorted(doc_ids, shared.doc_ids[indices])
    order = np.lexsort((shared.signatures[indices], shared.frequencies[indices], rows))
    rows = rows[order]
    indices = indices[order]
    weights = np.bincount(codes)[order]
    columns = shared.signatures[indices]

    offsets = np.searchsorted(rows, np.arange(len(doc_ids) + 1))
    cumulative_weights = arrays.lengths_to_offsets(weights)
    shared_sizes = np.diff(cumulative_weights[offsets])
    min_overlap = -(-sizes * bound.numerator // bound.denominator)
    is_candidate = (shared_sizes >= min_overlap)[rows]
    in_prefix = (
        cumulative_weights[offsets[rows + 1]] - cumulative_weights[:-1]
        >= min_overlap[rows]
    )
    block_rows = rows[in_prefix]
    blocks = shared.homes[indices[in_prefix]]
    is_first = ~arrays.is_duplicate_in_group(arrays.mix64(blocks), block_rows)

    count_by_row = partial(np.bincount, minlength=len(doc_ids))
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "set_key": arrays.range_sums(arrays.mix64(columns), offsets),
            # Two documents with identical matrix rows overlap only in their shared shingles.
            "alike": _meets_threshold(shared_sizes, 2 * sizes, bound),
            "columns": arrays.to_list_array(
                columns[is_candidate], count_by_row(rows[is_candidate])
            ),
            "weights": arrays.to_list_array(
                weights[is_candidate], count_by_row(rows[is_candidate])
            ),
            "blocks": arrays.to_list_array(
                blocks[is_first], count_by_row(block_rows[is_first])
            ),
        }
    )


def _meets_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, bound: Fraction
) -> np.ndarray:
    return (
        overlaps * (bound.numerator + bound.denominator) >= size_sums * bound.numerator
    )


def _partition_into_tiles(sets: DataFrame, tile_rows: int) -> DataFrame:
    """Repartition and sort rows by tile. A tile covers one or two slices of a block."""
    members = sets.withColumn("block", F.explode("blocks"))
    block_load = F.sum(F.greatest(F.lit(1), F.size("columns") / _ENTRIES_PER_TILE_ROW))
    slice_counts = (
        members.groupBy("block")
        .agg(
            F.count("*").alias("members"),
            F.ceil(block_load / tile_rows).alias("slices"),
        )
        .filter(F.col("members") > 1)
    )
    return (
        join_skewed(members, slice_counts.drop("members"), ["block"])
        .withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("low_slice", F.least("slice", "other"))
        .withColumn("high_slice", F.greatest("slice", "other"))
        .drop("set_key", "slices", "other")
        .repartition(get_shuffle_partitions(sets.sparkSession), *_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "slice")
    )


def _multiply_tiles(
    batches: Iterator[pa.RecordBatch], bound: Fraction
) -> Iterator[pa.RecordBatch]:
    forests: list[pa.RecordBatch] = []
    for tile in arrays.rebatch_by_key(batches, _TILE_KEY_COLUMNS):
        forests.append(_build_spanning_forest(tile, *_find_similar_pairs(tile, bound)))
        if len(forests) == 256:
            yield pa.concat_batches(forests)
            forests = []
    yield from forests


def _find_similar_pairs(
    tile: pa.RecordBatch, bound: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the similar row pairs assigned to this tile. Each pair belongs to exactly one tile."""
    block, low, high = (tile[name][0].as_py() for name in _TILE_KEY_COLUMNS)
    slices = tile["slice"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    left_end = np.searchsorted(slices, low, "right")
    right_start = np.searchsorted(slices, high)

    columns, lengths = arrays.flatten_list_array(tile["columns"])
    weights = tile["weights"].flatten().to_numpy()
    overlaps = _weighted_matmul(
        arrays.lengths_to_parent_indices(lengths),
        columns,
        weights,
        left_end,
        right_start,
        len(sizes),
    )
    is_similar = _meets_threshold(
        overlaps, sizes[:left_end, None] + sizes[right_start:], bound
    )

    # Skip pairs that also share a lower-numbered block to avoid double counting.
    blocks, lengths = arrays.flatten_list_array(tile["blocks"])
    rows = arrays.lengths_to_parent_indices(lengths)[blocks < block]
    lower_blocks = blocks[blocks < block]
    if len(lower_blocks) > 1:
        is_similar &= (
            _weighted_matmul(
                rows,
                lower_blocks,
                np.ones(len(lower_blocks)),
                left_end,
                right_start,
                len(sizes),
            )
            == 0
        )
    left, right = np.nonzero(is_similar)
    right = right + right_start
    return left[left < right], right[left < right]


def _weighted_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    left_end: int,
    right_start: int,
    n_rows: int,
) -> np.ndarray:
    """Compute `(A * weights)[:left_end] @ A[right_start:].T` for a 0/1 matrix `A` of `n_rows` rows."""
    order = np.argsort(columns)
    rows, weights = rows[order], weights[order]
    starts, counts = arrays.find_runs(columns[order])
    width = n_rows - right_start
    is_dense = counts > _SPARSE_ENTRIES

    col_starts = starts[~is_dense]
    col_counts = counts[~is_dense]
    pair_counts = np.repeat(col_counts, col_counts)
    left_entries = np.repeat(arrays.ranges(col_starts, col_counts), pair_counts)
    left = rows[left_entries]
    right = (
        rows[arrays.ranges(np.repeat(col_starts, col_counts), pair_counts)]
        - right_start
    )
    in_bounds = (left < left_end) & (right >= 0)
    product = np.zeros((left_end, width))
    np.add.at(
        product.ravel(),
        (left * width + right)[in_bounds],
        weights[left_entries[in_bounds]].astype(float),
    )

    starts = starts[is_dense]
    counts = counts[is_dense]
    for panel_start in range(0, len(starts), _DENSE_COLUMNS):
        panel_cols = slice(panel_start, panel_start + _DENSE_COLUMNS)
        col_starts = starts[panel_cols]
        col_counts = counts[panel_cols]
        panel = np.zeros((n_rows, len(col_starts)))
        panel[
            rows[arrays.ranges(col_starts, col_counts)],
            arrays.lengths_to_parent_indices(col_counts),
        ] = 1
        product += (panel[:left_end] * weights[col_starts]) @ panel[right_start:].T
    return product


def _build_spanning_forest(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return each linked node with its tree root and the number of documents it links to."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    # Reindex rows in ID order so that each tree is rooted at its minimum ID.
    order = np.argsort(nodes)
    nodes, copies, (left, right) = (
        nodes[order],
        copies[order],
        np.argsort(order)[[left, right]],
    )
    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    rows = np.flatnonzero(links)
    return pa.record_batch(
        {"node": nodes[rows], "root": nodes[roots[rows]], "links": links[rows]}
    )


def _label_components(sets: DataFrame, forest: DataFrame) -> DataFrame:
    """Return each set's `copies`, number of `links` to other documents and `component_id`."""
    # Most trees in a component share a root, so only the few that differ need to be merged.
    linked_nodes = materialize(
        forest.groupBy("node").agg(
            F.min("root").alias("anchor"), F.sum("links").alias("links")
        )
    )
    root_edges = forest.join(linked_nodes, "node").select("root", "anchor")
    components = materialize(connected_components(root_edges)).toDF(
        "anchor", "component"
    )
    min_ids = components.groupBy("component").agg(F.min("anchor").alias("least"))
    labelled = join_skewed(
        linked_nodes,
        join_skewed(components, min_ids, ["component"]),
        ["anchor"],
        "left",
    )
    component_id = F.coalesce("least", "anchor", "node").alias("component_id")
    return sets.join(labelled, "node", "left").select(
        *_SET_KEY_COLUMNS, "copies", "links", component_id
    )
