"""Sequence packing with the minimum bin slack heuristic (Gupta and Ho, 1999).

Planning needs only a histogram of piece lengths, whose size is bounded by the capacity regardless
of corpus size. It produces layouts, each with a repeat count. The executors then rank the pieces
within each length, and the rank determines each piece's sequence and offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.prefix import with_prefix_aggregates
from wordtide.session import get_shuffle_partitions
from wordtide.workspace import materialize

_SLOT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within it, both without gaps.

    The total `length` of a sequence is at most `capacity`. Pieces whose length is null or outside
    1 to `capacity` cannot be packed and get nulls. Duplicate rows are packed separately. Pieces of
    equal length are ordered by row hash, so the result is independent of the partitioning. Existing
    `sequence_id` and `offset` columns are replaced; all other columns pass through.
    """
    size = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
    )
    pieces = pieces.drop("sequence_id", "offset")
    keyed = materialize(pieces.select(F.struct("*").alias("row"), size.alias("size")))
    length_counts = dict(
        keyed.filter(F.col("size") > 0).groupBy("size").count().collect()
    )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(length_counts, capacity)
    )

    hashable_cols = (
        F.col("row")[name] for name, dtype in pieces.dtypes if "map<" not in dtype
    )
    blocks = keyed.withColumn("draw", F.xxhash64(*hashable_cols))
    blocks = blocks.withColumn(
        "block", F.pmod("draw", F.lit(get_shuffle_partitions(pieces.sparkSession)))
    )
    ranked = with_prefix_aggregates(blocks, ["size"], ["draw"], sums={"rank": F.lit(1)})

    rank = ranked["rank"]
    in_slot = (ranked["size"] == slots["size"]) & rank.between(
        slots.first_rank, slots.end_rank - 1
    )
    sequence_id = slots.first_sequence + F.expr("(rank - first_rank) div per_sequence")
    offset = (
        slots.first_offset
        + (rank - slots.first_rank) % slots.per_sequence * slots["size"]
    )
    return ranked.join(F.broadcast(slots), in_slot, "left").select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into one row per `sequence_id`, with its `ids` and `pieces`.

    Each entry of `pieces` has an `offset` and `doc_id`, which a trainer can use to mask attention.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    # Casts between binary and string neither validate nor modify the bytes.
    ids = F.array_join(F.col("pieces.ids").cast("array<string>"), "").cast("binary")
    piece_metadata = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), piece_metadata.alias("pieces")
    )


def plan_layouts(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each layout (piece counts by length) and the number of sequences that use it.

    A layout takes the longest remaining piece plus the combination that best fills the rest of the
    sequence, and repeats until its pieces run out. This at least halves the remaining count of one
    length and brings it below `capacity`, so there are few layouts per length.
    """
    remaining = {
        length: length_counts[length]
        for length in sorted(length_counts, reverse=True)
        if length_counts[length]
    }
    while remaining:
        longest = next(iter(remaining))
        layout = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        layout[longest] += 1
        repeats = min(remaining[length] // count for length, count in layout.items())
        for length, count in layout.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield layout, repeats


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Select the pieces with the largest total length up to `capacity`, preferring earlier entries.

    Bit `s` of `reachable` is set if a subset of the pieces seen so far sums to `s`. Pieces of each
    length are added in groups of 1, 2, 4, etc. (binary splitting), which can represent any count.
    """
    reachable, mask = 1, (2 << capacity) - 1
    steps: list[tuple[int, int, int]] = []
    for length, count in length_counts.items():
        usable = min(count, capacity // length)
        group_size = 1
        while usable and not reachable >> capacity:
            group_size = min(group_size, usable)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & mask
            usable = usable - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected: Counter[int] = Counter()
    target = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def _build_slot_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build one row per layout and length, with its rank range and first sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for layout, repeats in plan_layouts(length_counts, capacity):
        offset = 0
        for length, count in sorted(layout.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            slot = length, first_rank, next_rank[length], sequence_id, count, offset
            slots.append(dict(zip(_SLOT_COLUMNS, slot)))
            offset += length * count
        sequence_id += repeats
    return pa.Table.from_pylist(
        slots, pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    )
