"""Running sums and maxima over ordered groups of any size.

A window over a whole group would sort it in one task. Instead, each group is split into ordered
blocks. Each block is aggregated to one row, a prefix scan over those rows gives each block its
starting value, and the blocks are then processed in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wordtide.functions.clock import Span, floor_div
from wordtide.operators.windows import Combiner

BLOCK_BITS = 14
_NUM_TIME_BLOCKS = 64


def block_index(position: Column | str, bits: int = BLOCK_BITS) -> Column:
    """Return the index of the block of `2 ** bits` consecutive positions containing `position`."""
    return F.shiftright(position, bits)


def with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows with the same `keys` that come strictly earlier in `order`.

    `df` must have non-null keys and a `block` column that is non-decreasing in `order`. With no
    preceding rows, a sum is 0 and a maximum is null. The result stays partitioned by keys and
    block, so a subsequent call does not shuffle it again.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in maxima.items()}
    block_keys = [*keys, "block"]

    block_stats = df.groupBy(*block_keys).agg(
        *(agg(value).alias(name) for name, (agg, value) in aggregates.items())
    )
    preceding_blocks = _preceding_rows_window(keys, ["block"])
    block_prefix = F.struct(
        *(
            agg(name).over(preceding_blocks).alias(name)
            for name, (agg, _) in aggregates.items()
        )
    )
    joined = df.join(
        block_stats.select(*block_keys, block_prefix.alias("_carried")),
        block_keys,
        "left",
    )

    preceding_rows = _preceding_rows_window(block_keys, order)
    prefix_columns = {
        name: F.zeroifnull(F.sum(value).over(preceding_rows))
        + F.zeroifnull(f"_carried.{name}")
        for name, value in sums.items()
    }
    prefix_columns |= {
        name: F.greatest(F.max(value).over(preceding_rows), F.col(f"_carried.{name}"))
        for name, value in maxima.items()
    }
    return joined.withColumns(prefix_columns).drop("_carried")


def with_prior_batch_aggregate(
    batches: DataFrame, span: Span, output_col: str, combine: Combiner, value_col: str
) -> DataFrame:
    """Add `output_col`, the aggregate of `value_col` over all earlier batches (null if none).

    `batches` must have one row per batch. There is no key to partition by, so `span` is split into
    a fixed number of blocks. Each block's aggregate is replicated to all later blocks, where it
    sorts before their own rows.
    """
    block_ms = (span.last - span.first) // _NUM_TIME_BLOCKS + 1 if span else 1
    with_blocks = batches.withColumn(
        "block", floor_div(F.col("batch_ms") - span.first, block_ms)
    )
    later_blocks = F.sequence(F.col("block") + 1, F.lit(_NUM_TIME_BLOCKS))
    prior_block_stats = (
        with_blocks.groupBy("block")
        .agg(combine(F.col(value_col)).alias(value_col))
        .withColumn("block", F.explode(later_blocks))
    )
    preceding_rows = _preceding_rows_window(["block"], [F.asc_nulls_first("batch_ms")])
    return (
        with_blocks.unionByName(prior_block_stats, allowMissingColumns=True)
        .withColumn(output_col, combine(F.col(value_col)).over(preceding_rows))
        .filter(F.col("batch_ms").isNotNull())
        .drop("block")
    )


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
