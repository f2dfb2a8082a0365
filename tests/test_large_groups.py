"""Tests for operators that distribute skewed keys and large groups across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan
from tests.samples import make_df, collect_sorted
from wordtide.functions.clock import Span
from wordtide.operators.components import connected_components
from wordtide.operators.prefix import (
    block_index,
    with_prior_batch_aggregate,
    with_prefix_aggregates,
)
from wordtide.operators.ranges import join_ranges
from wordtide.operators.skew import BROADCAST_SETTING, LookupTable, join_skewed


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    keys = [1] * 60 + [None] * 20 + list(range(20))
    df = make_df(
        spark, "key BIGINT, n BIGINT", ((key, n % 40) for n, key in enumerate(keys))
    )
    lookup_df = make_df(
        spark, "key INT, flag STRING", [(1, "x"), (1, "y"), (2, "z"), (None, "null")]
    )
    assert collect_sorted(join_skewed(df, lookup_df, ["key"], how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_preserves_unhashable_columns(spark, no_broadcast):
    tags = F.create_map(F.lit("n"), "id").alias("tags")
    df = spark.range(4).select(
        F.lit(0).alias("key"), tags, F.struct(tags).alias("nested")
    )
    joined = join_skewed(df, spark.range(1).toDF("key"), ["key"])
    assert collect_sorted(joined.select("tags.n", "nested.tags.n")) == [
        (n, n) for n in range(4)
    ]


def test_hot_key_with_identical_rows_is_spread_across_partitions(
    spark, no_broadcast, configure
):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", False)
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(32_000, numPartitions=64).select(key)
    joined = join_skewed(df, spark.range(32_000).toDF("key"), ["key"])
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 32_000 / 4


def test_broadcast_threshold_uses_byte_size_not_row_count(
    spark, no_broadcast, configure
):
    configure(BROADCAST_SETTING, 1000)
    small_lookup = LookupTable(make_df(spark, "word STRING", [["a"], ["b"]]), ["word"])
    large_lookup = LookupTable(make_df(spark, "word STRING", [["a" * 1000]]), ["word"])
    assert small_lookup.is_small and not large_lookup.is_small
    assert "hashpartitioning" not in get_physical_plan(
        small_lookup.join(large_lookup.table)
    )


def test_prefix_aggregates_accumulate_across_blocks(spark):
    rng = random.Random(1)
    positions = range(-40, 40)
    rows = [
        (key, pos, rng.randrange(-9, 9))
        for key in "ab"
        for pos in rng.sample(positions, 30)
    ]
    df = make_df(spark, "key STRING, at BIGINT, value BIGINT", rows)
    result = with_prefix_aggregates(
        df.withColumn("block", block_index("at", bits=2)),
        ["key"],
        ["at"],
        sums={"total": F.col("value")},
        maxima={"peak": F.col("value")},
    )
    expected = []
    for key, pos, _ in sorted(rows):
        prior_values = [
            value
            for other_key, other_pos, value in rows
            if other_key == key and other_pos < pos
        ]
        expected.append((key, pos, sum(prior_values), max(prior_values, default=None)))
    assert collect_sorted(result.select("key", "at", "total", "peak")) == expected


@pytest.mark.parametrize("times", [[5], [-3, 0, 4], list(range(-500, 500, 7))])
def test_prior_batch_aggregate_avoids_single_partition(spark, times):
    batches = make_df(
        spark, "batch_ms BIGINT, one BIGINT", ((batch_ms, 1) for batch_ms in times)
    )
    result = with_prior_batch_aggregate(
        batches, Span(times[0], times[-1]), "before", F.sum, "one"
    )
    assert collect_sorted(result) == [
        (batch_ms, 1, index or None) for index, batch_ms in enumerate(times)
    ]
    assert "SinglePartition" not in get_physical_plan(result)


def test_range_join_matches_ranges_of_any_length(spark):
    lengths = [1, 63, 64, 65, 4096, 4200, 10**6, 2**40, 2**62]
    ranges = [
        ("k", start, start + length) for start in (-70, 0, 63) for length in lengths
    ]
    ranges.append(("k", -(2**63) + 1, 2**63 - 1))
    points = sorted(
        {
            bound + delta
            for _, *bounds in ranges
            for bound in bounds
            for delta in (-1, 0)
        }
    )
    joined = join_ranges(
        make_df(
            spark,
            "key STRING, at BIGINT",
            [(key, point) for key in "kz" for point in points],
        ),
        make_df(spark, "key STRING, start BIGINT, stop BIGINT", ranges),
        ["key"],
        *("at", "start", "stop"),
    )
    expected = [
        (k, point, low, high)
        for k, low, high in ranges
        for point in points
        if low <= point < high
    ]
    assert collect_sorted(joined) == sorted(expected)


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, n) for n in range(1001, 1050)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2002, 2002)]
    nodes_by_component: dict[int, list[int]] = {}
    edges = make_df(spark, "a BIGINT, b BIGINT", chain + star + cycle)
    for node, component in collect_sorted(connected_components(edges)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [*range(151)],
        [*range(1000, 1050)],
        [2000, 2001, 2002],
    ]
