"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from tests.comparing import next_execution_id, get_physical_plan, get_executed_plans
from wordtide.operators import log
from wordtide.operators.batch_sql import query_each_batch
from wordtide.operators.sketches import MisraGriesSummary
from wordtide.operators.words import (
    explode_batch_words,
    count_words_per_batch,
    explode_words,
)
from wordtide.plans.inputs import topic_stream
from wordtide.sources.tables import read_table


@pytest.fixture
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, "socket_lines")


def get_shuffle_keys(df):
    """Return the partitioning columns of each hash shuffle in the physical plan."""
    shuffles = re.findall(
        r"Arguments: hashpartitioning\((.*?), \d+\)", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", keys)) for keys in shuffles]


def test_word_count_prunes_columns_and_shuffles_partial_counts_once(lines):
    counts = count_words_per_batch(lines, 2000)
    assert "ReadSchema: struct<received_at:timestamp,line:string>" in get_physical_plan(
        counts
    )
    assert "partial_count" in get_physical_plan(counts)
    assert get_shuffle_keys(counts) == [{"batch_ms", "word"}]


def test_explode_and_aggregate_share_codegen_stage(lines, configure):
    configure("spark.sql.adaptive.enabled", False)
    plan = get_physical_plan(count_words_per_batch(lines, 2000))
    assert (
        "Generate [codegen id : 1]" in plan and "HashAggregate [codegen id : 1]" in plan
    )


def test_per_batch_sql_does_not_shuffle_batch_to_single_partition(lines, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert get_shuffle_keys(query_each_batch(explode_batch_words(lines, 2000))) == [
        {"batch_ms", "word"}
    ]


def test_topic_filter_is_pushed_down_to_log_scan(spark, awkward_dir):
    records = topic_stream(awkward_dir, "b,a").table(spark)
    assert "PushedFilters: [In(topic, [a,b])]" in get_physical_plan(records)


def test_offset_ordered_windows_are_partitioned_by_block(spark, awkward_dir):
    plan = get_physical_plan(
        log.health(read_table(spark, awkward_dir, "topic_records"))
    )
    offset_windows = re.findall(
        r"windowspecdefinition\(([^()]*log_offset[^()]*),", plan
    )
    assert offset_windows and all("block#" in window for window in offset_windows)


def test_backlog_scans_log_twice(spark, awkward_dir, configure):
    configure("spark.sql.adaptive.enabled", False)
    first_execution_id = next_execution_id(spark)
    log.partition_backlog(
        read_table(spark, awkward_dir, "topic_records"), 5000, 25
    ).collect()
    assert (
        "".join(get_executed_plans(spark, since=first_execution_id)).count("ReadSchema")
        == 2
    )


def test_frequent_words_are_pre_aggregated_before_shuffle(spark, lines, configure):
    configure("spark.sql.adaptive.enabled", False)
    words = explode_words(lines)
    first_execution_id = next_execution_id(spark)
    MisraGriesSummary(5).merge(words.groupBy("word").count().limit(0), words)
    plan_nodes = re.findall(
        r"^\(\d+\) (Scan|MapInArrow|Exchange)",
        get_executed_plans(spark, first_execution_id)[0],
        re.M,
    )
    assert plan_nodes == ["Scan", "MapInArrow", "Exchange"]
