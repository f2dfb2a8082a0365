"""Tests for the Parquet sinks: idempotent writes, batch overwrites and upserts."""

from __future__ import annotations

import os
import random

import pytest

from tests.comparing import get_physical_plan
from tests.samples import make_batch_set, make_df, collect_sorted
from wordtide.filesystem import FileSystem
from wordtide.functions.clock import Span
from wordtide.sinks.batches import BatchTable, PartialAggregates, TimeIndexedFolder
from wordtide.sinks.keyed import KeyedTable
from wordtide.sinks.parts import Part, PartFolder

COUNTS_SCHEMA = "batch_ms BIGINT, word STRING, count BIGINT"
TOTALS_SCHEMA = "word STRING, count BIGINT"


def test_part_writes_are_idempotent_across_runs(spark, folder):
    PartFolder(spark, folder).put(0, make_df(spark, TOTALS_SCHEMA, [("first", 1)]))
    retry_df = PartFolder(spark, folder).put(
        0, make_df(spark, TOTALS_SCHEMA, [("second", 2)])
    )
    assert (
        collect_sorted(retry_df)
        == collect_sorted(PartFolder(spark, folder).read())
        == [("first", 1)]
    )


def test_parquet_reader_ignores_staged_parts(spark, folder):
    parts = PartFolder(spark, folder)
    parts.put(0, make_df(spark, TOTALS_SCHEMA, [("done", 1)]))
    parts.stage(make_df(spark, TOTALS_SCHEMA, [("unfinished", 1)]))
    assert collect_sorted(spark.read.parquet(folder).select("word")) == [("done",)]


def test_rejects_out_of_order_part_numbers(spark, folder):
    parts = PartFolder(spark, folder)
    parts.put(5, make_df(spark, TOTALS_SCHEMA, []))
    with pytest.raises(ValueError, match="already past"):
        parts.put(4, make_df(spark, TOTALS_SCHEMA, []))


def test_unwritten_folder_reads_as_empty_only_with_schema(spark, folder):
    assert collect_sorted(PartFolder(spark, folder, schema=TOTALS_SCHEMA).read()) == []
    with pytest.raises(LookupError):
        PartFolder(spark, folder).read()


def test_read_merges_partial_aggregates_and_prunes_parts(spark, folder):
    counts = PartialAggregates(spark, folder)
    assert counts.add(
        0, make_df(spark, COUNTS_SCHEMA, [(-2, "a", 1), (2, "a", 1)])
    ).span == Span(-2, 2)
    counts.add(1, make_df(spark, COUNTS_SCHEMA, [(4, "a", 1)]))
    assert "Exchange" not in get_physical_plan(counts.read())

    counts.add(2, make_df(spark, COUNTS_SCHEMA, [(4, "a", 5), (6, "b", 1)]))
    reopened = PartialAggregates(spark, folder)
    assert collect_sorted(reopened.read()) == [
        (-2, "a", 1),
        (2, "a", 1),
        (4, "a", 6),
        (6, "b", 1),
    ]
    assert not any(
        "part=0" in file
        for file in reopened.read(make_batch_set(spark, 4, 6)).inputFiles()
    )
    assert not any(
        "part=1" in file
        for file in reopened.read(make_batch_set(spark, 2, 6)).inputFiles()
    )


def make_folder_with_read_spy(spark, folder, monkeypatch, parts):
    """Return a folder stubbed to list `parts`, and a list recording the parts each read opens."""
    read_calls = []
    monkeypatch.setattr(
        FileSystem, "names_in", lambda *_: [part.name for part in parts]
    )
    indexed_folder = TimeIndexedFolder(spark, folder)
    empty_df = make_df(spark, COUNTS_SCHEMA, [])
    monkeypatch.setattr(
        indexed_folder,
        "read_parts",
        lambda selected_parts: read_calls.append(selected_parts) or empty_df,
    )
    return indexed_folder, read_calls


def test_read_span_opens_exactly_the_overlapping_parts(spark, folder, monkeypatch):
    rng = random.Random(3)

    def random_span_near(time):
        start = time - rng.choice([0, 0, 1, 40])
        return rng.choice(
            [Span(), *(Span(start, start + length) for length in (0, 2, 9))]
        )

    parts = [Part(2 * n, random_span_near(n - 100)) for n in range(200)]
    indexed_folder, read_calls = make_folder_with_read_spy(
        spark, folder, monkeypatch, parts
    )
    for _ in range(200):
        span = random_span_near(rng.randrange(-120, 120))
        before = rng.choice([None, rng.randrange(420)])
        earlier_parts = [
            part for part in parts if before is None or part.number < before
        ]
        indexed_folder.read_span(span, before)
        assert read_calls.pop() == [
            part for part in earlier_parts if part.span.overlaps(span)
        ]
        assert indexed_folder.span(before) == Span.covering(
            part.span for part in earlier_parts
        )


def test_recent_part_lookup_does_not_scan_older_parts(spark, folder, monkeypatch):
    parts = [Part(n, Span(n, n)) for n in range(50_000)]
    indexed_folder, read_calls = make_folder_with_read_spy(
        spark, folder, monkeypatch, parts
    )
    overlap_calls = []
    original_overlaps = Span.overlaps
    monkeypatch.setattr(
        Span,
        "overlaps",
        lambda a, b: overlap_calls.append(a) or original_overlaps(a, b),
    )
    indexed_folder.read_span(Span(49_990, 49_991))
    assert read_calls == [parts[49_990:49_992]] and len(overlap_calls) == 10


@pytest.mark.parametrize("times", [[], [7], [-3, 500], list(range(-300, 900, 3))])
def test_batch_set_selects_exactly_the_matching_rows(spark, times):
    batch_set = make_batch_set(spark, *times)
    df = spark.range(-1000, 1000).toDF("batch_ms")
    assert collect_sorted(batch_set.select(df)) == [(time,) for time in times]
    assert sum(batch_set.groups(7), []) == times
    nearby_times = {
        candidate
        for time in times
        for candidate in range(time - 1, time + 10)
        if candidate % 5 == 0
    }
    assert collect_sorted(batch_set.around(5, before=1, after=9).select(df)) == sorted(
        zip(nearby_times)
    )


def test_batch_table_returns_latest_version_of_each_batch(spark, folder):
    table, expected = BatchTable(spark, folder), {}
    spans = [(0, 9), (3, 4), (12, 14), (8, 12), (3, 3), (-2, 0), (2, 6)]
    overwrites = [*(range(first, last + 1) for first, last in spans), [-2, 5, 14]]
    for version, times in enumerate(overwrites):
        # Every third batch is overwritten with no rows.
        rows = [(time, "a", version) for time in times if (time + version) % 3]
        table.replace(
            version, make_batch_set(spark, *times), make_df(spark, COUNTS_SCHEMA, rows)
        )
        expected = {time: row for time, row in expected.items() if time not in times}
        expected |= {row[0]: row for row in rows}
    assert collect_sorted(table.read()) == sorted(expected.values())
    assert collect_sorted(BatchTable(spark, folder).read()) == sorted(expected.values())


def test_small_upserts_do_not_rewrite_large_table(spark, folder):
    table = KeyedTable(spark, folder, ["word"], TOTALS_SCHEMA, compact_every=2)
    table.seed(spark.range(20_000).selectExpr("md5(string(id)) AS word", "id AS count"))
    for version in range(5):
        table.apply(version, make_df(spark, TOTALS_SCHEMA, [("a", version)]))
    assert os.listdir(f"{folder}/snapshots") == ["part=-1"]


def test_keyed_table_matches_reference_dict_across_compactions(spark, folder):
    rng, expected = random.Random(5), {"a": 0, "z": 0}
    table = KeyedTable(spark, folder, ["word"], TOTALS_SCHEMA, compact_every=3)
    table.seed(make_df(spark, TOTALS_SCHEMA, expected.items()))
    for version in range(10):
        previous_rows = sorted(expected.items())
        changes = {word: rng.randrange(-2, 5) for word in rng.sample("abcdef", 3)}
        changes_df = make_df(spark, TOTALS_SCHEMA, changes.items())
        for _ in range(2):
            table.apply(version, changes_df, delete=changes_df["count"] < 0)
        expected = {
            word: count for word, count in (expected | changes).items() if count >= 0
        }
        assert collect_sorted(table.read(before=version)) == previous_rows
    assert collect_sorted(
        KeyedTable(spark, folder, ["word"], TOTALS_SCHEMA).read()
    ) == sorted(expected.items())
    assert len(os.listdir(f"{folder}/snapshots")) == 2


def test_keyed_table_scans_and_shuffles_changes_once(spark, folder):
    table = KeyedTable(spark, folder, ["word"], TOTALS_SCHEMA)
    for version in range(3):
        table.apply(version, make_df(spark, TOTALS_SCHEMA, [("a", version)]))
    plan = get_physical_plan(table.read())
    assert plan.count("ReadSchema") == plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("unique", [True, False])
def test_keyed_table_merges_changes_with_nulls_and_duplicates(spark, folder, unique):
    table = KeyedTable(spark, folder, ["word"], TOTALS_SCHEMA, unique=unique)
    initial_rows = [("", 1), ("a", 1), ("b", 1), (None, 1)]
    for version, rows in enumerate(
        [initial_rows, [], [("a", None), ("b", 2), ("b", 2), (None, 2)]]
    ):
        table.apply(version, make_df(spark, TOTALS_SCHEMA, rows))
    assert collect_sorted(table.read()) == [("", 1), ("a", None), ("b", 2), ("b", 2)]


def test_compaction_preserves_files_from_previous_runs(spark, folder):
    initial_df = make_df(spark, TOTALS_SCHEMA, [("a", 1)])
    KeyedTable(spark, folder, ["word"], TOTALS_SCHEMA).apply(0, initial_df)
    reopened = KeyedTable(spark, folder, ["word"], TOTALS_SCHEMA, compact_every=1)
    for version in (1, 2, 3):
        # Each change set is larger than the table, so it qualifies for compaction.
        reopened.apply(
            version,
            make_df(spark, TOTALS_SCHEMA, ((str(n), n) for n in range(30**version))),
        )
    assert sorted(os.listdir(f"{folder}/changes")) == ["part=0", "part=3"]


def test_cannot_remove_directory_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        FileSystem(spark, str(tmp_path)).remove_own(str(tmp_path))
    assert tmp_path.exists()
