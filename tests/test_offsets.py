"""Tests for offset tracking, compared against per-offset and per-batch reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from tests.samples import from_epoch_ms, make_df, make_record, collect_sorted
from wordtide.batch import log_jobs
from wordtide.operators import ledger, log, offsets
from wordtide.sinks.parts import PartFolder

# Just below the boundary between two blocks of offsets.
BASE = 16_300


def test_backlog_matches_sequential_batch_simulation(spark):
    rng = random.Random(3)
    times = [index * 40 + rng.choice([0, 0, 0, -900, 700]) for index in range(150)]
    times += [60_000] * 30
    records = [
        ("t", 0, 1500 * n, None, None, from_epoch_ms(ms), 0)
        for n, ms in enumerate(times)
    ]

    expected, queue = [], list(times)
    for batch_ms in range(-1000, 100_000, 500):
        consumed = list(itertools.takewhile(batch_ms.__gt__, queue[:7]))
        del queue[: len(consumed)]
        if consumed:
            backlog = sum(ms < batch_ms for ms in queue)
            expected.append(
                ("t", 0, batch_ms, len(consumed), backlog, batch_ms - min(consumed))
            )
    assert not queue
    assert (
        collect_sorted(
            log.partition_backlog(make_df(spark, "topic_records", records), 500, 7)
        )
        == expected
    )


def test_ledger_audit_matches_per_offset_reference(spark):
    rng = random.Random(4)
    range_rows = []
    for _ in range(40):
        start = BASE + rng.randrange(200)
        succeeded = rng.choice([True, True, False, None])
        batch_ms = rng.randrange(3)
        length = rng.randrange(1, 14)
        range_rows.append(("g", batch_ms, 0, "t", 0, start, start + length, succeeded))

    def classify_offset(offset):
        covering_ranges = [row for row in range_rows if row[5] <= offset < row[6]]
        successful_batches = {row[1] for row in covering_ranges if row[7]}
        if not successful_batches:
            return "failed" if covering_ranges else "skipped"
        return "repeated" if len(successful_batches) > 1 else None

    offset_range = range(
        min(row[5] for row in range_rows), max(row[6] for row in range_rows)
    )
    runs = [
        (status, list(run))
        for status, run in itertools.groupby(offset_range, classify_offset)
        if status
    ]
    assert {status for status, _ in runs} == {"skipped", "failed", "repeated"}
    ranges_df = make_df(spark, "batch_ranges", range_rows + range_rows[:5])

    assert collect_sorted(ledger.audit_offsets(ranges_df)) == [
        ("g", "t", 0, run[0], run[-1] + 1, status) for status, run in runs
    ]
    safe_offset = next(run[0] for status, run in runs if status != "repeated")
    assert collect_sorted(ledger.safe_offsets(ranges_df)) == [
        ("g", "t", 0, offset_range.stop, safe_offset)
    ]
    records = make_df(
        spark, "topic_records", (make_record(0, offset, "x") for offset in offset_range)
    )
    lost_offsets = ledger.find_lost_records(ranges_df, records).select("log_offset")
    assert collect_sorted(lost_offsets) == [
        (offset,) for offset in offset_range if classify_offset(offset) == "failed"
    ]


def test_record_ranges_is_idempotent(spark, folder):
    rows = [make_record(0, offset, "a,b") for offset in range(60)] + [
        make_record(1, 9, None)
    ]
    records = make_df(spark, "topic_records", rows)
    expected = [
        (0, "t", 0, 0, 25, 25),
        (0, "t", 1, 9, 10, 1),
        (1, "t", 0, 25, 50, 25),
        (2, "t", 0, 50, 60, 10),
    ]
    assert collect_sorted(log_jobs.record_ranges(records, folder)) == expected
    assert collect_sorted(log_jobs.record_ranges(records, folder)) == expected


def test_each_run_delivers_only_unread_records(spark, folder):
    commit_rows = [
        (1, "g", "t", 0, 2, from_epoch_ms(0)),
        (2, "g", "t", 1, 9, from_epoch_ms(0)),
    ]
    commits = make_df(spark, "offset_commits", commit_rows)

    def deliver(end_offset):
        rows = [
            make_record(partition, n, "x")
            for partition in (0, 1)
            for n in range(end_offset)
        ]
        records = make_df(spark, "topic_records", rows)
        return collect_sorted(
            log_jobs.deliver_unread(records, commits, folder, group="g")
        )

    assert deliver(4) == [("t", 0, 2, "x"), ("t", 0, 3, "x")]
    assert deliver(4) == []
    assert deliver(5) == [("t", 0, 4, "x")]


def test_consumer_can_resume_from_stored_safe_offsets(spark, folder):
    range_rows = [("g", 1, 0, "t", 0, 0, 5, True), ("g", 2, 0, "t", 0, 5, 9, False)]
    log_jobs.store_safe_positions(make_df(spark, "batch_ranges", range_rows), folder)
    commits = spark.read.parquet(f"{folder}/positions")
    assert collect_sorted(offsets.group_positions(commits, "g")) == [("t", 0, 5)]


def test_quarantines_malformed_records_with_raw_bytes(spark, folder):
    # The invalid UTF-8 byte in the key is synthetic test data.
    rows = [
        make_record(0, 0, "ok"),
        make_record(0, 1, "bad key", key=b"\xff"),
        make_record(0, 2, None, topic=""),
    ]
    decoded = log_jobs.decode_log(make_df(spark, "topic_records", rows), folder)
    assert Counter(collect_sorted(decoded.select("topic", "verdict"))) == Counter(
        [("t", "ok"), ("t", "malformed"), ("", "no_value")]
    )
    quarantine = PartFolder(spark, f"{folder}/quarantine").read()
    assert collect_sorted(quarantine.select("record_key", "record_value")) == [
        (b"\xff", b"bad key")
    ]


def test_rejects_log_with_invalid_schema(spark, folder):
    with pytest.raises(ValueError, match="record_value binary"):
        log_jobs.decode_log(
            make_df(spark, "topic STRING, record_value STRING", []), folder
        )


def test_rejects_rate_limit_below_one_offset_per_batch():
    assert offsets.offsets_per_batch() == 25
    with pytest.raises(ValueError, match="no room"):
        offsets.offsets_per_batch(rate=1, interval_ms=500)
