"""Tests for sources. The socket and broker are faked with files, so no network is required."""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

import pytest

from tests.samples import StreamInputDir, from_epoch_ms, make_df, collect_sorted
from wordtide.sinks.files import land_files
from wordtide.sources.lines import LineTable, Socket, TextFolder, line_source
from wordtide.streaming import filtering, totals

SOCKET_SCHEMA = "value STRING, timestamp TIMESTAMP"
KAFKA_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP,"
    " timestampType INT"
)
POSITIONS_SCHEMA = "topic STRING, partition_no BIGINT, next_offset BIGINT"


@dataclass(frozen=True)
class FakeSocketSource(Socket):
    path: str = ""

    def connect(self, spark):
        return spark.readStream.schema(SOCKET_SCHEMA).parquet(self.path)


def test_line_source_parses_socket_folder_and_table_addresses():
    assert line_source("socket:example.test:9999") == Socket("example.test", 9999)
    assert line_source("folder:hdfs://host/in", 5, True) == TextFolder(
        "hdfs://host/in", 5, True
    )
    assert line_source("table:/lines") == LineTable("/lines")
    for address in ("/lines", "socket:9999", "socket:host:port", "table:"):
        with pytest.raises(ValueError, match="expected socket"):
            line_source(address)


def test_socket_source_schema_matches_fake(spark):
    assert Socket().connect(spark).dtypes == [
        ("value", "string"),
        ("timestamp", "timestamp"),
    ]


def test_socket_totals_persist_across_reconnects(spark, tmp_path, folder):
    sessions = [("a,b", [("a", 1), ("b", 1)]), ("a", [("a", 2), ("b", 1)])]
    for i, (text, expected) in enumerate(sessions):
        input_dir = StreamInputDir(tmp_path / str(i), SOCKET_SCHEMA).add(
            (text, from_epoch_ms(i))
        )
        job = totals.keep_totals(
            spark, FakeSocketSource(path=input_dir.path), folder, interval_ms=200
        )
        try:
            deadline = time.monotonic() + 120
            while (
                collect_sorted(job.output()) != expected and time.monotonic() < deadline
            ):
                job.query.awaitTermination(1)
            assert collect_sorted(job.output()) == expected
        finally:
            job.stop()
    assert spark.streams.active == []


def test_folder_source_reads_each_file_once_across_restarts(spark, tmp_path, folder):
    def ingest(*file_rows):
        land_files(make_df(spark, "text_files", file_rows), str(tmp_path / "in"))
        job = totals.keep_totals(
            spark, TextFolder(str(tmp_path / "in"), 1), folder
        ).wait()
        # Each micro-batch is scanned twice: once for the state update and once for the preview.
        return collect_sorted(job.output()), [
            progress.numInputRows / 2 for progress in job.query.recentProgress
        ]

    initial_files = [
        (1, "x", from_epoch_ms(0), b"a\r\nb"),
        (2, "../y.gz", from_epoch_ms(0), b"a\rb\n"),
    ]
    assert ingest(*initial_files) == ([("a", 2), ("b", 2)], [2, 2])
    assert ingest(
        (3, "x", from_epoch_ms(1), b"again"), (4, "z", from_epoch_ms(1), b"a")
    ) == ([("a", 3), ("b", 2)], [1])
    landed_contents = {file.read_bytes() for file in (tmp_path / "in").iterdir()}
    assert landed_contents == {b"a\r\nb", b"a\rb\n", b"a"}


def test_folder_source_line_ids_are_deterministic(spark, tmp_path):
    (tmp_path / "one.txt").write_text("a\na\n!\n")
    (tmp_path / "two.txt").write_text("a")
    results = [
        filtering.remove_blocked(spark, TextFolder(str(tmp_path))).result()
        for _ in range(2)
    ]
    assert collect_sorted(results[0]) == collect_sorted(results[1])
    assert results[0].select("line_id").distinct().count() == 3
