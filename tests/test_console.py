"""Tests for console sink output."""

from __future__ import annotations

from tests.samples import make_df
from wordtide.sinks.console import show_batches, show_tables

COUNTS_SCHEMA = "batch_ms BIGINT, word STRING, count BIGINT"
SEPARATOR_LINE = "-" * 43


def test_prints_batches_in_order_with_time_headers(spark, capsys):
    show_batches(make_df(spark, COUNTS_SCHEMA, [(4000, "", 1), (2000, "a", 2)]))
    assert capsys.readouterr().out.splitlines() == [
        *(SEPARATOR_LINE, "Time: 2000 ms", SEPARATOR_LINE, "(a,2)", ""),
        *(SEPARATOR_LINE, "Time: 4000 ms", SEPARATOR_LINE, "(,1)", ""),
    ]


def test_truncates_only_batches_over_ten_rows(spark, capsys):
    rows = [(size, f"w{n}", 1) for size in (10, 11) for n in range(size)]
    show_batches(
        make_df(spark, COUNTS_SCHEMA, rows).withColumnRenamed("batch_ms", "batch_no")
    )
    full_output, truncated_output, _ = capsys.readouterr().out.split("\n\n")
    assert (
        "Batch: 10" in full_output
        and full_output.count("(") == 10
        and "..." not in full_output
    )
    assert truncated_output.count("(") == 10 and truncated_output.endswith("...")


def test_truncates_tables_to_twenty_rows_and_cells_to_twenty_characters(spark, capsys):
    show_tables(make_df(spark, COUNTS_SCHEMA, [(2000, "x" * 21, 7)] * 21))
    lines = capsys.readouterr().out.splitlines()
    assert lines[0] == "Time: 2000 ms"
    assert lines[1:3] == [
        "+--------------------+-----+",
        "|                word|count|",
    ]
    assert lines.count("|xxxxxxxxxxxxxxxxx...|    7|") == 20
    assert "only showing top 20 rows" in lines
