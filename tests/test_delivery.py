"""Tests for per-batch SQL queries and chunked writes."""

from __future__ import annotations

import contextlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from tests.samples import make_df, collect_sorted
from wordtide.operators.batch_sql import query_each_batch
from wordtide.plans.sql_parts import batch_counts_ctes
from wordtide.sinks.chunks import write_in_chunks

COUNTS_PER_SECOND_SQL = (
    f"WITH {batch_counts_ctes(1000)} SELECT batch_ms AS ts, word, count FROM counts"
)


@pytest.mark.parametrize(
    "sql, expected",
    [
        ("SELECT count(*) AS n FROM words; ", [(1, 3), (2, 1)]),
        (
            "SELECT count(*) AS n FROM words WHERE word = '{a}' -- none",
            [(1, 0), (2, 0)],
        ),
        (
            "SELECT word FROM words GROUP BY 1 ORDER BY count(*) DESC LIMIT 1",
            [(1, "a"), (2, "b")],
        ),
        (
            "WITH c AS (SELECT count(*) AS n FROM words GROUP BY word) SELECT max(n) AS n FROM c",
            [(1, 2), (2, 1)],
        ),
        (
            "SELECT DISTINCT word FROM words AS w ANTI JOIN words AS other ON other.word < w.word",
            [(1, "a"), (2, "b")],
        ),
    ],
)
def test_sql_is_evaluated_per_batch(spark, sql, expected):
    words = make_df(
        spark, "batch_ms BIGINT, word STRING", [(1, "a"), (1, "a"), (1, "b"), (2, "b")]
    )
    assert collect_sorted(query_each_batch(words, sql)) == expected


@pytest.mark.parametrize(
    "fails, calls", [(False, "open 4 4 2 close"), (True, "open close")]
)
def test_writer_is_opened_once_and_always_closed(spark, tmp_path, fails, calls):
    @contextlib.contextmanager
    def open_writer(partition):
        with open(tmp_path / str(partition), "a") as call_log:

            def write(chunk_id, chunk):
                if fails:
                    raise OSError("no room")
                call_log.write(f"{chunk.num_rows} ")

            call_log.write("open ")
            try:
                yield write
            finally:
                call_log.write("close")

    df = spark.range(20, numPartitions=2).filter("id < 10")
    with pytest.raises(PythonException) if fails else contextlib.nullcontext():
        write_in_chunks(df, open_writer, "test", chunk_rows=4)
    assert [file.read_text() for file in tmp_path.iterdir()] == [calls]
