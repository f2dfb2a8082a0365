"""Tests that deduplicated counting takes a single pass per micro-batch and handles edge cases."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import next_execution_id, get_executed_plans
from tests.samples import from_epoch_ms, make_line, collect_sorted, to_arrow
from wordtide.sinks.parts import PartFolder
from wordtide.sources.lines import LineTable
from wordtide.streaming.counting import count_without_resends


def test_micro_batch_plan_has_no_cache_or_join(spark, inbox):
    start_execution_id = next_execution_id(spark)
    count_without_resends(
        spark, LineTable(inbox.add(make_line(1, 0, "a,b")).path)
    ).wait()
    plans = "".join(get_executed_plans(spark, since=start_execution_id))
    assert (
        "Generate" in plans and "InMemoryTableScan" not in plans and "Join" not in plans
    )


def test_deduplicates_edge_case_rows_by_earliest_arrival_across_restarts(
    spark, inbox, folder
):
    def append_and_count(*rows):
        source = LineTable(inbox.add(*rows).path)
        return collect_sorted(count_without_resends(spark, source, folder).result())

    def make_duplicate(line_id, received_ms):
        return line_id, "feed", from_epoch_ms(0), from_epoch_ms(received_ms), "a,a"

    null_key_rows = [
        make_line(1, 0, "n", None),
        make_line(2, 0, "n", None),
        (3, "feed", None, from_epoch_ms(0), "n"),
    ]
    blank_rows = [make_line(4, 0, None), make_line(5, 0, ""), make_line(6, 0, ",,")]
    base_counts = [(2000, "", 1), (2000, "n", 3)]
    assert append_and_count(
        *null_key_rows, *null_key_rows, *blank_rows, make_duplicate(7, 9000)
    ) == [*base_counts, (10_000, "a", 2)]
    assert append_and_count() == [*base_counts, (10_000, "a", 2)]
    assert append_and_count(
        *null_key_rows, *blank_rows, make_duplicate(8, 5000), make_duplicate(9, 3000)
    ) == [*base_counts, (4000, "a", 2)]
    assert append_and_count(make_duplicate(9, 3000), make_duplicate(10, 7000)) == [
        *base_counts,
        (4000, "a", 2),
    ]


def test_lines_differing_only_in_invalid_utf8_are_not_duplicates(spark, tmp_path):
    # The invalid UTF-8 bytes are synthetic test data.
    texts = pa.array([b"a,\xff", b"a,\xfe"]).view(pa.string())
    table = to_arrow(
        "socket_lines", [make_line(1, 0, ""), make_line(2, 0, "")]
    ).set_column(4, "line", texts)
    pq.write_table(table, tmp_path / "lines.parquet")
    counts = count_without_resends(spark, LineTable(str(tmp_path))).result()
    assert collect_sorted(counts) == [(2000, "a", 2), (2000, "\ufffd", 2)]


def test_deduplication_state_survives_crash_after_publish(
    spark, inbox, folder, monkeypatch
):
    original_publish = PartFolder.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise RuntimeError("a staged crash")

    source = LineTable(inbox.add(make_line(1, 0, "a")).path)
    with monkeypatch.context() as patches, pytest.raises(
        StreamingQueryException, match="staged"
    ):
        patches.setattr(PartFolder, "publish", publish_and_crash)
        count_without_resends(spark, source, folder).wait()
    inbox.add(make_line(2, 0, "a"), make_line(3, 0, "b"))
    count_without_resends(spark, source, folder).wait()
    counts = count_without_resends(spark, source, folder).result()
    assert collect_sorted(counts) == [(2000, "a", 1), (2000, "b", 1)]
