"""Tests that reading a directory of many small files does not launch one task per file."""

from __future__ import annotations

import pytest

from tests.samples import StreamInputDir, make_line, collect_sorted
from wordtide.sinks.console import show_nothing
from wordtide.sources.lines import LineTable, TextFolder
from wordtide.streaming.totals import keep_totals


def get_job_actions(job):
    """Return the description and task count of each Spark job in a completed streaming run."""
    sc = job.spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc.statusTracker().getJobIdsForGroup(job.query.runId)
    spark_jobs = map(sc._jsc.sc().statusStore().job, job_ids)
    return [
        (spark_job.description().toString(), spark_job.numTasks())
        for spark_job in spark_jobs
    ]


def has_file_listing_job(job):
    return any(
        "Listing leaf files" in description for description, _ in get_job_actions(job)
    )


def test_small_text_files_share_tasks(spark, tmp_path):
    for file_index in range(600):
        (tmp_path / f"{file_index}.txt").write_text("a,b\na")
    original_conf = spark.conf.getAll
    job = keep_totals(spark, TextFolder(str(tmp_path)), show=show_nothing)
    assert collect_sorted(job.result()) == [("a", 1200), ("b", 600)]
    assert not has_file_listing_job(job)
    assert max(num_tasks for _, num_tasks in get_job_actions(job)) < 18
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("asked", [False, True])
def test_parallel_file_listing_runs_only_when_configured(
    spark, tmp_path, configure, asked
):
    if asked:
        configure("spark.sql.sources.parallelPartitionDiscovery.threshold", 32)
    input_dir = StreamInputDir(tmp_path / "in")
    for line_id in range(40):
        input_dir.add(make_line(line_id, 0, "a"))
    job = keep_totals(spark, LineTable(input_dir.path), show=show_nothing)
    assert collect_sorted(job.result()) == [("a", 40)]
    assert has_file_listing_job(job) == asked
