"""Tests that the `flood-control` job scales task count, not task size, with input volume."""

from __future__ import annotations

import contextlib
import random

import pytest
from py4j.protocol import Py4JJavaError
from wordtide.session import TASK_BYTES_SETTING, with_small_scans


@pytest.fixture
def tiny_tasks(configure):
    """Lower the target task size and the minimum partition size for AQE coalescing."""
    configure(TASK_BYTES_SETTING, 32 * 1024)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 8 * 1024)


def max_task_shuffle_rows(job):
    """Return the maximum shuffle records written and read per task for a completed job."""
    sc = job.spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    metrics = []
    for job_id in tracker.getJobIdsForGroup(job.query.runId):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            # A full status store evicts skipped stages first. They have no tasks, so ignore them.
            with contextlib.suppress(Py4JJavaError):
                tasks = status_store.taskList(stage_id, 0, 1000)
                metrics += [
                    tasks.apply(n).taskMetrics().get() for n in range(tasks.size())
                ]
    return (
        max(
            task_metrics.shuffleWriteMetrics().recordsWritten()
            for task_metrics in metrics
        ),
        max(
            task_metrics.shuffleReadMetrics().recordsRead() for task_metrics in metrics
        ),
    )


@pytest.mark.parametrize("chosen, used", [("1m", "1m"), ("1g", str(4 * 1024 * 1024))])
def test_small_scans_never_increase_max_partition_bytes(spark, configure, chosen, used):
    configure("spark.sql.files.maxPartitionBytes", chosen)
    assert with_small_scans(spark).conf.get("spark.sql.files.maxPartitionBytes") == used
