"""Tests for checkpoint and scratch directory resolution."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import SparkContext

from wordtide import workspace


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = workspace.get_checkpoint_dir(spark)
    assert (
        spark.conf.get(workspace.CHECKPOINT_SETTING, checkpoint_dir).rstrip("/")
        == checkpoint_dir
    )
    first, second = (Path(workspace.new_scratch_path(spark, "job")) for _ in range(2))
    assert first != second and first.parent == second.parent == Path(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.wordtide.neverSet")
    monkeypatch.setattr(workspace, "is_local", lambda spark: False)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda sc: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_checkpoint_dir(spark)
