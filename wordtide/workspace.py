"""Checkpoint intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordtide.filesystem import FileSystem
from wordtide.functions.clock import Span
from wordtide.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from `spark.checkpoint.dir` or the SparkContext.

    If neither is set, local sessions use a temporary directory and others raise `RuntimeError`.
    Also sets the directory on the SparkContext if it does not have one.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wordtide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute the aggregate `metrics` in the same pass."""
    observed_df, observation = _observe_metrics(rows, metrics)
    return materialize(observed_df), observation.get


def materialize_with_span(
    rows: DataFrame, first: str = "batch_ms", last: str = "batch_ms"
) -> tuple[DataFrame, Span]:
    """Checkpoint `rows` and compute the span from `min(first)` to `max(last)`."""
    rows, bounds = materialize_with_metrics(rows, first=F.min(first), last=F.max(last))
    return rows, Span.of(**bounds)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Lazily cache `rows` for the duration of the block and unpersist on exit."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


class CheckpointManager:
    """Manage checkpoints for iterative jobs that must free storage between iterations.

    Spark cleans up shuffle files and checkpoints only when garbage collection runs on the driver,
    so without explicit cleanup, files from every iteration can accumulate.
    """

    def __init__(self, spark: SparkSession):
        get_checkpoint_dir(spark)
        self._files = FileSystem(spark, spark.sparkContext.getCheckpointDir())
        self._folders: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` and clean up the upstream shuffle files."""
        stored, checkpoint_path = self._files.checkpoint(rows)
        self._folders[stored] = checkpoint_path
        rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
        return stored

    def store_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint `rows` with `store` and compute the aggregate `metrics` in the same pass."""
        observed_df, observation = _observe_metrics(rows, metrics)
        return self.store(observed_df), observation.get

    def drop(self, stored: DataFrame) -> None:
        """Delete a checkpoint created by this manager. `stored` cannot be read afterwards."""
        self._files.remove_own(self._folders.pop(stored))

    def clear(self, keep: DataFrame | None = None) -> None:
        """Delete all checkpoints created by this manager except `keep`."""
        for stored in self._folders.keys() - {keep}:
            self.drop(stored)


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_columns = (expr.alias(name) for name, expr in metrics.items())
    return rows.observe(observation, *metric_columns), observation
