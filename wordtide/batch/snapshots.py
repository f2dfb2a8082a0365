"""Full snapshots of the running totals at each batch interval."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordtide.functions.clock import MINUTE_MS
from wordtide.operators.totals import compute_total_snapshots
from wordtide.sinks.parts import PartFolder


def snapshot_totals(
    lines: DataFrame, folder: str, interval_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Write every word's running total to `snapshots`, with one partition per batch interval.

    The output has up to words x intervals rows; `compute_total_changes` represents the same history
    more compactly.

    Returns the written rows: `batch_ms, word, count`.
    """
    table = PartFolder(
        lines.sparkSession, f"{folder}/snapshots", partition_by=["batch_ms"]
    )
    return table.put_next(compute_total_snapshots(lines, interval_ms))
