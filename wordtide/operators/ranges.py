"""Point-in-interval range join, implemented as an equi-join on grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.skew import join_skewed
from wordtide.workspace import materialize_with_metrics

# Cells at each grid level are 64 times as wide as those at the level below.
_LEVEL_BITS = 6
_LEVELS = range(_LEVEL_BITS, 64, _LEVEL_BITS)


def join_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    point_col: str,
    start_col: str,
    stop_col: str,
) -> DataFrame:
    """Join `points` to non-empty `ranges` on `keys` where `start_col <= point_col < stop_col`.

    Each range is indexed at the finest grid level where it overlaps at most 65 cells, and each
    point probes every level in use once. A range of any length therefore explodes to few rows, and
    as long as ranges rarely overlap, each point is compared with only a few candidates.
    """
    first = F.col(start_col)
    last = F.col(stop_col) - 1
    fits_level = {
        bits: _grid_cell(last, bits) - _grid_cell(first, bits) <= 2**_LEVEL_BITS
        for bits in _LEVELS
    }
    finest_level = F.coalesce(*(F.when(fits_level[bits], bits) for bits in _LEVELS))
    level = F.col("_level")
    level_metrics = {f"level_{bits}": F.count_if(level == bits) for bits in _LEVELS}
    indexed_ranges, level_counts = materialize_with_metrics(
        ranges.withColumn("_level", finest_level), **level_metrics
    )
    cell_ids = F.sequence(_grid_cell(first, level), _grid_cell(last, level))
    range_cells = indexed_ranges.withColumn("_cell", F.explode(cell_ids))
    active_levels = F.lit(
        [bits for bits in _LEVELS if level_counts[f"level_{bits}"]]
    ).cast("array<int>")
    probes = points.withColumn("_level", F.explode(active_levels))
    probes = probes.withColumn("_cell", _grid_cell(F.col(point_col), level))
    return (
        join_skewed(probes, range_cells, [*keys, "_level", "_cell"])
        .filter(F.col(point_col).between(first, last))
        .drop("_level", "_cell")
    )


def _grid_cell(position: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", position, F.lit(bits))
