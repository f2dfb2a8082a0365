"""Batch previews on standard output. Only the displayed rows are collected to the driver."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.ranking import PREVIEW_ROWS, ROW_ORDER, leading_rows

TABLE_ROWS = 20
CELL_WIDTH = 20

Show = Callable[[DataFrame], None]
"""Displays rows by batch (the first column), sorted by `ROW_ORDER` if it is the last column."""

_SEPARATOR = "-" * 43


def show_nothing(rows: DataFrame) -> None:
    """Do nothing, avoiding the cost of computing a preview."""


def show_batches(rows: DataFrame, limit: int = PREVIEW_ROWS) -> None:
    """Print each batch's time and up to `limit` rows. The first column identifies the batch."""

    def format_tuple(cells: Sequence[Column]) -> Column:
        return F.concat(F.lit("("), F.concat_ws(",", *cells), F.lit(")"))

    for title, sample in _sample_batches(rows, format_tuple, limit + 1):
        footer = ["..."] if len(sample) > limit else []
        _print_lines([_SEPARATOR, title, _SEPARATOR, *sample[:limit], *footer])


def show_tables(
    rows: DataFrame, limit: int = TABLE_ROWS, width: int = CELL_WIDTH
) -> None:
    """Print each batch as a table of up to `limit` rows, truncating cells to `width` characters."""

    def truncate(cell: Column) -> Column:
        truncated = F.concat(F.substring(cell, 1, width - 3), F.lit("..."))
        return F.when(F.length(cell) > width, truncated).otherwise(cell)

    header = rows.drop(ROW_ORDER).columns[1:]
    for title, sample in _sample_batches(
        rows, lambda cells: F.array(*map(truncate, cells)), limit + 1
    ):
        table = [header, *sample[:limit]]
        widths = [max(map(len, column)) for column in zip(*table)]
        border = "+" + "+".join("-" * size for size in widths) + "+"
        head, *body = (
            "|" + "|".join(map(str.rjust, cells, widths)) + "|" for cells in table
        )
        footer = [f"only showing top {limit} rows"] if len(sample) > limit else []
        _print_lines([title, border, head, border, *body, border, *footer])


def _sample_batches(
    rows: DataFrame, render: Callable[[Sequence[Column]], Column], max_rows: int
) -> Iterator[tuple[str, list]]:
    """Yield each batch's title and up to `max_rows` rendered rows, in batch order."""
    title_template = "Time: {} ms" if rows.columns[0] == "batch_ms" else "Batch: {}"
    if ROW_ORDER not in rows.columns:
        rows = rows.withColumn(ROW_ORDER, rows[0])
    cell_names = [f"cell_{index}" for index in range(2, len(rows.columns))]
    cells = [
        F.coalesce(F.col(name).cast("string"), F.lit("NULL")) for name in cell_names
    ]
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("place", render(cells).alias("row")))
    )["row"]
    samples_df = (
        leading_rows(
            rows.toDF("batch", *cell_names, "order"), "batch", ["order"], max_rows
        )
        .groupBy("batch")
        .agg(sorted_rows)
        .orderBy("batch")
    )
    for batch, rendered_rows in samples_df.toLocalIterator(prefetchPartitions=True):
        yield title_template.format(batch), rendered_rows


def _print_lines(lines: Sequence[str]) -> None:
    encoding = getattr(sys.stdout, "encoding", None) or "utf-8"
    print(
        "\n".join(lines).encode(encoding, "backslashreplace").decode(encoding),
        end="\n\n",
    )
