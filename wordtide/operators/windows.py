"""Keyed reduction per batch and over sliding windows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import SlidingWindow, batch_end
from wordtide.functions.text import words_of

Combiner = Callable[[Column], Column]
"""An aggregate that can be reapplied to its own partial results, such as `F.sum` or `F.max`."""

COUNT_COMBINERS: Mapping[str, Combiner] = {"count": F.sum}


class Reducer(NamedTuple):
    """A per-occurrence value expression and the associative aggregate that combines it.

    `value` may reference `word`, its line's `received_at`, and `line_words`, the line's word count.
    """

    value: Column
    combine: Combiner


def extract_word_values(
    lines: DataFrame, interval_ms: int, reducers: Mapping[str, Reducer]
) -> DataFrame:
    """Return one row per word occurrence with `batch_ms`, `word` and a value column per reducer."""
    tokenized = lines.select("received_at", words_of(F.col("line")).alias("words"))
    with_length = tokenized.withColumn("line_words", F.size("words").cast("long"))
    return with_length.select(
        "received_at", "line_words", F.explode("words").alias("word")
    ).select(
        batch_end("received_at", interval_ms).alias("batch_ms"),
        "word",
        *(reducer.value.alias(name) for name, reducer in reducers.items()),
    )


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    combiners: Mapping[str, Combiner] = COUNT_COMBINERS,
) -> DataFrame:
    """Group by `keys` and aggregate each column named in `combiners`."""
    aggregates = (
        combine(F.col(name)).alias(name) for name, combine in combiners.items()
    )
    return df.groupBy(*keys).agg(*aggregates)


def reduce_by_window(
    df: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    combiners: Mapping[str, Combiner] = COUNT_COMBINERS,
) -> DataFrame:
    """Aggregate by window and key. `batch_ms` is the pane on input and the window end on output.

    When a row can belong to more than two windows, panes are pre-aggregated before being exploded
    to their windows. With less overlap, the extra shuffle costs more than it saves.
    """
    keys = ["batch_ms", *keys]
    if window.length_ms > 2 * window.slide_ms:
        df = reduce_by_key(df, keys, combiners)
    return reduce_by_key(explode_to_windows(df, window), keys, combiners)


def explode_to_windows(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Emit each row once per window containing its pane, with `batch_ms` set to the window end."""
    return panes.withColumn("batch_ms", F.explode(window.ends(F.col("batch_ms"))))
