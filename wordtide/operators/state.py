"""Apply a user-defined state update function to every word at each tick of the batch clock."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import Span
from wordtide.workspace import materialize

# A word's counts are collected for this many ticks at a time, which bounds the row size.
TICKS_PER_PASS = 256


@dataclass(frozen=True)
class StateFunction:
    """`update(occurrences, state, batch_ms)` builds a word's next state as a column expression.

    It is applied in every batch to the words that occur in it and to those with existing state; an
    idle word has 0 occurrences. The state is null for a new word, and a null result removes the
    word. `state_type` is the state's SQL type.
    """

    update: Callable[[Any, Any, Any], Any]
    state_type: str

    def fold(self, state: Column, counts: Column, ticks: range) -> Column:
        """Return a word's state after `ticks`, given `counts` as a map from tick to occurrences."""

        def apply_tick(acc: Column, tick: Column) -> Column:
            occurrences = F.zeroifnull(F.try_element_at(counts, tick))
            is_active = acc.isNotNull() | (occurrences > 0)
            return F.when(is_active, self.update(occurrences, acc, tick)).cast(
                self.state_type
            )

        bounds = (
            F.lit(value).cast("long") for value in (ticks[0], ticks[-1], ticks.step)
        )
        return F.aggregate(F.sequence(*bounds), state, apply_tick)


@dataclass(frozen=True)
class ArrayStateFunction(StateFunction):
    """A vectorized Python state function, for logic that cannot be written as a column expression.

    `update` is called once per tick for many words at a time. It takes their occurrences as a NumPy
    array and their states as an Arrow array, and returns their next states as an Arrow array.
    """

    def fold(self, state: Column, counts: Column, ticks: range) -> Column:
        update = self.update

        def fold_states(
            states: pa.Array, batch_times: pa.Array, batch_counts: pa.Array
        ) -> pa.Array:
            occurrences = np.zeros((len(ticks), len(states)), np.int64)
            tick_indices = (
                batch_times.flatten().to_numpy() - ticks.start
            ) // ticks.step
            occurrences[
                tick_indices, pc.list_parent_indices(batch_times).to_numpy()
            ] = batch_counts.flatten()
            for tick, tick_counts in zip(ticks, occurrences):
                is_active = states.is_valid().to_numpy(zero_copy_only=False) | (
                    tick_counts > 0
                )
                if is_active.any():
                    updated = update(
                        tick_counts[is_active], states.filter(is_active), tick
                    ).cast(states.type)
                    states = updated.take(
                        pa.array(np.cumsum(is_active) - 1, mask=~is_active)
                    )
            return states

        return F.arrow_udf(fold_states, self.state_type)(
            state, F.map_keys(counts), F.map_values(counts)
        )


def advance(
    states: DataFrame,
    counts: DataFrame,
    span: Span,
    interval_ms: int,
    function: StateFunction,
) -> DataFrame:
    """Update `states` (`word, state`) for each tick in `span`, using materialized `counts`."""
    tick = span.first
    while tick is not None and tick <= span.last:
        ticks = range(tick, span.last + 1, interval_ms)[:TICKS_PER_PASS]
        states = _run_state_pass(states, counts, ticks, function)
        tick = ticks[-1] + interval_ms
        if tick <= span.last:
            states = materialize(states)
            if states.isEmpty():
                # Empty state cannot change until a word arrives, so skip ahead to that batch.
                tick = (
                    counts.filter(F.col("batch_ms") >= tick)
                    .agg(F.min("batch_ms"))
                    .first()[0]
                )
    return states


def _run_state_pass(
    states: DataFrame, counts: DataFrame, ticks: range, function: StateFunction
) -> DataFrame:
    counts_by_word = (
        counts.filter(F.col("batch_ms").between(ticks[0], ticks[-1]))
        .groupBy("word")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("batch_ms", "count"))).alias(
                "counts"
            )
        )
    )
    next_state = function.fold(F.col("state"), F.col("counts"), ticks)
    # Exploding drops the null states. A filter would make Spark evaluate the fold a second time.
    non_null_state = F.explode(F.array_compact(F.array(next_state)))
    return states.join(counts_by_word, "word", "full").select(
        "word", non_null_state.alias("state")
    )


def halving_score(points: int = 100) -> StateFunction:
    """Build a state function for a popularity score with exponential decay.

    The score halves every batch and gains `points` per occurrence; the word is evicted at 0. The
    state also holds `since_ms`, the batch in which the word's current state was created.
    """

    def update(occurrences: Column, state: Column, batch_ms: Column) -> Column:
        score = F.shiftright(F.zeroifnull(state["score"]), 1) + points * occurrences
        return F.when(
            score > 0, F.struct(score, F.coalesce(state["since_ms"], batch_ms))
        )

    return StateFunction(update, "STRUCT<score: BIGINT, since_ms: BIGINT>")


def longest_streak() -> StateFunction:
    """Build a state function for a word's `current` and `longest` runs of consecutive batches."""

    def update(occurrences: np.ndarray, states: pa.Array, batch_ms: int) -> pa.Array:
        current, longest = (field.fill_null(0).to_numpy() for field in states.flatten())
        current = np.where(occurrences > 0, current + 1, 0)
        return pa.StructArray.from_arrays(
            [current, np.maximum(current, longest)], type=states.type
        )

    return ArrayStateFunction(update, "STRUCT<current: BIGINT, longest: BIGINT>")
