"""Count integer keys across a corpus and sum lookup values over each document's keys.

Both scale to any key cardinality. Counts are pre-aggregated in each task before the shuffle.
Lookups broadcast a bounded number of the most frequent keys (the head) and join the rare tail.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm import arrays
from wordtide.llm.texts import TextBatch, text_chunks
from wordtide.workspace import materialize

# Returns a batch's flattened keys, in order, and the number of keys per text.
KeyExtractor = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]

_COUNT_COLUMNS = ["key", "uses", "count"]
_MAX_BUFFERED_KEYS = 1 << 21
_CHUNK_BYTES = 1 << 20


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each `key` across all texts (`uses`) and in texts that are not `held_out` (`count`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[list[np.ndarray]] = []
        for batch, texts in text_chunks(batches, _CHUNK_BYTES):
            keys, lengths = extract_keys(texts)
            is_training = np.repeat(
                ~batch["held_out"].to_numpy(zero_copy_only=False), lengths
            )
            buffer.append(_sum_by_key(keys, None, is_training))
            if sum(len(part[0]) for part in buffer) > _MAX_BUFFERED_KEYS:
                buffer = [_sum_by_key(*map(np.concatenate, zip(*buffer)))]
                if len(buffer[0][0]) > _MAX_BUFFERED_KEYS // 2:
                    yield pa.record_batch(buffer.pop(), _COUNT_COLUMNS)
        if buffer:
            yield pa.record_batch(
                _sum_by_key(*map(np.concatenate, zip(*buffer))), _COUNT_COLUMNS
            )

    return (
        docs.select("held_out", "text")
        .mapInArrow(count_partition, "key BIGINT, uses BIGINT, count BIGINT")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )


class KeyLookupTable:
    """A lookup table split into a broadcast head of frequent keys and a distributed tail.

    `df` must contain every `key` that `extract_keys` returns, with `uses` and numeric `columns`.
    """

    def __init__(
        self,
        df: DataFrame,
        extract_keys: KeyExtractor,
        columns: Sequence[str],
        head_keys: int,
    ):
        self.keys_of = extract_keys
        self.columns = list(columns)
        # Choose the head cutoff from a log-scale frequency histogram (a few hundred buckets at most).
        bucket = F.floor(4 * F.log2("uses"))
        cutoff, remaining = np.inf, head_keys
        for bucket_id, n_keys in sorted(
            df.groupBy(bucket).count().collect(), reverse=True
        ):
            if (remaining := remaining - n_keys) >= 0:
                cutoff = bucket_id
        value_cols = [F.col(name).cast("double") for name in columns]
        head = df.where(bucket >= cutoff).select("key", *value_cols).toArrow()
        self.head = df.sparkSession.sparkContext.broadcast(
            [c.to_numpy() for c in head.columns]
        )
        self.tail = df.where(bucket < cutoff).select("key", *value_cols)


def sum_lookup_values(docs: DataFrame, tables: Sequence[KeyLookupTable]) -> DataFrame:
    """Replace `text` with the value columns of `tables`, each summed over the document's keys."""
    heads = [(table.keys_of, table.columns, table.head) for table in tables]

    def sum_head_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [pd.Index(head.value[0]) for _, _, head in heads]
        for batch, texts in text_chunks(batches, _CHUNK_BYTES):
            batch = batch.drop_columns("text")
            for i, (index, (extract_keys, columns, head)) in enumerate(
                zip(indexes, heads)
            ):
                keys, lengths = extract_keys(texts)
                positions = index.get_indexer(keys)
                offsets = arrays.lengths_to_offsets(lengths)
                for name, values in zip(columns, head.value[1:]):
                    sums = arrays.range_sums(np.append(values, 0)[positions], offsets)
                    batch = batch.append_column(name, pa.array(sums))
                misses = np.flatnonzero(positions < 0)
                tail_keys = arrays.to_list_array(
                    keys[misses], np.diff(np.searchsorted(misses, offsets))
                )
                batch = batch.append_column(f"rare_{i}", tail_keys)
            yield batch

    new_columns = {}
    for i, table in enumerate(tables):
        new_columns |= dict.fromkeys(table.columns, F.lit(None).cast("double"))
        new_columns[f"rare_{i}"] = F.lit(None).cast("array<bigint>")
    schema = docs.drop("text").withColumns(new_columns).schema
    head_sums = docs.mapInArrow(sum_head_values, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    head_sums = materialize(head_sums)

    result = head_sums.drop(*(f"rare_{i}" for i in range(len(tables))))
    for i, table in enumerate(tables):
        tail_sums = (
            head_sums.select("row", F.explode(f"rare_{i}").alias("key"))
            .join(table.tail, "key")
            .groupBy("row")
            .agg(
                F.struct(*(F.sum(name).alias(name) for name in table.columns)).alias(
                    "rest"
                )
            )
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"rest.{name}") for name in table.columns
        }
        result = result.join(tail_sums, "row", "left").withColumns(totals).drop("rest")
    return result.drop("row")


def _sum_by_key(keys: np.ndarray, *weights: np.ndarray | None) -> list[np.ndarray]:
    codes, unique_keys = pd.factorize(keys)
    return [
        unique_keys,
        *(np.bincount(codes, weight).astype(np.int64) for weight in weights),
    ]
