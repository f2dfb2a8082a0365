"""Skew-tolerant joins for data where one key holds a large share of the rows.

The lookup table's size is estimated first. A small table is broadcast to avoid a shuffle.
Otherwise the join is salted: the rows of each hot key are spread across several tasks, and the
table's entries for that key are replicated to each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from wordtide.session import get_shuffle_partitions
from wordtide.workspace import materialize_with_metrics

BROADCAST_SETTING = "spark.wordtide.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16
# Keys are counted in hash buckets, which bounds the cost of detecting hot keys.
_BUCKETS_PER_TASK = 256


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


class LookupTable:
    """A lookup table that is materialized and sized once, then reused across joins."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, metrics = materialize_with_metrics(
            table, size=F.sum(_estimate_row_bytes(table))
        )
        self.is_small = (metrics["size"] or 0) <= get_broadcast_threshold(
            table.sparkSession
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to the table. `how` is `inner`, `left`, `left_semi` or `left_anti`."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        salter = KeySalter(rows, self.keys)
        return (
            salter.deal(rows)
            .join(salter.copy(self.table), salter.join_keys, how)
            .drop(salter.COLUMN)
        )


def join_skewed(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a lookup `table` with few entries per key."""
    return LookupTable(table, keys).join(rows, how)


class KeySalter:
    """Salts hot keys, splitting their rows into slices to keep shuffle partitions balanced."""

    COLUMN = "_salt"

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.join_keys = [*keys, self.COLUMN]
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        # Cast to string so both join sides hash identically even if one has a narrower type.
        key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
        self._bucket = F.pmod(key_hash, num_partitions * _BUCKETS_PER_TASK)
        bucket_counts, metrics = materialize_with_metrics(
            rows.groupBy(self._bucket.alias("_bucket")).count(), total=F.sum("count")
        )
        self.total_rows = metrics["total"] or 0
        # Quarter-partition slices keep the load even when several hash to the same partition.
        rows_per_slice = self.total_rows // (4 * num_partitions) + 1
        # At most 4 * num_partitions buckets can exceed a slice, so this is safe to broadcast.
        self._hot = bucket_counts.filter(F.col("count") > rows_per_slice).select(
            "_bucket", F.ceil(F.col("count") / rows_per_slice).alias("_slices")
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is deterministic across task retries, and also spreads out identical rows from
        different partitions. Columns containing maps are excluded because Spark cannot hash them.
        """
        hashable_columns = (name for name, dtype in rows.dtypes if "map<" not in dtype)
        row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns)
        return self._salted(rows, F.pmod(row_hash, F.col("_slices")))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each lookup row once for every salt value of its key."""
        salts = F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1)
        return self._salted(table, F.explode(salts))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.withColumn("_bucket", self._bucket)
            .join(F.broadcast(self._hot), "_bucket", "left")
            .fillna({"_slices": 1})
            .select(*rows.columns, salt.alias(self.COLUMN))
        )


def _estimate_row_bytes(table: DataFrame) -> Column:
    size = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot bound the size of the nested column {field.name}")
    return size
