"""Batched, compressed shuffles for large numbers of small integer records.

A corpus produces at least one record per word, and storing each as a row would multiply its size.
Each task therefore packs the records for a bucket into one compressed row (a parcel). With millions
of buckets, parcels would shrink to single records again, so the shuffle then runs in two stages:
records are first routed to a region (a group of buckets) and repacked there.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.arrays import mix64, find_runs

SCHEMA = "bucket INT, width BIGINT, records BIGINT, packed BINARY"


class BucketRouter(NamedTuple):
    """Hash-partitions records by their first field. `region` is the bucket count per region."""

    buckets: int
    region: int

    @classmethod
    def of(
        cls, spark: SparkSession, total_size: int, bucket_size: int, fan_out: int
    ) -> BucketRouter:
        """Create a router with one bucket per `bucket_size` of input, and at least one per core.

        Two-stage routing is used when the bucket count exceeds `fan_out`.
        """
        num_buckets = max(
            -(-total_size // bucket_size), spark.sparkContext.defaultParallelism
        )
        return cls(num_buckets, 1 if num_buckets <= fan_out else isqrt(num_buckets))

    def send(self, fields: Sequence[np.ndarray]) -> pa.RecordBatch:
        region_ids = mix64(fields[0]).view(np.uint64) % self.buckets // self.region
        return pack(
            region_ids.astype(np.min_scalar_type(self.buckets // self.region)), fields
        )

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle packed rows to one task per bucket, ignoring the session's partition count."""

        def repack(group: pa.Table) -> pa.Table:
            widths = group["width"].unique().to_pylist()
            direct_router = BucketRouter(self.buckets, 1)
            return pa.Table.from_batches(
                [direct_router.send(unpack(group, width)) for width in widths]
            )

        if self.region > 1:
            # Salt by the source partition id so that routing is deterministic across task retries.
            salted_bucket = (
                F.col("bucket") * self.region + F.spark_partition_id() % self.region
            )
            salted_groups = self._by_bucket(
                packed_df.withColumn("bucket", salted_bucket)
            )
            packed_df = salted_groups.applyInArrow(repack, SCHEMA)
        return self._by_bucket(packed_df)

    def _by_bucket(self, packed_df: DataFrame) -> GroupedData:
        return packed_df.repartitionById(self.buckets, F.col("bucket")).groupBy(
            "bucket"
        )


def pack(bucket_ids: np.ndarray, fields: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Delta-encode and compress records into one row per bucket. Small deltas compress best."""
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    starts, sizes = find_runs(bucket_ids)
    deltas = np.empty((len(fields), len(order)), "<i8")
    for row, field in zip(deltas, fields):
        values = field[order]
        row[1:] = values[1:] - values[:-1]
        row[starts] = values[starts]
        # Zigzag encoding zeroes the high bytes of small negative deltas too.
        row[:] = (row << 1) ^ (row >> 63)
    byte_planes = (
        deltas.view(np.uint8).reshape(len(fields), len(order), 8).transpose(0, 2, 1)
    )
    codec = pa.Codec("zstd", 1)
    payloads = [
        codec.compress(byte_planes[:, :, start : start + size].ravel(), asbytes=True)
        for start, size in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int32),
            "width": np.full(len(sizes), len(fields)),
            "records": sizes,
            "packed": pa.array(payloads, pa.binary()),
        }
    )


def unpack(table: pa.Table, width: int) -> np.ndarray:
    """Decode the records that have `width` fields into an int64 array with one row per field."""
    table = table.filter(pc.equal(table["width"], width))
    sizes = table["records"].to_pylist()
    fields = np.empty((width, sum(sizes)), np.int64)
    codec, start = pa.Codec("zstd"), 0
    for size, payload in zip(sizes, table["packed"]):
        byte_planes = np.frombuffer(
            codec.decompress(payload.as_buffer(), 8 * width * size), np.uint8
        )
        deltas = np.stack(
            list(byte_planes.reshape(width, 8, size).transpose(1, 0, 2)), axis=2
        )
        deltas = deltas.view("<u8").reshape(width, size)
        deltas = (deltas >> 1).view(np.int64) ^ -(deltas & 1).view(np.int64)
        np.cumsum(deltas, axis=1, out=fields[:, start : start + size])
        start += size
    return fields
