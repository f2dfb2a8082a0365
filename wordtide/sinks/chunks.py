"""Chunked export through a user-supplied writer, for targets that have no Spark connector."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wordtide.filesystem import FileSystem
from wordtide.operators.batch_sets import BatchSet
from wordtide.sinks.batches import BatchTable
from wordtide.sinks.files import new_file

CHUNK_ROWS = 500

ChunkWriter = Callable[[str, pa.RecordBatch], None]
"""Writes one chunk, given its ID and rows."""

WriterFactory = Callable[[int], AbstractContextManager[ChunkWriter]]
"""Opens a writer for the given partition ID. The factory is pickled and sent to the executors."""


class ChunkTarget(ABC):
    """A destination for exported counts."""

    @abstractmethod
    def delivery(
        self, delivery_id: int, batches: BatchSet
    ) -> AbstractContextManager[WriterFactory]:
        """Return a context manager for a delivery whose rows replace earlier ones for `batches`.

        After a failure, the same delivery or one of its partitions is retried.
        """


class ChunkFolder(ChunkTarget):
    """Writes chunks as Parquet with a `chunk_id` column. Each delivery is committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "ts BIGINT, word STRING, count BIGINT, chunk_id STRING"
        self._table = BatchTable(spark, path, clock="ts", schema=schema)
        self._files = FileSystem(spark, path)

    @contextmanager
    def delivery(self, delivery_id: int, batches: BatchSet) -> Iterator[WriterFactory]:
        staging_path = self._table.pending_path()
        self._files.make_folder(staging_path)
        yield partial(_open_parquet_writer, self._files.arrow_uri(staging_path))
        self._table.replace_with_folder(delivery_id, batches, staging_path)

    def read(self) -> DataFrame:
        return self._table.read()


def write_in_chunks(
    df: DataFrame,
    writer_factory: WriterFactory,
    id_prefix: str,
    chunk_rows: int = CHUNK_ROWS,
) -> None:
    """Write `df` in chunks of 1 to `chunk_rows` rows, with chunk IDs starting with `id_prefix`.

    Each non-empty partition opens one writer on its executor and closes it even on failure.
    """
    if chunk_rows < 1:
        raise ValueError("a chunk must have room for at least one row")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, chunk_rows)
            for batch in batches
            for start in range(0, batch.num_rows, chunk_rows)
        )
        first_chunk = next(chunks, None)
        if first_chunk is not None:
            partition = TaskContext.get().partitionId()
            with writer_factory(partition) as write_chunk:
                for index, chunk in enumerate(chain([first_chunk], chunks)):
                    write_chunk(f"{id_prefix}-{partition}-{index}", chunk)
        return iter(())

    df.mapInArrow(write_partition, df.schema).write.format("noop").mode("append").save()


@contextmanager
def _open_parquet_writer(folder: str, partition: int) -> Iterator[ChunkWriter]:
    schema = pa.schema(
        {
            "ts": pa.int64(),
            "word": pa.string(),
            "count": pa.int64(),
            "chunk_id": pa.string(),
        }
    )
    filesystem, path = fs.FileSystem.from_uri(f"{folder}/{partition}.parquet")
    with new_file(filesystem, path) as stream, pq.ParquetWriter(
        stream, schema
    ) as writer:

        def write_chunk(chunk_id: str, chunk: pa.RecordBatch) -> None:
            chunk_with_id = chunk.append_column(
                "chunk_id", pa.repeat(chunk_id, chunk.num_rows)
            )
            writer.write_batch(chunk_with_id.cast(schema))

        yield write_chunk
