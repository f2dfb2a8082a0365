"""Streaming job lifecycle: start, await termination and stop."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.filesystem import FileSystem
from wordtide.session import is_local
from wordtide.sources.base import Source
from wordtide.sources.lines import Socket
from wordtide.workspace import cached, materialize, new_scratch_path

BatchHandler = Callable[[DataFrame, int], None]
"""A `foreachBatch` callback. After a failure it is called again with the same data and batch ID."""

Reader = Callable[[], DataFrame]

IS_INPUT = "_is_input"

# Keep state on disk rather than on the heap, and checkpoint only each micro-batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a job temporarily modifies the session config, so jobs start one at a time.
_START_LOCK = Lock()


class Job:
    """A streaming query and the directory that holds its checkpoint, state and outputs.

    If `folder` already exists, the job resumes from its checkpoint. If no `folder` is given, the
    job starts from scratch in a new directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, folder: str | None, interval_ms: int):
        if interval_ms <= 0:
            raise ValueError(
                f"the batch interval must be positive, not {interval_ms} ms"
            )
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "stream")
        self.interval_ms = interval_ms
        self.query: StreamingQuery | None = None
        self._follow = False
        self._socket: Socket | None = None
        self._receiver: StreamingQuery | None = None
        self._outputs: dict[str, Reader] = {}

    def path(self, name: str) -> str:
        """Return the path of the output or state called `name` in the job directory."""
        return f"{self.folder}/{name}"

    def identity(self) -> str:
        """Get or create a unique job ID that is stable for the lifetime of the job directory."""
        fs = FileSystem(self.spark, self.folder)
        if not fs.names_in(self.path("identity")):
            fs.make_folder(self.path(f"identity/{uuid.uuid4().hex}"))
        return fs.names_in(self.path("identity"))[0]

    def read(self, source: Source | Socket, *columns: str) -> DataFrame:
        """Read the given columns of `source` as a stream."""
        if isinstance(source, Socket):
            self._socket = source
            source = source.spooled(self.spark, self.path("spool"))
        self._follow |= source.follow
        return source.stream(self.spark, columns)

    def start(self, stream: DataFrame, handler: BatchHandler, **outputs: Reader) -> Job:
        """Start a query that passes each micro-batch of `stream` to `handler`.

        Spark cannot fuse operators across `foreachBatch`, so prefer tokenizing inside the handler.
        `outputs` maps names to the readers used by `output`. The main output is called `result`.
        """
        self._outputs = outputs
        writer = stream.writeStream.option(
            "checkpointLocation", self.path("checkpoint")
        )
        if self._follow:
            writer = writer.trigger(processingTime=f"{self.interval_ms} milliseconds")
        else:
            writer = writer.trigger(availableNow=True)
        with _START_LOCK, _stream_defaults(self.spark):
            self.query = writer.outputMode("update").foreachBatch(handler).start()
        if self._socket:
            spool_dir = self.path("spool")
            self._receiver = self._socket.receive(
                stream.sparkSession, spool_dir, self.interval_ms
            )
        return self

    def start_aggregated(
        self, stream: DataFrame, handler: BatchHandler, **outputs: Reader
    ) -> Job:
        """Like `start`, but for a streaming aggregation; `handler` receives the updated rows.

        Spark updates the state store only when those rows are evaluated. After a restart the
        handler may skip the first micro-batch as already written, so it is materialized here.
        """
        may_be_replay = FileSystem(self.spark, self.folder).exists(
            self.path("checkpoint")
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            handler(materialize(batch_df) if may_be_replay else batch_df, batch_id)
            may_be_replay = False

        return self.start(stream, process_batch, **outputs)

    def start_with_input(
        self,
        aggregated_df: DataFrame,
        input_df: DataFrame,
        handler: BatchHandler,
        **outputs: Reader,
    ) -> Job:
        """Like `start_aggregated`, but `handler` also receives the micro-batch's `input_df` rows.

        This keeps data that only the current micro-batch needs out of the state store. The cost is
        that the input is scanned twice, once per branch, and Spark's progress reports count both.

        The branches are unioned by name and distinguished by the `IS_INPUT` column. Evaluating them
        updates the state store, so a handler that runs more than one action must cache them.
        """
        updates_df = aggregated_df.withColumn(IS_INPUT, F.lit(False))
        union_df = updates_df.unionByName(
            input_df.withColumn(IS_INPUT, F.lit(True)), allowMissingColumns=True
        )
        started_batch_ids = FileSystem(self.spark, self.folder).names_in(
            self.path("checkpoint/offsets")
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if str(batch_id) in started_batch_ids:
                # The handler may skip output an earlier run wrote, so count() forces the state update.
                with cached(batch_df):
                    batch_df.count()
                    handler(batch_df, batch_id)
            else:
                handler(batch_df, batch_id)

        return self.start(union_df, process_batch, **outputs)

    def wait(self) -> Job:
        """Block until the input is exhausted or the job is stopped. Raise if the job fails."""
        try:
            while not self.query.awaitTermination(1):
                if self._receiver and (error := self._receiver.exception()):
                    raise error
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop the job immediately. An interrupted micro-batch is reprocessed on restart."""
        for query in filter(None, [self._receiver, self.query]):
            query.stop()

    def output(self, name: str = "result") -> DataFrame:
        """Return the rows written so far to the output called `name`."""
        return self._outputs[name]()

    def result(self) -> DataFrame:
        """Wait for the job to terminate and return its main output."""
        return self.wait().output()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults to unset config keys while a query starts."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    # Without this limit, a micro-batch with many files launches one listing task per file.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    defaults = _STATE_SETTINGS | listing_conf
    if is_local(spark):
        # Each shuffle partition opens its own state store, and Spark cannot coalesce them later.
        defaults["spark.sql.shuffle.partitions"] = parallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
