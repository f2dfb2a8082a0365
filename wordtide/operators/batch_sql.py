"""Runs a user-supplied SQL query separately on each batch of words."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.operators.batch_sets import BatchSet
from wordtide.operators.ranking import ROW_ORDER
from wordtide.workspace import new_scratch_path

COUNT_PER_WORD_SQL = "SELECT word, count(*) AS total FROM words GROUP BY word"

# A table of this many batch times stays below the broadcast threshold, so it is always broadcast.
_BATCHES_PER_PLAN = 1 << 17
_BROADCAST_LIMIT = "4m"
_ORDER_PRESERVING_NODES = {
    "WithCTE",
    "GlobalLimit",
    "LocalLimit",
    "Offset",
    "Project",
    "SubqueryAlias",
}


class BatchQuery:
    """An SQL query on the table `words(word)`. Invalid SQL raises Spark's error on construction."""

    def __init__(self, spark: SparkSession, sql: str = COUNT_PER_WORD_SQL):
        self._sql = sql.strip().rstrip(";")
        self._order = _get_sort_keys(spark.sql(self._on("SELECT '' AS word")))

    def answer(self, words: DataFrame, batches: BatchSet) -> DataFrame:
        """Run the query on the `words` of each of `batches`, prepending `batch_ms` to the results.

        The query runs as a lateral subquery, which Spark decorrelates into one plan for many
        batches. Unsupported queries, such as a self anti-join, fall back to running batch by batch.
        So do queries that sort by an expression they do not select; these get a `ROW_ORDER` column.
        """
        with _temp_view(words) as view:
            if self._order is not None:
                try:
                    return self._all_at_once(words.sparkSession, view, batches)
                except AnalysisException as error:
                    if not (error.getCondition() or "").startswith(
                        "UNSUPPORTED_SUBQUERY"
                    ):
                        raise
            return self._one_by_one(words.sparkSession, view, batches)

    def in_order(self, results: DataFrame) -> DataFrame:
        """Number stored `results` within each batch as `ROW_ORDER`, if the query has sort keys."""
        if not self._order:
            return results
        renamed = results.toDF(
            "batch_ms", *(f"_{n}" for n in range(len(results.columns) - 1))
        )
        row_number = F.row_number().over(
            Window.partitionBy("batch_ms").orderBy(*self._order)
        )
        return renamed.select("*", row_number).toDF(*results.columns, ROW_ORDER)

    def _on(self, rows: str) -> str:
        return f"WITH words AS ({rows}) SELECT * FROM (\n{self._sql}\n)"

    def _on_batch(self, view: str, batch_ms: str | int) -> str:
        return self._on(
            f"SELECT word FROM {view} AS source WHERE source.batch_ms = {batch_ms}"
        )

    def _all_at_once(
        self, spark: SparkSession, view: str, batches: BatchSet
    ) -> DataFrame:
        # Lateral joins do not support hints, so set the broadcast threshold in a cloned session.
        session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", _BROADCAST_LIMIT)

        def query_batches(batch_times: list[int]) -> DataFrame:
            table = pa.table({"batch_ms": pa.array(batch_times, pa.int64())})
            with _temp_view(session.createDataFrame(table)) as batches_view:
                return session.sql(
                    f"SELECT batch.batch_ms, answer.* FROM {batches_view} AS batch"
                    f" JOIN LATERAL ({self._on_batch(view, 'batch.batch_ms')}) AS answer"
                )

        results = [
            query_batches(batch_times)
            for batch_times in batches.groups(_BATCHES_PER_PLAN)
        ]
        return reduce(DataFrame.union, results or [query_batches([])])

    def _one_by_one(
        self, spark: SparkSession, view: str, batches: BatchSet
    ) -> DataFrame:
        def query_batch(batch_ms: int) -> DataFrame:
            batch_col = F.lit(batch_ms).cast("long").alias("batch_ms")
            rows = spark.sql(self._on_batch(view, batch_ms)).select(batch_col, "*")
            if self._order is None:
                return rows.withColumn(ROW_ORDER, F.monotonically_increasing_id())
            return rows

        scratch_path = new_scratch_path(spark, "answers")
        query_batch(0).limit(0).write.parquet(scratch_path)
        for (batch_ms,) in batches.groups(1):
            query_batch(batch_ms).write.mode("append").parquet(scratch_path)
        return spark.read.parquet(scratch_path)


def query_each_batch(words: DataFrame, sql: str = COUNT_PER_WORD_SQL) -> DataFrame:
    """Run `sql` on every batch of `words`, exposed as the table `words(word)`."""
    return (
        BatchQuery(words.sparkSession, sql)
        .answer(words, BatchSet.of(words))
        .drop(ROW_ORDER)
    )


def _get_sort_keys(df: DataFrame) -> list[Column] | None:
    """Return the ORDER BY keys as columns `_0`, `_1`, ..., or None if any key is not selected."""
    plan = df._jdf.queryExecution().analyzed()
    output_attrs = [plan.output().apply(i) for i in range(len(df.columns))]
    while plan.nodeName() in _ORDER_PRESERVING_NODES:
        plan = plan.children().last()
    sort_keys = []
    for key_index in range(plan.order().size() if plan.nodeName() == "Sort" else 0):
        key = plan.order().apply(key_index)
        positions = [
            i for i, attr in enumerate(output_attrs) if attr.semanticEquals(key.child())
        ]
        if not positions:
            return None
        direction = f"{key.direction().sql()} {key.nullOrdering().sql()}"
        sort_keys.append(
            getattr(F, direction.lower().replace(" ", "_"))(f"_{positions[0]}")
        )
    return sort_keys


@contextmanager
def _temp_view(rows: DataFrame) -> Iterator[str]:
    name = f"wordtide_{uuid.uuid4().hex}"
    rows.createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)
