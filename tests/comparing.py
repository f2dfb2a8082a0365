"""Helpers for comparing DataFrames with DuckDB results and inspecting query execution."""

from __future__ import annotations

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from wordtide.sources.tables import SCHEMAS, table_path
from wordtide.streaming.job import Job


def query_duckdb(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query result.

    Row order is ignored, and doubles are compared to nine significant digits.
    """
    actual = df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        if actual[field.name].equals(expected[field.name]):
            continue
        values = zip(actual[field.name].to_pylist(), expected[field.name].to_pylist())
        for i, (left, right) in enumerate(values):
            matches = left == right or (
                isinstance(left, float) and math.isclose(left, right)
            )
            assert matches, (
                actual.slice(i, 1).to_pylist(),
                expected.slice(i, 1).to_pylist(),
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_input_rows(job: Job) -> int:
    """Count the rows that a completed run's tasks read from files and caches."""
    sc = job.spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    rows_by_stage = {}
    for job_id in tracker.getJobIdsForGroup(job.query.runId):
        stages = []
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            # A full status store evicts skipped stages first. They read no input and are safe to
            # ignore, but no other stage may be missing.
            with contextlib.suppress(Py4JJavaError):
                stages.append(store.lastStageAttempt(stage_id))
        completed = [stage for stage in stages if stage.status().name() == "COMPLETE"]
        assert len(completed) >= store.job(job_id).numCompletedStages()
        rows_by_stage |= {stage.stageId(): stage.inputRecords() for stage in stages}
    return sum(rows_by_stage.values())


def get_executed_plans(spark: SparkSession, since: int = 0) -> list[str]:
    """Return the physical plans of the session's recent SQL executions with ID >= `since`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = map(executions.apply, range(executions.size()))
    return [e.physicalPlanDescription() for e in executions if e.executionId() >= since]


def next_execution_id(spark: SparkSession) -> int:
    """Return the ID that the session's next SQL execution will be assigned."""
    spark.range(0).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().executionId() + 1
