"""Audits the offset ranges that consumers reported for their batches.

A sweep line avoids exploding ranges into offsets or comparing them pairwise. Each range adds +1 at
its start and -1 at its end, and a running sum gives the number of ranges covering each interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.offsets import (
    GROUP_PARTITION_KEY,
    PARTITION_KEY,
    latest_commits,
)
from wordtide.operators.prefix import block_index, with_prefix_aggregates
from wordtide.operators.ranges import join_ranges
from wordtide.workspace import materialize


def safe_offsets(reports: DataFrame) -> DataFrame:
    """Return the submitted end offset and first unsuccessful offset per group and partition."""
    boundaries = _range_boundaries(_offset_ranges(reports))
    return boundaries.groupBy(*GROUP_PARTITION_KEY).agg(
        F.max("offset").alias("submitted_offset"),
        F.min(F.when(F.col("successes_after") == 0, F.col("offset"))).alias(
            "safe_offset"
        ),
    )


def find_unsafe_commits(reports: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the latest commits past their safe offset; restarting from them would lose records."""
    positions = latest_commits(commits).join(safe_offsets(reports), GROUP_PARTITION_KEY)
    unsafe_commits = positions.filter(F.col("next_offset") > F.col("safe_offset"))
    return unsafe_commits.select(
        *GROUP_PARTITION_KEY, "commit_id", "next_offset", "safe_offset"
    )


def audit_offsets(reports: DataFrame) -> DataFrame:
    """Return the maximal offset ranges whose `finding` is `skipped`, `failed` or `repeated`.

    An offset is repeated if it succeeded in two different batches.
    """
    ranges = _offset_ranges(reports)
    successes = _trim_batch_overlaps(ranges.filter("succeeded"))
    failures = ranges.filter(~F.col("succeeded"))
    return _build_findings(
        _range_boundaries(successes.select(*ranges.columns).unionByName(failures))
    )


def find_lost_records(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Return records submitted but never processed successfully, once per `group_name`."""
    failed_ranges = _build_findings(_range_boundaries(_offset_ranges(reports))).filter(
        F.col("finding") == "failed"
    )
    lost_records = join_ranges(
        records,
        failed_ranges.drop("finding"),
        PARTITION_KEY,
        "log_offset",
        "from_offset",
        "until_offset",
    )
    return lost_records.select("group_name", *records.columns)


def _offset_ranges(reports: DataFrame) -> DataFrame:
    """Return the reports with a non-empty offset range, treating a null `succeeded` as false."""
    return (
        reports.dropna(subset=PARTITION_KEY)
        .filter(F.col("from_offset") < F.col("until_offset"))
        .fillna({"succeeded": False})
        .select(
            *GROUP_PARTITION_KEY, "batch_ms", "from_offset", "until_offset", "succeeded"
        )
    )


def _trim_batch_overlaps(ranges: DataFrame) -> DataFrame:
    """Trim overlapping ranges so that each batch covers each of its offsets exactly once."""
    batch_key = [*GROUP_PARTITION_KEY, "batch_ms", "succeeded"]
    longest_ranges = (
        ranges.groupBy(*batch_key, "from_offset")
        .agg(F.max("until_offset").alias("until_offset"))
        .withColumn("block", block_index("from_offset"))
    )
    return (
        with_prefix_aggregates(
            longest_ranges,
            batch_key,
            ["from_offset"],
            maxima={"reached": F.col("until_offset")},
        )
        .withColumn("from_offset", F.greatest("from_offset", "reached"))
        .filter(F.col("from_offset") < F.col("until_offset"))
    )


def _range_boundaries(ranges: DataFrame) -> DataFrame:
    """Return each boundary `offset` with the attempt and success counts before and after it."""
    endpoints = F.array(
        F.struct(F.col("from_offset").alias("offset"), F.lit(1).alias("step")),
        F.struct(F.col("until_offset").alias("offset"), F.lit(-1).alias("step")),
    )
    deltas = materialize(
        ranges.select(*GROUP_PARTITION_KEY, "succeeded", F.inline(endpoints))
        .groupBy(*GROUP_PARTITION_KEY, "offset")
        .agg(
            F.sum("step").alias("attempts"),
            F.sum(F.col("step") * F.col("succeeded").cast("int")).alias("successes"),
        )
        .withColumn("block", block_index("offset"))
    )
    count_columns = ("attempts", "successes")
    counts_before = {f"{name}_before": F.col(name) for name in count_columns}
    counts_after = {
        f"{name}_after": F.col(f"{name}_before") + F.col(name) for name in count_columns
    }
    return with_prefix_aggregates(
        deltas, GROUP_PARTITION_KEY, ["offset"], sums=counts_before
    ).withColumns(counts_after)


def _build_findings(boundaries: DataFrame) -> DataFrame:
    """Return one row per run of consecutive offsets with the same finding."""

    def classify(side: str) -> Column:
        return (
            F.when(F.col(f"attempts_{side}") == 0, "skipped")
            .when(F.col(f"successes_{side}") == 0, "failed")
            .when(F.col(f"successes_{side}") > 1, "repeated")
        )

    transitions = boundaries.filter(~classify("before").eqNullSafe(classify("after")))
    runs = with_prefix_aggregates(
        transitions, GROUP_PARTITION_KEY, ["offset"], maxima={"start": F.col("offset")}
    )
    return runs.select(
        *GROUP_PARTITION_KEY,
        F.col("start").alias("from_offset"),
        F.col("offset").alias("until_offset"),
        classify("before").alias("finding"),
    ).dropna(subset=["from_offset", "finding"])
