"""Upserts and deletes by key on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.operators.skew import join_skewed
from wordtide.sinks.parts import PartFolder

_DELETED_COLUMN = "deleted"
_SEED_VERSION = -1


class KeyedTable:
    """A merge-on-read table made up of a snapshot and the versioned changes written since.

    A change replaces all rows for its keys, so a micro-batch writes only the keys that it modifies.
    Changes are compacted into a new snapshot once there are `compact_every` of them and their total
    size reaches that of the old one. This keeps the rewrite cost proportional to the changes rather
    than to the table. If `unique` is false, a key may have multiple rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        *,
        unique: bool = True,
        compact_every: int = 24,
    ):
        self._keys = list(keys)
        self._unique = unique
        self._join = DataFrame.join if unique else join_skewed
        self._compact_every = compact_every
        self._snapshots = PartFolder(spark, f"{path}/snapshots", schema=schema)
        self._changes = PartFolder(
            spark, f"{path}/changes", schema=f"{schema}, {_DELETED_COLUMN} BOOLEAN"
        )
        fields = self._snapshots.read_parts([]).schema
        self._columns = [F.col(field.name).cast(field.dataType) for field in fields]

    @property
    def next_number(self) -> int:
        """The next version number, for jobs that have no micro-batch ID."""
        return self._changes.next_number

    def has_content(self, before: int | None = None) -> bool:
        """Return whether any snapshot or change exists, optionally before version `before`."""
        return bool(self._snapshots.parts(before) or self._changes.parts(before))

    def seed(self, df: DataFrame) -> None:
        """Write `df` as the initial snapshot. No-op if the table already exists."""
        if not self.has_content():
            self._snapshots.put(_SEED_VERSION, df.select(*self._columns))

    def apply(
        self, version: int, df: DataFrame, delete: Column | bool = False
    ) -> DataFrame:
        """Upsert `df` as `version`. Rows matching `delete` become tombstones for their keys.

        Reapplying a version is a no-op. Returns the upserted rows as stored.
        """
        flagged_df = df.select(*self._columns, F.lit(delete).alias(_DELETED_COLUMN))
        changes_df = self._changes.put(version, flagged_df)
        snapshot_version = self._snapshot_number()
        if self._is_worth_compacting(snapshot_version):
            self._snapshots.put(version, self.read())
            # Retain the previous snapshot and its changes for in-flight readers.
            self._snapshots.discard(before=snapshot_version)
            self._changes.discard(before=snapshot_version + 1)
        return _select_upserts(changes_df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the table as it was before version `before`."""
        snapshot_version = self._snapshot_number(before)
        parts = [
            part
            for part in self._changes.parts(before)
            if part.number > snapshot_version
        ]
        if not parts:
            return self._snapshots.read_latest(before)

        changes_df = self._changes.read_parts(parts, number_as="_number")
        latest_versions_df = changes_df.groupBy(*self._keys).agg(
            F.max("_number").alias("_number")
        )
        if len(parts) > 1 and self._unique:
            changes_df = _get_latest_changes(changes_df, self._keys)
        elif len(parts) > 1:
            changes_df = self._join(
                changes_df, latest_versions_df, [*self._keys, "_number"], "left_semi"
            )
        upserts_df = _select_upserts(changes_df).select(*self._columns)
        if not self._snapshots.parts(before):
            return upserts_df
        snapshot_df = self._snapshots.read_latest(before)
        return upserts_df.unionByName(
            self._join(snapshot_df, latest_versions_df, self._keys, "left_anti")
        )

    def _is_worth_compacting(self, snapshot_version: int) -> bool:
        changes = [
            part for part in self._changes.parts() if part.number > snapshot_version
        ]
        if len(changes) < self._compact_every:
            return False
        return self._changes.size(changes) >= self._snapshots.size(
            self._snapshots.parts()[-1:]
        )

    def _snapshot_number(self, before: int | None = None) -> int:
        return max(
            (part.number for part in self._snapshots.parts(before)),
            default=_SEED_VERSION,
        )


def _get_latest_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key in one scan, dropping null keys to match join semantics.

    A unique key has at most one row per version, so the number of versions bounds the window size.
    """
    for key in keys:
        changes_df = changes_df.filter(F.col(key).isNotNull())
    latest_version = F.max("_number").over(Window.partitionBy(*keys))
    return changes_df.withColumn("_last", latest_version).filter("_number = _last")


def _select_upserts(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~F.col(_DELETED_COLUMN)).drop(_DELETED_COLUMN)
