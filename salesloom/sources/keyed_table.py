"""A versioned table that supports upserts by key on plain Parquet."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, rank

from salesloom import storage
from salesloom.operators.joins import null_safe_join

_FULL, _CHANGE = "full", "change"
_FOLDER = re.compile(rf"([0-9]+)-({_FULL}|{_CHANGE})")


class KeyedTable:
    """A merge-on-read table of versioned directories, each holding a full snapshot or a delta.

    An upsert writes only the affected keys and never modifies earlier versions. A directory is visible
    only after Spark commits it, so an interrupted write leaves the previous version readable.
    Rewriting a committed version, as a replayed micro-batch does, is a no-op. Every
    `compact_after` deltas, the table is compacted into a new snapshot to keep reads cheap; older
    directories can then be expired by the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 20,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._empty = spark.sql(
            f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        folders = self._current_folders()
        return folders[-1][0] + 1 if folders else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to version `before`."""
        folders = self._current_folders(before)
        snapshot_paths = [
            self._folder(*folder) for folder in folders if folder[1] == _FULL
        ]
        delta_paths = [
            self._folder(*folder) for folder in folders if folder[1] == _CHANGE
        ]
        snapshot_df = (
            self.spark.read.schema(self.schema).parquet(*snapshot_paths)
            if snapshot_paths
            else self._empty
        )
        if not delta_paths:
            return snapshot_df
        delta_df = latest_df = self.spark.read.schema(
            f"{self.schema}, _version bigint, _deleted boolean"
        ).parquet(*delta_paths)
        if len(delta_paths) > 1:
            version_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
            latest_df = delta_df.withColumn("_age", rank().over(version_window)).where(
                "_age = 1"
            )
        latest_df = latest_df.where("NOT _deleted").select(*snapshot_df.columns)
        return (
            null_safe_join(
                snapshot_df, delta_df.select(*self.keys), self.keys, "left_anti"
            ).unionByName(latest_df)
            if snapshot_paths
            else latest_df
        )

    def replace(self, version: int, rows: DataFrame) -> None:
        """Write `rows` as a full snapshot of the table."""
        self._write_once(
            rows.select(*self._empty.columns), self._folder(version, _FULL)
        )

    def upsert(self, version: int, rows: DataFrame, deleted: str = "false") -> None:
        """Upsert `rows`, replacing all existing rows with matching keys.

        Rows matching the SQL predicate `deleted` are tombstones: they delete their key and insert nothing.
        """
        delta_df = rows.select(
            *self._empty.columns,
            lit(version).cast("bigint").alias("_version"),
            expr(deleted).alias("_deleted"),
        )
        self._write_once(delta_df, self._folder(version, _CHANGE))
        if len(self._current_folders(before=version + 1)) > self.compact_after:
            self.replace(version, self.read(before=version + 1))

    def _write_once(self, rows: DataFrame, folder: str) -> None:
        if not storage.is_complete(self.spark, folder):
            rows.write.mode("overwrite").parquet(folder)

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}-{kind}"

    def _current_folders(self, before: int | None = None) -> list[tuple[int, str]]:
        """Return `(version, kind)` for the latest committed snapshot, if any, and the committed deltas after it."""
        matches = filter(
            None, map(_FOLDER.fullmatch, storage.list_dir(self.spark, self.path))
        )
        folders = []
        for version, kind in sorted(
            ((int(match[1]), match[2]) for match in matches), reverse=True
        ):
            if (before is None or version < before) and storage.is_complete(
                self.spark, self._folder(version, kind)
            ):
                folders.append((version, kind))
                if kind == _FULL:
                    break
        return folders[::-1]
