"""Incremental Parquet tables with idempotent batch writes."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by, split_part, struct
from pyspark.sql.types import StructType

from finloom.functions.columns import quoted
from finloom.operators.joins import BROADCAST_BYTES, null_safe_join, total_bytes
from finloom.session import materialize, materialize_with_metrics
from finloom.sources.location import Location
from finloom.sources.tables import FILE_STREAM_OPTIONS

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
# A row filter that depends only on the key columns.
ScopeFn = Callable[[DataFrame], DataFrame]

SCHEMA_FILE = "_schema.json"
# Compact once a table has this many delta commits and their total size reaches this fraction of the snapshot's.
COMPACT_FROM_BATCHES = 16
COMPACTION_THRESHOLD_RATIO = 0.25


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


class _BatchPartitionedTable:
    """A table partitioned by batch, readable as plain Parquet by batch and streaming readers.

    Each batch is staged next to the table and then renamed into it, so readers never see a partial
    partition and downstream streams never see a replayed batch under new file names. The first batch
    defines the schema.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._drafts = Location(folder.spark, f"{folder}.drafts")

    def exists(self) -> bool:
        return (self.folder / SCHEMA_FILE).exists()

    def read(self) -> DataFrame:
        return self._read([self.folder])

    def read_stream(self) -> DataFrame:
        """Read the table as a stream of existing and future batches."""
        schema = self._schema()
        reader = self.folder.spark.readStream.schema(schema).options(
            **FILE_STREAM_OPTIONS
        )
        return reader.parquet(self.folder.pattern).select(*map(quoted, schema.names))

    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads((self.folder / SCHEMA_FILE).read_text()))

    def _read(self, folders: Iterable[Location]) -> DataFrame:
        spark, schema = self.folder.spark, self._schema()
        paths = [folder.pattern for folder in folders if folder.exists()]
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        return (
            reader.parquet(*paths).select(*map(quoted, schema.names))
            if paths
            else empty_table(spark, schema)
        )

    def _draft(self, rows: DataFrame, *partition_by: str) -> Location:
        if not self.exists():
            self.folder.make_folder()
            staged_schema = self._drafts.fresh_child()
            staged_schema.write_text(rows.schema.json())
            staged_schema.publish_as(self.folder / SCHEMA_FILE)
        staging_dir = self._drafts.fresh_child()
        rows.write.partitionBy(*partition_by).parquet(staging_dir.path)
        return staging_dir


class AppendTable(_BatchPartitionedTable):
    """An append-only table partitioned as ``batch=<n>``."""

    def holds(self, batch_id: int) -> bool:
        return (self.folder / f"batch={batch_id}").exists()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows`` unless the batch is already committed."""
        if not self.holds(batch_id):
            self._draft(rows).publish_as(self.folder / f"batch={batch_id}")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read([self.folder / f"batch={batch_id}"])


class DailyAppendTable(_BatchPartitionedTable):
    """An append-only table partitioned as ``<day column>=<date>/batch=<n>`` so days can be read independently."""

    def __init__(self, folder: Location, day_column: str):
        super().__init__(folder)
        self.day_column = day_column

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows`` to their day partitions, skipping partitions that already contain the batch."""
        staging_dir = self._draft(
            rows.hint("rebalance", self.day_column), self.day_column
        )
        for partition in self._days_in(staging_dir):
            target = self.folder / f"{partition}/batch={batch_id}"
            if not target.exists():
                (self.folder / partition).make_folder()
                (staging_dir / partition).publish_as(target)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        return self._read(self.folder / f"{self.day_column}={day}" for day in days)

    def read_batch(self, batch_id: int, days: Iterable[date]) -> DataFrame:
        """Read the rows that one batch appended to the given day partitions."""
        return self._read(
            self.folder / f"{self.day_column}={day}/batch={batch_id}" for day in days
        )

    def _days_in(self, folder: Location) -> list[str]:
        return [
            name for name in folder.names() if name.startswith(f"{self.day_column}=")
        ]


class _Commit(NamedTuple):
    """A ``MergeTable`` commit folder: either a full snapshot (``whole``) or one batch's delta (``changes``)."""

    number: int
    kind: str
    batch_id: int

    def __str__(self) -> str:
        return f"{self.number:012d}.{self.kind}.{self.batch_id}"


class MergeTable:
    """A merge-on-read table with one row per key. Merges append only changed rows and tombstones.

    Reads return the latest row for each key. Each commit is a folder published by a single rename, so an
    interrupted merge leaves the previous version readable. The batch ID in its name is used to detect replays.
    """

    def __init__(self, folder: Location, keys: Sequence[str]):
        self.folder, self.keys = folder, list(keys)

    def exists(self) -> bool:
        return bool(self._steps())

    def holds(self, batch_id: int | None) -> bool:
        return batch_id is not None and any(
            batch_id <= commit.batch_id for commit in self._steps()
        )

    def read(
        self, keys_df: DataFrame | None = None, scope: ScopeFn | None = None
    ) -> DataFrame:
        """Read the current version, optionally only rows matching ``keys_df``. Later merges do not affect the result.

        Rows outside ``scope`` are filtered out at scan time, before any shuffle.
        """
        snapshot, *deltas = self._current_steps()
        schema = self._schema(snapshot)

        def apply_filters(rows: DataFrame) -> DataFrame:
            rows = rows if scope is None else scope(rows)
            return (
                rows
                if keys_df is None
                else null_safe_join(rows, keys_df, keys_df.columns, "left_semi")
            )

        snapshot_df = apply_filters(
            self.folder.spark.read.schema(schema).parquet(
                (self.folder / snapshot).pattern
            )
        )
        if not deltas:
            return snapshot_df
        changes_df = apply_filters(self._read_changes(deltas, schema))
        unchanged_df = null_safe_join(
            snapshot_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        if len(deltas) > 1:
            latest_change = max_by(
                struct(*schema.names, "_deleted"), struct("_step", ~col("_deleted"))
            )
            changes_df = (
                changes_df.groupBy(*self.keys)
                .agg(latest_change.alias("newest"))
                .select("newest.*")
            )
        return unchanged_df.union(
            changes_df.where("NOT _deleted").select(*schema.names)
        )

    def changes(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the rows changed by a merged batch."""
        commit = next(commit for commit in self._steps() if commit.batch_id == batch_id)
        schema = self._schema(self._current_steps()[0])
        if commit.kind == "whole":
            after_df = self.folder.spark.read.schema(schema).parquet(
                (self.folder / commit).pattern
            )
            return after_df.limit(0), after_df
        changes_df = self._read_changes([commit], schema)
        before_df = changes_df.where("_before IS NOT NULL").select("_before.*")
        return before_df, changes_df.where("NOT _deleted").select(*schema.names)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Commit ``rows`` as a new full snapshot. ``replace(read())`` compacts the table."""
        self._publish(rows, "whole", batch_id)

    def merge(
        self,
        updates_df: DataFrame,
        combine: CombineFn,
        batch_id: int | None = None,
        scope: ScopeFn | None = None,
    ) -> None:
        """Replace existing rows whose keys appear in ``updates_df`` with ``combine(existing_df, updates_df)``.

        Existing rows are only looked up within ``scope``, which must include every key in ``updates_df``.
        """
        if not self.exists():
            self.replace(
                combine(empty_table(self.folder.spark, updates_df.schema), updates_df),
                batch_id,
            )
        elif not self.holds(batch_id):
            self._append(self._differences(updates_df, combine, scope), batch_id)

    def write(
        self, rows: DataFrame, delete_keys_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Delete existing rows that match ``delete_keys_df`` on its key columns, then upsert ``rows``."""
        if not self.exists():
            self.replace(rows, batch_id)
        elif not self.holds(batch_id):
            tombstones_df = self.read(delete_keys_df).select(
                *self.keys, lit(True).alias("_deleted")
            )
            upserts_df = rows.withColumn("_deleted", lit(False))
            self._append(
                upserts_df.unionByName(tombstones_df, allowMissingColumns=True),
                batch_id,
            )

    def superseded_folders(self) -> list[str]:
        """Return the commit folders older than the latest snapshot. A retention policy may delete them between runs."""
        return [
            (self.folder / commit).path
            for commit in self._steps()[: -len(self._current_steps())]
        ]

    def _differences(
        self, updates_df: DataFrame, combine: CombineFn, scope: ScopeFn | None
    ) -> DataFrame:
        updates_df, key_bytes = materialize_with_metrics(
            updates_df, total_bytes(updates_df.select(*self.keys))
        )
        keys_df = updates_df.select(*self.keys)
        existing_df = materialize(
            self.read(
                (
                    broadcast(keys_df)
                    if key_bytes <= BROADCAST_BYTES
                    else keys_df.distinct()
                ),
                scope,
            )
        )

        row = struct(*existing_df.columns)
        before = col("_before")
        after = col("_after")
        before_df = existing_df.select(*self.keys, row.alias("_before"))
        after_df = combine(existing_df, updates_df).select(
            *self.keys, row.alias("_after")
        )
        changed_df = null_safe_join(before_df, after_df, self.keys, "full").where(
            ~before.eqNullSafe(after)
        )
        columns = (
            name if name in self.keys else after[name].alias(name)
            for name in existing_df.columns
        )
        return changed_df.select(*columns, after.isNull().alias("_deleted"), before)

    def _append(self, changes_df: DataFrame, batch_id: int | None) -> None:
        commits = self._current_steps()
        if len(commits) > COMPACT_FROM_BATCHES:
            snapshot_size, *delta_sizes = (
                (self.folder / commit).size_bytes() for commit in commits
            )
            if sum(delta_sizes) >= COMPACTION_THRESHOLD_RATIO * snapshot_size:
                self.replace(self.read().hint("rebalance"))
        self._publish(changes_df, "changes", batch_id)

    def _publish(self, rows: DataFrame, kind: str, batch_id: int | None) -> None:
        last_commit = max(self._steps(), default=_Commit(-1, kind, -1))
        staging_dir = self.folder.fresh_child("_draft-")
        rows.write.parquet(staging_dir.path)
        (staging_dir / SCHEMA_FILE).write_text(rows.schema.json())
        staging_dir.publish_as(
            self.folder
            / _Commit(
                last_commit.number + 1,
                kind,
                last_commit.batch_id if batch_id is None else batch_id,
            )
        )

    def _steps(self) -> list[_Commit]:
        name_parts = (
            name.split(".") for name in self.folder.names() if name[0].isdigit()
        )
        return [
            _Commit(int(version), kind, int(batch_id))
            for version, kind, batch_id in name_parts
        ]

    def _current_steps(self) -> list[_Commit]:
        """Return the latest snapshot commit and the delta commits that follow it."""
        commits = self._steps()
        if not commits:
            raise FileNotFoundError(f"Nothing has been written to {self.folder}")
        return commits[
            max(i for i, commit in enumerate(commits) if commit.kind == "whole") :
        ]

    def _schema(self, commit: _Commit) -> StructType:
        return StructType.fromJson(
            json.loads((self.folder / commit / SCHEMA_FILE).read_text())
        )

    def _read_changes(
        self, commits: Sequence[_Commit], schema: StructType
    ) -> DataFrame:
        changes_schema = (
            StructType(list(schema)).add("_deleted", "boolean").add("_before", schema)
        )
        changes_df = self.folder.spark.read.schema(changes_schema).parquet(
            *((self.folder / commit).pattern for commit in commits)
        )
        return changes_df.withColumn(
            "_step", split_part(col("_metadata.file_path"), lit("/"), lit(-2))
        )
