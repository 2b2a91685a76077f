"""Table storage layout: immutable, versioned directories of plain Parquet files.

::

    <location>/ballots.parquet                      optional plain seed table (version 0)
    <location>/ballots/000001-snapshot.8/rows/      all rows, partitioned by congress, 8 buckets
    <location>/ballots/000002-congresses.8/rows/    congress partitions rewritten by an update
    <location>/ballots/000003-appended.8/rows/      appended rows
    <location>/ballots/changes/000002/              that write's change feed, for streaming readers

A write is committed once Spark adds its ``_SUCCESS`` marker, so a failed write leaves the table
unchanged and in-flight reads stay valid. Every read is a plain scan of the latest directories.
A table supports one writer at a time, and this module never deletes data.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from hemicycle import filesystem
from hemicycle.tables import Table

PARTITION_COLUMN = "congress_part"

_FOLDER_NAME_PATTERN = re.compile(
    r"([0-9]+)-(snapshot|congresses|appended)(?:\.([0-9]+))?(?:-([\w.-]+))?"
)


class TableWrite(NamedTuple):
    """Metadata for one table write, as encoded in its directory name."""

    number: int
    kind: str
    buckets: int
    tag: str | None
    path: str


class TableFolders:
    """The table directories at one location, optionally layered on top of a read-only ``base``."""

    def __init__(
        self, spark: SparkSession, location: str, base: TableFolders | None = None
    ):
        self.spark = spark
        self.location = filesystem.qualify(spark, location)
        self._base = base

    def last_write(self, table: Table) -> int:
        """Return the latest version committed at this location, or 0 if there is none."""
        return max((write.number for write in self._writes(table)), default=0)

    def has(self, table: Table, tag: str | None) -> bool:
        """Return whether a write with this tag has been committed."""
        return self._tagged(table, tag) is not None

    def buckets(self, table: Table) -> int:
        """Return the stored table's bucket count, or 0 if it is unbucketed."""
        return (
            next((write.buckets for write in self._history(table)), 0)
            if table.bucketed
            else 0
        )

    def folders(
        self, table: Table, partitions: Iterable[int] | None = None
    ) -> list[str]:
        """Return the table's current data paths, pruned to ``partitions`` where possible."""
        unpartitioned_paths, by_partition = [], {}
        for write in self._history(table):
            data_path = f"{write.path}/rows" if write.number else write.path
            if not (table.parted_by and write.number):
                unpartitioned_paths.append(data_path)
                continue
            for path in filesystem.glob(self.spark, data_path, f"{PARTITION_COLUMN}=*"):
                partition = int(path.rpartition("=")[2])
                by_partition[partition] = by_partition.get(partition, []) * (
                    write.kind == "appended"
                ) + [path]
        selected = sorted(
            by_partition.keys()
            if partitions is None
            else by_partition.keys() & partitions
        )
        return unpartitioned_paths + [
            path for partition in selected for path in by_partition[partition]
        ]

    def superseded(self, table: Table) -> list[str]:
        """Return the data directories superseded by newer writes, including those of failed writes.

        They can be expired once running readers and streams no longer use them.
        """
        pattern = f"rows/{PARTITION_COLUMN}=*" if table.parted_by else "rows"
        latest_version = self.last_write(table)
        live_paths = self.folders(table)
        prior_writes = (
            write
            for write in self._writes(table, finished=False)
            if write.number < latest_version
        )
        paths = (
            filesystem.glob(self.spark, write.path, pattern) for write in prior_writes
        )
        return [
            path
            for write_paths in paths
            for path in write_paths
            if path not in live_paths
        ]

    def _announce(self, table: Table) -> None:
        """Publish staged changes of committed writes, including any left by an interrupted run."""
        committed_versions = {write.number for write in self._writes(table)}
        for path in filesystem.glob(
            self.spark, f"{self.location}/{table.name}/unannounced", "*"
        ):
            if (version := int(path.rpartition("/")[2])) in committed_versions:
                filesystem.make_directory(
                    self.spark, f"{self.location}/{table.name}/changes"
                )
                filesystem.rename(self.spark, path, self._changes(table, version))

    def _changes(self, table: Table, version: int, state: str = "changes") -> str:
        return f"{self.location}/{table.name}/{state}/{version:06d}"

    def _next(
        self,
        table: Table,
        kind: str,
        tag: str | None,
        version: int | None = None,
        num_buckets: int = 0,
    ) -> TableWrite:
        """Build the metadata for a new write. ``num_buckets`` applies only to snapshots."""
        folder = f"{self.location}/{table.name}"
        if version is None:
            existing_paths = filesystem.glob(
                self.spark, folder, "{unannounced/[0-9]*,[0-9]*}"
            )
            versions = (
                int(path.rpartition("/")[2].partition("-")[0])
                for path in existing_paths
            )
            version = 1 + max(versions, default=0)
        num_buckets = num_buckets if kind == "snapshot" else self.buckets(table)
        name = (
            f"{version:06d}-{kind}"
            + f".{num_buckets}" * bool(num_buckets)
            + f"-{tag}" * bool(tag)
        )
        if not _FOLDER_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        return TableWrite(version, kind, num_buckets, tag, f"{folder}/{name}")

    def _is_parted(self, table: Table) -> bool:
        history = self._history(table) if table.parted_by else []
        return bool(history and history[0].number)

    def _tagged(self, table: Table, tag: str | None) -> TableWrite | None:
        committed_writes = self._writes(table) if tag else []
        return next((write for write in committed_writes if write.tag == tag), None)

    def _history(self, table: Table) -> list[TableWrite]:
        """Return the latest snapshot (version 0 for a seed table) and all subsequent writes."""
        seed_path = f"{self.location}/{table.name}.parquet"
        history = self._base._history(table) if self._base else []
        if not self._base and filesystem.exists(self.spark, seed_path):
            history = [TableWrite(0, "snapshot", 0, None, seed_path)]
        for write in self._writes(table):
            history = [write] if write.kind == "snapshot" else [*history, write]
        return history

    def _writes(self, table: Table, finished: bool = True) -> list[TableWrite]:
        folder = f"{self.location}/{table.name}"
        paths = filesystem.glob(
            self.spark, folder, "*/rows/_SUCCESS" if finished else "*"
        )
        matches = (
            _FOLDER_NAME_PATTERN.fullmatch(path[len(folder) + 1 :].split("/")[0])
            for path in paths
        )
        return sorted(
            TableWrite(
                int(match[1]),
                match[2],
                int(match[3] or 0),
                match[4],
                f"{folder}/{match[0]}",
            )
            for match in filter(None, matches)
        )
