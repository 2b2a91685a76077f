"""Read and write the stored tables.

An update joins the changes with the affected congress partitions and writes to a new directory.
Roll calls and ballots are bucketed by ``vote_id``, so that join shuffles only the changes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle import filesystem
from hemicycle.functions.identifiers import OTHER_PARTITION
from hemicycle.operators.joins import with_hash_join_hint
from hemicycle.operators.merge import (
    BEFORE,
    CHANGE,
    INSERT,
    REPLACE,
    apply_changes,
    change_schema,
    compute_changes,
)
from hemicycle.operators.sizing import num_tasks_for_rows
from hemicycle.scratch import ScratchFolder
from hemicycle.sources import catalog
from hemicycle.sources.folders import PARTITION_COLUMN, TableFolders, TableWrite
from hemicycle.sources.parquet import FILE_STREAM_OPTIONS, empty_dataframe, read_parquet
from hemicycle.tables import DATA_TABLES, Table

logger = logging.getLogger(__name__)

IS_IMPORTED = "_is_imported"

_FOLDERS_PER_PARTITION = 16
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Database(TableFolders):
    """The tables at one location, optionally layered on top of a read-only ``base``.

    Writes take an optional ``tag`` as an idempotency key. A write whose tag is already committed
    is skipped, so a restarted run or a replayed micro-batch can safely repeat its writes.
    """

    @classmethod
    def open(cls, spark: SparkSession, location: str | Database) -> Database:
        """Open the database at ``location``, which must exist."""
        if isinstance(location, Database):
            return location
        if not filesystem.exists(spark, str(location)):
            raise FileNotFoundError(f"no database at {location}")
        return cls(spark, location)

    @classmethod
    def for_writing(
        cls, spark: SparkSession, location: Location, trial_base: str
    ) -> Database:
        """Return the database at ``location`` or, if unset, a dry-run branch of ``trial_base``."""
        if isinstance(location, Database):
            return location
        if location:
            return cls(spark, location)
        logger.info(
            "no location is given, so this is a trial run and nothing stored changes"
        )
        return cls.open(spark, trial_base).branch()

    def branch(self) -> Database:
        """Create a zero-copy branch of this database in scratch space."""
        return Database(self.spark, ScratchFolder(self.spark).new_path(), base=self)

    def read(self, table: Table, congresses: Iterable[int] | None = None) -> DataFrame:
        """Read the table's current rows. The result is empty if it was never written.

        ``congresses`` only prunes partitions, so rows from other congresses may still be returned.
        """
        partitions = None if congresses is None else [OTHER_PARTITION, *congresses]
        return self._scan(table, table.schema, partitions)

    def read_among(self, table: Table, keys_df: DataFrame, join_key: str) -> DataFrame:
        """Semi-join the table on ``join_key`` with ``keys_df``, which should be cheap to read."""
        can_prune = join_key == table.parted_by and self._is_parted(table)
        rows = self._scan(
            table,
            table.schema,
            _collect_partition_values(table, keys_df) if can_prune else None,
        )
        keys = keys_df.select(join_key).distinct()
        keys = (
            _repartition_by_bucket(table, keys, self.buckets(table))
            if join_key in table.key[:1]
            else keys
        )
        return rows.join(
            with_hash_join_hint(keys) if self._lacks_buckets(table) else keys,
            join_key,
            "left_semi",
        )

    def read_in_buckets(self, table: Table) -> DataFrame:
        """Read the table, repartitioning it if it should be bucketed but is stored unbucketed."""
        rows = self.read(table)
        num_buckets = (
            catalog.choose_bucket_count(rows) if self._lacks_buckets(table) else 0
        )
        return _repartition_by_bucket(table, rows, num_buckets)

    def read_with_imported(self, table: Table) -> DataFrame:
        """Read the table with its ``imported`` columns, valid where ``IS_IMPORTED`` is true.

        Updates to an imported row preserve those values.
        """
        return _ensure_import_columns(table, self._scan_all_columns(table))

    def follow(self, table: Table) -> DataFrame:
        """Stream the change feed of committed writes. ``REPLACE`` marks a full overwrite."""
        reader = self.spark.readStream.schema(change_schema(table.types, table.key))
        pattern = f"{filesystem.literal(self.location)}/{table.name}/changes/*"
        return reader.options(**FILE_STREAM_OPTIONS).parquet(pattern)

    def compare(
        self,
        table: Table,
        rows: DataFrame,
        ids: DataFrame | None,
        *,
        delete_missing: bool = False,
    ) -> DataFrame:
        """Compute the changes that merge ``rows`` into the table, or its subset matching ``ids``.

        ``ids`` holds values of the first key column. Stored bucketed rows are not shuffled.
        """
        num_buckets = self.buckets(table)
        target_df = (
            self.read(table)
            if ids is None
            else self.read_among(table, ids, table.key[0])
        )
        if self._lacks_buckets(table):
            num_tasks = num_tasks_for_rows(
                self.spark, self.read(table).count() + rows.count()
            )
            target_df, rows = (
                df.repartition(num_tasks, *table.key) for df in (target_df, rows)
            )
        rows = _repartition_by_bucket(table, rows, num_buckets)
        return compute_changes(
            target_df,
            rows,
            table.key,
            delete_missing=delete_missing,
            bucketed=bool(num_buckets),
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        tag: str | None = None,
        watch: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. ``watch`` can observe them in the write stage."""
        if not self.has(table, tag):
            write = self._snapshot(table, rows, tag)
            if table in DATA_TABLES:
                replace_event = self.spark.range(0, 1, 1, 1).select(
                    F.lit(REPLACE).alias(CHANGE)
                )
                replace_event.write.parquet(
                    self._changes(table, write.number, "unannounced")
                )
            self._write(table, write, rows, watch)

    def truncate(self, table: Table) -> None:
        """Remove all rows without dropping the table."""
        self.replace(table, empty_dataframe(self.spark, table.schema))

    def append(self, table: Table, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows, bypassing the change feed. Only for tables without streaming consumers."""
        if not self.has(table, tag):
            self._write(table, self._next(table, "appended", tag), rows)

    def upsert(self, table: Table, rows: DataFrame, tag: str | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, updating all columns of matched rows."""
        with ScratchFolder(self.spark) as scratch:
            rows = scratch.stage(rows.select(table.columns))
            self.apply(table, self.compare(table, rows, rows), tag)

    def apply(
        self,
        table: Table,
        changes: DataFrame,
        tag: str | None = None,
        after: Callable[[], object] | None = None,
    ) -> DataFrame:
        """Apply the changes from :meth:`compare` and return them as persisted.

        Insert-only changes are appended, with their ``imported`` columns if ``IS_IMPORTED`` is set.
        Otherwise, or once they span too many directories, the affected partitions are rewritten.
        Changes are materialized immediately, but the table write waits for ``after`` to return.
        """
        schema = change_schema(table.types, table.key)
        if committed_write := self._tagged(table, tag):
            return read_parquet(
                self.spark, schema, self._changes(table, committed_write.number)
            )
        write = self._next(table, "appended", tag)
        staging_path = self._changes(table, write.number, "unannounced")
        extra_columns = (
            name
            for name in (BEFORE, *table.imported, IS_IMPORTED)
            if name in changes.columns
        )
        changes = changes.select(*table.columns, CHANGE, *extra_columns)
        changes.write.parquet(staging_path)
        changes = read_parquet(self.spark, changes.schema.toDDL(), staging_path)
        is_insert = F.col(CHANGE) == INSERT
        aggregates = (
            F.collect_set(table.part()),
            F.bool_and(is_insert),
            F.count_if(is_insert),
        )
        partitions, only_inserts, num_inserts = changes.agg(*aggregates).first()
        if not partitions:
            return empty_dataframe(self.spark, schema)
        below_folder_limit = len(
            self.folders(table, partitions)
        ) < _FOLDERS_PER_PARTITION * len(partitions)
        if only_inserts and below_folder_limit and self._history(table):
            has_import_columns = (
                table.imported and IS_IMPORTED in self._scan_all_columns(table).columns
            )
            rows = (
                _ensure_import_columns(table, changes)
                if has_import_columns
                else changes.drop(IS_IMPORTED)
            )
            if self._lacks_buckets(table):
                rows = _repartition_by_bucket(
                    table, rows, num_tasks_for_rows(self.spark, num_inserts)
                )
        else:
            write, target_df = self._reopen(
                table, partitions, tag, write.number, num_inserts
            )
            changes = _repartition_by_bucket(
                table, changes.select(*table.columns, CHANGE), write.buckets
            )
            rows = apply_changes(target_df, changes, table.key, bool(write.buckets))
        if after:
            after()
        self._write(table, write, rows, in_buckets=write.kind != "appended")
        return read_parquet(self.spark, schema, self._changes(table, write.number))

    def renew(
        self, table: Table, ids: DataFrame, rows: DataFrame, tag: str | None = None
    ) -> None:
        """Delete all rows whose ``parted_by`` value is in ``ids``, and insert ``rows``."""
        if not self.has(table, tag) and (
            partitions := _collect_partition_values(table, ids)
        ):
            write, target_df = self._reopen(table, partitions, tag)
            unmatched_df = target_df.join(
                ids.select(table.parted_by), table.parted_by, "left_anti"
            )
            rows = _repartition_by_bucket(
                table, rows.select(table.columns), write.buckets
            )
            self._write(table, write, unmatched_df.unionByName(rows), in_buckets=True)

    def compact(self, table: Table) -> None:
        """Rewrite the table as a snapshot if it has appends or needs a different bucket count."""
        rows = self._scan_all_columns(table)
        write = self._snapshot(table, rows)
        has_appends = any(
            prior_write.kind == "appended" for prior_write in self._history(table)[1:]
        )
        if has_appends or self.buckets(table) != write.buckets:
            self._write(table, write, rows)

    def _lacks_buckets(self, table: Table) -> bool:
        """Return whether a table that should be bucketed is still in its unbucketed seed layout."""
        return table.bucketed and bool(self._history(table)) and not self.buckets(table)

    def _snapshot(
        self,
        table: Table,
        rows: DataFrame,
        tag: str | None = None,
        version: int | None = None,
        num_inserts: int = 0,
    ) -> TableWrite:
        num_buckets = (
            catalog.choose_bucket_count(rows, num_inserts) if table.bucketed else 0
        )
        return self._next(table, "snapshot", tag, version, num_buckets)

    def _scan(
        self, table: Table, schema: str, partitions: Iterable[int] | None
    ) -> DataFrame:
        def read_bucketed(location: str) -> DataFrame:
            with catalog.declared(self.spark, schema, location, clause) as table_name:
                return self.spark.table(table_name)

        folders = self.folders(table, partitions)
        if folders and (clause := catalog.bucket_clause(table, self.buckets(table))):
            return reduce(
                DataFrame.union, map(read_bucketed, catalog.folders_to_globs(folders))
            )
        return read_parquet(self.spark, schema, *folders)

    def _scan_all_columns(
        self, table: Table, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Scan the table, including the ``imported`` columns if the stored files have them."""
        files = self.read(table).inputFiles() if table.imported else []
        file_columns = (
            self.spark.read.parquet(filesystem.from_uri(files[0])).columns
            if files
            else []
        )
        if not files or not set(table.imported) <= set(file_columns):
            return self._scan(table, table.schema, partitions)
        rows = self._scan(
            table, f"{table.imported_schema}, {IS_IMPORTED} boolean", partitions
        )
        is_seed_only = not self._history(table)[-1].number
        is_imported = (
            F.lit(True) if is_seed_only else F.coalesce(IS_IMPORTED, F.lit(True))
        )
        return rows.withColumn(IS_IMPORTED, is_imported)

    def _reopen(
        self,
        table: Table,
        partitions: list[int],
        tag: str | None,
        version: int | None = None,
        num_inserts: int = 0,
    ) -> tuple[TableWrite, DataFrame]:
        """Return a write that overwrites ``partitions``, and their current rows bucketed to match.

        A seed table is unpartitioned, so it is rewritten in full. A single shuffle serves both the
        merge and the write, and the bucket count allows for ``num_inserts`` additional rows.
        """
        if not self._is_parted(table):
            rows = self._scan_all_columns(table)
            write = self._snapshot(table, rows, tag, version, num_inserts)
            return write, _repartition_by_bucket(table, rows, write.buckets)
        write = self._next(table, "congresses", tag, version)
        # A partition that becomes empty must still supersede its earlier directories.
        for partition in partitions:
            filesystem.make_directory(
                self.spark, f"{write.path}/rows/{PARTITION_COLUMN}={partition}"
            )
        return write, self._scan_all_columns(table, partitions)

    def _write(
        self,
        table: Table,
        write: TableWrite,
        rows: DataFrame,
        watch: Callable | None = None,
        in_buckets: bool = False,
    ) -> None:
        path = f"{write.path}/rows"
        columns = table.columns
        if IS_IMPORTED in rows.columns:
            rows = rows.fillna(False, [IS_IMPORTED])
            columns = [*columns, *table.imported, IS_IMPORTED]
        if not in_buckets:
            rows = _repartition_by_bucket(table, rows, write.buckets)
        rows = (watch(rows) if watch else rows).select(columns)
        partition_columns = [PARTITION_COLUMN] if table.parted_by else []
        rows = (
            rows.withColumn(PARTITION_COLUMN, table.part())
            if partition_columns
            else rows
        )
        if write.buckets:
            clauses = f"PARTITIONED BY ({PARTITION_COLUMN}) {catalog.bucket_clause(table, write.buckets)}"
            clauses += f" OPTIONS ('{_SUCCESS_MARKER_SETTING}' = 'true')"
            with catalog.declared(
                rows.sparkSession, rows.schema.toDDL(), path, clauses
            ) as table_name:
                rows.write.insertInto(table_name)
        else:
            rows.write.option(_SUCCESS_MARKER_SETTING, True).parquet(
                path, "append", partition_columns
            )
        self._announce(table)


def _collect_partition_values(table: Table, rows: DataFrame) -> list[int]:
    """Collect the distinct partition values of ``rows``. There are at most 10,000."""
    return [
        partition for (partition,) in rows.select(table.part()).distinct().collect()
    ]


def _repartition_by_bucket(
    table: Table, rows: DataFrame, num_buckets: int
) -> DataFrame:
    return rows.repartition(num_buckets, table.key[0]) if num_buckets else rows


def _ensure_import_columns(table: Table, rows: DataFrame) -> DataFrame:
    defaults = dict.fromkeys(table.imported, F.lit(None).cast("string")) | {
        IS_IMPORTED: F.lit(False)
    }
    return rows if IS_IMPORTED in rows.columns else rows.withColumns(defaults)


# A job's write target: a path, an open database such as a branch, or None for a dry run.
Location = str | Database | None
