"""Incrementally sync the database so that it matches the result of a full refresh.

Two kinds of state tables track the download between runs:

- a manifest per file kind, with each file's content digest and parsed fields;
- ``VOTE_INDEX``, which maps each vote file to its amendment and the bill file used to resolve it.

A run parses the files whose digest changed, then propagates the changes along the foreign keys.
For each table it collects the affected ids, revalidates all documents with those ids through the
loaders, and propagates only the parent keys that were actually added or removed. If anything else
has written to the tables since the last completed run, including an interrupted run, all ids are
treated as affected.
"""

import hashlib
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.paths import amendment_path, folder_part
from hemicycle.jobs.loader import Batch, Loader, loading
from hemicycle.operators.constraints import REASON
from hemicycle.operators.joins import semi_join, lookup_join
from hemicycle.operators.merge import (
    CHANGE,
    DELETE,
    INSERT,
    UPDATE,
    compute_changes,
    sum_deltas,
    to_signed_rows,
)
from hemicycle.plans import amendments, bills, roll_calls
from hemicycle.session import run_concurrently, in_turn
from hemicycle.sources.database import Database, Location
from hemicycle.sources.download import DOCUMENT_KINDS
from hemicycle.tables import (
    AMENDMENTS,
    BALLOTS,
    BILLS,
    DATA_TABLES,
    LEGISLATORS,
    VOTE_META,
    Table,
    quarantine_of,
)

PATH = "source_filename"


def _path_keyed_table(name: str, types: dict[str, str]) -> Table:
    return Table(
        name, types | {REASON: "string"}, (PATH,), parted_by=PATH, part_of=folder_part
    )


# Files skipped by their loader have only a digest.
_FILE_FIELDS = {
    "digest": "binary",
    "is_read": "boolean",
    "modified_at": "timestamp_ntz",
}
_VOTE_HEADER_FIELDS = VOTE_META.types | {"congress": "string", "bill_path": "string"}
_VOTER_FIELDS = {
    "votes": "map<string, array<struct<id: string>>>",
    "response_order": "array<string>",
}
MANIFESTS = {
    "bill": _path_keyed_table(
        "bill_manifest", BILLS.types | _FILE_FIELDS | {"amendment_ids": "array<string>"}
    ),
    "amendment": _path_keyed_table(
        "amendment_manifest", AMENDMENTS.types | _FILE_FIELDS
    ),
    "vote": _path_keyed_table(
        "vote_manifest",
        _VOTE_HEADER_FIELDS | _FILE_FIELDS | {"ordinal": "int"} | _VOTER_FIELDS,
    ),
}
VOTE_INDEX = _path_keyed_table("vote_index", _VOTE_HEADER_FIELDS)

_CHANGE_TYPE_BY_METRIC = {"inserted": INSERT, "updated": UPDATE, "deleted": DELETE}
SYNC_RUNS = Table(
    "sync_runs",
    {"run_number": "int", "relation_name": "string"}
    | dict.fromkeys([*_CHANGE_TYPE_BY_METRIC, "unchanged"], "bigint"),
    key=("run_number", "relation_name"),
)
PARSERS = {
    "bill": bills.bill_documents,
    "amendment": amendments.amendment_documents,
    "vote": roll_calls.vote_documents,
}


def refresh_changed_files(
    spark: SparkSession, data_dir: str, location: Location = None
) -> DataFrame:
    """Sync the data and quarantine tables to match a full refresh, parsing only changed files.

    Files may be added, deleted or modified in place. Changes are detected by content, not by
    timestamp. Returns the inserted, updated, deleted and unchanged counts for each table and for
    ``files``, and appends them to ``sync_runs``. An interrupted run is safe to restart.
    """
    database = Database.for_writing(spark, location, data_dir)
    run_number = 1 + (database.read(SYNC_RUNS).agg(F.max("run_number")).first()[0] or 0)
    before = {table.name: database.read(table) for table in DATA_TABLES}
    with loading(data_dir, database) as loader:
        run = _SyncRun(
            loader, in_step=database.has(SYNC_RUNS, _state_fingerprint(database))
        )
        before["files"] = run.files_seen()
        run.catch_up()
        reports = (
            _summarize_changes(name, df, run.changes.get(name))
            for name, df in before.items()
        )
        report = reduce(DataFrame.union, reports).withColumn(
            "run_number", F.lit(run_number)
        )
        database.append(SYNC_RUNS, report, tag=_state_fingerprint(database))
    return database.read(SYNC_RUNS).filter(F.col("run_number") == run_number)


class _SyncRun:
    """A single sync run.

    ``in_step`` means the tables are consistent with the manifests. If not, all ids are reprocessed.
    """

    def __init__(self, loader: Loader, in_step: bool):
        self.loader = loader
        self.database = loader.database
        self.in_step = in_step
        # The changes written per relation, and the changed files per kind with old and new ids.
        self.changes: dict[str, DataFrame] = {}
        self.revised: dict[str, DataFrame] = {}

    def files_seen(self) -> DataFrame:
        """Return the ``kind``, path and ``digest`` of every file in the manifests."""
        return _union_file_kinds(lambda kind: self.database.read(MANIFESTS[kind]))

    def catch_up(self) -> None:
        """Update the manifests, then the data tables in dependency order."""
        reference_loaders = self.loader.legislators, self.loader.sessions
        tasks = (lambda load=load: self._store(load()) for load in reference_loaders)
        run_concurrently(self.database.spark, self._update_manifests, *tasks)
        sponsor_ids = self._came_or_went(LEGISLATORS, "bioguide_id")
        update_bills = partial(self._update_bills, sponsor_ids)
        run_concurrently(self.database.spark, update_bills, self._update_vote_index)
        self._update_amendments(sponsor_ids)
        self._update_votes()

    def _update_manifests(self) -> None:
        download = self.loader.download
        digest = F.unhex(F.sha2("body", 256)).alias("digest")

        def hash_files(kind: str) -> DataFrame:
            return download.files(kind).select(F.col("path").alias(PATH), digest)

        def update_manifest(kind: str) -> None:
            manifest = MANIFESTS[kind]
            kind_changes = changes.filter(F.col("kind") == kind)
            old_entries = self.database.read_among(manifest, kind_changes, PATH)
            paths = kind_changes.select(PATH).toDF("path")
            is_initial_load = not self.database.folders(manifest)
            raw_files = (
                download.files(kind)
                if is_initial_load
                else download.files_at(kind, paths)
            )
            parsed = (
                PARSERS[kind](raw_files)
                .withColumn("is_read", F.lit(True))
                .hint("merge")
            )
            entries = kind_changes.select(PATH, "digest", CHANGE).join(
                parsed, PATH, "left"
            )
            new_entries = self.database.apply(manifest, entries)
            columns = [PATH, f"{kind}_id"]
            if self.in_step:
                changed_files = old_entries.select(columns).union(
                    new_entries.select(columns)
                )
                self.revised[kind] = self.loader.stage(changed_files)

        key = ["kind", PATH]
        changes = compute_changes(
            self.files_seen(), _union_file_kinds(hash_files), key, delete_missing=True
        )
        changes = self.changes["files"] = self.loader.stage(changes)
        kinds = changes.select("kind").distinct().collect()
        run_concurrently(
            self.database.spark, *(partial(update_manifest, kind) for (kind,) in kinds)
        )

    def _update_bills(self, sponsor_ids: DataFrame | None) -> None:
        documents = self._documents("bill")
        affected = [
            self.revised.get("bill"),
            _filter_by_values(documents, "sponsor_id", sponsor_ids),
        ]
        if self._must_update(affected):
            ids, documents = self._narrowed("bill", documents, affected)
            batch = self.loader.given(bill_documents=documents).bills()
            self._store(batch, ids, documents, self.revised.get("bill"))

    def _update_vote_index(self) -> None:
        """Resolve the amendments of votes whose vote file or bill file changed.

        A changed bill file can make the ordinal in an unchanged vote file resolve differently.
        """
        index = self.database.read(VOTE_INDEX)
        bill_paths = self._paths("bill")
        affected = [
            self.revised.get("vote"),
            _filter_by_values(index, "bill_path", bill_paths),
        ]
        if self._must_update(affected):
            paths = self._values(PATH, affected)
            headers = self._documents("vote", paths).select(
                *VOTE_INDEX.columns, "ordinal"
            )
            headers = self.loader.stage(
                headers.withColumn("listed_in", F.col("bill_path"))
            )
            bill_docs = semi_join(
                self._documents("bill"), headers.select("bill_path").toDF(PATH), PATH
            )
            resolved = roll_calls.resolve_amendments(
                headers, bills.amendment_ordinals(bill_docs)
            )
            entries = resolved.withColumnRenamed("listed_in", "bill_path")
            changes = self.database.compare(
                VOTE_INDEX, entries, paths, delete_missing=True
            )
            self.changes[VOTE_INDEX.name] = self.database.apply(VOTE_INDEX, changes)

    def _update_amendments(self, sponsor_ids: DataFrame | None) -> None:
        """Update the affected amendments and placeholders.

        A placeholder also depends on its votes, their bill, and any file at its expected path.
        """
        documents = self._documents("amendment")
        votes = self.database.read(VOTE_INDEX)
        bill_ids = self._came_or_went(BILLS, "bill_id")
        votes_with_paths = votes.withColumn(
            "usual_path", amendment_path(F.col("amendment_id"))
        )
        affected = [
            self.revised.get("amendment"),
            _filter_by_values(documents, "sponsor_id", sponsor_ids),
            _filter_by_values(documents, "bill_id", bill_ids),
            self._versions(VOTE_INDEX),
            _filter_by_values(votes, "bill_id", bill_ids),
            _filter_by_values(votes_with_paths, "usual_path", self._paths("amendment")),
        ]
        if self._must_update(affected):
            ids, documents = self._narrowed("amendment", documents, affected)
            votes = (
                votes
                if ids is None
                else self.loader.stage(_filter_by_values(votes, "amendment_id", ids))
            )
            paths = self.database.read(MANIFESTS["amendment"]).select(
                F.col(PATH).alias("path")
            )
            loader = self.loader.given(
                amendment_documents=documents,
                amendment_paths=paths,
                resolved_votes=votes,
            )
            batch = loader.amendments_and_placeholders()
            self._store(batch, ids, documents, self.revised.get("amendment"))

    def _update_votes(self) -> None:
        """Update the affected roll calls and ballots.

        An added legislator's ballots are in quarantine, while a removed legislator's are in the
        ballots table, so both are checked.
        """
        read = self.database.read
        voter_ids = self._came_or_went(LEGISLATORS, "id")
        votes = read(VOTE_INDEX)
        affected = [
            self.revised.get("vote"),
            self._versions(VOTE_INDEX),
            _filter_by_values(
                votes, "amendment_id", self._came_or_went(AMENDMENTS, "amendment_id")
            ),
            _filter_by_values(
                read(BALLOTS), "legislator_id", voter_ids, spread_by="vote_id"
            ),
            _filter_by_values(
                read(quarantine_of(BALLOTS)),
                "legislator_id",
                voter_ids,
                spread_by="path",
            ),
        ]
        if self._must_update(affected):
            ids, votes = self._narrowed("vote", votes, affected)
            documents = self._documents("vote", None if ids is None else votes)
            loader = self.loader.given(resolved_votes=votes, vote_documents=documents)
            scope = ids, votes, self.revised.get("vote")
            with in_turn(self.database.spark) as submit:
                submit(self._store, loader.roll_calls(), *scope)
                submit(self._store, loader.ballots(), *scope)

    def _store(
        self,
        batch: Batch,
        ids: DataFrame | None = None,
        *files: DataFrame | None,
        after: Callable | None = None,
    ) -> None:
        """Write a batch, replacing the rows for ``ids`` and the quarantined rows for ``files``."""
        if ids is not None:
            processed_paths = _distinct_values(PATH, files).toDF("path")
            retained_rejects = self.database.read(quarantine_of(batch.table)).join(
                processed_paths, "path", "anti"
            )
            batch = batch._replace(rejects=batch.rejects.unionByName(retained_rejects))
        self.changes[batch.table.name] = self.loader.align(batch, ids, after)

    def _must_update(self, affected: list[DataFrame | None]) -> bool:
        return not self.in_step or any(df is not None for df in affected)

    def _values(
        self, column: str, affected: list[DataFrame | None]
    ) -> DataFrame | None:
        """Return the affected values of ``column``, or None if all must be reprocessed."""
        return (
            self.loader.stage(_distinct_values(column, affected))
            if self.in_step
            else None
        )

    def _narrowed(
        self, kind: str, documents: DataFrame, affected: list[DataFrame | None]
    ) -> tuple[DataFrame | None, DataFrame]:
        """Return the affected ids and their documents, plus changed documents with a null id."""
        id_column = f"{kind}_id"
        if (ids := self._values(id_column, affected)) is None:
            return None, documents
        affected_docs = _filter_by_values(documents, id_column, ids)
        if kind in self.revised:
            null_id_docs = semi_join(
                documents.filter(F.isnull(id_column)), self.revised[kind], PATH
            )
            affected_docs = affected_docs.unionByName(null_id_docs)
        return ids, self.loader.stage(affected_docs)

    def _documents(self, kind: str, files: DataFrame | None = None) -> DataFrame:
        if files is None:
            return self.database.read(MANIFESTS[kind]).filter("is_read")
        return self.database.read_among(MANIFESTS[kind], files, PATH).filter("is_read")

    def _paths(self, kind: str) -> DataFrame | None:
        return (
            self.revised[kind].select(PATH).distinct() if kind in self.revised else None
        )

    def _versions(self, table: Table) -> DataFrame | None:
        """Return the old and new versions of a table's changed rows.

        Returns None if nothing changed or the run is reprocessing all ids.
        """
        changes = self.changes.get(table.name) if self.in_step else None
        return (
            None
            if changes is None or changes.isEmpty()
            else to_signed_rows(changes, table.key)
        )

    def _came_or_went(self, table: Table, column: str) -> DataFrame | None:
        if (signed_rows := self._versions(table)) is None:
            return None
        values = self.loader.stage(sum_deltas(signed_rows, column).select(column))
        return None if values.isEmpty() else values


def _filter_by_values(
    df: DataFrame, column: str, values: DataFrame | None, spread_by: str = PATH
) -> DataFrame | None:
    """Return rows whose ``column`` is in the distinct ``values``, or None if ``values`` is None."""
    if values is None:
        return None
    return lookup_join(df, values.toDF(column), column, "inner", spread_by=spread_by)


def _distinct_values(column: str, dfs) -> DataFrame:
    projections = (df.select(column) for df in dfs if df is not None)
    return reduce(DataFrame.union, projections).dropna().distinct()


def _union_file_kinds(read_files: Callable[[str], DataFrame]) -> DataFrame:
    dfs = (
        read_files(kind).select(F.lit(kind).alias("kind"), PATH, "digest")
        for kind in DOCUMENT_KINDS
    )
    return reduce(DataFrame.union, dfs)


def _summarize_changes(
    name: str, before: DataFrame, changes: DataFrame | None
) -> DataFrame:
    df = before.select(F.lit(None).cast("string").alias(CHANGE))
    df = df if changes is None else df.union(changes.select(CHANGE))
    counts = {
        metric: F.count_if(F.col(CHANGE) == change_type)
        for metric, change_type in _CHANGE_TYPE_BY_METRIC.items()
    }
    counts["unchanged"] = (
        F.count_if(F.isnull(CHANGE)) - counts["updated"] - counts["deleted"]
    )
    agg_exprs = (count.alias(metric) for metric, count in counts.items())
    return df.agg(F.lit(name).alias("relation_name"), *agg_exprs)


def _state_fingerprint(database: Database) -> str:
    """Return a hash identifying the latest write to every table that a run depends on."""
    tables = (
        *DATA_TABLES,
        *map(quarantine_of, DATA_TABLES),
        *MANIFESTS.values(),
        VOTE_INDEX,
    )
    return hashlib.sha256(
        repr([*map(database.last_write, tables)]).encode()
    ).hexdigest()[:16]
