"""Applies the load transformations to one download and one database."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.paths import is_loaded
from hemicycle.jobs.ledger import Ledger
from hemicycle.jobs.publish import refresh_published_views
from hemicycle.operators.constraints import REASON, accepted_rows
from hemicycle.operators.merge import SUPERSEDED_COUNT, keep_last_with_count
from hemicycle.plans import (
    amendments,
    ballots,
    bills,
    legislators,
    roll_calls,
    sessions,
)
from hemicycle.plans.verdicts import UNREADABLE, quarantine_rows
from hemicycle.scratch import ScratchFolder
from hemicycle.session import run_concurrently
from hemicycle.sources.database import Database
from hemicycle.sources.download import (
    ROSTER_FILE,
    SESSIONS_FILE,
    Download,
    open_download,
)
from hemicycle.tables import (
    AMENDMENTS,
    BALLOTS,
    BILLS,
    CHAMBER_SESSIONS,
    LEGISLATORS,
    VOTE_META,
    Table,
    quarantine_of,
)

logger = logging.getLogger(__name__)

# When several valid files share an id, deduplication keeps the one whose path sorts last.
_FILE_ORDER_COLUMNS = ["source_filename"]


class Batch(NamedTuple):
    """A download's records for one table: ``rows`` deduplicated by key, and ``rejects``.

    Each row's ``SUPERSEDED_COUNT`` is the number of duplicates it replaced. ``ids`` contains at
    least the rows' values of the first key column, and is cheap to read.
    """

    table: Table
    rows: DataFrame
    rejects: DataFrame
    ids: DataFrame


@dataclass
class Loader:
    """Builds the batches of a download, parsing each kind of file at most once.

    A batch is validated against the parent rows in the database at the time it is requested, so
    write or :meth:`assume` parent batches before requesting their children. ``congress`` filters
    the vote files. If ballots are not needed, disable ``with_voters`` for faster parsing.
    """

    download: Download
    database: Database
    stage: Callable[[DataFrame], DataFrame]
    congress: str | None = None
    with_voters: bool = True
    ledger: Ledger | None = None
    _assumed: dict[Table, DataFrame] = field(default_factory=dict, init=False)

    @cached_property
    def bill_documents(self) -> DataFrame:
        return self.stage(bills.bill_documents(self._files(BILLS, "bill")))

    @cached_property
    def amendment_documents(self) -> DataFrame:
        return self.stage(
            amendments.amendment_documents(self._files(AMENDMENTS, "amendment"))
        )

    @cached_property
    def amendment_paths(self) -> DataFrame:
        return self.download.files("amendment").select("path")

    @cached_property
    def vote_documents(self) -> DataFrame:
        files = self._files(VOTE_META, "vote", self.congress)
        return self.stage(roll_calls.vote_documents(files, self.with_voters))

    @cached_property
    def resolved_votes(self) -> DataFrame:
        """The vote documents with amendment references resolved and voters dropped."""
        ordinals = bills.amendment_ordinals(self.bill_documents)
        return self.stage(roll_calls.resolve_amendments(self.vote_documents, ordinals))

    @cached_property
    def judged_votes(self) -> DataFrame:
        """The final validation result for each vote file, shared by roll calls and ballots."""
        validated = roll_calls.validate_roll_calls(
            self.resolved_votes, self._parents(AMENDMENTS)
        )
        read, filtered = (
            F.sum(F.when(F.isnull(REASON), F.col(c))) for c in ("entries", "strays")
        )
        if self.with_voters:
            validated = self._watch(
                BALLOTS, validated, records_read=read, filtered=filtered
            )
        return self.stage(validated)

    def given(self, **overrides: DataFrame) -> "Loader":
        """Return a new loader with the given cached properties preset instead of read from files."""
        loader = replace(self)
        vars(loader).update(overrides)
        return loader

    def parse_ahead(self, *kinds: str) -> None:
        """Parse the given kinds of files concurrently, instead of lazily on first access."""
        tasks = (partial(getattr, self, f"{kind}_documents") for kind in kinds)
        run_concurrently(self.database.spark, *tasks)

    def legislators(self) -> Batch:
        """Build the legislators batch. Those who left before the cutoff are filtered, not rejected."""
        if unreadable := self.download.unreadable_lists(ROSTER_FILE):
            return self._as_stored(LEGISLATORS, unreadable)
        roster = legislators.parse_roster_entries(self.download.roster())
        filtered = F.count_if(F.col(REASON) == legislators.LEFT_BEFORE_FIRST_YEAR)
        roster = self._watch(
            LEGISLATORS, roster, records_read=F.count("*"), filtered=filtered
        )
        validated = legislators.validate_roster_entries(self.stage(roster))
        invalid = validated.filter(F.col(REASON) != legislators.LEFT_BEFORE_FIRST_YEAR)
        return _build_batch(
            LEGISLATORS, legislators.legislator_rows(validated), invalid
        )

    def bills(self) -> Batch:
        validated = bills.validate_bills(
            self.bill_documents, self.database.read(LEGISLATORS)
        )
        return _build_batch(
            BILLS, accepted_rows(validated), validated, self.bill_documents
        )

    def amendments(self) -> Batch:
        parents = self._parents
        documents = self.amendment_documents
        validated = amendments.validate_amendments(
            documents, parents(BILLS), parents(LEGISLATORS)
        )
        deduped = keep_last_with_count(
            accepted_rows(validated), AMENDMENTS.key, _FILE_ORDER_COLUMNS
        )
        return _build_batch(AMENDMENTS, deduped, validated, documents)

    def missing_amendments(self) -> DataFrame:
        return amendments.amendments_without_file(
            self.resolved_votes, self.amendment_paths
        )

    def placeholders(self, known: DataFrame) -> DataFrame:
        """Build placeholders for voted amendments with neither a file nor a real row in ``known``."""
        missing = self.missing_amendments()
        return amendments.placeholder_rows(missing, known, self._parents(BILLS))

    def amendments_and_placeholders(self, retained: DataFrame | None = None) -> Batch:
        """Build one batch of amendments and placeholders, to store alongside ``retained`` rows."""
        batch = self.amendments()
        known = (
            batch.rows
            if retained is None
            else batch.rows.drop(SUPERSEDED_COUNT).unionByName(retained)
        )
        return batch._replace(
            rows=batch.rows.unionByName(
                self.placeholders(known), allowMissingColumns=True
            ),
            ids=batch.ids.union(self.resolved_votes.select("amendment_id")),
        )

    def roll_calls(self) -> Batch:
        deduped = keep_last_with_count(
            accepted_rows(self.judged_votes), VOTE_META.key, _FILE_ORDER_COLUMNS
        )
        return _build_batch(VOTE_META, deduped, self.judged_votes, self.judged_votes)

    def judged_ballots(self) -> DataFrame:
        """Validate the ballots of every accepted vote file, including superseded files."""
        documents = ballots.documents_to_unnest(
            self.vote_documents, accepted_rows(self.judged_votes)
        )
        return ballots.validate_ballots(documents, self.database.read(LEGISLATORS))

    def ballots(self) -> Batch:
        """Return the ballots batch, with ``source_filename``. Roll calls need not be stored yet."""
        return self._ballots

    @cached_property
    def _ballots(self) -> Batch:
        """The cached ballots batch. Only ballots that are rejected or need deduplication are staged."""
        validated = self.judged_ballots()
        flagged = self.stage(
            validated.filter(F.col("has_rivals") | F.isnotnull(REASON))
        )
        candidates = validated.filter(~F.col("has_rivals")).withColumn(
            "has_rivals", F.lit(False)
        )
        candidates = candidates.union(flagged.filter("has_rivals"))
        deduped = ballots.deduplicate_ballots(candidates, _FILE_ORDER_COLUMNS)
        rows = deduped.select(*BALLOTS.columns, "source_filename", SUPERSEDED_COUNT)
        rejects = quarantine_rows(flagged, BALLOTS, *BALLOTS.columns)
        return Batch(BALLOTS, rows, rejects, self.judged_votes)

    def sessions(self) -> Batch:
        if unreadable := self.download.unreadable_lists(SESSIONS_FILE):
            return self._as_stored(CHAMBER_SESSIONS, unreadable)
        entries = self.download.session_entries()
        if self.ledger:
            entries = self.stage(
                self._watch(CHAMBER_SESSIONS, entries, records_read=F.count("*"))
            )
        validated = sessions.validate_sessions(entries)
        return _build_batch(CHAMBER_SESSIONS, accepted_rows(validated), validated)

    def stored_counterparts(self, batch: Batch) -> DataFrame:
        """Return the stored rows that a batch could replace. Other congresses are not read."""
        return self.database.read_among(batch.table, batch.ids, batch.table.key[0])

    def merge(self, batch: Batch, after: Callable | None = None) -> DataFrame:
        """Upsert the batch once ``after`` has returned, and return the changes."""
        return self.change(
            batch, self.database.compare(batch.table, batch.rows, batch.ids), after
        )

    def align(
        self, batch: Batch, ids: DataFrame | None = None, after: Callable | None = None
    ) -> DataFrame:
        """Sync the table, or its rows with ``ids``, to the batch, including deletes; return the changes."""
        changes = self.database.compare(
            batch.table, batch.rows, ids, delete_missing=True
        )
        return self.change(batch, changes, after)

    def change(
        self, batch: Batch, changes: DataFrame, after: Callable | None = None
    ) -> DataFrame:
        """Apply ``changes`` to the batch's table, and return them as written."""
        return self._store(
            batch, partial(self.database.apply, batch.table, changes, after=after)
        )

    def overwrite(self, batch: Batch) -> None:
        """Overwrite the table with the batch, without reading the existing rows."""
        is_placeholder = {
            LEGISLATORS: F.col("id") == legislators.PLACEHOLDER_ID,
            AMENDMENTS: amendments.is_placeholder(),
        }.get(batch.table, F.lit(False))
        metrics = {
            "superseded": F.sum(SUPERSEDED_COUNT),
            "loaded": F.count_if(~is_placeholder),
            "placeholders": F.count_if(is_placeholder),
            "row_count": F.count("*"),
        }
        observe = partial(self._watch, batch.table, **metrics)
        self._store(
            batch,
            partial(self.database.replace, batch.table, batch.rows, watch=observe),
        )

    def assume(self, batch: Batch) -> Batch:
        """Treat the batch as merged when validating child tables. Return it staged for the merge."""
        rows = self._assume_rows(batch.table, batch.rows)
        return batch._replace(rows=rows, ids=rows)

    def assume_placeholders(self) -> Callable[..., DataFrame]:
        """Treat placeholders as stored when validating roll calls. Return a function to write them."""
        self.parse_ahead("vote", "bill")
        rows = self._assume_rows(
            AMENDMENTS, self.placeholders(self._parents(AMENDMENTS))
        )

        def write_placeholders(after: Callable | None = None) -> DataFrame:
            changes = self.database.compare(AMENDMENTS, rows, rows)
            return self.database.apply(AMENDMENTS, changes, after=after)

        return write_placeholders

    def _assume_rows(self, table: Table, rows: DataFrame) -> DataFrame:
        rows = self.stage(rows)
        self._assumed[table] = self._parents(table).unionByName(
            rows.select(table.columns)
        )
        return rows

    def _parents(self, table: Table) -> DataFrame:
        """Return a table's stored rows plus those assumed merged. A key may appear in both."""
        return (
            self._assumed[table]
            if table in self._assumed
            else self.database.read(table)
        )

    def _store(self, batch: Batch, write_rows: Callable):
        """Run ``write_rows`` while overwriting the quarantine table with the batch's rejects."""
        rejects = self._watch(batch.table, batch.rejects, refused=F.count("*"))
        write_rejects = partial(
            self.database.replace, quarantine_of(batch.table), rejects
        )
        return run_concurrently(self.database.spark, write_rows, write_rejects)[0]

    def _files(self, table: Table, kind: str, congress: str | None = None) -> DataFrame:
        files = self.download.files(kind, congress)
        filtered = F.count_if(~is_loaded(F.col("path"), kind))
        return self._watch(table, files, records_read=F.count("*"), filtered=filtered)

    def _watch(self, table: Table, df: DataFrame, **metrics: Column) -> DataFrame:
        return self.ledger.watch(table, df, **metrics) if self.ledger else df

    def _as_stored(self, table: Table, unreadable: list[str]) -> Batch:
        """Build a batch that rejects the ``unreadable`` files and leaves the table unchanged."""
        logger.warning(
            "%s stays as it is: cannot read %s", table.name, ", ".join(unreadable)
        )
        reject_rows = [(table.name, path, None, UNREADABLE) for path in unreadable]
        rejects = self.database.spark.createDataFrame(
            reject_rows, quarantine_of(table).schema
        )
        stored = self.database.read(table)
        return Batch(
            table, stored.withColumn(SUPERSEDED_COUNT, F.lit(0)), rejects, stored
        )


@contextmanager
def loading(data_dir: str, database: Database, **options) -> Iterator[Loader]:
    """Yield a loader, then delete its scratch space and refresh the published views."""
    with ScratchFolder(database.spark) as scratch:
        yield Loader(
            open_download(database.spark, data_dir), database, scratch.stage, **options
        )
    refresh_published_views(database)


def _build_batch(
    table: Table, rows: DataFrame, validated: DataFrame, ids: DataFrame | None = None
) -> Batch:
    ids = (rows if ids is None else ids).select(table.key[0])
    rows = (
        rows
        if SUPERSEDED_COUNT in rows.columns
        else rows.withColumn(SUPERSEDED_COUNT, F.lit(0))
    )
    return Batch(
        table,
        rows.select(*table.columns, SUPERSEDED_COUNT),
        quarantine_rows(validated, table),
        ids,
    )
