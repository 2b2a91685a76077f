"""Full refresh: rebuild every table from the download."""

import logging
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.jobs.ledger import COUNTS, REFRESH_LEDGER, Ledger
from hemicycle.jobs.loader import Loader, loading
from hemicycle.jobs.publish import VIEWS, publish_view, quarantined
from hemicycle.jobs.quality import QUALITY_CHECKS, run_checks, log_failed_checks
from hemicycle.jobs.sharing import share
from hemicycle.jobs.stamp import record_refresh_time
from hemicycle.scratch import ScratchFolder, stage
from hemicycle.session import run_concurrently, in_background
from hemicycle.sources.database import Database, Location
from hemicycle.sources.download import DOCUMENT_KINDS, Download
from hemicycle.sources.parquet import read_parquet
from hemicycle.tables import (
    ALL_TABLES,
    AMENDMENTS,
    BALLOTS,
    BILLS,
    CHAMBER_SESSIONS,
    DATA_TABLES,
    LEGISLATORS,
    VOTE_META,
    Table,
    group_by_dependency_level,
)

logger = logging.getLogger(__name__)

_BATCH_LOADERS = {
    LEGISLATORS: Loader.legislators,
    BILLS: Loader.bills,
    AMENDMENTS: Loader.amendments_and_placeholders,
    VOTE_META: Loader.roll_calls,
    BALLOTS: Loader.ballots,
    CHAMBER_SESSIONS: Loader.sessions,
}
_READER_QUERY = """
    SELECT :stage AS stage, vote_id, unique_matching_field, enriched.result, sponsor_name,
        sponsor_party, zeroifnull(ballot_count) AS ballot_count,
        (SELECT count(*) FROM {0}.site_meta) AS refreshes
    FROM {0}.enriched_vote_meta AS enriched JOIN {0}.latest_vote_ids USING (vote_id)
    LEFT JOIN (SELECT vote_id, count(*) AS ballot_count FROM {0}.ballots GROUP BY ALL)
        USING (vote_id)"""


class RejectedRecordsError(ValueError):
    """Raised when a strict refresh finds records that would be quarantined."""


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    location: Location = None,
    *,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all tables, publish the views, record and check the run; return the enriched view.

    Only the refresh history and the ledger are preserved. Rejections cascade from a sponsor to the
    bill, its amendments, their roll calls and their ballots. An interrupted run is safe to restart,
    and reusing its ``run_id`` skips completed tables. A finished run's id cannot be reused. With
    ``strict``, any rejection raises :class:`RejectedRecordsError` before anything is written.
    """
    database = Database.for_writing(spark, location, data_dir)
    if strict:
        dry_run_db = database.branch()
        rebuild_tables(data_dir, dry_run_db)
        if example := quarantined(dry_run_db).first():
            raise RejectedRecordsError(
                f"the download has faulty records, such as {example.asDict()}"
            )
    return refresh(data_dir, database, run_id=run_id)["enriched_vote_meta"]


def refresh(
    data_dir: str,
    database: Database,
    *,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> dict[str, DataFrame]:
    """Run the :func:`full_refresh` steps and return the views. An early stop records no timestamp."""
    if database.has(QUALITY_CHECKS, run_id):
        raise ValueError(
            f"the run {run_id!r} has finished; a new run needs an id of its own"
        )
    download = rebuild_tables(data_dir, database, run_id=run_id, stop_after=stop_after)
    if stop_after:
        return _publish_views(database)
    with in_background(
        database.spark, lambda: stage(run_checks(download, database))
    ) as get_report:
        record_refresh_time(database, tag=run_id)
        views = _publish_views(database)
        database.replace(QUALITY_CHECKS, get_report(), run_id)
        log_failed_checks(get_report())
    return views


def _publish_views(database: Database) -> dict[str, DataFrame]:
    return {name: publish_view(database, name) for name in VIEWS}


def rebuild_tables(
    data_dir: str,
    database: Database,
    *,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> Download:
    """Overwrite the data tables and their quarantine tables, parents first; return the download.

    With a ``run_id``, completed tables are checkpointed in the ledger and skipped on restart.
    """
    names = [table.name for table in DATA_TABLES]
    tables = DATA_TABLES[: names.index(stop_after) + 1] if stop_after else DATA_TABLES
    ledger = Ledger(database, run_id or uuid.uuid4().hex)
    tables = [table for table in tables if not (run_id and ledger.has(table))]
    with loading(
        data_dir, database, with_voters=BALLOTS in tables, ledger=ledger
    ) as loader:
        for level in group_by_dependency_level(tables):
            logger.info("rebuilding %s", ", ".join(table.name for table in level))
            tasks = [partial(_rebuild, loader, table, tables) for table in level]
            if LEGISLATORS in level and AMENDMENTS in tables:
                tasks.append(partial(loader.parse_ahead, *DOCUMENT_KINDS))
            run_concurrently(database.spark, *tasks)
            for table in level if run_id else []:
                ledger.record(table)
        if not run_id:
            ledger.record(*tables)
    return loader.download


def _rebuild(loader: Loader, table: Table, tables: list[Table]) -> None:
    """Overwrite ``table`` while precomputing the next table's inputs that do not depend on it."""
    tasks = [partial(loader.overwrite, _BATCH_LOADERS[table](loader))]
    if table is BILLS and AMENDMENTS in tables:
        tasks.append(lambda: loader.resolved_votes)
    if table is VOTE_META and BALLOTS in tables:
        tasks.append(loader.ballots)
    run_concurrently(loader.database.spark, *tasks)


def refresh_ledger(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run a full refresh and return its ledger entries, which count the records read by outcome.

    A record is ``filtered`` (an irrelevant file or list entry, or a person who left before the
    cutoff), ``refused``, ``superseded`` by another with the same key, or ``loaded``. Ballots are
    counted only in accepted vote files. A warning is logged if a table's counts do not reconcile.
    """
    database = Database.for_writing(spark, location, data_dir)
    run_id = uuid.uuid4().hex
    refresh(data_dir, database, run_id=run_id)
    entries = database.read(REFRESH_LEDGER).filter(F.col("run_id") == run_id)
    return entries.select("table_name", *COUNTS)


def refresh_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full refresh and list the bill, amendment and vote files that it rejects."""
    dry_run_db = Database.open(spark, data_dir).branch()
    rebuild_tables(data_dir, dry_run_db, stop_after=VOTE_META.name)
    return quarantined(dry_run_db, (BILLS, AMENDMENTS, VOTE_META))


def refresh_after_stop(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    stop_after: str = "vote_meta",
) -> DataFrame:
    """Test recovery: stop a refresh between two tables, restart it, and return the row counts.

    Runs on a branch, leaving the original database unchanged.
    """
    database = Database.open(spark, location or data_dir).branch()
    refresh(data_dir, database, run_id="drill", stop_after=stop_after)
    views = refresh(data_dir, database, run_id="drill")
    return count_rows(
        {table.name: database.read(table) for table in ALL_TABLES} | views
    )


def publish_for_readers(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    schema: str = "roll_calls",
) -> DataFrame:
    """Publish the database in ``schema`` for all sessions, refresh it, and show what readers see.

    A separate session reads the latest roll calls ``before`` and ``after`` the refresh, followed by
    a new session (``newcomer``). Both query by view name only. A dry run uses a unique schema.
    """
    database = Database.for_writing(spark, location, data_dir)
    schema = schema if location else f"{schema}_{uuid.uuid4().hex}"

    def query_as(reader: SparkSession, label: str) -> DataFrame:
        path = ScratchFolder(spark).new_path()
        result = reader.sql(_READER_QUERY.format(schema), {"stage": label})
        result.write.parquet(path)
        return read_parquet(spark, result.schema.toDDL(), path)

    share(database, schema)
    reader = spark.newSession()
    before = query_as(reader, "before")
    full_refresh(spark, data_dir, database)
    return before.union(query_as(reader, "after")).union(
        query_as(spark.newSession(), "newcomer")
    )


def count_rows(relations: dict[str, DataFrame]) -> DataFrame:
    """Return the ``relation_name`` and ``row_count`` of each relation."""
    counts = (
        df.agg(F.lit(name).alias("relation_name"), F.count("*").alias("row_count"))
        for name, df in relations.items()
    )
    return reduce(DataFrame.union, counts)
