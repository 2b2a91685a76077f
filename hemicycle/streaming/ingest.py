"""Streaming file ingestion. The latest file takes precedence, regardless of processing order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hemicycle.functions.times import timestamp_literal
from hemicycle.jobs.publish import refresh_published_views
from hemicycle.operators.constraints import REASON, accepted_rows
from hemicycle.operators.joins import semi_join, lookup_join
from hemicycle.operators.merge import keep_last
from hemicycle.plans import amendments, ballots, bills, roll_calls
from hemicycle.plans.verdicts import quarantine_rows
from hemicycle.scratch import ScratchFolder, stage
from hemicycle.session import run_concurrently
from hemicycle.sources.database import Database
from hemicycle.sources.download import open_download
from hemicycle.streaming.runner import start
from hemicycle.tables import (
    AMENDMENTS,
    BALLOTS,
    BILLS,
    LEGISLATORS,
    VOTE_META,
    Table,
    quarantine_of,
)

_ARRIVAL_TYPES = {"modified_at": "timestamp_ntz", "source_filename": "string"}
_ARRIVAL_ORDER = list(_ARRIVAL_TYPES)

# The source file and arrival time of each row streamed into vote_meta.
VOTE_ARRIVALS = Table(
    "vote_arrivals",
    {"vote_id": "string"} | _ARRIVAL_TYPES,
    VOTE_META.key,
    parted_by="vote_id",
)
LIVE_BALLOTS = Table(
    "live_ballots",
    BALLOTS.types | _ARRIVAL_TYPES,
    BALLOTS.key,
    parted_by="vote_id",
    bucketed=True,
)
RESOLVED_PLACEHOLDERS = Table(
    "resolved_placeholders",
    AMENDMENTS.types | _ARRIVAL_TYPES | {"resolved_at": "timestamp_ntz"},
    AMENDMENTS.key,
)


def follow_roll_calls(
    vote_files: DataFrame,
    bill_files: DataFrame,
    database: Database,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert ``vote_meta`` from a stream of vote files; ``bill_files`` is static.

    Roll calls are loaded without waiting for their amendments, so no placeholders are created.
    """
    ordinals = stage(bills.amendment_ordinals(bills.bill_documents(bill_files)))

    def process_batch(files: DataFrame, tag: str) -> None:
        with ScratchFolder(database.spark) as scratch:
            documents = scratch.stage(
                roll_calls.vote_documents(files, with_voters=False)
            )
            validated = roll_calls.resolve_amendments(documents, ordinals)
            deduplicated = keep_last(
                accepted_rows(validated), VOTE_META.key, _ARRIVAL_ORDER
            )
            upserts = scratch.stage(
                _drop_stale_rows(deduplicated, documents, database, VOTE_ARRIVALS)
            )
            rejects = quarantine_rows(validated, VOTE_META)
            run_concurrently(
                database.spark,
                partial(database.upsert, VOTE_META, upserts),
                partial(database.upsert, VOTE_ARRIVALS, upserts),
                partial(database.append, quarantine_of(VOTE_META), rejects, tag),
            )
        refresh_published_views(database)

    return start(vote_files, database, "roll_calls", process_batch, every)


def follow_ballots(
    vote_files: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Upsert ``live_ballots`` from a stream of vote files. Ballots are never deleted."""

    def process_batch(files: DataFrame, tag: str) -> None:
        with ScratchFolder(database.spark) as scratch:
            documents = scratch.stage(roll_calls.vote_documents(files).drop(REASON))
            ballot_documents = ballots.documents_to_unnest(documents, loaded=documents)
            validated = scratch.stage(
                ballots.validate_ballots(ballot_documents, database.read(LEGISLATORS))
            )
            deduplicated = ballots.deduplicate_ballots(validated, _ARRIVAL_ORDER)
            upserts = _drop_stale_rows(deduplicated, documents, database, LIVE_BALLOTS)
            rejects = quarantine_rows(validated, LIVE_BALLOTS)
            run_concurrently(
                database.spark,
                partial(database.upsert, LIVE_BALLOTS, upserts),
                partial(database.append, quarantine_of(LIVE_BALLOTS), rejects, tag),
            )

    return start(vote_files, database, "ballots", process_batch, every)


def follow_placeholders(
    amendment_files: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Replace placeholders in ``amendments`` as their files arrive; other files are ignored."""

    def process_batch(files: DataFrame, tag: str) -> None:
        with ScratchFolder(database.spark) as scratch:
            documents = scratch.stage(amendments.amendment_documents(files))
            parent_dfs = database.read(BILLS), database.read(LEGISLATORS)
            validated = amendments.validate_amendments(documents, *parent_dfs)
            resolved = scratch.stage(
                _find_resolved_placeholders(
                    accepted_rows(validated), documents, database
                )
            )
            # Write this first: once amendments is updated, it is the only record of former placeholders.
            database.upsert(RESOLVED_PLACEHOLDERS, resolved)
            rejects = quarantine_rows(validated, AMENDMENTS)
            run_concurrently(
                database.spark,
                partial(database.upsert, AMENDMENTS, resolved),
                partial(database.append, quarantine_of(AMENDMENTS), rejects, tag),
            )
        refresh_published_views(database)

    return start(amendment_files, database, "placeholders", process_batch, every)


def placeholder_status(database: Database) -> DataFrame:
    """Return current and former placeholder amendments; ``resolved_at`` is null if unresolved."""
    unresolved = database.read(AMENDMENTS).filter(amendments.is_placeholder())
    resolved = database.read(RESOLVED_PLACEHOLDERS).drop("modified_at")
    return unresolved.unionByName(resolved, allowMissingColumns=True)


def _find_resolved_placeholders(
    incoming: DataFrame, documents: DataFrame, database: Database
) -> DataFrame:
    """Return the latest record and first arrival time per current or former placeholder in a batch."""
    placeholders = semi_join(placeholder_status(database), documents, "amendment_id")
    placeholders = placeholders.select("amendment_id").distinct()
    incoming = lookup_join(
        incoming, placeholders, "amendment_id", "inner", spread_by="source_filename"
    )
    existing = semi_join(
        database.read(RESOLVED_PLACEHOLDERS), documents, "amendment_id"
    )
    latest_record = F.max_by(
        F.struct(*AMENDMENTS.columns, "modified_at"), F.struct(*_ARRIVAL_ORDER)
    )
    return (
        existing.unionByName(incoming.withColumn("resolved_at", F.col("modified_at")))
        .groupBy("amendment_id")
        .agg(latest_record.alias("newest"), F.min("resolved_at").alias("resolved_at"))
        .select("newest.*", "resolved_at")
    )


def _drop_stale_rows(
    df: DataFrame, documents: DataFrame, database: Database, table: Table
) -> DataFrame:
    """Drop the rows of ``df`` for which ``table`` already has a version from a newer file.

    Only stored rows at least as recent as the oldest file in ``documents`` can supersede a row.
    Files arrive roughly in order, so predicate pushdown skips nearly all of the Parquet table. Of
    the remaining rows, only those for the batch's roll calls are shuffled.
    """
    min_modified_at = documents.agg(F.min("modified_at").cast("string")).first()[0]
    existing = database.read_among(table, documents, "vote_id")
    existing = existing.filter(
        F.col("modified_at") >= timestamp_literal(min_modified_at)
    )
    existing = existing.select(
        F.struct(*table.key).alias("key"), F.struct(*_ARRIVAL_TYPES).alias("arrival")
    )
    is_superseded = (F.col("key") == F.struct(*table.key)) & (
        F.col("arrival") > F.struct(*_ARRIVAL_TYPES)
    )
    return (
        df
        if existing.isEmpty()
        else df.join(existing.hint("merge"), is_superseded, "left_anti")
    )


def stream_roll_call_upserts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run :func:`follow_roll_calls` on a download's new files, and return ``vote_meta``."""
    database = Database.for_writing(spark, location, data_dir)
    download = open_download(spark, data_dir)
    query = follow_roll_calls(
        download.file_stream("vote"), download.files("bill"), database
    )
    query.awaitTermination()
    return database.read(VOTE_META)


def stream_ballot_upserts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run :func:`follow_ballots` on a download's new files, and return the ballots."""
    database = Database.for_writing(spark, location, data_dir)
    follow_ballots(
        open_download(spark, data_dir).file_stream("vote"), database
    ).awaitTermination()
    return database.read(LIVE_BALLOTS).select(BALLOTS.columns)


def stream_placeholder_resolution(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run :func:`follow_placeholders` on a download's new files, and return placeholder status."""
    database = Database.for_writing(spark, location, data_dir)
    files = open_download(spark, data_dir).file_stream("amendment")
    follow_placeholders(files, database).awaitTermination()
    return placeholder_status(database)
