"""Jobs that update existing tables, rewriting only the congresses that changed."""

import re
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.identifiers import in_congress
from hemicycle.jobs.load import load_amendments
from hemicycle.jobs.loader import Batch, Loader, loading
from hemicycle.jobs.publish import VIEWS, publish_view
from hemicycle.operators.merge import CHANGE, DELETE, INSERT, UPDATE
from hemicycle.session import in_background, in_turn
from hemicycle.sources.database import Database, Location
from hemicycle.tables import AMENDMENTS, BALLOTS, VOTE_META, quarantine_of

# Default congress for dry runs. A real reload must specify one explicitly.
DRY_RUN_CONGRESS = "119"


def incremental_refresh(
    spark: SparkSession, data_dir: str, location: Location = None
) -> DataFrame:
    """Upsert a download into bills, amendments, roll calls and ballots without deleting rows.

    Returns the ``inserted``, ``updated`` and ``unchanged`` row counts per table. Changes for all
    four tables are computed concurrently. Each table is written in a single commit after its
    parents, so rerunning an interrupted job applies only the remaining changes.
    """
    database = Database.for_writing(spark, location, data_dir)
    with loading(data_dir, database) as loader, in_turn(spark) as submit:
        loader.parse_ahead("vote", "bill", "amendment")
        with in_background(spark, lambda: loader.resolved_votes):
            pending_reports = [
                submit(_upsert_batch, loader, loader.assume(loader.bills()))
            ]
        amendments = loader.assume(
            loader.amendments_and_placeholders(database.read(AMENDMENTS))
        )
        pending_reports.append(submit(_upsert_batch, loader, amendments))
        pending_reports.append(submit(_upsert_batch, loader, loader.roll_calls()))
        pending_reports.append(submit(_upsert_batch, loader, loader.ballots()))
    return reduce(DataFrame.union, (get_report() for get_report in pending_reports))


def _upsert_batch(loader: Loader, batch: Batch, after: Callable) -> DataFrame:
    table = batch.table
    existing = loader.database.read(table).select(F.lit("stored").alias(CHANGE))
    changes = loader.merge(batch, after)
    num_inserted, num_updated, num_existing = (
        F.count_if(F.col(CHANGE) == c) for c in (INSERT, UPDATE, "stored")
    )
    return existing.union(changes.select(CHANGE)).agg(
        F.lit(table.name).alias("table_name"),
        num_inserted.alias("inserted"),
        num_updated.alias("updated"),
        (num_existing - num_updated).alias("unchanged"),
    )


def reload_congress(
    spark: SparkSession,
    data_dir: str,
    location: Location = None,
    congress: str | None = None,
) -> DataFrame:
    """Replace the roll calls and ballots of one congress with those in its vote files.

    Returns every stored roll call with its ``ballot_count``. Each table is written in a single
    commit, and rerunning an interrupted job produces the same rows.
    """
    congress = str(congress if location else congress or DRY_RUN_CONGRESS)
    if not re.fullmatch("[0-9]+", congress):
        raise ValueError(f"a congress is a number, not {congress!r}")
    database = Database.for_writing(spark, location, data_dir)
    with loading(data_dir, database, congress=congress) as loader, in_turn(
        spark
    ) as submit:
        submit(loader.assume_placeholders())
        submit(_replace_congress, loader, loader.roll_calls(), congress)
        submit(_replace_congress, loader, loader.ballots(), congress)
    counts = (
        database.read(BALLOTS)
        .groupBy("vote_id")
        .agg(F.count("*").alias("ballot_count"))
    )
    roll_calls = database.read(VOTE_META).select("vote_id", "date", "result")
    return roll_calls.join(counts, "vote_id", "left").fillna(0, ["ballot_count"])


def _replace_congress(
    loader: Loader, batch: Batch, congress: str, after: Callable
) -> None:
    database, table = loader.database, batch.table
    in_scope = in_congress(F.col("vote_id"), congress)
    existing_ids = (
        database.read(table, [int(congress)])
        .filter(in_scope)
        .select("vote_id")
        .distinct()
    )
    ids = loader.stage(existing_ids.union(batch.ids.select("vote_id")))
    changes = database.compare(table, batch.rows, ids, delete_missing=True)
    retained_rejects = database.read(quarantine_of(table)).filter(
        ~F.col("path").startswith(f"{congress}/")
    )
    # Misfiled documents from another congress are upserted but never cause deletes.
    changes = changes.filter(in_scope | (F.col(CHANGE) != DELETE))
    loader.change(
        batch._replace(rejects=retained_rejects.union(batch.rejects)), changes, after
    )


def views_stay_current(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    congress: str = DRY_RUN_CONGRESS,
) -> DataFrame:
    """Dry-run a load, a merge and a reload, returning a snapshot of the views at each stage.

    The views are published once, on a branch of the database. The original is not modified.
    """
    database = Database.open(spark, location or data_dir).branch()
    for name in VIEWS:
        publish_view(database, name)
    snapshots = [_snapshot_views(spark, "stored")]
    load_amendments(spark, data_dir, database)
    snapshots.append(_snapshot_views(spark, "loaded"))
    incremental_refresh(spark, data_dir, database)
    snapshots.append(_snapshot_views(spark, "merged"))
    reload_congress(spark, data_dir, database, congress)
    snapshots.append(_snapshot_views(spark, "reloaded"))
    return reduce(DataFrame.union, snapshots)


def _snapshot_views(spark: SparkSession, stage: str) -> DataFrame:
    """Snapshot the views. Their files are immutable, so later loads do not affect the result."""
    query = """
        SELECT :stage AS stage, vote_id, enriched.date, enriched.result, sponsor_name,
            sponsor_party, unique_matching_field IS NOT NULL AS is_latest
        FROM enriched_vote_meta AS enriched LEFT JOIN latest_vote_ids USING (vote_id)"""
    return spark.sql(query, {"stage": stage})
