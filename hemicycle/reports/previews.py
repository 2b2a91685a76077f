"""Dry-run reports that preview a load without modifying the database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.paths import amendment_path
from hemicycle.functions.times import format_timestamp
from hemicycle.jobs.loader import Loader
from hemicycle.operators.constraints import REASON, refused
from hemicycle.operators.merge import BEFORE, CHANGE, INSERT, compute_changes
from hemicycle.scratch import stage
from hemicycle.sources.database import Database
from hemicycle.sources.download import open_download
from hemicycle.tables import AMENDMENTS, BALLOTS, BILLS

WATCHED_BILL_FIELDS = ("title", "short_title", "sponsor_id", "status", "status_at")


def resolve_vote_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each vote file's amendment reference to an id, or null if it cannot be resolved."""
    loader = _build_preview_loader(spark, data_dir, None, with_voters=False)
    loader.parse_ahead("vote", "bill")
    return loader.resolved_votes.filter(F.isnotnull("amendment_type")).select(
        F.col("source_filename").alias("path"),
        "vote_id",
        "amendment_type",
        "amendment_id",
    )


def placeholder_amendments(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the placeholder rows a load would create for voted amendments that have no file."""
    loader = _build_preview_loader(spark, data_dir, location, with_voters=False)
    loader.parse_ahead("vote", "bill")
    return loader.placeholders(loader.database.read(AMENDMENTS))


def find_missing_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amendments referenced by vote files but not downloaded, with their expected paths."""
    loader = _build_preview_loader(spark, data_dir, None, with_voters=False)
    loader.parse_ahead("vote", "bill")
    return loader.missing_amendments().withColumn(
        "path", amendment_path(F.col("amendment_id"))
    )


def bill_changes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return a change feed with one row per changed field of a stored bill and one per new bill."""
    loader = _build_preview_loader(spark, data_dir, location)

    def select_watched_fields(bills: DataFrame) -> DataFrame:
        formatted = bills.withColumn("status_at", format_timestamp(F.col("status_at")))
        return formatted.select("bill_id", *WATCHED_BILL_FIELDS)

    def build_change_entry(field: str, old_value: Column) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            old_value.alias("old_value"),
            F.col(field).alias("new_value"),
        )

    batch = loader.bills()
    changes = compute_changes(
        select_watched_fields(loader.stored_counterparts(batch)),
        select_watched_fields(batch.rows),
        BILLS.key,
    )
    insert_entries = F.array(build_change_entry("bill_id", F.lit(None).cast("string")))
    update_entries = F.array(
        *(
            build_change_entry(field, F.col(BEFORE)[field])
            for field in WATCHED_BILL_FIELDS
        )
    )
    entries = F.when(F.col(CHANGE) == INSERT, insert_entries).otherwise(update_entries)
    change_feed = changes.select("bill_id", F.inline(entries))
    return change_feed.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def ballot_corrections(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return stored ballots whose position a load would update, with each update's source file."""
    loader = _build_preview_loader(spark, data_dir, location)
    loader.assume_placeholders()
    batch = loader.ballots()
    existing = loader.stored_counterparts(batch).drop("original_position")
    updates = compute_changes(existing, batch.rows, BALLOTS.key).filter(
        F.isnotnull(BEFORE)
    )
    return updates.select(
        *BALLOTS.key,
        F.col(BEFORE)["position"].alias("old_position"),
        F.col("position").alias("new_position"),
        F.col("source_filename").alias("path"),
    )


def refused_ballots(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return ballots of valid roll calls that a load would quarantine, with the reason."""
    loader = _build_preview_loader(spark, data_dir, location)
    loader.assume_placeholders()
    path = F.col("source_filename").alias("path")
    return refused(loader.judged_ballots()).select(
        path, *BALLOTS.key, "original_position", REASON
    )


def _build_preview_loader(
    spark: SparkSession, data_dir: str, location: str | None, **options
) -> Loader:
    database = Database.open(spark, location or data_dir)
    return Loader(open_download(spark, data_dir), database, stage, **options)
