"""Running counts per time window. Streaming state has one row per day, or per day and chamber."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hemicycle.functions.paths import is_loaded
from hemicycle.functions.times import (
    parse_timestamp,
    seconds_between,
    timestamp_literal,
)
from hemicycle.functions.votes import carried
from hemicycle.sources.database import Database
from hemicycle.sources.documents import parse_documents
from hemicycle.sources.download import open_download
from hemicycle.streaming.changes import DerivedTable, Update, catch_up
from hemicycle.streaming.runner import start
from hemicycle.tables import VOTE_META, Table

LATE_AFTER_SECONDS = 24 * 3600

WEEKLY_ACTIVITY = Table(
    "weekly_activity",
    {"chamber": "string", "period_start": "timestamp_ntz"}
    | dict.fromkeys(("roll_calls", "amendment_votes", "carried"), "bigint"),
    key=("chamber", "period_start"),
)
ARRIVAL_MONITOR = Table(
    "arrival_monitor",
    {"arrival_day": "date"}
    | dict.fromkeys(
        ("file_count", "unreadable", "undated", "late", "max_delay_seconds"), "bigint"
    ),
    key=("arrival_day",),
)


def follow_weekly_activity(
    roll_calls: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain roll call counts per chamber in ``weekly_activity``.

    Counts cover 7-day sliding windows, with a new window starting every midnight.
    """
    return _start_totals_upsert(
        _compute_weekly_counts(roll_calls), database, WEEKLY_ACTIVITY, every
    )


def _compute_weekly_counts(roll_calls: DataFrame) -> DataFrame:
    counts = roll_calls.groupBy("chamber", F.window("date", "7 days", "1 day")).agg(
        F.count("*").alias("roll_calls"),
        F.count("amendment_id").alias("amendment_votes"),
        F.count_if(carried(F.col("result"))).alias("carried"),
    )
    return counts.withColumn("period_start", F.col("window.start"))


def _refresh_weekly_activity(update: Update) -> None:
    """Recompute the windows containing the old or new date of a changed roll call.

    Only the date range spanned by those windows is read.
    """
    existing = update.database.read(WEEKLY_ACTIVITY)
    roll_calls = update.source.read(VOTE_META)
    if update.changed is None:
        return update.store(
            WEEKLY_ACTIVITY, existing, _compute_weekly_counts(roll_calls)
        )
    join_keys = list(WEEKLY_ACTIVITY.key)
    windows = update.stage(
        _compute_weekly_counts(update.changed[VOTE_META]).select(
            *join_keys, "window.end"
        )
    )
    date_range = windows.agg(
        F.min("period_start").cast("string"), F.max("end").cast("string")
    ).first()
    counts = _compute_weekly_counts(
        roll_calls.filter(F.col("date").between(*map(timestamp_literal, date_range)))
    )
    update.store(
        WEEKLY_ACTIVITY,
        *(df.join(windows, join_keys, "left_semi") for df in (existing, counts))
    )


def follow_arrivals(
    vote_files: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Count unreadable, undated and late vote files per arrival day in ``arrival_monitor``."""
    files = vote_files.filter(is_loaded(F.col("path"), "vote"))
    documents = parse_documents(files, "struct<date: string>").withColumn(
        "delay",
        seconds_between(parse_timestamp(F.col("doc.date")), F.col("modified_at")),
    )
    counts = documents.groupBy(F.to_date("modified_at").alias("arrival_day")).agg(
        F.count("*").alias("file_count"),
        F.count_if(F.isnull("doc")).alias("unreadable"),
        F.count_if(F.isnotnull("doc") & F.isnull("delay")).alias("undated"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late"),
        F.floor(F.max("delay")).cast("bigint").alias("max_delay_seconds"),
    )
    return _start_totals_upsert(counts, database, ARRIVAL_MONITOR, every)


def _start_totals_upsert(
    totals: DataFrame, database: Database, table: Table, every: str | None
) -> StreamingQuery:
    """Upsert the totals changed by each micro-batch. Replays are idempotent."""
    return start(
        totals,
        database,
        table.name,
        lambda batch, _: database.upsert(table, batch),
        every,
    )


def stream_weekly_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update ``weekly_activity`` from the roll calls in ``data_dir``, and return it."""
    derived = DerivedTable(WEEKLY_ACTIVITY, (VOTE_META,), _refresh_weekly_activity)
    return catch_up(derived, follow_weekly_activity, spark, data_dir, location)


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run :func:`follow_arrivals` on a download's new files, and return ``arrival_monitor``."""
    database = Database.for_writing(spark, location, data_dir)
    follow_arrivals(
        open_download(spark, data_dir).file_stream("vote"), database
    ).awaitTermination()
    return database.read(ARRIVAL_MONITOR)
