"""Record the history of completed refreshes."""

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.times import timestamp_literal
from hemicycle.jobs.publish import refresh_published_views
from hemicycle.sources.database import Database
from hemicycle.tables import SITE_META

# Refresh timestamps are recorded as local time in this time zone.
REFRESH_TIMEZONE = "America/New_York"

# A fixed timestamp keeps dry runs deterministic.
DRY_RUN_TIMESTAMP = datetime(2027, 1, 4, 15, 30, tzinfo=timezone.utc)


def append_refresh_stamp(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Record a refresh at ``now`` and return the full refresh history."""
    database = Database.for_writing(spark, location, data_dir)
    record_refresh_time(database, now or (None if location else DRY_RUN_TIMESTAMP))
    return database.read(SITE_META)


def record_refresh_time(
    database: Database, now: datetime | None = None, tag: str | None = None
) -> None:
    """Append ``now`` as local time in ``REFRESH_TIMEZONE``, unless it is already recorded."""
    local_time = (now or datetime.now(timezone.utc)).astimezone(
        ZoneInfo(REFRESH_TIMEZONE)
    )
    last_update = timestamp_literal(local_time.replace(tzinfo=None).isoformat())
    if database.read(SITE_META).filter(F.col("last_update") == last_update).isEmpty():
        row = database.spark.range(0, 1, numPartitions=1).select(
            last_update.alias("last_update"), F.lit(REFRESH_TIMEZONE).alias("tz")
        )
        database.append(SITE_META, row, tag)
        refresh_published_views(database)
