"""Database maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from hemicycle.jobs.ledger import REFRESH_LEDGER
from hemicycle.jobs.publish import refresh_published_views
from hemicycle.jobs.refresh import count_rows
from hemicycle.sources.database import Database
from hemicycle.tables import ALL_TABLES, DATA_TABLES, quarantine_of


def reset_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Truncate the data tables, children first, and return their previous row counts.

    Missing tables are created, and the refresh history is preserved.
    """
    database = Database.for_writing(spark, location, data_dir)
    previous_counts = count_rows(
        {table.name: database.read(table) for table in DATA_TABLES}
    )
    for table in reversed(DATA_TABLES):
        database.truncate(table)
    refresh_published_views(database)
    return previous_counts


def compact_tables(spark: SparkSession, location: str) -> DataFrame:
    """Compact appended folders, bucket externally written tables, and list folders safe to expire."""
    database = Database.open(spark, location)
    tables = *ALL_TABLES, *map(quarantine_of, DATA_TABLES), REFRESH_LEDGER
    for table in tables:
        if database.folders(table):
            database.compact(table)
    refresh_published_views(database)
    superseded_paths = [
        (path,) for table in tables for path in database.superseded(table)
    ]
    return spark.createDataFrame(superseded_paths, "superseded string")
