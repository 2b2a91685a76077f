"""Export the stored tables to a relational database over JDBC."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.jobs.publish import VIEWS
from hemicycle.operators.constraints import accepted_rows, require_parent
from hemicycle.operators.joins import with_reliable_size_estimate
from hemicycle.plans.verdicts import quarantine_rows
from hemicycle.scratch import ScratchFolder, stage
from hemicycle.sources.database import Database
from hemicycle.sources.jdbc import WRITERS, EmbeddedDatabase, RelationalDatabase
from hemicycle.tables import (
    ALL_TABLES,
    ENRICHED_VOTE_META,
    LATEST_VOTE_IDS,
    VOTE_META,
    Table,
    quarantine_of,
)

logger = logging.getLogger(__name__)

JDBC_URL_KEY = "spark.hemicycle.jdbc.url"
DELIVERY_QUARANTINE = quarantine_of(Table("delivery", {}))

_MAX_ATTEMPTS = 3


def export_database(
    spark: SparkSession, location: str, url: str | None = None, writers: int = WRITERS
) -> DataFrame:
    """Overwrite the seven tables in a relational database and reconcile their row counts.

    Rows whose parent is not exported are quarantined in ``delivery_rejects``. Returns per-table
    counts of rows ``delivered`` (as reported by the target) and ``withheld``. The JDBC ``url``
    defaults to the ``spark.hemicycle.jdbc.url`` setting. If neither is set, performs a dry run
    against an embedded database.
    """
    with _open_source_and_target(spark, location, url, writers) as (database, target):
        return export_tables(database, target)


def export_views(
    spark: SparkSession, location: str, url: str | None = None, writers: int = WRITERS
) -> DataFrame:
    """Export the two views as tables with the same names."""
    report = []
    with _open_source_and_target(spark, location, url, writers) as (database, target):
        for table in (LATEST_VOTE_IDS, ENRICHED_VOTE_META):
            view_df = stage(VIEWS[table.name](database))
            target.create_if_absent(table)
            target.empty(table)
            report.append(
                (
                    table.name,
                    _insert_with_retry(target, table, view_df, view_df.count()),
                )
            )
    return spark.createDataFrame(report, "table_name string, delivered bigint")


def export_tables(database: Database, target: RelationalDatabase) -> DataFrame:
    """Create missing tables, then clear all tables (children first) and load (parents first)."""
    valid_by_table, orphans_df = _quarantine_orphans(database)
    database.replace(DELIVERY_QUARANTINE, orphans_df)
    orphan_counts = dict(
        database.read(DELIVERY_QUARANTINE).groupBy("table_name").count().collect()
    )
    for table in ALL_TABLES:
        target.create_if_absent(table)
    for table in reversed(ALL_TABLES):
        target.empty(table)
    report = []
    for table in ALL_TABLES:
        orphan_count = orphan_counts.get(table.name, 0)
        expected_count = database.read(table).count() - orphan_count
        report.append(
            (
                table.name,
                _insert_with_retry(
                    target, table, valid_by_table[table], expected_count
                ),
                orphan_count,
            )
        )
    schema = "table_name string, delivered bigint, withheld bigint"
    return database.spark.createDataFrame(report, schema)


@contextmanager
def _open_source_and_target(
    spark: SparkSession, location: str, url: str | None, writers: int
) -> Iterator[tuple[Database, RelationalDatabase]]:
    database = Database.open(spark, location)
    if url := url or spark.conf.get(JDBC_URL_KEY, None):
        with RelationalDatabase(spark, url, writers) as target:
            yield database, target
    else:
        with ScratchFolder(spark) as scratch, EmbeddedDatabase(
            spark, scratch, writers=writers
        ) as target:
            yield database.branch(), target


def _quarantine_orphans(database: Database) -> tuple[dict[Table, DataFrame], DataFrame]:
    """Return the valid rows for each table, plus quarantine records for foreign key violations."""
    valid_by_table, orphan_dfs = {}, []
    for table in ALL_TABLES:
        df = database.read(table)
        for foreign_key in table.foreign_keys:
            parent_keys_df = with_reliable_size_estimate(
                valid_by_table[foreign_key.parent].select(foreign_key.parent_column)
            )
            # Ballots per roll call are bounded by chamber size; any other join key may be skewed.
            salt_col = None if foreign_key.parent is VOTE_META else table.key[0]
            df = require_parent(
                df,
                foreign_key.column,
                parent_keys_df,
                foreign_key.parent_column,
                salt_col,
            )
        df = stage(df) if table.foreign_keys else df
        valid_by_table[table] = accepted_rows(df)
        if table.foreign_keys:
            if "source_filename" not in table.columns:
                df = df.withColumn("source_filename", F.lit(table.name))
            orphan_dfs.append(quarantine_rows(df, table))
    return valid_by_table, reduce(DataFrame.union, orphan_dfs)


def _insert_with_retry(
    target: RelationalDatabase, table: Table, df: DataFrame, expected_count: int
) -> int:
    """Insert ``df`` into an empty table and return the resulting row count.

    If an executor is lost just after committing, the retried task either inserts duplicates or
    violates the primary key. Both cases are detected here, and the table is cleared and reloaded.
    """
    last_error = None
    for _ in range(_MAX_ATTEMPTS):
        try:
            target.insert(table, df)
            if (actual_count := target.count(table)) == expected_count:
                return actual_count
        except Py4JJavaError as error:
            last_error = error
        logger.warning("%s did not arrive whole", table.name)
        target.empty(table)
    raise RuntimeError(
        f"could not deliver the {expected_count} rows of {table.name}"
    ) from last_error
