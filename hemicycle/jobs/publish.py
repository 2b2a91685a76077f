"""Make the tables and views available to ``spark.sql`` by name.

A session tracks which database each view was published from, and every job that changes that
database in the session republishes the view. For views visible to all sessions, see
:mod:`hemicycle.jobs.sharing`.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hemicycle import filesystem
from hemicycle.jobs.sharing import refresh_shared_schemas
from hemicycle.operators.joins import fits_broadcast
from hemicycle.plans.views import enrich_roll_calls, latest_per_subject
from hemicycle.scratch import ScratchFolder
from hemicycle.sources.database import Database
from hemicycle.tables import (
    AMENDMENTS,
    BALLOTS,
    BILLS,
    CHAMBER_SESSIONS,
    DATA_TABLES,
    LEGISLATORS,
    REJECT_COLUMNS,
    SITE_META,
    TABLES_BY_NAME,
    VOTE_META,
    Table,
    quarantine_of,
)

PARTY_VOTES_BY_SESSION = """
WITH sittings AS (
    SELECT vote_id, congress, held.chamber, session
    FROM vote_meta JOIN congress AS held ON held.chamber = vote_meta.chamber
        AND date BETWEEN start_date AND coalesce(end_date, TIMESTAMP_NTZ '9999-12-31')
), by_member AS (
    SELECT /*+ SHUFFLE_HASH(sittings) */
        congress, chamber, session, legislator_id, position, count(*) AS cast_by_member
    FROM votes JOIN sittings USING (vote_id) GROUP BY ALL
)
SELECT congress, chamber, session, coalesce(party, 'unknown') AS member_party, position,
    sum(cast_by_member) AS ballot_count, count(*) AS members
FROM by_member LEFT JOIN legislators ON id = legislator_id GROUP BY ALL
"""

_HISTORY_VIEW = "site_meta.site_meta"
_PUBLISHED_FROM_KEY = "spark.hemicycle.published.{}"


def quarantined(database: Database, tables: tuple = DATA_TABLES) -> DataFrame:
    """Return the records rejected by the latest load of each of ``tables``."""
    rejects = (
        database.read(quarantine_of(table)).select(REJECT_COLUMNS) for table in tables
    )
    return reduce(DataFrame.union, rejects)


def latest_view(database: Database) -> DataFrame:
    """Build the ``latest_vote_ids`` view."""
    return latest_per_subject(database.read(VOTE_META))


def enriched_view(database: Database) -> DataFrame:
    """The rows of ``enriched_vote_meta``. Spark drops the sort for readers that do not need it."""
    enriched = enrich_from(database, database.read(VOTE_META))
    return enriched.orderBy("chamber", "vote_number", "vote_id")


def enrich_from(database: Database, roll_calls: DataFrame) -> DataFrame:
    """Enrich ``roll_calls`` with the sponsors and sessions stored in ``database``."""
    sources = (BILLS, AMENDMENTS, LEGISLATORS, CHAMBER_SESSIONS)
    return enrich_roll_calls(roll_calls, *map(database.read, sources))


def _read_table(database: Database, table: Table) -> DataFrame:
    df = database.read(table)
    # Ballots compress so well that Spark would broadcast millions of them as a small table.
    avoid_broadcast = table is BALLOTS and fits_broadcast(df.select("vote_id"))
    return df.hint("merge") if avoid_broadcast else df


VIEWS = {"latest_vote_ids": latest_view, "enriched_vote_meta": enriched_view}
_RELATIONS = {
    name: partial(_read_table, table=table) for name, table in TABLES_BY_NAME.items()
}
_RELATIONS |= VIEWS | {"rejects": quarantined}


def publish_view(database: Database, name: str) -> DataFrame:
    """Publish a table or view in this session, replacing any existing one, and return it."""
    if name == _HISTORY_VIEW:
        _publish_history(database)
    else:
        _RELATIONS[name](database).createOrReplaceTempView(name)
    database.spark.conf.set(_PUBLISHED_FROM_KEY.format(name), database.location)
    return database.spark.table(name)


def refresh_published_views(database: Database) -> None:
    """Refresh the shared schemas of ``database`` and the views this session published from it."""
    refresh_shared_schemas(database)
    for name in (*_RELATIONS, _HISTORY_VIEW):
        if (
            database.spark.conf.get(_PUBLISHED_FROM_KEY.format(name), None)
            == database.location
        ):
            publish_view(database, name)


def sql_over_tables(
    spark: SparkSession, location: str, statement: str = PARTY_VOTES_BY_SESSION
) -> DataFrame:
    """Publish the whole database and run a Spark SQL statement against it.

    Besides the tables, the two views and ``rejects``, this publishes aliases used by existing SQL:
    ``votes`` for the ballots, ``congress`` for the sessions and ``site_meta.site_meta``. The
    default statement counts how each party voted in each session.
    """
    database = Database.open(spark, location)
    for name in (*_RELATIONS, _HISTORY_VIEW):
        publish_view(database, name)
    return spark.sql(statement)


def _publish_history(database: Database) -> None:
    """Publish the refresh history as a catalog view, as temp views cannot be schema-qualified."""
    paths = (filesystem.literal(path) for path in database.folders(SITE_META))
    sources = [f"parquet.`{path.replace('`', '``')}`" for path in paths]
    sources = sources or ["VALUES (NULL, NULL) AS nothing(last_update, tz) WHERE false"]
    columns = (
        "CAST(last_update AS timestamp_ntz) AS last_update, CAST(tz AS string) AS tz"
    )
    query = " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources)
    spark = database.spark
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS site_meta LOCATION {ScratchFolder(spark).new_path()!r}"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {_HISTORY_VIEW} AS {query}")


def latest_vote_ids(spark: SparkSession, location: str) -> DataFrame:
    """Publish and return the most recent roll calls on each bill or nomination."""
    return publish_view(Database.open(spark, location), "latest_vote_ids")


def enriched_vote_meta(spark: SparkSession, location: str) -> DataFrame:
    """Publish and return every roll call with its sponsor's name and party."""
    return publish_view(Database.open(spark, location), "enriched_vote_meta")
