"""Change data capture (CDC) for tables whose rows load jobs can update or delete.

The change stream contains the old and new values of each changed row, and only includes committed
writes. Each micro-batch recomputes the affected rows from the current source tables, so updates
and replays are never double-counted.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hemicycle import filesystem
from hemicycle.operators.merge import CHANGE, REPLACE, compute_changes, to_signed_rows
from hemicycle.scratch import ScratchFolder
from hemicycle.sources.database import Database
from hemicycle.streaming.runner import checkpoint_location, start, read_table_stream
from hemicycle.tables import Table


class Update(NamedTuple):
    """Context for one refresh of a derived table in ``database`` from the tables in ``source``.

    ``changed`` maps each changed table to its :func:`~hemicycle.operators.merge.to_signed_rows`
    output. It is None when a full refresh is required.
    """

    source: Database
    database: Database
    changed: dict[Table, DataFrame] | None
    stage: Callable[[DataFrame], DataFrame]
    tag: str

    def roll_calls(self) -> DataFrame | None:
        """Return the distinct ``vote_id`` values of changed rows, or None for a full refresh."""
        if self.changed is None:
            return None
        vote_id_dfs = (df.select("vote_id") for df in self.changed.values())
        return self.stage(reduce(DataFrame.union, vote_id_dfs).distinct())

    def store(self, table: Table, existing: DataFrame, desired: DataFrame) -> None:
        """Replace the ``existing`` rows of ``table`` with ``desired`` by applying their diff."""
        changes = compute_changes(
            existing, desired.select(table.columns), table.key, delete_missing=True
        )
        self.database.apply(table, changes)


class DerivedTable(NamedTuple):
    """A ``table`` derived from ``sources`` and refreshed by the ``renew`` callback."""

    table: Table
    sources: tuple[Table, ...]
    renew: Callable[[Update], None]


def read_for_roll_calls(
    database: Database, table: Table, vote_ids: DataFrame | None
) -> DataFrame:
    """Read the rows matching ``vote_ids`` from :meth:`Update.roll_calls`, or all rows if None."""
    return (
        database.read(table)
        if vote_ids is None
        else database.read_among(table, vote_ids, "vote_id")
    )


def catch_up(
    derived: DerivedTable,
    start_append_query: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    location: str | None,
) -> DataFrame:
    """Bring a derived table up to date with the tables in ``data_dir``, and return it.

    Plain Parquet tables are append-only, so ``start_append_query`` only has to process new rows.
    """
    source = Database.open(spark, data_dir)
    database = Database.for_writing(spark, location, data_dir)
    if any(map(source.last_write, derived.sources)):
        query = follow_changes(source, database, derived)
    else:
        streams = (
            read_table_stream(spark, data_dir, table) for table in derived.sources
        )
        query = start_append_query(*streams, database)
    query.awaitTermination()
    return database.read(derived.table)


def follow_changes(
    source: Database,
    database: Database,
    derived: DerivedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Keep a derived table in ``database`` in sync with the tables in ``source``.

    The table is fully refreshed when the query first starts and whenever a source is replaced.
    """
    spark = database.spark
    query_name = f"{derived.table.name}.changes"

    def read_change_events(table: Table) -> DataFrame:
        is_replaced = (F.col(CHANGE) == REPLACE).alias("is_replaced")
        event_columns = F.lit(table.name).alias("table_name"), F.struct("*").alias(
            table.name
        )
        return source.follow(table).select(*event_columns, is_replaced)

    def process_batch(batch: DataFrame, tag: str) -> None:
        def extract_changes(table: Table) -> DataFrame:
            table_events = batch.filter(F.col("table_name") == table.name)
            return to_signed_rows(table_events.select(f"{table.name}.*"), table.key)

        with ScratchFolder(spark) as scratch:
            batch = scratch.stage(batch)
            replaced_by_table = dict(
                batch.groupBy("table_name").agg(F.bool_or("is_replaced")).collect()
            )
            changed = {
                table: extract_changes(table)
                for table in derived.sources
                if table.name in replaced_by_table
            }
            if replaced_by_table:
                changed = None if any(replaced_by_table.values()) else changed
                derived.renew(Update(source, database, changed, scratch.stage, tag))

    if not filesystem.exists(spark, checkpoint_location(database, query_name)):
        with ScratchFolder(spark) as scratch:
            derived.renew(Update(source, database, None, scratch.stage, query_name))
    streams = map(read_change_events, derived.sources)
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
    )
    return start(events, database, query_name, process_batch, every)
