"""Helpers for running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hemicycle import filesystem
from hemicycle.sources.database import Database
from hemicycle.sources.parquet import stream_parquet
from hemicycle.tables import Table


def read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the Parquet files in ``<data_dir>/<table>.parquet`` as a stream."""
    path = f"{filesystem.qualify(spark, data_dir)}/{table.name}.parquet"
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"no folder of arriving rows at {path}")
    return stream_parquet(spark, table.schema, path)


def start(
    stream: DataFrame,
    database: Database,
    query_name: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch(batch, tag)`` for each micro-batch of new or updated rows.

    After a restart, the last batch may be replayed with the same tag. Handlers must therefore
    write idempotently, or pass the tag so that the database skips duplicate writes.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch, batch_id: process_batch(batch, f"{query_name}.{batch_id}")
        )
        .option("checkpointLocation", checkpoint_location(database, query_name))
        .trigger(**trigger)
        .start()
    )


def checkpoint_location(database: Database, query_name: str) -> str:
    """Return the checkpoint directory of a streaming query."""
    return f"{database.location}/checkpoints/{query_name}"
