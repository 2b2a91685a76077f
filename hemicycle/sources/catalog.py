"""Catalog tables over Parquet directories. Spark only supports bucketing through the catalog.

All tables are external, so dropping one does not delete its files.
"""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hemicycle import filesystem
from hemicycle.operators.sizing import num_tasks_for_rows
from hemicycle.tables import Table

BUCKETS_SETTING = "spark.hemicycle.buckets"

# The metastore limits the length of a table location.
_NAMES_PER_PATTERN = 40


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def choose_bucket_count(df: DataFrame, num_added_rows: int = 0) -> int:
    """Choose a bucket count for ``df`` plus ``num_added_rows``; ``BUCKETS_SETTING`` overrides it.

    Starts from the number of tasks needed to sort that many rows, then doubles until each bucket's
    share of the input files of ``df`` fits in one scan partition. The core count alone is
    unreliable, because a cluster with dynamic allocation starts with very few cores.
    """
    spark = df.sparkSession
    if configured_buckets := spark.conf.get(BUCKETS_SETTING, None):
        return int(configured_buckets)
    conf = spark._jsparkSession.sessionState().conf()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = map(leaves.apply, range(leaves.size()))
    sizes = (
        leaf.stats().sizeInBytes()
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    )
    known_bytes = sum(size for size in sizes if size < conf.defaultSizeInBytes())
    num_buckets = num_tasks_for_rows(spark, df.count() + num_added_rows)
    while num_buckets * conf.filesMaxPartitionBytes() < known_bytes:
        num_buckets *= 2
    return min(num_buckets, conf.bucketingMaxBuckets())


def bucket_clause(table: Table, num_buckets: int | None) -> str:
    """Return the DDL clause that buckets and sorts a table, or an empty string if unbucketed."""
    if not num_buckets:
        return ""
    sort_cols = ", ".join(table.key)
    return f"CLUSTERED BY ({table.key[0]}) SORTED BY ({sort_cols}) INTO {num_buckets} BUCKETS"


def folders_to_globs(folders: list[str]) -> list[str]:
    """Combine ``folders`` into a few glob patterns, falling back to one escaped path per folder."""
    parent = os.path.commonprefix(folders).rpartition("/")[0]
    names = [folder[len(parent) + 1 :] for folder in folders]
    can_combine = len(names) > 1 and all(
        re.fullmatch(r"[\w./=-]+", name) for name in names
    )
    if not can_combine or not parent or parent.endswith("/"):
        return list(map(filesystem.literal, folders))
    chunks = (
        names[n : n + _NAMES_PER_PATTERN]
        for n in range(0, len(names), _NAMES_PER_PATTERN)
    )
    return [f"{filesystem.literal(parent)}/{{{','.join(chunk)}}}" for chunk in chunks]


def register_table(
    spark: SparkSession, name: str, schema: str, location: str, clauses: str = ""
) -> None:
    """Register the files at ``location`` as an external table, unless it already exists."""
    definition = (
        f"({schema}) USING parquet {clauses} LOCATION {sql_string_literal(location)}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")


@contextmanager
def declared(
    spark: SparkSession, schema: str, location: str, clauses: str
) -> Iterator[str]:
    """Yield the name of an external table dropped on exit. DataFrames read from it stay valid."""
    name = f"hemicycle_{uuid.uuid4().hex}"
    register_table(spark, name, schema, location, clauses)
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")
