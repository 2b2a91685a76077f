"""Synthetic documents and helpers for testing the corpus operators."""

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "an be co da en fi go hu in ja ke lo mi no or pa qui re st ta ün ve wi zé".split()
)
# Names that collide with the operators' internal columns, including case-insensitively.
CONFLICTING_COLUMNS = "row doc label key content source_size shard node place weight _added_0 _ADDED_1".split()

_FIELDS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "source": pa.string(),
    "lang": pa.string(),
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(random: Random, count: int) -> str:
    """Generate ``count`` random words. Short words repeat frequently."""
    lengths = random.choices((1, 2, 3, 4), k=count)
    return " ".join("".join(random.choices(SYLLABLES, k=length)) for length in lengths)


def junk(random: Random, count: int) -> str:
    """Generate low-quality text by appending symbols to, uppercasing or repeating each word."""
    corrupt = random.choice(
        [lambda word: f"{word}###", str.upper, lambda word: f"{word} {word}"]
    )
    return " ".join(map(corrupt, prose(random, count).split()))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id``, ``text`` and optional ``source`` and ``lang``."""
    return spark.createDataFrame(_table(rows)).repartition(3)


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, label int")


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *(F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def write_documents(data_dir: Path, rows: list[tuple]) -> str:
    pq.write_table(_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def query_documents(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the documents in ``data_dir`` and return the sorted rows."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return sorted(connection.execute(sql).fetchall())


def _table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_FIELDS, row)) for row in rows], pa.schema(_FIELDS)
    )
