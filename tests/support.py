"""Test helpers for writing small tables and directory trees, and for comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hemicycle.definitions import render_sql_definition
from hemicycle.sources.download import PACKED_SCHEMAS
from hemicycle.tables import ALL_TABLES, BALLOTS

SCHEMAS = PACKED_SCHEMAS | {table.name: table.schema for table in ALL_TABLES}
SCHEMAS["ballots"] = f"{BALLOTS.schema}, bill_id string"
SCHEMAS["unchecked_rows"] = "row_id bigint" + "".join(
    f", {t.name} {t.name}" for t in ALL_TABLES
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Exercise large-data code paths on small inputs: no automatic broadcast joins, no partition
# coalescing, and small Arrow batches.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row)) for row in rows]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the schema of ``table``, filling missing values with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(_row_type(table))), path)


def _row_type(table: str) -> pa.StructType:
    """Return the Arrow row type of ``table``, expanding table names used as types into structs."""
    fields = (field.replace("`", "").split() for field in SCHEMAS[table].split(","))
    return pa.struct(
        (name, _row_type(dtype) if dtype in SCHEMAS else _ARROW_TYPES[dtype])
        for name, dtype in fields
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all packed download and database tables as Parquet; omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_tree(folder: Path, files: dict[str, object]) -> str:
    """Write a directory tree of multi-line JSON files; strings are written verbatim."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        text = content if isinstance(content, str) else json.dumps(content, indent=2)
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def query(folder: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the tables in ``folder`` and return its rows."""
    return connect(folder).execute(statement).fetchall()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in sorted order, using Arrow to avoid local time zone conversion."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_definition(result_df: DataFrame, name: str, folder: str) -> int:
    """Assert that the columns and rows match the SQL definition ``name``; return the row count."""
    cursor = connect(folder).execute(render_sql_definition(name))
    assert result_df.columns == [column[0] for column in cursor.description]
    actual = _multiset(rows_of(result_df))
    expected = _multiset(cursor.fetchall())
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])
    return actual.total()


def _multiset(rows: list[tuple]) -> Counter:
    def normalize(value: object) -> object:
        return f"{value + 1e-12:.9f}" if isinstance(value, float) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    sql_utils = frame.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(frame._jdf.queryExecution(), "formatted")


def delete_last_commit(location: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = location.glob("checkpoints/*/commits")
    latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)
