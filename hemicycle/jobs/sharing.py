"""Publish the database as a Spark catalog schema that every session of that catalog can query.

Each published name is a permanent view over external tables that point to a snapshot of the files.
Sessions cache tables but resolve views on every query, so readers see a finished job's output
without a manual refresh. Only views are ever replaced, each in a single statement.
"""

import hashlib
import re

from hemicycle import filesystem
from hemicycle.plans.views import VIEW_STATEMENTS
from hemicycle.sources import catalog
from hemicycle.sources.database import Database
from hemicycle.tables import ALL_TABLES, TABLES_BY_NAME, Table

_SCHEMAS_DIR = "published"
_SNAPSHOT_NAME_PATTERN = re.compile("state_[0-9a-f]{32}")


def share(database: Database, schema: str) -> None:
    """Publish the tables and views in ``schema``. Every job on the database then refreshes them."""
    if not re.fullmatch("[a-z][a-z0-9_]*", schema):
        raise ValueError(
            f"a schema's name has lower-case letters, digits and '_': {schema!r}"
        )
    spark = database.spark
    schema_dir = f"{database.location}/{_SCHEMAS_DIR}/{schema}"
    if not spark.catalog.databaseExists(schema):
        filesystem.make_directory(spark, schema_dir)
        clauses = f"COMMENT {catalog.sql_string_literal(database.location)} LOCATION {catalog.sql_string_literal(schema_dir)}"
        spark.sql(f"CREATE SCHEMA {schema} {clauses}")
    if not _owns_schema(database, schema):
        raise ValueError(f"the schema {schema!r} belongs to something else")

    previous_snapshots = _referenced_snapshots(database, schema)
    queries = {
        table: _build_snapshot_query(database, table, schema) for table in ALL_TABLES
    }
    statements = {name: queries[table] for name, table in TABLES_BY_NAME.items()}
    subqueries = {table.name: f"({query})" for table, query in queries.items()}
    statements |= {
        name: template.format(**subqueries)
        for name, template in VIEW_STATEMENTS.items()
    }
    for name, statement in statements.items():
        is_new = not spark.catalog.tableExists(f"{schema}.{name}")
        spark.sql(
            f"{'CREATE' if is_new else 'ALTER'} VIEW {schema}.{name} AS {statement}"
        )
    # Retain the previous snapshots for now, as a reader may be resolving a view that references them.
    retained = previous_snapshots.union(
        *map(_SNAPSHOT_NAME_PATTERN.findall, queries.values())
    )
    for entry in spark.sql(f"SHOW TABLES IN {schema} LIKE 'state_*'").collect():
        if (
            _SNAPSHOT_NAME_PATTERN.fullmatch(entry.tableName)
            and entry.tableName not in retained
        ):
            spark.sql(f"DROP TABLE {schema}.{entry.tableName}")


def refresh_shared_schemas(database: Database) -> None:
    """Refresh the schemas in this session's catalog that any session published from ``database``."""
    for path in filesystem.glob(
        database.spark, f"{database.location}/{_SCHEMAS_DIR}", "*"
    ):
        if _owns_schema(database, schema := path.rpartition("/")[2]):
            share(database, schema)


def _owns_schema(database: Database, schema: str) -> bool:
    spark_catalog = database.spark.catalog
    return spark_catalog.databaseExists(schema) and (
        spark_catalog.getDatabase(schema).description == database.location
    )


def _referenced_snapshots(database: Database, schema: str) -> set[str]:
    spark = database.spark
    names = (f"{schema}.{table.name}" for table in ALL_TABLES)
    views = filter(spark.catalog.tableExists, names)
    definitions = (spark.sql(f"SHOW CREATE TABLE {view}").first()[0] for view in views)
    return set().union(*map(_SNAPSHOT_NAME_PATTERN.findall, definitions))


def _build_snapshot_query(database: Database, table: Table, schema: str) -> str:
    """Register the current snapshot as external tables named by path hash; return a query on them."""
    queries = []
    bucket_clause = catalog.bucket_clause(table, database.buckets(table))
    for location in catalog.folders_to_globs(database.folders(table)):
        name = f"{schema}.state_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
        catalog.register_table(
            database.spark, name, table.schema, location, bucket_clause
        )
        queries.append(f"SELECT * FROM {name}")
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.types.items()
    )
    return " UNION ALL ".join(queries) or f"SELECT {nulls} WHERE false"
