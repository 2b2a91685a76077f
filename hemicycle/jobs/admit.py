"""Import rows from an external tool, checking the constraints that Parquet does not enforce."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.times import to_utc_ntz
from hemicycle.jobs.publish import refresh_published_views
from hemicycle.operators.merge import CHANGE, INSERT
from hemicycle.plans import admission
from hemicycle.plans.admission import REASONS, ROOT, ROW_ID
from hemicycle.scratch import ScratchFolder, stage
from hemicycle.session import run_concurrently
from hemicycle.sources.database import IS_IMPORTED, Database, Location
from hemicycle.sources.parquet import read_parquet
from hemicycle.tables import ALL_TABLES, ForeignKey, Table, group_by_dependency_level

UNCHECKED_ROWS = Table(
    "unchecked_rows",
    {ROW_ID: "bigint"}
    | {table.name: f"struct<{table.imported_schema}>" for table in ALL_TABLES},
    key=(ROW_ID,),
)
# Includes all UNCHECKED_ROWS columns, so corrected rows can be resubmitted directly.
REJECTED_ROWS = Table(
    "refused_rows",
    UNCHECKED_ROWS.types
    | {
        "table_name": "string",
        REASONS: "string",
        ROOT: "bigint",
        "refused_at": "timestamp_ntz",
    },
)


def admit_unchecked_rows(
    spark: SparkSession, data_dir: str, location: Location = None
) -> DataFrame:
    """Insert the valid rows from ``unchecked_rows.parquet`` and quarantine the rest.

    Each input row has a unique ``row_id`` and one struct per target table; each non-null struct is
    a candidate for that table. Returns a validation result per candidate, with all rejection
    ``reasons`` and, for cascading rejections, the originating row in ``root_row_id``.
    """
    unchecked_df = read_parquet(
        spark, UNCHECKED_ROWS.schema, f"{data_dir}/{UNCHECKED_ROWS.name}.parquet"
    )
    return validate_and_insert(
        Database.for_writing(spark, location, data_dir), unchecked_df
    )


def validate_and_insert(database: Database, rows: DataFrame) -> DataFrame:
    """Validate ``rows`` (``UNCHECKED_ROWS`` schema), insert the valid ones, and return the results.

    A candidate is rejected if a required column is null, if it shares a key with another candidate
    or an existing row, or if it references a parent that is neither stored nor accepted. Existing
    rows are never updated, so repeating an import inserts nothing. Parents are inserted first, so
    an interrupted import leaves no orphans and a rerun inserts the remaining rows. Rejected rows
    are appended to ``REJECTED_ROWS``.
    """
    results_by_table = {}
    for tables in group_by_dependency_level(ALL_TABLES):
        validations = (
            partial(_validate_candidates, database, rows, table, results_by_table)
            for table in tables
        )
        results_by_table |= zip(tables, run_concurrently(database.spark, *validations))

    def pack_results(table: Table) -> DataFrame:
        table_name = F.lit(table.name).alias("table_name")
        row_struct = F.struct(*table.columns, *table.imported).alias(table.name)
        return results_by_table[table].select(
            ROW_ID, table_name, REASONS, ROOT, row_struct
        )

    def insert_valid_rows(table: Table) -> None:
        metadata_cols = {CHANGE: F.lit(INSERT), IS_IMPORTED: F.lit(True)}
        database.apply(
            table,
            results_by_table[table]
            .filter(F.isnull(REASONS))
            .withColumns(metadata_cols),
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    validations = reduce(union_by_name, map(pack_results, ALL_TABLES))
    rejected_df = validations.filter(F.isnotnull(REASONS))
    now = to_utc_ntz(F.current_timestamp())
    database.append(REJECTED_ROWS, rejected_df.withColumn("refused_at", now))
    for tables in group_by_dependency_level(ALL_TABLES):
        run_concurrently(
            database.spark, *(partial(insert_valid_rows, table) for table in tables)
        )
    refresh_published_views(database)
    return validations.select(
        ROW_ID, "table_name", F.isnull(REASONS).alias("admitted"), REASONS, ROOT
    )


def _validate_candidates(
    database: Database, rows: DataFrame, table: Table, parents: dict[Table, DataFrame]
) -> DataFrame:
    """Validate a table's candidates, comparing them only with stored rows that match their keys."""
    candidates_df = rows.filter(F.isnotnull(table.name)).select(
        ROW_ID, f"{table.name}.*"
    )

    def find_conflicts(key: tuple[str, ...]) -> DataFrame:
        existing_df = database.read_among(table, candidates_df, key[0])
        return scratch.stage(
            admission.find_key_conflicts(candidates_df, existing_df, key)
        )

    def get_parent_states(foreign_key: ForeignKey) -> DataFrame:
        parent = foreign_key.parent
        column = foreign_key.parent_column
        referenced_keys_df = candidates_df.select(
            F.col(foreign_key.column).alias(column)
        )
        existing_df = database.read_among(parent, referenced_keys_df, column)
        return scratch.stage(
            admission.parent_states(parents[parent], existing_df, column)
        )

    with ScratchFolder(database.spark) as scratch:
        return stage(
            admission.validate_candidates(
                table, candidates_df, find_conflicts, get_parent_states
            )
        )
