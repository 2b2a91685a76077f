"""Row-level validation and quarantine row formatting shared by the document loaders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.constraints import REASON, refused, require_values
from hemicycle.tables import Table

UNREADABLE = "unreadable"
BAD_SHAPE = "bad_shape"


def _shape_rejection_reason(*object_fields: str) -> Column:
    """Return a rejection ``reason`` if ``doc`` or any of its ``object_fields`` is not an object."""
    reason = F.when(F.isnull("doc"), UNREADABLE)
    for field in object_fields:
        reason = reason.when(F.isnull(f"doc.{field}"), BAD_SHAPE)
    return reason.alias(REASON)


def project_documents(
    parsed: DataFrame,
    table: Table,
    object_fields: list[str],
    columns: dict[str, Column],
) -> DataFrame:
    """Select ``columns`` and lineage metadata for each parsed file and apply row-level validation.

    ``object_fields`` lists the fields that must be JSON objects.
    """
    projected = parsed.select(
        *(column.alias(name) for name, column in columns.items()),
        F.col("path").alias("source_filename"),
        "modified_at",
        _shape_rejection_reason(*object_fields),
    )
    return require_values(projected, table.required)


def quarantine_rows(
    validated: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Return rejected rows with their source path, record key (possibly partial) and reason."""
    key_columns = [F.col(column).cast("string") for column in table.key]
    return refused(validated).select(
        F.lit(table.name).alias("table_name"),
        F.col("source_filename").alias("path"),
        F.when(
            F.coalesce(*key_columns).isNotNull(), F.concat_ws("/", *key_columns)
        ).alias("record_key"),
        REASON,
        *extra_columns,
    )
