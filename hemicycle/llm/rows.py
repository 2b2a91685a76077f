"""Helpers for joining results back to input rows that may have arbitrary extra columns.

Per-document results grow with the corpus, so they are never broadcast. A shuffled hash join is
used instead, which avoids sorting rows that carry the document text.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.expressions import text_or_empty


def row_key(*extra_cols: Column) -> Column:
    """Build a compact, non-null join key ``row`` from ``doc_id``, the text and ``extra_cols``."""
    hash_inputs = (part for column in extra_cols for part in (column, F.isnull(column)))
    content_hash = F.xxhash64(text_or_empty(), *hash_inputs).alias("content")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), content_hash).alias(
        "row"
    )


def group_key(*cols: Column) -> Column:
    """Hash the grouping columns into a null-safe join key."""
    return F.xxhash64(*(part for column in cols for part in (column, F.isnull(column))))


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. Downstream filters on them do not recompute the struct."""
    temp_col = _unused_column_name(docs)
    computed = docs.withColumn(temp_col, F.explode(F.array(struct_col)))
    field_cols = {
        field: F.col(temp_col)[field]
        for field in computed.schema[temp_col].dataType.names
    }
    return computed.withColumns(field_cols).drop(temp_col)


def join_annotations(
    docs: DataFrame,
    key: Column,
    annotations: DataFrame,
    how: str,
    build_fields: Callable[[Column], Column] = lambda annotation: annotation,
) -> DataFrame:
    """Join ``annotations`` on ``row == key`` and add the fields returned by ``build_fields``."""
    key_col = _unused_column_name(docs)
    keyed = docs.withColumn(key_col, key)
    annotation_col = _unused_column_name(keyed)
    packed = annotations.select("row", F.struct(*annotations.drop("row").columns)).toDF(
        key_col, annotation_col
    )
    joined = keyed.join(packed.hint("shuffle_hash"), key_col, how)
    return with_struct_fields(joined, build_fields(F.col(annotation_col))).drop(
        key_col, annotation_col
    )


def exclude_rows_by_key(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the ``row`` column of ``excluded_keys``."""
    key_col = _unused_column_name(docs)
    keys = excluded_keys.select(F.col("row").alias(key_col)).hint("shuffle_hash")
    return docs.join(keys, key == F.col(key_col), "left_anti")


def select_one_row_per_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one ``doc`` struct per ``row`` in ``selected_keys`` matching a ``key`` in ``docs``.

    Ties between rows with the same key are broken deterministically by a content hash.
    """
    keyed = docs.select(key.alias("row"), F.struct("*").alias("doc"))
    matched = keyed.join(
        selected_keys.select("row").hint("shuffle_hash"), "row", "left_semi"
    )
    selected_doc = F.min_by(
        "doc", F.xxhash64(F.col("doc").withField("text", F.lit("")).cast("string"))
    )
    return matched.groupBy("row").agg(selected_doc.alias("doc"))


def _unused_column_name(docs: DataFrame) -> str:
    existing_names = {column.lower() for column in docs.columns}
    return next(
        name for suffix in count() if (name := f"_added_{suffix}") not in existing_names
    )
