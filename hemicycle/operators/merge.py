"""Deduplicate rows, and compute and apply table change sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join

SUPERSEDED_COUNT = "_beaten"
BEFORE = "_before"
CHANGE = "_change"
DELTA = "delta"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
REPLACE = "replace"


def keep_last(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_by`` values.

    Spark also applies the limit before the shuffle, so each task emits only one row per hot key.
    """
    window = Window.partitionBy(*key).orderBy(*(F.desc(column) for column in order_by))
    ranked = rows.withColumn("_place", F.row_number().over(window))
    return ranked.filter(F.col("_place") == 1).drop("_place")


def keep_last_with_count(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`keep_last`, counting dropped rows per key in ``SUPERSEDED_COUNT``."""
    values = F.struct(*(column for column in rows.columns if column not in key))
    latest = F.max_by(values, F.struct(*order_by)).alias("_winner")
    deduplicated = rows.groupBy(*key).agg(
        latest, (F.count("*") - 1).alias(SUPERSEDED_COUNT)
    )
    return deduplicated.select(*key, "_winner.*", SUPERSEDED_COUNT)


def keep_latest_with_ties(
    rows: DataFrame, key: str, at: str, *, spread_by: str
) -> DataFrame:
    """Return all rows with the latest ``at`` for their key, excluding null keys."""
    keyed = rows.filter(F.col(key).isNotNull())
    latest = keyed.groupBy(key).agg(F.max(at).alias(at))
    return lookup_join(keyed, latest, [key, at], spread_by=spread_by, how="inner")


def compute_changes(
    current: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    *,
    delete_missing: bool = False,
    bucketed: bool = False,
) -> DataFrame:
    """Compute the changes that upsert ``rows`` into ``current``. Both must be unique by ``key``.

    Returns the ``rows`` that are new or differ in a column of ``current``, with the change type in
    ``CHANGE`` and the previous values in ``BEFORE``. With ``delete_missing``, keys absent from
    ``rows`` produce deletes. Set ``bucketed`` to avoid a shuffle when both sides are bucketed by
    the first key column and each of its values has few rows.
    """
    values = F.struct(*(column for column in current.columns if column not in key))
    stored = current.select(*key, values.alias(BEFORE))
    incoming = rows.withColumn("_offered", F.lit(True))
    change_type = (
        F.when(F.col(BEFORE).isNull(), INSERT)
        .when(F.col("_offered").isNull(), DELETE)
        .when(~F.col(BEFORE).eqNullSafe(values), UPDATE)
    )
    joined = _join_with_stored(
        incoming, stored, key, "full" if delete_missing else "left", bucketed
    )
    return (
        joined.withColumn(CHANGE, change_type)
        .filter(F.col(CHANGE).isNotNull())
        .drop("_offered")
    )


def change_schema(types: Mapping[str, str], key: Sequence[str]) -> str:
    """Return the output schema of :func:`compute_changes` for the given column ``types`` as DDL."""
    fields = {column: f"`{column}` {data_type}" for column, data_type in types.items()}
    value_fields = ", ".join(
        field for column, field in fields.items() if column not in key
    )
    return ", ".join(
        [*fields.values(), f"{CHANGE} string", f"{BEFORE} struct<{value_fields}>"]
    )


def apply_changes(
    current: DataFrame, changes: DataFrame, key: Sequence[str], bucketed: bool = False
) -> DataFrame:
    """Apply ``changes`` to ``current``.

    Columns absent from ``changes`` keep their existing values and are null in inserted rows.
    """
    value_columns = [column for column in current.columns if column in changes.columns]
    value_columns = [column for column in value_columns if column not in key]
    incoming = changes.select(*key, F.struct(CHANGE, *value_columns).alias("_new"))
    joined = _join_with_stored(incoming, current, key, "full", bucketed)
    new = F.col("_new")
    merged = {
        name: F.when(new.isNull(), F.col(name)).otherwise(new[name])
        for name in value_columns
    }
    retained = joined.filter(~new[CHANGE].eqNullSafe(DELETE))
    return retained.withColumns(merged).select(current.columns)


def to_signed_rows(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert changes to added rows with a ``DELTA`` of 1 and removed rows with -1."""
    added = changes.filter(F.col(CHANGE) != DELETE).drop(CHANGE, BEFORE)
    removed = changes.filter(F.col(CHANGE) != INSERT).select(*key, f"{BEFORE}.*")
    return added.withColumn(DELTA, F.lit(1)).unionByName(
        removed.withColumn(DELTA, F.lit(-1))
    )


def sum_deltas(signed_rows: DataFrame, *columns: str) -> DataFrame:
    """Sum ``DELTA`` by ``columns``, dropping groups that net to zero."""
    return (
        signed_rows.groupBy(*columns)
        .agg(F.sum(DELTA).alias(DELTA))
        .filter(F.col(DELTA) != 0)
    )


def _join_with_stored(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], how: str, bucketed: bool
) -> DataFrame:
    # Force a sort-merge join: repetitive rows compress so well that Spark might broadcast millions.
    if not bucketed:
        return rows.join(stored.hint("merge"), list(key), how)
    key_aliases = {column: f"_stored_{column}" for column in key}
    (left_key, right_key), *other_keys = (
        (F.col(column), F.col(alias)) for column, alias in key_aliases.items()
    )
    # Use BETWEEN for the remaining keys; equality would make Spark shuffle both sides on them too.
    conditions = [
        left_key == right_key,
        *(left.between(right, right) for left, right in other_keys),
    ]
    joined = rows.join(
        stored.withColumnsRenamed(key_aliases).hint("merge"), conditions, how
    )
    coalesced_keys = {
        column: F.coalesce(column, alias) for column, alias in key_aliases.items()
    }
    return joined.withColumns(coalesced_keys).drop(*key_aliases.values())
