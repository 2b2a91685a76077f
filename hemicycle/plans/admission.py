"""Validate externally produced rows against all of their table's constraints.

Unlike the loaders, which stop at a record's first violation, this module reports every violation.
Cascading rejections are traced to the root-cause row, showing which dependent rows a single fix
would unblock. All checks are joins against aggregated key tables and tolerate arbitrary skew in
keys or parents.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join
from hemicycle.tables import ForeignKey, Table

ROW_ID = "row_id"
REASONS = "reasons"
ROOT = "root_row_id"
REPEATED_KEY = "repeated_key"
STORED_KEY = "stored_key"


def find_key_conflicts(
    candidates: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``key`` values in ``candidates`` that are duplicated or already stored.

    The ``clash`` struct flags which conflict types apply. Keys containing a null never conflict.
    """
    incoming_keys = candidates.select(*key).dropna().withColumn("offered", F.lit(True))
    key_counts = incoming_keys.union(stored.select(*key, F.lit(False))).groupBy(*key)
    key_counts = key_counts.agg(
        F.count_if("offered").alias("offers"), F.count("*").alias("claims")
    )
    conflict_flags = F.struct(
        (F.col("offers") > 1).alias(REPEATED_KEY),
        (F.col("claims") > F.col("offers")).alias(STORED_KEY),
    )
    return key_counts.filter("offers > 0 AND claims > 1").select(
        *key, conflict_flags.alias("clash")
    )


def parent_states(validated: DataFrame, stored: DataFrame, column: str) -> DataFrame:
    """Return each distinct ``value`` of a parent column with its validation ``state``.

    ``state.has`` is true if a stored or accepted row has the value. ``state.root`` is the minimum
    root-cause row ID among the rejected rows in ``validated`` with that value.
    """
    value = F.col(column).alias("value")
    root = F.col(ROOT)
    rows = validated.select(value, ROOT).union(stored.select(value, F.lit(None)))
    state = F.struct(F.bool_or(root.isNull()).alias("has"), F.min(root).alias("root"))
    return rows.filter(F.isnotnull("value")).groupBy("value").agg(state.alias("state"))


def validate_candidates(
    table: Table,
    candidates: DataFrame,
    get_conflicts: Callable[[tuple[str, ...]], DataFrame],
    get_parent_states: Callable[[ForeignKey], DataFrame],
) -> DataFrame:
    """Validate candidates for ``table``, adding ``REASONS`` and ``ROOT`` (null for accepted rows).

    Candidates must have a ``ROW_ID``. The reasons are a sorted, comma-separated list drawn from
    ``null:<column>``, ``orphan:<column>``, ``repeated_key`` and ``stored_key``. The root is the
    minimum root of the row's rejected parents, or its own ID if there are none. The two callbacks
    return the results of :func:`find_key_conflicts` and :func:`parent_states`.
    """
    rows, parent_roots = candidates, []
    reasons = [F.when(F.isnull(column), f"null:{column}") for column in table.required]
    for index, key in enumerate(table.unique_keys):
        name = f"_clash_{index}"
        conflicts = get_conflicts(key).withColumnRenamed("clash", name)
        rows = lookup_join(rows, conflicts, key, spread_by=ROW_ID)
        reasons += [
            F.when(F.col(name)[reason], reason) for reason in (REPEATED_KEY, STORED_KEY)
        ]
    for foreign_key in table.foreign_keys:
        column, name = foreign_key.column, f"_parent_{foreign_key.column}"
        rows = lookup_join(
            rows,
            get_parent_states(foreign_key).toDF(column, name),
            column,
            spread_by=ROW_ID,
        )
        is_orphan = F.isnotnull(column) & ~F.col(name)["has"].eqNullSafe(True)
        reasons.append(F.when(is_orphan, f"orphan:{column}"))
        parent_roots.append(F.when(is_orphan, F.col(name)["root"]))
    root = F.coalesce(F.array_min(F.array(*parent_roots).cast("array<bigint>")), ROW_ID)
    rows = rows.withColumn(REASONS, _listed(reasons))
    return rows.select(
        *candidates.columns, REASONS, F.when(F.isnotnull(REASONS), root).alias(ROOT)
    )


def _listed(reasons: list[Column]) -> Column:
    return F.nullif(
        F.array_join(F.sort_array(F.array_distinct(F.array(*reasons))), ","), F.lit("")
    )
