"""Row-level validation of database constraints.

Each check sets the ``reason`` column on the rows it rejects without overwriting an existing reason.
Chained checks thus record each row's first violation, and an invalid row never fails a valid one.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join, with_reliable_size_estimate

REASON = "reason"
MISSING_VALUE = "missing_value"
MISSING_PARENT = "missing_parent"
DUPLICATE_KEY = "duplicate_key"


def accepted_rows(df: DataFrame) -> DataFrame:
    """Return the rows that passed every check."""
    return (
        df.filter(F.col(REASON).isNull()).drop(REASON) if REASON in df.columns else df
    )


def refused(df: DataFrame) -> DataFrame:
    """Return the rejected rows with their rejection reason."""
    return df.filter(F.col(REASON).isNotNull())


def reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark rows matching ``condition`` as rejected, keeping any existing reason."""
    existing_reason = [F.col(REASON)] if REASON in df.columns else []
    return df.withColumn(
        REASON, F.coalesce(*existing_reason, F.when(condition, reason))
    )


def require_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reject rows with a null in any of ``columns``."""
    return reject_where(df, reduce(or_, map(F.isnull, columns)), MISSING_VALUE)


def require_parent(
    df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    spread_by: str | None,
) -> DataFrame:
    """Reject rows whose non-null ``foreign_key`` has no matching ``parent_key`` in ``parent_df``."""
    parent_lookup = parent_df.select(
        F.col(parent_key).alias(foreign_key), F.lit(True).alias("_found")
    )
    joined = lookup_join(df, parent_lookup.distinct(), foreign_key, spread_by=spread_by)
    is_orphan = F.col(foreign_key).isNotNull() & F.col("_found").isNull()
    return reject_where(joined, is_orphan, MISSING_PARENT).drop("_found")


def require_unique(
    df: DataFrame, keys: Sequence[Sequence[str]], *, spread_by: str
) -> DataFrame:
    """Among the rows accepted so far, reject all that share any of ``keys`` with another row."""
    candidates = accepted_rows(df)
    count_cols = [f"_copies_{index}" for index in range(len(keys))]
    for key, count_col in zip(keys, count_cols):
        duplicate_keys = (
            candidates.groupBy(*key)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) > 1)
        )
        df = lookup_join(
            df, with_reliable_size_estimate(duplicate_keys), key, spread_by=spread_by
        )
    return reject_where(df, F.coalesce(*count_cols).isNotNull(), DUPLICATE_KEY).drop(
        *count_cols
    )
