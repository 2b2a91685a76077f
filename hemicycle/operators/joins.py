"""Fact-to-dimension joins that handle skewed keys, including null."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.scratch import stage

_SALT = "_salt"
_BUCKETS_PER_TASK = 32
_PARTS_PER_TASK = 8


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows`` in bytes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def with_reliable_size_estimate(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` if they look too large to broadcast, as Spark's estimate ignores filters."""
    return rows if fits_broadcast(rows) else stage(rows)


def with_hash_join_hint(keys: DataFrame) -> DataFrame:
    """Make ``keys`` the build side of a hash semi join to avoid sorting the other side."""
    return keys if fits_broadcast(keys) else keys.hint("shuffle_hash")


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | None = None,
    where: Column | None = None,
    may_broadcast: bool = True,
    may_sort: bool = True,
) -> DataFrame:
    """Add the columns of ``dimension`` to ``rows``; ``how`` is ``left`` or ``inner``.

    The dimension is broadcast if ``may_broadcast`` is set and it passes the size check. Otherwise
    a shuffle join is forced, since Spark might broadcast millions of ``rows`` just because they
    compress well. Setting ``may_sort=False`` uses a shuffle hash join instead of a sort-merge join,
    which suits inputs with many rows per key.

    For potentially skewed keys, set ``spread_by`` to a column that varies within a key. This takes
    an extra pass to count the keys, so stage ``rows`` if they are expensive to compute. Only hot
    keys are salted, and only their dimension rows are replicated. ``where`` is an additional join
    condition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if may_broadcast and fits_broadcast(dimension):
        return _join(rows, F.broadcast(dimension), keys, how, where)
    num_salts = None if spread_by is None else _salts_per_key(rows, keys)
    strategy = "merge" if may_sort else "shuffle_hash"
    if num_salts is None:
        return _join(rows, dimension.hint(strategy), keys, how, where)
    salted = rows.withColumn(_SALT, F.pmod(F.hash(spread_by), num_salts))
    replicated = dimension.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(salted, replicated.hint(strategy), [*keys, _SALT], how, where).drop(
        _SALT
    )


def semi_join(rows: DataFrame, reference: DataFrame, on: str) -> DataFrame:
    """Return the ``rows`` whose ``on`` key exists in ``reference``, which may have duplicates."""
    return rows.join(reference.select(on).distinct(), on, "left_semi")


def _salts_per_key(rows: DataFrame, keys: list[str]) -> Column | None:
    """Return an expression for the number of salts per key, or None if there is no skew.

    Each salt covers a fraction of an average task's rows. Keys are counted in hash buckets, whose
    number scales with the task count rather than the data size.
    """
    num_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    typed_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    bucket = F.pmod(F.xxhash64(*typed_keys), F.lit(_BUCKETS_PER_TASK * num_tasks)).cast(
        "int"
    )
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    rows_per_task = sum(bucket_sizes.values()) / num_tasks
    hot_buckets = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_task / 2
    }
    if not hot_buckets:
        return None
    salt_counts = [
        ceil(_PARTS_PER_TASK * size / rows_per_task) for size in hot_buckets.values()
    ]
    return F.coalesce(
        F.map_from_arrays(F.lit(list(hot_buckets)), F.lit(salt_counts))[bucket],
        F.lit(1),
    )


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
