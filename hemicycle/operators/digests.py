"""Locate differences between two large tables with a hash tree instead of a row-by-row comparison.

A group's digest is its row count and the XOR of its 128-bit row hashes. It is independent of row
order, and a parent's digest can be derived from its children's. Tasks can therefore aggregate
before any shuffle, and the source rows are read only to compute the leaves.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join

_HASH_COLUMNS = ("_low_hash", "_high_hash")
_ROW_COUNT = "_rows"


def leaf_digests(df: DataFrame, leaf_col: str) -> DataFrame:
    """Compute a digest over all columns for each value of ``leaf_col``. Rows must be distinct."""
    hash_inputs = [expr for column in df.columns for expr in (column, F.isnull(column))]
    hash_aggs = (
        F.bit_xor(F.xxhash64(F.lit(name), *hash_inputs)).alias(name)
        for name in _HASH_COLUMNS
    )
    return df.groupBy(leaf_col).agg(F.count("*").alias(_ROW_COUNT), *hash_aggs)


def differing_branches(
    left: DataFrame,
    right: DataFrame,
    levels: Sequence[str],
    stage: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Return the branches where two sets of leaf digests differ, for each of ``levels``, top down.

    Only the children of differing branches are compared, and the list ends at the first level with
    no differences. The leaves are read once per level. Level columns must be non-null.
    """
    leaves = left.unionByName(right.withColumn(_ROW_COUNT, -F.col(_ROW_COUNT)))
    deltas = [F.sum(_ROW_COUNT), *map(F.bit_xor, _HASH_COLUMNS)]
    differs = F.exists(F.array(*deltas), lambda delta: delta != 0).alias("differs")
    mismatches = []
    for depth in range(1, len(levels) + 1):
        branch_cols = list(levels[:depth])
        mismatches.append(
            stage(
                leaves.groupBy(branch_cols)
                .agg(differs)
                .filter("differs")
                .select(branch_cols)
            )
        )
        if depth == len(levels) or mismatches[-1].isEmpty():
            return mismatches
        leaves = lookup_join(
            leaves, mismatches[-1], branch_cols, "inner", spread_by=levels[-1]
        )
