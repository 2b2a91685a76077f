"""Window calculations over groups that may be too large for one task.

A standard window sorts an entire group in one task. Here each row has an integer ``ORDINAL`` that
increases in sort order, and ordinal ranges form slices of bounded size. Windows run within each
slice, and only one or two summary rows per slice are shuffled to a single task to carry state
across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join
from hemicycle.scratch import stage

ORDINAL = "_ordinal"

_SLICE = "_slice"
_SLICE_BITS = 14


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function and a function to merge partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum that treats nulls as 0."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def with_ordinals(rows: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort by ``order_by`` and add an increasing ``ORDINAL``, consecutive within each partition.

    Range partitioning relies on sampling, so the result is staged to give every reader and retried
    task the same ordinals.
    """
    return stage(
        rows.orderBy(*order_by).withColumn(ORDINAL, F.monotonically_increasing_id())
    )


def slice_number() -> Column:
    """Return the slice number for a row's ``ORDINAL``."""
    return F.shiftright(ORDINAL, _SLICE_BITS)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    may_be_cut: Column | bool = True,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``; null for a group's first row.

    Set ``may_be_cut`` to false for groups known to lie in one slice to skip the second shuffle.
    """
    values = F.struct(*columns)
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(ORDINAL)
    lagged = rows.withColumn(_SLICE, slice_number()).withColumns(
        {
            "previous": F.lag(values).over(slice_window),
            "_is_last": F.isnull(F.lead(ORDINAL).over(slice_window)),
        }
    )
    is_boundary = (F.isnull("previous") | F.col("_is_last")) & may_be_cut
    cross_slice_lag = F.lag(values).over(Window.partitionBy(*keys).orderBy(ORDINAL))
    boundary_rows = lagged.filter(is_boundary).withColumn(
        "previous", F.coalesce("previous", cross_slice_lag)
    )
    return (
        lagged.filter(~is_boundary).unionByName(boundary_rows).drop("_is_last", _SLICE)
    )


def with_running(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Add running ``aggregates`` within each group, up to and including the current row."""
    rows = rows.withColumn(_SLICE, slice_number())
    per_slice = rows.groupBy(*keys, _SLICE).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = F.struct(
        *(
            spec.aggregate(F.col(name)).over(prior_slices).alias(name)
            for name, spec in aggregates.items()
        )
    )
    prefix = F.when(F.count("*").over(prior_slices) > 0, prefix).alias("_carry")
    prefixes = per_slice.select(*keys, _SLICE, prefix).filter(F.isnotnull("_carry"))

    running_window = Window.partitionBy(*keys, _SLICE).orderBy(ORDINAL)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    results = {
        name: spec.combine(
            F.col("_carry")[name], spec.aggregate(spec.value).over(running_window)
        )
        for name, spec in aggregates.items()
    }
    return (
        rows.join(prefixes, [*keys, _SLICE], "left")
        .withColumns(results)
        .drop("_carry", _SLICE)
    )


def with_row_numbers(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add 1-based row numbers per group to the output of :func:`with_ordinals`.

    ``keys`` must be a prefix of its sort order. Ordinals are consecutive within a slice, so each
    slice only needs an offset.
    """
    rows = rows.withColumn(_SLICE, slice_number())
    slices = rows.groupBy(*keys, _SLICE).agg(
        F.count("*").alias("size"), F.max(ORDINAL).alias("end")
    )
    running_count = F.sum("size").over(Window.partitionBy(*keys).orderBy(_SLICE))
    offsets = stage(
        slices.select(*keys, _SLICE, (running_count - F.col("end")).alias("_offset"))
    )
    joined = lookup_join(rows, offsets, [*keys, _SLICE])
    return joined.withColumn(name, F.col(ORDINAL) + F.col("_offset")).drop(
        "_offset", _SLICE
    )
