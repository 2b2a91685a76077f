"""Range joins and counts between timestamps and adjacent, overlapping or open-ended periods.

Both bounds are inclusive, and a null end marks an open-ended period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.times import timestamp_literal
from hemicycle.operators.joins import estimated_bytes, fits_broadcast, lookup_join
from hemicycle.operators.sequences import (
    running_max,
    running_sum,
    with_ordinals,
    with_previous,
    with_running,
)
from hemicycle.scratch import stage

# Sentinel end date for open-ended periods.
OPEN_END = "9999-12-31"
# Within either limit (periods per key or total bytes), compare each row to all periods for its key.
FEW_PERIODS_THRESHOLD = 64
SMALL_TABLE_BYTES = 2**14

_BITS_PER_LEVEL = 4


def lookup_periods(
    rows: DataFrame,
    periods: DataFrame,
    on: str | Sequence[str],
    *,
    at: str,
    start: str,
    end: str,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join each row to every period that has the same key and contains ``at``.

    If any key has many periods, the distinct timestamps are matched first via :func:`binned_pairs`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    in_period = F.col(at).between(F.col(start), closed(end))
    is_small_table = (
        fits_broadcast(periods) and estimated_bytes(periods) <= SMALL_TABLE_BYTES
    )
    if (
        is_small_table
        or periods.groupBy(keys)
        .count()
        .filter(F.col("count") > FEW_PERIODS_THRESHOLD)
        .isEmpty()
    ):
        return lookup_join(
            rows, periods, keys, how, spread_by=spread_by, where=in_period
        )
    timestamps = stage(rows.select(*keys, at).dropna().distinct())
    matches = binned_pairs(
        timestamps, periods, keys, at=at, start=start, end=end
    ).filter(in_period)
    return lookup_join(
        rows, stage(matches), [*keys, at], how, spread_by=spread_by, may_broadcast=False
    )


def binned_pairs(
    timestamps: DataFrame,
    periods: DataFrame,
    keys: list[str],
    *,
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Return candidate timestamp-period pairs per key: all matches and some nearby false positives.

    Time is binned at multiple levels, with the bin width growing 16-fold per level. Each period is
    assigned to the level whose bins are just shorter than it, so it spans at most 17 bins. Each
    timestamp probes one bin per active level. This handles widely varying period lengths without
    tuning, and no candidate is further from a period than that period's length. Nothing is
    broadcast, and skewed bins are salted.
    """
    start_us = _to_microseconds(F.col(start))
    end_us = _to_microseconds(closed(end))
    level = F.call_function(
        "div", F.length(F.bin(end_us - start_us)) - 1, F.lit(_BITS_PER_LEVEL)
    )

    def to_bin(epoch_us: Column) -> Column:
        return F.call_function(
            "shiftright", epoch_us, F.col("_level") * _BITS_PER_LEVEL
        )

    periods_with_level = stage(
        periods.filter(start_us <= end_us).withColumn("_level", level.cast("int"))
    )
    active_levels = periods_with_level.agg(F.collect_set("_level")).first()[0]
    binned_periods = periods_with_level.withColumn(
        "_bin", F.explode(F.sequence(to_bin(start_us), to_bin(end_us)))
    )
    probes = timestamps.withColumn(
        "_level", F.explode(F.lit(active_levels).cast("array<int>"))
    )
    probes = probes.withColumn("_bin", to_bin(_to_microseconds(F.col(at))))
    join_keys = [*keys, "_level", "_bin"]
    pairs = lookup_join(
        probes, binned_periods, join_keys, "inner", spread_by=at, may_broadcast=False
    )
    return pairs.drop("_level", "_bin")


def trim_overlaps(
    periods: DataFrame,
    keys: Sequence[str],
    *,
    start: str,
    end: str,
    ties: Sequence[str],
) -> DataFrame:
    """Add ``own_start``, each period's first instant not covered by an earlier period for its key.

    ``ties`` breaks ties between periods with the same start. Fully covered periods are dropped, so
    the ranges from ``own_start`` to ``end`` cover the same time as the input without overlapping.
    """
    periods = periods.withColumn(end, closed(end)).filter(F.col(start) <= F.col(end))
    ordered = with_ordinals(periods, *keys, start, *ties)
    lagged = stage(with_previous(ordered, keys, [end]))
    with_max_end = with_running(
        lagged, keys, {"_reach": running_max(F.col("previous")[end])}
    )
    trimmed_start = F.greatest(
        start, F.col("_reach") + F.expr("INTERVAL 1 MICROSECOND")
    )
    trimmed = with_max_end.select(*periods.columns, trimmed_start.alias("own_start"))
    return trimmed.filter(F.col("own_start") <= F.col(end))


def with_period_count(
    rows: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    name: str,
    *,
    at: str,
    start: str,
    end: str,
    spread_by: str,
) -> DataFrame:
    """Add the number of periods for the row's key that contain ``at`` as ``name``.

    Uses a sweep line to avoid a range join. Keys must be non-null, and periods must not end before
    they start.
    """
    boundaries = F.stack(F.lit(2), start, F.lit(1), closed(end), F.lit(-1)).alias(
        at, "_step"
    )
    events = rows.withColumn("_step", F.lit(0))
    events = events.unionByName(
        periods.select(*keys, boundaries), allowMissingColumns=True
    )
    ordered = with_ordinals(events, *keys, at, F.desc("_step"), spread_by)
    running_counts = with_running(ordered, keys, {name: running_sum(F.col("_step"))})
    return running_counts.filter("_step = 0").select(*rows.columns, name)


def closed(end: str) -> Column:
    """Return the period's end, substituting ``OPEN_END`` for null."""
    return F.coalesce(F.col(end), timestamp_literal(OPEN_END))


def _to_microseconds(timestamp: Column) -> Column:
    seconds = (timestamp - timestamp_literal("1970-01-01")).cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("bigint")
