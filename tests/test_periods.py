"""Tests for matching timestamps to adjacent, overlapping, identical, open-ended and inverted periods."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from hemicycle.functions.times import timestamp_literal
from hemicycle.operators.periods import (
    binned_pairs,
    lookup_periods,
    with_period_count,
    trim_overlaps,
)
from hemicycle.reports.bills import chamber_backlog
from tests.support import physical_plan, records, rows_of, write_tables

BOUNDS = {"at": "at", "start": "start", "end": "end"}


@pytest.fixture(scope="module")
def cases(spark):
    rng = Random(1)
    offsets = [rng.randint(-20, 20) * 10 ** rng.randrange(15) for _ in range(80)]
    timestamps = [
        datetime(1970, 1, 1) + timedelta(microseconds=offset) for offset in offsets
    ]
    events = [
        (n, rng.choice("aabc"), rng.choice([*timestamps, None])) for n in range(300)
    ]
    periods = [
        (n, rng.choice("aaab"), rng.choice(timestamps), rng.choice([*timestamps, None]))
        for n in range(300)
    ]
    return (
        events,
        periods,
        spark.createDataFrame(events, "n int, k string, at timestamp_ntz"),
        spark.createDataFrame(
            periods, "p int, k string, start timestamp_ntz, end timestamp_ntz"
        ),
    )


def find_containing_periods(
    periods: list[tuple], key: str, at: datetime | None
) -> list[tuple]:
    return [
        period
        for period in periods
        if at and period[1] == key and period[2] <= at <= (period[3] or at)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_binned_range_join_matches_brute_force_without_broadcast(cases, how):
    events, periods, *dfs = cases
    unmatched = [(-1,)] if how == "left" else []
    expected = [
        (n, period[0])
        for n, *row in events
        for period in find_containing_periods(periods, *row) or unmatched
    ]
    joined_df = lookup_periods(*dfs, "k", **BOUNDS, spread_by="n", how=how)
    assert rows_of(joined_df.fillna(-1), "n", "p") == expected
    assert "Broadcast" not in physical_plan(joined_df)


@pytest.mark.parametrize("count", [2_000, 20_000])
def test_candidate_pairs_grow_linearly_with_row_count(spark, count):
    def offset_timestamp(seconds):
        return F.timestamp_add("SECOND", seconds, timestamp_literal("2025-01-01"))

    df = spark.range(count).withColumn("k", F.lit("hot"))
    row_id = F.col("id")
    end = F.when(
        row_id > 0,
        offset_timestamp(60 * row_id + F.when(row_id % 100 == 0, 6000).otherwise(60)),
    )
    periods_df = df.select(
        "k", offset_timestamp(60 * row_id).alias("start"), end.alias("end")
    )
    pairs_df = binned_pairs(
        df.select("k", offset_timestamp(60 * row_id).alias("at")),
        periods_df,
        ["k"],
        **BOUNDS,
    )
    assert "Broadcast" not in physical_plan(pairs_df)
    assert 3 * count < pairs_df.count() < 5 * count


def test_trim_overlaps_keeps_earliest_period_and_period_count_includes_all(
    spark, cases
):
    events, periods, events_df, periods_df = cases
    trimmed = trim_overlaps(periods_df, ["k"], start="start", end="end", ties=["p"])
    trimmed = rows_of(trimmed, "p", "k", "own_start", "end")
    valid_periods_df = periods_df.filter("(start > end) IS NOT TRUE")
    valid_events_df = events_df.dropna()
    counts_df = with_period_count(
        valid_events_df, valid_periods_df, ["k"], "held", **BOUNDS, spread_by="n"
    )
    counts = dict(rows_of(counts_df, "n", "held"))
    for n, *row in events:
        sorted_matches = sorted(
            find_containing_periods(periods, *row),
            key=lambda period: (period[2], period[0]),
        )
        assert [period[0] for period in find_containing_periods(trimmed, *row)] == [
            period[0] for period in sorted_matches[:1]
        ]
        assert counts.get(n, 0) == len(sorted_matches)


def test_chamber_backlog(spark, tmp_path):
    votes = [
        ("h1-119.2025", "hr2-119", 1, "Passed"),
        ("h2-119.2025", "hr1-119", 1, "Passed"),
        ("h3-119.2025", "hr2-119", 2, "Passed"),
        ("h4-119.2025", "hres1-119", 1, "Passed"),
        ("s1-119.2025", None, 1, "Failed"),
        ("s2-119.2025", "hr1-119", 3, "Failed"),
        ("s3-119.2025", None, 4, "Failed"),
        ("s4-120.2025", None, 4, "Failed"),
    ]
    rows = [
        (vote_id, vote_id[0], bill_id, datetime(2025, 1, day), result, "passage")
        for vote_id, bill_id, day, result in votes
    ]
    vote_meta = records("vote_id chamber bill_id date result category", *rows)
    backlog_df = chamber_backlog(spark, write_tables(tmp_path, vote_meta=vote_meta))
    assert [row[3:] for row in rows_of(backlog_df)] == [
        *[(0, None, None)] * 4,
        (2, datetime(2025, 1, 1), "hr1-119"),
        (2, datetime(2025, 1, 1), "hr1-119"),
        (1, datetime(2025, 1, 1), "hr2-119"),
        (0, None, None),
    ]
