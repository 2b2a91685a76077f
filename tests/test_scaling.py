"""Tests that jobs keep task sizes bounded and results unchanged as tables grow."""

import gzip
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hemicycle.cli import discover_commands
from hemicycle.definitions import list_sql_definitions
from hemicycle.models import kernels
from hemicycle.operators.merge import SUPERSEDED_COUNT
from hemicycle.plans.ballots import documents_to_unnest, deduplicate_ballots
from hemicycle.sources.database import Database
from hemicycle.sources.download import open_download
from hemicycle.tables import BALLOTS
from tests.support import (
    assert_matches_definition,
    physical_plan,
    rows_of,
    write_tables,
)

JOBS = discover_commands()


def test_sql_query_does_not_broadcast_ballots(spark, tmp_path):
    rng = Random(0)
    vote_meta = [
        {"vote_id": f"h{n}", "result": rng.randbytes(500).hex()} for n in range(200)
    ]
    ballots = [
        {"vote_id": f"h{n // 200}", "legislator_id": str(n % 200)}
        for n in range(40_000)
    ]
    input_dir = write_tables(tmp_path, vote_meta=vote_meta, ballots=ballots)
    for name in ("votes", "ballots"):
        query = f"SELECT count(result) FROM {name} JOIN vote_meta USING (vote_id)"
        result_df = JOBS["sql_over_tables"](spark.newSession(), input_dir, query)
        assert "BuildLeft" not in physical_plan(result_df)
        assert rows_of(result_df) == [(40_000,)]


@pytest.fixture
def observed(spark):
    """Return a session that has collected an Observation, as after a refresh with a ledger."""
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    return session


def test_predicts_outcomes_after_observing_metric(observed, odd, odd_rows):
    holdout_ids = [
        row["vote_id"] for row in odd_rows["vote_meta"] if row["vote_number"] % 5 == 0
    ]
    ids, _, probabilities = zip(
        *rows_of(JOBS["predict_roll_call_outcome"](observed, odd))
    )
    assert (
        list(ids) == sorted(holdout_ids)
        and 0 <= min(probabilities) < max(probabilities) <= 1
    )


def test_predicts_floor_votes_after_observing_metric(observed, odd, odd_rows):
    holdout_ids = sorted(
        row["bill_id"] for row in odd_rows["bills"] if row["bill_number"][-1] in "05"
    )
    ids, _, probabilities = zip(*rows_of(JOBS["predict_floor_vote"](observed, odd)))
    assert (
        list(ids) == holdout_ids and 0 <= min(probabilities) < max(probabilities) <= 1
    )


@pytest.fixture
def limit(spark, odd_rows) -> int:
    """Return a rows-per-task limit at which the edge-case ballots need more tasks than cores."""
    return 2 * len(odd_rows["ballots"]) // (3 * spark.sparkContext.defaultParallelism)


def make_limited_session(spark, limit: int, broadcasts: bool = True):
    session = spark.newSession()
    session.conf.set("spark.hemicycle.rowsPerTask", str(limit))
    if not broadcasts:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def max_shuffle_tasks(plan: str, *key_columns: str) -> int:
    """Return the largest explicit partition count of a shuffle on ``key_columns``, or 0."""
    key_pattern = "".join(rf"{column}#\w+, " for column in key_columns)
    matches = re.findall(
        rf"hashpartitioning\({key_pattern}(\d+)\), REPARTITION_BY_NUM", plan
    )
    return max(map(int, matches), default=0)


def test_final_positions_avoid_sort_merge_join_and_bound_task_size(
    spark, limit, odd, odd_rows
):
    result_df = JOBS["member_final_positions"](
        make_limited_session(spark, limit, broadcasts=False), odd
    )
    plan = physical_plan(result_df)
    assert "SortMergeJoin" not in plan
    assert max_shuffle_tasks(plan, "bill_id", "legislator_id") * limit >= len(
        odd_rows["ballots"]
    )
    assert_matches_definition(result_df, "member_final_positions", odd)


def test_streaks_avoid_sort_merge_join_and_bound_task_size(
    spark, limit, odd, odd_rows, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        "hemicycle.reports.attendance.stage", lambda df: staged_dfs.append(df) or df
    )
    result_df = JOBS["absence_streaks"](
        make_limited_session(spark, limit, broadcasts=False), odd
    )
    (plan,) = map(physical_plan, staged_dfs)
    assert "SortMergeJoin" not in plan
    assert max_shuffle_tasks(plan, "word") * limit >= len(odd_rows["ballots"])
    assert_matches_definition(result_df, "absence_streaks", odd)


@pytest.fixture
def assert_small_buckets(spark, limit, odd, monkeypatch):
    """Return a check that a job matches its SQL definition, if any, and bounds ballot bucket size."""
    original_write = Database._write
    avg_bucket_sizes = []

    def recording_write(database, table, write, *args, **kwargs):
        original_write(database, table, write, *args, **kwargs)
        if table.key == BALLOTS.key and write.kind == "snapshot":
            avg_bucket_sizes.append(database.read(table).count() / write.buckets)

    def check_job(name: str, limit: int = limit) -> None:
        result_df = JOBS[name](make_limited_session(spark, limit), odd)
        assert not result_df.isEmpty()
        if name in list_sql_definitions():
            assert_matches_definition(result_df, name, odd)
        assert 0 < max(avg_bucket_sizes) <= limit

    monkeypatch.setattr(Database, "_write", recording_write)
    return check_job


def test_reload_sizes_buckets_by_row_count(assert_small_buckets):
    assert_small_buckets("reload_congress")


def test_comparing_existing_ballots_bounds_task_size(spark, limit, odd, odd_rows):
    database = Database(make_limited_session(spark, limit, broadcasts=False), odd)
    changes_df = database.compare(
        BALLOTS, database.read(BALLOTS), database.read(BALLOTS)
    )
    plan = physical_plan(changes_df)
    assert "SortMergeJoin LeftSemi" not in plan
    assert max_shuffle_tasks(plan, *BALLOTS.key) * limit >= 2 * len(odd_rows["ballots"])
    assert changes_df.isEmpty()


def test_incremental_refresh_sizes_buckets_by_row_count(assert_small_buckets):
    assert_small_buckets("incremental_refresh")


def test_flags_duplicate_vote_files_without_sorting(spark, as_if_large):
    vote_id_by_path = {"alone": "h1", "first": "h2", "orphan": "h1", "second": "h2"}
    rows = [
        (path, vote_id, None, {"Yea": [path]})
        for path, vote_id in vote_id_by_path.items()
    ]
    schema = "source_filename string, vote_id string, response_order array<string>"
    documents_df = spark.createDataFrame(
        rows, f"{schema}, votes map<string, array<string>>"
    )
    loaded_df = documents_df.filter(F.col("source_filename") != "orphan").drop("votes")
    flagged_df = documents_to_unnest(documents_df, loaded_df)
    assert rows_of(flagged_df, "source_filename", "votes.Yea", "has_rivals") == [
        ("alone", ["alone"], False),
        ("first", ["first"], True),
        ("second", ["second"], True),
    ]
    assert "Sort" not in physical_plan(flagged_df)


def test_enriched_votes_base_table_loads_size_buckets_by_row_count(
    assert_small_buckets,
):
    assert_small_buckets("maintain_enriched_votes")


def test_view_base_table_loads_size_buckets_by_row_count(assert_small_buckets):
    assert_small_buckets("views_stay_current")


def test_ballot_deduplication_bounds_task_size(spark):
    voters = sorted(map(str, range(60)))
    rows = [
        ("h1", voter, path, 1, True) for voter in voters for path in ("first", "second")
    ]
    rows.append(("h2", "0", "alone", None, False))
    schema = "vote_id string, legislator_id string, path string, place int, has_rivals boolean"
    deduplicated_df = deduplicate_ballots(
        make_limited_session(spark, 10).createDataFrame(rows, schema), ["path"]
    )
    plan = physical_plan(deduplicated_df)
    assert max_shuffle_tasks(plan, *BALLOTS.key) * 10 >= 2 * len(voters)
    assert plan.count("hashpartitioning") == 1
    assert rows_of(deduplicated_df, *BALLOTS.key, "path", SUPERSEDED_COUNT) == [
        *(("h1", voter, "second", 1) for voter in voters),
        ("h2", "0", "alone", 0),
    ]


def test_remap_positions_sizes_buckets_by_row_count(assert_small_buckets):
    assert_small_buckets("remap_positions")


def test_predicts_missing_ballots_without_sorting(spark, limit, odd):
    result_df = JOBS["predict_missing_ballots"](
        make_limited_session(spark, limit, broadcasts=False), odd
    )
    assert "Sort" not in physical_plan(result_df)
    assert set(rows_of(result_df, "predicted")) == {("Yea",), ("Nay",)}


def test_warm_started_roll_call_fit_converges_with_fewer_evaluations(monkeypatch):
    def counting_derivatives(votes, *args):
        eval_counts.append(len(votes))
        return original_derivatives(votes, *args)

    rng = np.random.default_rng(0)
    eval_counts = []
    original_derivatives = kernels.logistic_derivatives
    ideal_points = rng.normal(size=(60, 2))
    votes = np.sign(
        rng.normal(0, 2, (300, 2)) @ ideal_points.T - rng.logistic(size=(300, 60))
    )
    warm_start = kernels.fit_roll_calls(
        votes, ideal_points + rng.normal(0, 0.001, ideal_points.shape)
    )
    monkeypatch.setattr(kernels, "logistic_derivatives", counting_derivatives)
    cold_fit = kernels.fit_roll_calls(votes, ideal_points)
    cold_evals = sum(eval_counts)
    assert eval_counts[-1] < len(votes)
    assert kernels.fit_roll_calls(votes, ideal_points, warm_start) == pytest.approx(
        cold_fit, abs=1e-9
    )
    assert sum(eval_counts) - cold_evals < cold_evals / 2


def test_stream_sizes_new_table_buckets_by_batch_size(assert_small_buckets, limit):
    assert_small_buckets("stream_ballot_upserts", max(limit // 8, 1))


def test_constraint_audit_bounds_task_size(spark, limit, odd_rows, tmp_path):
    ballots = odd_rows["ballots"] + odd_rows["ballots"][:3]
    audit_df = JOBS["constraint_audit"](
        make_limited_session(spark, limit), write_tables(tmp_path, ballots=ballots)
    )
    assert max_shuffle_tasks(physical_plan(audit_df), "vote_id") * limit >= len(ballots)
    assert ("ballots", "unique vote_id, legislator_id", 6) in rows_of(audit_df)


def test_selects_changed_files_without_sorting(spark, as_if_large, odd):
    download = open_download(spark, odd)
    expected_df = download.files("vote").filter(F.crc32("path") % 2 == 0)
    selected_df = download.files_at("vote", expected_df.select("path"))
    assert "Sort" not in physical_plan(selected_df)
    assert rows_of(selected_df) == rows_of(expected_df) != []
