"""Tests for the ledger, reconciliation and position remapping. All corrupt data is synthetic."""

import logging

from pyspark.sql import functions as F

from hemicycle.jobs.ledger import REFRESH_LEDGER, Ledger
from hemicycle.jobs.reconcile import reconcile_ballots
from hemicycle.jobs.refresh import refresh_ledger
from hemicycle.jobs.remap import remap_positions
from hemicycle.operators.digests import differing_branches, leaf_digests
from hemicycle.scratch import stage
from hemicycle.sources.database import Database
from hemicycle.tables import BALLOTS, BILLS
from tests import corpus
from tests.corpus import vote, vote_path
from tests.support import records, rows_of, write_tables, write_tree


def test_ledger_accounts_for_every_record_and_persists_across_runs(
    spark, location, tmp_path
):
    files = corpus.files() | vote(
        "h6", "2025-06-01", "passage", {"Aye": "A000001 NOBODY A000001"}
    )
    files |= vote("h7", "no date", "passage", {"Aye": "A000001"})
    files[vote_path("h2 copy")] = files["119/votes/2025/h2/data.xml"] = files[
        vote_path("h2")
    ]
    files["119/bills/hr/hr1/text.json"] = {}
    files["congress.json"] += [{}]
    assert rows_of(
        refresh_ledger(spark, write_tree(tmp_path / "tree", files), location)
    ) == [
        ("amendments", 2, 0, 0, 0, 2, 1, 3),
        ("ballots", 15, 1, 1, 3, 10, 0, 10),
        ("bills", 2, 0, 1, 0, 1, 0, 1),
        ("chamber_sessions", 5, 0, 1, 0, 4, 0, 4),
        ("legislators", 8, 2, 1, 0, 5, 1, 6),
        ("vote_meta", 13, 1, 1, 1, 10, 0, 10),
    ]
    run_counts_df = (
        Database(spark, location).read(REFRESH_LEDGER).groupBy("run_id").count()
    )
    assert rows_of(run_counts_df, "count") == [(6,), (6,)]


def test_unbalanced_ledger_warns_without_failing(spark, tmp_path, caplog):
    database = Database(spark, str(tmp_path))
    ledger = Ledger(database, "lossy")
    stage(
        ledger.watch(
            BILLS, spark.range(3), records_read=F.count("*"), loaded=F.max("id")
        )
    )
    with caplog.at_level(logging.WARNING, "hemicycle"):
        ledger.record(BILLS)
    assert "bills does not balance" in caplog.text
    assert rows_of(database.read(REFRESH_LEDGER), "records_read", "loaded") == [(3, 2)]


def test_digest_comparison_traverses_only_mismatched_branches(spark):
    df = spark.range(8000).select(
        (F.col("id") % 1000).alias("leaf"), F.col("id").alias("value")
    )

    def build_leaves(value):
        digests_df = leaf_digests(df.withColumn("value", value), "leaf")
        return digests_df.withColumns(
            {"top": F.col("leaf") % 10, "middle": F.col("leaf") % 100}
        )

    baseline_df = build_leaves(F.col("value"))
    levels = ["top", "middle", "leaf"]
    diffs = differing_branches(
        baseline_df, build_leaves(F.nullif("value", F.lit(4321))), levels, stage
    )
    assert list(map(rows_of, diffs)) == [[(1,)], [(1, 21)], [(1, 21, 321)]]
    assert list(
        map(rows_of, differing_branches(baseline_df, baseline_df, levels, stage))
    ) == [[]]


def test_reconciliation_finds_row_mismatches_when_tallies_match(
    spark, first_run, location, caplog
):
    source_dir = str(first_run.with_name("tree"))
    database = Database(spark, location)
    assert reconcile_ballots(spark, source_dir, location).isEmpty()
    id_mapping = {"A000001": "H000008", "H000008": "A000001", "S007": "S002"}
    stored_df = database.read(BALLOTS)
    should_corrupt = F.col("vote_id").rlike("^(h2|s2)")
    corrupted_df = stored_df.filter(should_corrupt).replace(
        id_mapping, subset=["legislator_id"]
    )
    database.replace(BALLOTS, stored_df.filter(~should_corrupt).union(corrupted_df))
    with caplog.at_level(logging.WARNING, "hemicycle"):
        mismatches_df = reconcile_ballots(spark, source_dir, location)
    assert rows_of(mismatches_df) == [
        (
            "h2-119.2025",
            "A000001",
            "altered",
            "Nay",
            "No",
            "Yea",
            "Aye",
            vote_path("h2"),
        ),
        (
            "h2-119.2025",
            "H000008",
            "altered",
            "Yea",
            "Aye",
            "Nay",
            "No",
            vote_path("h2"),
        ),
        ("s2-119.2025", "S002", "extra", "Guilty", "Guilty", None, None, None),
        (
            "s2-119.2025",
            "S007",
            "lost",
            None,
            None,
            "Guilty",
            "Guilty",
            vote_path("s2"),
        ),
    ]
    assert len(caplog.records) == 3
    assert database.last_write(BALLOTS) == 2


def test_remaps_positions_by_lookup_then_candidate_rank(spark, tmp_path):
    leadership_votes = ["Emmer"] * 4 + [
        "Zed",
        "Zed",
        "ash",
        "ash",
        "Birch",
        "Birch",
        "Birch",
        "Not Voting",
    ]
    responses = {
        "race": leadership_votes,
        "trial": ["Guilty", "guilty", "Zed"],
        "unknown": ["Not Guilty"],
    }
    ballots = [
        {
            "vote_id": vote_id,
            "legislator_id": str(n),
            "position": position,
            "original_position": position,
        }
        | {"bill_id": "kept"}
        for vote_id, positions in responses.items()
        for n, position in enumerate(positions)
    ]
    ballots[0]["position"] = "Present"
    roll_calls = records(
        "vote_id category", ("race", "leadership"), ("trial", "conviction")
    )
    folder = write_tables(tmp_path, ballots=ballots, vote_meta=roll_calls)
    expected = [
        ("race", "Birch", "Yea", 3, 3),
        ("race", "Emmer", "Present", 4, 3),
        ("race", "Not Voting", "Not Voting", 1, 0),
        ("race", "Zed", "Nay", 2, 2),
        ("race", "ash", "Present", 2, 2),
        ("trial", "Guilty", "Yea", 1, 1),
        ("trial", "Zed", "Zed", 1, 0),
        ("trial", "guilty", "guilty", 1, 0),
        ("unknown", "Not Guilty", "Nay", 1, 1),
    ]
    assert rows_of(remap_positions(spark, folder, folder)) == expected
    assert rows_of(remap_positions(spark, folder, folder)) == [
        (*row[:4], 0) for row in expected
    ]
    stored_df = Database(spark, folder).read_with_imported(BALLOTS)
    assert set(rows_of(stored_df, "bill_id")) == {("kept",)}
