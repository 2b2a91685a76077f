"""Tests for corrupt downloads and reruns on an on-disk directory tree. All corruption is synthetic."""

from pathlib import Path

import pytest
from hemicycle.jobs.deliver import export_views
from hemicycle.jobs.loader import loading
from hemicycle.jobs.publish import enriched_view, latest_view, sql_over_tables
from hemicycle.jobs.quality import quality_report
from hemicycle.jobs.refresh import full_refresh, refresh_after_stop, refresh_rejects
from hemicycle.jobs.update import (
    incremental_refresh,
    reload_congress,
    views_stay_current,
)
from hemicycle.reports.bills import ballots_on_bills
from hemicycle.sources.database import Database
from hemicycle.sources.documents import parse_documents
from hemicycle.streaming import feeds, monitors
from hemicycle.tables import BALLOTS, BILLS, DATA_TABLES
from tests import corpus
from tests.corpus import person, vote, vote_path
from tests.support import physical_plan, rows_of, write_tables, write_tree

HR1 = {"type": "hr", "number": 1, "congress": 119}


def test_body_with_unbalanced_brackets_is_not_valid_json(spark):
    bodies = ['{"a":1}],"x":[1', '{"a":1}]', '{"a":1},"b"]', "1,2", "", ' {"a":1}\n']
    parsed_df = parse_documents(
        spark.createDataFrame(enumerate(bodies), ["n", "body"]), "variant"
    )
    assert rows_of(parsed_df.filter("is_json"), "n") == [(5,)]


def test_completed_run_id_and_missing_congress_are_rejected(spark, location):
    with pytest.raises(ValueError, match="monday"):
        full_refresh(spark, location, location, run_id="monday")
    with pytest.raises(ValueError, match="congress"):
        reload_congress(spark, location, location)


def test_clean_download_does_not_shuffle_voters(spark, first_run):
    with loading(
        str(first_run.with_name("tree")), Database(spark, str(first_run))
    ) as loader:
        assert "hashpartitioning(source_filename" not in physical_plan(
            loader.judged_ballots()
        )
        batch = loader.ballots()
        assert physical_plan(batch.rows).count("explode(voters") == 1
        assert "Generate" not in physical_plan(batch.rejects)


def test_imported_ballots_keep_bill_id_after_upsert_and_compaction(spark, tmp_path):
    stored_rows = [
        {"vote_id": "v", "legislator_id": member, "bill_id": bill_id}
        for member, bill_id in zip("AB", "xy")
    ]
    stored_rows.append({"vote_id": "v", "legislator_id": "C"})
    vote_meta = [{"vote_id": "v", "bill_id": "z"}]
    database = Database(
        spark, write_tables(tmp_path, ballots=stored_rows, vote_meta=vote_meta)
    )
    incoming_rows = [("v", member, "Yea", "Yea") for member in "BCD"]
    database.upsert(BALLOTS, spark.createDataFrame(incoming_rows, BALLOTS.schema))
    for _ in range(2):
        actual = rows_of(ballots_on_bills(database), "legislator_id", "bill_id")
        assert actual == [("A", "x"), ("B", "y"), ("D", "z")]
        database.compact(BALLOTS)


def test_streams_and_published_views_reflect_inserts_updates_and_deletes(
    spark, location, tmp_path
):
    database = Database(spark, location)
    live_dir = str(tmp_path / "live")
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name})"
        for name in ("votes", "congress", "site_meta.site_meta")
    )

    def verify_streams_and_get_tallies() -> dict:
        latest_df = feeds.stream_latest_votes(spark, location, live_dir)
        assert rows_of(latest_df) == rows_of(latest_view(database), *latest_df.columns)
        enriched_df = feeds.stream_enriched_roll_calls(spark, location, live_dir)
        assert rows_of(enriched_df) == rows_of(enriched_view(database))
        assert rows_of(enriched_df) == rows_of(spark.table("enriched_vote_meta"))
        weekly_counts = rows_of(
            monitors.stream_weekly_activity(spark, location, live_dir), "roll_calls"
        )
        assert sum(count for (count,) in weekly_counts) == 7 * 9
        tallies = rows_of(feeds.stream_live_tallies(spark, location, live_dir))
        return {row[0][:2]: row[3:] for row in tallies if any(row[3:])}

    assert rows_of(
        sql_over_tables(spark, location, f"SELECT array({count_subqueries})")
    ) == [([9, 4, 1],)]
    unchanged_tallies = {"h1": (1, 1, 1), "h2": (1, 1, 0), "s2": (0, 0, 1)}
    assert verify_streams_and_get_tallies() == unchanged_tallies | {
        "h4": (0, 0, 1),
        "s1": (1, 1, 0),
    }
    files = corpus.files() | vote("h6", "2025-06-01", "passage", {"Aye": "A000001"})
    files |= vote("h4", "2025-01-20", "passage", {"No": "C000003"}, bill=HR1)
    del files[vote_path("s1")]
    reload_congress(spark, write_tree(tmp_path / "tree", files), location, "119")
    assert verify_streams_and_get_tallies() == unchanged_tallies | {
        "h4": (0, 1, 0),
        "h6": (1, 0, 0),
    }
    assert spark.table("votes").count() == 8


def test_views_reflect_each_stage_of_dry_run(spark, location, tmp_path):
    files = corpus.files() | corpus.amendment("hamdt9", {"bioguide_id": "H000008"})
    files |= vote("h6", "2025-01-15", "passage", {}, bill=HR1)
    del files[vote_path("s1")], files[vote_path("h4")]
    snapshots_df = views_stay_current(
        spark, write_tree(tmp_path / "tree", files), location
    )
    columns = "vote_id", "stage", "sponsor_name", "is_latest"
    assert rows_of(snapshots_df.filter("vote_id RLIKE '^h[36]'"), *columns) == [
        ("h3-119.2025", "loaded", "Hal Hazel", False),
        ("h3-119.2025", "merged", "Hal Hazel", False),
        ("h3-119.2025", "reloaded", "Hal Hazel", True),
        ("h3-119.2025", "stored", "Placeholder", False),
        ("h6-119.2025", "merged", "Ada Alder", False),
        ("h6-119.2025", "reloaded", "Ada Alder", False),
    ]


def test_failed_bill_write_blocks_child_rows_until_rerun(
    spark, location, tmp_path, monkeypatch
):
    def fail_on_bills(database, table, *args, **kwargs):
        return (
            1 / 0
            if table is BILLS
            else original_apply(database, table, *args, **kwargs)
        )

    files = corpus.files()
    database = Database(spark, location)
    existing_bill = files["119/bills/hr/hr1/data.json"]
    files["119/bills/hr/hr2/data.json"] = existing_bill | {
        "bill_id": "hr2-119",
        "number": 2,
    }
    for path, body in corpus.amendment("hamdt20", {"bioguide_id": "H000008"}).items():
        files[path] = body | {"amends_bill": {"bill_id": "hr2-119"}}
    amendment = {"type": "h", "number": 20}
    files |= vote(
        "h6", "2025-06-01", "amendment", {"Aye": "A000001"}, amendment=amendment
    )
    tree = write_tree(tmp_path / "tree", files)
    original_apply = Database.apply
    writes_before = list(map(database.last_write, DATA_TABLES))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Database, "apply", fail_on_bills)
        incremental_refresh(spark, tree, location)
    assert list(map(database.last_write, DATA_TABLES)) == writes_before
    report_df = incremental_refresh(spark, tree, location)
    assert rows_of(report_df, "inserted", "updated") == [(1, 0)] * 4


def test_resumed_refresh_and_export_report_same_view_counts(spark, first_run):
    view_counts = {"enriched_vote_meta": 10, "latest_vote_ids": 4}
    table_counts = {
        "legislators": 6,
        "bills": 1,
        "amendments": 3,
        "vote_meta": 9,
        "ballots": 9,
    }
    counts_df = refresh_after_stop(
        spark, str(first_run.with_name("tree")), str(first_run), "bills"
    )
    assert (
        dict(rows_of(counts_df))
        == table_counts | {"chamber_sessions": 4, "site_meta": 2} | view_counts
    )
    assert dict(rows_of(export_views(spark, str(first_run)))) == view_counts
