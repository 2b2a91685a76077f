"""Tests for refresh and load jobs on an on-disk directory tree, with hand-computed expected results."""

import logging
from datetime import datetime, timezone

import pytest
from hemicycle.jobs.maintenance import compact_tables, reset_tables
from hemicycle.jobs.publish import (
    enriched_vote_meta,
    latest_vote_ids,
    quarantined,
    sql_over_tables,
)
from hemicycle.jobs.quality import QUALITY_CHECKS, quality_report
from hemicycle.jobs.refresh import RejectedRecordsError, full_refresh, refresh
from hemicycle.jobs.stamp import append_refresh_stamp
from hemicycle.jobs.update import incremental_refresh, reload_congress
from hemicycle.reports.audits import constraint_audit
from hemicycle.reports.members import member_final_positions
from hemicycle.sources.database import Database
from hemicycle.tables import (
    AMENDMENTS,
    BALLOTS,
    DATA_TABLES,
    LEGISLATORS,
    SITE_META,
    VOTE_META,
)
from tests import corpus
from tests.corpus import vote, vote_path
from tests.support import rows_of, write_tree

HR1 = {"type": "hr", "number": 1, "congress": 119}


@pytest.fixture(scope="module")
def tree(tmp_path_factory) -> str:
    return write_tree(
        tmp_path_factory.mktemp("tree") / "a space, é 100% [x]", corpus.files()
    )


@pytest.fixture(scope="module")
def refreshed(spark, tree, tmp_path_factory) -> Database:
    database = Database(spark, str(tmp_path_factory.mktemp("tables") / "a space {x}"))
    full_refresh(spark, tree, database.location)
    return database


@pytest.fixture
def copy(spark, refreshed, tmp_path) -> Database:
    """Return a database with plain Parquet copies of the refreshed tables, safe for a test to modify."""
    for table in (*DATA_TABLES, SITE_META):
        refreshed.read(table).write.parquet(
            str(tmp_path / "tables" / f"{table.name}.parquet")
        )
    return Database(spark, str(tmp_path / "tables"))


def snapshot_tables(database: Database) -> dict:
    return {table.name: rows_of(database.read(table)) for table in DATA_TABLES}


def test_legislators(refreshed):
    columns = "id", "bioguide_id", "name", "district", "party", "caucus"
    assert rows_of(refreshed.read(LEGISLATORS), *columns) == [
        ("A000001", "A000001", "Ada Alder", "0", "D", "D"),
        ("C000003", "C000003", "Cy Cedar", "3", "-", "L"),
        ("H000008", "H000008", "Hal Hazel", "12", "R", "R"),
        ("P000000", "P000000", "Placeholder", "N/A", "I", "-"),
        ("S002", "B000002", "Bo Birch", "N/A", "I", "D"),
        ("S007", "G000007", "Gil Gum", "N/A", "-", "-"),
    ]
    expected_reject = ("legislators", "legislators.json", "F000006", "bad_party")
    assert rows_of(quarantined(refreshed)) == [expected_reject]


def test_amendments(refreshed):
    assert rows_of(
        refreshed.read(AMENDMENTS), "amendment_id", "sponsor_id", "source_filename"
    ) == [
        ("hamdt5-119", None, "119/amendments/hamdt/hamdt5/data.json"),
        ("hamdt9-119", "P000000", "na"),
        ("samdt7-119", "B000002", "119/amendments/samdt/samdt7/data.json"),
    ]


def test_ballots(refreshed):
    assert rows_of(refreshed.read(BALLOTS)) == [
        ("h1-119.2025", "A000001", "Nay", "Jeffries"),
        ("h1-119.2025", "C000003", "Present", "Emmer"),
        ("h1-119.2025", "H000008", "Yea", "Johnson (LA)"),
        ("h2-119.2025", "A000001", "Yea", "Aye"),
        ("h2-119.2025", "H000008", "Nay", "No"),
        ("h4-119.2025", "C000003", "Not Voting", "Not Voting"),
        ("s1-119.2025", "S002", "Yea", "Yea"),
        ("s1-119.2025", "S007", "Nay", "Nay"),
        ("s2-119.2025", "S007", "Guilty", "Guilty"),
    ]


def test_latest_view_keeps_ties_and_merges_similar_nominees(spark, refreshed):
    latest_df = latest_vote_ids(spark, refreshed.location)
    assert rows_of(latest_df, "vote_id", "unique_matching_field") == [
        ("h4-119.2025", "hr1-119"),
        ("s1-119.2025", "hr1-119"),
        ("s3-119.2025", "Alexandria"),
        ("s4-119.2025", "s99-119"),
    ]


def test_enriched_view(spark, refreshed):
    enriched_df = enriched_vote_meta(spark, refreshed.location)
    assert rows_of(
        enriched_df, "vote_id", "date", "category", "sponsor_name", "sponsor_party"
    ) == [
        ("h1-119.2025", datetime(2025, 1, 3, 17), "leadership", None, "R"),
        ("h2-119.2025", datetime(2025, 2, 1, 15), "amendment", None, "R"),
        ("h3-119.2025", datetime(2025, 2, 2), "amendment", "Placeholder", "I"),
        ("h4-119.2025", datetime(2025, 3, 1, 15), "passage", "Ada Alder", "D"),
        ("h5-119.2025", datetime(2026, 1, 3), "quorum", None, "D"),
        ("h5-119.2025", datetime(2026, 1, 3), "quorum", None, "R"),
        ("s1-119.2025", datetime(2025, 3, 1, 15), "amendment", "Bo Birch", "I"),
        ("s2-119.2025", datetime(2025, 4, 1), "cloture", None, "R"),
        ("s3-119.2025", datetime(2025, 4, 2), "nomination", None, "R"),
        ("s4-119.2025", datetime(2025, 5, 1), "cloture", None, None),
    ]
    sort_keys = spark.sql(
        "SELECT chamber, vote_number FROM enriched_vote_meta"
    ).collect()
    assert sort_keys == sorted(sort_keys)


def test_tables_are_queryable_with_sql(spark, refreshed):
    query = "SELECT count(*) FROM ballots JOIN latest_vote_ids USING (vote_id)"
    assert rows_of(sql_over_tables(spark, refreshed.location, query)) == [(3,)]


def test_reports_resolve_bill_ids_for_loaded_ballots(spark, refreshed):
    positions_df = member_final_positions(spark, refreshed.location)
    assert (
        rows_of(positions_df, "bill_id", "position")
        == [("hr1-119", "Nay")] * 2 + [("hr1-119", "Yea")] * 2
    )


def test_failed_quality_check_only_logs_warning(spark, tree, refreshed, caplog):
    assert rows_of(refreshed.read(QUALITY_CHECKS)) == [
        ("roster_size", "n/a", 535, 6, False),
        ("session_count", "119", None, 4, True),
        ("vote_count", "119", 9, 9, True),
    ]
    with caplog.at_level(logging.WARNING, "hemicycle"):
        report_df = quality_report(
            spark, tree, refreshed.location, congresses="118,x, 119,118,,１"
        )
    assert rows_of(report_df, "check_name", "congress", "actual", "passed") == [
        ("roster_size", "n/a", 6, False),
        ("session_count", "118", 0, False),
        ("vote_count", "118", 0, True),
    ]
    assert len(caplog.records) == 2


def test_refresh_resumes_after_stopping_at_any_table(spark, tree, refreshed, odd):
    database = Database(spark, odd).branch()
    initial_refresh_count = database.read(SITE_META).count()
    for table in DATA_TABLES:
        refresh(tree, database, run_id="nightly", stop_after=table.name)
        assert database.read(SITE_META).count() == initial_refresh_count
    refresh(tree, database, run_id="nightly")
    assert snapshot_tables(database) == snapshot_tables(refreshed)
    assert database.read(SITE_META).count() == initial_refresh_count + 1
    assert not any(map(database.superseded, DATA_TABLES))


def test_invalid_records_are_quarantined_without_affecting_valid_rows(spark, tmp_path):
    # The corrupt records are synthetic.
    files = corpus.files() | {
        "congress.json": [],
        vote_path("h6"): '{"vote_id": "h6-119.2',
    }
    files["119/bills/hr/hr1/text/data.json"] = {"issued_on": "2025-01-10"}
    files["misc/amendments/x/y/data.json"] = files.pop(
        "119/amendments/samdt/samdt7/data.json"
    )
    files["misc/votes/2025/h4/data.json"] = files[vote_path("h4")] | {
        "result_text": "ignored"
    }
    files[vote_path("h4/deep")] = files[vote_path("h4")] | {
        "result_text": "only counted"
    }
    files[vote_path("h4r")] = files[vote_path("h4")] | {
        "result_text": "Revised",
        "votes": {},
    }
    files |= vote("h7", "Jan 3, 2025", "passage", {"Yea": "A000001"})
    files |= vote(
        "h8", "2025-06-01", "passage", {"Yea": "A000001 B000002", "Nay": "A000001"}
    )
    for name, ordinal in (("h9", 0), ("h10", 3)):
        amendment = {"type": "h-bill", "number": ordinal}
        files |= vote(
            name, "2025-06-02", "amendment", {}, bill=HR1, amendment=amendment
        )
    dangling_refs = {
        "bill": HR1 | {"number": 2},
        "amendment": {"type": "s", "number": 1},
    }
    files |= vote("s5", "2025-06-03", "amendment", {"Yea": "S002"}, **dangling_refs)

    database = Database(spark, str(tmp_path / "tables"))
    full_refresh(spark, write_tree(tmp_path / "tree", files), database.location)

    assert rows_of(quarantined(database), "table_name", "record_key", "reason") == [
        ("ballots", "h8-119.2025/B000002", "missing_parent"),
        ("bills", None, "bad_shape"),
        ("legislators", "F000006", "bad_party"),
        ("vote_meta", None, "unreadable"),
        ("vote_meta", "h7-119.2025", "missing_value"),
        ("vote_meta", "s5-119.2025", "missing_parent"),
    ]
    assert set(
        rows_of(database.read(VOTE_META), "vote_id", "result", "amendment_id")
    ) >= {
        ("h4-119.2025", "Revised", None),
        ("h9-119.2025", "Passed", "hamdt9-119"),
        ("h10-119.2025", "Passed", None),
    }
    assert set(rows_of(database.read(BALLOTS))) >= {
        ("h4-119.2025", "C000003", "Not Voting", "Not Voting"),
        ("h8-119.2025", "A000001", "Nay", "Nay"),
    }
    sponsors = rows_of(database.read(AMENDMENTS), "amendment_id", "sponsor_id")
    assert ("samdt7-119", "B000002") in sponsors
    assert not any(
        passed for (passed,) in rows_of(database.read(QUALITY_CHECKS), "passed")
    )
    assert set(rows_of(constraint_audit(spark, database.location), "violations")) == {
        (0,)
    }


def test_empty_source_directory_loads_no_records(spark, copy, tmp_path):
    (tmp_path / "bare").mkdir()
    assert full_refresh(spark, str(tmp_path / "bare"), copy.location).isEmpty()
    assert [len(rows) for rows in snapshot_tables(copy).values()] == [1, 0, 0, 0, 0, 0]


def test_missing_source_directory_raises_before_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        full_refresh(spark, str(tmp_path / "absent"), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_strict_refresh_raises_before_writing(spark, tree, tmp_path):
    with pytest.raises(RejectedRecordsError, match="F000006"):
        full_refresh(spark, tree, str(tmp_path / "tables"), strict=True)
    assert not (tmp_path / "tables").exists()


def test_incremental_refresh_replaces_placeholder_and_is_idempotent(
    spark, copy, tmp_path
):
    files = corpus.files() | corpus.amendment("hamdt9", {"bioguide_id": "H000008"})
    files |= vote("h6", "2025-06-01", "passage", {"Aye": "A000001"})
    files[vote_path("h4")]["votes"] = {"No": [{"id": "C000003"}]}
    updated_tree = write_tree(tmp_path / "tree", files)
    assert rows_of(incremental_refresh(spark, updated_tree, copy.location)) == [
        ("amendments", 0, 1, 2),
        ("ballots", 1, 1, 8),
        ("bills", 0, 0, 1),
        ("vote_meta", 1, 0, 9),
    ]
    merged_snapshot = snapshot_tables(copy)
    rerun_report_df = incremental_refresh(spark, updated_tree, copy.location)
    assert set(rows_of(rerun_report_df, "inserted", "updated")) == {(0, 0)}
    expirable_paths = [
        path for (path,) in rows_of(compact_tables(spark, copy.location))
    ]
    table_names = "amendments", "ballots", "bills", "vote_meta"
    superseded_folders = [
        f"{name}_rejects/000001-snapshot/rows" for name in table_names
    ]
    superseded_folders.append("vote_meta/000001-appended/rows/congress_part=119")
    assert expirable_paths == [
        f"{copy.location}/{folder}" for folder in sorted(superseded_folders)
    ]
    assert snapshot_tables(copy) == merged_snapshot


def test_reload_deletes_rows_missing_from_source(spark, copy, tmp_path):
    updated_tree = write_tree(
        tmp_path / "tree", vote("h1", "2025-01-03", "quorum", {"Aye": "A000001"})
    )
    assert reload_congress(spark, updated_tree, copy.location, "118").count() == 9
    for _ in range(2):
        reloaded_df = reload_congress(spark, updated_tree, copy.location, "119")
        assert rows_of(reloaded_df, "vote_id", "ballot_count") == [("h1-119.2025", 1)]
    assert rows_of(copy.read(BALLOTS)) == [("h1-119.2025", "A000001", "Yea", "Aye")]
    with pytest.raises(ValueError):
        reload_congress(spark, updated_tree, copy.location, "*")


def test_reload_upserts_roll_call_stored_under_another_congress(spark, copy, tmp_path):
    document = vote("h1", "2025-01-03", "quorum", {"Aye": "A000001"})[vote_path("h1")]
    updated_tree = write_tree(
        tmp_path / "tree", {"118/votes/2025/h1/data.json": document}
    )
    reloaded_rows = rows_of(reload_congress(spark, updated_tree, copy.location, "118"))
    assert len(reloaded_rows) == 9
    assert reloaded_rows[0] == ("h1-119.2025", datetime(2025, 1, 3), "Passed", 3)


def test_reset_keeps_only_refresh_history(spark, tree, copy):
    reset_tables(spark, tree, copy.location)
    assert not any(snapshot_tables(copy).values())
    assert copy.read(SITE_META).count() == 1


def test_refresh_timestamp_is_recorded_once_in_eastern_time(spark, tree, tmp_path):
    now = datetime(2026, 7, 1, 12, 0, 0, 5, tzinfo=timezone.utc)
    for _ in range(2):
        history_df = append_refresh_stamp(spark, tree, str(tmp_path), now)
    assert rows_of(history_df) == [
        (datetime(2026, 7, 1, 8, 0, 0, 5), "America/New_York")
    ]
