"""Tests that an incremental refresh matches a full rebuild. All data corruption is synthetic."""

from random import Random
from shutil import copytree

import pytest

from hemicycle.jobs import sync
from hemicycle.jobs.refresh import rebuild_tables
from hemicycle.jobs.sync import refresh_changed_files
from hemicycle.session import run_concurrently
from hemicycle.sources.database import Database
from hemicycle.sources.download import PACKED_SCHEMAS
from hemicycle.tables import BALLOTS, DATA_TABLES, quarantine_of
from tests import corpus
from tests.corpus import vote, vote_path
from tests.support import rows_of, write_tables, write_tree

HR1 = "119/bills/hr/hr1/data.json"


@pytest.fixture(scope="module")
def first_sync(spark, first_run, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("first_sync")
    refresh_changed_files(spark, str(first_run.with_name("tree")), str(output_dir))
    return output_dir


@pytest.fixture
def database(spark, first_sync, tmp_path) -> Database:
    return Database(spark, str(copytree(first_sync, tmp_path / "synced")))


@pytest.fixture
def parsed(monkeypatch) -> list[str]:
    """Record the file paths passed to the parsers."""
    paths = []

    def wrap_parser(parse):
        def record_and_parse(files_df):
            paths.extend(path for (path,) in rows_of(files_df, "path"))
            return parse(files_df)

        return record_and_parse

    for kind, parse in dict(sync.PARSERS).items():
        monkeypatch.setitem(sync.PARSERS, kind, wrap_parser(parse))
    return paths


def snapshot_tables(database: Database) -> dict:
    tables = *DATA_TABLES, *map(quarantine_of, DATA_TABLES)
    return {table.name: rows_of(database.read(table)) for table in tables}


def synced(database: Database, download_dir: str) -> dict[str, tuple]:
    """Sync, verify against a rebuild and return insert/update/delete counts per changed table."""
    rebuilt_database = database.branch()
    report_df, _ = run_concurrently(
        database.spark,
        lambda: refresh_changed_files(database.spark, download_dir, database),
        lambda: rebuild_tables(download_dir, rebuilt_database),
    )
    actual = snapshot_tables(database)
    assert actual == snapshot_tables(rebuilt_database)
    counts_by_table = {name: tuple(counts) for _, name, *counts in rows_of(report_df)}
    for table in DATA_TABLES:
        inserted, updated, _, unchanged = counts_by_table[table.name]
        assert inserted + updated + unchanged == len(actual[table.name])
    return {
        name: counts[:3] for name, counts in counts_by_table.items() if any(counts[:3])
    }


def test_unchanged_download_skips_parsing_and_writes(database, parsed, tmp_path):
    last_writes = list(map(database.last_write, DATA_TABLES))
    assert synced(database, write_tree(tmp_path / "elsewhere", corpus.files())) == {}
    assert parsed == []
    assert list(map(database.last_write, DATA_TABLES)) == last_writes


def test_changes_propagate_without_reparsing_unchanged_files(
    database, parsed, tmp_path
):
    files = corpus.files()
    files[HR1]["amendments"][0] = {"amendment_id": "hamdt11-119"}
    files[vote_path("h4")]["votes"] = {"No": [{"id": "C000003"}]}
    files["119/amendments/samdt/samdt7/data.json"] = '{"cut off'
    del files[vote_path("h1")]
    assert synced(database, write_tree(tmp_path / "revised", files)) == {
        "files": (0, 3, 1),
        "amendments": (1, 0, 2),
        "vote_meta": (0, 1, 2),
        "ballots": (0, 1, 5),
    }
    assert sorted(parsed) == [
        "119/amendments/samdt/samdt7/data.json",
        HR1,
        vote_path("h4"),
    ]


def test_deleting_and_restoring_sponsor_cascades_to_dependent_rows(
    database, parsed, tmp_path
):
    files = corpus.files()
    del files["legislators.json"][0]
    delete_changes = synced(database, write_tree(tmp_path / "without", files))
    counts = {
        "legislators": 1,
        "bills": 1,
        "amendments": 3,
        "vote_meta": 3,
        "ballots": 5,
    }
    assert delete_changes == {name: (0, 0, count) for name, count in counts.items()}
    restore_changes = synced(database, write_tree(tmp_path / "with", corpus.files()))
    assert restore_changes == {name: (count, 0, 0) for name, count in counts.items()}
    assert parsed == []


def test_recovers_from_interrupted_run_and_external_writes(
    database, tmp_path, monkeypatch
):
    files = corpus.files() | vote("h6", "2025-06-01", "passage", {"Aye": "A000001"})
    tree = write_tree(tmp_path / "tree", files)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(sync.Loader, "ballots", lambda _: 1 / 0)
        refresh_changed_files(database.spark, tree, database)
    extra_ballot_df = database.spark.createDataFrame(
        [("h1-119.2025", "S002", "Yea", "Yea")], BALLOTS.schema
    )
    database.upsert(BALLOTS, extra_ballot_df)
    assert synced(database, tree) == {"ballots": (1, 0, 1)}


def test_randomly_mutated_edge_case_downloads_match_rebuild(spark, odd_rows, tmp_path):
    rng = Random(1)
    database = Database(spark, str(tmp_path / "tables"))

    def mutate_rows(rows: list[dict]) -> list[dict]:
        """Randomly drop some rows and replace some bodies with those of other rows."""
        sampled_rows = (row for row in rows if rng.random() > 0.07)
        overrides = [{"body": row.get("body")} for row in rows] + [{}] * 13 * len(rows)
        return [row | rng.choice(overrides) for row in sampled_rows]

    for run in range(3):
        tables = {name: mutate_rows(odd_rows[name]) for name in PACKED_SCHEMAS}
        assert "ballots" in synced(
            database, write_tables(tmp_path / str(run), **tables)
        )


def test_syncs_empty_download(spark, empty, tmp_path):
    assert synced(Database(spark, str(tmp_path)), empty) == {"legislators": (1, 0, 0)}
