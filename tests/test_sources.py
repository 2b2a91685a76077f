"""Tests for database storage, scratch space and directory tree readers."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hemicycle import scratch
from hemicycle.sources.database import Database
from hemicycle.sources.download import open_download
from hemicycle.tables import Table
from tests.support import physical_plan, rows_of, write_tree

PAIRS = Table("pairs", {"k": "int", "v": "string"}, key=("k",))


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), PAIRS.schema).coalesce(1)


@pytest.fixture
def database(spark, tmp_path, pairs):
    database = Database(spark, str(tmp_path))
    database.replace(PAIRS, pairs((1, "a"), (2, "b")))
    return database


def test_latest_upsert_wins_and_readers_keep_their_snapshot(database, pairs):
    snapshot_df = database.read(PAIRS)
    database.upsert(PAIRS, pairs((2, "c"), (3, "d")))
    database.upsert(PAIRS, pairs((2, None)))
    assert rows_of(database.read(PAIRS)) == [(1, "a"), (2, None), (3, "d")]
    database.replace(PAIRS, database.read(PAIRS).filter("k > 2"))
    assert rows_of(database.read(PAIRS)) == [(3, "d")]
    assert rows_of(snapshot_df) == [(1, "a"), (2, "b")]
    assert len(database.superseded(PAIRS)) == 3


@pytest.mark.parametrize("write", [Database.replace, Database.upsert, Database.append])
def test_failed_write_leaves_table_unchanged(database, pairs, write):
    failing_df = pairs((1, "x")).withColumn("v", F.raise_error("v").cast("string"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write(database, PAIRS, failing_df, "attempt")
    assert rows_of(database.read(PAIRS)) == [(1, "a"), (2, "b")]
    write(database, PAIRS, pairs((3, "c")), "attempt")
    assert (3, "c") in rows_of(database.read(PAIRS))


def test_tagged_write_is_idempotent(database, pairs):
    for value in "cd":
        database.append(PAIRS, pairs((3, value)), tag="batch.1")
    assert rows_of(database.read(PAIRS), "v") == [("a",), ("b",), ("c",)]
    with pytest.raises(ValueError):
        database.append(PAIRS, pairs(), tag="../elsewhere")


def test_branch_writes_do_not_modify_base(database, pairs):
    database.upsert(PAIRS, pairs((1, "base")))
    branch = database.branch()
    branch.upsert(PAIRS, pairs((1, "branch")))
    assert rows_of(branch.read(PAIRS)) == [(1, "branch"), (2, "b")]
    assert rows_of(database.read(PAIRS)) == [(1, "base"), (2, "b")]


def test_reads_avoid_joins_before_and_after_compaction(database, pairs):
    for rows in [(2, "c")], [(2, "d"), (3, "e")], [(4, "f")]:
        database.upsert(PAIRS, pairs(*rows))
    for num_folders in (2, 1):
        assert len(database.folders(PAIRS)) == num_folders
        assert "Join" not in physical_plan(database.read(PAIRS))
        assert rows_of(database.read(PAIRS)) == [(1, "a"), (2, "d"), (3, "e"), (4, "f")]
        database.compact(PAIRS)


def test_many_inserts_are_compacted_into_one_folder(spark, database):
    for key in range(3, 20):
        database.apply(
            PAIRS, spark.sql(f"SELECT {key} AS k, 'new' AS v, 'insert' AS _change")
        )
    assert len(database.folders(PAIRS)) == 2
    assert rows_of(database.read(PAIRS), "k") == [(key,) for key in range(1, 20)]


def test_scratch_folder_uses_checkpoint_dir_and_deletes_only_itself(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    staged_df = scratch.stage(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch.ScratchFolder(spark) as scratch_folder:
        assert scratch_folder.stage(spark.range(2)).count() == 2
        path = Path(scratch_folder.new_path().removeprefix("file:")).parent
        assert (
            path.exists()
            and path.parent == checkpoint_dir
            and path not in existing_paths
        )
    assert not path.exists()
    assert staged_df.count() == 3


def test_roster_falls_back_to_current_and_historical_files(spark, tmp_path):
    # The duplicate JSON key is synthetic test data.
    roster_files = {
        "legislators-current.json": [{"a": None}, None, "x"],
        "legislators-historical.json": '[{"a":1,"a":2}, {"b":3}]',
    }
    assert rows_of(
        open_download(spark, write_tree(tmp_path, roster_files)).roster()
    ) == [
        ("current", '"x"'),
        ("current", "null"),
        ("current", '{"a":null}'),
        ("historical", '{"a":1,"a":2}'),
        ("historical", '{"b":3}'),
    ]


def test_listing_tree_does_not_read_file_contents(spark, tmp_path):
    tree = write_tree(
        tmp_path, {"119/votes/a b/100%/data.json": {}, "118/votes/x.xml": "<a/>"}
    )
    paths_df = open_download(spark, tree).files("vote", "119").select("path")
    assert rows_of(paths_df) == [("119/votes/a b/100%/data.json",)]
    assert "ReadSchema: struct<path:string>" in physical_plan(paths_df)
    assert "Python" not in physical_plan(paths_df)
