"""Tests for tables that are partitioned by congress and bucketed. The malformed IDs are synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hemicycle.functions.identifiers import in_congress
from hemicycle.operators.joins import estimated_bytes
from hemicycle.operators.merge import apply_changes
from hemicycle.plans.tallies import with_roll_call
from hemicycle.scratch import stage
from hemicycle.sources.catalog import BUCKETS_SETTING
from hemicycle.sources.database import Database
from hemicycle.sources.folders import PARTITION_COLUMN
from hemicycle.streaming.feeds import stream_live_tallies
from hemicycle.tables import BALLOTS, VOTE_META
from tests.support import physical_plan, rows_of, settings, write_tables

VALID_VOTE_IDS = ["h1-117.2021", "h1-118.2023", "s1-119.2025", "s2-0119.2025"]
MALFORMED_VOTE_IDS = ["", "none", "h1-118.x-119.y", f"h1-{'9' * 300}.2025"]


@pytest.fixture
def ballots(spark):
    def make_ballots(vote_ids: list[str], position: str = "Yea"):
        rows = [(vote_id, "A1", position, position) for vote_id in vote_ids]
        return spark.createDataFrame(rows, BALLOTS.schema)

    return make_ballots


@pytest.fixture
def database(spark, tmp_path, ballots):
    database = Database(spark, str(tmp_path / "tables"))
    database.replace(BALLOTS, ballots(VALID_VOTE_IDS + MALFORMED_VOTE_IDS))
    return database


def test_read_by_congress_includes_malformed_vote_ids(database):
    df = database.read(BALLOTS, [119])
    assert df.columns == BALLOTS.columns
    assert {row[0] for row in rows_of(df)} == {*VALID_VOTE_IDS[2:], *MALFORMED_VOTE_IDS}
    congress_df = df.filter(in_congress(F.col("vote_id"), "119"))
    assert rows_of(congress_df, "vote_id") == [("h1-118.x-119.y",), ("s1-119.2025",)]


def test_batch_lookup_prunes_partitions_and_reflects_upserts(database, ballots):
    database.upsert(
        BALLOTS, ballots(["h1-117.2021", "h1-118.2023", "h2-118.2023"], "Nay")
    )
    batch_df = ballots(["h1-118.2023", "h2-118.2023", "h3-118.2023", "none"])
    expected = [("h1-118.2023", "Nay"), ("h2-118.2023", "Nay"), ("none", "Yea")]
    for _ in range(2):
        matched_df = database.read_among(BALLOTS, batch_df, "vote_id")
        assert rows_of(matched_df, "vote_id", "position") == expected
        assert set(
            re.findall(rf"{PARTITION_COLUMN}=(\d+)", " ".join(matched_df.inputFiles()))
        ) == {"0", "118"}
        database.compact(BALLOTS)
    assert PARTITION_COLUMN not in database.read_with_imported(BALLOTS).columns


def test_upsert_writes_only_updated_partitions_and_inserted_rows(database, ballots):
    def upsert_and_get_written_ids(df) -> list[tuple]:
        files_before = set(database.read(BALLOTS).inputFiles())
        database.upsert(BALLOTS, df)
        new_files = set(database.read(BALLOTS).inputFiles()) - files_before
        return (
            rows_of(database.spark.read.parquet(*new_files), "vote_id")
            if new_files
            else []
        )

    assert upsert_and_get_written_ids(ballots(["s1-119.2025"], "Nay")) == [
        ("s1-119.2025",),
        ("s2-0119.2025",),
    ]
    assert upsert_and_get_written_ids(ballots(["s3-119.2025"])) == [("s3-119.2025",)]
    assert upsert_and_get_written_ids(ballots(["s3-119.2025", "h1-117.2021"])) == []
    assert (
        database.read(BALLOTS).count() == len(VALID_VOTE_IDS + MALFORMED_VOTE_IDS) + 1
    )


def test_partition_stays_empty_after_all_rows_are_deleted(database, ballots):
    deleted_df = ballots(["h1-117.2021"])
    database.apply(
        BALLOTS, database.compare(BALLOTS, ballots([]), deleted_df, delete_missing=True)
    )
    assert {row[0] for row in rows_of(database.read(BALLOTS))} == {
        *VALID_VOTE_IDS[1:],
        *MALFORMED_VOTE_IDS,
    }
    (superseded_path,) = database.superseded(BALLOTS)
    assert re.search(
        f"/000001-snapshot[^/]*/rows/{PARTITION_COLUMN}=117$", superseded_path
    )


@pytest.mark.parametrize("shuffle_partitions", ["3", "50"])
def test_stored_ballots_are_never_shuffled(
    spark, as_if_large, odd, ballots, shuffle_partitions
):
    database = Database(spark, odd).branch()
    for table in (VOTE_META, BALLOTS):
        database.compact(table)
    batch_df = ballots(["h1-118.2025", "h1-119.2025"], "Nay")
    database.upsert(BALLOTS, batch_df)
    with settings(spark, {"spark.sql.shuffle.partitions": shuffle_partitions}):
        stored_df = database.read(BALLOTS)
        changes_df = database.compare(BALLOTS, batch_df, batch_df, delete_missing=True)
        staged_df = stage(changes_df).repartition(database.buckets(BALLOTS), "vote_id")
        merged_df = apply_changes(stored_df, staged_df, BALLOTS.key, bucketed=True)
        for plan in map(physical_plan, (changes_df, merged_df)):
            assert "Bucketed: true" in plan
            assert not re.search(
                r"hashpartitioning\(_stored|hashpartitioning\([^)]*legisl", plan
            )
        joined_df = with_roll_call(stored_df, database.read(VOTE_META), "date")
        assert "Exchange" not in physical_plan(
            joined_df.groupBy("vote_id", "date").count()
        )
        assert rows_of(
            merged_df.filter("vote_id IN ('h1-118.2025', 'h1-119.2025')")
        ) == rows_of(batch_df)


def test_first_update_of_imported_table_shuffles_it_once(
    spark, as_if_large, tmp_path, ballots, monkeypatch
):
    def spy_insert_into(writer, table_name):
        plans.append(physical_plan(writer._df))
        original_insert_into(writer, table_name)

    stored_rows = [
        row.asDict() for row in ballots(VALID_VOTE_IDS + MALFORMED_VOTE_IDS).collect()
    ]
    database = Database(spark, write_tables(tmp_path, ballots=stored_rows))
    plans = []
    original_insert_into = DataFrameWriter.insertInto
    monkeypatch.setattr(DataFrameWriter, "insertInto", spy_insert_into)
    updates_df = ballots([VALID_VOTE_IDS[0], "h9-120.2027"], "Nay")
    database.upsert(BALLOTS, updates_df)
    (plan,) = plans
    # One of the two shuffles is for the change set, not the stored table.
    assert re.findall(r"hashpartitioning\((\w+)#\d+, \d+\)", plan) == ["vote_id"] * 2
    assert plan.count("hashpartitioning") == 2
    expected_df = ballots(VALID_VOTE_IDS[1:] + MALFORMED_VOTE_IDS).union(updates_df)
    assert rows_of(database.read_among(BALLOTS, expected_df, "vote_id")) == rows_of(
        expected_df
    )


def test_bucket_count_scales_with_table_size_unless_configured(
    spark, database, ballots
):
    cores = spark.sparkContext.defaultParallelism
    assert database.buckets(BALLOTS) == cores
    bytes_per_task = estimated_bytes(database.read(BALLOTS)) // (3 * cores)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(bytes_per_task)}):
        database.compact(BALLOTS)
    database.upsert(BALLOTS, ballots(VALID_VOTE_IDS, "Nay"))
    assert database.buckets(BALLOTS) == 4 * cores
    other_database = Database(spark.newSession(), database.location)
    other_database.spark.conf.set(BUCKETS_SETTING, "3")
    other_database.compact(BALLOTS)
    assert database.buckets(BALLOTS) == 3
    expected_df = ballots(VALID_VOTE_IDS, "Nay").union(ballots(MALFORMED_VOTE_IDS))
    assert rows_of(database.read_among(BALLOTS, expected_df, "vote_id")) == rows_of(
        expected_df
    )


def test_failed_write_is_not_committed(database, ballots, tmp_path):
    failing_df = ballots(VALID_VOTE_IDS).withColumn(
        "position", F.raise_error("position").cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        database.replace(BALLOTS, failing_df)
    assert len(list(Path(tmp_path).rglob("rows/_SUCCESS"))) == 1
    assert database.read(BALLOTS).count() == len(VALID_VOTE_IDS + MALFORMED_VOTE_IDS)


def test_stream_discovers_partitions_and_detects_truncation(spark, database, tmp_path):
    def count_tallies() -> int:
        return stream_live_tallies(
            spark, database.location, str(tmp_path / "live")
        ).count()

    assert count_tallies() == len(VALID_VOTE_IDS + MALFORMED_VOTE_IDS)
    database.truncate(BALLOTS)
    assert database.read_with_imported(BALLOTS).isEmpty()
    assert count_tallies() == 0
