"""Tests that streams match batch results regardless of arrival order, restarts and replays."""

import os
from pathlib import Path
from random import Random

import pytest

from hemicycle.cli import discover_commands
from hemicycle.sources.database import Database
from hemicycle.streaming.feeds import stream_enriched_roll_calls
from hemicycle.streaming.ingest import stream_roll_call_upserts
from hemicycle.streaming.monitors import WEEKLY_ACTIVITY, follow_weekly_activity
from hemicycle.streaming.runner import read_table_stream
from hemicycle.tables import VOTE_META, quarantine_of
from tests.corpus import vote, vote_path
from tests.support import (
    SCHEMAS,
    assert_matches_definition,
    delete_last_commit,
    rows_of,
    write_rows,
    write_tree,
)

STREAM_INPUTS = {
    "stream_roll_call_upserts": ["vote_files"],
    "stream_ballot_upserts": ["vote_files"],
    "stream_placeholder_resolution": ["amendment_files"],
    "stream_latest_votes": ["vote_meta"],
    "stream_enriched_roll_calls": ["vote_meta"],
    "stream_live_tallies": ["vote_meta", "ballots"],
    "stream_weekly_activity": ["vote_meta"],
    "stream_arrival_monitor": ["vote_files"],
}
NUM_BATCHES = 3


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_out_of_order_and_replayed_batches_match_definition(
    spark, odd, odd_rows, tmp_path, name
):
    for table in SCHEMAS.keys() - STREAM_INPUTS[name]:
        write_rows(tmp_path / f"{table}.parquet", table, odd_rows[table])
    for batch_index in range(NUM_BATCHES):
        for table in STREAM_INPUTS[name]:
            rows = Random(3).sample(odd_rows[table], len(odd_rows[table]))[
                batch_index::NUM_BATCHES
            ]
            write_rows(
                tmp_path / f"{table}.parquet" / f"{batch_index}.parquet", table, rows
            )
        result_df = discover_commands()[name](spark, str(tmp_path), str(tmp_path))
        if batch_index == 1:
            delete_last_commit(tmp_path)
    assert_matches_definition(result_df, name, odd)


def test_late_arriving_file_does_not_overwrite_newer_record(spark, tmp_path):
    document = vote("h1", "2025-01-03", "quorum", {})[vote_path("h1")]
    arrivals = [
        ("h1", 1_800_000_000, document | {"result_text": "New"}),
        ("h1z", 1_500_000_000, document | {"result_text": "Old"}),
        ("h2", 1_500_000_000, document | {"date": None}),
    ]
    output_dir = tmp_path / "tables"
    for folder, modified_at, body in arrivals:
        tree = write_tree(tmp_path / "a tree", {vote_path(folder): body})
        os.utime(Path(tree, vote_path(folder)), (modified_at, modified_at))
        result_df = stream_roll_call_upserts(spark, tree, str(output_dir))
        assert rows_of(result_df, "result", "source_filename") == [
            ("New", vote_path("h1"))
        ]
    delete_last_commit(output_dir)
    stream_roll_call_upserts(spark, tree, str(output_dir))
    quarantine_df = Database(spark, str(output_dir)).read(quarantine_of(VOTE_META))
    assert rows_of(quarantine_df, "path", "reason") == [
        (vote_path("h2"), "missing_value")
    ]


def test_ingests_parquet_files_regardless_of_modification_time(
    spark, odd_rows, tmp_path
):
    for index, modified_at in enumerate([1_800_000_000, 1_500_000_000]):
        path = tmp_path / "vote_meta.parquet" / f"{index}.parquet"
        write_rows(path, "vote_meta", [odd_rows["vote_meta"][index]])
        os.utime(path, (modified_at, modified_at))
        enriched_df = stream_enriched_roll_calls(
            spark, str(tmp_path), str(tmp_path / "tables")
        )
        assert enriched_df.count() == index + 1


def test_running_query_updates_table_as_files_arrive(spark, odd_rows, tmp_path):
    (tmp_path / "vote_meta.parquet").mkdir()
    database = Database(spark, str(tmp_path / "tables"))
    stream_df = read_table_stream(spark, str(tmp_path), VOTE_META)
    query = follow_weekly_activity(stream_df, database, every="100 milliseconds")
    try:
        for num_files, row in enumerate(odd_rows["vote_meta"][:2], 1):
            write_rows(tmp_path / "next", "vote_meta", [row])
            (tmp_path / "next").rename(
                tmp_path / "vote_meta.parquet" / f"{num_files}.parquet"
            )
            query.processAllAvailable()
            counts = rows_of(database.read(WEEKLY_ACTIVITY), "roll_calls")
            assert sum(count for (count,) in counts) == 7 * num_files
    finally:
        query.stop()
