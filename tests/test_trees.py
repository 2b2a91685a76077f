"""Tests for reading directory trees on executors. Edge-case names and contents are synthetic."""

import os
from hashlib import sha256
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F

from hemicycle import filesystem
from hemicycle.sources.download import open_download
from hemicycle.sources.tree import TreeListing, list_tree
from hemicycle.streaming.ingest import stream_roll_call_upserts
from hemicycle.streaming.monitors import stream_arrival_monitor
from tests.corpus import vote, vote_path
from tests.support import rows_of, write_tree

EDGE_CASE_FILES = {
    "legislators.json": b"[1, {}]",
    "notes.txt.gz": b"not compressed",
    "119/_stray": b"",
    "119/votes/.hidden": b"{}",
    "119/votes/2025/on the shelf.json": b"{}",
    "119/votes/2025/h0/data.json": b"",
    "119/votes/2025/h0/.data.json.crc": b"no checksum",
    "119/votes/2025/_h0/data.json": b"{}",
    "119/votes/2025/.h0 %41/data.json": b"{}",
    "119/votes/2025/é:[*]{😀}\n/a/b/c/data.json": b"\xef\xbb\xbf{}\r\n",
    "_misc/amendments/x/y/data.json": "ü".encode() * 2**20,
    "119/bills/hr/hr1/data.json": b"\0",
    "119/treaties/t/t1/data.json": b"broken \xff\xfe",
}


def test_large_directory_listing_is_distributed_across_tasks(spark, tmp_path):
    tree = write_tree(tmp_path, {vote_path(f"h{number}"): {} for number in range(2000)})
    listing_df = list_tree(spark, filesystem.qualify(spark, tree))
    partition_sizes = [
        size for _, size in rows_of(listing_df.groupBy(F.spark_partition_id()).count())
    ]
    assert listing_df.inputFiles() == []
    assert sum(partition_sizes) == 2000
    assert len(partition_sizes) == min(spark.sparkContext.defaultParallelism, 64)
    assert max(partition_sizes) < 2 * 2000 / len(partition_sizes)


def test_listing_fetches_file_info_once_per_directory_entry(tmp_path, monkeypatch):
    class RecordingFileSystem(LocalFileSystem):
        def get_file_info(self, paths_or_selector):
            file_infos = super().get_file_info(paths_or_selector)
            stat_paths.extend(entry.path for entry in file_infos)
            return file_infos

    stat_paths = []
    paths = [f"119/votes/2025/h{number}/data.json" for number in range(40)]
    tree = write_tree(tmp_path, dict.fromkeys(paths, {}))
    monkeypatch.setattr(
        "hemicycle.sources.tree.open_store", lambda _: (RecordingFileSystem(), tree)
    )
    reader = TreeListing({"root": f"file:{tree}", "within": "[]", "tasks": "8"}).reader(
        None
    )
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert sorted(
        path for batch in batches for path in batch["path"].to_pylist()
    ) == sorted(paths)
    assert {stat_paths.count(str(Path(tree, path).parent)) for path in paths} == {1}


def test_stream_reloads_file_modified_in_place(spark, tmp_path):
    for modified_at, result in enumerate(["Passed", "Failed"], 1_700_000_000):
        files = vote("h1", "2025-01-03", "quorum", {}, result_text=result)
        tree = write_tree(tmp_path / "tree", files)
        os.utime(Path(tree, vote_path("h1")), (modified_at, modified_at))
        roll_calls_df = stream_roll_call_upserts(spark, tree, str(tmp_path / "tables"))
        assert rows_of(roll_calls_df, "result") == [(result,)]


def test_reads_spark_only_filesystem_with_warning(spark, tmp_path, caplog):
    files = vote("h1", "2025-01-03", "quorum", {}) | {"congress.json": [{"session": 1}]}
    tree = write_tree(tmp_path / "tree", files)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.only.link./in", tmp_path.as_uri()
    )
    viewfs_source = open_download(spark, "viewfs://only/in/tree")
    local_source = open_download(spark, tree)
    assert "hidden files" in caplog.text
    actual, expected = (
        rows_of(source.all_files(), "path", "body")
        for source in (viewfs_source, local_source)
    )
    assert actual == expected
    assert rows_of(viewfs_source.session_entries(), "session") == [(1,)]
    monitor_df = stream_arrival_monitor(
        spark, "viewfs://only/in/tree", str(tmp_path / "tables")
    )
    assert rows_of(monitor_df, "file_count") == [(1,)]
