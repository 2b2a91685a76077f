"""List and read a directory tree on the executors, in batch or streaming mode.

Spark's file readers hold all paths on the driver, and skip empty files and names that start with
``_`` or ``.``. Here the driver lists only the top levels, down to subtrees like
``119/votes/2025``. Each subtree's entries are hashed into shards that tasks walk in parallel, so
the work is balanced even if one subtree holds most of the files. File contents are read
separately from the listing, and only when a query needs them.
"""

import json
import os
import re
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from threading import Lock
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from hemicycle.operators.arrow import register_pickle_by_value

LISTING_SCHEMA = "path string, modified_at timestamp_ntz"

_SPLIT_DEPTH = 3
# Each task lists all direct entries of its subtree. Beyond this, that cost outweighs the speedup.
_MAX_TASKS_PER_SUBTREE = 64
_FILES_PER_BATCH = 4096
_BYTES_PER_BATCH = 2**20
_registration_lock = Lock()

register_pickle_by_value(__name__)


def list_tree(
    spark: SparkSession, root: str, path_prefix: Sequence[str | None] = ()
) -> DataFrame:
    """List the relative ``path`` and ``modified_at`` of every file under the qualified ``root``.

    ``path_prefix`` gives the directory name to match at each leading level; None is a wildcard.
    """
    return _configure_reader(spark, spark.read, root, path_prefix).load()


def follow_tree(
    spark: SparkSession, root: str, path_prefix: Sequence[str | None] = ()
) -> DataFrame:
    """Stream :func:`list_tree` rows as files are added or rewritten, regardless of timestamp.

    Each micro-batch lists the tree again and deduplicates against Spark's state store.
    """
    return (
        _configure_reader(spark, spark.readStream, root, path_prefix)
        .load()
        .dropDuplicates()
    )


def read_file_body(root: str, path: Column) -> Column:
    """Read a file's contents as a string, which is empty if the file was deleted after listing."""

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, base_path = open_store(root)
        for paths in batches:
            bodies, batch_bytes = [], 0
            for relative_path in paths.to_pylist():
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.array(bodies, pa.binary())
                    bodies, batch_bytes = [], 0
                bodies.append(_read_bytes(fs, f"{base_path}/{relative_path}"))
                batch_bytes += len(bodies[-1])
            yield pa.array(bodies, pa.binary())

    return F.arrow_udf(read, "binary")(path).cast("string")


def open_store(root: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and the path within it."""
    scheme, authority, path = re.fullmatch("(?s)([^:]+):(//[^/]*)?(.*)", root).groups(
        ""
    )
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}:{authority}{quote(path)}"
    )


class TreeListing(DataSource):
    """The data source behind :func:`list_tree` and :func:`follow_tree`."""

    @classmethod
    def name(cls) -> str:
        return "hemicycle_tree"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(_TreeWalker(self.options))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(_TreeWalker(self.options))


class _TreeWalker:
    """Splits a directory tree into ``(folder, shard_id)`` shards and lists their files."""

    def __init__(self, options: dict):
        self.root = options["root"]
        self.tasks = int(options["tasks"])
        self.within = json.loads(options["within"])
        self.shares_per_shelf = min(self.tasks, _MAX_TASKS_PER_SUBTREE)

    def shares_by_task(self) -> list[list[tuple]]:
        """Assign shards to tasks. Above the split depth, ID None covers a directory's own files."""
        fs, base_path = open_store(self.root)
        folders, shards = [base_path], []
        for depth in range(_SPLIT_DEPTH):
            name_filter = self.within[depth] if depth < len(self.within) else None
            shards += [
                (folder, None) for folder in folders if depth >= len(self.within)
            ]
            entries = (
                entry for folder in folders for entry in _list_entries(fs, folder)
            )
            subfolders = (
                entry for entry in entries if entry.type == FileType.Directory
            )
            folders = sorted(
                entry.path
                for entry in subfolders
                if name_filter in (None, entry.base_name)
            )
        shards += [
            (subtree, shard_id)
            for subtree in folders
            for shard_id in range(self.shares_per_shelf)
        ]
        return [
            shards[task :: self.tasks]
            for task in range(min(self.tasks, len(shards) or 1))
        ]

    def rows(
        self, shards: list[tuple], as_of_ns: int | None = None
    ) -> Iterator[pa.RecordBatch]:
        """List the files in ``shards``, excluding those modified between ``as_of_ns`` and now."""
        fs, base_path = open_store(self.root)
        files = (file for shard in shards for file in self._files(fs, *shard))
        if as_of_ns is not None:
            files = (
                file for file in files if not as_of_ns < file.mtime_ns <= time.time_ns()
            )
        while batch := list(islice(files, _FILES_PER_BATCH)):
            paths = [file.path[len(base_path) + 1 :] for file in batch]
            mtimes = pa.array(
                [file.mtime_ns // 1000 for file in batch], pa.timestamp("us")
            )
            yield pa.record_batch({"path": paths, "modified_at": mtimes})

    def _files(
        self, fs: FileSystem, folder: str, shard_id: int | None
    ) -> Iterator[FileInfo]:
        def is_in_shard(path: str) -> bool:
            return (
                shard_id is None
                or shard_id == zlib.crc32(path.encode()) % self.shares_per_shelf
            )

        for entry in _list_matching_entries(fs, folder, is_in_shard):
            if entry.is_file:
                yield entry
            elif shard_id is not None and entry.type == FileType.Directory:
                yield from (
                    info for info in _list_entries(fs, entry.path, True) if info.is_file
                )


class _BatchReader(DataSourceReader):
    def __init__(self, walker: _TreeWalker):
        self.walk = walker

    def partitions(self) -> list[InputPartition]:
        return list(map(InputPartition, self.walk.shares_by_task()))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.walk.rows(partition.value)


class _StreamReader(DataSourceStreamReader):
    """Uses timestamps as offsets, so a replayed batch excludes files written after it ended."""

    def __init__(self, walker: _TreeWalker):
        self.walk = walker

    def initialOffset(self) -> dict:
        return {"as_of": 0}

    def latestOffset(self) -> dict:
        return {"as_of": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition((shards, end["as_of"]))
            for shards in self.walk.shares_by_task()
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.walk.rows(*partition.value)


def _read_bytes(fs: FileSystem, path: str) -> bytes:
    try:
        with fs.open_input_stream(path, compression=None) as stream:
            return stream.readall()
    except FileNotFoundError:
        return b""


def _list_entries(
    fs: FileSystem, folder: str, recursive: bool = False
) -> list[FileInfo]:
    return fs.get_file_info(
        FileSelector(folder, allow_not_found=True, recursive=recursive)
    )


def _list_matching_entries(
    fs: FileSystem, folder: str, predicate: Callable[[str], bool]
) -> list[FileInfo]:
    """List the directory entries whose path satisfies ``predicate``.

    A local file system lists names in bulk but needs a stat call per entry, so filter first.
    Sorting by inode then visits the entries in approximately on-disk order.
    """
    if not isinstance(fs, LocalFileSystem):
        return [entry for entry in _list_entries(fs, folder) if predicate(entry.path)]
    try:
        with os.scandir(folder) as entries:
            matches = sorted(
                (entry.inode(), entry.path)
                for entry in entries
                if predicate(entry.path)
            )
    except (FileNotFoundError, NotADirectoryError):
        return []
    return fs.get_file_info([path for _, path in matches])


def _configure_reader(
    spark: SparkSession, reader, root: str, path_prefix: Sequence[str | None]
):
    # Spark resolves Python data sources through the calling thread's active session.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    source_manager = spark._jsparkSession.sessionState().dataSourceManager()
    with _registration_lock:
        if not source_manager.dataSourceExists(TreeListing.name()):
            spark.dataSource.register(TreeListing)
    num_tasks = spark.sparkContext.defaultParallelism
    options = {
        "root": root,
        "within": json.dumps(list(path_prefix)),
        "tasks": num_tasks,
    }
    return reader.format(TreeListing.name()).options(**options)
