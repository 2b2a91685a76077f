"""Read the raw download, either as a directory tree of JSON files or packed into Parquet tables."""

import logging
import re
from abc import ABC, abstractmethod
from functools import cached_property, reduce

from pyarrow import ArrowException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle import filesystem
from hemicycle.functions.paths import congress_folder
from hemicycle.functions.text import whole_number
from hemicycle.functions.times import to_utc_ntz
from hemicycle.operators.joins import with_hash_join_hint
from hemicycle.scratch import stage
from hemicycle.sources.documents import SESSION_SCHEMA, parse_documents
from hemicycle.sources.parquet import (
    FILE_STREAM_OPTIONS,
    empty_dataframe,
    read_parquet,
    stream_parquet,
)
from hemicycle.sources.tree import read_file_body, follow_tree, list_tree, open_store

logger = logging.getLogger(__name__)

DOCUMENT_KINDS = ("bill", "amendment", "vote")
ROSTER_FILE = "legislators.json"
ROSTER_UPDATES_DIR = "rosters"
ROSTER_LISTS = ("current", "historical")
SESSIONS_FILE = "congress.json"
FILE_TABLE = "files.parquet"

FILE_SCHEMA = "path string, body string, modified_at timestamp_ntz"
PACKED_SCHEMAS = {
    "roster": "list_name string, body string",
    "session_entries": (
        "congress string, chamber string, session int, party string,"
        " start_date string, end_date string"
    ),
    "bill_files": FILE_SCHEMA,
    "amendment_files": FILE_SCHEMA,
    "vote_files": FILE_SCHEMA,
}


class Download(ABC):
    """Exposes raw input as DataFrames. A missing dataset is read as an empty DataFrame."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = filesystem.qualify(spark, folder)

    @abstractmethod
    def files(self, kind: str, congress: str | None = None) -> DataFrame:
        """Read ``path``, ``body`` and ``modified_at`` of ``kind`` files, in one congress or all."""

    @abstractmethod
    def file_stream(self, kind: str) -> DataFrame:
        """Stream the rows of :meth:`files` as they arrive."""

    @abstractmethod
    def roster(self) -> DataFrame:
        """Return the ``list_name`` and JSON ``body`` of every roster entry."""

    @abstractmethod
    def session_entries(self) -> DataFrame:
        """Return the session list entries, with dates as unparsed strings."""

    def files_at(self, kind: str, paths: DataFrame) -> DataFrame:
        """Return the rows of :meth:`files` whose ``path`` is in ``paths``."""
        return self.files(kind).join(with_hash_join_hint(paths), "path", "left_semi")

    def roster_lists(self) -> DataFrame:
        """Return the rows of :meth:`roster` that come from one of ``ROSTER_LISTS``."""
        return self.roster().filter(F.col("list_name").isin(*ROSTER_LISTS))

    def unreadable_lists(self, file: str) -> list[str]:
        """List source files for ``ROSTER_FILE`` or ``SESSIONS_FILE`` that are not JSON arrays."""
        return []

    def congress_folders(self) -> list[str]:
        """List the top-level directories with numeric names, including empty ones."""
        paths = filesystem.glob(self.spark, self.folder, "[0-9]*")
        names = (
            path.rsplit("/")[-1]
            for path in paths
            if filesystem.is_directory(self.spark, path)
        )
        return [name for name in names if re.fullmatch("[0-9]+", name)]

    def congresses(self) -> DataFrame:
        """Return each distinct ``congress`` that has a directory or a file."""
        names = F.lit(self.congress_folders()).cast("array<string>")
        folder_congresses = self.spark.range(1).select(
            F.explode(names).alias("congress")
        )
        file_congresses = self.all_files().select(congress_folder(F.col("path")))
        return folder_congresses.union(file_congresses).dropna().distinct()

    def all_files(self) -> DataFrame:
        """Union the files of every document kind, adding a ``kind`` column."""
        dfs = (
            self.files(kind).withColumn("kind", F.lit(kind)) for kind in DOCUMENT_KINDS
        )
        return reduce(DataFrame.unionByName, dfs)


class PackedDownload(Download):
    """A download stored as one Parquet table per document kind, plus roster and session tables."""

    def files(self, kind: str, congress: str | None = None) -> DataFrame:
        files = self._table(f"{kind}_files")
        return (
            files.filter(F.col("path").startswith(f"{congress}/"))
            if congress
            else files
        )

    def file_stream(self, kind: str) -> DataFrame:
        return stream_parquet(
            self.spark, FILE_SCHEMA, f"{self.folder}/{kind}_files.parquet"
        )

    def roster(self) -> DataFrame:
        return self._table("roster")

    def session_entries(self) -> DataFrame:
        return self._table("session_entries")

    def _table(self, name: str) -> DataFrame:
        paths = filesystem.glob(self.spark, self.folder, f"{name}.parquet")
        return read_parquet(self.spark, PACKED_SCHEMAS[name], *paths)


class _FileDownload(Download):
    """A download whose roster and session list are still raw JSON array files."""

    @abstractmethod
    def _list_files(self) -> list[str]:
        """Return at least the roster and session paths, at the root and in ``ROSTER_UPDATES_DIR``."""

    @abstractmethod
    def _list_body(self, path: str) -> DataFrame:
        """Return a single row with the ``body`` of a roster or session file."""

    def roster(self) -> DataFrame:
        """Read the latest merged roster file, falling back to its source lists."""
        merged_path = self._merged_roster()
        return (
            self._roster_list("merged", merged_path)
            if merged_path
            else self.roster_lists()
        )

    def unreadable_lists(self, file: str) -> list[str]:
        names = [file]
        if file == ROSTER_FILE:
            merged_path = self._merged_roster()
            names = (
                [merged_path]
                if merged_path
                else [f"legislators-{name}.json" for name in ROSTER_LISTS]
            )
        return [
            name
            for name in names
            if self._body(name).filter(F.isnull(_json_array_elements())).count()
        ]

    def roster_lists(self) -> DataFrame:
        roster_dfs = (
            self._roster_list(name, f"legislators-{name}.json") for name in ROSTER_LISTS
        )
        return reduce(DataFrame.union, roster_dfs)

    def session_entries(self) -> DataFrame:
        entries = parse_documents(
            self._array_elements(SESSIONS_FILE), SESSION_SCHEMA
        ).select("doc.*")
        return entries.withColumn("session", whole_number(F.col("session")))

    def _roster_list(self, name: str, file: str) -> DataFrame:
        return self._array_elements(file).select(F.lit(name).alias("list_name"), "body")

    def _merged_roster(self) -> str | None:
        """Find the highest-numbered roster in ``ROSTER_UPDATES_DIR``, or else the root roster."""
        pattern = f"({ROSTER_UPDATES_DIR}/[0-9]+/)?{re.escape(ROSTER_FILE)}"
        merged_paths = (
            path for path in self._list_files() if re.fullmatch(pattern, path)
        )
        return max(merged_paths, key=lambda path: (len(path), path), default=None)

    def _array_elements(self, file: str) -> DataFrame:
        """Explode the file into one JSON string per element, or no rows if it is not an array."""
        return (
            self._body(file)
            .select(F.explode(_json_array_elements()).alias("body"))
            .fillna("null")
        )

    def _body(self, file: str) -> DataFrame:
        exists = file in self._list_files()
        return (
            self._list_body(file)
            if exists
            else empty_dataframe(self.spark, "body string")
        )


class TreeDownload(_FileDownload):
    """Multi-line JSON files as the scraper leaves them, such as ``119/bills/hr/hr7/data.json``.

    The executors list the tree once, so all steps of a job see the same files, empty and hidden
    ones too. A query that leaves out ``body`` opens none.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._listed: dict[tuple, DataFrame] = {}

    def files(self, kind: str, congress: str | None = None) -> DataFrame:
        return self._with_bodies(self._listing(congress, f"{kind}s"))

    def files_at(self, kind: str, paths: DataFrame) -> DataFrame:
        return self._with_bodies(
            self._listing(None, f"{kind}s").join(paths, "path", "left_semi")
        )

    def file_stream(self, kind: str) -> DataFrame:
        return self._with_bodies(
            follow_tree(self.spark, self.folder, [None, f"{kind}s"])
        )

    def every_file(self) -> DataFrame:
        """Read all files recursively with their ``kind``, which is ``other`` if unrecognized."""
        kind = F.regexp_extract("path", rf"\A[^/]+/({'|'.join(DOCUMENT_KINDS)})s/", 1)
        files = self._with_bodies(self._listing())
        return files.withColumn("kind", F.when(kind == "", "other").otherwise(kind))

    def _list_files(self) -> list[str]:
        pattern = f"{{legislators*.json,{SESSIONS_FILE},{ROSTER_UPDATES_DIR}/*/{ROSTER_FILE}}}"
        paths = filesystem.glob(self.spark, self.folder, pattern)
        return [path[len(self.folder) + 1 :] for path in paths]

    def _list_body(self, path: str) -> DataFrame:
        file_df = self.spark.read.load(
            filesystem.literal(f"{self.folder}/{path}"), "binaryFile"
        )
        # The binaryFile reader returns no row for an empty file, so aggregate to guarantee one.
        return file_df.agg(
            F.coalesce(F.first("content").cast("string"), F.lit("")).alias("body")
        )

    def _listing(self, *path_prefix: str | None) -> DataFrame:
        if path_prefix not in self._listed:
            self._listed[path_prefix] = stage(
                list_tree(self.spark, self.folder, path_prefix)
            )
        return self._listed[path_prefix]

    def _with_bodies(self, listing: DataFrame) -> DataFrame:
        body = read_file_body(self.folder, F.col("path")).alias("body")
        return listing.select("path", body, "modified_at")


class ScannedTree(TreeDownload):
    """A directory tree on a file system that only Spark's built-in readers can open.

    They list it on the driver, and skip empty files and names that start with ``_`` or ``.``.
    """

    def file_stream(self, kind: str) -> DataFrame:
        reader = self.spark.readStream.options(**FILE_STREAM_OPTIONS)
        return self._scan(reader, f"{filesystem.literal(self.folder)}/*/{kind}s")

    def _listing(self, *path_prefix: str | None) -> DataFrame:
        pattern = "/".join(name or "*" for name in path_prefix) or "*"
        paths = list(
            map(filesystem.literal, filesystem.glob(self.spark, self.folder, pattern))
        )
        return (
            self._scan(self.spark.read, paths)
            if paths
            else empty_dataframe(self.spark, FILE_SCHEMA)
        )

    def _with_bodies(self, listing: DataFrame) -> DataFrame:
        return listing

    def _scan(self, reader, paths: str | list[str]) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return reader.load(
            paths, "binaryFile", schema, recursiveFileLookup=True
        ).select(
            F.substr("path", F.lit(len(self.folder) + 2)).alias("path"),
            F.col("content").cast("string").alias("body"),
            to_utc_ntz(F.col("modificationTime")).alias("modified_at"),
        )


class PackedTree(_FileDownload):
    """:meth:`TreeDownload.every_file` stored as Parquet, to avoid listing and opening raw files."""

    def files(self, kind: str, congress: str | None = None) -> DataFrame:
        paths = filesystem.glob(
            self.spark, f"{self.folder}/{FILE_TABLE}", f"kind={kind}"
        )
        files = read_parquet(self.spark, FILE_SCHEMA, *paths)
        return (
            files.filter(F.col("path").startswith(f"{congress}/"))
            if congress
            else files
        )

    def file_stream(self, kind: str) -> DataFrame:
        return stream_parquet(
            self.spark, FILE_SCHEMA, f"{self.folder}/{FILE_TABLE}/kind={kind}"
        )

    def _list_files(self) -> list[str]:
        return self._lists

    @cached_property
    def _lists(self) -> list[str]:
        suffixes = "|".join(f"-{name}" for name in ROSTER_LISTS)
        pattern = rf"\A(({ROSTER_UPDATES_DIR}/[0-9]+/)?legislators({suffixes})?|congress)\.json\z"
        matching_files = self.files("other").filter(F.col("path").rlike(pattern))
        return [path for (path,) in matching_files.select("path").collect()]

    def _list_body(self, path: str) -> DataFrame:
        return self.files("other").filter(F.col("path") == path).select("body")


def _json_array_elements() -> Column:
    """Parse ``body`` into an array of JSON strings, or null if it is not a JSON array."""
    variants = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")
    json_strings = F.transform(variants, lambda element: F.to_json(element))
    # Fall back to from_json: the variant parser rejects the array if any object has duplicate keys.
    return F.coalesce(json_strings, F.from_json("body", "array<string>"))


def open_download(spark: SparkSession, folder: str) -> Download:
    """Open the download in ``folder``, detecting its storage format."""
    folder = str(folder)
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"no download at {folder}")
    if filesystem.exists(spark, f"{folder}/{FILE_TABLE}"):
        return PackedTree(spark, folder)
    if filesystem.glob(spark, folder, "{" + ",".join(PACKED_SCHEMAS) + "}.parquet"):
        return PackedDownload(spark, folder)
    try:
        open_store(filesystem.qualify(spark, folder))
    except (ArrowException, OSError) as error:
        logger.warning(
            "empty and hidden files in %s will not be seen: %s", folder, error
        )
        return ScannedTree(spark, folder)
    return TreeDownload(spark, folder)
