"""Path operations on any file system that Spark can read."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    filesystem, hadoop_path = resolve(spark, str(path))
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def literal(path: str) -> str:
    """Escape glob characters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def from_uri(address: str) -> str:
    """Decode a DataFrame's input file URI and escape it with :func:`literal`."""
    return literal(unquote(address))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``."""
    filesystem, hadoop_path = resolve(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` if the destination exists or the rename fails."""
    filesystem, source = resolve(spark, path)
    if exists(spark, new_path) or not filesystem.rename(
        source, resolve(spark, new_path)[1]
    ):
        raise OSError(f"could not rename {path} to {new_path}")
