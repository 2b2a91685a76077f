"""Intermediate tables in the cluster's shared checkpoint directory.

Staging materializes a DataFrame once and truncates its lineage. The result survives executor
loss, has accurate size statistics for join planning, and supports column pruning.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hemicycle import filesystem


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hemicycle-"))
    return spark.sparkContext.getCheckpointDir()


class ScratchFolder:
    """A temporary directory, deleted after its ``with`` block or otherwise on application exit."""

    def __init__(self, spark: SparkSession):
        self._folder = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/hemicycle-{uuid.uuid4().hex}"
        )
        self._filesystem, self._target = filesystem.resolve(spark, self._folder)
        self._filesystem.mkdirs(self._target)
        self._filesystem.deleteOnExit(self._target)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        self._filesystem.delete(self._target, True)
        self._filesystem.cancelDeleteOnExit(self._target)

    def new_path(self) -> str:
        """Return a unique path inside this directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to this directory as Parquet and read them back."""
        path = self.new_path()
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(
            filesystem.literal(path)
        )


def stage(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` until the application ends, for results that are read after a call returns."""
    return ScratchFolder(rows.sparkSession).stage(rows)
