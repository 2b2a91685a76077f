"""Task sizing for memory-intensive operations such as sorts and aggregations.

Spark sizes tasks by compressed bytes. A ballot takes about one byte on disk but over a hundred in a
sort, so this module sizes tasks by row count instead.
"""

from math import ceil

from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.hemicycle.rowsPerTask"

_ROWS_PER_TASK = 1_000_000


def num_tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the smallest multiple of the core count that satisfies the rows-per-task limit."""
    max_rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, None) or _ROWS_PER_TASK
    )
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(ceil(row_count / (num_cores * max_rows_per_task)), 1)
