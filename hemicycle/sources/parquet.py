"""Read plain Parquet tables, each stored as a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession

from hemicycle import filesystem

FILE_STREAM_OPTIONS = {
    # Cap the micro-batch size so that retries stay cheap when processing a large backlog.
    "maxBytesPerTrigger": 16 * 2**30,
    # By default a file is skipped if it is a week older than the newest one seen.
    "maxFileAge": "36500d",
}


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read ``paths`` with an explicit schema, or return an empty DataFrame if none are given."""
    if not paths:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(*map(filesystem.literal, paths))


def stream_parquet(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Stream the rows at ``path``, including those in files added later."""
    # The file stream source accepts a single file only if it is given as a glob pattern.
    pattern = f"{filesystem.literal(path[:-1])}[{path[-1]}]"
    return (
        spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS).parquet(pattern)
    )
