"""Row count checks that reconcile the stored tables with the downloaded files.

Each check returns rows of ``check_name``, ``congress``, ``expected``, ``actual`` and ``passed``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.identifiers import congresses_in
from hemicycle.functions.paths import congress_folder, is_counted_vote

# Totals across both chambers: voting seats, and sessions held after one or two years.
MIN_ROSTER_SIZE = 535
SESSIONS_PER_CONGRESS = (2, 4)


def count_vote_files(vote_files: DataFrame) -> DataFrame:
    """Count vote documents per ``congress``, regardless of directory depth or content."""
    documents = vote_files.filter(is_counted_vote(F.col("path")))
    return documents.groupBy(congress_folder(F.col("path")).alias("congress")).count()


def count_roll_calls(vote_meta: DataFrame) -> DataFrame:
    """Count stored roll calls per ``congress``."""
    vote_congresses = vote_meta.select(
        F.explode(congresses_in(F.col("vote_id"))).alias("congress")
    )
    return vote_congresses.groupBy("congress").count()


def check_vote_counts(
    congresses: DataFrame, vote_files: DataFrame, vote_meta: DataFrame
) -> DataFrame:
    """Check that each congress has one stored roll call per vote document."""
    counts = _with_count(congresses, count_vote_files(vote_files), "expected")
    counts = _with_count(counts, count_roll_calls(vote_meta), "actual")
    return _build_check_report(
        counts, "vote_count", F.col("actual") == F.col("expected")
    )


def check_session_counts(congresses: DataFrame, sessions: DataFrame) -> DataFrame:
    """Check that each congress has two or four sessions in total (one or two per chamber)."""
    counts = _with_count(congresses, sessions.groupBy("congress").count(), "actual")
    counts = counts.withColumn("expected", F.lit(None))
    return _build_check_report(
        counts, "session_count", F.col("actual").isin(*SESSIONS_PER_CONGRESS)
    )


def check_roster_size(
    legislators: DataFrame, minimum: int = MIN_ROSTER_SIZE
) -> DataFrame:
    """Check for at least one legislator per seat, counting former members and the placeholder."""
    counts = legislators.agg(F.count("*").alias("actual"))
    counts = counts.withColumns({"congress": F.lit("n/a"), "expected": F.lit(minimum)})
    return _build_check_report(
        counts, "roster_size", F.col("actual") >= F.col("expected")
    )


def _with_count(congresses: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    joined = congresses.join(
        counts.withColumnRenamed("count", name), "congress", "left"
    )
    return joined.fillna(0, [name])


def _build_check_report(counts: DataFrame, name: str, passed: Column) -> DataFrame:
    expected = F.col("expected").cast("bigint")
    return counts.select(
        F.lit(name).alias("check_name"),
        "congress",
        expected,
        "actual",
        passed.alias("passed"),
    )
