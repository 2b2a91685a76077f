"""Read-only reconciliation of the stored ballots against the contents of their vote files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.jobs.loader import Loader
from hemicycle.operators.constraints import accepted_rows
from hemicycle.operators.digests import differing_branches, leaf_digests
from hemicycle.operators.joins import semi_join
from hemicycle.operators.merge import BEFORE, CHANGE, DELETE, INSERT
from hemicycle.scratch import ScratchFolder, stage
from hemicycle.session import run_concurrently
from hemicycle.sources.database import Database
from hemicycle.sources.download import open_download
from hemicycle.tables import BALLOTS, VOTE_META

logger = logging.getLogger(__name__)

BUCKETS_PER_CONGRESS = 4096
LEVELS = ("congress", "bucket", "vote_id")


def reconcile_ballots(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """List every stored ballot that is ``lost``, ``extra`` or ``altered``, compared with its file.

    Covers the stored roll calls that have a valid source file, and detects differences even when
    row counts match. Digests narrow the search by congress, bucket and roll call, so only the
    ballots of mismatched roll calls are joined. Discrepancies are logged as warnings.
    """
    database = Database.open(spark, location or data_dir)
    with ScratchFolder(spark) as scratch:
        loader = Loader(open_download(spark, data_dir), database, scratch.stage)
        loader.assume_placeholders()
        roll_calls = database.read_among(
            VOTE_META, accepted_rows(loader.judged_votes), "vote_id"
        )
        vote_ids = scratch.stage(roll_calls.select("vote_id"))
        expected = loader.ballots().rows
        stored = database.read_among(BALLOTS, vote_ids, "vote_id")
        mismatched_ids = find_mismatched_roll_calls(stored, expected, vote_ids, scratch)
        expected_subset = semi_join(expected, mismatched_ids, "vote_id")
        changes = database.compare(
            BALLOTS, expected_subset, mismatched_ids, delete_missing=True
        )
        discrepancies = stage(_format_discrepancies(changes))
    for problem, count in sorted(discrepancies.groupBy("problem").count().collect()):
        logger.warning(
            "%d stored ballots are %s, compared with their files", count, problem
        )
    return discrepancies


def find_mismatched_roll_calls(
    stored: DataFrame, expected: DataFrame, vote_ids: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the ``vote_ids`` whose stored ballots differ from the expected ones."""

    def stage_leaf_digests(ballots: DataFrame) -> DataFrame:
        digests = leaf_digests(ballots.select(BALLOTS.columns), "vote_id")
        digests = semi_join(digests, vote_ids, "vote_id")
        bucket = F.pmod(F.xxhash64("vote_id"), F.lit(BUCKETS_PER_CONGRESS))
        return scratch.stage(
            digests.withColumns({"congress": BALLOTS.part(), "bucket": bucket})
        )

    digest_dfs = run_concurrently(
        vote_ids.sparkSession,
        lambda: stage_leaf_digests(stored),
        lambda: stage_leaf_digests(expected),
    )
    branches = differing_branches(*digest_dfs, LEVELS, scratch.stage)
    return (
        branches[-1].select("vote_id")
        if len(branches) == len(LEVELS)
        else vote_ids.limit(0)
    )


def _format_discrepancies(changes: DataFrame) -> DataFrame:
    change, stored = F.col(CHANGE), F.col(BEFORE)
    problem = (
        F.when(change == INSERT, "lost")
        .when(change == DELETE, "extra")
        .otherwise("altered")
    )
    return changes.select(
        *BALLOTS.key,
        problem.alias("problem"),
        stored["position"].alias("stored_position"),
        stored["original_position"].alias("stored_response"),
        F.col("position").alias("file_position"),
        F.col("original_position").alias("file_response"),
        F.col("source_filename").alias("path"),
    )
