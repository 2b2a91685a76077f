"""Spatial voting models, with members as ideal points and roll calls as cutting lines."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.functions.identifiers import congress_of
from hemicycle.functions.votes import NAY, YEA
from hemicycle.models.kernels import fit_roll_calls, unpack_ballots
from hemicycle.models.matrix import CONGRESS_CHAMBER_KEY, BallotMatrix
from hemicycle.operators.joins import lookup_join
from hemicycle.plans.tallies import filter_yea_nay, with_congress, with_roll_call
from hemicycle.scratch import stage
from hemicycle.sources.database import Database
from hemicycle.tables import BALLOTS, LEGISLATORS, VOTE_META

_BLOCK_ROLL_CALLS = 4096


def ideal_points(spark: SparkSession, location: str) -> DataFrame:
    """Compute each member's ``score`` on the first principal axis, per congress and chamber.

    Each chamber's score vector has unit norm and is oriented so that party R's sum is non-negative.
    """
    database = Database.open(spark, location)
    matrix = BallotMatrix.of(database.read(BALLOTS))
    axes = matrix.by_sitting(with_congress(database.read(VOTE_META))).principal_axes(1)
    parties = database.read(LEGISLATORS).select(
        F.col("id").alias("legislator_id"), "party"
    )
    score = F.col("axes")[0]
    r_score_sum = F.sum(F.when(F.col("party") == "R", score)).over(
        Window.partitionBy(CONGRESS_CHAMBER_KEY)
    )
    oriented_score = F.when(r_score_sum < 0, -score).otherwise(score).alias("score")
    return axes.join(parties, "legislator_id", "left").select(
        *CONGRESS_CHAMBER_KEY, "legislator_id", "votes_cast", oriented_score
    )


def predict_missing_ballots(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate :func:`impute_ballots` by predicting a 10% holdout of the Yeas and Nays."""
    database = Database.open(spark, location)
    congress = F.coalesce(congress_of(F.col("vote_id")), F.lit("none"))
    roll_calls = database.read(VOTE_META).withColumn("congress", congress)
    yea_nay_ballots = filter_yea_nay(database.read(BALLOTS))
    ballots = with_roll_call(
        yea_nay_ballots, roll_calls, "vote_number", *CONGRESS_CHAMBER_KEY
    )
    split_key = F.col("vote_number").cast("bigint") + F.ascii(
        F.right("legislator_id", F.lit(1))
    )
    is_holdout = split_key % 10 == 0
    train_matrix = BallotMatrix.of(
        ballots.where(~is_holdout), voters=yea_nay_ballots
    ).by_sitting(roll_calls)
    imputed = impute_ballots(ballots.where(is_holdout), train_matrix)
    return imputed.select("vote_id", "legislator_id", "position", "predicted")


def impute_ballots(
    ballots: DataFrame, train_matrix: BallotMatrix, dimensions: int = 2
) -> DataFrame:
    """Add a ``predicted`` Yea or Nay to ``ballots``, using a model fitted on ``train_matrix``.

    Member positions come from the principal axes of the training ballots, and a logistic regression
    on those positions is fitted per roll call. Unseen members default to the origin, and unseen
    roll calls default to Yea. Both inputs need ``congress`` and ``chamber``.
    """
    matrix = train_matrix.staged()
    positions = stage(compute_spectral_positions(matrix, dimensions))
    join_keys = [*CONGRESS_CHAMBER_KEY, "legislator_id"]
    position_lookup = positions.select(*join_keys, "place")
    joined = lookup_join(
        ballots, position_lookup, join_keys, spread_by="vote_id", may_sort=False
    )
    line, point = F.col("line"), F.col("place")
    log_odds = line[0] + sum(
        line[d + 1] * F.zeroifnull(point[d]) for d in range(dimensions)
    )
    cutting_lines = stage(_fit_cutting_lines(matrix, positions))
    return lookup_join(joined, cutting_lines, "vote_id", may_sort=False).select(
        *ballots.columns, F.when(log_odds < 0, NAY).otherwise(YEA).alias("predicted")
    )


def compute_spectral_positions(matrix: BallotMatrix, dimensions: int) -> DataFrame:
    """Compute each member's ``place`` on their chamber's principal axes, scaled to unit variance."""
    axes = matrix.principal_axes(dimensions)
    axes_with_counts = axes.withColumn(
        "seats", F.count("*").over(Window.partitionBy(CONGRESS_CHAMBER_KEY))
    )
    point = F.transform("axes", lambda coordinate: coordinate * F.sqrt("seats"))
    return axes_with_counts.withColumn("place", point).drop("axes", "seats")


def build_block_cogrouper(
    matrix: BallotMatrix,
) -> Callable[[DataFrame], PandasCogroupedOps]:
    """Return a function that cogroups each roll call block with a copy of its chamber's positions."""
    num_blocks = F.ceil(F.count("*") / _BLOCK_ROLL_CALLS).cast("int").alias("blocks")
    block_counts = stage(matrix.rows.groupBy(CONGRESS_CHAMBER_KEY).agg(num_blocks))
    block_id = F.pmod(F.hash("vote_id"), "blocks") + 1
    all_block_ids = F.sequence(F.lit(1), "blocks")
    bucketed = lookup_join(
        matrix.rows, block_counts, CONGRESS_CHAMBER_KEY, spread_by="vote_id"
    ).withColumn("block", block_id)

    def cogroup_positions(positions: DataFrame) -> PandasCogroupedOps:
        replicated = stage(
            lookup_join(positions, block_counts, CONGRESS_CHAMBER_KEY)
        ).withColumn("block", F.explode(all_block_ids))
        return bucketed.groupBy(*CONGRESS_CHAMBER_KEY, "block").cogroup(
            replicated.groupBy(*CONGRESS_CHAMBER_KEY, "block")
        )

    return cogroup_positions


def _fit_cutting_lines(matrix: BallotMatrix, positions: DataFrame) -> DataFrame:
    """Fit each roll call's cutting ``line`` by logistic regression on member positions."""

    def fit_block(roll_calls: pa.Table, chamber_positions: pa.Table) -> pa.Table:
        lines = []
        if len(roll_calls):
            members, votes = unpack_ballots(roll_calls["words"].combine_chunks())
            voter_positions = chamber_positions["place"].take(
                pc.index_in(pa.array(members), chamber_positions["member"])
            )
            lines = list(fit_roll_calls(votes, np.stack(voter_positions.to_numpy())))
        line_array = pa.array(lines, pa.list_(pa.float64()))
        return roll_calls.select(["vote_id"]).append_column("line", line_array)

    return build_block_cogrouper(matrix)(positions).applyInArrow(
        fit_block, "vote_id string, line array<double>"
    )
