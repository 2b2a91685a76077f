"""Pairwise voting agreement between members, and the voting blocs derived from it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.models.matrix import BallotMatrix
from hemicycle.operators.graphs import connected_components
from hemicycle.sources.database import Database
from hemicycle.tables import BALLOTS, LEGISLATORS

# Minimum number of shared roll calls for an agreement rate to be meaningful.
MIN_SHARED_VOTES = 10


def member_agreement(spark: SparkSession, location: str) -> DataFrame:
    """Compute the agreement rate of each pair of members, per congress."""
    matrix = BallotMatrix.of(Database.open(spark, location).read(BALLOTS)).by_congress()
    pairs = matrix.named_pairs().filter(F.col("a") != F.col("b"))
    agreement = (F.col("agreed") / F.col("shared")).alias("agreement")
    return pairs.select(
        "congress", "member_a", "member_b", "shared", "agreed", agreement
    )


def closest_cross_party_colleagues(
    spark: SparkSession, location: str, top: int = 3
) -> DataFrame:
    """Return each member's ``top`` cross-party colleagues by agreement over all congresses."""
    database = Database.open(spark, location)
    parties = database.read(LEGISLATORS).select(
        F.col("id").alias("legislator_id"), "party"
    )
    pairs = BallotMatrix.of(database.read(BALLOTS), voters=parties).named_pairs()
    candidates = (
        pairs.filter(F.col("shared") >= MIN_SHARED_VOTES)
        .join(parties.toDF("member_a", "party_a"), "member_a")
        .join(parties.toDF("member_b", "party_b"), "member_b")
        .filter(F.col("party_a") != F.col("party_b"))
    )
    symmetric_pairs = F.stack(F.lit(2), "member_a", "member_b", "member_b", "member_a")
    directed = candidates.select(
        symmetric_pairs.alias("legislator_id", "colleague_id"),
        "shared",
        (F.col("agreed") / F.col("shared")).alias("agreement"),
    )
    order = F.desc("agreement"), F.desc("shared"), "colleague_id"
    rank = (
        F.row_number()
        .over(Window.partitionBy("legislator_id").orderBy(*order))
        .alias("place")
    )
    ranked = directed.select(
        "legislator_id", rank, "colleague_id", "shared", "agreement"
    )
    return ranked.filter(F.col("place") <= top)


def voting_blocs(spark: SparkSession, location: str) -> DataFrame:
    """Find each congress's blocs: connected components of pairs with at least 90% agreement."""
    matrix = BallotMatrix.of(Database.open(spark, location).read(BALLOTS)).by_congress()
    shared = F.col("shared")
    is_self = F.col("a") == F.col("b")
    is_linked = (shared >= MIN_SHARED_VOTES) & (10 * F.col("agreed") >= 9 * shared)
    # Keep self-loops so that isolated members form singleton blocs.
    edges = matrix.named_pairs().filter(is_linked | is_self)
    endpoints = (
        F.concat_ws(" ", "congress", f"member_{side}").alias(side)
        for side in ("a", "b")
    )
    node_parts = F.split("node", " ", 2)
    members = connected_components(edges.select(*endpoints)).select(
        node_parts[0].alias("congress"),
        node_parts[1].alias("legislator_id"),
        "component",
    )
    blocs = members.groupBy("component").agg(
        F.min("legislator_id").alias("bloc_id"), F.count("*").alias("bloc_size")
    )
    return members.join(blocs, "component").drop("component")
