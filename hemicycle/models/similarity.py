"""Similarity search and clustering of roll calls by voting pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.models.kernels import minhash_signatures, nearest_in_block
from hemicycle.models.matrix import CONGRESS_CHAMBER_KEY, BallotMatrix
from hemicycle.operators.arrow import map_group_chunks
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.merge import keep_last
from hemicycle.operators.sequences import with_ordinals, with_row_numbers
from hemicycle.plans.tallies import party_tally, with_congress
from hemicycle.scratch import stage
from hemicycle.sources.database import Database
from hemicycle.tables import BALLOTS, LEGISLATORS, VOTE_META

_MATCH_SCHEMA = "vote_id string, congress string, chamber string, neighbor_id string, similarity double"


def approx_similar_roll_calls(
    spark: SparkSession, location: str, block_size: int = 512
) -> DataFrame:
    """Find each contested roll call's approximate nearest neighbour in its congress and chamber.

    Similarity is the exact Jaccard index of the two sets of (member, side). The search uses an LSH
    forest (Bawa, Condie and Ganesan, 2005): for each of several MinHash signatures, roll calls are
    sorted, split into equal-sized blocks, and compared within each block. Identical roll calls do
    not skew the block sizes, and a chamber that fits in one block is searched exhaustively.
    """
    database = Database.open(spark, location)
    matrix = BallotMatrix.of(database.read(BALLOTS))
    roll_calls = matrix.by_sitting(with_congress(database.read(VOTE_META))).rows
    has_yeas, has_nays = (
        F.exists(f"words.{side}", lambda bits: bits != 0) for side in ("yea", "nay")
    )
    contested = stage(roll_calls.filter(has_yeas & has_nays))

    num_blocks = F.ceil(F.col("count") / block_size)
    group_sizes = (
        contested.groupBy(CONGRESS_CHAMBER_KEY).count().filter(F.col("count") > 1)
    )
    group_sizes = group_sizes.withColumn("orderings", 1 + F.ceil(F.log2(num_blocks)))
    signatures = map_group_chunks(
        lookup_join(
            contested, group_sizes, CONGRESS_CHAMBER_KEY, "inner", spread_by="vote_id"
        ),
        [*CONGRESS_CHAMBER_KEY, "count", "orderings"],
        minhash_signatures,
        "vote_id string, ordering bigint, signature binary",
    )
    group_keys = [*CONGRESS_CHAMBER_KEY, "ordering"]
    sort_keys = ["signature", F.xxhash64("vote_id", "ordering")]
    ranked = with_row_numbers(
        with_ordinals(stage(signatures), *group_keys, *sort_keys), group_keys, "place"
    )
    block_id = F.floor((F.col("place") - 1) * num_blocks / F.col("count")).alias(
        "block"
    )
    candidates = (
        ranked.select("vote_id", "ordering", block_id)
        .join(contested, "vote_id")
        .groupBy(*group_keys, "block")
        .applyInArrow(nearest_in_block, _MATCH_SCHEMA)
    )
    return keep_last(candidates, ["vote_id"], ["similarity", "neighbor_id"])


def roll_call_coalitions(
    spark: SparkSession, location: str, clusters: int = 6
) -> DataFrame:
    """Cluster roll calls into coalition types using k-means on each major party's share of Yeas."""
    database = Database.open(spark, location)
    feature_cols = ["d_support", "r_support"]
    support_exprs = (
        F.try_divide(f"{p}_yea", F.col(f"{p}_yea") + F.col(f"{p}_nay")).alias(
            f"{p}_support"
        )
        for p in ("d", "r")
    )
    tallies = party_tally(database.read(BALLOTS), database.read(LEGISLATORS))
    roll_calls = stage(tallies.select("vote_id", *support_exprs).dropna())

    # Chamber size bounds the distinct points, so the cost per iteration does not grow with the data.
    points = stage(roll_calls.groupBy(feature_cols).count())
    points = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        points
    )
    if points.isEmpty():
        assignments = points.withColumn("cluster_id", F.lit(0))
    else:
        kmeans = KMeans(
            k=clusters, weightCol="count", predictionCol="cluster_id", seed=0
        )
        assignments = kmeans.setMaxIter(200).fit(points).transform(points)
    centers = assignments.groupBy("cluster_id").agg(
        *(
            (F.sum(F.col(f"{p}_support") * F.col("count")) / F.sum("count")).alias(
                f"{p}_center"
            )
            for p in ("d", "r")
        )
    )
    labelled = lookup_join(
        roll_calls,
        assignments.select(*feature_cols, "cluster_id"),
        feature_cols,
        spread_by="vote_id",
    )
    return lookup_join(labelled, centers, "cluster_id", spread_by="vote_id")
