"""Approximate ballot aggregations that trade a bounded error for small, mergeable state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.votes import YEA, rice_index
from hemicycle.plans.tallies import filter_yea_nay, tally_ballots, with_congress
from hemicycle.reports.bills import ballots_on_bills
from hemicycle.sources.database import Database
from hemicycle.tables import BALLOTS, VOTE_META

PERCENTILES = (10, 25, 50, 75, 90)

# 2**13 registers give a standard error of about 1.2%.
_SKETCH_BITS = 13
_RANK_ACCURACY = 2000


def approx_bills_supported(spark: SparkSession, location: str) -> DataFrame:
    """Estimate how many distinct bills each member voted Yea on, per congress and overall.

    The overall row (``ALL``) merges the per-congress HyperLogLog sketches to avoid a second scan.
    """
    yea_ballots = ballots_on_bills(Database.open(spark, location)).filter(
        F.col("position") == YEA
    )
    sketch = F.hll_sketch_agg(F.xxhash64("bill_id"), _SKETCH_BITS)
    return (
        with_congress(yea_ballots)
        .groupBy("legislator_id", "congress")
        .agg(F.count("*").alias("yea_ballots"), sketch.alias("sketch"))
        .withColumn("congress", F.explode(F.array("congress", F.lit("ALL"))))
        .groupBy("legislator_id", "congress")
        .agg(
            F.sum("yea_ballots").alias("yea_ballots"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("bills_estimate"),
        )
    )


def approx_margin_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate winning margin percentiles, as a share of Yeas and Nays, by chamber and category."""
    database = Database.open(spark, location)
    tallies = tally_ballots(filter_yea_nay(database.read(BALLOTS)), "vote_id")
    margin = rice_index(F.col("yea"), F.col("nay"))
    quantiles = F.percentile_approx(
        margin, [p / 100 for p in PERCENTILES], _RANK_ACCURACY
    )
    aggregated = (
        tallies.join(database.read(VOTE_META), "vote_id")
        .groupBy("chamber", "category")
        .agg(F.count("*").alias("roll_calls"), quantiles.alias("quantiles"))
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "quantiles")
    )
    return aggregated.select(
        "*", percentile_entries.alias("percent_point", "margin_estimate")
    ).select("chamber", "category", "percent_point", "roll_calls", "margin_estimate")


def approx_heavy_bills(
    spark: SparkSession, location: str, one_in: int = 500
) -> DataFrame:
    """Find the heavy hitters: bills with at least ``1 / one_in`` of all ballots on bills.

    A bill's ballots are co-located, so an exact count shuffles little more data than a sketch
    would. ``ballots_estimate`` is therefore exact.
    """
    ballots = ballots_on_bills(Database.open(spark, location))
    counts = ballots.groupBy("bill_id").agg(F.count("*").alias("ballots_estimate"))
    total = counts.agg(F.sum("ballots_estimate")).scalar()
    is_heavy_hitter = F.col("ballots_estimate") * one_in >= F.col("total_ballots")
    return counts.withColumn("total_ballots", total).filter(is_heavy_hitter)
