"""Reports on roll call counts and outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.functions.identifiers import congress_of
from hemicycle.functions.times import whole_seconds_between
from hemicycle.plans.tallies import tally_ballots, with_congress, with_tally
from hemicycle.sources.database import Database
from hemicycle.tables import BALLOTS, VOTE_META


def roll_call_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count roll calls and distinct bills by congress, chamber and category, with all subtotals.

    A rolled-up dimension shows ``ALL`` and sets its bit (4, 2, 1) in ``summed_over``.
    """
    vote_meta = Database.open(spark, location).read(VOTE_META)
    dimensions = ["congress", "chamber", "category"]
    congress = F.coalesce(congress_of(F.col("vote_id")), F.lit("none"))
    # Pre-aggregate by bill so the cube does not expand every roll call into eight rows.
    per_bill = (
        vote_meta.withColumn("congress", congress)
        .groupBy(*dimensions, "bill_id")
        .agg(F.count("*").alias("roll_calls"), F.max("date").alias("date"))
    )
    cube = per_bill.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("summed_over"),
        F.sum("roll_calls").alias("roll_calls"),
        F.count_distinct("bill_id").alias("bill_count"),
        F.max("date").alias("latest_date"),
    )
    labelled = cube.fillna("ALL", dimensions)
    return labelled.select(
        "summed_over", *dimensions, "roll_calls", "bill_count", "latest_date"
    )


def roll_call_tallies(spark: SparkSession, location: str) -> DataFrame:
    """Count each roll call's ballots by position, and compute its margin and share of Yeas."""
    database = Database.open(spark, location)
    yea, nay = F.col("yea"), F.col("nay")
    counts = [yea, nay, F.col("present"), F.col("not_voting")]
    return with_tally(database.read(VOTE_META), database.read(BALLOTS)).select(
        "vote_id",
        *counts,
        (F.col("ballot_count") - sum(counts)).alias("other"),
        (yea - nay).alias("margin"),
        F.try_divide(yea, yea + nay).alias("yea_share"),
    )


def closest_votes(spark: SparkSession, location: str, top: int = 10) -> DataFrame:
    """Rank the closest roll calls per congress and chamber; flag if absences exceed the margin."""
    database = Database.open(spark, location)
    yea, nay = F.col("yea"), F.col("nay")
    contested = tally_ballots(database.read(BALLOTS), "vote_id").filter(
        (yea > 0) & (nay > 0)
    )
    roll_calls = with_congress(database.read(VOTE_META)).join(contested, "vote_id")
    margin = F.abs(yea - nay)
    margin_window = Window.partitionBy("congress", "chamber").orderBy(
        margin, -(yea + nay), "vote_id"
    )
    ranked = roll_calls.withColumn("place", F.row_number().over(margin_window))
    return ranked.filter(F.col("place") <= top).select(
        "congress",
        "chamber",
        "place",
        "vote_id",
        yea,
        nay,
        "not_voting",
        (F.col("not_voting") > margin).alias("absences_decisive"),
    )


def nomination_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each nomination from its first cloture vote to its final confirmation vote."""
    vote_meta = Database.open(spark, location).read(VOTE_META)
    category = F.col("category")
    confirmation = F.when(
        category == "nomination", F.struct("date", "vote_id", "result")
    )
    nominations = (
        with_congress(vote_meta.filter(F.isnotnull("nomination_title")))
        .groupBy("congress", "nomination_title")
        .agg(
            F.count("*").alias("roll_calls"),
            F.min(F.when(category == "cloture", F.col("date"))).alias("cloture_date"),
            F.max(confirmation).alias("final"),
        )
    )
    outcome_cols = {
        "final_vote_id": F.col("final.vote_id"),
        "final_result": F.col("final.result"),
        "wait_seconds": whole_seconds_between(
            F.col("cloture_date"), F.col("final.date")
        ),
    }
    return nominations.withColumns(outcome_cols).drop("final")
