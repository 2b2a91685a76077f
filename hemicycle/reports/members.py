"""Reports on members' service history and voting positions on bills."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.functions.votes import NAY, PASSAGE_CATEGORIES, YEA
from hemicycle.operators.joins import lookup_join, with_reliable_size_estimate
from hemicycle.operators.sequences import (
    ORDINAL,
    slice_number,
    with_ordinals,
    with_previous,
)
from hemicycle.operators.sizing import num_tasks_for_rows
from hemicycle.plans.legislators import dated_terms
from hemicycle.plans.tallies import roll_call_timeline, filter_yea_nay, with_roll_call
from hemicycle.reports.bills import ballots_on_bills
from hemicycle.sources.database import Database
from hemicycle.sources.download import open_download
from hemicycle.tables import BALLOTS, VOTE_META


def member_party_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's periods of service. A change of chamber or party starts a new period."""
    terms = dated_terms(open_download(spark, data_dir).roster())
    role_cols = ["term_type", "party"]
    member_window = Window.partitionBy("bioguide_id").orderBy(
        "start_date", "end_date", *role_cols
    )
    is_new_period = ~F.struct(*role_cols).eqNullSafe(
        F.lag(F.struct(*role_cols)).over(member_window)
    )
    return (
        terms.withColumn("is_new", is_new_period)
        .withColumn(
            "period_number", F.count_if("is_new").over(member_window).cast("int")
        )
        .groupBy("bioguide_id", "period_number", *role_cols)
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.count("*").alias("term_count"),
        )
    )


def member_final_positions(spark: SparkSession, location: str) -> DataFrame:
    """Return each member's latest Yea or Nay per bill. A later absence does not override it."""
    database = Database.open(spark, location)
    timeline = roll_call_timeline(database.read(VOTE_META))
    # Ordinals and booleans allow hash aggregation; dates with ids would force a sort aggregation.
    final_positions = (
        with_roll_call(filter_yea_nay(ballots_on_bills(database)), timeline, ORDINAL)
        .repartition(
            num_tasks_for_rows(spark, database.read(BALLOTS).count()),
            "bill_id",
            "legislator_id",
        )
        .groupBy("bill_id", "legislator_id")
        .agg(
            F.max(ORDINAL).alias(ORDINAL),
            F.max_by(F.col("position") == YEA, ORDINAL).alias("is_yea"),
            F.count("*").alias("votes_cast"),
        )
    )
    position = F.when(F.col("is_yea"), YEA).otherwise(NAY).alias("position")
    return lookup_join(final_positions, timeline, ORDINAL, may_sort=False).select(
        "bill_id", "legislator_id", "vote_id", "date", position, "votes_cast"
    )


def position_reversals(spark: SparkSession, location: str) -> DataFrame:
    """Find ballots that reverse the member's previous Yea or Nay on passage of the same bill."""
    database = Database.open(spark, location)
    sort_cols = ["bill_id", "date", "vote_id"]
    is_passage_vote = F.isnotnull("bill_id") & F.col("category").isin(
        *PASSAGE_CATEGORIES
    )
    passage_votes = with_ordinals(
        database.read(VOTE_META).filter(is_passage_vote).select(sort_cols), *sort_cols
    )
    spans_slices = F.min(slice_number()) < F.max(slice_number())
    bills = passage_votes.groupBy("bill_id").agg(
        F.count("*").alias("votes"), spans_slices.alias("is_cut")
    )
    multi_vote_bills = bills.filter(F.col("votes") > 1)
    passage_votes = with_reliable_size_estimate(
        lookup_join(
            passage_votes, multi_vote_bills, "bill_id", "inner", spread_by="vote_id"
        )
    )
    ballots = with_roll_call(
        filter_yea_nay(database.read(BALLOTS)),
        passage_votes,
        "bill_id",
        "is_cut",
        ORDINAL,
    )
    partition_cols = ["bill_id", "legislator_id"]
    lagged = with_previous(
        ballots, partition_cols, ["vote_id", "position"], may_be_cut=F.col("is_cut")
    )
    return lagged.filter(F.col("position") != F.col("previous.position")).select(
        "legislator_id",
        "vote_id",
        "bill_id",
        F.col("previous.vote_id").alias("previous_vote_id"),
        "position",
    )
