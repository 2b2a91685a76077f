"""Reconciliation of stored ballots against members' terms of office."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join
from hemicycle.plans.legislators import dated_terms
from hemicycle.scratch import stage
from hemicycle.sources.database import Database
from hemicycle.sources.download import open_download
from hemicycle.tables import BALLOTS, LEGISLATORS, VOTE_META


def ballot_eligibility(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Find ballots cast outside a term (``out_of_term``) and missing ballots (``no_ballot``).

    A ballot is allowed but not required on the last day of a term. Each roll call's voters are
    compared with that day's seated members as arrays, so only mismatches are exploded into rows.
    """
    database = Database.open(spark, location or data_dir)
    members = database.read(LEGISLATORS).select(
        F.col("id").alias("legislator_id"), "bioguide_id"
    )
    roll_calls = database.read(VOTE_META).withColumn("day", F.to_date("date"))
    terms = dated_terms(open_download(spark, data_dir).roster()).join(
        members, "bioguide_id"
    )
    members_by_day = stage(
        _seated_members_by_day(terms, roll_calls.select("chamber", "day").distinct())
    )

    member_ballots = lookup_join(
        database.read(BALLOTS), members, "legislator_id", "inner", spread_by="vote_id"
    )
    voters = member_ballots.groupBy("vote_id").agg(
        F.collect_list("legislator_id").alias("voted")
    )
    with_voters = roll_calls.join(voters.hint("merge"), "vote_id", "left")
    with_members = lookup_join(
        stage(with_voters), members_by_day, ["chamber", "day"], spread_by="vote_id"
    )
    voted, seated, expected = (
        F.coalesce(name, F.array()) for name in ("voted", "seated", "due")
    )
    ids_by_problem = F.map_from_arrays(
        F.lit(["out_of_term", "no_ballot"]),
        F.array(F.array_except(voted, seated), F.array_except(expected, voted)),
    )
    mismatches = with_members.select(
        "vote_id", "chamber", "date", F.explode(ids_by_problem).alias("problem", "ids")
    )
    legislator_id = F.explode("ids").alias("legislator_id")
    return mismatches.select("vote_id", legislator_id, "chamber", "date", "problem")


def _seated_members_by_day(terms: DataFrame, days: DataFrame) -> DataFrame:
    """Collect members in office (``seated``) and expected to vote (``due``) per chamber and day."""
    term_type = F.col("term_type")
    legislator_id = F.col("legislator_id")
    terms = terms.withColumn(
        "chamber", F.when(term_type == "rep", "h").when(term_type == "sen", "s")
    )
    in_term = F.col("day").between(F.col("start_date"), F.col("end_date"))
    active_terms = lookup_join(
        stage(days), stage(terms), "chamber", "inner", spread_by="day", where=in_term
    )
    return active_terms.groupBy("chamber", "day").agg(
        F.collect_set(legislator_id).alias("seated"),
        F.collect_set(F.when(F.col("day") < F.col("end_date"), legislator_id)).alias(
            "due"
        ),
    )
