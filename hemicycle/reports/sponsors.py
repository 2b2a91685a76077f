"""Reports on the sponsorship and outcomes of bills and amendments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.members import party_code
from hemicycle.functions.votes import carried
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.periods import lookup_periods
from hemicycle.operators.merge import keep_last
from hemicycle.plans.amendments import is_placeholder
from hemicycle.plans.legislators import dated_terms
from hemicycle.plans.views import with_sponsor, with_sponsor_id
from hemicycle.sources.database import Database
from hemicycle.sources.download import open_download
from hemicycle.tables import AMENDMENTS, BILLS, LEGISLATORS, VOTE_META


def sponsor_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Count bills and amendments sponsored, bills enacted, and roll calls won per legislator."""
    database = Database.open(spark, location)
    bills = database.read(BILLS)
    amendments = database.read(AMENDMENTS)
    roll_calls = with_sponsor_id(database.read(VOTE_META), bills, amendments)
    is_enacted = F.col("status").startswith("ENACTED")
    aggregations = [
        (bills, {"bill_count": F.count("*"), "enacted": F.count_if(is_enacted)}),
        (amendments, {"amendment_count": F.count("*")}),
        (
            roll_calls,
            {
                "roll_calls": F.count("*"),
                "carried": F.count_if(carried(F.col("result"))),
            },
        ),
    ]
    scorecard = database.read(LEGISLATORS).select("bioguide_id", "name", "party")
    for df, agg_exprs in aggregations:
        by_sponsor = df.groupBy(F.col("sponsor_id").alias("bioguide_id"))
        totals = by_sponsor.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        scorecard = scorecard.join(totals, "bioguide_id", "left")
    return scorecard.fillna(0)


def sponsor_party_on_vote_day(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each roll call's sponsor with their party on the vote date and in their final term.

    If terms overlap, the one with the latest start date takes precedence.
    """
    database = Database.open(spark, location or data_dir)
    roll_calls = with_sponsor_id(*map(database.read, (VOTE_META, BILLS, AMENDMENTS)))
    roll_calls = roll_calls.filter(F.isnotnull("sponsor_id")).withColumn(
        "day", F.to_date("date")
    )
    roll_calls = with_sponsor(
        roll_calls, database.read(LEGISLATORS), spread_by="vote_id"
    )
    terms = dated_terms(open_download(spark, data_dir).roster()).select(
        F.col("bioguide_id").alias("sponsor_id"),
        "start_date",
        "end_date",
        party_code(F.col("party")).alias("code"),
    )
    range_cols = {"at": "day", "start": "start_date", "end": "end_date"}
    with_terms = lookup_periods(
        roll_calls, terms, "sponsor_id", **range_cols, spread_by="vote_id"
    )
    latest_term = F.min(F.struct(-F.unix_date("start_date"), "code"))
    return with_terms.groupBy("vote_id", "sponsor_id").agg(
        F.min("sponsor_party").alias("stored_party"),
        latest_term["code"].alias("party_on_day"),
    )


def amendment_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Count amendment outcomes by whether the amendment and bill sponsors share a party.

    An amendment's latest roll call determines whether it was adopted.
    """
    database = Database.open(spark, location)
    legislators = database.read(LEGISLATORS)
    amendments = with_sponsor(
        database.read(AMENDMENTS), legislators, spread_by="amendment_id"
    )
    amendments = amendments.drop("sponsor_id", "sponsor_name").withColumnRenamed(
        "sponsor_party", "party"
    )
    bill_sponsors = database.read(BILLS).select("bill_id", "sponsor_id")
    amendments = lookup_join(
        amendments, bill_sponsors, "bill_id", spread_by="amendment_id"
    )
    amendments = with_sponsor(amendments, legislators, spread_by="amendment_id")

    amendment_votes = database.read(VOTE_META).filter(F.isnotnull("amendment_id"))
    latest_votes = keep_last(amendment_votes, ["amendment_id"], ["date", "vote_id"])
    same_party = F.col("party") == F.col("sponsor_party")
    origin = (
        F.when(is_placeholder(), "placeholder")
        .when(same_party, "same_party")
        .when(~same_party, "other_party")
        .otherwise("unknown")
    )
    return (
        amendments.join(
            latest_votes.select("amendment_id", "result"), "amendment_id", "left"
        )
        .groupBy("congress", "chamber", origin.alias("origin"))
        .agg(
            F.count("*").alias("offered"),
            F.count("result").alias("voted"),
            F.count_if(carried(F.col("result"))).alias("adopted"),
        )
    )
