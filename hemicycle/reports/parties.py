"""Reports on voting patterns by party, caucus and state delegation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.times import format_month
from hemicycle.functions.votes import NAY, YEA, carried, rice_index, majority_side
from hemicycle.jobs.publish import enrich_from, latest_view
from hemicycle.plans.sessions import with_sessions
from hemicycle.plans.tallies import (
    major_party_ballots,
    party_tally,
    filter_yea_nay,
    tally_ballots,
    with_congress,
    with_roll_call,
    with_voter,
)
from hemicycle.scratch import stage
from hemicycle.sources.database import Database
from hemicycle.tables import BALLOTS, CHAMBER_SESSIONS, LEGISLATORS, VOTE_META


def party_line_votes(spark: SparkSession, location: str) -> DataFrame:
    """Tally roll calls by major party; label as ``party_line``, ``bipartisan`` or ``undecided``."""
    party_positions = _party_sides(Database.open(spark, location))
    parties_agree = F.col("d_side") == F.col("r_side")
    kind = (
        F.when(parties_agree, "bipartisan")
        .when(~parties_agree, "party_line")
        .otherwise("undecided")
    )
    return party_positions.withColumn("kind", kind).drop("d_side", "r_side")


def member_party_unity(spark: SparkSession, location: str) -> DataFrame:
    """Compute how often each member votes with their party when the major parties disagree."""
    database = Database.open(spark, location)
    party_votes = _party_sides(database).filter(F.col("d_side") != F.col("r_side"))
    party_votes = with_congress(
        stage(party_votes.select("vote_id", "d_side", "r_side"))
    )
    ballots = major_party_ballots(database.read(BALLOTS), database.read(LEGISLATORS))
    party_position = F.when(F.col("party") == "D", F.col("d_side")).otherwise(
        F.col("r_side")
    )
    return (
        with_roll_call(ballots, party_votes, "congress", "d_side", "r_side")
        .groupBy("congress", "legislator_id", "party")
        .agg(
            F.count("*").alias("party_votes"),
            F.count_if(F.col("position") == party_position).alias("with_party"),
        )
        .withColumn("unity", F.col("with_party") / F.col("party_votes"))
    )


def member_sponsor_party_support(spark: SparkSession, location: str) -> DataFrame:
    """Compute each member's support rate by sponsor party, using the latest vote per subject."""
    database = Database.open(spark, location)
    latest_votes = database.read(VOTE_META).join(
        latest_view(database), "vote_id", "left_semi"
    )
    sponsor_parties = (
        enrich_from(database, latest_votes)
        .select("vote_id", "sponsor_party")
        .dropna()
        .distinct()
    )
    ballots = with_roll_call(
        database.read(BALLOTS), stage(sponsor_parties), "sponsor_party"
    )
    member_parties = database.read(LEGISLATORS).select(
        F.col("id").alias("legislator_id"), F.col("party").alias("member_party")
    )
    tallies = tally_ballots(ballots, "legislator_id", "sponsor_party")
    yea, nay = F.col("yea"), F.col("nay")
    return tallies.join(member_parties, "legislator_id", "left").select(
        "legislator_id",
        "sponsor_party",
        "member_party",
        yea,
        nay,
        (F.col("ballot_count") - yea - nay).alias("other"),
        F.try_divide(yea, yea + nay).alias("support"),
    )


def party_cohesion(spark: SparkSession, location: str) -> DataFrame:
    """Compute each caucus's cohesion (mean Rice index) by chamber and month."""
    database = Database.open(spark, location)
    roll_calls = _group_tallies(database, "caucus").join(
        database.read(VOTE_META), "vote_id"
    )
    score = rice_index(F.col("yea"), F.col("nay"))
    month = format_month(F.col("date")).alias("vote_month")
    return roll_calls.groupBy("chamber", month, "caucus").agg(
        F.count("*").alias("roll_calls"),
        F.count_if(score == 1).alias("unanimous"),
        F.avg(score).alias("cohesion"),
    )


def delegation_splits(spark: SparkSession, location: str) -> DataFrame:
    """Compute how often each state delegation splits its vote, per congress and chamber."""
    database = Database.open(spark, location)
    return (
        _group_tallies(database, "state")
        .join(with_congress(database.read(VOTE_META)), "vote_id")
        .groupBy("congress", "chamber", "state")
        .agg(
            F.count("*").alias("roll_calls"),
            F.count_if((F.col("yea") > 0) & (F.col("nay") > 0)).alias("splits"),
        )
        .withColumn("split_share", F.col("splits") / F.col("roll_calls"))
    )


def majority_defeats(spark: SparkSession, location: str) -> DataFrame:
    """Count how often the majority party was ``overruled`` or ``blocked`` in each session.

    The party is overruled when a question passes although most of its members voted Nay, and
    blocked when a question fails although most of them voted Yea.
    """
    database = Database.open(spark, location)
    sessions = database.read(CHAMBER_SESSIONS)
    ballots = with_voter(
        filter_yea_nay(database.read(BALLOTS)), database.read(LEGISLATORS), "party"
    )
    position = majority_side(F.col("yea"), F.col("nay"))
    party_positions = tally_ballots(ballots, "vote_id", "party").select(
        "vote_id", "party", position.alias("side")
    )
    roll_calls = with_sessions(
        database.read(VOTE_META), sessions, "inner"
    ).withColumnsRenamed({"session_congress": "congress", "session_party": "party"})
    passed = carried(F.col("result"))
    agg_exprs = {
        "roll_calls": F.count("*"),
        "overruled": F.count_if(passed & (F.col("side") == NAY)),
        "blocked": F.count_if(~passed & (F.col("side") == YEA)),
    }
    key_cols = [*CHAMBER_SESSIONS.key, "party"]
    defeats = (
        roll_calls.join(party_positions, ["vote_id", "party"], "left")
        .groupBy(key_cols)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return (
        sessions.select(key_cols)
        .join(defeats, key_cols, "left")
        .fillna(0, list(agg_exprs))
    )


def _party_sides(database: Database) -> DataFrame:
    counts = party_tally(database.read(BALLOTS), database.read(LEGISLATORS))
    return counts.withColumns(
        {
            f"{p}_side": majority_side(F.col(f"{p}_yea"), F.col(f"{p}_nay"))
            for p in ("d", "r")
        }
    )


def _group_tallies(database: Database, group_col: str) -> DataFrame:
    """Tally Yeas and Nays by roll call and ``group_col``, keeping groups with at least two."""
    ballots = with_voter(
        filter_yea_nay(database.read(BALLOTS)), database.read(LEGISLATORS), group_col
    )
    return tally_ballots(ballots, "vote_id", group_col).filter(
        F.col("ballot_count") >= 2
    )
