"""Joins and aggregations shared by the ballot reports.

Where possible, reports aggregate before joining to avoid shuffling individual ballots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.identifiers import congresses_in
from hemicycle.functions.members import MAJOR_PARTIES
from hemicycle.functions.votes import (
    NAY,
    NOT_VOTING,
    PRESENT,
    YEA,
    count_position,
    is_yea_or_nay,
)
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.sequences import with_ordinals

_TALLY_POSITIONS = {
    "yea": YEA,
    "nay": NAY,
    "present": PRESENT,
    "not_voting": NOT_VOTING,
}


def with_congress(df: DataFrame) -> DataFrame:
    """Extract ``congress`` from ``vote_id``, dropping rows whose id does not contain one."""
    # Use explode instead of a filter, which Spark would push across joins on vote_id,
    # evaluating the regex on every ballot.
    return df.withColumn(
        "congress", F.explode(F.slice(congresses_in(F.col("vote_id")), 1, 1))
    )


def roll_call_timeline(vote_meta: DataFrame) -> DataFrame:
    """Return ``vote_id``, ``date`` and an ordinal that orders roll calls by date, then by id."""
    return with_ordinals(vote_meta.select("vote_id", "date"), "date", "vote_id")


def filter_yea_nay(ballots: DataFrame) -> DataFrame:
    """Keep only Yea and Nay ballots."""
    return ballots.filter(is_yea_or_nay(F.col("position")))


def with_voter(ballots: DataFrame, legislators: DataFrame, *columns: str) -> DataFrame:
    """Inner join ballots to ``legislators``, adding the given legislator columns."""
    voters = legislators.select(F.col("id").alias("legislator_id"), *columns)
    return lookup_join(ballots, voters, "legislator_id", "inner", spread_by="vote_id")


def with_roll_call(
    ballots: DataFrame, roll_calls: DataFrame, *columns: str | Column
) -> DataFrame:
    """Inner join ballots to ``roll_calls`` to add ``columns``, without buffering the ballots."""
    lookup = roll_calls.select("vote_id", *columns)
    return lookup_join(ballots, lookup, "vote_id", "inner", may_sort=False)


def tally_ballots(ballots: DataFrame, *keys: str) -> DataFrame:
    """Compute ``yea``, ``nay``, ``present``, ``not_voting`` and ``ballot_count`` per ``keys``."""
    counts = (
        count_position(position).alias(name)
        for name, position in _TALLY_POSITIONS.items()
    )
    return ballots.groupBy(*keys).agg(*counts, F.count("*").alias("ballot_count"))


def with_tally(vote_meta: DataFrame, ballots: DataFrame) -> DataFrame:
    """Add ballot counts to every roll call, filling with zeros if it has no ballots."""
    joined = vote_meta.join(tally_ballots(ballots, "vote_id"), "vote_id", "left")
    return joined.fillna(0, [*_TALLY_POSITIONS, "ballot_count"])


def major_party_ballots(ballots: DataFrame, legislators: DataFrame) -> DataFrame:
    """Return the Yea and Nay ballots of the two major parties, with a ``party`` column."""
    major_party_members = legislators.filter(F.col("party").isin(*MAJOR_PARTIES))
    return with_voter(filter_yea_nay(ballots), major_party_members, "party")


def party_tally(ballots: DataFrame, legislators: DataFrame) -> DataFrame:
    """Count ``d_yea``, ``d_nay``, ``r_yea`` and ``r_nay`` per roll call with any such ballot."""
    counts = (
        F.count_if((F.col("party") == party) & (F.col("position") == position)).alias(
            f"{party}_{position}".lower()
        )
        for party in MAJOR_PARTIES
        for position in (YEA, NAY)
    )
    return major_party_ballots(ballots, legislators).groupBy("vote_id").agg(*counts)
