"""Attendance reports. Roll calls with no ballot from a member are excluded for that member."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.functions.bitmaps import (
    BITS_PER_WORD,
    bitmap_agg,
    count_set_bits_below,
    word_index,
)
from hemicycle.functions.votes import NOT_VOTING
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.sequences import ORDINAL, running_sum, with_running
from hemicycle.operators.sizing import num_tasks_for_rows
from hemicycle.plans.tallies import (
    roll_call_timeline,
    tally_ballots,
    with_congress,
    with_roll_call,
)
from hemicycle.scratch import stage
from hemicycle.sources.database import Database
from hemicycle.tables import BALLOTS, LEGISLATORS, VOTE_META


def member_attendance(spark: SparkSession, location: str) -> DataFrame:
    """Rank members by their share of missed votes in each congress and chamber."""
    database = Database.open(spark, location)
    group_keys = ["congress", "chamber"]
    roll_calls = with_congress(database.read(VOTE_META))
    ballots = with_roll_call(database.read(BALLOTS), roll_calls, *group_keys)
    names = database.read(LEGISLATORS).select(
        F.col("id").alias("legislator_id"), "name"
    )
    tallies = tally_ballots(ballots, *group_keys, "legislator_id").join(
        names, "legislator_id", "left"
    )
    share = F.col("not_voting") / F.col("ballot_count")
    return tallies.select(
        *group_keys,
        "legislator_id",
        "name",
        "ballot_count",
        F.col("not_voting").alias("missed"),
        share.alias("missed_share"),
        F.rank()
        .over(Window.partitionBy(*group_keys).orderBy(share.desc()))
        .alias("missed_rank"),
    )


def rolling_attendance(spark: SparkSession, location: str) -> DataFrame:
    """Compute each member's trailing 30-day share of missed votes for each day with a ballot."""
    database = Database.open(spark, location)
    vote_day = F.to_date("date").alias("vote_day")
    ballots = with_roll_call(database.read(BALLOTS), database.read(VOTE_META), vote_day)
    daily_tallies = tally_ballots(ballots, "legislator_id", "vote_day")
    member_window = Window.partitionBy("legislator_id").orderBy(F.unix_date("vote_day"))
    window_30d = member_window.rangeBetween(-29, 0)
    return daily_tallies.select(
        "legislator_id",
        "vote_day",
        F.sum("ballot_count").over(window_30d).alias("ballots_30d"),
        F.sum("not_voting").over(window_30d).alias("missed_30d"),
    ).withColumn("missed_share", F.col("missed_30d") / F.col("ballots_30d"))


def absence_streaks(
    spark: SparkSession, location: str, min_length: int = 3
) -> DataFrame:
    """Find every streak of at least ``min_length`` consecutive missed votes by a member.

    Roll calls are numbered chronologically, and a member's ballots in each block of 64 are
    aggregated into two bitmaps, in tasks of bounded size. Absences are then grouped by the number
    of votes the member attended before them (gaps and islands), which avoids sorting individual
    ballots.
    """
    database = Database.open(spark, location)
    timeline = roll_call_timeline(database.read(VOTE_META))
    ordinal = F.col(ORDINAL)
    is_absent = F.col("position") == NOT_VOTING
    bitmaps = stage(
        with_roll_call(database.read(BALLOTS), timeline, ORDINAL)
        .withColumn("word", word_index(ordinal))
        .repartition(num_tasks_for_rows(spark, database.read(BALLOTS).count()), "word")
        .groupBy("legislator_id", F.col("word").alias(ORDINAL))
        .agg(
            bitmap_agg(ordinal, is_absent).alias("absent"),
            bitmap_agg(ordinal, ~is_absent).alias("attended"),
        )
    )
    attended, bit = F.col("attended"), F.col("bit")
    cumulative = with_running(
        bitmaps, ["legislator_id"], {"so_far": running_sum(F.bit_count(attended))}
    )
    attended_before = (
        F.col("so_far") - F.bit_count(attended) + count_set_bits_below(attended, bit)
    )
    streaks = (
        cumulative.filter(F.col("absent") != 0)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(BITS_PER_WORD - 1))))
        .filter(F.getbit("absent", bit) == 1)
        .groupBy("legislator_id", attended_before)
        .agg(
            F.min(ordinal * BITS_PER_WORD + bit).alias("first"),
            F.max(ordinal * BITS_PER_WORD + bit).alias("last"),
            F.count("*").alias("missed"),
        )
        .filter(F.col("missed") >= min_length)
    )
    for bound in ("first", "last"):
        streaks = lookup_join(
            streaks, timeline.toDF(f"{bound}_vote_id", f"{bound}_date", bound), bound
        )
    return streaks.select(
        "legislator_id",
        "first_vote_id",
        "last_vote_id",
        "first_date",
        "last_date",
        "missed",
    )
