"""Reports on the progress of bills through the chambers.

Roll calls can be heavily skewed by bill, so no report sorts all of a bill's roll calls in one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.functions.identifiers import congress_of
from hemicycle.functions.times import (
    seconds_between,
    timestamp_literal,
    whole_seconds_between,
)
from hemicycle.functions.votes import PASSAGE_CATEGORIES, carried
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.periods import lookup_periods, with_period_count, trim_overlaps
from hemicycle.operators.sequences import (
    running_min,
    running_sum,
    with_ordinals,
    with_previous,
    with_running,
)
from hemicycle.plans.views import with_sponsor
from hemicycle.scratch import stage
from hemicycle.session import run_concurrently
from hemicycle.sources.database import IS_IMPORTED, Database
from hemicycle.tables import BALLOTS, BILLS, LEGISLATORS, VOTE_META

# Matches the ids of simple resolutions, which only need to pass one chamber.
SIMPLE_RESOLUTION_PATTERN = r"\A[hs]res"


def ballots_on_bills(database: Database) -> DataFrame:
    """Return the ballots associated with a bill, including ``bill_id``.

    Imported ballots use their own ``bill_id``, if any. Loaded ballots get it from their roll call.
    """
    ballots = database.read_with_imported(BALLOTS)
    bill_ids = database.read(VOTE_META).select("vote_id", "bill_id")
    loaded = (
        ballots.filter(~F.col(IS_IMPORTED)).drop("bill_id").join(bill_ids, "vote_id")
    )
    bill_ballots = (
        ballots.filter(IS_IMPORTED).unionByName(loaded).filter(F.isnotnull("bill_id"))
    )
    return bill_ballots.drop(IS_IMPORTED)


def bill_progress(spark: SparkSession, location: str) -> DataFrame:
    """Count bills at each legislative stage by congress, bill type and sponsor party."""
    database = Database.open(spark, location)
    bills = with_sponsor(
        database.read(BILLS), database.read(LEGISLATORS), spread_by="bill_id"
    )
    voted_bills = (
        database.read(VOTE_META)
        .select("bill_id", F.lit(True).alias("voted"))
        .distinct()
    )
    group_keys = ["congress", "bill_type", "sponsor_party"]
    stage_counts = (
        bills.fillna("unknown", ["sponsor_party"])
        .join(voted_bills, "bill_id", "left")
        .groupBy(*group_keys, F.substring_index("status", ":", 1).alias("stage"))
        .agg(F.count("*").alias("bill_count"), F.count("voted").alias("voted"))
    )
    group_total = F.sum("bill_count").over(Window.partitionBy(*group_keys))
    return stage_counts.withColumn("stage_share", F.col("bill_count") / group_total)


def bill_vote_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Sequence each bill's roll calls, with wait times and a running count of chamber changes."""
    sort_keys = ["date", "vote_id"]
    roll_calls = _roll_calls_on_bills(spark, location).select(
        "bill_id", *sort_keys, "chamber"
    )
    ordered = with_ordinals(roll_calls, "bill_id", *sort_keys)
    lagged = with_previous(ordered, ["bill_id"], [*sort_keys, "chamber"])
    chamber_changed = (F.col("chamber") != F.col("previous.chamber")).cast("int")
    running_totals = {
        "step": running_sum(F.lit(1)),
        "chamber_moves": running_sum(chamber_changed),
    }
    return with_running(lagged, ["bill_id"], running_totals).select(
        "vote_id",
        "bill_id",
        "step",
        F.col("previous.vote_id").alias("previous_vote_id"),
        whole_seconds_between(F.col("previous.date"), F.col("date")).alias(
            "wait_seconds"
        ),
        "chamber_moves",
    )


def second_chamber_wait(spark: SparkSession, location: str) -> DataFrame:
    """Compute the time from a bill passing one chamber to its next passage vote in another."""
    return _passages_with_next_vote(_roll_calls_on_bills(spark, location)).select(
        "vote_id",
        "bill_id",
        "chamber",
        F.col("next.vote_id").alias("next_vote_id"),
        F.col("next.result").alias("next_result"),
        whole_seconds_between(F.col("date"), F.col("next.date")).alias("wait_seconds"),
    )


def chamber_backlog(spark: SparkSession, location: str) -> DataFrame:
    """At each roll call, count the bills pending from another chamber and identify the oldest.

    Each wait interval is a row of :func:`second_chamber_wait` and applies only within the congress
    of its passage. Most are open-ended, so joining them directly to roll calls would be quadratic.
    Instead, overlaps are trimmed so that at any time a bill has at most one active interval and
    only one bill is the oldest.
    """
    chamber_keys = ["congress", "chamber"]
    congress = congress_of(F.col("vote_id"))
    roll_calls = Database.open(spark, location).read(VOTE_META)
    roll_calls = roll_calls.select(
        "vote_id", "chamber", "date", F.nvl(congress, F.lit(""))
    )
    roll_calls = roll_calls.toDF("vote_id", "chamber", "date", "congress")
    bicameral = _roll_calls_on_bills(spark, location).filter(
        ~F.col("bill_id").rlike(SIMPLE_RESOLUTION_PATTERN)
    )
    passages = _passages_with_next_vote(bicameral).select(
        "bill_id",
        F.col("vote_id").alias("passage"),
        F.col("chamber").alias("origin"),
        congress.alias("congress"),
        F.col("date").alias("waiting_since"),
        F.col("next.date").alias("end"),
    )
    chambers = stage(roll_calls.select(chamber_keys).distinct())
    is_other_chamber = F.expr("chamber <> origin")
    passages = stage(passages)
    intervals = lookup_join(
        passages,
        chambers,
        "congress",
        "inner",
        spread_by="passage",
        where=is_other_chamber,
    )

    def trim_intervals(*keys: str) -> DataFrame:
        tiebreakers = ["bill_id", "passage"]
        trimmed = trim_overlaps(
            intervals, keys, start="waiting_since", end="end", ties=tiebreakers
        )
        return stage(trimmed.drop("passage", "origin"))

    per_bill, oldest = run_concurrently(
        spark,
        lambda: trim_intervals(*chamber_keys, "bill_id"),
        lambda: trim_intervals(*chamber_keys),
    )
    range_args = {
        "at": "date",
        "start": "own_start",
        "end": "end",
        "spread_by": "vote_id",
    }
    with_oldest = lookup_periods(roll_calls, oldest, chamber_keys, **range_args).drop(
        "own_start", "end"
    )
    with_counts = with_period_count(
        stage(with_oldest), per_bill, chamber_keys, "waiting_bills", **range_args
    )
    backlog_columns = (
        "waiting_bills",
        "waiting_since",
        F.col("bill_id").alias("oldest_bill_id"),
    )
    return with_counts.select("vote_id", "chamber", "date", *backlog_columns)


def _passages_with_next_vote(roll_calls: DataFrame) -> DataFrame:
    """Match each successful passage vote to the bill's ``next`` passage vote in another chamber.

    This is a forward as-of join. Each passage is unioned with the bill's votes in other chambers,
    and a running minimum in descending date order finds the earliest vote that follows it.
    """
    is_passage_vote = F.col("category").isin(*PASSAGE_CATEGORIES)
    votes = roll_calls.filter(is_passage_vote)
    passage_columns = ["vote_id", "bill_id", "chamber", "date"]
    target_chamber = F.col("chamber").alias("venue")
    candidates = votes.select(
        "bill_id",
        target_chamber,
        "date",
        "vote_id",
        F.struct("date", "vote_id", "result").alias("offer"),
    )
    passages = lookup_join(
        votes.filter(carried(F.col("result"))).select(passage_columns),
        votes.select("bill_id", target_chamber).distinct(),
        "bill_id",
        spread_by="vote_id",
        where=F.col("venue") != F.col("chamber"),
    )
    # On equal dates, passages sort before candidates so they only match strictly later votes.
    sort_keys = [F.desc("date"), F.isnotnull("offer"), F.col("vote_id")]
    keys = ["bill_id", "venue"]
    combined = with_ordinals(
        passages.unionByName(candidates, allowMissingColumns=True), *keys, *sort_keys
    )
    with_next = with_running(combined, keys, {"next": running_min(F.col("offer"))})
    return (
        with_next.filter(F.isnull("offer"))
        .groupBy(passage_columns)
        .agg(F.min("next").alias("next"))
    )


def vote_series(spark: SparkSession, location: str, gap_minutes: int = 60) -> DataFrame:
    """Sessionize roll calls by bill and chamber; a gap over ``gap_minutes`` starts a new series.

    A series cannot break within a time bucket as wide as the gap, so roll calls are pre-aggregated
    into buckets. A bill's window partition is then bounded by its time span, regardless of how
    many roll calls it has.
    """
    gap_seconds = 60 * gap_minutes
    keys = ["bill_id", "chamber"]
    bucket = F.floor(
        whole_seconds_between(timestamp_literal("1970-01-01"), F.col("date"))
        / gap_seconds
    )
    roll_calls = _roll_calls_on_bills(spark, location).withColumn("bucket", bucket)
    date_bounds = [F.min("date").alias("first_date"), F.max("date").alias("last_date")]
    window = Window.partitionBy(*keys).orderBy("bucket")
    seconds_since_previous = seconds_between(
        F.lag("last_date").over(window), F.col("first_date")
    )
    series = (
        roll_calls.groupBy(*keys, "bucket")
        .agg(*date_bounds)
        .withColumn("breaks", seconds_since_previous > gap_seconds)
        .select(*keys, "bucket", F.count_if("breaks").over(window).alias("series"))
    )
    return (
        lookup_join(roll_calls, series, [*keys, "bucket"], spread_by="vote_id")
        .groupBy(*keys, "series")
        .agg(
            *date_bounds,
            F.count("*").alias("roll_calls"),
            F.count_distinct("amendment_id").alias("amendment_count"),
        )
        .drop("series")
    )


def _roll_calls_on_bills(spark: SparkSession, location: str) -> DataFrame:
    return Database.open(spark, location).read(VOTE_META).filter(F.isnotnull("bill_id"))
