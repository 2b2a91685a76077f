"""Data quality audits for issues in the stored tables that row count checks cannot detect."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.functions.identifiers import subject_key
from hemicycle.functions.paths import is_counted_vote, is_loaded
from hemicycle.functions.votes import NAY, NOT_VOTING, PRESENT, YEA, carried
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.sequences import ORDINAL, with_previous
from hemicycle.plans.amendments import is_placeholder
from hemicycle.plans.sessions import with_sessions
from hemicycle.plans.tallies import (
    filter_yea_nay,
    tally_ballots,
    with_congress,
    with_tally,
)
from hemicycle.scratch import stage
from hemicycle.sources.database import Database
from hemicycle.sources.documents import parse_documents
from hemicycle.sources.download import open_download
from hemicycle.tables import (
    ALL_TABLES,
    AMENDMENTS,
    BALLOTS,
    BILLS,
    CHAMBER_SESSIONS,
    VOTE_META,
    Table,
)

SIMPLE_MAJORITY_CATEGORIES = ("passage", "amendment", "nomination")


def download_backlog(spark: SparkSession, location: str) -> DataFrame:
    """List bills and amendments to download: those referenced by roll calls but not stored."""
    database = Database.open(spark, location)
    vote_meta = database.read(VOTE_META)

    def find_missing(kind: str, stored: DataFrame) -> DataFrame:
        key = f"{kind}_id"
        referenced = (
            vote_meta.filter(F.isnotnull(key))
            .groupBy(key)
            .agg(
                F.count("*").alias("roll_calls"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )
        )
        missing = referenced.join(stored, key, "left_anti").withColumnRenamed(
            key, "missing_id"
        )
        return missing.select(F.lit(kind).alias("kind"), "*")

    real_amendments = database.read(AMENDMENTS).filter(~is_placeholder())
    return find_missing("bill", database.read(BILLS)).union(
        find_missing("amendment", real_amendments)
    )


def constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows that violate each table constraint, since Parquet does not enforce any.

    Run this on tables that were imported instead of loaded by this pipeline.
    """
    database = Database.open(spark, location)

    def count_violations(table: Table) -> Iterator[tuple[str, DataFrame]]:
        df = database.read(table)
        incomplete = df.filter(F.greatest(*map(F.isnull, table.required)))
        yield "not null", incomplete.groupBy().count()
        for key in table.unique_keys:
            key_counts = database.read_in_buckets(table).groupBy(*key).count()
            yield f"unique {', '.join(key)}", key_counts.filter(F.col("count") > 1)
        for key in table.foreign_keys:
            referenced = df.groupBy(key.column).count().dropna()
            parent_keys = database.read(key.parent).select(
                F.col(key.parent_column).alias(key.column)
            )
            yield f"foreign key {key.column}", referenced.join(
                parent_keys, key.column, "left_anti"
            )

    totals = (
        counts.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(constraint_name).alias("constraint_name"),
            F.zeroifnull(F.sum("count")).alias("violations"),
        )
        for table in ALL_TABLES
        for constraint_name, counts in count_violations(table)
    )
    return reduce(DataFrame.union, totals)


def vote_reconciliation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Explain a failed count check by listing roll calls whose rows and files are not one-to-one.

    ``finding`` is ``no_file``, ``misplaced`` if no loader reads any of its files, ``not_stored`` or
    ``several_files``. Files without a readable id are listed by ``refresh_rejects`` instead.
    """
    path = F.col("path")
    file_count = F.zeroifnull("file_count")
    files = open_download(spark, data_dir).files("vote").filter(is_counted_vote(path))
    files_per_vote = (
        parse_documents(files, "struct<vote_id: string>")
        .groupBy(F.col("doc.vote_id").alias("vote_id"))
        .agg(
            F.count("*").alias("file_count"),
            F.bool_or(is_loaded(path, "vote")).alias("is_read"),
        )
    )
    vote_meta = Database.open(spark, location or data_dir).read(VOTE_META)
    finding = (
        F.when(file_count == 0, "no_file")
        .when(~F.col("is_read"), "misplaced")
        .when(F.isnull("date"), "not_stored")
        .when(file_count > 1, "several_files")
    )
    joined = files_per_vote.join(vote_meta, "vote_id", "full").withColumn(
        "finding", finding
    )
    return joined.select("vote_id", file_count.alias("file_count"), "finding").dropna()


def unmapped_responses(spark: SparkSession, location: str) -> DataFrame:
    """List responses outside the four standard positions, as candidates for the mapping."""
    ballots = Database.open(spark, location).read(BALLOTS)
    return (
        ballots.filter(~F.col("position").isin(YEA, NAY, PRESENT, NOT_VOTING))
        .groupBy("original_position")
        .agg(
            F.count("*").alias("ballot_count"),
            F.count_distinct("vote_id").alias("roll_calls"),
            F.min("vote_id").alias("example_vote_id"),
        )
    )


def session_match_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find roll calls that match no session or multiple sessions.

    During enrichment, the former get no session party and the latter produce duplicate rows.
    """
    database = Database.open(spark, location)
    matches = with_sessions(database.read(VOTE_META), database.read(CHAMBER_SESSIONS))
    session_count = F.count("session_party")
    parties = F.array_join(F.sort_array(F.collect_set("session_party")), ",")
    audit = matches.groupBy("vote_id", "chamber", "date").agg(
        session_count.alias("session_count"),
        F.when(session_count > 0, parties).alias("parties"),
    )
    return audit.filter(F.col("session_count") != 1)


def nomination_key_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Find subject keys shared by several nominees and count those the latest-vote view omits."""
    vote_meta = Database.open(spark, location).read(VOTE_META)
    key = subject_key(F.col("bill_id"), F.col("nomination_title")).alias("subject_key")
    titles = (
        vote_meta.filter(F.isnull("bill_id") & F.isnotnull("nomination_title"))
        .groupBy(key, "nomination_title")
        .agg(F.count("*").alias("roll_calls"), F.max("date").alias("last_date"))
    )
    by_last_date = titles.groupBy("subject_key", "last_date").agg(
        F.count("*").alias("titles"), F.sum("roll_calls").alias("roll_calls")
    )
    subjects = by_last_date.groupBy("subject_key").agg(
        F.sum("titles").alias("title_count"),
        F.sum("roll_calls").alias("roll_calls"),
        F.max("last_date").alias("latest_date"),
        (F.sum("titles") - F.max_by("titles", "last_date")).alias("hidden_titles"),
    )
    return subjects.filter(F.col("title_count") > 1)


def ballot_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Find roll calls with no ballots or under 90% of the median for their congress and chamber."""
    database = Database.open(spark, location)
    group_keys = ["congress", "chamber"]
    roll_calls = with_tally(
        with_congress(database.read(VOTE_META)), database.read(BALLOTS)
    )
    roll_calls = stage(roll_calls.select("vote_id", *group_keys, "ballot_count"))

    # Compute the exact lower median from a histogram with at most one row per seat.
    window = Window.partitionBy(*group_keys)
    cumulative_count = F.sum("count").over(window.orderBy("ballot_count"))
    in_upper_half = 2 * cumulative_count >= F.sum("count").over(window)
    histogram = (
        roll_calls.groupBy(*group_keys, "ballot_count")
        .count()
        .withColumn("upper", in_upper_half)
    )
    medians = (
        histogram.filter("upper")
        .groupBy(*group_keys)
        .agg(F.min("ballot_count").alias("usual_count"))
    )

    ballot_count = F.col("ballot_count")
    joined = lookup_join(roll_calls, medians, group_keys, spread_by="vote_id")
    return joined.filter(
        (ballot_count == 0) | (10 * ballot_count < 9 * F.col("usual_count"))
    )


def vote_number_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find the ranges of vote numbers missing from each chamber's yearly sequence."""
    vote_meta = Database.open(spark, location).read(VOTE_META)
    number = F.col("vote_number")
    period = F.substr("vote_id", F.instr("vote_id", "-") + 1).alias("period")
    valid_votes = vote_meta.filter(F.col("vote_id").contains("-") & (number >= 1))
    distinct_numbers = valid_votes.select("chamber", period, number).distinct()
    ordered = distinct_numbers.withColumn(ORDINAL, number)
    lagged = with_previous(ordered, ["chamber", "period"], ["vote_number"])
    previous_number = F.zeroifnull("previous.vote_number")
    return lagged.filter(number - previous_number > 1).select(
        "chamber",
        "period",
        (previous_number + 1).alias("first_missing"),
        (number - 1).alias("last_missing"),
        (number - previous_number - 1).cast("bigint").alias("missing_count"),
    )


def result_tally_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find simple-majority roll calls whose recorded result contradicts their ballot counts."""
    database = Database.open(spark, location)
    is_simple_majority = F.col("category").isin(*SIMPLE_MAJORITY_CATEGORIES)
    tallies = tally_ballots(filter_yea_nay(database.read(BALLOTS)), "vote_id")
    joined = (
        database.read(VOTE_META).filter(is_simple_majority).join(tallies, "vote_id")
    )
    yea, nay = F.col("yea"), F.col("nay")
    is_mismatch = F.when(carried(F.col("result")), yea < nay).otherwise(yea > nay)
    return joined.filter(is_mismatch).select(
        "vote_id", "category", "result", "yea", "nay"
    )
