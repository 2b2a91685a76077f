"""Recompute the stored positions from the original responses, without reading the vote files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.functions.votes import (
    NAY,
    NOT_VOTING,
    RESPONSE_TO_POSITION,
    PRESENT,
    YEA,
    normalize_position,
)
from hemicycle.jobs.publish import refresh_published_views
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.merge import BEFORE, CHANGE, UPDATE
from hemicycle.scratch import stage
from hemicycle.sources.database import Database, Location
from hemicycle.tables import BALLOTS, VOTE_META

# The loaders' mapping, extended with the verdicts of Senate impeachment trials.
REVISED_MAPPING = RESPONSE_TO_POSITION | {"Guilty": YEA, "Not Guilty": NAY}

_RESPONSE = "original_position"


def remap_positions(
    spark: SparkSession,
    data_dir: str,
    location: Location = None,
    mapping: dict = REVISED_MAPPING,
) -> DataFrame:
    """Remap every stored ballot's position using ``mapping``, and normalize leadership races.

    In a leadership race, the unmapped candidate with the most ballots counts as Yea, the runner-up
    as Nay and all others as Present. Returns each response of each roll call from the updated
    table, with its position, its ``ballot_count`` and how many of those ballots ``changed``. The
    table is updated in a single write, and the job is idempotent.
    """
    database = Database.for_writing(spark, location, data_dir)
    counts = database.read(BALLOTS).groupBy("vote_id", _RESPONSE, "position").count()
    expected = with_expected_positions(counts, database.read(VOTE_META), mapping)
    mismatched = expected.filter("position <> due").groupBy("vote_id", _RESPONSE, "due")
    entry = F.struct(_RESPONSE, F.struct("due", "changed"))
    # Aggregate to one row per roll call so the ballots' bucket column is the only join key.
    fixes = mismatched.agg(F.sum("count").alias("changed")).groupBy("vote_id")
    fixes = stage(fixes.agg(F.map_from_entries(F.collect_list(entry)).alias("fixes")))

    fix = F.try_element_at("fixes", _RESPONSE)
    ballots = database.read_among(BALLOTS, fixes, "vote_id")
    ballots = lookup_join(ballots, fixes, "vote_id", may_sort=False)
    stored = F.struct("position", _RESPONSE)
    update = {CHANGE: F.lit(UPDATE), BEFORE: stored, "position": fix["due"]}
    database.apply(
        BALLOTS, ballots.filter(F.col("position") != fix["due"]).withColumns(update)
    )
    refresh_published_views(database)

    updated = database.read(BALLOTS).groupBy("vote_id", _RESPONSE, "position")
    updated = lookup_join(
        updated.agg(F.count("*").alias("ballot_count")), fixes, "vote_id"
    )
    return updated.withColumn("changed", F.zeroifnull(fix["changed"])).drop("fixes")


def with_expected_positions(
    counts: DataFrame, vote_meta: DataFrame, mapping: dict
) -> DataFrame:
    """Add the expected position, as ``due``, to the ballot counts by roll call and response."""
    response = F.col(_RESPONSE)
    races = vote_meta.filter("category = 'leadership'").select(
        "vote_id", F.lit(True).alias("race")
    )
    is_known_response = response.isin(*mapping, YEA, NAY, PRESENT, NOT_VOTING)
    response_total = F.sum("count").over(Window.partitionBy("vote_id", _RESPONSE))
    with_totals = lookup_join(counts, races, "vote_id").withColumns(
        {"runs": F.isnotnull("race") & ~is_known_response, "support": response_total}
    )
    rank_window = Window.partitionBy("vote_id", "runs").orderBy(
        F.desc("support"), response
    )
    rank = F.dense_rank().over(rank_window)
    position_by_rank = F.when(rank == 1, YEA).when(rank == 2, NAY).otherwise(PRESENT)
    expected = F.when(F.col("runs"), position_by_rank).otherwise(
        normalize_position(response, mapping)
    )
    return with_totals.select(*counts.columns, expected.alias("due"))
