"""A stored copy of ``enriched_vote_meta`` that is kept by deltas, and its change feed.

A changed member leads to the bills and amendments that they sponsor, a changed measure to the roll
calls on it, and a changed session to those in its old or new period. Changes to columns that the
view does not read cancel out before those joins. Only the roll calls found are enriched again.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hemicycle.jobs.load import load_amendments, load_legislators, load_sessions
from hemicycle.jobs.publish import enrich_from
from hemicycle.jobs.update import incremental_refresh
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.merge import DELTA, sum_deltas
from hemicycle.operators.periods import lookup_periods
from hemicycle.operators.sizing import num_tasks_for_rows
from hemicycle.plans.views import enrich_roll_calls
from hemicycle.sources.database import Database
from hemicycle.streaming.changes import (
    DerivedTable,
    Update,
    follow_changes,
    read_for_roll_calls,
)
from hemicycle.tables import (
    AMENDMENTS,
    BILLS,
    CHAMBER_SESSIONS,
    ENRICHED_VOTE_META,
    LEGISLATORS,
    VOTE_META,
    Table,
)

ENRICHED_VOTES = Table("enriched_votes", ENRICHED_VOTE_META.types, parted_by="vote_id")
ENRICHED_CHANGES = Table(
    "enriched_changes",
    {"batch": "string", "stage": "string"} | ENRICHED_VOTES.types | {DELTA: "bigint"},
)

# The columns of each table that the view reads.
_SOURCE_COLUMNS = {
    VOTE_META: VOTE_META.columns,
    BILLS: ["bill_id", "sponsor_id"],
    AMENDMENTS: ["amendment_id", "sponsor_id"],
    LEGISLATORS: ["bioguide_id", "name", "party"],
    CHAMBER_SESSIONS: ["chamber", "party", "start_date", "end_date"],
}
_STAGES = {
    "amendments": load_amendments,
    "download": incremental_refresh,
    "sessions": load_sessions,
    "members": load_legislators,
}


def maintain_enriched_votes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load a download in four stages, keep ``enriched_votes`` current, and return its change feed.

    The stages are amendments, the full download, sessions and members. The feed contains each row
    whose count changed in a stage, with the difference in ``delta``. An update retracts the old
    values and inserts the new ones. The initial snapshot plus all deltas equals the final snapshot.
    """
    database = Database.for_writing(spark, location, data_dir)
    follow_enriched_votes(database).awaitTermination()
    for stage, load in _STAGES.items():
        load(spark, data_dir, database)
        follow_enriched_votes(database, stage).awaitTermination()
    return database.read(ENRICHED_CHANGES).drop("batch")


def follow_enriched_votes(
    database: Database, stage: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Sync ``enriched_votes`` with its source tables, labeling change feed rows with ``stage``."""

    def refresh(update: Update) -> None:
        if not database.last_write(ENRICHED_VOTES):
            return database.replace(
                ENRICHED_VOTES, enrich_from(database, database.read(VOTE_META))
            )
        # Write the feed first and derive the table from it, so they stay consistent on replay.
        labels = {"batch": F.lit(update.tag), "stage": F.lit(stage).cast("string")}
        database.append(
            ENRICHED_CHANGES, _compute_deltas(update).withColumns(labels), update.tag
        )
        deltas = database.read(ENRICHED_CHANGES).filter(F.col("batch") == update.tag)
        existing = database.read_among(ENRICHED_VOTES, deltas, "vote_id").withColumn(
            DELTA, F.lit(1)
        )
        row_counts = _compute_net_changes(
            existing, deltas.select(existing.columns), deltas.count()
        )
        copies = F.explode(F.array_repeat(F.lit(0), F.col(DELTA).cast("int")))
        database.renew(
            ENRICHED_VOTES, deltas, row_counts.select("*", copies), update.tag
        )

    return follow_changes(
        database,
        database,
        DerivedTable(ENRICHED_VOTES, (*_SOURCE_COLUMNS,), refresh),
        every,
    )


def affected_roll_calls(update: Update) -> DataFrame:
    """Return the ``vote_id`` of every roll call whose enriched rows the update may affect."""
    read = update.source.read
    roll_calls = update.source.read(VOTE_META)
    changed = {
        table: sum_deltas(df, *_SOURCE_COLUMNS[table])
        for table, df in update.changed.items()
    }
    affected_dfs = [changed[VOTE_META]] if VOTE_META in changed else []
    sponsor_ids = None
    if LEGISLATORS in changed:
        sponsor_ids = changed[LEGISLATORS].select(
            F.col("bioguide_id").alias("sponsor_id")
        )
        sponsor_ids = update.stage(sponsor_ids.distinct())
    bill_votes = roll_calls.filter(F.isnull("amendment_id"))
    for table, votes in ((AMENDMENTS, roll_calls), (BILLS, bill_votes)):
        (join_key,), measure_dfs = table.key, (
            [changed[table]] if table in changed else []
        )
        if sponsor_ids is not None:
            measure_dfs.append(
                lookup_join(
                    read(table), sponsor_ids, "sponsor_id", "inner", spread_by=join_key
                )
            )
        if measure_dfs:
            measure_ids = update.stage(_union_distinct(measure_dfs, join_key))
            affected_dfs.append(
                lookup_join(votes, measure_ids, join_key, "inner", spread_by="vote_id")
            )
    if CHAMBER_SESSIONS in changed:
        periods = update.stage(changed[CHAMBER_SESSIONS])
        join_options = {
            "at": "date",
            "start": "start_date",
            "end": "end_date",
            "spread_by": "vote_id",
        }
        affected_dfs.append(
            lookup_periods(roll_calls, periods, "chamber", how="inner", **join_options)
        )
    return update.stage(_union_distinct(affected_dfs, "vote_id"))


def _compute_deltas(update: Update) -> DataFrame:
    source = update.source
    vote_ids = None if update.changed is None else affected_roll_calls(update)
    roll_calls = update.stage(read_for_roll_calls(source, VOTE_META, vote_ids))
    measure_dfs = (
        source.read_among(table, roll_calls, *table.key)
        for table in (BILLS, AMENDMENTS)
    )
    dimension_dfs = map(source.read, (LEGISLATORS, CHAMBER_SESSIONS))
    desired = enrich_roll_calls(roll_calls, *measure_dfs, *dimension_dfs).withColumn(
        DELTA, F.lit(1)
    )
    existing = read_for_roll_calls(
        update.database, ENRICHED_VOTES, vote_ids
    ).withColumn(DELTA, F.lit(-1))
    return _compute_net_changes(
        existing, desired, (roll_calls if vote_ids is None else vote_ids).count()
    )


def _compute_net_changes(
    existing: DataFrame, incoming: DataFrame, rows_per_input: int
) -> DataFrame:
    """Sum the deltas of two DataFrames of about ``rows_per_input`` enriched rows each.

    Partitions are sized by row count. Each input has few duplicates, so partial aggregation before
    the shuffle would hold a task's entire input in memory.
    """
    num_partitions = num_tasks_for_rows(existing.sparkSession, 2 * rows_per_input)
    return sum_deltas(
        existing.unionByName(incoming).repartition(num_partitions, "vote_id"),
        *ENRICHED_VOTES.columns
    )


def _union_distinct(dfs: list[DataFrame], column: str) -> DataFrame:
    return reduce(DataFrame.union, (df.select(column) for df in dfs)).distinct()
