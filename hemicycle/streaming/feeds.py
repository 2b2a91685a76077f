"""Tables derived from roll calls and ballots. ``follow_*`` queries expect each record only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hemicycle.functions.identifiers import subject_key
from hemicycle.jobs.publish import enrich_from
from hemicycle.operators.joins import semi_join, lookup_join
from hemicycle.operators.merge import compute_changes, keep_latest_with_ties
from hemicycle.plans.tallies import tally_ballots
from hemicycle.plans.views import SUBJECT, latest_per_subject
from hemicycle.scratch import ScratchFolder
from hemicycle.sources.database import Database
from hemicycle.streaming.changes import (
    DerivedTable,
    Update,
    catch_up,
    read_for_roll_calls,
)
from hemicycle.streaming.runner import start
from hemicycle.tables import BALLOTS, ENRICHED_VOTE_META, VOTE_META, Table

LATEST_VOTES = Table(
    "latest_votes",
    {
        "vote_id": "string",
        SUBJECT: "string",
        "date": "timestamp_ntz",
        "result": "string",
    },
    key=("vote_id", SUBJECT),
    parted_by=SUBJECT,
)
ENRICHED_FEED = Table("enriched_feed", ENRICHED_VOTE_META.types, parted_by="vote_id")
_COUNT_COLUMNS = ("yea", "nay", "other")
LIVE_TALLIES = Table(
    "live_tallies",
    {"vote_id": "string", "chamber": "string", "result": "string"}
    | dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    key=("vote_id",),
    parted_by="vote_id",
)


def follow_latest_votes(
    roll_calls: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain the most recent roll calls per subject in ``latest_votes``, including ties."""

    def process_batch(batch: DataFrame, _) -> None:
        with ScratchFolder(database.spark) as scratch:
            incoming = scratch.stage(
                latest_per_subject(batch).select(LATEST_VOTES.columns)
            )
            existing = database.read_among(LATEST_VOTES, incoming, SUBJECT)
            candidates = incoming.unionByName(existing).distinct()
            latest = keep_latest_with_ties(
                candidates, SUBJECT, "date", spread_by="vote_id"
            )
            database.apply(
                LATEST_VOTES,
                compute_changes(
                    existing, latest, LATEST_VOTES.key, delete_missing=True
                ),
            )

    return start(roll_calls, database, LATEST_VOTES.name, process_batch, every)


def follow_enriched_roll_calls(
    roll_calls: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Append roll calls to ``enriched_feed``, with sponsor data as of processing time."""

    def process_batch(batch: DataFrame, tag: str) -> None:
        database.append(ENRICHED_FEED, enrich_from(database, batch), tag)

    return start(roll_calls, database, ENRICHED_FEED.name, process_batch, every)


def follow_tallies(
    roll_calls: DataFrame,
    ballots: DataFrame,
    database: Database,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_tallies`` from the roll call and ballot streams, in any arrival order.

    The streams are unioned instead of joined, so ballots need not wait for their roll call. Each
    batch adds its counts to the stored totals, and its tag prevents double-counting on replay.
    """

    def process_batch(batch: DataFrame, tag: str) -> None:
        with ScratchFolder(database.spark) as scratch:
            incoming = scratch.stage(_compute_partial_tallies(batch))
            existing = database.read_among(LIVE_TALLIES, incoming, "vote_id")
            database.upsert(
                LIVE_TALLIES, _merge_tallies(incoming.unionByName(existing)), tag
            )

    return start(
        _build_tally_events(roll_calls, ballots),
        database,
        LIVE_TALLIES.name,
        process_batch,
        every,
    )


def _build_tally_events(roll_calls: DataFrame, ballots: DataFrame) -> DataFrame:
    return roll_calls.select("vote_id", "chamber", "result").unionByName(
        ballots.select("vote_id", "position"), allowMissingColumns=True
    )


def _compute_partial_tallies(events: DataFrame) -> DataFrame:
    is_ballot = F.isnull("chamber")
    other_count = F.when(is_ballot, F.col("ballot_count") - F.col("yea") - F.col("nay"))
    counts = tally_ballots(events, "vote_id", "chamber", "result")
    return counts.withColumn("other", other_count).select(LIVE_TALLIES.columns)


def _merge_tallies(partial_tallies: DataFrame) -> DataFrame:
    return partial_tallies.groupBy("vote_id").agg(
        *(F.max(name).alias(name) for name in ("chamber", "result")),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
    )


def _refresh_latest_votes(update: Update) -> None:
    """Recompute the latest roll calls per subject from the changed and existing rows.

    A subject's full history is rescanned only if one of its latest roll calls was updated or deleted.
    """
    source = update.source
    database = update.database
    vote_ids = update.roll_calls()
    if vote_ids is None:
        latest = latest_per_subject(source.read(VOTE_META))
        return update.store(LATEST_VOTES, database.read(LATEST_VOTES), latest)

    def with_subject(roll_calls: DataFrame) -> DataFrame:
        subject = subject_key(F.col("bill_id"), F.col("nomination_title"))
        return roll_calls.withColumn(SUBJECT, subject).select(LATEST_VOTES.columns)

    candidates = update.stage(
        with_subject(read_for_roll_calls(source, VOTE_META, vote_ids))
    )
    affected = candidates.union(with_subject(update.changed[VOTE_META]))
    existing = update.stage(database.read_among(LATEST_VOTES, affected, SUBJECT))
    stale_subjects = update.stage(
        semi_join(existing, vote_ids, "vote_id").select(SUBJECT).distinct()
    )
    if not stale_subjects.isEmpty():
        history = with_subject(source.read(VOTE_META))
        candidates = candidates.union(
            lookup_join(history, stale_subjects, SUBJECT, "inner", spread_by="vote_id")
        )
    candidates = candidates.unionByName(existing.join(vote_ids, "vote_id", "left_anti"))
    candidates = update.stage(candidates.dropDuplicates(list(LATEST_VOTES.key)))
    latest = keep_latest_with_ties(candidates, SUBJECT, "date", spread_by="vote_id")
    update.store(LATEST_VOTES, existing, latest)


def _refresh_feed(update: Update) -> None:
    vote_ids = update.roll_calls()
    enriched = enrich_from(
        update.source, read_for_roll_calls(update.source, VOTE_META, vote_ids)
    )
    if vote_ids is None:
        update.database.replace(ENRICHED_FEED, enriched)
    elif read_for_roll_calls(update.database, ENRICHED_FEED, vote_ids).isEmpty():
        update.database.append(ENRICHED_FEED, enriched)
    else:
        update.database.renew(ENRICHED_FEED, vote_ids, enriched)


def _refresh_tallies(update: Update) -> None:
    vote_ids = update.roll_calls()
    events = _build_tally_events(
        *(
            read_for_roll_calls(update.source, table, vote_ids)
            for table in (VOTE_META, BALLOTS)
        )
    )
    existing = read_for_roll_calls(update.database, LIVE_TALLIES, vote_ids)
    update.store(
        LIVE_TALLIES, existing, _merge_tallies(_compute_partial_tallies(events))
    )


def stream_latest_votes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update ``latest_votes`` from the roll calls in ``data_dir``, and return it."""
    derived = DerivedTable(LATEST_VOTES, (VOTE_META,), _refresh_latest_votes)
    return catch_up(derived, follow_latest_votes, spark, data_dir, location)


def stream_enriched_roll_calls(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update ``enriched_feed`` from the roll calls in ``data_dir``, and return it."""
    derived = DerivedTable(ENRICHED_FEED, (VOTE_META,), _refresh_feed)
    return catch_up(derived, follow_enriched_roll_calls, spark, data_dir, location)


def stream_live_tallies(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update ``live_tallies`` from the roll calls and ballots in ``data_dir``, and return it."""
    derived = DerivedTable(LIVE_TALLIES, (VOTE_META, BALLOTS), _refresh_tallies)
    return catch_up(derived, follow_tallies, spark, data_dir, location)
