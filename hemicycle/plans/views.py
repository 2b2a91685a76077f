"""The two published views: the latest roll calls per subject, and roll calls with sponsors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.identifiers import NOMINATION_KEY_LENGTH, subject_key
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.merge import keep_latest_with_ties
from hemicycle.operators.periods import OPEN_END
from hemicycle.plans.sessions import with_sessions
from hemicycle.tables import VOTE_META

SUBJECT = "unique_matching_field"

# Vote categories attributed to the chamber's majority party.
MAJORITY_CATEGORIES = ("nomination", "leadership", "quorum", "procedural")

# Spark SQL definitions of both views, for the catalog. Names in braces are table placeholders.
VIEW_STATEMENTS = {
    "latest_vote_ids": f"""
        SELECT * EXCEPT (amendment_id, place)
        FROM (
            SELECT *, rank() OVER (PARTITION BY {SUBJECT} ORDER BY date DESC) AS place
            FROM (
                SELECT *, coalesce(bill_id, left(nomination_title, {NOMINATION_KEY_LENGTH}))
                    AS {SUBJECT}
                FROM {{vote_meta}}
            )
        )
        WHERE place = 1 AND {SUBJECT} IS NOT NULL""",
    "enriched_vote_meta": f"""
        SELECT vote.*, member.name AS sponsor_name,
            CASE
                WHEN vote.amendment_id IS NOT NULL
                    THEN if(measure.sponsor_id IS NULL, held.party, member.party)
                WHEN category IN {MAJORITY_CATEGORIES} THEN held.party
                WHEN category = 'cloture' AND nomination_title IS NOT NULL THEN held.party
                ELSE member.party
            END AS sponsor_party
        FROM {{vote_meta}} AS vote
        LEFT JOIN (
            SELECT false AS is_amendment, bill_id AS id, sponsor_id FROM {{bills}}
            UNION ALL SELECT true, amendment_id, sponsor_id FROM {{amendments}}
        ) AS measure ON is_amendment = (vote.amendment_id IS NOT NULL)
            AND measure.id = coalesce(vote.amendment_id, vote.bill_id)
        LEFT JOIN {{legislators}} AS member ON member.bioguide_id = measure.sponsor_id
        LEFT JOIN {{chamber_sessions}} AS held ON held.chamber = vote.chamber
            AND date BETWEEN start_date AND coalesce(end_date, TIMESTAMP_NTZ '{OPEN_END}')
        ORDER BY vote.chamber, vote_number, vote_id""",
}


def latest_per_subject(
    vote_meta: DataFrame, key_length: int = NOMINATION_KEY_LENGTH
) -> DataFrame:
    """Return the latest roll calls for each bill or nomination, including ties.

    The subject key ignores the roll call's chamber, category and congress. Nominations whose titles
    share their first ``key_length`` characters are treated as one subject.
    """
    subject = subject_key(F.col("bill_id"), F.col("nomination_title"), key_length)
    roll_calls = vote_meta.drop("amendment_id").withColumn(SUBJECT, subject)
    return keep_latest_with_ties(roll_calls, SUBJECT, "date", spread_by="vote_id")


def with_measure(
    roll_calls: DataFrame, bills: DataFrame, amendments: DataFrame
) -> DataFrame:
    """Join each roll call to its amendment if it references one, otherwise to its bill.

    ``bills`` and ``amendments`` must have the same columns apart from their ids. They are unioned
    for a single join, so the roll calls are shuffled at most once.
    """
    join_keys = ["_is_amendment", "_measure_id"]

    def as_measures(df: DataFrame, id_column: str) -> DataFrame:
        flagged = df.withColumn("_is_amendment", F.lit(id_column == "amendment_id"))
        return flagged.withColumnRenamed(id_column, "_measure_id")

    measures = as_measures(bills, "bill_id").unionByName(
        as_measures(amendments, "amendment_id")
    )
    keyed_roll_calls = roll_calls.withColumns(
        {
            "_is_amendment": F.isnotnull("amendment_id"),
            "_measure_id": F.coalesce("amendment_id", "bill_id"),
        }
    )
    return lookup_join(keyed_roll_calls, measures, join_keys, spread_by="vote_id").drop(
        *join_keys
    )


def with_sponsor_id(
    roll_calls: DataFrame, bills: DataFrame, amendments: DataFrame
) -> DataFrame:
    """Add ``sponsor_id``. An amendment without one does not fall back to the bill's sponsor."""
    return with_measure(
        roll_calls,
        bills.select("bill_id", "sponsor_id"),
        amendments.select("amendment_id", "sponsor_id"),
    )


def with_sponsor(df: DataFrame, legislators: DataFrame, *, spread_by: str) -> DataFrame:
    """Add ``sponsor_name`` and ``sponsor_party`` by joining ``legislators`` on ``sponsor_id``."""
    sponsors = legislators.select(
        F.col("bioguide_id").alias("sponsor_id"),
        F.col("name").alias("sponsor_name"),
        F.col("party").alias("sponsor_party"),
    )
    return lookup_join(df, sponsors, "sponsor_id", spread_by=spread_by)


def is_majority_business() -> Column:
    """Return whether a roll call is attributed to the majority party instead of the sponsor's."""
    category = F.col("category")
    is_nomination_cloture = (category == "cloture") & F.isnotnull("nomination_title")
    return F.when(F.isnotnull("amendment_id"), F.isnull("sponsor_id")).otherwise(
        category.isin(*MAJORITY_CATEGORIES) | is_nomination_cloture
    )


def enrich_roll_calls(
    vote_meta: DataFrame,
    bills: DataFrame,
    amendments: DataFrame,
    legislators: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Add ``sponsor_name`` and ``sponsor_party`` to every roll call.

    A roll call that matches several sessions appears once per session.
    """
    with_sponsor_ids = with_sponsor_id(vote_meta, bills, amendments)
    enriched = with_sponsor(with_sponsor_ids, legislators, spread_by="vote_id")
    party = F.when(is_majority_business(), F.col("session_party")).otherwise(
        F.col("sponsor_party")
    )
    return with_sessions(enriched, sessions).select(
        *VOTE_META.columns, "sponsor_name", party.alias("sponsor_party")
    )
