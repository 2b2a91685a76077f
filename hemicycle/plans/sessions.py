"""Build ``chamber_sessions`` from the session list and join roll calls to their sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.times import parse_timestamp
from hemicycle.operators.constraints import (
    MISSING_VALUE,
    reject_where,
    require_unique,
    require_values,
)
from hemicycle.operators.periods import lookup_periods
from hemicycle.sources.download import SESSIONS_FILE
from hemicycle.tables import CHAMBER_SESSIONS


def validate_sessions(entries: DataFrame) -> DataFrame:
    """Parse dates and validate each entry. Overlapping or reversed date ranges are allowed."""
    sessions = entries.withColumns(
        {
            "has_end": F.col("end_date").isNotNull(),
            "start_date": parse_timestamp(F.col("start_date")),
            "end_date": parse_timestamp(F.col("end_date")),
            "source_filename": F.lit(SESSIONS_FILE),
        }
    )
    sessions = require_values(sessions, CHAMBER_SESSIONS.required)
    sessions = reject_where(
        sessions, F.col("has_end") & F.col("end_date").isNull(), MISSING_VALUE
    )
    return require_unique(
        sessions, CHAMBER_SESSIONS.unique_keys, spread_by="start_date"
    )


def with_sessions(
    roll_calls: DataFrame, sessions: DataFrame, how: str = "left"
) -> DataFrame:
    """Range join roll calls to their chamber's sessions by date, with one row per match.

    Adds ``session_congress``, ``session`` and ``session_party``. Bounds are inclusive, so a roll
    call at the instant one session ends and the next starts matches both.
    """
    periods = sessions.withColumnsRenamed(
        {"congress": "session_congress", "party": "session_party"}
    )
    range_args = {"at": "date", "start": "start_date", "end": "end_date"}
    joined = lookup_periods(
        roll_calls, periods, "chamber", **range_args, spread_by="vote_id", how=how
    )
    return joined.drop("start_date", "end_date")
