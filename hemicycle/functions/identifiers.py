"""Ids for bills (``hr7-119``), amendments (``samdt12-119``) and votes (``h12-119.2025``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the title prefix used as a nomination's key.
NOMINATION_KEY_LENGTH = 10

# Fallback partition for ids that do not identify exactly one congress.
OTHER_PARTITION = 0

_CONGRESS_IN_VOTE_ID = r"-([0-9]+)\."
_SINGLE_CONGRESS_PATTERN = r"^[^-]*-([0-9]{1,4})(?:\.[^-]*)?$"


def compose_bill_id(bill: Column) -> Column:
    """Build a bill id from a ``{type, number, congress}`` struct; null if any field is null."""
    return F.concat(bill["type"], bill["number"], F.lit("-"), bill["congress"])


def compose_amendment_id(
    amendment_type: Column, number: Column, congress: Column
) -> Column:
    """Build an amendment id for types ``s`` and ``h`` (numbered per congress); null otherwise."""
    return F.when(
        amendment_type.isin("s", "h"),
        F.concat(amendment_type, F.lit("amdt"), number, F.lit("-"), congress),
    )


def congress_of(vote_id: Column) -> Column:
    """Extract the congress, the first number between ``-`` and ``.``; null if there is none."""
    return F.nullif(F.regexp_extract(vote_id, _CONGRESS_IN_VOTE_ID, 1), F.lit(""))


def congresses_in(vote_id: Column) -> Column:
    """Extract every distinct congress N that occurs as ``-N.``, in order of appearance."""
    return F.array_distinct(
        F.regexp_extract_all(vote_id, F.lit(_CONGRESS_IN_VOTE_ID), 1)
    )


def in_congress(vote_id: Column, congress: str) -> Column:
    """Return whether the id belongs to the given congress."""
    return vote_id.contains(f"-{congress}.")


def congress_part(identifier: Column) -> Column:
    """Return a vote or bill id's partition: its congress (below 10,000) or ``OTHER_PARTITION``."""
    congress = F.regexp_extract(identifier, _SINGLE_CONGRESS_PATTERN, 1)
    return F.coalesce(congress.try_cast("int"), F.lit(OTHER_PARTITION))


def subject_key(
    bill_id: Column,
    nomination_title: Column,
    prefix_length: int = NOMINATION_KEY_LENGTH,
) -> Column:
    """Return a roll call's subject key: its bill id, or else the nomination title prefix."""
    return F.coalesce(bill_id, F.substring(nomination_title, 1, prefix_length))
