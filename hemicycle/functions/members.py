"""Column expressions for roster members. Terms are maps, to distinguish missing keys from nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Party codes stored unchanged; all other parties map to OTHER_PARTY.
PARTY_CODES = ("D", "R", "I")
OTHER_PARTY = "-"
MAJOR_PARTIES = ("D", "R")


def final_term(terms: Column) -> Column:
    """Return the last term in the array, regardless of its dates."""
    return F.try_element_at(terms, F.lit(-1))


def party_code(party: Column) -> Column:
    """Map a party name to its one-letter code."""
    initial = F.substring(party, 1, 1)
    return F.when(initial.isin(*PARTY_CODES), initial).otherwise(OTHER_PARTY)


def caucus_code(term: Column) -> Column:
    """Return the first letter of the term's caucus, falling back to its party code."""
    return F.coalesce(F.substring(term["caucus"], 1, 1), party_code(term["party"]))


def display_name(name: Column) -> Column:
    """Return the official name, falling back to the non-null first and last names."""
    first, last = name["first"], name["last"]
    fallback_name = F.when(
        first.isNotNull() | last.isNotNull(), F.concat_ws(" ", first, last)
    )
    return F.coalesce(F.nullif(name["official_full"], F.lit("")), fallback_name)


def member_key(ids: Column, term: Column) -> Column:
    """Return the member id used on ballots: LIS for senators, Bioguide otherwise."""
    return F.when(term["type"] == "sen", ids["lis"]).otherwise(ids["bioguide"])


def district_label(term: Column) -> Column:
    """Return the term's district, or ``N/A`` if the key is missing. An explicit null stays null."""
    return F.when(F.map_contains_key(term, "district"), term["district"]).otherwise(
        "N/A"
    )


def is_blank(term: Column, field: str) -> Column:
    """Return whether the field is present but null or empty."""
    return F.map_contains_key(term, field) & (F.coalesce(term[field], F.lit("")) == "")
