"""Build the ``legislators`` table from the roster, using each recent member's final term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions import members
from hemicycle.functions.times import is_date_shaped, parse_date
from hemicycle.operators.constraints import (
    accepted_rows,
    reject_where,
    require_unique,
    require_values,
)
from hemicycle.sources.documents import PERSON_SCHEMA, parse_documents
from hemicycle.sources.download import ROSTER_FILE
from hemicycle.tables import LEGISLATORS

# Members whose final term ended before this year are excluded.
FIRST_YEAR = 2010
LEFT_BEFORE_FIRST_YEAR = f"left_before_{FIRST_YEAR}"

# Synthetic member used as the sponsor of placeholder amendments.
PLACEHOLDER_ID = "P000000"
PLACEHOLDER_MEMBER = {
    "bioguide_id": PLACEHOLDER_ID,
    "id": PLACEHOLDER_ID,
    "name": "Placeholder",
    "term_type": "rep",
    "state": "NA",
    "district": "N/A",
    "party": "I",
    "caucus": "-",
}


def parse_roster_entries(roster: DataFrame) -> DataFrame:
    """Parse each roster entry into the table's columns and apply row-level validation."""
    term = F.col("term")
    parsed = parse_documents(roster, PERSON_SCHEMA)
    entries = parsed.withColumn("term", members.final_term(F.col("doc.terms"))).select(
        "list_name",
        F.monotonically_increasing_id().alias("entry"),
        "term",
        F.col("doc.id.bioguide").alias("bioguide_id"),
        F.col("doc.id.lis").alias("lis_id"),
        members.member_key(F.col("doc.id"), term).alias("id"),
        members.display_name(F.col("doc.name")).alias("name"),
        term["type"].alias("term_type"),
        members.district_label(term).alias("district"),
        members.party_code(term["party"]).alias("party"),
        members.caucus_code(term).alias("caucus"),
        *(term[field].alias(field) for field in ("state", "url", "address", "phone")),
        F.lit(ROSTER_FILE).alias("source_filename"),
    )
    end_year = F.when(
        is_date_shaped(term["end"]), F.substring(term["end"], 1, 4).cast("int")
    )
    invalid_end_date = F.map_contains_key(term, "end") & end_year.isNull()
    invalid_party = members.is_blank(term, "party") | members.is_blank(term, "caucus")
    entries = reject_where(entries, term.isNull() | invalid_end_date, "malformed")
    entries = reject_where(
        entries, end_year.isNull() | (end_year < FIRST_YEAR), LEFT_BEFORE_FIRST_YEAR
    )
    entries = reject_where(entries, invalid_party, "bad_party")
    return require_values(entries, LEGISLATORS.required).drop("term")


def validate_roster_entries(entries: DataFrame) -> DataFrame:
    """Reject every entry that shares an id with another member or with the placeholder.

    ``entries`` is read several times and must be staged to keep its ``entry`` ids stable.
    """
    placeholder = placeholder_member(entries.sparkSession)
    combined = entries.unionByName(placeholder, allowMissingColumns=True)
    validated = require_unique(combined, LEGISLATORS.unique_keys, spread_by="entry")
    return validated.filter(F.isnotnull("entry"))


def legislator_rows(validated: DataFrame) -> DataFrame:
    """Return the accepted roster entries plus the placeholder member."""
    accepted = accepted_rows(validated).select(LEGISLATORS.columns)
    return accepted.unionByName(placeholder_member(validated.sparkSession))


def placeholder_member(spark: SparkSession) -> DataFrame:
    """Return the placeholder member as a single ``legislators`` row."""
    values = {column: PLACEHOLDER_MEMBER.get(column) for column in LEGISLATORS.columns}
    return spark.range(0, 1, numPartitions=1).select(
        *(F.lit(value).cast("string").alias(column) for column, value in values.items())
    )


def dated_terms(roster: DataFrame) -> DataFrame:
    """Return the distinct terms with valid dates for every ``bioguide_id`` in the roster."""
    terms = parse_documents(roster, PERSON_SCHEMA).select(
        F.col("doc.id.bioguide").alias("bioguide_id"),
        F.explode("doc.terms").alias("term"),
    )
    parsed_terms = terms.select(
        "bioguide_id",
        parse_date(F.col("term.start")).alias("start_date"),
        parse_date(F.col("term.end")).alias("end_date"),
        F.coalesce("term.type", F.lit("unknown")).alias("term_type"),
        F.coalesce("term.party", F.lit("unknown")).alias("party"),
    )
    return parsed_terms.dropna().distinct()
