"""Explicit schemas and strict parsing for the downloaded JSON documents."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSON_SCHEMA = """struct<
    id: struct<bioguide: string, lis: string>,
    name: struct<official_full: string, first: string, last: string>,
    terms: array<map<string, string>>>"""

SESSION_SCHEMA = """struct<
    congress: string, chamber: string, session: string, party: string,
    start_date: string, end_date: string>"""

BILL_SCHEMA = """struct<
    bill_id: string, bill_type: string, number: string, congress: string,
    official_title: string, short_title: string, sponsor: struct<bioguide_id: string>,
    status: string, status_at: string, amendments: array<struct<amendment_id: string>>>"""

AMENDMENT_SCHEMA = """struct<
    amendment_id: string, amends_bill: struct<bill_id: string>,
    sponsor: struct<bioguide_id: string>, chamber: string, purpose: string, congress: string>"""

VOTE_SCHEMA = """struct<
    vote_id: string, number: string, congress: string, chamber: string, date: string,
    result_text: string, category: string,
    bill: struct<type: string, number: string, congress: string>,
    amendment: struct<type: string, number: string>, nomination: struct<title: string>,
    votes: map<string, array<struct<id: string>>>>"""

# The vote schema without individual voters. Only checks that "votes" is an object.
VOTE_HEADER_SCHEMA = VOTE_SCHEMA.replace(
    "map<string, array<struct<id: string>>>", "struct<_: string>"
)

_END_SENTINEL = uuid.uuid4().hex


def parse_documents(df: DataFrame, schema: str) -> DataFrame:
    """Add ``is_json`` (``body`` is exactly one JSON value) and ``doc`` (parsed as ``schema``).

    A type mismatch nulls only the affected value: ``doc`` itself if the body is not an object, or
    a single array element. Numbers in string fields are cast to strings.

    Uses the variant parser because ``from_json`` tolerates some syntax errors and drops a whole
    array for one malformed element. Both ignore content after the first value, so the body is
    wrapped in an array whose second element must be a random sentinel.
    """
    envelope = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_json = F.try_variant_get("_envelope", "$[1]", "string").eqNullSafe(_END_SENTINEL)
    doc = F.when(is_json, F.try_variant_get("_envelope", "$[0]", schema))
    # The generator blocks predicate pushdown, which would parse the body again for each filter.
    parsed_df = df.withColumn("_envelope", F.explode(F.array(envelope)))
    result_struct = F.struct(is_json.alias("is_json"), doc.alias("doc"))
    return parsed_df.select(*df.columns, F.inline(F.array(result_struct)))
