"""Build the ``vote_meta`` table from vote files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.identifiers import compose_amendment_id, compose_bill_id
from hemicycle.functions.paths import bill_path, is_loaded
from hemicycle.functions.text import strip, whole_number
from hemicycle.functions.times import parse_timestamp
from hemicycle.operators.constraints import require_parent
from hemicycle.operators.joins import lookup_join
from hemicycle.plans.verdicts import project_documents
from hemicycle.sources.documents import VOTE_SCHEMA, VOTE_HEADER_SCHEMA, parse_documents
from hemicycle.tables import VOTE_META

# The amendment type that is numbered per bill instead of per congress.
ORDINAL_TYPE = "h-bill"


def vote_documents(files: DataFrame, with_voters: bool = True) -> DataFrame:
    """Parse each loadable vote file into one row, keeping its voters nested in ``votes``.

    If the file identifies its amendment by ordinal, ``amendment_id`` is null until
    :func:`resolve_amendments` runs. ``entries`` counts the elements of all lists in ``votes``,
    and ``strays`` counts those that are not JSON objects.
    """
    files = files.filter(is_loaded(F.col("path"), "vote"))
    parsed = parse_documents(files, VOTE_SCHEMA if with_voters else VOTE_HEADER_SCHEMA)
    congress = F.col("doc.congress")
    bill = F.col("doc.bill")
    amendment_type = F.col("doc.amendment.type")
    amendment_number = F.col("doc.amendment.number")
    columns = {
        "vote_number": whole_number(F.col("doc.number")),
        "vote_id": F.col("doc.vote_id"),
        "bill_id": compose_bill_id(bill),
        "chamber": F.col("doc.chamber"),
        "date": parse_timestamp(F.col("doc.date")),
        "result": F.col("doc.result_text"),
        "category": strip(F.col("doc.category")),
        "nomination_title": F.col("doc.nomination.title"),
        "congress": congress,
        "amendment_type": amendment_type,
        "amendment_id": compose_amendment_id(
            amendment_type, amendment_number, congress
        ),
        "bill_path": F.when(amendment_type == ORDINAL_TYPE, bill_path(congress, bill)),
        "ordinal": F.when(
            amendment_type == ORDINAL_TYPE, whole_number(amendment_number)
        ),
    }
    if with_voters:
        votes = F.col("doc.votes")
        entries = F.flatten(F.array_compact(F.map_values(votes)))
        columns |= {
            "votes": votes,
            "response_order": _response_order(entries["id"], F.col("body")),
            "entries": F.array_size(entries),
            "strays": F.array_size(F.filter(entries, lambda entry: entry.isNull())),
        }
    return project_documents(parsed, VOTE_META, ["votes"], columns)


def _response_order(voter_ids: Column, body: Column) -> Column:
    """Return the response keys in source order if the file has duplicate voters, else null.

    Parsing sorts JSON object keys. The original order only matters for deduplicating a voter's
    entries, so only files with duplicates are parsed a second time.
    """
    has_duplicates = F.size(F.array_distinct(voter_ids)) < F.size(voter_ids)
    return F.when(
        has_duplicates, F.json_object_keys(F.get_json_object(body, "$.votes"))
    )


def resolve_amendments(documents: DataFrame, ordinals: DataFrame) -> DataFrame:
    """Resolve amendment ordinals to ``amendment_id`` and drop the nested ``votes`` column.

    ``ordinals`` comes from :func:`hemicycle.plans.bills.amendment_ordinals`.
    """
    headers = documents.drop("votes")
    lookup = ordinals.withColumnRenamed("amendment_id", "listed_id")
    joined = lookup_join(
        headers, lookup, ["bill_path", "ordinal"], spread_by="source_filename"
    )
    resolved = joined.withColumn(
        "amendment_id", F.coalesce("amendment_id", "listed_id")
    )
    return resolved.drop("bill_path", "ordinal", "listed_id")


def validate_roll_calls(roll_calls: DataFrame, amendments: DataFrame) -> DataFrame:
    """Reject roll calls whose ``amendment_id`` matches no stored or placeholder amendment."""
    return require_parent(
        roll_calls,
        "amendment_id",
        amendments,
        "amendment_id",
        spread_by="source_filename",
    )
