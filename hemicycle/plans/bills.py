"""Build the ``bills`` table from bill files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.paths import is_loaded
from hemicycle.functions.times import parse_timestamp
from hemicycle.operators.constraints import require_parent, require_unique
from hemicycle.plans.verdicts import project_documents
from hemicycle.sources.documents import BILL_SCHEMA, parse_documents
from hemicycle.tables import BILLS


def bill_documents(files: DataFrame) -> DataFrame:
    """Parse each JSON file into a row with the table's columns and ``amendment_ids``, newest first.

    Files that will not be loaded are kept, as votes may still reference their amendments by ordinal.
    """
    parsed = parse_documents(files.filter(F.col("path").endswith(".json")), BILL_SCHEMA)
    columns = {
        "bill_id": F.col("doc.bill_id"),
        "bill_type": F.col("doc.bill_type"),
        "bill_number": F.col("doc.number"),
        "title": F.col("doc.official_title"),
        "short_title": F.col("doc.short_title"),
        "sponsor_id": F.col("doc.sponsor.bioguide_id"),
        "status": F.col("doc.status"),
        "status_at": parse_timestamp(F.col("doc.status_at")),
        "congress": F.col("doc.congress"),
        "amendment_ids": F.col("doc.amendments.amendment_id"),
    }
    return project_documents(parsed, BILLS, ["sponsor"], columns)


def validate_bills(documents: DataFrame, legislators: DataFrame) -> DataFrame:
    """Validate each bill file the loader reads. Files that share an ID are all rejected."""
    bills = documents.filter(is_loaded(F.col("source_filename"), "bill"))
    bills = require_parent(
        bills, "sponsor_id", legislators, "bioguide_id", spread_by="source_filename"
    )
    return require_unique(bills, BILLS.unique_keys, spread_by="source_filename")


def amendment_ordinals(documents: DataFrame) -> DataFrame:
    """Return ``bill_path``, ``ordinal`` and ``amendment_id`` for every listed amendment.

    Ordinal 1 is the oldest amendment, at the end of the list, and 0 is an alias for the newest.
    Exploding a long list distributes it across tasks instead of copying it to every vote on the bill.
    """
    ids_by_ordinal = F.concat(
        F.slice("amendment_ids", 1, 1), F.reverse("amendment_ids")
    )
    return documents.select(
        F.col("source_filename").alias("bill_path"),
        F.posexplode(ids_by_ordinal).alias("ordinal", "amendment_id"),
    )
