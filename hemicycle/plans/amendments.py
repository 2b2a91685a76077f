"""Build the ``amendments`` table from amendment files, with placeholders for missing files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.paths import amendment_path, is_loaded
from hemicycle.operators.constraints import accepted_rows, require_parent
from hemicycle.operators.merge import keep_last
from hemicycle.plans.legislators import PLACEHOLDER_ID
from hemicycle.plans.verdicts import project_documents
from hemicycle.sources.documents import AMENDMENT_SCHEMA, parse_documents
from hemicycle.tables import AMENDMENTS

# Sentinel values that downstream consumers use to identify placeholder rows.
PLACEHOLDER_PURPOSE = "[PLACEHOLDER] Amendment datafile not yet downloaded."
PLACEHOLDER_SOURCE = "na"


def is_placeholder() -> Column:
    """Check whether an ``amendments`` row is a placeholder for a missing file."""
    return F.col("source_filename") == PLACEHOLDER_SOURCE


def amendment_documents(files: DataFrame) -> DataFrame:
    """Parse each amendment file the loader reads into one row with the table's columns."""
    parsed = parse_documents(
        files.filter(is_loaded(F.col("path"), "amendment")), AMENDMENT_SCHEMA
    )
    columns = {
        "amendment_id": F.col("doc.amendment_id"),
        "bill_id": F.col("doc.amends_bill.bill_id"),
        "sponsor_id": F.col("doc.sponsor.bioguide_id"),
        "chamber": F.col("doc.chamber"),
        "purpose": F.col("doc.purpose"),
        "congress": F.col("doc.congress"),
    }
    return project_documents(parsed, AMENDMENTS, ["amends_bill", "sponsor"], columns)


def validate_amendments(
    documents: DataFrame, bills: DataFrame, legislators: DataFrame
) -> DataFrame:
    """Add rejections for documents that reference an unknown bill or sponsor."""
    validated = require_parent(
        documents, "bill_id", bills, "bill_id", spread_by="source_filename"
    )
    return require_parent(
        validated, "sponsor_id", legislators, "bioguide_id", spread_by="source_filename"
    )


def amendments_without_file(votes: DataFrame, amendment_files: DataFrame) -> DataFrame:
    """Return amendments that are referenced by a vote but have no file at the expected path.

    ``votes`` holds resolved vote documents. For each amendment, the bill and congress come from the
    vote whose path sorts last.
    """
    amendment_votes = votes.filter(F.col("amendment_id").isNotNull())
    referenced = keep_last(amendment_votes, ["amendment_id"], ["source_filename"])
    has_file = amendment_path(F.col("amendment_id")) == F.col("path")
    missing = referenced.join(amendment_files.select("path"), has_file, "left_anti")
    return missing.select("amendment_id", "bill_id", "congress")


def placeholder_rows(
    missing: DataFrame, amendments: DataFrame, bills: DataFrame
) -> DataFrame:
    """Build placeholders for ``missing`` amendments so that roll calls referencing them can load.

    Skips any that would overwrite a real row in ``amendments`` or violate the table's constraints.
    """
    real_ids = amendments.filter(~is_placeholder()).select("amendment_id")
    candidates = missing.filter(F.col("congress").isNotNull()).join(
        real_ids, "amendment_id", "left_anti"
    )
    valid = accepted_rows(
        require_parent(
            candidates, "bill_id", bills, "bill_id", spread_by="amendment_id"
        )
    )
    placeholder_values = {
        "sponsor_id": F.lit(PLACEHOLDER_ID),
        "chamber": F.substring("amendment_id", 1, 1),
        "purpose": F.lit(PLACEHOLDER_PURPOSE),
        "source_filename": F.lit(PLACEHOLDER_SOURCE),
    }
    return valid.withColumns(placeholder_values).select(AMENDMENTS.columns)
