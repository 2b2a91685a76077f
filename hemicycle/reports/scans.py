"""Source documents as parsed by the loaders, for tracing a stored row back to its file.

A scan returns one row per file that its loader reads. ``reason`` is set if file-level validation
fails; checks against other files and against the database run later, during the load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.paths import is_loaded
from hemicycle.operators.constraints import REASON
from hemicycle.plans.amendments import amendment_documents
from hemicycle.plans.ballots import unnest_voters
from hemicycle.plans.bills import bill_documents
from hemicycle.plans.roll_calls import vote_documents
from hemicycle.sources.download import open_download
from hemicycle.tables import AMENDMENTS, BALLOTS, BILLS, VOTE_META


def scan_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bill file into a ``bills`` row."""
    files = (
        open_download(spark, data_dir)
        .files("bill")
        .filter(is_loaded(F.col("path"), "bill"))
    )
    return bill_documents(files).select(*BILLS.columns, REASON)


def scan_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each amendment file into an ``amendments`` row."""
    documents = amendment_documents(open_download(spark, data_dir).files("amendment"))
    return documents.select(*AMENDMENTS.columns, REASON)


def scan_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse vote files into ``vote_meta`` rows; ``amendment_type`` replaces ``amendment_id``."""
    documents = vote_documents(
        open_download(spark, data_dir).files("vote"), with_voters=False
    )
    return documents.select(*VOTE_META.columns, "amendment_type", REASON).drop(
        "amendment_id"
    )


def unnest_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per voter entry in each vote file, including duplicates and unknown ids."""
    documents = vote_documents(open_download(spark, data_dir).files("vote"))
    voters = unnest_voters(documents, "vote_id", "source_filename")
    return voters.select(*BALLOTS.columns, "source_filename")
