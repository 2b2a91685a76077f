"""Data quality checks on the stored tables. A failed check logs a warning and never fails a run."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.plans import checks
from hemicycle.scratch import stage
from hemicycle.sources.database import Database
from hemicycle.sources.download import Download, open_download
from hemicycle.tables import CHAMBER_SESSIONS, LEGISLATORS, VOTE_META, Table

logger = logging.getLogger(__name__)

QUALITY_CHECKS = Table(
    "quality_checks",
    {
        "check_name": "string",
        "congress": "string",
        "expected": "bigint",
        "actual": "bigint",
        "passed": "boolean",
    },
    key=("check_name", "congress"),
    optional=("expected",),
)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    congresses: str = "",
) -> DataFrame:
    """Check the roster size and the roll call and session counts of each congress.

    ``congresses`` is a comma-separated list like ``118,119``. Entries that are not all digits are
    ignored. If no entries remain, every congress in the download is checked.
    """
    database = Database.open(spark, location or data_dir)
    return check_download(open_download(spark, data_dir), database, congresses)


def check_download(
    download: Download, database: Database, congresses: str = ""
) -> DataFrame:
    """Run all checks, log a warning for each failure, and return the results."""
    report = stage(run_checks(download, database, congresses))
    log_failed_checks(report)
    return report


def run_checks(
    download: Download, database: Database, congresses: str = ""
) -> DataFrame:
    """Return the results of all checks as one DataFrame."""
    requested = sorted(
        {entry for entry in congresses.split(",") if re.fullmatch("[0-9]+", entry)}
    )
    if requested:
        congress_df = database.spark.range(1).select(
            F.explode(F.lit(requested)).alias("congress")
        )
    else:
        congress_df = download.congresses()
    votes = checks.check_vote_counts(
        congress_df, download.files("vote"), database.read(VOTE_META)
    )
    sessions = checks.check_session_counts(congress_df, database.read(CHAMBER_SESSIONS))
    return (
        checks.check_roster_size(database.read(LEGISLATORS))
        .union(votes)
        .union(sessions)
    )


def log_failed_checks(report: DataFrame) -> None:
    """Log each failed check. There are at most two per congress, plus the roster check."""
    for check in report.filter(~F.col("passed")).toLocalIterator():
        expected = (
            checks.SESSIONS_PER_CONGRESS if check.expected is None else check.expected
        )
        message = "check %s failed for congress %s: expected %s, found %s"
        logger.warning(
            message, check.check_name, check.congress, expected, check.actual
        )
