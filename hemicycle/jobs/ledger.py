"""Audit ledger that reconciles record counts for full refreshes.

Counts are observed in the final stage of the refresh's existing writes, so they need no extra scan
and retried tasks are not double-counted. Each count is measured independently; deriving one from
the others would make the reconciliation meaningless.
"""

import logging
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hemicycle.functions.times import to_utc_ntz
from hemicycle.sources.database import Database
from hemicycle.tables import Table

logger = logging.getLogger(__name__)

OUTCOMES = ("filtered", "refused", "superseded", "loaded")
COUNTS = ("records_read", *OUTCOMES, "placeholders", "row_count")
REFRESH_LEDGER = Table(
    "refresh_ledger",
    {"run_id": "string", "recorded_at": "timestamp_ntz", "table_name": "string"}
    | dict.fromkeys(COUNTS, "bigint"),
    key=("run_id", "table_name"),
)


class Ledger:
    """Collects the record counts for one run and appends them to ``REFRESH_LEDGER``."""

    def __init__(self, database: Database, run_id: str):
        self._database, self._run_id = database, run_id
        self._observations: dict[Table, list[Observation]] = defaultdict(list)

    def watch(self, table: Table, rows: DataFrame, **counts: Column) -> DataFrame:
        """Return ``rows`` with an observation whose next write collects ``counts`` for ``table``.

        Each keyword is a name from ``COUNTS``, and its value is an aggregate expression.
        """
        observation = Observation()
        self._observations[table].append(observation)
        return rows.observe(
            observation, *(count.alias(name) for name, count in counts.items())
        )

    def has(self, table: Table) -> bool:
        """Return whether :meth:`record` was called with ``table`` as its last argument.

        Includes calls made by an interrupted attempt of the same run.
        """
        return self._database.has(REFRESH_LEDGER, f"{self._run_id}.{table.name}")

    def record(self, *tables: Table) -> None:
        """Append one ledger row per table. Call after all their observed DataFrames are written."""
        entries = F.array(*map(self._entry, tables))
        ledger_df = self._database.spark.range(0, 1, 1, 1).select(
            F.lit(self._run_id).alias("run_id"),
            to_utc_ntz(F.current_timestamp()).alias("recorded_at"),
            F.inline(entries),
        )
        self._database.append(
            REFRESH_LEDGER, ledger_df, f"{self._run_id}.{tables[-1].name}"
        )

    def _entry(self, table: Table) -> Column:
        counts = dict.fromkeys(COUNTS, 0)
        for observation in self._observations.pop(table):
            counts |= {name: count or 0 for name, count in observation.get.items()}
        if counts["records_read"] != sum(counts[outcome] for outcome in OUTCOMES):
            logger.warning("the ledger of %s does not balance: %s", table.name, counts)
        count_cols = (
            F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
        )
        return F.struct(F.lit(table.name).alias("table_name"), *count_cols)
