"""Table definitions: schemas, primary keys and foreign keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemicycle.functions.identifiers import OTHER_PARTITION, congress_part


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must occur in a unique column of another table."""

    column: str
    parent: Table
    parent_column: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Columns are non-nullable unless listed in ``optional``."""

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Extra string columns that an imported table may have. Load jobs never read or write them.
    imported: tuple[str, ...] = ()
    # The key column used to partition by congress, and the function that extracts the congress.
    parted_by: str | None = None
    part_of: Callable[[Column], Column] = congress_part
    # Whether each partition is bucketed by the first key column, and sorted by the key.
    bucketed: bool = False

    def part(self) -> Column:
        """Return the expression for a row's partition value."""
        return (
            self.part_of(F.col(self.parted_by))
            if self.parted_by
            else F.lit(OTHER_PARTITION)
        )

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [self.key, *((column,) for column in self.also_unique)]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())

    @property
    def imported_schema(self) -> str:
        return self.schema + "".join(f", {column} string" for column in self.imported)


LEGISLATORS = Table(
    "legislators",
    {
        "bioguide_id": "string",
        "lis_id": "string",
        "id": "string",
        "name": "string",
        "term_type": "string",
        "state": "string",
        "district": "string",
        "party": "string",
        "url": "string",
        "address": "string",
        "phone": "string",
        "caucus": "string",
    },
    key=("id",),
    optional=("lis_id", "url", "address", "phone"),
    also_unique=("bioguide_id",),
)

BILLS = Table(
    "bills",
    {
        "bill_id": "string",
        "bill_type": "string",
        "bill_number": "string",
        "title": "string",
        "short_title": "string",
        "sponsor_id": "string",
        "status": "string",
        "status_at": "timestamp_ntz",
        "congress": "string",
        "source_filename": "string",
    },
    key=("bill_id",),
    optional=("short_title", "sponsor_id"),
    foreign_keys=(ForeignKey("sponsor_id", LEGISLATORS, "bioguide_id"),),
    parted_by="bill_id",
)

AMENDMENTS = Table(
    "amendments",
    {
        "amendment_id": "string",
        "bill_id": "string",
        "sponsor_id": "string",
        "chamber": "string",
        "purpose": "string",
        "congress": "string",
        "source_filename": "string",
    },
    key=("amendment_id",),
    optional=("bill_id", "sponsor_id", "purpose"),
    foreign_keys=(
        ForeignKey("bill_id", BILLS, "bill_id"),
        ForeignKey("sponsor_id", LEGISLATORS, "bioguide_id"),
    ),
    parted_by="amendment_id",
)

# bill_id is not a foreign key: a roll call may reference a bill that was never downloaded.
VOTE_META = Table(
    "vote_meta",
    {
        "vote_number": "int",
        "vote_id": "string",
        "bill_id": "string",
        "chamber": "string",
        "date": "timestamp_ntz",
        "result": "string",
        "category": "string",
        "nomination_title": "string",
        "amendment_id": "string",
        "source_filename": "string",
    },
    key=("vote_id",),
    optional=("bill_id", "nomination_title", "amendment_id"),
    foreign_keys=(ForeignKey("amendment_id", AMENDMENTS, "amendment_id"),),
    parted_by="vote_id",
    bucketed=True,
)

BALLOTS = Table(
    "ballots",
    {
        "vote_id": "string",
        "legislator_id": "string",
        "position": "string",
        "original_position": "string",
    },
    key=("vote_id", "legislator_id"),
    foreign_keys=(
        ForeignKey("vote_id", VOTE_META, "vote_id"),
        ForeignKey("legislator_id", LEGISLATORS, "id"),
    ),
    imported=("bill_id",),
    parted_by="vote_id",
    bucketed=True,
)

CHAMBER_SESSIONS = Table(
    "chamber_sessions",
    {
        "congress": "string",
        "chamber": "string",
        "session": "int",
        "party": "string",
        "start_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
    },
    key=("congress", "chamber", "session"),
    optional=("end_date",),
)

SITE_META = Table(
    "site_meta", {"last_update": "timestamp_ntz", "tz": "string"}, key=("last_update",)
)

# In dependency order: parent tables come before their children.
DATA_TABLES = (LEGISLATORS, BILLS, AMENDMENTS, VOTE_META, BALLOTS, CHAMBER_SESSIONS)
ALL_TABLES = (*DATA_TABLES, SITE_META)

# Two tables have aliases for compatibility with existing SQL.
TABLES_BY_NAME = {table.name: table for table in ALL_TABLES}
TABLES_BY_NAME |= {"votes": BALLOTS, "congress": CHAMBER_SESSIONS}

# Schemas used to materialize the two views.
LATEST_VOTE_IDS = Table(
    "latest_vote_ids",
    {
        column: dtype
        for column, dtype in VOTE_META.types.items()
        if column != "amendment_id"
    }
    | {"unique_matching_field": "string"},
    key=VOTE_META.key,
    optional=("bill_id", "nomination_title"),
)
ENRICHED_VOTE_META = Table(
    "enriched_vote_meta",
    VOTE_META.types | {"sponsor_name": "string", "sponsor_party": "string"},
    optional=(*VOTE_META.optional, "sponsor_name", "sponsor_party"),
)


REJECT_COLUMNS = ["table_name", "path", "record_key", "reason"]


def quarantine_of(table: Table) -> Table:
    """Return the quarantine table for ``table``. Rejected ballots keep all columns for retries."""
    payload_columns = table.columns if table is BALLOTS else []
    types = dict.fromkeys(REJECT_COLUMNS + payload_columns, "string")
    return Table(
        f"{table.name}_rejects", types, optional=("record_key", *payload_columns)
    )


def group_by_dependency_level(tables: Sequence[Table]) -> list[list[Table]]:
    """Group tables that can be loaded concurrently, with parent tables in earlier groups."""

    def get_depth(table: Table) -> int:
        return max((get_depth(fk.parent) + 1 for fk in table.foreign_keys), default=0)

    return [
        list(group) for _, group in groupby(sorted(tables, key=get_depth), get_depth)
    ]
