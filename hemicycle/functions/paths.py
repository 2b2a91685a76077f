"""Directory layout of the source data. Paths are relative to its root and case-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemicycle.functions.identifiers import OTHER_PARTITION

# Path pattern for each loader. Only amendments may have a non-numeric top-level directory.
LOADED_PATHS = {
    "bill": r"(?s)\A[0-9]+/bills/.*\.json\z",
    "amendment": r"\A[^/]+/amendments/[^/]+/[^/]+/data\.json\z",
    "vote": r"\A[0-9]+/votes/[^/]+/[^/]+/data\.json\z",
}
_COUNTED_VOTE_PATH = r"(?s)\A[0-9]+/votes/(.*/)?data\.json\z"
_AMENDMENT_ID = r"\A([sh]amdt)([0-9]+)-([0-9]+)\z"


def is_loaded(path: Column, doc_type: str) -> Column:
    """Return whether the loader for ``doc_type`` (bill, amendment or vote) reads this path."""
    return path.rlike(LOADED_PATHS[doc_type])


def is_counted_vote(path: Column) -> Column:
    """Return whether the path is a vote document at any depth, so checks catch misplaced files."""
    return path.rlike(_COUNTED_VOTE_PATH)


def congress_folder(path: Column) -> Column:
    """Return the top-level directory name if it is all digits, otherwise null."""
    return F.nullif(F.regexp_extract(path, r"\A([0-9]+)/", 1), F.lit(""))


def folder_part(path: Column) -> Column:
    """Return a path's partition: its congress (below 10,000) or ``OTHER_PARTITION``."""
    congress = F.regexp_extract(path, r"\A([0-9]{1,4})/", 1)
    return F.coalesce(congress.try_cast("int"), F.lit(OTHER_PARTITION))


def bill_path(congress: Column, bill: Column) -> Column:
    """Build the path of a ``{type, number}`` bill in a congress; null if any component is null."""
    folder = F.concat(bill["type"], F.lit("/"), bill["type"], bill["number"])
    return F.concat(congress, F.lit("/bills/"), folder, F.lit("/data.json"))


def amendment_path(amendment_id: Column) -> Column:
    """Build the path of an amendment document; null if the id format is not recognized."""
    path = F.regexp_replace(
        amendment_id, _AMENDMENT_ID, "$3/amendments/$1/$1$2/data.json"
    )
    return F.when(amendment_id.rlike(_AMENDMENT_ID), path)
