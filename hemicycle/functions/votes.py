"""Column expressions for ballot positions and roll-call results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

YEA = "Yea"
NAY = "Nay"
PRESENT = "Present"
NOT_VOTING = "Not Voting"
CHAMBERS = ("h", "s")
PASSAGE_CATEGORIES = ("passage", "passage-suspension")

# Maps raw responses to normalized positions. The surnames come from a Speaker election.
RESPONSE_TO_POSITION = {
    "Aye": "Yea",
    "No": "Nay",
    "Emmer": "Present",
    "Johnson (LA)": "Yea",
    "Jeffries": "Nay",
}


def normalize_position(
    response: Column, mapping: dict[str, str] = RESPONSE_TO_POSITION
) -> Column:
    """Map a raw response to its normalized position, leaving unmapped responses unchanged."""
    position = response
    for raw, normalized in mapping.items():
        position = F.when(response == raw, normalized).otherwise(position)
    return position


def is_yea_or_nay(position: Column) -> Column:
    """Return whether the position is Yea or Nay."""
    return position.isin(YEA, NAY)


def count_position(position: str) -> Column:
    """Count the ballots in a group that exactly match ``position``."""
    return F.count_if(F.col("position") == position)


def majority_side(yea_count: Column, nay_count: Column) -> Column:
    """Return the side with more ballots, or null on a tie."""
    return F.when(yea_count > nay_count, YEA).when(nay_count > yea_count, NAY)


def rice_index(yea_count: Column, nay_count: Column) -> Column:
    """Compute the Rice index, from 0 (even split) to 1 (unanimous); null with no ballots."""
    return F.try_divide(F.abs(yea_count - nay_count), yea_count + nay_count)


def carried(result: Column) -> Column:
    """Return whether the result text indicates that the vote passed."""
    return (
        result.contains("Passed")
        | result.contains("Agreed to")
        | result.contains("Confirmed")
    )
