"""Column expressions for cleaning document text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def whole_number(text: Column) -> Column:
    """Parse digits with an optional minus sign as an int; null on invalid input or overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))


def fold_ascii(text: Column) -> Column:
    """Lowercase A-Z and collapse ASCII whitespace, leaving other characters unchanged."""
    lowered = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.trim(F.regexp_replace(lowered, r"\s+", " "))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words of three or more Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), 0)
