"""Date and time expressions. Timestamps are stored as ``timestamp_ntz`` in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_ZONE = "Z|([+-])([01][0-9]|2[0-3])(?::?([0-5][0-9]))?"
# Reject year 0: Spark accepts it, but neither Python nor PostgreSQL can represent it.
_ISO_8601 = rf"\A(?!0000)({_DATE}\z|{_DATE}[T ]{_TIME})(?:{_ZONE})?\z"


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse ISO 8601 text to UTC; null if invalid. Time defaults to midnight and offset to UTC."""
    local_time, sign, hours, minutes = (
        F.regexp_extract(text, _ISO_8601, n) for n in (1, 2, 3, 4)
    )
    offset = F.lpad(hours, 2, "0").cast("int") * 60 + F.lpad(minutes, 2, "0").cast(
        "int"
    )
    minutes_to_utc = F.when(sign == "-", 1).otherwise(-1) * offset
    return local_time.try_cast("timestamp_ntz") + F.make_dt_interval(
        mins=minutes_to_utc
    )


def is_date_shaped(text: Column) -> Column:
    """Return whether the text matches YYYY-MM-DD, without checking that the date is valid."""
    return text.rlike(rf"\A{_DATE}\z")


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date; null if invalid."""
    return F.when(is_date_shaped(text) & text.rlike(_ISO_8601), text.try_cast("date"))


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_literal("1970-01-01")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the floor of the seconds from ``start`` to ``end``."""
    return F.floor(seconds_between(start, end)).cast("bigint")


# Avoid date_format: it converts through the session time zone and shifts times in a DST gap.
def format_month(timestamp: Column) -> Column:
    """Format a timestamp as year and month, e.g. ``2025-03``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp to second precision, e.g. ``2025-03-09 14:05:00``."""
    return F.substring(timestamp.cast("string"), 1, 19)
