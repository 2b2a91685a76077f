"""Integer sets as bitmaps of 64-bit words, allowing partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS_PER_WORD = 64


def word_index(number: Column) -> Column:
    """Return the bitmap word index of a non-negative integer."""
    return F.shiftright(number, 6)


def bitmap_agg(number: Column, condition: Column) -> Column:
    """Aggregate rows with the same word index, setting each number's bit if ``condition`` holds."""
    return F.bit_or(
        F.when(condition, _shift_left(1, number % BITS_PER_WORD)).otherwise(0)
    )


def count_set_bits_below(bits: Column, index: Column) -> Column:
    """Count the set bits at positions below ``index``."""
    return F.bit_count(bits.bitwiseAND(F.bitwise_not(_shift_left(-1, index))))


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(value).cast("bigint"), num_bits.cast("int")
    )
