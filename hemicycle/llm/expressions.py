"""Column expressions for text and arrays. All of them run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

_SCAN_CHUNK = 128


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenize(text: Column) -> Column:
    """Split text into an array of words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and per element inside an array function.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def indices(size: Column) -> Column:
    """Return an array of the integers in ``[0, size)``."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array())


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12).cast("double") + 0.5) * 2.0**-52


def window_hashes(hashes: Column, width: int) -> Column:
    """Compute a 64-bit hash of each sliding window of ``width`` elements.

    A non-empty array shorter than ``width`` is treated as a single window.
    """

    def hash_windows(items: Column) -> Column:
        num_windows = F.greatest(
            F.size(items) - (width - 1), F.least(F.size(items), F.lit(1))
        )
        return F.transform(
            indices(num_windows),
            lambda i: F.xxhash64(*(F.get(items, i + k) for k in range(width))),
        )

    return bind(hashes, hash_windows)


def scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan: like ``aggregate``, but return the state after each element.

    Appending to an array copies it, so states are accumulated in small chunks.
    """

    def append_state(states: Column, value: Column) -> Column:
        return F.concat(
            states, F.array(bind(_last(states), lambda state: merge(state, value)))
        )

    def scan_in_chunks(items: Column) -> Column:
        def append_chunk(chunks: Column, offset: Column) -> Column:
            chunk = F.slice(items, offset + 1, _SCAN_CHUNK)
            states = F.aggregate(chunk, F.array(_last(_last(chunks))), append_state)
            return F.concat(chunks, F.array(F.slice(states, 2, _SCAN_CHUNK)))

        offsets = F.sequence(F.lit(0), F.size(items), F.lit(_SCAN_CHUNK))
        chunks = F.aggregate(offsets, F.array(F.array(initial)), append_chunk)
        return F.slice(F.flatten(chunks), 2, F.size(items))

    return bind(values, scan_in_chunks)


def _last(values: Column) -> Column:
    return F.element_at(values, -1)
