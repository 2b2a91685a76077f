"""Vectorised text processing on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemicycle.llm.expressions import text_or_empty

SLICE_SIZE = 2**21
UINT64_MASK = 2**64 - 1


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in their original order.

    For each word, ``codes`` holds its index in the vocabulary ``distinct``, and ``owners`` holds
    the index of its source text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def arrow_safe_text(column: str = "text") -> Column:
    """Return a text column that is safe to pass to Python: non-null, with invalid UTF-8 replaced."""
    return F.make_valid_utf8(text_or_empty(column))


def make_batch_udf(
    func: Callable[..., Sequence], schema: str, slice_size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF returning a struct of ``schema``, whose fields are computed by ``func``.

    To bound memory use, inputs are sliced according to :func:`iter_slices` on the first column.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def apply(first_column: pa.Array, *other_columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_slices(first_column, slice_size):
            results = func(
                first_column[row_slice],
                *(column[row_slice] for column in other_columns)
            )
            arrays = [
                pa.array(result, field.type) for result, field in zip(results, fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply, result_type)


def iter_slices(values: pa.Array, slice_size: int) -> Iterator[slice]:
    """Iterate over contiguous row slices of an array of texts or lists.

    Each slice holds at most ``slice_size`` bytes or list elements, excluding its first row.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_func(values).to_numpy(), dtype=np.int64) // slice_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = tokens.value_parent_indices().to_numpy()[is_word]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), text_indices)


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Map each byte through ``table``, which must only change ASCII characters."""
    *layout_buffers, data_buffer = pa.concat_arrays([texts]).buffers()
    translated = pa.py_buffer(data_buffer.to_pybytes().translate(table))
    return pa.Array.from_buffers(texts.type, len(texts), [*layout_buffers, translated])


def make_translation_table(allowed_chars: str) -> bytes:
    """Build a table that maps ASCII outside ``allowed_chars`` to spaces, then lowercases A-Z."""
    table = bytes(
        code if code > 127 or chr(code) in allowed_chars else 32 for code in range(256)
    )
    return table.lower()


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct element-wise pairs and their counts, for values below 2**31."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs % 2**32, counts


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray | int) -> np.ndarray | int:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9 & UINT64_MASK
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB & UINT64_MASK
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)
