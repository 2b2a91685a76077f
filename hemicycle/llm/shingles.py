"""Word n-gram hashing, MinHash LSH banding and exact Jaccard similarity for batches of texts."""

from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hemicycle.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    mix64,
    split_words,
    string_hashes,
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_CELLS_PER_PRODUCT = 2**22


class Banding(NamedTuple):
    """LSH parameters: two texts are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def reaching(cls, recall: float, threshold: float, max_hashes: int) -> "Banding":
        """Return the most selective banding achieving ``recall`` at similarity ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                miss_prob = 1 - threshold**rows
                return cls(
                    ceil(log(1 - recall) / log(miss_prob)) if miss_prob else 1, rows
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def hash_word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lower-cased n-grams in text order, and the count per text.

    A text with fewer than ``n`` words, including an empty text, yields a single n-gram.
    """
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.bincount(words.owners, minlength=len(texts))
    offsets = sizes_to_offsets(word_counts + n)
    padded = np.zeros(offsets[-1] + n, np.uint64)
    positions = np.arange(len(words.codes)) + n * words.owners
    padded[positions] = string_hashes(words.distinct)[words.codes]
    ngram_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(n):
        ngram_hashes = ngram_hashes * _HASH_MULTIPLIER + padded[shift : shift - n]
    sizes = np.maximum(word_counts - n + 1, 1)
    return mix64(ngram_hashes[concat_ranges(offsets[:-1], sizes)]), sizes


def band_hashes(
    ngram_hashes: np.ndarray, sizes: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one LSH hash per text and band. Hashes of different bands are independent."""
    values = (ngram_hashes >> 32).astype(np.uint32) | 1
    offsets = sizes_to_offsets(sizes)[:-1]
    multipliers = mix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64))
    hashes = np.empty((len(sizes), banding.bands), np.uint64)
    for band, band_multipliers in enumerate(multipliers.reshape(banding.bands, -1)):
        hashes[:, band] = band_multipliers[0]
        for multiplier in band_multipliers.astype(np.uint32) | 1:
            minhashes = np.minimum.reduceat(values * multiplier, offsets)
            hashes[:, band] = mix64(hashes[:, band] + minhashes)
    return hashes.view(np.int64)


def jaccard(texts: pa.Array, n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Jaccard similarity of the full n-gram sets for each ``left``/``right`` pair.

    Intersection sizes are computed by multiplying indicator matrices over the n-grams that occur
    in more than one text.
    """
    ngram_hashes, sizes = hash_word_ngrams(texts, n)
    ngram_ids = np.unique(ngram_hashes, return_inverse=True)[1]
    pair_keys = np.sort(
        ngram_ids * len(texts) + np.repeat(np.arange(len(texts)), sizes)
    )
    ngram_ids, text_indices = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
    )
    sizes = np.bincount(text_indices)
    is_shared = np.bincount(ngram_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    text_indices = text_indices[is_shared[ngram_ids]]

    intersection = np.zeros((len(left), len(right)))
    n_shared = is_shared.sum()
    chunk_size = _CELLS_PER_PRODUCT // len(texts) + 1
    for start in range(0, n_shared, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        indicator = np.zeros(
            (len(texts), min(chunk_size, n_shared - start)), np.float32
        )
        indicator[text_indices[chunk], columns[chunk] - start] = 1
        intersection += indicator[left] @ indicator[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)
