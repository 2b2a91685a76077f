"""HyperMinHash (Yu and Weber, 2020): MinHash with a 16-bit floating-point register per bucket.

The high bits of an element's hash select its bucket, and the low bits are read as a fraction. Each
bucket stores its minimum fraction as a leading-zero count and the mantissa bits after the leading
one. The registers of two sets match at a rate close to their Jaccard similarity, plus random
collisions.
"""

import numpy as np

from hemicycle.llm.batches import mix64

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 2**BUCKET_BITS
EMPTY_REGISTER = 0

# Number of fraction bits that a double can represent exactly.
_FRACTION_BITS = 53
_CELLS_PER_OCTAVE = 4
_COMPARE_BATCH_REGISTERS = 2**22
# Probe sequence for each bucket: a fixed pseudo-random permutation of all buckets.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
)


def sketch(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of registers per set from the sets' concatenated 64-bit ``hashes``."""
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    sentinel = 2**_FRACTION_BITS
    buckets = set_ids * BUCKETS + (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    min_hashes = np.full(len(sizes) * BUCKETS, sentinel, np.uint64)
    np.minimum.at(min_hashes, buckets, hashes % sentinel | 1)
    fraction, exponent = np.frexp(min_hashes.astype(float))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = (_FRACTION_BITS - exponent + 1) << MANTISSA_BITS | mantissa
    return registers.astype("<u2").reshape(-1, BUCKETS)


def band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute an LSH key for each band of ``rows_per_band`` registers. Sets must be non-empty.

    Small sets would all collide on their empty buckets, so each empty bucket is first filled from
    the first non-empty bucket in its probe sequence (optimal densification; Shrivastava, 2017).
    """
    values = registers.astype(np.uint64) << BUCKET_BITS | np.arange(
        BUCKETS, dtype=np.uint64
    )
    set_ids, buckets = np.nonzero(registers == EMPTY_REGISTER)
    for probes in _DENSIFICATION_ORDER.T:
        is_hit = registers[set_ids, probes[buckets]] != EMPTY_REGISTER
        values[set_ids[is_hit], buckets[is_hit]] = values[
            set_ids[is_hit], probes[buckets[is_hit]]
        ]
        set_ids = set_ids[~is_hit]
        buckets = buckets[~is_hit]
    num_bands = BUCKETS // rows_per_band
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys + values[:, row : num_bands * rows_per_band : rows_per_band])
    return keys.view(np.int64)


def estimate_similarity(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and number of buckets used for each sketch pair."""
    batch_size = _COMPARE_BATCH_REGISTERS // right.size + 1
    match_masks = (
        left[start : start + batch_size, None] == right
        for start in range(0, len(left), batch_size)
    )
    matches = np.concatenate(
        [np.bitwise_count(mask.view(np.uint64)).sum(axis=2) for mask in match_masks]
    )
    both_empty = (left == EMPTY_REGISTER).astype(np.float32) @ (
        right == EMPTY_REGISTER
    ).astype(np.float32).T
    used_buckets = np.maximum(BUCKETS - both_empty, 1)
    collisions = expected_collisions(left_sizes, right_sizes)
    return (matches - both_empty - collisions) / (
        used_buckets - collisions
    ), used_buckets


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between disjoint sets of the given sizes.

    Fractions are binned into cells, within which all register values are about equally likely.
    """
    steps = 1 + np.arange(_CELLS_PER_OCTAVE) / _CELLS_PER_OCTAVE
    edges = np.append(np.outer(2.0 ** np.arange(-_FRACTION_BITS, 0), steps), 1)

    def cell_probabilities(sizes: np.ndarray) -> np.ndarray:
        return -np.diff(np.expm1(np.outer(sizes, np.log1p(-edges / BUCKETS))))

    values_per_cell = 2**MANTISSA_BITS / _CELLS_PER_OCTAVE
    return (
        BUCKETS
        * cell_probabilities(left_sizes)
        @ cell_probabilities(right_sizes).T
        / values_per_cell
    )
