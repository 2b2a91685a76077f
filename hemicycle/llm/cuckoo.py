"""A cuckoo filter (Fan et al., 2014), vectorised over arrays of 64-bit hashes."""

import numpy as np

from hemicycle.llm.batches import mix64

SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.9

_MAX_ROUNDS = 500


class CuckooFilter:
    """An approximate membership filter backed by buckets of 16-bit fingerprints.

    It has no false negatives and a false positive rate of at most 1 in 8,000.
    """

    def __init__(self, content: bytes):
        self._buckets = (
            np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter containing ``keys``, with spare capacity."""
        num_buckets = 1 << (len(keys) // 3).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
        ).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        fingerprints, bucket_ids = self._locate(keys)
        slots = np.hstack(
            [
                self._buckets[bucket_ids],
                self._buckets[self._other(bucket_ids, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert the keys. If they do not fit, return False; the filter must then be discarded.

        Each round inserts one pending fingerprint per bucket, evicting another if the bucket is
        full. Pending and evicted fingerprints try their alternate bucket in the next round.
        """
        if (
            np.count_nonzero(self._buckets) + len(keys)
            > MAX_LOAD_FACTOR * self._buckets.size
        ):
            return False
        fingerprints, bucket_ids = self._locate(np.sort(keys))
        rng = np.random.default_rng(0)
        for _ in range(_MAX_ROUNDS):
            if not len(fingerprints):
                return True
            target_buckets, first_indices = np.unique(bucket_ids, return_index=True)
            is_free = self._buckets[target_buckets] == 0
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(target_buckets))
            slots = target_buckets, np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            self._buckets[slots], fingerprints[first_indices] = (
                fingerprints[first_indices],
                self._buckets[slots],
            )
            fingerprints, bucket_ids = (
                fingerprints[fingerprints != 0],
                self._other(bucket_ids, fingerprints)[fingerprints != 0],
            )
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys, each of which must have been inserted."""
        fingerprints, bucket_ids = self._locate(keys)
        for fingerprint, primary, alternate in zip(
            fingerprints, bucket_ids, self._other(bucket_ids, fingerprints)
        ):
            bucket = self._buckets[
                primary if fingerprint in self._buckets[primary] else alternate
            ]
            bucket[bucket.tolist().index(fingerprint)] = 0

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's non-zero fingerprint and primary bucket index."""
        keys = keys.astype(np.uint64)
        return np.maximum(keys >> 48, 1).astype(np.uint16), keys % len(self._buckets)

    def _other(self, bucket_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return bucket_ids ^ (mix64(fingerprints.astype(np.uint64)) % len(self._buckets))
