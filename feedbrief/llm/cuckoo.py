"""A per-shard cuckoo filter (Fan et al., 2014) with updates and lookups vectorized over arrays of hashes."""

import numpy as np

from feedbrief.llm.records import mark_run_starts

SLOTS_PER_BUCKET = 4
_MAX_KICKS = 200


class CuckooFilter:
    """An approximate set of 64-bit hashes, stored as 16-bit fingerprints, that supports deletion.

    It has no false negatives and a false positive rate of about 1 in 8,000 per table. When a table is full,
    another of the same size is chained to it (Chen et al., 2017), so insertion never fails.
    """

    def __init__(self, buckets: int, serialized: bytes = b""):
        """``buckets`` must be a power of two; ``serialized`` is the output of :meth:`to_bytes`."""
        self._buckets = buckets
        self._tables = list(
            np.frombuffer(serialized, "<u2")
            .reshape(-1, buckets, SLOTS_PER_BUCKET)
            .copy()
        )

    def to_bytes(self) -> bytes:
        return b"".join(table.tobytes() for table in self._tables if table.any())

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, primary_buckets = self._locate(hashes)
        found = np.zeros(len(hashes), bool)
        for table in self._tables:
            for buckets in (
                primary_buckets,
                self._other_bucket(primary_buckets, fingerprints),
            ):
                found |= (table[buckets] == fingerprints[:, None]).any(axis=1)
        return found

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes, which must not already be members."""
        fingerprints, buckets = self._locate(hashes)
        for table in self._tables:
            fingerprints, buckets = self._push(table, fingerprints, buckets)
        while len(fingerprints):
            self._tables.append(np.zeros((self._buckets, SLOTS_PER_BUCKET), "<u2"))
            fingerprints, buckets = self._push(self._tables[-1], fingerprints, buckets)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes, which must be members. Colliding members each occupy a slot, so one slot is freed per hash."""
        fingerprints, buckets = self._locate(hashes)
        for table in self._tables:
            for _ in range(2 * SLOTS_PER_BUCKET):
                matches = table[buckets] == fingerprints[:, None]
                hits = np.flatnonzero(matches.any(axis=1))
                slots = buckets[hits] * SLOTS_PER_BUCKET + matches[hits].argmax(axis=1)
                table.flat[slots] = 0
                fingerprints, buckets = (
                    np.delete(values, hits[_first_index_per_key(slots)])
                    for values in (fingerprints, buckets)
                )
                buckets = self._other_bucket(buckets, fingerprints)

    def _push(
        self, table: np.ndarray, fingerprints: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert fingerprints into ``table``, evicting as needed, and return the unplaced fingerprints and their buckets."""
        for kick in range(_MAX_KICKS):
            if not len(fingerprints) or table.all():
                break
            selected = _first_index_per_key(buckets)
            is_free = table[buckets[selected]] == 0
            slots = buckets[selected], np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                (fingerprints[selected] ^ kick) % SLOTS_PER_BUCKET,
            )
            fingerprints[selected], table[slots] = table[slots], fingerprints[selected]
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
            buckets = self._other_bucket(buckets, fingerprints)
        return fingerprints, buckets

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints and primary buckets. Fingerprints are never 0, which marks an empty slot."""
        return np.maximum((hashes >> 48) & 0xFFFF, 1).astype("<u2"), hashes & (
            self._buckets - 1
        )

    def _other_bucket(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return buckets ^ (
            (fingerprints.astype(np.int64) * 0x5BD1E995 >> 8) & (self._buckets - 1)
        )


def _first_index_per_key(keys: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct key."""
    order = np.argsort(keys, kind="stable")
    return order[mark_run_starts(keys[order])]
