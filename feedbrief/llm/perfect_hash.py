"""Sharded minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

A shard maps its n keys one-to-one onto slots 0 to n - 1. Keys are hashed into buckets of about two, and each
bucket has a pilot: a seed that maps its keys to free slots or, if negative, the bitwise complement of its only
key's slot. Unknown keys also map to a slot, so a lookup must compare the query with the key stored there.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from feedbrief.llm import records

_KEYS_PER_BUCKET = 2
_MAX_PILOT = 1 << 20


def compute_fingerprints(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a 128-bit hash of each key, split into three independent fields for its shard, bucket and slot."""
    fingerprint_dtype = np.dtype([("shard", "<u4"), ("bucket", "<u4"), ("slot", "<u8")])
    return np.frombuffer(
        b"".join(map(xxh3_128_digest, keys.cast(pa.binary()).to_numpy(False))),
        fingerprint_dtype,
    )


def build_shard(keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return ``keys`` in slot order, and the pilot of each bucket. The keys must be distinct."""
    fingerprints = compute_fingerprints(keys)
    n_keys = len(keys)
    pilots = np.zeros(n_keys // _KEYS_PER_BUCKET + 1, np.int32)
    buckets = fingerprints["bucket"] % len(pilots)
    bucket_sizes = np.bincount(buckets)[buckets]
    slot_to_key = np.full(n_keys, -1)
    # Place the largest buckets first. Each pilot is tried on all pending buckets of that size at once.
    for bucket_size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        pending = pending[np.argsort(buckets[pending], kind="stable")].reshape(
            -1, bucket_size
        )
        for pilot in range(_MAX_PILOT):
            slots = _compute_slots(
                fingerprints["slot"][pending], np.full(1, pilot), n_keys
            )
            collisions = (slot_to_key[slots] >= 0) | records.mark_duplicates(
                slots.ravel()
            ).reshape(slots.shape)
            fits = ~collisions.any(axis=1)
            slot_to_key[slots[fits]], pilots[buckets[pending[fits, 0]]] = (
                pending[fits],
                pilot,
            )
            if not len(pending := pending[~fits]):
                break
        else:
            raise ValueError("The keys of a perfect hash must be distinct.")
    singletons = np.flatnonzero(bucket_sizes == 1)
    free_slots = np.flatnonzero(slot_to_key < 0)
    slot_to_key[free_slots], pilots[buckets[singletons]] = singletons, ~free_slots
    return keys.take(slot_to_key), pilots


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash whose shards are concatenated into one contiguous range of slots."""

    keys: pa.Array
    pilots: np.ndarray
    first_slots: np.ndarray
    first_pilots: np.ndarray

    @classmethod
    def of_shards(cls, keys: pa.ListArray, pilots: pa.ListArray) -> Self:
        """Concatenate the results of :func:`build_shard`, given in shard order. A null shard is treated as empty."""
        shard_lengths = (
            pc.list_value_length(list_array).fill_null(0)
            for list_array in (keys, pilots)
        )
        return cls(
            keys.flatten(),
            pilots.flatten().to_numpy(),
            *(np.append(0, np.cumsum(lengths)) for lengths in shard_lengths),
        )

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return each key's slot, or -1 if the key is not found."""
        fingerprints = compute_fingerprints(keys)
        shard_sizes = np.diff(self.first_slots)
        shards = fingerprints["shard"] % len(shard_sizes)
        candidates = np.flatnonzero(shard_sizes[shards])
        fingerprints = fingerprints[candidates]
        shards = shards[candidates]
        pilots = self.pilots[
            self.first_pilots[shards]
            + fingerprints["bucket"] % np.diff(self.first_pilots)[shards]
        ]
        local_slots = np.where(
            pilots < 0,
            ~pilots,
            _compute_slots(fingerprints["slot"], pilots, shard_sizes[shards]),
        )
        slots = self.first_slots[shards] + local_slots
        is_match = pc.equal(self.keys.take(slots), keys.take(candidates)).to_numpy(
            False
        )
        result = np.full(len(keys), -1)
        result[candidates[is_match]] = slots[is_match]
        return result


def _compute_slots(
    hashes: np.ndarray, pilots: np.ndarray, shard_sizes: np.ndarray | int
) -> np.ndarray:
    """Map each hash and pilot to a uniformly distributed slot, using the SplitMix64 multipliers."""
    mixed = (
        hashes ^ pilots.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(32)).astype(np.int64) * shard_sizes >> 32
