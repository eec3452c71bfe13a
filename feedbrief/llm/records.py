"""Shuffle large numbers of small records as packed binary blocks.

One Spark row per shingle or sentence has an overhead of several times its payload. Instead, each task emits
one row per bucket, with one binary column per field of a NumPy structured dtype.

The bucket count grows with the corpus while the batch size stays fixed, so blocks would eventually shrink to a
single record. To keep blocks large, :class:`Exchange` switches to a multi-hop shuffle through intermediate buckets.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MIN_BUCKETS = 256

# Approximate limit on blocks per sender. An extra hop shuffles every record again, which is only worthwhile when
# a batch of tens of thousands of records would otherwise be split into blocks of just a few records.
_MAX_FAN_OUT = 8192

# Field that stores a record's destination bucket during intermediate hops.
_TARGET_PARTITION_COL = "_bound_for"


def bucket_count(total_size: int, max_bucket_size: int) -> int:
    """Return enough buckets to average at most ``max_bucket_size`` each and to balance the load across tasks."""
    return max(_MIN_BUCKETS, math.ceil(total_size / max_bucket_size))


def make_records(
    dtype: np.dtype, size: int, /, **fields: np.ndarray | int
) -> np.ndarray:
    """Create a structured array of ``size`` records with the given fields set and all others zeroed."""
    records = np.zeros(size, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


@dataclass(frozen=True)
class Exchange:
    """Routes records to their buckets in ``hops`` shuffles, each with ``fan_out`` receivers per sender.

    With one hop, the receivers are the destination buckets. Otherwise, buckets are hashed to ``fan_out ** hops``
    slots, and every hop but the last narrows a record's slot range by a factor of ``fan_out``, as in a butterfly
    network. A range has one intermediate bucket per slot and each sender uses one of them, so intermediate buckets
    are about as large as an average destination bucket. Routing depends only on the sender's data, so task retries
    are deterministic.
    """

    dtype: np.dtype
    n_buckets: int
    hops: int
    fan_out: int

    @classmethod
    def between(cls, dtype: np.dtype, n_buckets: int) -> "Exchange":
        """Create the exchange with the fewest hops for about ``n_buckets`` buckets. Bucket ids may be any integers."""
        hops = next(hops for hops in count(1) if _MAX_FAN_OUT**hops >= n_buckets)
        return cls(
            dtype,
            n_buckets,
            hops,
            next(fan_out for fan_out in count(1) if fan_out**hops >= n_buckets),
        )

    @property
    def schema(self) -> str:
        """The Spark schema of the rows returned by :meth:`blocks`."""
        return _block_schema(self._carried(1))

    def blocks(self, records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack a sender's records into one row per non-empty first-hop bucket."""
        if self.hops == 1:
            return _pack_records(records, buckets)
        fields = {name: records[name] for name in self.dtype.names}
        salt = _splitmix64_finalize(
            np.array([values.sum(dtype="u8") for values in fields.values()])
        ).sum()
        routed_records = make_records(
            self._carried(1), len(records), **fields, **{_TARGET_PARTITION_COL: buckets}
        )
        return self._forwarded(routed_records, 1, int(salt))

    def per_bucket(
        self, blocks_df: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Group records by destination bucket and apply ``func`` to each group. Record order is not guaranteed."""

        def process_bucket(table: pa.Table) -> pa.Table:
            return func(_unpack_records(table, self.dtype))

        for hop in range(2, self.hops + 1):
            blocks_df = self._relayed(blocks_df, hop)
        return blocks_df.groupBy("bucket").applyInArrow(process_bucket, schema)

    def _relayed(self, blocks_df: DataFrame, hop: int) -> DataFrame:
        def forward_blocks(table: pa.Table) -> pa.Table:
            routed_records = _unpack_records(table, self._carried(hop - 1))
            return pa.Table.from_batches(
                [self._forwarded(routed_records, hop, table["bucket"][0].as_py())]
            )

        return blocks_df.groupBy("bucket").applyInArrow(
            forward_blocks, _block_schema(self._carried(hop))
        )

    def _forwarded(
        self, routed_records: np.ndarray, hop: int, salt: int
    ) -> pa.RecordBatch:
        """Pack records into blocks for ``hop``. ``salt`` selects the intermediate bucket within each slot range."""
        if hop == self.hops:
            return _pack_records(
                routed_records[list(self.dtype.names)],
                routed_records[_TARGET_PARTITION_COL],
            )
        slots = (
            _splitmix64_finalize(routed_records[_TARGET_PARTITION_COL])
            % self.fan_out**self.hops
        )
        range_size = self.fan_out ** (self.hops - hop)
        return _pack_records(
            routed_records, slots // range_size * range_size + salt % range_size
        )

    def _carried(self, hop: int) -> np.dtype:
        return (
            self.dtype
            if hop == self.hops
            else np.dtype([*self.dtype.descr, (_TARGET_PARTITION_COL, "i8")])
        )


def _block_schema(dtype: np.dtype) -> str:
    return ", ".join(["bucket long", *(f"`{name}` binary" for name in dtype.names)])


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per non-empty bucket."""
    buckets = buckets.astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
    columns = {"bucket": pa.array(buckets[order[bucket_starts]])}
    for name in records.dtype.names:
        values = records[name][order]
        offsets = (
            pa.array(np.append(bucket_starts, len(order)) * values.itemsize)
            .cast(pa.int32())
            .buffers()[1]
        )
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(bucket_starts), [None, offsets, pa.py_buffer(values)]
        )
    return pa.record_batch(columns)


def _unpack_records(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    fields = {
        name: np.frombuffer(b"".join(blocks[name].to_numpy()), dtype[name])
        for name in dtype.names
    }
    return make_records(dtype, len(fields[dtype.names[0]]), **fields)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    mixed = values.astype("u8")
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key differs from the previous element."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given a mask from :func:`mark_run_starts`."""
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(np.where(is_run_start, indices, 0))


def mark_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every element whose key occurs more than once."""
    order = np.argsort(keys)
    is_duplicate_sorted = ~mark_run_starts(keys[order])
    is_duplicate_sorted[:-1] |= is_duplicate_sorted[1:]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[is_duplicate_sorted]] = True
    return is_duplicate
