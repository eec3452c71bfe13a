"""Keyed state stored in hash buckets that split as they grow (extendible hashing; Fagin et al., 1979)."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when, xxhash64
from pyspark.sql.types import StructType

from feedbrief.functions.columns import hash_bucket
from feedbrief.operators.joins import broadcast_if_small
from feedbrief.schemas import LONG, build_schema
from feedbrief.sinks.table import PartitionedTable
from feedbrief.storage import Journal

MAX_BUCKET_BYTES = 64 << 20

# With more hash bits than this, a bucket ID could overflow a 64-bit integer.
_MAX_DEPTH = 40


class KeyedLog:
    """An append-only log, hash-bucketed by ``key``.

    ``compact_fn`` reduces a bucket's rows to those still needed. Readers must produce the same result from compacted
    and from duplicated rows, so that replaying a batch is idempotent. A bucket is compacted and rewritten once
    its number of writes exceeds ``max_appends``.

    The log starts with ``buckets`` buckets. A bucket that exceeds ``max_bytes`` is split on additional hash bits, so
    the cost of looking up a few keys is independent of the log's size. If a hot key keeps a bucket oversized, it is
    split again only after it has doubled in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        buckets: int,
        compact_fn: Callable[[DataFrame], DataFrame],
        max_appends: int = 50,
        max_bytes: int = MAX_BUCKET_BYTES,
    ):
        self._table = PartitionedTable(
            spark, path, build_schema(schema, bucket=LONG), "bucket"
        )
        self._directory = Journal(spark, f"{path}/_directory")
        self._key = key
        self._roots = buckets
        self._fold = compact_fn
        self._max_appends = max_appends
        self._max_bytes = max_bytes

    def add(self, df: DataFrame) -> None:
        """Append ``df``, then compact or split buckets as needed. ``df`` is evaluated twice."""
        buckets = self.buckets()
        if affected := self._table.partitions_of(self._placed(df, buckets)):
            self._table.add(self._placed(df, buckets))
            oversized = [
                bucket
                for bucket in affected
                if self._bytes(bucket) > max(self._max_bytes, 2 * buckets[bucket])
            ]
            within_limit = sorted({*affected} - {*oversized})
            to_compact = [
                bucket
                for bucket in within_limit
                if self._table.count_writes(bucket) > self._max_appends
            ]
            self._table.rewrite(
                to_compact,
                lambda stored_df: self._placed(self._fold(stored_df), buckets),
            )
            if oversized:
                self._split(oversized, buckets)

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter(col("bucket").isin(list(self.buckets())))
            .drop("bucket")
        )

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``lookup_df``, reading only the buckets for those keys."""
        keys_df = broadcast_if_small(lookup_df.select(self._key).distinct())
        stored_df = self._table.read(
            self._table.partitions_of(self._placed(keys_df, self.buckets()))
        )
        return stored_df.join(keys_df, self._key, "left_semi").drop("bucket")

    def buckets(self) -> dict[int, int]:
        """Map each active bucket to its size in bytes when it was created."""
        return dict(
            self._directory.read().get("buckets")
            or dict.fromkeys(range(self._roots), 0)
        )

    def _split(self, oversized: list[int], buckets: dict[int, int]) -> None:
        """Split oversized buckets. The directory write is the commit point, so an interruption loses no data."""
        children = [child for bucket in oversized for child in self._children(bucket)]
        parents = [bucket for bucket in oversized if self._children(bucket)]
        if parents:
            self._table.overwrite(
                self._placed(self._fold(self._table.read(parents)), children)
            )
            unchanged = [
                (bucket, n_bytes)
                for bucket, n_bytes in buckets.items()
                if bucket not in parents
            ]
            self._directory.write(
                buckets=unchanged + [(child, self._bytes(child)) for child in children]
            )
            self._table.empty_out(parents)

    def _children(self, bucket: int) -> list[int]:
        """Return the IDs of enough child buckets for each to be at most half full."""
        (branch, root), depth = divmod(bucket, self._roots), self._depth(bucket)
        extra_bits = min(
            math.ceil(math.log2(2 * self._bytes(bucket) / self._max_bytes)),
            _MAX_DEPTH - depth,
        )
        child_branches = (
            branch + (bits - 1 << depth)
            for bits in range(1 << extra_bits, 2 << extra_bits)
        )
        return [root + self._roots * branch for branch in child_branches if extra_bits]

    def _placed(self, df: DataFrame, buckets: Iterable[int]) -> DataFrame:
        """Add the ``bucket`` column: root + roots * branch, where branch = (lowest d hash bits) + 2 ** d - 1."""
        root = hash_bucket(self._key, self._roots)
        key_hash = xxhash64(xxhash64(self._key))
        buckets_by_mask = {}
        for bucket in buckets:
            buckets_by_mask.setdefault((1 << self._depth(bucket)) - 1, []).append(
                bucket
            )
        candidates = {
            mask: root + self._roots * (key_hash.bitwiseAND(mask) + mask)
            for mask in buckets_by_mask
        }
        active_candidates = (
            when(candidate.isin(buckets_by_mask[mask]), candidate)
            for mask, candidate in candidates.items()
        )
        return df.withColumn("bucket", coalesce(*active_candidates))

    def _depth(self, bucket: int) -> int:
        return (bucket // self._roots + 1).bit_length() - 1

    def _bytes(self, bucket: int) -> int:
        return self._table.n_bytes(bucket)
