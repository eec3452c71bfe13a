"""Find the stories in a batch that are already stored, using Bloom filters to prune daily partitions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from feedbrief.operators import bloom
from feedbrief.operators.frames import union_all
from feedbrief.operators.joins import broadcast_if_small
from feedbrief.schemas import STORY_KEY
from feedbrief.sinks.table import PartitionedTable
from feedbrief.sources.folders import STATUS_FOLDER
from feedbrief.storage import FileStatus, Journal
from feedbrief.streaming.keyed_log import KeyedLog
from feedbrief.workspace import materialize

# Below this partition size, scanning the keys is cheaper than maintaining a Bloom filter.
MIN_FILTERED_DAY_BYTES = 32 << 20

_CAPACITY_FACTOR = 4
_FILTER_BUCKET_BYTES = 4 << 20


@dataclass(frozen=True)
class StoryBloomFilter:
    """Bloom filters over the story keys of each large daily partition, persisted under the store's path.

    Each filter tracks the files it has indexed and adds any new ones before a lookup, so there are no false
    negatives, regardless of which job wrote a story or where a job was interrupted. A filter that exceeds its
    capacity is rebuilt at four times the row count, so each stored key is read only a few times in total,
    however many batches follow.
    """

    store: PartitionedTable
    keys: Sequence[str] = STORY_KEY
    min_day_bytes: int = MIN_FILTERED_DAY_BYTES

    def holders(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows, with their locations, that match the batch on story key and collection date."""
        join_keys = [*self.keys, "collection_date"]
        days, candidates_df = self.suspects(batch_df.select(*join_keys))
        stored_df = self.store.locate(days).fillna("", list(self.keys))
        if not days:
            return stored_df
        # Prefilter on key hashes: they are small enough to broadcast and leave very few rows for the exact join.
        hashes_df = broadcast_if_small(
            candidates_df.select(xxhash64(*join_keys).alias("_story")).distinct()
        )
        prefiltered_df = stored_df.join(
            hashes_df, xxhash64(*join_keys) == col("_story"), "left_semi"
        )
        return prefiltered_df.join(candidates_df, join_keys, "left_semi")

    def suspects(self, batch_df: DataFrame) -> tuple[list[date], DataFrame]:
        """Return the days with candidate matches and the batch rows that may be stored. Keys must not be null."""
        files_by_day = {
            day: files
            for day in self.store.partitions_of(batch_df)
            if (files := self.store.files(day))
        }
        small_days = [
            day
            for day in files_by_day
            if sum(file.n_bytes for file in files_by_day[day].values())
            < self.min_day_bytes
        ]
        unfiltered_df = batch_df.filter(col("collection_date").isin(small_days))
        if len(small_days) == len(files_by_day):
            return small_days, unfiltered_df
        filtered_dfs = (
            self._passing(batch_df, day, files_by_day[day])
            for day in files_by_day
            if day not in small_days
        )
        candidates_df = materialize(union_all(unfiltered_df, *filtered_dfs))
        return self.store.partitions_of(candidates_df), candidates_df

    def _passing(
        self, batch_df: DataFrame, day: date, files: dict[str, FileStatus]
    ) -> DataFrame:
        block_log, n_blocks = self._current_filter(day, files)
        day_df = batch_df.filter(col("collection_date") == day)
        return bloom.apply_bloom_filter(
            day_df,
            self.keys,
            block_log.rows_for(
                day_df.select(bloom.bloom_block_id(self.keys, n_blocks))
            ),
            n_blocks,
        )

    def _current_filter(
        self, day: date, files: dict[str, FileStatus]
    ) -> tuple[KeyedLog, int]:
        spark = self.store.spark
        filter_dir = f"{self.store.path}/{STATUS_FOLDER}/story_filters/{'-'.join(self.keys)}/{day}"
        journal = Journal(spark, f"{filter_dir}/coverage")
        state = {"n_blocks": 1, "n_rows": 0, "covered": []} | journal.read()
        file_by_version = {
            blake2b(f"{name} {file}".encode(), digest_size=8).hexdigest(): name
            for name, file in files.items()
        }
        files_to_index = [
            file_by_version[version]
            for version in file_by_version.keys() - set(state["covered"])
        ]
        n_blocks = state["n_blocks"]
        n_rows = state["n_rows"] + self.store.read_files(files_to_index).count()
        if n_rows > n_blocks * bloom.KEYS_PER_BLOCK:
            n_blocks = math.ceil(_CAPACITY_FACTOR * n_rows / bloom.KEYS_PER_BLOCK)
            files_to_index = list(files)

        path = f"{filter_dir}/blocks-{n_blocks}"
        block_log = KeyedLog(
            spark,
            path,
            bloom.BLOOM_FILTER_SCHEMA,
            "block",
            1,
            bloom.merge_filters,
            max_bytes=_FILTER_BUCKET_BYTES,
        )
        if files_to_index:
            stories_df = self.store.read_files(files_to_index).fillna(
                "", list(self.keys)
            )
            block_log.add(
                materialize(bloom.build_bloom_filter(stories_df, self.keys, n_blocks))
            )
            journal.write(
                n_blocks=n_blocks, n_rows=n_rows, covered=sorted(file_by_version)
            )
        return block_log, n_blocks
