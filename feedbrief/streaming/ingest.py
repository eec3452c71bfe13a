"""Streaming ingestion jobs for snapshots, entries and feed status."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from feedbrief.batches import small_batches
from feedbrief.functions.columns import digest, hash_bucket
from feedbrief.functions.times import local_date
from feedbrief.jobs.collect import article_store_table
from feedbrief.operators.frames import union_all
from feedbrief.operators.joins import skew_safe_join
from feedbrief.plans.collection import (
    CollectionRules,
    find_earlier_than_stored,
    build_qualifying_articles,
)
from feedbrief.plans.feed_monitoring import fetch_outcomes
from feedbrief.plans.snapshots import (
    feed_entries,
    parse_snapshots,
    get_registered_snapshots,
    get_rejected_snapshots,
)
from feedbrief.schemas import (
    ARRIVAL_ORDER,
    DATE,
    TIMESTAMP,
    LONG,
    PARSED_ENTRIES,
    QUARANTINE,
    STORY_KEY,
    STRING,
    build_schema,
)
from feedbrief.settings import TIME_ZONE
from feedbrief.sinks.table import FILE, LOCATION_COLUMNS, PartitionedTable
from feedbrief.streaming.runner import BatchLog, deduplicate_stream, for_each_batch
from feedbrief.streaming.story_filter import MIN_FILTERED_DAY_BYTES, StoryBloomFilter
from feedbrief.workspace import cached, materialize

_ALERTS_SCHEMA = build_schema(
    title=STRING, link=STRING, entry_id=LONG, source=STRING, collected_at=TIMESTAMP
)
_RECEIPTS_SCHEMA = build_schema(
    snapshot_id=LONG, collection_date=DATE, feed_pos=LONG, status=STRING
)
_FETCH_SCHEMA = build_schema(collected_at=TIMESTAMP, snapshot_id=LONG, error=STRING)
_FAILURES_SCHEMA = build_schema(feed_pos=LONG, fetch=_FETCH_SCHEMA, day=DATE)
_STATUS_SCHEMA = build_schema(
    feed_pos=LONG,
    n_fetches=LONG,
    n_failed=LONG,
    last_fetch=_FETCH_SCHEMA,
    last_good=_FETCH_SCHEMA,
    failure_streak=LONG,
    batch_id=LONG,
    bucket=LONG,
)


def ingest_entries(
    entries: DataFrame,
    store_path: str,
    rules: CollectionRules,
    min_filtered_bytes: int = MIN_FILTERED_DAY_BYTES,
) -> DataStreamWriter:
    """Upsert entries into the daily store. Its day partitions are the only state that cannot be rebuilt.

    Each batch appends the stories missing from its day partitions; a late row that supersedes a stored row rewrites
    the file containing it. Stored partitions are never re-aggregated, and one of at least ``min_filtered_bytes`` is
    read only if its :class:`StoryBloomFilter` reports a possible match with a story in the batch.
    """
    store = article_store_table(entries.sparkSession, store_path)
    bloom_filter = StoryBloomFilter(store, rules.keys, min_filtered_bytes)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = materialize(
            bloom_filter.holders(batch_df).select(
                *rules.daily_key, *ARRIVAL_ORDER, *LOCATION_COLUMNS
            )
        )
        upserts_df = materialize(
            find_earlier_than_stored(batch_df, existing_df, rules.daily_key)
        )
        n_upserts, n_updates = upserts_df.agg(count("*"), count(FILE)).first()
        if n_updates:
            updates_df = upserts_df.filter(isnotnull(FILE))
            store.replace_rows(
                existing_df.join(updates_df, rules.daily_key, "left_semi"), updates_df
            )
        if n_upserts > n_updates:
            store.add(upserts_df.filter(isnull(FILE)))

    return for_each_batch(build_qualifying_articles(entries, rules), upsert_batch)


def open_alert_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of alerts emitted so far."""
    return BatchLog(spark, path, _ALERTS_SCHEMA)


def emit_new_story_alerts(
    entries: DataFrame, alerts_path: str, rules: CollectionRules
) -> DataStreamWriter:
    """Append one alert per story, in the batch where it first appears. The state is one row per story."""
    alert_log = open_alert_log(entries.sparkSession, alerts_path)
    alerts = deduplicate_stream(
        build_qualifying_articles(entries, rules).select(*_ALERTS_SCHEMA.names),
        digest(*STORY_KEY),
    )
    return for_each_batch(
        alerts, lambda batch_df, batch_id: alert_log.record(batch_id, batch_df)
    )


@dataclass(frozen=True)
class SnapshotIngestor:
    """Ingests landing snapshots into the ``entries``, ``quarantine`` and ``receipts`` tables under ``home``."""

    spark: SparkSession
    home: str

    @property
    def entries(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.home}/entries", PARSED_ENTRIES)

    @property
    def quarantine(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.home}/quarantine", QUARANTINE)

    @property
    def receipts(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.home}/receipts", _RECEIPTS_SCHEMA)

    def follow(
        self, snapshots: DataFrame, feeds: DataFrame, tz: str = TIME_ZONE
    ) -> DataStreamWriter:
        """Parse each snapshot of a registered feed exactly once. The receipts are the only state."""

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A redelivered snapshot keeps its collection date, so older receipts can be filtered out before the shuffle.
            min_date = batch_df.agg(local_date(F.min("collected_at"), tz)).scalar()
            processed_df = self.receipts.read(before=batch_id).filter(
                col("collection_date") >= min_date
            )
            new_df = get_registered_snapshots(
                skew_safe_join(batch_df, processed_df, ["snapshot_id"], "left_anti"),
                feeds,
            )
            with small_batches(batch_df.sparkSession), cached(
                parse_snapshots(new_df, tz)
            ) as parsed_df:
                self.entries.record(batch_id, feed_entries(parsed_df))
                self.quarantine.record(batch_id, get_rejected_snapshots(parsed_df))
                self.receipts.record(batch_id, parsed_df)

        return for_each_batch(snapshots, ingest_batch)

    def totals(self) -> DataFrame:
        """Count the processed snapshots and stored entries per day, feed and status."""
        entries = self.entries.read().select(
            "collection_date", "feed_pos", lit("ok").alias("status"), "entry_pos"
        )
        return (
            union_all(self.receipts.read(), entries)
            .groupBy("collection_date", "feed_pos", "status")
            .agg(
                count("snapshot_id").alias("n_snapshots"),
                count("entry_pos").alias("n_entries"),
            )
        )


@dataclass(frozen=True)
class FeedStatusTracker:
    """Tracks each feed's last successful fetch and current failure streak under ``home``.

    Counts are accumulated per batch. A late successful fetch can split a streak at any point, so failed fetches
    are also written to a log partitioned by day. The log is read only in that case, from that fetch's day onward.
    """

    spark: SparkSession
    home: str
    buckets: int = 4

    def follow(self, snapshots: DataFrame) -> DataStreamWriter:
        """Upsert the status of the feeds in each batch of snapshots."""
        return for_each_batch(
            deduplicate_stream(fetch_outcomes(snapshots), col("snapshot_id")),
            self._apply,
        )

    def read(self) -> DataFrame:
        """Return one row per feed seen so far, including unregistered feeds."""
        return self._status.read().select(
            "feed_pos",
            "n_fetches",
            "n_failed",
            col("last_fetch.collected_at").alias("last_fetch_at"),
            col("last_fetch.error").alias("last_error"),
            col("last_good.collected_at").alias("last_good_at"),
            "failure_streak",
        )

    @property
    def _status(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.home}/status", _STATUS_SCHEMA, "bucket"
        )

    def _apply(self, fetches: DataFrame, batch_id: int) -> None:
        fetches = fetches.withColumn("fetch", struct(*_FETCH_SCHEMA.names))
        batch_failures = fetches.filter("failed").select("feed_pos", "fetch")
        failure_log = PartitionedTable(
            self.spark, f"{self.home}/failures", _FAILURES_SCHEMA, "day"
        )
        failure_log.add(
            batch_failures.withColumn("day", local_date("fetch.collected_at", "UTC"))
        )

        def merge_status(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            # Each feed's row records the last batch applied to it, which makes replays idempotent.
            updates_df = updates_df.join(
                stored_df.filter(col("batch_id") == batch_id), "feed_pos", "left_anti"
            )
            combined_df = union_all(
                stored_df.withColumn(
                    "before", struct("last_good", "last_fetch", "failure_streak")
                ),
                updates_df,
            )
            totals = combined_df.groupBy("feed_pos", "bucket").agg(
                *(F.sum(name).alias(name) for name in ("n_fetches", "n_failed")),
                *(
                    F.max(name).alias(name)
                    for name in ("last_fetch", "last_good", "batch_id", "before")
                ),
            )
            totals = materialize(
                totals.withColumn(
                    "goes_on", equal_null("last_good", "before.last_good")
                )
            )
            late_successes = totals.filter(
                "NOT goes_on AND last_good < before.last_fetch"
            )
            min_date = late_successes.agg(
                local_date(F.min("last_good.collected_at"), "UTC")
            ).first()[0]
            logged_failures = failure_log.read(
                [day for day in failure_log.partitions() if day >= min_date]
                if min_date
                else []
            ).drop("day")
            failures = union_all(
                batch_failures,
                skew_safe_join(
                    logged_failures, late_successes, ["feed_pos"], "left_semi"
                ),
            ).distinct()
            streaks = (
                skew_safe_join(
                    failures,
                    totals.join(updates_df, "feed_pos", "left_semi"),
                    ["feed_pos"],
                    "inner",
                )
                .filter(isnull("last_good") | (col("fetch") > col("last_good")))
                .groupBy("feed_pos")
                .count()
            )
            failure_streak = expr(
                "coalesce(count, 0) + coalesce(if(goes_on, before.failure_streak, 0), 0)"
            )
            return totals.join(streaks, "feed_pos", "left").withColumn(
                "failure_streak", failure_streak
            )

        feed_stats = fetches.groupBy("feed_pos").agg(
            count("*").alias("n_fetches"),
            count_if("failed").alias("n_failed"),
            F.max("fetch").alias("last_fetch"),
            F.max(when(~col("failed"), col("fetch"))).alias("last_good"),
        )
        metadata_columns = {
            "batch_id": lit(batch_id),
            "bucket": hash_bucket("feed_pos", self.buckets),
        }
        self._status.merge(feed_stats.withColumns(metadata_columns), merge_status)
