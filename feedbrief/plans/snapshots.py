"""Parse landed feed snapshots into entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, posexplode, when

from feedbrief.functions.times import local_date
from feedbrief.operators.joins import broadcast_if_small
from feedbrief.settings import TIME_ZONE
from feedbrief.sources.feeds import parse_feed, with_payloads


def get_registered_snapshots(snapshots: DataFrame, feeds: DataFrame) -> DataFrame:
    """Deduplicate snapshots and add ``feed_url``, keeping those with a registered feed or a null ``feed_pos``."""
    registry = broadcast_if_small(feeds.select("feed_pos", "feed_url"))
    return (
        _deduplicate_snapshots(snapshots)
        .join(registry, "feed_pos", "left")
        .filter("feed_url IS NOT NULL OR feed_pos IS NULL")
    )


def _deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop redelivered snapshots, detecting duplicates by ``snapshot_id`` alone.

    If a ``delivery`` column distinguishes the copies, payloads are scanned once and never shuffled. Otherwise a second
    scan selects the duplicated snapshots, and only those are shuffled.
    """
    grouped = snapshots.groupBy("snapshot_id")
    n_copies = count("*").alias("n")
    if "delivery" in snapshots.columns:
        first_deliveries = broadcast_if_small(
            grouped.agg(F.min("delivery").alias("chosen"), n_copies)
            .filter("n > 1")
            .drop("n")
        )
        return (
            snapshots.join(first_deliveries, "snapshot_id", "left")
            .filter("chosen IS NULL OR chosen = delivery")
            .drop("chosen")
        )
    duplicate_ids = broadcast_if_small(grouped.agg(n_copies).filter("n > 1").drop("n"))
    deduplicated = snapshots.join(
        duplicate_ids, "snapshot_id", "left_semi"
    ).dropDuplicates(["snapshot_id"])
    return snapshots.join(duplicate_ids, "snapshot_id", "left_anti").unionByName(
        deduplicated
    )


def parse_snapshots(snapshots: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Parse payloads, adding ``collection_date``, ``charset``, ``status``, ``reason`` and ``entries``.

    Invalid snapshots are returned as rows rather than failing the job. Only those rows keep their
    ``payload``, so that it can be quarantined.
    """
    document = col("_document")
    fetched_payload = when(isnull("error"), col("payload"))
    return (
        with_payloads(snapshots)
        .withColumn("_document", parse_feed(fetched_payload))
        .select(
            "snapshot_id",
            "collected_at",
            local_date("collected_at", tz).alias("collection_date"),
            "feed_pos",
            "feed_url",
            "_document.charset",
            when(isnull("feed_pos"), "misplaced")
            .otherwise(document["status"])
            .alias("status"),
            coalesce("error", document["reason"]).alias("reason"),
            when(document["status"] != "ok", col("payload")).alias("payload"),
            "_document.entries",
        )
    )


def get_rejected_snapshots(parsed: DataFrame) -> DataFrame:
    """Return the snapshots whose ``status`` is not 'ok', without the ``entries`` column."""
    return parsed.filter(col("status") != "ok").drop("entries")


def feed_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per RSS item or Atom entry; ``entry_pos`` is its zero-based position in the document."""
    exploded = parsed.select("*", posexplode("entries").alias("_place", "_entry"))
    entry_pos = col("_place").cast("long").alias("entry_pos")
    return exploded.select(
        "snapshot_id",
        entry_pos,
        "collected_at",
        "feed_pos",
        "feed_url",
        "_entry.*",
        "collection_date",
    )
