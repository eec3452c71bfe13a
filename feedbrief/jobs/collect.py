"""Daily collection jobs that ingest snapshots or parsed entries into the daily store or a desk's daily files."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    size,
    timestamp_micros,
    unix_micros,
)

from feedbrief.batches import small_batches
from feedbrief.functions.times import format_date_time, local_date
from feedbrief.jobs.deliver import DeskDelivery, merge_into_files, to_one_desk
from feedbrief.operators.joins import broadcast_if_small
from feedbrief.operators.ranking import add_row_number
from feedbrief.plans.collection import (
    CollectionRules,
    build_daily_articles,
    filter_new_articles,
    build_qualifying_articles,
    find_stored_duplicates,
)
from feedbrief.plans.snapshots import (
    feed_entries,
    parse_snapshots,
    get_registered_snapshots,
    get_rejected_snapshots,
)
from feedbrief.plans.store import get_arrival_order_columns
from feedbrief.schemas import (
    ARTICLE_CSV_COLUMNS,
    DAILY_STORE,
    PARSED_ENTRIES,
    QUARANTINE,
    RECEIPTS,
    STORY_KEY,
)
from feedbrief.settings import TIME_ZONE
from feedbrief.sinks.files import write_csv_parts, write_long_csv_files
from feedbrief.sinks.table import PartitionedTable, write_table
from feedbrief.sources.article_csv import daily_file_name
from feedbrief.sources.folders import STATUS_FOLDER
from feedbrief.sources.landing import LandingArea
from feedbrief.storage import Journal
from feedbrief.workspace import cached, materialize

# Relative to a desk's folder: the daily files that the last merge skipped because it could not update them.
SKIPPED_DAYS_DIR = f"{STATUS_FOLDER}/skipped_days"
# Relative to a desk's folder: the custom (non-standard) columns that the last merge preserved.
CUSTOM_COLUMNS_DIR = f"{STATUS_FOLDER}/own_columns"

# Relative to a store: the landing area's listing watermark and the collection run counter.
_WATERMARK_DIR = f"{STATUS_FOLDER}/frontier"
_RUNS_DIR = f"{STATUS_FOLDER}/runs"

_log = logging.getLogger(__name__)


def article_store_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the article store, partitioned by collection date."""
    return PartitionedTable(spark, path, DAILY_STORE, "collection_date")


def processed_snapshots_table(spark: SparkSession, store_path: str) -> PartitionedTable:
    """Return a store's table of snapshots processed by :func:`collect_snapshots`, partitioned by collection date."""
    return PartitionedTable(
        spark,
        f"{store_path}/{STATUS_FOLDER}/handled_snapshots",
        RECEIPTS,
        "collection_date",
    )


def parse_and_quarantine_snapshots(
    snapshots: DataFrame, feeds: DataFrame, quarantine_path: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Parse each registered feed's snapshots once. Count the invalid ones and quarantine them with payload and reason."""
    with small_batches(snapshots.sparkSession):
        parsed = materialize(
            parse_snapshots(get_registered_snapshots(snapshots, feeds), tz)
        )
    rejected = get_rejected_snapshots(parsed)
    if counts := dict(rejected.groupBy("status").count().collect()):
        quarantine = PartitionedTable(
            snapshots.sparkSession, quarantine_path, QUARANTINE, "collection_date"
        )
        quarantine.add_missing(rejected, ["snapshot_id"])
        _log.warning("Quarantined snapshots by status: %s", counts)
    return parsed


def extract_entries(
    snapshots: DataFrame,
    feeds: DataFrame,
    entries_path: str,
    quarantine_path: str,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Insert the snapshots' new entries into the table at ``entries_path`` and return the full table."""
    table = PartitionedTable(
        snapshots.sparkSession, entries_path, PARSED_ENTRIES, "collection_date"
    )
    entries = feed_entries(
        parse_and_quarantine_snapshots(snapshots, feeds, quarantine_path, tz)
    )
    table.add_missing(entries, ["snapshot_id", "entry_pos"])
    return table.read()


def store_entries(
    entries: DataFrame, store_path: str, rules: CollectionRules
) -> Sequence[date]:
    """Merge recent, relevant entries into the store, deduplicating stories per day, and return the batch's dates.

    Existing rows take precedence and other partitions are not read, so rerunning a batch is idempotent. New
    stories are appended as new files, and an existing file is rewritten only if it contains a duplicate.
    """
    store = article_store_table(entries.sparkSession, store_path)
    with cached(build_daily_articles(entries, rules)) as batch:
        if days := store.partitions_of(batch):
            if {*days} & {*store.partitions()}:
                store.replace_rows(
                    find_stored_duplicates(store.locate(days), rules.daily_key)
                )
            store.add(filter_new_articles(batch, store.read(days), rules.daily_key))
    return days


def collect_snapshots(
    snapshots: DataFrame | LandingArea,
    feeds: DataFrame,
    store_path: str,
    rules: CollectionRules,
    quarantine_path: str,
    export_folder: str | None = None,
    desk_folder: str | None = None,
    until: date | None = None,
) -> Sequence[date]:
    """Incrementally ingest unprocessed snapshots and return the dates that received new articles.

    Only unprocessed snapshots are read, and for a landing area only runs past the watermark are listed. Snapshots
    collected after the ``until`` date are deferred to a later run. New stories are appended to their date
    partitions, where existing rows always take precedence. Those dates are then exported as part files to
    ``export_folder`` and delivered to the daily files in ``desk_folder``, along with any pending deliveries.

    Snapshots are marked as processed last, so an interrupted run is safe to retry: it inserts the missing rows
    and exports every date its snapshots contributed to.
    """
    spark = feeds.sparkSession
    if isinstance(snapshots, LandingArea):
        with snapshots.unsettled(
            Journal(spark, f"{store_path}/{_WATERMARK_DIR}"), until, rules.tz
        ) as listed_snapshots:
            output_paths = quarantine_path, export_folder, desk_folder
            return collect_snapshots(
                listed_snapshots, feeds, store_path, rules, *output_paths, until
            )

    store = article_store_table(spark, store_path)
    processed_table = processed_snapshots_table(spark, store_path)
    if until is not None:
        snapshots = snapshots.filter(local_date("collected_at", rules.tz) <= until)
    parsed = parse_and_quarantine_snapshots(
        _filter_unprocessed_snapshots(snapshots, processed_table, rules.tz),
        feeds,
        quarantine_path,
        rules.tz,
    )
    batch_days = store.partitions_of(parsed)
    store.add(
        filter_new_articles(
            build_daily_articles(feed_entries(parsed), rules),
            store.read(batch_days),
            rules.daily_key,
        )
    )

    added_counts = (
        store.read(batch_days).groupBy("snapshot_id").agg(count("*").alias("n_added"))
    )
    processed = parsed.select(
        "snapshot_id", "collection_date", "status", size("entries").alias("n_entries")
    )
    processed = materialize(
        processed.join(added_counts, "snapshot_id", "left").fillna(0, ["n_added"])
    )
    days = store.partitions_of(processed.filter("n_added > 0"))
    if days and export_folder is not None:
        export_daily_files(store.read(days), export_folder, rules.tz)
    if desk_folder is not None:
        DeskDelivery(store, desk_folder, keys=rules.keys, tz=rules.tz).run(days)

    run_journal = Journal(spark, f"{store_path}/{_RUNS_DIR}")
    run_no = run_journal.read().get("run_no", 0) + 1
    processed_table.add(processed.withColumn("run_no", lit(run_no)))
    run_journal.write(run_no=run_no, days=days)
    return days


def _filter_unprocessed_snapshots(
    snapshots: DataFrame, processed_table: PartitionedTable, tz: str
) -> DataFrame:
    """Return unprocessed snapshots. Their time range is pushed down to the table scan to skip older payloads."""
    if not processed_table.partitions():
        return snapshots
    ids = snapshots.select(
        "snapshot_id",
        "collected_at",
        local_date("collected_at", tz).alias("collection_date"),
    )
    with cached(
        ids.join(
            processed_table.read(processed_table.partitions_of(ids)),
            "snapshot_id",
            "left_anti",
        )
    ) as unprocessed:
        time_range = unprocessed.agg(
            unix_micros(F.min("collected_at")), unix_micros(F.max("collected_at"))
        ).first()
        in_time_range = col("collected_at").between(
            *(timestamp_micros(lit(bound).cast("long")) for bound in time_range)
        )
        return snapshots.filter(in_time_range).join(
            broadcast_if_small(unprocessed.select("snapshot_id")),
            "snapshot_id",
            "left_semi",
        )


def export_daily_files(
    articles: DataFrame, folder: str, tz: str = TIME_ZONE, in_parts: bool = True
) -> int:
    """Export each collection date as six-column CSV in arrival order and return the number of dates.

    By default each date is written in parallel as a directory of part files, which suits a full store. Set
    ``in_parts=False`` to concatenate the parts into one file per date for a desk.
    """
    numbered = add_row_number(
        articles, ["collection_date"], get_arrival_order_columns(articles), "row_no"
    )
    records = numbered.withColumns(format_date_time("published_at", tz))
    write = write_csv_parts if in_parts else write_long_csv_files
    return write(
        records,
        folder,
        daily_file_name("collection_date"),
        "row_no",
        ARTICLE_CSV_COLUMNS,
    )


def collect_into_daily_files(
    entries: DataFrame, folder: str, rules: CollectionRules
) -> Sequence[date]:
    """Merge recent, relevant entries directly into the daily files of a desk that has no store."""
    return merge_daily_files(
        build_qualifying_articles(entries, rules), folder, rules.keys, rules.tz
    )


def merge_daily_files(
    articles: DataFrame,
    folder: str,
    keys: Sequence[str] = STORY_KEY,
    tz: str = TIME_ZONE,
) -> Sequence[date]:
    """Append articles to a desk's daily files and return the dates that were rewritten.

    Records are deduplicated on ``keys``, keeping the first, so existing records take precedence. Each date remains
    a single file, with the six standard columns followed by the desk's custom columns, which are recorded in
    :data:`CUSTOM_COLUMNS_DIR`. A file that cannot be updated is left unchanged and recorded in
    :data:`SKIPPED_DAYS_DIR`. There is no store to retry from, so it only receives its articles if they are
    merged again.
    """
    outcomes = merge_into_files(
        to_one_desk(articles), folder, keys, tz, standard_first=True
    )
    write_table(
        outcomes.filter(isnotnull("reason")).select("file_date", "reason"),
        f"{folder}/{SKIPPED_DAYS_DIR}",
    )
    write_table(
        outcomes.select("file_date", explode("own_columns").alias("name")),
        f"{folder}/{CUSTOM_COLUMNS_DIR}",
    )
    return sorted(
        day
        for (day,) in outcomes.filter("outcome = 'delivered'")
        .select("file_date")
        .collect()
    )
