"""Delivery of stored articles to each desk's daily CSV files."""

import logging
from codecs import BOM_UTF8
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, max_by, struct
from pyspark.sql.types import ArrayType

from feedbrief.functions.columns import or_empty
from feedbrief.operators.frames import union_all
from feedbrief.operators.joins import broadcast_if_small, skew_safe_join
from feedbrief.plans.desk_merge import (
    DESK_FILE_KEY,
    to_new_records,
    resolve_file_layouts,
    merge_records,
)
from feedbrief.schemas import DATE, LONG, STORY_KEY, STRING, build_schema
from feedbrief.settings import TIME_ZONE
from feedbrief.sinks.files import (
    format_csv_line,
    build_relative_path,
    update_long_files,
)
from feedbrief.sinks.table import PartitionedTable
from feedbrief.sources.article_csv import daily_file_name, read_files
from feedbrief.sources.csv_ranges import RANGE_BYTES
from feedbrief.sources.folders import STATUS_FOLDER, find_files
from feedbrief.storage import Journal
from feedbrief.workspace import materialize, materialize_as_table, transient_tables

# A router adds ``folder`` and ``file_date`` to stored articles, producing one row per article and target file.
Router = Callable[[DataFrame], DataFrame]

_DELIVERY_KEYS = [*DESK_FILE_KEY, "collection_date"]
_ATTEMPTS_SCHEMA = build_schema(
    run_no=LONG,
    folder=STRING,
    file_date=DATE,
    collection_date=DATE,
    n_articles=LONG,
    checksum=LONG,
    outcome=STRING,
    reason=STRING,
    own_columns=ArrayType(STRING),
)
_log = logging.getLogger(__name__)


def to_one_desk(articles: DataFrame) -> DataFrame:
    """Route every article to a single desk, targeting the root folder's file for its collection date."""
    return articles.withColumns(
        {"folder": lit(""), "file_date": col("collection_date")}
    )


def route_by_subscription(subscriptions: DataFrame) -> Router:
    """Build a router from a table that maps each desk's ``folder`` to the ``source`` feeds it subscribes to."""

    def route(articles: DataFrame) -> DataFrame:
        desks = subscriptions.select(
            or_empty("folder").alias("folder"), "source"
        ).distinct()
        return skew_safe_join(articles, desks, ["source"], "inner").withColumn(
            "file_date", col("collection_date")
        )

    return route


@dataclass(frozen=True)
class DeskDelivery:
    """Incrementally delivers articles from a store to the daily files of the desks under ``root``.

    A store partition is pending for a file until its articles are acknowledged by row count and a checksum of
    their ``keys``. A run records its dates in the outbox, then writes the files, and acknowledges last. A partition
    therefore stays pending after an interruption or while its file cannot be updated, and redelivery is idempotent.
    """

    store: PartitionedTable
    root: str
    route: Router = to_one_desk
    keys: Sequence[str] = STORY_KEY
    tz: str = TIME_ZONE
    range_bytes: int = RANGE_BYTES

    def run(self, days: Sequence[date] | None = None) -> DataFrame:
        """Deliver the store's ``days`` and any dates pending from earlier runs; return this run's :meth:`attempts`.

        ``days`` defaults to the partitions whose files have changed since the last run that used the default. Pass
        all dates to backfill a new desk. No other partitions or desk files are read.
        """
        run_no, pending_days, versions = self._last_run()
        if days is None:
            current_versions = self.store.versions()
            days = [
                day
                for day, version in current_versions.items()
                if version != versions.get(str(day))
            ]
            versions = {str(day): version for day, version in current_versions.items()}
        if not (days := sorted({*days, *pending_days})):
            return self.attempts([])

        self._outbox.write(run_no=run_no + 1, open_days=days, versions=versions)
        with transient_tables(self.store.spark):
            self._deliver(days, run_no + 1)
        attempts = self.attempts(days).filter(col("run_no") == run_no + 1)
        failed_days = self._attempts.partitions_of(
            attempts.filter("outcome != 'delivered'")
        )
        self._outbox.write(run_no=run_no + 1, open_days=failed_days, versions=versions)
        return attempts

    def attempts(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the ``outcome``, failure ``reason`` and preserved ``own_columns`` per run, file and collection date."""
        return self._attempts.read(days)

    def owed(self) -> DataFrame:
        """Return each file and collection date whose latest delivery attempt failed, with the ``reason``."""
        last_attempt = max_by(
            struct("n_articles", "outcome", "reason"), "run_no"
        ).alias("last")
        latest = (
            self.attempts(self._last_run()[1])
            .groupBy(*_DELIVERY_KEYS)
            .agg(last_attempt)
        )
        return latest.filter("last.outcome != 'delivered'").select(
            *_DELIVERY_KEYS, "last.n_articles", "last.reason"
        )

    def _deliver(self, days: Sequence[date], run_no: int) -> None:
        routed = self.route(self.store.read(days))
        checksum = F.sum(F.hash(*map(or_empty, self.keys))).alias("checksum")
        expected = routed.groupBy(*_DELIVERY_KEYS).agg(
            count("*").alias("n_articles"), checksum
        )
        acknowledged = self.attempts(days).filter("outcome = 'delivered'")
        pending = materialize(
            expected.join(acknowledged, expected.columns, "left_anti")
        )
        if not pending.isEmpty():
            pending_articles = routed.join(
                broadcast_if_small(pending.select(*_DELIVERY_KEYS)),
                _DELIVERY_KEYS,
                "left_semi",
            )
            outcomes = merge_into_files(
                pending_articles,
                self.root,
                self.keys,
                self.tz,
                range_bytes=self.range_bytes,
            )
            self._attempts.add(
                pending.join(outcomes, DESK_FILE_KEY).withColumn("run_no", lit(run_no))
            )

    def _last_run(self) -> tuple[int, list[date], dict[str, int]]:
        """Return the last run's number, its pending dates, and the last seen version of each store partition."""
        state = {"run_no": 0, "open_days": [], "versions": {}} | self._outbox.read()
        return (
            state["run_no"],
            list(map(date.fromisoformat, state["open_days"])),
            state["versions"],
        )

    @property
    def _outbox(self) -> Journal:
        return Journal(self.store.spark, f"{self.root}/{STATUS_FOLDER}/outbox")

    @property
    def _attempts(self) -> PartitionedTable:
        path = f"{self.root}/{STATUS_FOLDER}/deliveries"
        return PartitionedTable(
            self.store.spark, path, _ATTEMPTS_SCHEMA, "collection_date"
        )


def merge_into_files(
    articles: DataFrame,
    root: str,
    keys: Sequence[str] = STORY_KEY,
    tz: str = TIME_ZONE,
    standard_first: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Append routed articles to their daily files and return each file's ``outcome``.

    On success the outcome is 'delivered', and ``own_columns`` lists the desk's custom columns. A file that is
    'unreadable', 'unwritable' or concurrently 'changed' by the desk is left untouched and reported with a ``reason``.
    Records are deduplicated on ``keys``, keeping the first. Each file is read, sorted and written in parallel,
    then replaced atomically. See :func:`resolve_file_layouts` for ``standard_first``.
    """
    path = build_relative_path("folder", daily_file_name("file_date"))
    new_records = materialize(to_new_records(articles, tz))
    targets = materialize(
        find_files(new_records.select(*DESK_FILE_KEY).distinct(), root, path)
    )
    existing = read_files(targets.filter("is_file"), range_bytes, all_columns=True)
    layouts = materialize_as_table(
        resolve_file_layouts(targets, existing, standard_first), "desk-file-layouts"
    )
    readable = layouts.filter(isnull("reason")).select(
        *DESK_FILE_KEY, "version", "own_columns"
    )
    records = merge_records(layouts, existing, new_records, keys)
    updated = update_long_files(
        readable, records, root, path, "place", format_csv_line("fields"), BOM_UTF8
    )

    results = union_all(
        updated,
        layouts.filter(isnotnull("reason")).withColumn("fault", lit("unreadable")),
    )
    n_failed, n_with_custom_columns = results.selectExpr(
        "count(fault)", "count_if(size(own_columns) > 0)"
    ).first()
    if n_failed:
        _log.warning(
            "%d daily files below %s could not be updated and were left alone.",
            n_failed,
            root,
        )
    if n_with_custom_columns:
        _log.info(
            "%d daily files below %s have columns of their own, which were kept.",
            n_with_custom_columns,
            root,
        )
    return results.selectExpr(
        *DESK_FILE_KEY, "nvl(fault, 'delivered') AS outcome", "reason", "own_columns"
    )
