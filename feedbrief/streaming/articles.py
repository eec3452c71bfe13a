"""Streaming jobs over stored articles: incremental reports, keyword counts and a headline leaderboard."""

import calendar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    explode,
    from_utc_timestamp,
    isnotnull,
    struct,
    to_utc_timestamp,
    trunc,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from feedbrief.functions.columns import hash_bucket
from feedbrief.functions.keywords import Lexicon
from feedbrief.functions.text import search_text
from feedbrief.functions.times import local_date
from feedbrief.jobs.report import report_table
from feedbrief.operators.frames import union_all
from feedbrief.operators.ranking import top_per_group
from feedbrief.plans.reports import (
    assemble_reports,
    newest_first_order,
    report_dates_covering,
)
from feedbrief.plans.store import (
    get_arrival_order_columns,
    deduplicate_stories,
    fill_null_text,
)
from feedbrief.schemas import (
    ARRIVAL_ORDER,
    DAILY_STORE,
    DATE,
    TIMESTAMP,
    LONG,
    STORY_KEY,
    STRING,
    select_fields,
    build_schema,
)
from feedbrief.settings import REPORT_DAYS, TIME_ZONE
from feedbrief.sinks.table import PartitionedTable
from feedbrief.streaming.runner import BatchLog, for_each_batch

_WINDOW_COUNTS_SCHEMA = build_schema(
    window_start=TIMESTAMP, keyword=STRING, n_rows=LONG, month=DATE
)
_HEADLINE_SCHEMA = build_schema(
    select_fields(DAILY_STORE, *STORY_KEY, *ARRIVAL_ORDER, "published_at"),
    keyword=STRING,
)
_LEADERBOARD_SCHEMA = build_schema(_HEADLINE_SCHEMA, headline_no=LONG, bucket=LONG)


def refresh_reports(
    articles: DataFrame,
    reports_path: str,
    weekday: int = calendar.MONDAY,
    report_days: int = REPORT_DAYS,
) -> DataStreamWriter:
    """Incrementally update the reports dated on ``weekday``; each batch rewrites only the affected reports.

    A story's earliest row is also the earliest in any subset that contains it, so the stored reports are
    the only state required.
    """
    reports = report_table(articles.sparkSession, reports_path)
    report_dates = F.filter(
        report_dates_covering("collection_date", report_days),
        lambda day: F.weekday(day) == int(weekday),
    )

    def rebuild_reports(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return assemble_reports(union_all(stored_df.drop("article_no"), new_df))

    report_articles = articles.withColumn("report_date", explode(report_dates))
    return for_each_batch(
        report_articles, lambda batch_df, _: reports.merge(batch_df, rebuild_reports)
    )


@dataclass(frozen=True)
class KeywordWindows:
    """Keyword hit counts over 24-hour windows of publication time, sliding every six hours in time zone ``tz``."""

    spark: SparkSession
    path: str
    tz: str = TIME_ZONE

    def follow(self, articles: DataFrame, lexicon: Lexicon) -> DataStreamWriter:
        """Upsert the counts that each batch changes. The state is one count per window and keyword."""
        hits = articles.filter(isnotnull("published_at")).select(
            from_utc_timestamp("published_at", self.tz).alias("clock_time"),
            explode(lexicon.hits(search_text())).alias("keyword"),
        )
        window_start = to_utc_timestamp("window.start", self.tz)
        counts = (
            hits.groupBy(window("clock_time", "24 hours", "6 hours"), "keyword")
            .agg(count("*").alias("n_rows"))
            .withColumns(
                {
                    "window_start": window_start,
                    "month": trunc(local_date(window_start, self.tz), "month"),
                }
            )
        )
        return for_each_batch(
            counts,
            lambda batch_df, _: self._table.upsert(
                batch_df, ["window_start", "keyword"]
            ),
        )

    def read(self) -> DataFrame:
        """Return the current hit count ``n_rows`` per ``window_start`` and ``keyword``."""
        return self._table.read().drop("month")

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path, _WINDOW_COUNTS_SCHEMA, "month")


@dataclass(frozen=True)
class HeadlineLeaderboard:
    """The ``size`` newest stories per keyword, stored under ``home``.

    A batch usually only needs to be ranked against the current leaderboard. However, a late row can be the
    earliest version of a ranked story and give it an older date, promoting a previously unranked story. To
    handle this, every keyword's stories are also logged; the log is read only when a ranked story's date changes.
    """

    spark: SparkSession
    home: str
    size: int = 6
    buckets: int = 4

    def follow(self, articles: DataFrame, lexicon: Lexicon) -> DataStreamWriter:
        """Update the leaderboard after each batch. The state is the earliest row per story and keyword."""
        earliest_df = (
            fill_null_text(articles)
            .withColumn("keyword", explode(lexicon.hits(search_text())))
            .groupBy(*STORY_KEY, "keyword")
            .agg(
                F.min(
                    struct(*get_arrival_order_columns(articles), "published_at")
                ).alias("first")
            )
        )
        return for_each_batch(
            earliest_df.select("keyword", *STORY_KEY, "first.*"), self._apply
        )

    def read(self) -> DataFrame:
        """Return the current leaderboard; ``headline_no`` ranks each keyword's stories, newest first."""
        return self._board.read().select(
            "keyword", "headline_no", "article_id", "published_at", *STORY_KEY
        )

    @property
    def _board(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.home}/board", _LEADERBOARD_SCHEMA, "bucket"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        story_log = BatchLog(self.spark, f"{self.home}/stories", _HEADLINE_SCHEMA)
        story_log.record(batch_id, batch_df)

        def merge_leaderboard(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            ranked_df = stored_df.select(
                "keyword", *STORY_KEY, col("published_at").alias("shown_at")
            )
            redated_df = updates_df.join(ranked_df, ["keyword", *STORY_KEY]).filter(
                ~equal_null("published_at", "shown_at")
            )
            # Safe to collect: bounded by the keyword list and usually empty, in which case Spark prunes the log scan.
            stale_keywords = [
                row.keyword for row in redated_df.select("keyword").distinct().collect()
            ]
            candidates_df = union_all(
                stored_df,
                updates_df,
                story_log.read().filter(col("keyword").isin(stale_keywords)),
            )
            deduplicated_df = deduplicate_stories(
                candidates_df.select(*_HEADLINE_SCHEMA.names), "keyword"
            )
            return self._placed(
                top_per_group(
                    deduplicated_df,
                    ["keyword"],
                    newest_first_order(ARRIVAL_ORDER),
                    self.size,
                    "headline_no",
                )
            )

        self._board.merge(self._placed(batch_df), merge_leaderboard)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", hash_bucket("keyword", self.buckets))
