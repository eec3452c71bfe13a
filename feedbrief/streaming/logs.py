"""Streaming jobs over the translation and model call logs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedbrief.functions.columns import digest
from feedbrief.functions.language import is_korean
from feedbrief.functions.outcomes import rate_limited
from feedbrief.functions.times import local_date
from feedbrief.operators.frames import union_all
from feedbrief.operators.joins import broadcast_if_small, skew_safe_join
from feedbrief.operators.ranking import keep_first
from feedbrief.plans.analysis import (
    filter_by_language,
    is_usable_translation,
    latest_translations,
)
from feedbrief.plans.model_log import EPISODE_GAP_MINUTES, sessionize_rate_limited_calls
from feedbrief.schemas import (
    BINARY,
    DATE,
    TIMESTAMP,
    LONG,
    MODEL_CALLS,
    STRING,
    TRANSLATIONS,
    select_fields,
    build_schema,
)
from feedbrief.sinks.table import PartitionedTable
from feedbrief.streaming.keyed_log import MAX_BUCKET_BYTES, KeyedLog
from feedbrief.streaming.runner import for_each_batch
from feedbrief.workspace import materialize

_ATTEMPTS_SCHEMA = build_schema(TRANSLATIONS, text_key=BINARY)
_MATCHES_SCHEMA = build_schema(
    report_id=LONG,
    article_no=LONG,
    text_key=BINARY,
    translated_at=TIMESTAMP,
    translation_id=LONG,
    text_en=STRING,
)
_RATE_LIMITED_CALLS_SCHEMA = build_schema(
    select_fields(MODEL_CALLS, "call_id", "called_at", "task", "report_id"), day=DATE
)
_EPISODES_SCHEMA = build_schema(
    task=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    n_calls=LONG,
    n_reports=LONG,
    day=DATE,
)


@dataclass(frozen=True)
class _TextKeyedStore:
    """Text-keyed logs under ``home`` that start with ``buckets`` buckets and split any exceeding ``bucket_bytes``."""

    spark: SparkSession
    home: str
    buckets: int = 32
    bucket_bytes: int = MAX_BUCKET_BYTES

    def _log(
        self,
        name: str,
        schema: StructType,
        compact_fn: Callable[[DataFrame], DataFrame],
    ) -> KeyedLog:
        path = f"{self.home}/{name}"
        return KeyedLog(
            self.spark,
            path,
            schema,
            "text_key",
            self.buckets,
            compact_fn,
            max_bytes=self.bucket_bytes,
        )


class TranslationMemory(_TextKeyedStore):
    """The latest usable translation and the attempt count for each text, stored under ``home``.

    Writes are append-only, and each text's rows are merged on read. Attempts are counted by distinct ID rather
    than summed, so batch boundaries do not matter and batches may overlap or be redelivered.
    """

    def follow(self, translations: DataFrame) -> DataStreamWriter:
        """Apply each micro-batch of the translation log stream."""
        return for_each_batch(translations, lambda batch_df, _: self.apply(batch_df))

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert one batch of the translation log. A later failure never replaces a usable translation."""
        self._attempts.add(
            batch_df.filter(isnotnull("text")).withColumn("text_key", digest("text"))
        )

    def read(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Return one row per text, with a null translation if no attempt has been usable.

        If ``lookup_df`` is given, return only the texts in its ``text`` column and read only their buckets.
        """
        log = self._attempts
        is_usable = is_usable_translation()
        attempts = (
            log.read()
            if lookup_df is None
            else log.rows_for(lookup_df.select(digest("text").alias("text_key")))
        )
        counts = attempts.groupBy("text_key").agg(
            count_distinct("translation_id").alias("n_attempts")
        )
        translation_columns = (
            when(is_usable, col(name)).alias(name)
            for name in ("text_en", "translated_at", "translation_id")
        )
        return (
            _select_best_attempts(attempts)
            .join(counts, "text_key")
            .select("text", *translation_columns, "n_attempts")
        )

    @property
    def _attempts(self) -> KeyedLog:
        def compact_attempts(attempts: DataFrame) -> DataFrame:
            best_attempts = _select_best_attempts(attempts)
            join_keys = ["text_key", "translation_id"]
            return union_all(
                best_attempts,
                attempts.select(*join_keys)
                .distinct()
                .join(best_attempts, join_keys, "left_anti"),
            )

        return self._log("memory", _ATTEMPTS_SCHEMA, compact_attempts)


def _select_best_attempts(attempts: DataFrame) -> DataFrame:
    order_by = [
        is_usable_translation().desc(),
        desc_nulls_last("translated_at"),
        desc("translation_id"),
    ]
    return keep_first(attempts.filter(isnotnull("text")), ["text_key"], order_by)


class TranslationMatches(_TextKeyedStore):
    """Korean report articles matched to their latest translation or marked as waiting, stored under ``home``.

    A stream-stream join would pair every copy of a text with every attempt and could not retract a match.
    Instead, both sides are stored keyed by text. Each batch looks up its texts in the other side's buckets
    and appends the changed matches; a later translation supersedes an earlier match.
    """

    def follow(
        self, report_rows: DataFrame, translations: DataFrame
    ) -> DataStreamWriter:
        """Consume both streams in one query, so that the tables have a single writer."""
        korean_rows = filter_by_language(
            "ko", report_rows, lambda text: when(is_korean(text), "ko")
        )
        articles = korean_rows.select(
            "report_id", "article_no", digest("summary").alias("text_key")
        )
        usable_translations = translations.filter(
            is_usable_translation() & isnotnull("text")
        )
        combined_df = union_all(
            articles, usable_translations.withColumn("text_key", digest("text"))
        )
        return for_each_batch(combined_df, lambda batch_df, _: self._apply(batch_df))

    def read(self) -> DataFrame:
        """Return every Korean article seen so far, with its translation ``state``."""
        state = (
            when(isnull("translation_id"), "waiting")
            .otherwise("translated")
            .alias("state")
        )
        latest_matches = _get_latest_matches(self._matches.read())
        return latest_matches.select(
            "report_id",
            "article_no",
            state,
            "translation_id",
            col("text_en").alias("body_en"),
        )

    @property
    def _matches(self) -> KeyedLog:
        return self._log("matches", _MATCHES_SCHEMA, _get_latest_matches)

    def _apply(self, batch_df: DataFrame) -> None:
        translation_log = self._log(
            "translations", _ATTEMPTS_SCHEMA, latest_translations
        )
        article_columns = ["report_id", "article_no", "text_key"]
        translations = batch_df.filter(isnull("report_id")).select(
            *_ATTEMPTS_SCHEMA.names
        )
        articles = batch_df.filter(isnotnull("report_id")).select(*article_columns)
        translation_log.add(translations)
        new_matches = skew_safe_join(
            articles,
            latest_translations(translation_log.rows_for(articles)),
            ["text_key"],
        )
        existing_articles = (
            self._matches.rows_for(translations).select(*article_columns).distinct()
        )
        updated_matches = skew_safe_join(
            existing_articles, latest_translations(translations), ["text_key"], "inner"
        )
        self._matches.add(
            materialize(
                union_all(new_matches, updated_matches).select(*_MATCHES_SCHEMA.names)
            )
        )


def _get_latest_matches(matches: DataFrame) -> DataFrame:
    order_by = [desc_nulls_last("translated_at"), desc("translation_id")]
    return keep_first(matches, ["report_id", "article_no"], order_by)


@dataclass(frozen=True)
class QuotaEpisodes:
    """Episodes of model quota exhaustion, stored under ``home`` and partitioned by end date."""

    spark: SparkSession
    home: str
    gap_minutes: int = EPISODE_GAP_MINUTES

    def follow(self, calls: DataFrame) -> DataStreamWriter:
        """Rebuild the episodes around each batch's calls, from those days of a log of the rate-limited calls."""
        rate_limited_calls = calls.filter(rate_limited()).withColumn(
            "day", local_date("called_at", "UTC")
        )
        return for_each_batch(
            rate_limited_calls.select(*_RATE_LIMITED_CALLS_SCHEMA.names),
            lambda batch_df, _: self._apply(batch_df),
        )

    def read(self) -> DataFrame:
        """Return all episodes so far. A task's latest episode may still be ongoing."""
        return self._table.read().drop("day")

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.home}/episodes", _EPISODES_SCHEMA, "day"
        )

    def _apply(self, calls: DataFrame) -> None:
        gap = make_dt_interval(mins=lit(self.gap_minutes))
        start = F.min("called_at") - gap
        end = F.max("called_at") + gap
        start, end, start_date = calls.agg(
            unix_micros(start), unix_micros(end), local_date(start, "UTC")
        ).first()
        if start is None:
            return
        # Calls are counted by distinct ID, so duplicates from a replayed batch are harmless.
        call_log = PartitionedTable(
            self.spark, f"{self.home}/calls", _RATE_LIMITED_CALLS_SCHEMA, "day"
        )
        call_log.add(calls)

        # The batch can only extend or merge stored episodes that overlap its time range, padded by the gap.
        overlaps_batch = (unix_micros("last_at") > start) & (
            unix_micros("first_at") < end
        )
        affected_episodes = self._table.read(
            [day for day in self._table.partitions() if day >= start_date]
        ).filter(overlaps_batch)
        call_intervals = calls.select(
            "task",
            col("called_at").alias("first_at"),
            col("called_at").alias("last_at"),
        )
        bounds = F.min("first_at").alias("low"), F.max("last_at").alias("high")
        task_ranges = broadcast_if_small(
            union_all(affected_episodes, call_intervals).groupBy("task").agg(*bounds)
        )
        min_date, max_date = task_ranges.agg(
            local_date(F.min("low"), "UTC"), local_date(F.max("high"), "UTC")
        ).first()
        days = [day for day in call_log.partitions() if min_date <= day <= max_date]
        calls_in_range = (
            call_log.read(days)
            .join(task_ranges, "task")
            .filter("called_at BETWEEN low AND high")
        )
        rebuilt_episodes = sessionize_rate_limited_calls(
            calls_in_range, self.gap_minutes
        ).withColumn("day", local_date("last_at", "UTC"))
        self._table.rewrite(
            days,
            lambda stored_df: union_all(
                stored_df.filter(~overlaps_batch), rebuilt_episodes
            ),
        )
