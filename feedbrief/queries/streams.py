"""Queries that replay a table through a streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from feedbrief.jobs.collect import article_store_table
from feedbrief.jobs.report import report_table
from feedbrief.plans.analysis import filter_by_language, top_articles
from feedbrief.queries import sql_parts as sql
from feedbrief.queries.collection import STORED_COLUMNS
from feedbrief.queries.dataset import REPORT_KEY_COLUMNS, Dataset
from feedbrief.queries.reports import REPORT_COLUMNS
from feedbrief.streaming.articles import (
    HeadlineLeaderboard,
    KeywordWindows,
    refresh_reports,
)
from feedbrief.streaming.ingest import (
    FeedStatusTracker,
    SnapshotIngestor,
    open_alert_log,
    ingest_entries,
    emit_new_story_alerts,
)
from feedbrief.streaming.logs import (
    QuotaEpisodes,
    TranslationMatches,
    TranslationMemory,
)
from feedbrief.streaming.runner import run_available_now
from feedbrief.streaming.story_filter import MIN_FILTERED_DAY_BYTES
from feedbrief.workspace import materialize, new_scratch_path

# Keep translation memory buckets small when each lookup reads only a few texts.
LOOKUP_BUCKET_BYTES = 256 << 10


def stream_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily store from a stream of feed entries. The result matches the batch job's output."""
    return _run_stream_ingest(Dataset(spark, data_dir), MIN_FILTERED_DAY_BYTES)


def stream_filtered_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily store from a stream, using a Bloom filter for every day regardless of its size."""
    return _run_stream_ingest(Dataset(spark, data_dir), 0)


def _run_stream_ingest(dataset: Dataset, min_filtered_bytes: int) -> DataFrame:
    base_path = new_scratch_path(dataset.spark, "ingest")
    job = ingest_entries(
        dataset.stream("feed_entries"),
        f"{base_path}/store",
        dataset.rules(),
        min_filtered_bytes,
    )
    run_available_now(job, f"{base_path}/checkpoint")
    return (
        article_store_table(dataset.spark, f"{base_path}/store")
        .read()
        .select(*STORED_COLUMNS, "entry_id")
    )


def stream_snapshot_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of snapshots and count processed snapshots and stored entries per day, feed and status."""
    dataset = Dataset(spark, data_dir)
    ingestor = SnapshotIngestor(spark, new_scratch_path(spark, "intake"))
    run_available_now(
        ingestor.follow(dataset.stream("feed_payloads"), dataset["feeds"]),
        f"{ingestor.home}/checkpoint",
    )
    return ingestor.totals()


def stream_new_story_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert log, with one row per relevant story, emitted when the story was first seen."""
    dataset = Dataset(spark, data_dir)
    base_path = new_scratch_path(spark, "alerts")
    run_available_now(
        emit_new_story_alerts(
            dataset.stream("feed_entries"), f"{base_path}/log", dataset.rules()
        ),
        f"{base_path}/checkpoint",
    )
    return open_alert_log(spark, f"{base_path}/log").read()


def stream_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's last successful fetch and consecutive failure count from a stream of snapshots."""
    tracker = FeedStatusTracker(spark, new_scratch_path(spark, "feed-status"))
    run_available_now(
        tracker.follow(Dataset(spark, data_dir).stream("feed_payloads")),
        f"{tracker.home}/checkpoint",
    )
    return tracker.read()


FEED_STATUS_SQL = f"""
WITH {sql.FETCHES_CTE}
SELECT feed_pos, count(*) AS n_fetches, count(*) FILTER (failed) AS n_failed, max(collected_at) AS last_fetch_at,
       last(error ORDER BY place) AS last_error, max(collected_at) FILTER (NOT failed) AS last_good_at,
       count(*) - coalesce(max(place) FILTER (NOT failed), 0) AS failure_streak
FROM fetches GROUP BY feed_pos"""


def stream_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh each Monday's weekly report from a stream of articles."""
    articles = Dataset(spark, data_dir).stream("articles")
    base_path = new_scratch_path(spark, "report-refresh")
    run_available_now(
        refresh_reports(articles, f"{base_path}/reports"), f"{base_path}/checkpoint"
    )
    return report_table(spark, f"{base_path}/reports").read().select(*REPORT_COLUMNS)


MONDAY_REPORTS_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, {sql.build_reports_cte("SELECT DISTINCT week_start + unnest([0, 7]) AS report_date FROM stored")}
SELECT {", ".join(REPORT_COLUMNS)} FROM reports"""


def stream_keyword_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword matches in a stream of articles over sliding 24-hour windows of publication time."""
    dataset = Dataset(spark, data_dir)
    base_path = new_scratch_path(spark, "keyword-windows")
    windows = KeywordWindows(spark, f"{base_path}/counts")
    run_available_now(
        windows.follow(dataset.stream("articles"), dataset.lexicon()),
        f"{base_path}/checkpoint",
    )
    return windows.read()


KEYWORD_WINDOWS_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, {sql.LEXICON_CTE}
SELECT window_start, keyword, count(*) AS n_rows
FROM (SELECT keyword, time_bucket(INTERVAL 6 HOUR, {sql.to_seoul_time("published_at")}) - to_hours(9 + unnest([0, 6, 12, 18]))
                 AS window_start
      FROM stored JOIN lexicon ON {sql.KEYWORD_MATCH} WHERE published_at IS NOT NULL)
GROUP BY ALL"""


def stream_newest_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the six latest stories per keyword from a stream of articles."""
    dataset = Dataset(spark, data_dir)
    leaderboard = HeadlineLeaderboard(spark, new_scratch_path(spark, "headlines"))
    run_available_now(
        leaderboard.follow(dataset.stream("articles"), dataset.lexicon()),
        f"{leaderboard.home}/checkpoint",
    )
    return leaderboard.read()


LATEST_HEADLINES_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, {sql.LEXICON_CTE}, hits AS (FROM stored JOIN lexicon ON {sql.KEYWORD_MATCH})
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY {sql.NEWEST_FIRST}) AS headline_no, article_id,
       published_at, title, link
FROM ({sql.first_row_per_key("hits", "keyword, title, link")}) QUALIFY headline_no <= 6"""


def translation_memory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert micro-batches of the translation log into a lookup table of the latest successful translations."""
    memory = TranslationMemory(spark, new_scratch_path(spark, "translation-memory"))
    run_available_now(
        memory.follow(Dataset(spark, data_dir).stream("translations")),
        f"{memory.home}/checkpoint",
    )
    return memory.read()


TRANSLATION_MEMORY_SQL = f"""
WITH {sql.LATEST_TRANSLATIONS_CTE}
SELECT text, text_en, {sql.to_utc("translated_at")} AS translated_at, translation_id, n_attempts
FROM (SELECT text, count(*) AS n_attempts FROM translations WHERE text IS NOT NULL GROUP BY text)
LEFT JOIN latest USING (text)"""


def translation_memory_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up translations for the Korean summaries among each report's top articles.

    The translation memory starts with a single bucket and adds buckets as it grows.
    """
    dataset = Dataset(spark, data_dir)
    memory = TranslationMemory(
        spark, new_scratch_path(spark, "translation-memory"), 1, LOOKUP_BUCKET_BYTES
    )
    run_available_now(
        memory.follow(dataset.stream("translations")), f"{memory.home}/checkpoint"
    )
    top_korean_articles = filter_by_language(
        "ko",
        top_articles(dataset["report_rows"], REPORT_KEY_COLUMNS),
        dataset.detector(),
    )
    return memory.read(materialize(top_korean_articles.selectExpr("summary AS text")))


LEADING_TRANSLATIONS_SQL = f"""
WITH {sql.LABELLED_ROWS_CTE}
FROM ({TRANSLATION_MEMORY_SQL})
WHERE text IN (SELECT summary FROM labelled WHERE place <= 6 AND long_enough AND lang = 'ko')"""


def stream_translation_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the report row and translation streams, marking each Korean article as translated or waiting."""
    dataset = Dataset(spark, data_dir)
    matches = TranslationMatches(spark, new_scratch_path(spark, "translation-matches"))
    job = matches.follow(dataset.stream("report_rows"), dataset.stream("translations"))
    run_available_now(job, f"{matches.home}/checkpoint")
    return matches.read()


TRANSLATION_MATCHES_SQL = f"""
WITH {sql.TRIMMED_ROWS_CTE}, {sql.LATEST_TRANSLATIONS_CTE}
SELECT report_id, article_no, if(text IS NULL, 'waiting', 'translated') AS state, translation_id, text_en AS body_en
FROM trimmed_rows LEFT JOIN latest ON text = summary WHERE length(summary) >= 30 AND {sql.is_korean("summary")}"""


def stream_quota_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The episodes of rate-limited calls per task, kept current while the call log arrives."""
    episodes = QuotaEpisodes(spark, new_scratch_path(spark, "quota-episodes"))
    run_available_now(
        episodes.follow(Dataset(spark, data_dir).stream("model_calls")),
        f"{episodes.home}/checkpoint",
    )
    return episodes.read()


QUOTA_EPISODES_SQL = f"""
WITH {sql.MODEL_CALLS_CTE}, pauses AS (
    SELECT *, called_at >= lag(called_at) OVER (PARTITION BY task ORDER BY called_at) + INTERVAL 10 MINUTE AS paused
    FROM calls WHERE status = 'rate_limited'
)
SELECT task, min(called_at) AS first_at, max(called_at) AS last_at, count(*) AS n_calls,
       count(DISTINCT report_id) AS n_reports
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY task ORDER BY called_at) AS episode FROM pauses)
GROUP BY task, episode"""
