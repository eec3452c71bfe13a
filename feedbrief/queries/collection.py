"""Queries covering ingestion from feed snapshots into the daily store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from feedbrief.functions.times import format_date_time
from feedbrief.jobs import collect, maintain
from feedbrief.plans import collection, collection_audit
from feedbrief.plans.store import fill_null_text
from feedbrief.queries import sql_parts as sql
from feedbrief.queries.dataset import DOMESTIC, Dataset
from feedbrief.schemas import ARTICLE_TEXT, CSV_RECORD
from feedbrief.workspace import new_scratch_path

STORED_COLUMNS = [
    "collection_date",
    *ARTICLE_TEXT.names,
    "published_at",
    "collected_at",
]


def feed_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charset, status and entry count of each snapshot of a registered feed, quarantining invalid ones."""
    data = Dataset(spark, data_dir)
    parsed = collect.parse_and_quarantine_snapshots(
        data.snapshots(), data["feeds"], new_scratch_path(spark, "quarantine")
    )
    n_entries = size("entries").cast("long").alias("n_entries")
    return parsed.select(
        "snapshot_id", "collected_at", "feed_url", "charset", "status", n_entries
    )


def feed_entry_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid RSS and Atom snapshots into the entry table."""
    data = Dataset(spark, data_dir)
    output_root = new_scratch_path(spark, "entries")
    entries = collect.extract_entries(
        data.snapshots(),
        data["feeds"],
        f"{output_root}/entries",
        f"{output_root}/quarantine",
    )
    return entries.drop("collection_date")


def entry_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup and normalize whitespace in each entry's title and summary."""
    cleaned = collection.clean_entries(Dataset(spark, data_dir).spread("feed_entries"))
    return cleaned.select("entry_id", "title", "link", "summary").distinct()


CLEAN_ENTRIES_SQL = (
    f"WITH {sql.DATED_ENTRIES_CTE} SELECT entry_id, title, link, summary FROM entries"
)


def published_time_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's resolved publication timestamp, its origin, and its local date and time in Seoul."""
    resolved = collection.resolve_published(
        Dataset(spark, data_dir).spread("feed_entries")
    )
    distinct_entries = resolved.select(
        "entry_id", "published_at", "date_origin"
    ).distinct()
    return distinct_entries.withColumns(format_date_time("published_at"))


PUBLISHED_TIMES_SQL = f"""
WITH {sql.DATED_ENTRIES_CTE}
SELECT entry_id, published_at, date_origin, strftime({sql.to_seoul_time("published_at")}, '%Y-%m-%d') AS pub_date,
       strftime({sql.to_seoul_time("published_at")}, '%H:%M:%S') AS pub_time
FROM entries"""


def domestic_date_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's entries by date origin, along with its stale and future-dated entries."""
    return collection_audit.date_diagnostics(
        Dataset(spark, data_dir).spread("feed_entries"), DOMESTIC
    )


DATE_DIAGNOSTICS_SQL = f"""
WITH {sql.DATED_ENTRIES_CTE}
SELECT feed_url, {sql.is_domestic("feed_url")} AS domestic, count(*) AS n_entries,
       count(*) FILTER (date_origin = 'parsed') AS n_parsed, count(*) FILTER (date_origin = 'string') AS n_string,
       count(*) FILTER (date_origin = 'fallback') AS n_fallback, count(*) FILTER (stale) AS n_stale,
       count(*) FILTER (published_at > collected_at) AS n_future
FROM entries GROUP BY feed_url"""


def parser_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per feed, how much and how often the feed parser's timestamps differ from the raw date strings."""
    return collection_audit.parser_time_drift(
        Dataset(spark, data_dir).spread("feed_entries")
    )


PARSER_DRIFT_SQL = f"""
WITH {sql.DATED_ENTRIES_CTE}
SELECT feed_url, round((epoch_us(parsed) - epoch_us(written)) / 6e7)::BIGINT AS drift_minutes, count(*) AS n_entries,
       count(*) / sum(count(*)) OVER (PARTITION BY feed_url) AS share
FROM written_times WHERE parsed IS NOT NULL AND written IS NOT NULL
GROUP BY feed_url, drift_minutes QUALIFY drift_minutes <> 0"""


def daily_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recent entries that match a keyword into a new daily store, deduplicated by story and day."""
    data = Dataset(spark, data_dir)
    store_path = new_scratch_path(spark, "store")
    collect.store_entries(data.spread("feed_entries"), store_path, data.rules())
    return (
        collect.article_store_table(spark, store_path)
        .read()
        .select(*STORED_COLUMNS, "entry_id")
    )


DAILY_ARTICLES_SQL = f"WITH {sql.DAILY_ARTICLES_CTE} FROM daily"


def daily_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the parsed entries into a copy of the article store and return the result."""
    data = Dataset(spark, data_dir)
    store_path = new_scratch_path(spark, "store")
    maintain.load_store(data["articles"], store_path)
    collect.store_entries(data.spread("feed_entries"), store_path, data.rules())
    return fill_null_text(collect.article_store_table(spark, store_path).read()).select(
        *STORED_COLUMNS, "article_id"
    )


MERGED_STORE_SQL = f"""
WITH {sql.DAILY_ARTICLES_CTE}, {sql.STORED_ARTICLES_CTE}, both_kinds AS (
    SELECT {", ".join(STORED_COLUMNS)}, article_id FROM stored
    UNION ALL SELECT {", ".join(STORED_COLUMNS)}, NULL FROM daily
)
{sql.first_row_per_key("both_kinds", "collection_date, title, link", "article_id IS NULL, collected_at, article_id")}
    OR collection_date NOT IN (SELECT collection_date FROM daily)"""


def daily_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job, from raw snapshots to the article store and its CSV exports."""
    data = Dataset(spark, data_dir)
    output_root = new_scratch_path(spark, "collection")
    collect.collect_snapshots(
        data.snapshots(),
        data["feeds"],
        f"{output_root}/store",
        data.rules(),
        f"{output_root}/quarantine",
        f"{output_root}/daily",
    )
    stored_articles = collect.article_store_table(spark, f"{output_root}/store").read()
    return stored_articles.withColumns(format_date_time("published_at")).select(
        "collection_date", *CSV_RECORD.names
    )


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stale, irrelevant, duplicate and stored entries per day and feed."""
    data = Dataset(spark, data_dir)
    return collection_audit.collection_funnel(data.spread("feed_entries"), data.rules())


COLLECTION_FUNNEL_SQL = f"""
WITH {sql.DAILY_ARTICLES_CTE}, fates AS (
    SELECT collection_date, feed_url,
           CASE WHEN stale THEN 'stale' WHEN entry_id IN (SELECT entry_id FROM daily) THEN 'stored'
                WHEN entry_id IN (SELECT entry_id FROM qualifying) THEN 'repeated' ELSE 'irrelevant' END AS fate
    FROM entries
)
SELECT collection_date, feed_url, count(*) AS n_entries, count(*) FILTER (fate = 'stale') AS n_stale,
       count(*) FILTER (fate = 'irrelevant') AS n_irrelevant, count(*) FILTER (fate = 'repeated') AS n_repeated,
       count(*) FILTER (fate = 'stored') AS n_stored
FROM fates GROUP BY ALL"""


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries, daily rows and stories that lookback windows of one to seven days would collect."""
    data = Dataset(spark, data_dir)
    return collection_audit.lookback_sensitivity(
        data.spread("feed_entries"), data.rules()
    )


LOOKBACK_SENSITIVITY_SQL = f"""
WITH {sql.LEXICON_CTE}, {sql.DATED_ENTRIES_CTE}
SELECT latest_days, count(entry_id) AS n_entries,
       count(DISTINCT (collection_date, title, link)) FILTER (entry_id IS NOT NULL) AS n_daily_rows,
       count(DISTINCT (title, link)) FILTER (entry_id IS NOT NULL) AS n_stories
FROM range(1, 8) AS settings(latest_days)
LEFT JOIN (FROM entries WHERE {sql.IS_RELEVANT}) ON published_at >= collected_at - to_days(latest_days)
GROUP BY latest_days"""


def missed_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find relevant stories that were never stored because they were stale every time they were fetched."""
    data = Dataset(spark, data_dir)
    return collection_audit.find_missed_stories(
        data.spread("feed_entries"), data.rules()
    )


MISSED_STORIES_SQL = f"""
WITH {sql.DAILY_ARTICLES_CTE}
SELECT title, link, min(collected_at) AS first_seen_at, count(DISTINCT feed_url) AS n_feeds,
       min(epoch_us(collected_at) - epoch_us(published_at)) / 3.6e9 AS min_age_hours
FROM entries ANTI JOIN daily USING (title, link) WHERE {sql.IS_RELEVANT} GROUP BY title, link"""
