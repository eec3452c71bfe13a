"""Build daily articles from feed entries: clean text, resolve timestamps, filter and deduplicate."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_trunc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from feedbrief.functions.columns import or_empty
from feedbrief.functions.keywords import Lexicon
from feedbrief.functions.text import clean_text, search_text
from feedbrief.functions.times import (
    MICROS_PER_DAY,
    local_date,
    micros_between,
    parse_feed_time,
)
from feedbrief.operators.frames import conform_to_schema, with_column_no_pushdown
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.ranking import keep_first
from feedbrief.schemas import ARRIVAL_ORDER, ARTICLE_TEXT, DAILY_STORE, STORY_KEY
from feedbrief.settings import LOOKBACK_DAYS, TIME_ZONE
from feedbrief.sinks.table import FILE, LOCATION_COLUMNS

DAILY_KEY = (*STORY_KEY, "collection_date")


@dataclass(frozen=True)
class CollectionRules:
    """Collection settings: entry filters, the time zone for collection dates, and the deduplication ``keys``."""

    lexicon: Lexicon
    lookback_days: int = LOOKBACK_DAYS
    tz: str = TIME_ZONE
    keys: Sequence[str] = STORY_KEY

    @property
    def daily_key(self) -> list[str]:
        return [*self.keys, "collection_date"]


def clean_entries(entries: DataFrame) -> DataFrame:
    """Add ``title`` and ``summary`` as plain text. ``link`` is unchanged except that null becomes ''."""
    return entries.withColumns(
        {
            "title": clean_text("title_raw"),
            "link": or_empty("link"),
            "summary": clean_text("summary_raw"),
        }
    )


def resolve_published(entries: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Add ``published_at`` and a ``date_origin`` column recording its source.

    Uses the feed parser's timestamp ('parsed'), then the raw date string ('string'), then the collection
    time ('fallback'), so an undated entry always counts as recent.
    """
    if "published_parsed" not in entries.columns:
        entries = entries.withColumn("published_parsed", lit(None).cast("timestamp"))
    is_unparsed = isnull("published_parsed")
    with_raw_timestamp = with_column_no_pushdown(
        entries, "_written", when(is_unparsed, parse_feed_time("published_raw", tz))
    )
    origin = (
        when(~is_unparsed, "parsed")
        .when(isnotnull("_written"), "string")
        .otherwise("fallback")
    )
    published_at = coalesce("published_parsed", "_written", "collected_at")
    return with_raw_timestamp.withColumns(
        {"published_at": published_at, "date_origin": origin}
    ).drop("_written")


def is_recent(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Return whether a row was published at most ``lookback_days`` before collection. Future timestamps pass."""
    return (
        micros_between("published_at", "collected_at") <= lookback_days * MICROS_PER_DAY
    )


def filter_by_keywords(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep rows whose combined title and summary contain a keyword. A phrase may span both fields."""
    flagged = with_column_no_pushdown(
        articles, "_relevant", lexicon.matches(search_text())
    )
    return flagged.filter("_relevant").drop("_relevant")


def filter_qualifying_entries(entries: DataFrame, rules: CollectionRules) -> DataFrame:
    """Return recent, relevant entries with resolved timestamps and clean text. The cheap recency filter runs first."""
    recent = resolve_published(entries, rules.tz).filter(is_recent(rules.lookback_days))
    return filter_by_keywords(clean_entries(recent), rules.lexicon)


def build_qualifying_articles(entries: DataFrame, rules: CollectionRules) -> DataFrame:
    """Conform qualifying entries to the daily store schema without deduplicating. Supports streaming DataFrames."""
    columns = {
        "collection_date": local_date("collected_at", rules.tz),
        "published_at": date_trunc("second", "published_at"),
        "source": col("feed_url"),
    }
    return conform_to_schema(
        filter_qualifying_entries(entries, rules).withColumns(columns), DAILY_STORE
    )


def build_daily_articles(entries: DataFrame, rules: CollectionRules) -> DataFrame:
    """Deduplicate qualifying entries, keeping the first to arrive per story and collection date."""
    return keep_first(
        build_qualifying_articles(entries, rules), rules.daily_key, ARRIVAL_ORDER
    )


def filter_new_articles(
    articles: DataFrame, stored: DataFrame, daily_key: Sequence[str]
) -> DataFrame:
    """Return articles whose ``daily_key`` is not in ``stored``. Only the key columns of ``stored`` are read."""
    return articles.join(
        stored.fillna("", ARTICLE_TEXT.names), list(daily_key), "left_anti"
    )


def find_stored_duplicates(
    stored_with_location: DataFrame, daily_key: Sequence[str]
) -> DataFrame:
    """Return the arrival order and location columns of every stored row except the first per ``daily_key``."""
    keyed = stored_with_location.fillna("", ARTICLE_TEXT.names).select(
        *daily_key, struct(*ARRIVAL_ORDER, *LOCATION_COLUMNS).alias("_own")
    )
    key_stats = keyed.groupBy(*daily_key).agg(
        F.min("_own").alias("_first"), count("*").alias("_copies")
    )
    duplicates = skew_safe_join(
        keyed, key_stats.filter("_copies > 1"), daily_key, "inner"
    )
    return duplicates.filter("_own != _first").select("_own.*")


def find_earlier_than_stored(
    new_articles: DataFrame, stored_with_location: DataFrame, daily_key: Sequence[str]
) -> DataFrame:
    """Return the first new row per ``daily_key``, if its key is not stored or it precedes all stored rows with that key.

    :data:`FILE` holds the file of the stored row being replaced, or null if the key is new.
    """
    arrival_order = struct(*ARRIVAL_ORDER)
    earliest_stored = stored_with_location.groupBy(*daily_key).agg(
        F.min(arrival_order).alias("_holder"), F.min(FILE).alias(FILE)
    )
    joined = keep_first(new_articles, daily_key, ARRIVAL_ORDER).join(
        earliest_stored, list(daily_key), "left"
    )
    return joined.filter(isnull("_holder") | (arrival_order < col("_holder"))).drop(
        "_holder"
    )
