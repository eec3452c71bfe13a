"""Audit the collection rules: how dates are resolved, which entries are dropped and which stories are missed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    when,
)

from feedbrief.functions.text import contains_any, search_text
from feedbrief.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    local_date,
    micros_between,
    parse_feed_time,
)
from feedbrief.operators.frames import union_all, with_column_no_pushdown
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.ranking import keep_first
from feedbrief.plans.collection import (
    DAILY_KEY,
    CollectionRules,
    clean_entries,
    is_recent,
    filter_by_keywords,
    filter_qualifying_entries,
    resolve_published,
)
from feedbrief.schemas import ARRIVAL_ORDER, STORY_KEY
from feedbrief.settings import LOOKBACK_DAYS, TIME_ZONE
from feedbrief.workspace import materialize


def date_diagnostics(
    entries: DataFrame,
    domestic_url_substrings: Sequence[str],
    lookback_days: int = LOOKBACK_DAYS,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Count each feed's entries by date origin, along with how many were stale or future-dated.

    A feed is flagged ``domestic`` if its URL contains any of ``domestic_url_substrings``.
    """
    entry_flags = resolve_published(entries, tz).select(
        "entry_id",
        "feed_url",
        "date_origin",
        (~is_recent(lookback_days)).alias("stale"),
        (col("published_at") > col("collected_at")).alias("future"),
    )
    origins = ("parsed", "string", "fallback")
    return (
        entry_flags.distinct()
        .groupBy(
            "feed_url",
            contains_any("feed_url", domestic_url_substrings).alias("domestic"),
        )
        .agg(
            count("*").alias("n_entries"),
            *(
                count_if(col("date_origin") == origin).alias(f"n_{origin}")
                for origin in origins
            ),
            count_if("stale").alias("n_stale"),
            count_if("future").alias("n_future"),
        )
    )


def parser_time_drift(entries: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Count entries whose parsed timestamp differs from the raw date string, per feed and ``drift_minutes``.

    Collection prefers the parsed timestamp, so a parser that misreads a feed's time zone silently shifts all
    its articles. This appears as a single drift value with a large ``share`` of the entries that have both timestamps.
    """
    drift = F.round(
        micros_between(parse_feed_time("published_raw", tz), "published_parsed")
        / MICROS_PER_MINUTE
    )
    with_drift = with_column_no_pushdown(
        entries.filter(isnotnull("published_parsed")),
        "drift_minutes",
        drift.cast("long"),
    )
    counts = materialize(
        with_drift.dropna(subset="drift_minutes")
        .groupBy("feed_url", "drift_minutes")
        .agg(count_distinct("entry_id").alias("n_entries"))
    )
    totals = counts.groupBy("feed_url").agg(F.sum("n_entries").alias("total"))
    drifted = skew_safe_join(
        counts.filter(col("drift_minutes") != 0), totals, ["feed_url"]
    )
    return drifted.withColumn("share", col("n_entries") / col("total")).drop("total")


def find_missed_stories(entries: DataFrame, rules: CollectionRules) -> DataFrame:
    """Return relevant stories that were never stored because they were stale every time they were seen.

    ``min_age_hours`` is the smallest lookback window that would have included the story.
    """
    relevant = filter_by_keywords(clean_entries(entries), rules.lexicon)
    age_hours = micros_between("published_at", "collected_at") / MICROS_PER_HOUR
    return (
        resolve_published(relevant, rules.tz)
        .groupBy(*STORY_KEY)
        .agg(
            bool_or(is_recent(rules.lookback_days)).alias("stored"),
            F.min("collected_at").alias("first_seen_at"),
            count_distinct("feed_url").alias("n_feeds"),
            F.min(age_hours).alias("min_age_hours"),
        )
        .filter(~col("stored"))
        .drop("stored")
    )


def collection_funnel(entries: DataFrame, rules: CollectionRules) -> DataFrame:
    """Count stale, irrelevant, duplicate and stored entries per collection date and feed."""
    outcome = (
        when(~is_recent(rules.lookback_days), "stale")
        .when(rules.lexicon.matches(search_text()), "kept")
        .otherwise("irrelevant")
    )
    arrival_columns = [name for name in ARRIVAL_ORDER if name in entries.columns]
    is_qualifying = col("fate") == "kept"
    # Cleaning and keyword matching are expensive, so materialize a narrow projection and reuse it for both counts.
    classified = materialize(
        with_column_no_pushdown(
            clean_entries(resolve_published(entries, rules.tz)), "fate", outcome
        ).select(
            local_date("collected_at", rules.tz).alias("collection_date"),
            "feed_url",
            "fate",
            *arrival_columns,
            *(when(is_qualifying, col(name)).alias(name) for name in STORY_KEY),
        )
    )
    distinct_entries = classified.select(
        "collection_date", "feed_url", "fate", "entry_id"
    ).distinct()
    deduplicated = keep_first(
        classified.filter(is_qualifying), DAILY_KEY, arrival_columns
    )
    stored = deduplicated.select(
        "collection_date", "feed_url", lit("stored").alias("fate")
    )

    def count_outcomes(*outcomes: str) -> Column:
        return count_if(col("fate").isin(*outcomes))

    return (
        union_all(distinct_entries, stored)
        .groupBy("collection_date", "feed_url")
        .agg(
            count_outcomes("stale", "irrelevant", "kept").alias("n_entries"),
            count_outcomes("stale").alias("n_stale"),
            count_outcomes("irrelevant").alias("n_irrelevant"),
            (count_outcomes("kept") - count_outcomes("stored")).alias("n_repeated"),
            count_outcomes("stored").alias("n_stored"),
        )
    )


def lookback_sensitivity(
    entries: DataFrame, rules: CollectionRules, max_days: int = 7
) -> DataFrame:
    """Count the entries, daily rows and stories that each lookback from 1 to ``max_days`` days would collect.

    Runs in a single pass: each lookback has its own counters, aggregated by daily key, then by story, then overall.
    """
    lookbacks = range(1, max_days + 1)
    candidates = filter_qualifying_entries(
        entries, replace(rules, lookback_days=max_days)
    )
    min_lookback_days = coalesce(*(when(is_recent(days), days) for days in lookbacks))
    distinct_entries = candidates.select(
        "entry_id",
        local_date("collected_at", rules.tz).alias("collection_date"),
        *STORY_KEY,
        min_lookback_days.alias("needs"),
    ).distinct()
    per_day = distinct_entries.groupBy(*DAILY_KEY).agg(
        F.min("needs").alias("needs"),
        *(expr(f"count_if(needs <= {days}) AS entries_{days}") for days in lookbacks),
    )
    per_story = per_day.groupBy(*STORY_KEY).agg(
        F.min("needs").alias("needs"),
        *(expr(f"sum(entries_{days}) AS entries_{days}") for days in lookbacks),
        *(expr(f"count_if(needs <= {days}) AS rows_{days}") for days in lookbacks),
    )
    totals = (
        expr(
            f"struct({days}L AS latest_days, coalesce(sum(entries_{days}), 0) AS n_entries,"
            f" coalesce(sum(rows_{days}), 0) AS n_daily_rows, count_if(needs <= {days}) AS n_stories)"
        )
        for days in lookbacks
    )
    return per_story.agg(array(*totals).alias("totals")).select(inline("totals"))
