"""Trend analysis over stored articles: keywords, themes, emerging terms and advisories."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    map_from_entries,
    min_by,
    rank,
    regexp_extract_all,
    row_number,
    sqrt,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from feedbrief.functions.columns import null_if_empty
from feedbrief.functions.keywords import Lexicon
from feedbrief.functions.language import StopWords
from feedbrief.functions.text import contains_any, search_text, strip_tags, words
from feedbrief.functions.times import local_date, week_start
from feedbrief.operators.frames import fill_missing_dates, with_column_no_pushdown
from feedbrief.operators.ranking import rank_top_n
from feedbrief.plans.reports import is_in_report_window, report_dates_covering
from feedbrief.plans.store import (
    get_arrival_order_columns,
    deduplicate_stories,
    fill_null_text,
)
from feedbrief.schemas import STORY_KEY
from feedbrief.settings import REPORT_DAYS, TIME_ZONE
from feedbrief.workspace import materialize

ADVISORY_PATTERN = r"(?i)ADV-[0-9]{4}-[0-9]{4,}"

# HyperLogLog sketches of 2**13 registers: at most 8 KB each, with a standard error near 1%.
_SKETCH_LG_K = 13


def tag_articles(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the ``hit_keywords`` and ``hit_themes`` array columns, both sorted and possibly empty."""
    tagged = with_column_no_pushdown(
        articles, "hit_keywords", lexicon.hits(search_text())
    )
    return tagged.withColumn("hit_themes", lexicon.themes_of("hit_keywords"))


def compute_weekly_keyword_trends(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each keyword's weekly story count, share, week-over-week change and rank, including zero counts."""
    weekly_stories = deduplicate_stories(
        articles.withColumn("week_start", week_start("collection_date")), "week_start"
    )
    keyword_hits = weekly_stories.select(
        "week_start", _explode_with_total(lexicon.hits(search_text())).alias("keyword")
    )
    is_total = isnull("keyword")
    weekly_counts = (
        keyword_hits.groupBy("week_start", "keyword")
        .count()
        .groupBy("week_start")
        .agg(
            F.max(when(is_total, col("count"))).alias("total"),
            map_from_entries(
                collect_list(when(~is_total, struct("keyword", "count")))
            ).alias("counts"),
        )
    )
    dense_counts = (
        fill_missing_dates(weekly_counts, "week_start", step_days=7)
        .withColumn("keyword", explode(lexicon.as_array()))
        .withColumn("n_stories", coalesce(try_element_at("counts", "keyword"), lit(0)))
    )
    n_stories = col("n_stories")
    prev_week_count = lag(n_stories).over(
        Window.partitionBy("keyword").orderBy("week_start")
    )
    return dense_counts.select(
        "week_start",
        "keyword",
        n_stories,
        (n_stories / col("total")).alias("share"),
        (n_stories - prev_week_count).alias("delta"),
        rank()
        .over(Window.partitionBy("week_start").orderBy(n_stories.desc()))
        .cast("long")
        .alias("week_rank"),
    )


def detect_keyword_bursts(
    articles: DataFrame, lexicon: Lexicon, baseline_days: int = 7
) -> DataFrame:
    """Find the days on which a keyword has at least two new stories and at least twice its trailing mean.

    Dates with no collected articles are skipped, so an outage does not lower the baseline.
    """
    collection_days = articles.select("collection_date").distinct()
    collection_days = collection_days.withColumn(
        "day_no", row_number().over(Window.orderBy("collection_date"))
    )
    daily_counts = (
        deduplicate_stories(articles)
        .select(
            "collection_date", explode(lexicon.hits(search_text())).alias("keyword")
        )
        .groupBy("keyword", "collection_date")
        .agg(count("*").alias("n_stories"))
    )
    baseline_window = (
        Window.partitionBy("keyword").orderBy("day_no").rangeBetween(-baseline_days, -1)
    )
    n_stories = col("n_stories")
    n_before = col("n_before")
    baseline = n_before / baseline_days
    return (
        daily_counts.join(collection_days, "collection_date")
        .withColumn(
            "n_before", coalesce(F.sum(n_stories).over(baseline_window), lit(0))
        )
        .filter(
            (col("day_no") > baseline_days)
            & (n_stories >= 2)
            & (n_stories * baseline_days >= 2 * n_before)
        )
        .select(
            "keyword",
            "collection_date",
            n_stories,
            baseline.alias("baseline"),
            ((n_stories - baseline) / sqrt(baseline + 1)).alias("score"),
        )
    )


def compute_keyword_cooccurrence(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute co-occurrence counts and lift per keyword pair, excluding pairs where one contains the other."""
    # Pre-aggregate stories by keyword set, so pairs are generated only once per distinct set.
    hit_set_counts = materialize(
        deduplicate_stories(articles)
        .groupBy(lexicon.hits(search_text()).alias("hits"))
        .count()
    )
    exploded_hits = hit_set_counts.withColumn("keyword_a", explode("hits"))
    keyword_counts = exploded_hits.groupBy("keyword_a").agg(F.sum("count").alias("n_a"))
    keyword_a = col("keyword_a")
    keyword_b = col("keyword_b")
    pair_counts = (
        exploded_hits.withColumn("keyword_b", explode("hits"))
        .filter(
            (keyword_a < keyword_b)
            & ~keyword_a.contains(keyword_b)
            & ~keyword_b.contains(keyword_a)
        )
        .groupBy(keyword_a, keyword_b)
        .agg(F.sum("count").alias("n_both"))
    )
    total_stories = hit_set_counts.agg(F.sum("count").cast("double")).scalar()
    lift = col("n_both") * total_stories / (col("n_a").cast("double") * col("n_b"))
    return (
        pair_counts.join(keyword_counts, "keyword_a")
        .join(keyword_counts.toDF("keyword_b", "n_b"), "keyword_b")
        .select(keyword_a, keyword_b, "n_both", "n_a", "n_b", lift.alias("lift"))
    )


def build_theme_rollup(
    articles: DataFrame, lexicon: Lexicon, domestic_markers: Sequence[str]
) -> DataFrame:
    """Count distinct stories and feeds per week, theme and scope (domestic, international or all)."""
    scope = when(contains_any("source", domestic_markers), "domestic").otherwise(
        "international"
    )
    theme_counts = (
        tag_articles(fill_null_text(articles), lexicon)
        .withColumn("theme", _explode_with_total(col("hit_themes")))
        .withColumn("scope", explode(array(scope, lit("all"))))
        .groupBy(week_start("collection_date").alias("week_start"), "scope", "theme")
        .agg(
            count_distinct(*STORY_KEY).alias("n_stories"),
            count_distinct(null_if_empty("source")).alias("n_sources"),
        )
    )
    total_stories = F.max("n_stories").over(Window.partitionBy("week_start", "scope"))
    return theme_counts.withColumn("share", col("n_stories") / total_stories).filter(
        isnotnull("theme")
    )


def find_emerging_terms(
    articles: DataFrame,
    report_date: date,
    report_days: int = REPORT_DAYS,
    limit: int = 100,
    min_stories: int = 3,
) -> DataFrame:
    """Rank terms by the growth of their new-story count in the report window relative to all earlier dates."""
    stories_to_date = deduplicate_stories(articles).filter(
        col("collection_date") <= report_date
    )
    is_recent = is_in_report_window("collection_date", report_date, report_days)
    term = col("term")
    term_counts = (
        stories_to_date.select(
            is_recent.alias("recent"),
            explode(array_distinct(words("title", "summary"))).alias("term"),
        )
        .groupBy(term)
        .agg(
            count_if("recent").alias("n_recent"),
            count_if(~col("recent")).alias("n_earlier"),
        )
        .filter(
            (col("n_recent") >= min_stories)
            & (length(term) >= 2)
            & term.rlike(r"\p{L}")
        )
        .withColumn("growth", (col("n_recent") + 1) / (col("n_earlier") + 1))
    )
    return rank_top_n(
        term_counts, [desc("growth"), desc("n_recent"), "term"], limit, "term_rank"
    )


def build_advisory_timeline(
    articles: DataFrame,
    domestic_markers: Sequence[str],
    pattern: str = ADVISORY_PATTERN,
) -> DataFrame:
    """Summarize each advisory's first mention, story and feed counts, and domestic and international first-seen times."""
    matches = regexp_extract_all(concat_ws(" ", "title", "summary"), lit(pattern), 0)
    advisories = array_distinct(
        transform(matches, lambda advisory_id: upper(advisory_id))
    )
    is_domestic = contains_any("source", domestic_markers)
    collected_at = col("collected_at")
    return (
        fill_null_text(articles)
        .withColumn("advisory", explode(advisories))
        .groupBy("advisory")
        .agg(
            F.min(collected_at).alias("first_at"),
            F.max(collected_at).alias("last_at"),
            min_by("source", struct(*get_arrival_order_columns(articles))).alias(
                "first_source"
            ),
            count_distinct(*STORY_KEY).alias("n_stories"),
            count_distinct(null_if_empty("source")).alias("n_sources"),
            F.min(when(is_domestic, collected_at)).alias("first_domestic_at"),
            F.min(when(~is_domestic, collected_at)).alias("first_international_at"),
        )
    )


def estimate_frequent_headline_terms(
    entries: DataFrame,
    stop_words: StopWords,
    min_share: float = 0.005,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Estimate each day's frequent title terms using one mergeable frequent-items sketch per day.

    The result includes every term with at least ``min_share`` of the day's occurrences and none with
    less than half of that. The count error is below a quarter of ``min_share`` times the day's total.
    """
    # The sketch's error is at most 3.5 * total / size, and its size is at least 4/3 of max_items_tracked.
    max_items_tracked = round(12 / min_share)
    titles = entries.select(
        "entry_id", local_date("collected_at", tz).alias("collection_date"), "title_raw"
    )
    terms = explode(stop_words.removed_from(words(strip_tags("title_raw"))))
    top_terms = call_function(
        "approx_top_k", col("term"), lit(round(2 / min_share)), lit(max_items_tracked)
    )
    return (
        titles.distinct()
        .select("collection_date", terms.alias("term"))
        .groupBy("collection_date")
        .agg(top_terms.alias("frequent"), count("*").alias("day_total"))
        .select(
            "collection_date",
            inline("frequent").alias("term", "est_count"),
            "day_total",
        )
        .filter(col("est_count") >= 0.75 * min_share * col("day_total"))
    )


def build_daily_keyword_sketches(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build a row count and HyperLogLog sketches of distinct stories and feeds per day and keyword.

    Rows that match no keyword are aggregated under a null keyword, so every collection date is in the output.
    """
    return (
        fill_null_text(articles)
        .select(
            "collection_date",
            xxhash64(*STORY_KEY).alias("story"),
            null_if_empty("source").alias("source"),
            explode_outer(lexicon.hits(search_text())).alias("keyword"),
        )
        .groupBy("collection_date", "keyword")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("story", _SKETCH_LG_K).alias("stories"),
            hll_sketch_agg("source", _SKETCH_LG_K).alias("sources"),
        )
    )


def estimate_keyword_reach(
    sketches: DataFrame, report_days: int = REPORT_DAYS
) -> DataFrame:
    """Merge daily sketches into a row count and estimated story and feed counts per report window and keyword."""
    last_date = sketches.agg(F.max("collection_date")).scalar()
    return (
        sketches.filter(isnotnull("keyword"))
        .withColumn(
            "report_date",
            explode(report_dates_covering("collection_date", report_days)),
        )
        .filter(col("report_date") <= last_date)
        .groupBy("report_date", "keyword")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("stories")).alias("est_stories"),
            hll_sketch_estimate(hll_union_agg("sources")).alias("est_sources"),
        )
    )


def _explode_with_total(values: Column) -> Column:
    """Explode ``values`` with an extra null element, so that a single aggregation also yields the total."""
    return explode(array_append(values, lit(None).cast("string")))
