"""Queries for keyword, theme and term trends in news articles."""

from pyspark.sql import DataFrame, SparkSession

from feedbrief.plans import keyword_tuning, trends
from feedbrief.queries import sql_parts as sql
from feedbrief.queries.dataset import DOMESTIC, REPORT_DATE, Dataset
from feedbrief.sinks.table import write_table
from feedbrief.workspace import new_scratch_path


def keyword_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each stored article with all matching keywords and themes."""
    dataset = Dataset(spark, data_dir)
    tagged = trends.tag_articles(dataset.spread("articles"), dataset.lexicon())
    return tagged.select("article_id", "hit_keywords", "hit_themes")


KEYWORD_TAGS_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}
SELECT article_id, list_sort(list_distinct(list(keyword))) AS hit_keywords,
       list_sort(list_distinct(list(theme))) AS hit_themes
FROM stored LEFT JOIN (SELECT lower(keyword) AS keyword, theme FROM keywords) ON {sql.KEYWORD_MATCH}
GROUP BY article_id"""


def keyword_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's weekly story count, share, week-over-week change and rank."""
    dataset = Dataset(spark, data_dir)
    return trends.compute_weekly_keyword_trends(dataset["articles"], dataset.lexicon())


WEEKLY_KEYWORD_TRENDS_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, {sql.LEXICON_CTE}, counts AS (
    SELECT week_start, keyword, count(*) FILTER ({sql.KEYWORD_MATCH}) AS n_stories,
           n_stories / nullif(count(article_id), 0) AS share
    FROM (SELECT DISTINCT date_trunc('week', report_date)::DATE AS week_start FROM calendar) JOIN lexicon ON true
    LEFT JOIN ({sql.first_row_per_key("stored", "week_start, title, link")}) USING (week_start)
    GROUP BY week_start, keyword
)
SELECT *, n_stories - lag(n_stories) OVER (PARTITION BY keyword ORDER BY week_start) AS delta,
       rank() OVER (PARTITION BY week_start ORDER BY n_stories DESC) AS week_rank
FROM counts"""


def keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a keyword's new story count spikes above its average over the previous seven collection days."""
    dataset = Dataset(spark, data_dir)
    return trends.detect_keyword_bursts(dataset["articles"], dataset.lexicon())


KEYWORD_BURSTS_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, {sql.LEXICON_CTE}, counts AS (
    SELECT keyword, collection_date, count(*) FILTER ({sql.KEYWORD_MATCH}) AS n_stories
    FROM (SELECT DISTINCT collection_date FROM stored) JOIN lexicon ON true LEFT JOIN stories USING (collection_date)
    GROUP BY ALL
)
SELECT *, avg(n_stories) OVER days_before AS baseline, (n_stories - baseline) / sqrt(baseline + 1) AS score
FROM counts
WINDOW days_before AS (PARTITION BY keyword ORDER BY collection_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER days_before = 7 AND n_stories >= 2 AND n_stories >= 2 * baseline"""


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for keyword pairs that appear in the same story."""
    dataset = Dataset(spark, data_dir)
    return trends.compute_keyword_cooccurrence(dataset["articles"], dataset.lexicon())


KEYWORD_COOCCURRENCE_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, {sql.LEXICON_CTE}, hits AS (
    SELECT article_id, keyword, count(*) OVER (PARTITION BY keyword) AS n FROM stories JOIN lexicon ON {sql.KEYWORD_MATCH}
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       n_both * (SELECT count(*) FROM stories) / (a.n * b.n) AS lift
FROM hits a JOIN hits b USING (article_id)
WHERE a.keyword < b.keyword AND NOT contains(a.keyword, b.keyword) AND NOT contains(b.keyword, a.keyword)
GROUP BY a.keyword, b.keyword, a.n, b.n"""


def theme_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each theme's weekly coverage for domestic feeds, international feeds and all feeds."""
    dataset = Dataset(spark, data_dir)
    return trends.build_theme_rollup(
        dataset.spread("articles"), dataset.lexicon(), DOMESTIC
    )


THEME_ROLLUP_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, scoped AS (
    SELECT *, unnest([if({sql.is_domestic("source")}, 'domestic', 'international'), 'all']) AS scope FROM stored
), totals AS (SELECT week_start, scope, count(DISTINCT (title, link)) AS total FROM scoped GROUP BY ALL)
SELECT week_start, scope, theme, count(DISTINCT (title, link)) AS n_stories,
       count(DISTINCT nullif(source, '')) AS n_sources, n_stories / any_value(total) AS share
FROM scoped JOIN (SELECT lower(keyword) AS keyword, theme FROM keywords WHERE theme IS NOT NULL) ON {sql.KEYWORD_MATCH}
JOIN totals USING (week_start, scope)
GROUP BY week_start, scope, theme"""


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 fastest-growing terms in the report week, such as new group or product names."""
    return trends.find_emerging_terms(Dataset(spark, data_dir)["articles"], REPORT_DATE)


EMERGING_TERMS_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, counts AS (
    SELECT term, count(*) FILTER (recent) AS n_recent, count(*) FILTER (NOT recent) AS n_earlier,
           (n_recent + 1) / (n_earlier + 1) AS growth
    FROM (SELECT collection_date >= DATE '{REPORT_DATE}' - 7 AS recent,
                 unnest(list_distinct({sql.words("title || ' ' || summary")})) AS term
          FROM stories WHERE collection_date <= '{REPORT_DATE}')
    WHERE length(term) >= 2 AND regexp_matches(term, '\\p{{L}}')
    GROUP BY term HAVING n_recent >= 3
)
SELECT row_number() OVER (ORDER BY growth DESC, n_recent DESC, term) AS term_rank, * FROM counts
QUALIFY term_rank <= 100"""


def advisory_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each advisory ID's first and last mentions, story count and source count."""
    return trends.build_advisory_timeline(
        Dataset(spark, data_dir)["articles"], DOMESTIC
    )


ADVISORY_TIMELINE_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, mentions AS (
    SELECT *, {sql.is_domestic("source")} AS domestic,
           upper(unnest(regexp_extract_all(title || ' ' || summary, '(?i)adv-[0-9]{{4}}-[0-9]{{4,}}'))) AS advisory
    FROM stored
)
SELECT advisory, min(collected_at) AS first_at, max(collected_at) AS last_at,
       first(source ORDER BY collected_at, article_id) AS first_source, count(DISTINCT (title, link)) AS n_stories,
       count(DISTINCT nullif(source, '')) AS n_sources, min(collected_at) FILTER (domestic) AS first_domestic_at,
       min(collected_at) FILTER (NOT domestic) AS first_international_at
FROM mentions GROUP BY advisory"""


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most frequent headline terms across all entries using a sketch."""
    dataset = Dataset(spark, data_dir)
    return trends.estimate_frequent_headline_terms(
        dataset["feed_entries"], dataset.stop_words()
    )


def approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct story and feed counts per keyword and report window from stored daily sketches."""
    dataset = Dataset(spark, data_dir)
    sketches = trends.build_daily_keyword_sketches(
        dataset.spread("articles"), dataset.lexicon()
    )
    return trends.estimate_keyword_reach(
        write_table(sketches, new_scratch_path(spark, "keyword-sketches"))
    )


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles each keyword matches: in total, as the only keyword, and only inside longer words."""
    dataset = Dataset(spark, data_dir)
    return keyword_tuning.keyword_yield(dataset.spread("articles"), dataset.lexicon())


KEYWORD_YIELD_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, {sql.LEXICON_CTE}, hits AS (
    SELECT keyword, count(*) OVER (PARTITION BY article_id) = 1 AS sole,
           regexp_matches(lower(title || ' ' || summary), '(^|[^a-z0-9])' || regexp_escape(keyword) || '([^a-z0-9]|$)')
               AS alone
    FROM stored JOIN lexicon ON {sql.KEYWORD_MATCH}
)
SELECT keyword, count(sole) AS n_hits, count(*) FILTER (sole) AS n_sole, count(*) FILTER (NOT alone) AS n_embedded
FROM lexicon LEFT JOIN hits USING (keyword) GROUP BY keyword"""


def keyword_filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyword filter's precision and recall per language against analyst labels."""
    dataset = Dataset(spark, data_dir)
    return keyword_tuning.evaluate_keyword_filter(
        dataset["reviewed_articles"], dataset.lexicon()
    )


FILTER_QUALITY_SQL = f"""
WITH {sql.LEXICON_CTE}, {sql.REVIEWED_ARTICLES_CTE}
SELECT coalesce(lang, '') AS lang, count(*) FILTER (kept AND relevant) AS kept_relevant,
       count(*) FILTER (kept AND NOT relevant) AS kept_irrelevant,
       count(*) FILTER (NOT kept AND relevant) AS dropped_relevant,
       count(*) FILTER (NOT kept AND NOT relevant) AS dropped_irrelevant,
       kept_relevant / nullif(kept_relevant + kept_irrelevant, 0) AS filter_precision,
       kept_relevant / nullif(kept_relevant + dropped_relevant, 0) AS filter_recall
FROM (SELECT *, {sql.IS_RELEVANT} AS kept FROM judged) GROUP BY 1"""


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top 50 terms, ranked by how many of the keyword filter's false negatives they match."""
    dataset = Dataset(spark, data_dir)
    return keyword_tuning.suggest_keywords(
        dataset["reviewed_articles"], dataset.lexicon(), dataset.stop_words()
    )


KEYWORD_SUGGESTIONS_SQL = f"""
WITH {sql.LEXICON_CTE}, {sql.STOP_WORDS_CTE}, {sql.REVIEWED_ARTICLES_CTE}, counts AS (
    SELECT term, count(*) AS n_rows, count(*) FILTER (relevant) AS n_relevant, count(*) FILTER (missed) AS n_missed
    FROM (SELECT relevant, relevant AND NOT {sql.IS_RELEVANT} AS missed,
                 unnest(list_distinct({sql.words("title || ' ' || summary")})) AS term
          FROM judged WHERE NOT held_out)
    WHERE regexp_full_match(term, '\\p{{L}}{{2,}}') AND term NOT IN (SELECT word FROM common_words)
    GROUP BY term HAVING n_missed >= 1 AND n_rows >= 3 AND 10 * n_relevant >= 9 * n_rows
)
SELECT row_number() OVER (ORDER BY n_missed DESC, n_rows, term) AS term_rank, * FROM counts QUALIFY term_rank <= 50"""
