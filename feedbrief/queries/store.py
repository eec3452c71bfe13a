"""Queries that export, import, validate and deduplicate the daily article store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_append, coalesce, col, explode, lower

from feedbrief.functions.keywords import Lexicon
from feedbrief.jobs import collect, maintain
from feedbrief.jobs.search import ArchiveIndex
from feedbrief.operators.frames import empty_frame
from feedbrief.plans import entities, store
from feedbrief.queries import sql_parts as sql
from feedbrief.queries.dataset import Dataset
from feedbrief.schemas import FILES
from feedbrief.sinks.table import write_table
from feedbrief.sources.article_csv import daily_files, read_files, explode_records
from feedbrief.sources.folders import scan_folders
from feedbrief.workspace import new_scratch_path

# This keyword mostly matches as a substring of longer words, so the refilter query removes it from the lexicon.
RETIRED_KEYWORD = "rat"


def daily_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as CSV, with one folder of part files per day, and read the records back."""
    output_dir = new_scratch_path(spark, "daily")
    n_files = collect.export_daily_files(
        Dataset(spark, data_dir)["articles"], output_dir
    )
    files = scan_folders(spark, output_dir) if n_files else empty_frame(spark, FILES)
    return explode_records(
        read_files(daily_files(files)), col("file_date").alias("collection_date")
    )


EXPORTED_RECORDS_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}
SELECT collection_date, row_number() OVER (PARTITION BY collection_date ORDER BY collected_at, article_id) AS row_no,
       coalesce(strftime({sql.to_seoul_time("published_at")}, '%Y-%m-%d'), '') AS pub_date,
       coalesce(strftime({sql.to_seoul_time("published_at")}, '%H:%M:%S'), '') AS pub_time, title, link, summary, source
FROM stored"""


def daily_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every desk's readable daily CSV files into a single typed table."""
    files = Dataset(spark, data_dir)["daily_files"]
    output_dir = new_scratch_path(spark, "import")
    return maintain.import_daily_files(
        files, f"{output_dir}/articles", f"{output_dir}/quarantine"
    )


def daily_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily file status for each folder and day: loaded, empty, unreadable or missing."""
    return maintain.audit_daily_files(
        Dataset(spark, data_dir)["daily_files"], new_scratch_path(spark, "audit")
    )


def store_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored articles against the collector's rules and return one row per violation."""
    violations = maintain.validate_store(
        spark,
        Dataset(spark, data_dir).path("articles"),
        new_scratch_path(spark, "faults"),
    )
    return violations.select("article_id", "fault", "collection_date")


STORE_VIOLATIONS_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, checked AS (
    SELECT article_id, collection_date, title = '' AS no_title, link = '' AS no_link, source = '' AS no_source,
           published_at IS NULL AS no_time, published_at < collected_at - INTERVAL 48 HOUR AS stale,
           published_at > collected_at AS future, collection_date <> {sql.to_seoul_time("collected_at")}::DATE AS wrong_day,
           row_number() OVER (PARTITION BY collection_date, title, link ORDER BY collected_at, article_id) > 1
               AS "repeat"
    FROM stored
)
SELECT article_id, fault, collection_date
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (article_id, collection_date)) INTO NAME fault VALUE broken)
WHERE broken"""


def lexicon_refilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the store and drop the articles that match no keyword once ``RETIRED_KEYWORD`` is removed."""
    data = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "store")
    maintain.load_store(data["articles"], path)
    maintain.refilter_store(
        spark, path, Lexicon(set(data.lexicon().keywords) - {RETIRED_KEYWORD})
    )
    return (
        collect.article_store_table(spark, path)
        .read()
        .select("article_id", "collection_date", "title", "link", "summary")
    )


REFILTERED_STORE_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, {sql.LEXICON_CTE}
SELECT article_id, collection_date, title, link, summary FROM articles
WHERE article_id IN (SELECT article_id FROM stored JOIN lexicon ON {sql.KEYWORD_MATCH} AND keyword <> '{RETIRED_KEYWORD}')"""


def archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated story table: each story's first collected version with row, day and source counts."""
    return write_table(
        store.build_story_archive(Dataset(spark, data_dir)["articles"]),
        new_scratch_path(spark, "stories"),
    )


STORY_ARCHIVE_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, spread AS (
    SELECT title, link, max(collection_date) AS last_date, count(*) AS n_rows,
           count(DISTINCT collection_date) AS n_days, count(DISTINCT nullif(source, '')) AS n_sources
    FROM stored GROUP BY ALL
)
SELECT article_id, title, link, summary, source, published_at, collected_at, last_date, n_rows, n_days, n_sources
FROM stories JOIN spread USING (title, link)"""


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of title and summary changes per feed and link."""
    return store.build_article_revisions(Dataset(spark, data_dir)["articles"])


ARTICLE_REVISIONS_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, changes AS (
    SELECT *, [title, summary] IS DISTINCT FROM lag([title, summary])
                  OVER (PARTITION BY source, link ORDER BY collected_at, article_id) AS changed
    FROM stored WHERE link <> ''
), versioned AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY source, link ORDER BY collected_at, article_id)::BIGINT AS version_no
    FROM changes
)
SELECT source, link, version_no, title, summary, min(collected_at) AS valid_from,
       lead(min(collected_at)) OVER (PARTITION BY source, link ORDER BY version_no) AS valid_to, count(*) AS n_rows
FROM versioned GROUP BY source, link, version_no, title, summary"""


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored rows into connected components based on shared titles or links."""
    return store.cluster_stories(Dataset(spark, data_dir)["articles"])


def threat_group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each threat group in the stored stories, including co-occurring organizations and products."""
    data = Dataset(spark, data_dir)
    return entities.threat_group_profiles(data["articles"], data["entities"])


THREAT_GROUP_PROFILES_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, {sql.ENTITY_NAMES_CTE}, texts AS (
    SELECT DISTINCT article_id, collected_at, ' ' || lower(unnest([title, summary])) || ' ' AS text FROM stories
), pieces AS MATERIALIZED (
    SELECT * REPLACE (hash(text) AS text), unnest(string_split(text, name)) AS piece,
           generate_subscripts(string_split(text, name), 1) AS no
    FROM texts JOIN names ON contains(text, name)
), mentions AS MATERIALIZED (
    SELECT * EXCLUDE (piece), sum(length(piece || name)) OVER onward AS stop, stop - length(name) AS start
    FROM pieces WINDOW onward AS (PARTITION BY article_id, text, entity_id, name ORDER BY no)
    QUALIFY NOT regexp_matches(right(name || piece, 1) || left(lead(piece) OVER onward || name, 1), '[a-z0-9]')
), linked AS (
    SELECT DISTINCT article_id, collected_at, entity_id, kind FROM mentions m
    WHERE NOT EXISTS (FROM mentions o WHERE o.article_id = m.article_id AND o.text = m.text
                      AND o.start <= m.start AND m.stop <= o.stop AND o.name <> m.name)
), together AS (
    SELECT g.entity_id, o.kind, o.entity_id AS other_id, e.name AS other_name, count(*) AS n
    FROM linked g JOIN linked o USING (article_id) JOIN entities e ON e.entity_id = o.entity_id GROUP BY ALL
), activity AS (
    SELECT entity_id, count(*) AS n_stories, min(collected_at) AS first_at, max(collected_at) AS last_at
    FROM linked WHERE kind = 'group' GROUP BY entity_id
)
SELECT entity_id, name, n_stories, first_at, last_at,
       count(*) FILTER (t.kind = 'organization') AS n_organizations, count(*) FILTER (t.kind = 'product') AS n_products,
       coalesce(list(other_name ORDER BY n DESC, other_id) FILTER (t.kind = 'product'), [])[:3] AS top_products
FROM activity JOIN entities USING (entity_id) JOIN together t USING (entity_id) GROUP BY ALL"""


def store_repeat_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the article store and remove duplicates within each day, file by file."""
    path = new_scratch_path(spark, "store")
    maintain.load_store(Dataset(spark, data_dir)["articles"], path)
    maintain.deduplicate_store(spark, path)
    deduplicated = store.fill_null_text(collect.article_store_table(spark, path).read())
    return deduplicated.select(
        "article_id", "collection_date", "title", "link", "summary", "source"
    )


REPAIRED_STORE_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}
SELECT article_id, collection_date, title, link, summary, source
FROM ({sql.first_row_per_key("stored", "collection_date, title, link")})"""


def archive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 archived stories by BM25 score for each English and Korean subject name."""
    data = Dataset(spark, data_dir)
    names = explode(array_append(coalesce("aliases", array()), col("name"))).alias(
        "name"
    )
    searches = (
        data["entities"]
        .filter("kind = 'subject'")
        .select(names)
        .select(lower("name").alias("search_text"))
    )
    return (
        ArchiveIndex(spark, new_scratch_path(spark, "archive-index"))
        .build(data["articles"])
        .search(searches)
    )


def _search_tokens_sql(text: str) -> str:
    hangul_runs = f"regexp_extract_all({text}, '[가-힣]+')"
    bigrams = f"flatten([[substr(run, i, 2) FOR i IN range(1, greatest(2, length(run)))] FOR run IN {hangul_runs}])"
    return f"""list_concat({bigrams}, {sql.words(f"regexp_replace({text}, '[가-힣]', ' ', 'g')")})"""


ARCHIVE_HITS_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, tokenized AS (
    SELECT article_id, {_search_tokens_sql("title || ' ' || summary")} AS tokens, len(tokens) AS size FROM stories
), postings AS (
    SELECT article_id, size, token, count(*) AS f, count(*) OVER (PARTITION BY token) AS n
    FROM (SELECT article_id, size, unnest(tokens) AS token FROM tokenized) GROUP BY article_id, size, token
), searches AS (
    SELECT DISTINCT search_text, unnest({_search_tokens_sql("search_text")}) AS token
    FROM (SELECT lower(unnest(list_append(aliases, name))) AS search_text FROM entities WHERE kind = 'subject')
), scored AS (
    SELECT search_text, article_id,
           sum(ln(1 + (n_stories - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * size / mean_size)) AS score
    FROM searches JOIN postings USING (token), (SELECT count(*) AS n_stories, avg(size) AS mean_size FROM tokenized)
    GROUP BY ALL
)
SELECT search_text,
       row_number() OVER (PARTITION BY search_text ORDER BY round(score, 6) DESC, article_id DESC) AS hit_no,
       article_id, title, link, score
FROM scored JOIN stories USING (article_id) QUALIFY hit_no <= 10"""
