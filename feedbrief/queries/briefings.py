"""Queries that prepare, generate and validate report-level briefings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit

from feedbrief.functions.keywords import Lexicon
from feedbrief.jobs import analyse
from feedbrief.jobs.end_to_end import WeeklyRun
from feedbrief.models.inference import Model
from feedbrief.plans import analysis, briefings, entities, model_log
from feedbrief.plans.discovery import TrendWriter
from feedbrief.queries import sql_parts as sql
from feedbrief.queries.dataset import REPORT_KEY_COLUMNS, Dataset
from feedbrief.settings import CHUNK_CHARS, HOSTED_MODEL_CHARS
from feedbrief.sources.article_csv import BRIEFING_FILE
from feedbrief.workspace import new_scratch_path

# Date of the report built from the raw feed snapshots.
SNAPSHOT_REPORT_DATE = date(2024, 3, 26)

# Approximate number of articles per chunk for a model with a small context window.
CHUNK_ARTICLES = 50


def feeds_to_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from snapshots to briefing and return the analysed weekly report."""
    data = Dataset(spark, data_dir)
    job = WeeklyRun(
        new_scratch_path(spark, "weekly-run"),
        SNAPSHOT_REPORT_DATE,
        data.snapshots(),
        data["feeds"],
        data["translations"],
        data.rules(),
        data.detector(),
    )
    job.run()
    return job.analysed_report().select(
        "article_no",
        "published_at",
        "title",
        "link",
        "source",
        "lang",
        "body_en",
        "has_insight",
    )


def trend_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a keyword-based briefing file for the latest report in each directory, without using a model."""
    data = Dataset(spark, data_dir)
    output_root = new_scratch_path(spark, "briefings")
    return analyse.publish_briefings(
        data["report_files"],
        output_root,
        data.detector(),
        data["translations"],
        data.lexicon(),
    )


def briefing_trend_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish briefings on trends discovered in the articles and return each article's chapter, heading and quote."""
    data = Dataset(spark, data_dir)
    briefing_path = format_string(BRIEFING_FILE, "report_id")
    inputs = (
        data.reports(),
        data.spread("report_rows"),
        data["translations"],
        data.stop_words(),
    )
    return analyse.publish_discovered_trends(
        *inputs, new_scratch_path(spark, "briefings"), briefing_path
    )


def trend_briefing_generated(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Generate each report's Korean briefing with a hosted model, in a single call if the corpus fits.

    Without a model, the chapters are extractive summaries of discovered trends and the ``model`` column is null.
    """
    return _generate_model_briefings(
        Dataset(spark, data_dir), model, HOSTED_MODEL_CHARS, None
    )


def briefing_reduce_rounds(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Generate each report's briefing by summarizing chunks hierarchically, for models with a small context window.

    Without a model, the chapters are extractive summaries of discovered trends and the ``model`` column is null.
    """
    return _generate_model_briefings(
        Dataset(spark, data_dir), model, CHUNK_CHARS, CHUNK_ARTICLES
    )


def _generate_model_briefings(
    data: Dataset, model: Model | None, max_chars: int, articles_per_chunk: int | None
) -> DataFrame:
    stop_words = data.stop_words()
    log_path = new_scratch_path(data.spark, "briefing-replies")
    writer = (
        briefings.ModelWriter(model, log_path, max_chars)
        if model
        else TrendWriter(stop_words, articles_per_chunk)
    )
    briefings_df = briefings.generate_trend_briefings(
        data.reports(),
        data.briefing_articles(),
        REPORT_KEY_COLUMNS,
        Lexicon([]),
        writer,
    )
    model_name = lit(model and model.name).cast("string").alias("model")
    return briefings_df.select(
        *REPORT_KEY_COLUMNS,
        "n_articles",
        "corpus_chars",
        "status",
        "text",
        "n_levels",
        model_name,
    ).fillna(0)


def briefing_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each report's articles into one corpus and wrap it in the briefing prompt."""
    data = Dataset(spark, data_dir)
    return briefings.build_briefing_corpus(
        data.reports(), data.briefing_articles(), REPORT_KEY_COLUMNS
    )


def briefing_corpus_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each report's corpus at article boundaries into chunks of at most 20,000 characters."""
    return briefings.chunk_corpus(
        Dataset(spark, data_dir).briefing_articles(), REPORT_KEY_COLUMNS
    )


CORPUS_CHUNKS_SQL = f"""
WITH RECURSIVE {sql.ENGLISH_BODIES_CTE}, blocks AS MATERIALIZED (
    SELECT *, length(block) AS size, row_number() OVER (PARTITION BY report_id ORDER BY article_no) AS place FROM bodies
), packed(report_id, place, chunk_no, filled) AS (
    SELECT report_id, place, 1::BIGINT, size FROM blocks WHERE place = 1
    UNION ALL
    SELECT b.report_id, b.place, chunk_no + (filled + 2 + size > {CHUNK_CHARS})::INT,
           if(filled + 2 + size > {CHUNK_CHARS}, size, filled + 2 + size)
    FROM packed p JOIN blocks b ON b.report_id = p.report_id AND b.place = p.place + 1
), chunks AS (
    SELECT report_id, chunk_no, min(article_no) AS first_no, max(article_no) AS last_no, count(*) AS n_articles,
           string_agg(block, chr(10) || chr(10) ORDER BY place) AS text
    FROM packed JOIN blocks USING (report_id, place) GROUP BY ALL
)
SELECT * EXCLUDE (text), length(text) AS n_chars, text FROM chunks"""


def briefing_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each report's keywords by article count and list the three latest titles for each."""
    data = Dataset(spark, data_dir)
    return briefings.build_briefing_chapters(
        data.briefing_articles(), REPORT_KEY_COLUMNS, data.lexicon()
    )


BRIEFING_CHAPTERS_SQL = f"""
WITH {sql.ENGLISH_BODIES_CTE}, {sql.LEXICON_CTE}
SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY count(*) DESC, keyword) AS chapter_no, keyword,
       count(*) AS n_articles, list(title ORDER BY article_no)[:3] AS titles
FROM bodies JOIN lexicon ON contains(lower(title || ' ' || body_en), keyword) GROUP BY report_id, keyword"""


def briefing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each report's articles included in the briefing and insights, and the excluded ones by reason."""
    data = Dataset(spark, data_dir)
    return analysis.briefing_coverage(
        data["report_rows"], REPORT_KEY_COLUMNS, data.detector(), data["translations"]
    )


BRIEFING_COVERAGE_SQL = f"""
WITH {sql.LABELLED_ROWS_CTE}, {sql.LATEST_TRANSLATIONS_CTE}, classed AS (
    SELECT report_id, place,
           CASE WHEN NOT long_enough THEN 'short' WHEN lang IS NULL THEN 'unknown' WHEN lang = 'en' THEN 'english'
                WHEN lang <> 'ko' THEN 'other' WHEN text_en IS NULL THEN 'untranslated' ELSE 'translated' END AS kind
    FROM labelled LEFT JOIN latest ON text = summary
)
SELECT report_id, count(*) AS n_rows, count(*) FILTER (kind = 'short') AS n_short,
       count(*) FILTER (kind = 'english') AS n_english, count(*) FILTER (kind = 'translated') AS n_translated,
       count(*) FILTER (kind = 'untranslated') AS n_untranslated, count(*) FILTER (kind = 'other') AS n_other,
       count(*) FILTER (kind = 'unknown') AS n_unknown, count(*) FILTER (kind = 'english' AND place <= 6) AS n_insights
FROM classed GROUP BY report_id"""


def related_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each briefing article's approximate top three most similar articles in its report, across both languages."""
    data = Dataset(spark, data_dir)
    return analysis.find_related_articles(
        data.briefing_articles(), REPORT_KEY_COLUMNS, data.stop_words()
    )


BEST_RELATED_CASES_SQL = f"""
WITH {sql.ENGLISH_BODIES_CTE}, terms AS (
    SELECT *, count(*) OVER (PARTITION BY report_id, article_no) AS size
    FROM (SELECT report_id, article_no, unnest(list_distinct({sql.words("body_en")})) AS term FROM bodies)
    WHERE term NOT IN (SELECT word FROM common_words WHERE lang = 'en')
), pairs AS (
    SELECT report_id, a.article_no, b.article_no AS related_no, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM terms a JOIN terms b USING (report_id, term) WHERE a.article_no <> b.article_no
    GROUP BY report_id, a.article_no, b.article_no, a.size, b.size
)
SELECT report_id, article_no,
       row_number() OVER (PARTITION BY report_id, article_no ORDER BY similarity DESC, related_no) AS related_rank,
       related_no, similarity
FROM pairs WHERE similarity >= 0.3 QUALIFY related_rank <= 3"""


def briefing_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each report's briefing file from the model's logged response or error."""
    return analyse.publish_logged_briefings(
        Dataset(spark, data_dir)["model_calls"], new_scratch_path(spark, "briefings")
    )


LOGGED_BRIEFINGS_SQL = f"""
WITH {sql.MODEL_CALLS_CTE}
SELECT report_id, call_id, status,
       if(status = 'ok', {sql.trim_text("response")}, concat('(상위 레벨 종합 인사이트 추출 실패: ', error, ')'))
           || chr(10) || chr(10) || '--- End of Overall Insights ---' AS text
FROM calls WHERE task = 'briefing'
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY status <> 'ok', called_at DESC, call_id DESC) = 1"""


def briefing_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each generated briefing follows the rules in its prompt."""
    return model_log.check_briefing_rules(Dataset(spark, data_dir)["model_calls"])


BRIEFING_RULES_SQL = f"""
WITH {sql.MODEL_CALLS_CTE}, lines AS (
    SELECT call_id, report_id, response, ltrim(unnest(string_split(response, chr(10))), '#* ') AS line
    FROM calls WHERE task = 'briefing' AND status = 'ok'
)
SELECT call_id, report_id, {sql.is_korean("response")} AS korean,
       count(*) FILTER (regexp_matches(line, '^[0-9]+[.] ')) AS n_chapters,
       len(regexp_extract_all(response, '(?i)(article|기사) *\\[?[0-9]')) AS n_citations,
       bool_or(regexp_matches(line, '(?i)^([0-9]+[.] )?(conclusion|결론)')) AS has_conclusion,
       korean AND n_chapters > 0 AND n_citations = 0 AND NOT has_conclusion AS passed
FROM lines GROUP BY call_id, report_id, response"""


def briefing_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles in each draft's report that support each of its organizations and chapter subjects."""
    data = Dataset(spark, data_dir)
    return entities.briefing_grounding(
        data["briefing_drafts"], data["report_rows"], data["entities"]
    )


BRIEFING_GROUNDING_SQL = f"""
WITH {sql.ENTITY_NAMES_CTE}, drafts AS (SELECT draft_id, report_id, lower(coalesce(text, '')) AS text FROM briefing_drafts),
items AS (
    SELECT draft_id, report_id, kind, name AS item
    FROM drafts JOIN names ON kind = 'organization' AND {sql.mentions_name("text", "name")}
    UNION
    SELECT draft_id, report_id, 'subject', {sql.trim_text("replace(heading, '*', '')")} AS item
    FROM (SELECT *, unnest(regexp_extract_all(text, '(?m)^[#* ]*[0-9]+[.] (.*)', 1)) AS heading FROM drafts)
    WHERE item <> ''
), spellings AS (
    SELECT *, item AS name FROM items
    UNION
    SELECT items.*, other.name
    FROM items JOIN names own ON own.kind = items.kind AND own.name = item JOIN names other USING (entity_id)
), backed AS (
    SELECT draft_id, kind, item, count(DISTINCT article_no) AS n FROM spellings JOIN report_rows USING (report_id)
    WHERE {sql.mentions_name("lower(title)", "name")} OR {sql.mentions_name("lower(summary)", "name")} GROUP BY ALL
)
SELECT items.*, coalesce(n, 0) AS n_articles, n IS NULL AS unsupported
FROM items LEFT JOIN backed USING (draft_id, kind, item)"""
