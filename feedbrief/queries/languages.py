"""Queries that detect languages and translate Korean articles into English."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedbrief.functions.language import Detector
from feedbrief.jobs.analyse import translate_backlog
from feedbrief.jobs.learn import learn_translator
from feedbrief.learning.translator import LearnedTranslator, logged_examples
from feedbrief.plans import translation
from feedbrief.queries import sql_parts as sql
from feedbrief.queries.dataset import REPORT_KEY_COLUMNS, Dataset
from feedbrief.workspace import new_scratch_path


def language_detect(
    spark: SparkSession, data_dir: str, detector: Detector | None = None
) -> DataFrame:
    """Detect the language of each report row's summary, using the word-list detector by default."""
    data = Dataset(spark, data_dir)
    lang = (detector or data.detector())(col("summary"))
    return data.spread("report_rows").select(
        "report_id", "article_no", lang.alias("lang")
    )


LANGUAGES_SQL = (
    f"WITH {sql.LABELLED_ROWS_CTE} SELECT report_id, article_no, lang FROM labelled"
)


def translate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows with an English body: either the original summary or its translation from Korean."""
    return (
        Dataset(spark, data_dir)
        .briefing_articles()
        .select("report_id", "article_no", "title", "lang", "body_en")
    )


ENGLISH_BODIES_SQL = f"WITH {sql.ENGLISH_BODIES_CTE} SELECT report_id, article_no, title, lang, body_en FROM bodies"


def translation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct Korean summaries that have not been translated yet."""
    data = Dataset(spark, data_dir)
    return translation.get_translation_backlog(
        data.spread("report_rows"),
        REPORT_KEY_COLUMNS,
        data.detector(),
        data["translations"],
    )


TRANSLATION_BACKLOG_SQL = f"""
WITH {sql.LABELLED_ROWS_CTE}, {sql.LATEST_TRANSLATIONS_CTE}
SELECT summary AS text, length(summary) AS n_chars, count(*) AS n_rows, count(DISTINCT report_id) AS n_reports,
       (SELECT count(*) FROM translations WHERE translations.text = summary) AS failed_attempts
FROM labelled ANTI JOIN usable ON usable.text = summary
WHERE long_enough AND lang = 'ko' GROUP BY summary"""


def translation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current translations that are empty, still in Korean, or missing numbers from the source text."""
    return translation.find_translation_issues(Dataset(spark, data_dir)["translations"])


TRANSLATION_ISSUES_SQL = f"""
WITH {sql.LATEST_TRANSLATIONS_CTE}, checked AS (
    SELECT translation_id, text, text_en, {sql.trim_text("text_en")} = '' AS empty,
           {sql.is_korean("text_en")} AS still_korean,
           NOT empty AND NOT list_has_all(regexp_extract_all(text_en, '[0-9]{{3,}}'),
                                          regexp_extract_all(text, '[0-9]{{3,}}')) AS lost_numbers
    FROM latest WHERE text IS NOT NULL
)
SELECT translation_id, fault, text, text_en
FROM (UNPIVOT checked ON empty, still_korean, lost_numbers INTO NAME fault VALUE broken) WHERE broken"""


def translate_generated(
    spark: SparkSession, data_dir: str, translator: translation.Translator | None = None
) -> DataFrame:
    """Attempt to translate each backlog text once and return the translation or error.

    If no translator is given, one is trained on the full translation log.
    """
    data = Dataset(spark, data_dir)
    attempts = translate_backlog(
        data.spread("report_rows"),
        REPORT_KEY_COLUMNS,
        data.detector(),
        data["translations"],
        new_scratch_path(spark, "translation-attempts"),
        translator or LearnedTranslator.fit(logged_examples(data["translations"])),
        datetime.now(UTC),
    )
    return attempts.select("text", "text_en", "error")


def translator_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a translator on the oldest 80% of the log, then translate the holdout set and the backlog."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "translator")
    translator, holdout = learn_translator(data["translations"], output_dir)
    inputs = (
        data.spread("report_rows"),
        REPORT_KEY_COLUMNS,
        data.detector(),
        data["translations"],
    )
    backlog = translate_backlog(
        *inputs, f"{output_dir}/backlog", translator, datetime.now(UTC)
    )
    holdout_translations = holdout.selectExpr(
        "'held_out' AS kind", "text", "response AS text_en"
    )
    return holdout_translations.unionByName(
        backlog.selectExpr("'backlog' AS kind", "text", "text_en")
    )
