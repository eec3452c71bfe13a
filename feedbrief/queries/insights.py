"""Queries that request, generate and evaluate per-article insights."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from feedbrief.functions.extractive import extract_key_sentences, rouge1_f_score
from feedbrief.functions.text import sentences
from feedbrief.jobs import analyse
from feedbrief.jobs.learn import learn_insight_ranker
from feedbrief.learning.insight_ranker import InsightRanker, build_training_examples
from feedbrief.models.inference import Model
from feedbrief.operators.joins import skew_safe_join
from feedbrief.plans import insights, model_log
from feedbrief.plans.analysis import filter_by_language
from feedbrief.queries import sql_parts as sql
from feedbrief.queries.dataset import REPORT_KEY_COLUMNS, Dataset
from feedbrief.settings import INSIGHT_MIN_LENGTH
from feedbrief.sinks.table import write_table
from feedbrief.workspace import materialize, new_scratch_path


def article_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write insight files for the English articles at the top of each folder's latest report."""
    data = Dataset(spark, data_dir)
    return analyse.publish_insights(
        data["report_files"], new_scratch_path(spark, "insights"), data.detector()
    )


def summarize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract two key sentences from each English article in every report."""
    data = Dataset(spark, data_dir)
    return filter_by_language("en", data.spread("report_rows"), data.detector()).select(
        "report_id",
        "article_no",
        size(sentences("summary")).cast("long").alias("n_sentences"),
        extract_key_sentences("summary").alias("ai_insight"),
    )


KEY_SENTENCES_SQL = f"""
WITH {sql.LABELLED_ROWS_CTE}, parts AS (
    SELECT report_id, article_no, unnest(split) AS sentence, generate_subscripts(split, 1) AS no
    FROM (SELECT *, regexp_extract_all(summary, '(?s).*?(?:[.!?]{sql.WHITESPACE_PATTERN}+|.$)') AS split
          FROM labelled WHERE long_enough AND lang = 'en')
), occurrences AS (
    SELECT *, count(*) OVER (PARTITION BY report_id, article_no, word) AS frequency
    FROM (SELECT report_id, article_no, no, unnest({sql.words("sentence")}) AS word FROM parts)
), ranked AS (
    SELECT report_id, article_no, no, sentence,
           row_number() OVER (PARTITION BY report_id, article_no ORDER BY coalesce(sum(frequency), 0) DESC, no) AS place
    FROM parts LEFT JOIN occurrences USING (report_id, article_no, no) GROUP BY report_id, article_no, no, sentence
)
SELECT report_id, article_no, count(*) AS n_sentences,
       array_to_string(regexp_split_to_array(
           {sql.trim_text("string_agg(sentence, ' ' ORDER BY no) FILTER (place <= 2)")}, '{sql.WHITESPACE_PATTERN}+')[:60], ' ')
           AS ai_insight
FROM ranked GROUP BY report_id, article_no"""


def article_insights_generated(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Generate an insight, or record the model error, for each English article in every report.

    If no model is given, a ranker trained on all logged responses extracts 20 to 60 words from each article,
    and the ``model`` column is null.
    """
    data = Dataset(spark, data_dir)
    articles = materialize(
        filter_by_language("en", data.spread("report_rows"), data.detector())
    )
    if model:
        summarizer = insights.model_summarizer(
            model, new_scratch_path(spark, "summarizer-replies")
        )
    else:
        ranker = InsightRanker.fit(
            build_training_examples(articles, data["model_calls"])
        )
        summarizer = replace(ranker, min_words=INSIGHT_MIN_LENGTH)
    generated = insights.format_insight_rows(summarizer(articles), REPORT_KEY_COLUMNS)
    return generated.withColumn("model", lit(model and model.name).cast("string"))


def insight_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker on logged responses and return each English article's insight.

    ``overlap`` is the ROUGE-1 F-score between the insight and the article's logged response.
    """
    data = Dataset(spark, data_dir)
    articles = filter_by_language("en", data.spread("report_rows"), data.detector())
    articles = materialize(articles.select("report_id", "article_no", "summary"))
    ranker, examples = learn_insight_ranker(
        articles, data["model_calls"], new_scratch_path(spark, "insight-ranker")
    )
    return skew_safe_join(ranker(articles), examples, ["summary"]).select(
        "report_id",
        "article_no",
        coalesce("held_out", lit(False)).alias("held_out"),
        col("response").alias("ai_insight"),
        rouge1_f_score("response", "reply").alias("overlap"),
    )


def insight_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of summarizer requests for the English articles among each report's first six rows."""
    data = Dataset(spark, data_dir)
    requests = insights.build_insight_requests(
        data["report_rows"], REPORT_KEY_COLUMNS, data.detector()
    )
    return write_table(requests, new_scratch_path(spark, "insight-requests"))


INSIGHT_REQUESTS_SQL = f"""
WITH {sql.LABELLED_ROWS_CTE}
SELECT report_id, article_no,
       concat_ws(chr(10) || chr(10), 'Title: ' || title, 'Body: ' || summary,
                 'Based on the above news summary, describe the emerging trend or significant shift'
                 || ' in the cybersecurity landscape in two concise sentences.') AS prompt
FROM labelled WHERE place <= 6 AND long_enough AND lang = 'en'"""


def insights_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each report's insight file from the summarizer's logged responses and errors."""
    data = Dataset(spark, data_dir)
    return analyse.publish_logged_insights(
        data["report_rows"], data["model_calls"], new_scratch_path(spark, "insights")
    )


LOGGED_INSIGHTS_SQL = f"""
WITH {sql.TRIMMED_ROWS_CTE}, {sql.MODEL_CALLS_CTE}
SELECT report_id, article_no, title, summary,
       if(status = 'ok', response, concat('(Insight extraction failed: ', error, ')')) AS ai_insight,
       link AS url, source, status
FROM trimmed_rows JOIN calls USING (report_id, article_no) WHERE task = 'insight'
QUALIFY row_number() OVER (PARTITION BY report_id, article_no
                           ORDER BY status <> 'ok', called_at DESC, call_id DESC) = 1"""


def insight_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of the English articles that have no successful summarizer call yet."""
    data = Dataset(spark, data_dir)
    pending = model_log.find_pending_insights(
        data["report_rows"], data["model_calls"], data.detector()
    )
    return write_table(pending, new_scratch_path(spark, "insight-work-list"))


UNFINISHED_INSIGHTS_SQL = f"""
WITH {sql.LABELLED_ROWS_CTE}, {sql.MODEL_CALLS_CTE}
SELECT report_id, article_no, count(call_id) AS n_attempts, max(called_at) AS last_called_at,
       coalesce(last(status ORDER BY called_at, call_id), 'never_called') AS reason
FROM labelled LEFT JOIN (FROM calls WHERE task = 'insight') USING (report_id, article_no)
WHERE long_enough AND lang = 'en'
GROUP BY report_id, article_no HAVING count(*) FILTER (status = 'ok') = 0"""


def insight_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each generated insight is grounded in its article, to help analysts spot hallucinations."""
    data = Dataset(spark, data_dir)
    return model_log.insight_grounding(
        data["report_rows"], data["model_calls"], data.stop_words()
    )


INSIGHT_GROUNDING_SQL = f"""
WITH {sql.TRIMMED_ROWS_CTE}, {sql.STOP_WORDS_CTE}, {sql.MODEL_CALLS_CTE}, answered AS (
    FROM calls JOIN trimmed_rows USING (report_id, article_no) WHERE task = 'insight' AND status = 'ok'
), claims AS (
    SELECT DISTINCT call_id, word, list_contains(known, word) AS backed
    FROM (SELECT call_id, {sql.words("title || ' ' || summary")} AS known, unnest({sql.words("response")}) AS word
          FROM answered)
    WHERE word NOT IN (SELECT word FROM common_words WHERE lang = 'en')
)
SELECT call_id, report_id, article_no, count(word) AS n_words,
       coalesce(list(word ORDER BY word) FILTER (NOT backed), []) AS unsupported, avg(backed::INT) AS grounded_share
FROM answered LEFT JOIN claims USING (call_id) GROUP BY call_id, report_id, article_no"""


def model_call_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and task, how many model calls succeeded, were rate-limited or failed."""
    return model_log.count_calls(Dataset(spark, data_dir)["model_calls"])


CALL_COUNTS_SQL = f"""
WITH {sql.MODEL_CALLS_CTE}
SELECT {sql.to_seoul_time("called_at")}::DATE AS call_date, task, count(*) AS n_calls, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'rate_limited') AS n_rate_limited, count(*) FILTER (status = 'failed') AS n_failed,
       count(DISTINCT report_id) AS n_reports
FROM calls GROUP BY ALL"""
