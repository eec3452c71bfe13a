"""Generate one short insight per English article."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from feedbrief.functions.columns import or_empty
from feedbrief.functions.extractive import extract_key_sentences
from feedbrief.functions.language import Detector
from feedbrief.functions.outcomes import call_status, insight_text
from feedbrief.functions.prompts import insight_prompt
from feedbrief.models.inference import Model, call_model
from feedbrief.plans.analysis import filter_by_language, top_articles
from feedbrief.settings import INSIGHT_LIMIT, MIN_SUMMARY_CHARS

# A summarizer adds ``response`` and ``error`` columns to a DataFrame with ``title`` and ``summary``.
Summarizer = Callable[[DataFrame], DataFrame]


def extractive_summarizer(articles: DataFrame) -> DataFrame:
    """Extract the two key sentences of each summary. This is the default summarizer and runs offline."""
    return articles.withColumns(
        {
            "response": extract_key_sentences("summary"),
            "error": lit(None).cast("string"),
        }
    )


def model_summarizer(model: Model, log_path: str) -> Summarizer:
    """Return a summarizer that prompts a model for each article's emerging trend."""
    return lambda articles: call_model(
        articles, insight_prompt("title", "summary"), model, log_path
    )


def build_insight_requests(
    report_rows: DataFrame,
    by: Sequence[str],
    detector: Detector,
    limit: int | None = INSIGHT_LIMIT,
) -> DataFrame:
    """Build a ``prompt`` for each English article in a report's first ``limit`` rows, for external inference."""
    english_articles = filter_by_language(
        "en", top_articles(report_rows, by, limit), detector
    )
    return english_articles.select(
        *by, "article_no", insight_prompt("title", "summary").alias("prompt")
    )


def generate_article_insights(
    report_rows: DataFrame,
    by: Sequence[str],
    detector: Detector,
    summarizer: Summarizer = extractive_summarizer,
    limit: int | None = INSIGHT_LIMIT,
    min_chars: int = MIN_SUMMARY_CHARS,
) -> DataFrame:
    """Generate insights for the English articles in each report's first ``limit`` rows. No other row is summarized."""
    return format_insight_rows(
        summarizer(
            filter_by_language(
                "en", top_articles(report_rows, by, limit), detector, min_chars
            )
        ),
        by,
    )


def format_insight_rows(responses: DataFrame, by: Sequence[str]) -> DataFrame:
    """Project articles with a ``response`` or ``error`` to the published schema, keeping failed rows."""
    return responses.select(
        *by,
        "article_no",
        "title",
        "summary",
        insight_text().alias("ai_insight"),
        or_empty("link").alias("url"),
        or_empty("source").alias("source"),
        call_status().alias("status"),
    )


def count_insights(insights: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count total and successful (non-placeholder) insights per report."""
    return insights.groupBy(*by).agg(
        count("*").alias("n_insights"),
        count_if(col("status") == "ok").alias("n_successes"),
    )
