"""Select the report articles to analyse and add their English body text.

``by`` names the columns that identify a report, such as ``report_id`` or ``folder``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    length,
    when,
)

from feedbrief.functions.language import Detector, StopWords, has_hangul
from feedbrief.functions.text import trim_whitespace, words
from feedbrief.operators.frames import with_column_no_pushdown
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.ranking import keep_first, top_per_group
from feedbrief.operators.similarity import find_nearest_sets
from feedbrief.settings import INSIGHT_LIMIT, MIN_SUMMARY_CHARS


def normalize_article_text(articles_df: DataFrame) -> DataFrame:
    """Trim ``title`` and ``summary``, replacing nulls with empty strings."""
    return articles_df.withColumns(
        {"title": trim_whitespace("title"), "summary": trim_whitespace("summary")}
    )


def top_articles(
    articles_df: DataFrame, by: Sequence[str], limit: int | None = INSIGHT_LIMIT
) -> DataFrame:
    """Return each report's first ``limit`` articles, or all of them if ``limit`` is ``None``.

    Applied before any filter, so later articles never replace those that are filtered out.
    """
    return (
        articles_df
        if limit is None
        else top_per_group(articles_df, by, ["article_no"], limit)
    )


def add_article_language(
    articles_df: DataFrame, detector: Detector, min_chars: int = MIN_SUMMARY_CHARS
) -> DataFrame:
    """Trim the text and add the summary's language as ``lang``, or null if it is too short or not recognized."""
    summary = col("summary")
    return with_column_no_pushdown(
        normalize_article_text(articles_df),
        "lang",
        when(length(summary) >= min_chars, detector(summary)),
    )


def filter_by_language(
    lang: str,
    articles_df: DataFrame,
    detector: Detector,
    min_chars: int = MIN_SUMMARY_CHARS,
) -> DataFrame:
    """Return the trimmed articles whose summary is in ``lang`` and has at least ``min_chars`` characters."""
    return add_article_language(articles_df, detector, min_chars).filter(
        col("lang") == lang
    )


def is_usable_translation() -> Column:
    """Return whether a logged translation attempt has a response and no error. An empty response is usable."""
    return isnull("error") & isnotnull("text_en")


def latest_translations(translations: DataFrame) -> DataFrame:
    """Return the latest usable translation of each source text."""
    latest_first = [desc("translated_at"), desc("translation_id")]
    return keep_first(
        translations.filter(is_usable_translation()), ["text"], latest_first
    )


def add_english_body(labelled_df: DataFrame, translations: DataFrame) -> DataFrame:
    """Add ``body_en``: the summary if it is English, its translation if it is Korean, and null otherwise.

    Only summaries containing Hangul are joined to the translations. That filter does not depend on ``lang``, so
    Spark pushes it down and language detection still runs once per row.
    """
    lookup_df = latest_translations(translations).select(
        col("text").alias("summary"), "text_en"
    )
    joined_df = skew_safe_join(
        labelled_df.filter(has_hangul("summary")), lookup_df, ["summary"]
    )
    combined_df = labelled_df.filter(~has_hangul("summary")).unionByName(
        joined_df, allowMissingColumns=True
    )
    body_en = when(col("lang") == "en", col("summary")).when(
        col("lang") == "ko", col("text_en")
    )
    return combined_df.withColumn("body_en", body_en).drop("text_en")


def briefing_articles(
    articles_df: DataFrame,
    detector: Detector,
    translations: DataFrame,
    min_chars: int = MIN_SUMMARY_CHARS,
) -> DataFrame:
    """Return the articles that have an English body. ``article_no`` is preserved, and titles are not translated."""
    labelled_df = add_article_language(articles_df, detector, min_chars).filter(
        col("lang").isin("en", "ko")
    )
    return add_english_body(labelled_df, translations).filter(isnotnull("body_en"))


def briefing_coverage(
    articles_df: DataFrame,
    by: Sequence[str],
    detector: Detector,
    translations: DataFrame,
    limit: int = INSIGHT_LIMIT,
    min_chars: int = MIN_SUMMARY_CHARS,
) -> DataFrame:
    """Count, per report, the articles included in the briefing and insights, and the excluded articles by reason."""
    lang = col("lang")
    is_short = length("summary") < min_chars
    count_conditions = {
        "n_short": is_short,
        "n_english": lang == "en",
        "n_translated": (lang == "ko") & isnotnull("body_en"),
        "n_untranslated": (lang == "ko") & isnull("body_en"),
        "n_other": ~lang.isin("en", "ko"),
        "n_unknown": ~is_short & lang.isNull(),
    }
    counts_df = (
        add_english_body(
            add_article_language(articles_df, detector, min_chars), translations
        )
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    insight_articles_df = filter_by_language(
        "en", top_articles(articles_df, by, limit), detector, min_chars
    )
    insight_counts_df = insight_articles_df.groupBy(*by).agg(
        count("*").alias("n_insights")
    )
    return counts_df.join(insight_counts_df, list(by), "left").fillna(0, ["n_insights"])


def content_terms(stop_words: StopWords, text_col: str = "body_en") -> Column:
    """Return the distinct words of an English text column, excluding stop words."""
    return stop_words.removed_from(array_distinct(words(text_col)), "en")


def find_related_articles(
    articles_df: DataFrame,
    by: Sequence[str],
    stop_words: StopWords,
    limit: int = 3,
    min_similarity: float = 0.3,
    exact: bool = False,
) -> DataFrame:
    """Find each briefing article's most similar articles in its report, by Jaccard similarity of English body terms.

    Unless ``exact`` is set, the search may miss a few matches, but its cost per article is independent of report size.
    """
    sets_df = articles_df.select(
        *by, col("article_no").alias("no"), content_terms(stop_words).alias("terms")
    )
    return find_nearest_sets(sets_df, by, limit, min_similarity, exact=exact).select(
        *by,
        col("no").alias("article_no"),
        col("rank").alias("related_rank"),
        col("other_no").alias("related_no"),
        "similarity",
    )
