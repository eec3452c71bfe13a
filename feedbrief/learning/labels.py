"""Language, relevance and theme classifiers trained on analyst-labelled articles.

Rows marked ``held_out`` are used only for evaluation, never for training.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    try_divide,
    try_element_at,
    when,
)

from feedbrief.functions.columns import or_empty
from feedbrief.functions.text import trim_whitespace, words
from feedbrief.learning.classifier import TextClassifier
from feedbrief.operators.ranking import top_per_group
from feedbrief.settings import MIN_SUMMARY_CHARS
from feedbrief.workspace import materialize

_CJK_SCRIPTS = r"\p{IsHangul}\p{IsHiragana}\p{IsKatakana}\p{IsHan}"


@dataclass(frozen=True)
class Target:
    """A classification target: its label column, its input terms, and a predicate for the rows it applies to."""

    label: str
    terms: Callable[[], Column]
    applies: Callable[[], Column] = lambda: lit(True)


def _article_words() -> Column:
    return words("title", "summary")


def _language_terms() -> Column:
    """Tokenize the summary into words, or single characters for CJK scripts, where whole words are too sparse."""
    return regexp_extract_all(
        lower(or_empty("summary")),
        lit(rf"[{_CJK_SCRIPTS}]|[\p{{L}}&&[^{_CJK_SCRIPTS}]]+"),
        0,
    )


LANGUAGE_TARGET = Target(
    "lang",
    _language_terms,
    lambda: length(trim_whitespace("summary")) >= MIN_SUMMARY_CHARS,
)
RELEVANCE_TARGET = Target("relevant", _article_words)
THEME_TARGET = Target("theme", _article_words)


def train(labelled_df: DataFrame, target: Target) -> TextClassifier:
    """Train a classifier for the target on the labelled rows that are not held out."""
    return TextClassifier.train(
        labelled_df.filter(~col("held_out")), target.terms(), col(target.label)
    )


def predict(
    classifier: TextClassifier, articles: DataFrame, target: Target
) -> DataFrame:
    """Add ``predicted`` (a string, null where the target does not apply) and the label probabilities ``chances``."""
    scored = classifier.predict(articles, target.terms())
    return scored.withColumn("predicted", when(target.applies(), col("predicted")))


def relevance_score() -> Column:
    """Return the predicted probability that an article is security news, or 0.5 if the classifier has no labels."""
    irrelevant_prob = try_element_at("chances", lit("false"))
    return coalesce(
        try_element_at("chances", lit("true")), 1 - irrelevant_prob, lit(0.5)
    )


def compute_label_metrics(predictions: DataFrame, target: Target) -> DataFrame:
    """Compute ``recall`` and ``precision`` per label, over rows with both an actual and a predicted label."""
    actual = col(target.label).cast("string")
    predicted = col("predicted")
    label = col("label")
    n_actual = count_if(actual == label)
    n_correct = count_if(actual == predicted)
    return (
        predictions.filter(actual.isNotNull() & predicted.isNotNull())
        .withColumn("label", explode(array_distinct(array(actual, predicted))))
        .groupBy(label)
        .agg(
            n_actual.alias("n_rows"),
            try_divide(n_correct, n_actual).alias("recall"),
            try_divide(n_correct, count_if(predicted == label)).alias("precision"),
        )
    )


def build_language_profiles(labelled_df: DataFrame, n_words: int = 20) -> DataFrame:
    """Return each language's most frequent words, for use by the stop-word language detector."""
    counts = materialize(
        labelled_df.filter(~col("held_out") & isnotnull("lang"))
        .select("lang", explode(words(lower("summary"))).alias("word"))
        .groupBy("lang", "word")
        .agg(count("*").alias("n_occurrences"))
    ).filter(~col("word").rlike(r"\p{Nd}"))
    totals = counts.groupBy("lang").agg(F.sum("n_occurrences").alias("total"))
    top_words = top_per_group(
        counts, ["lang"], [desc("n_occurrences"), "word"], n_words, "word_rank"
    )
    share = (col("n_occurrences") / col("total")).alias("share")
    return top_words.join(totals, "lang").select(
        "lang", "word_rank", "word", "n_occurrences", share
    )
