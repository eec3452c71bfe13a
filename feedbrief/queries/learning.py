"""Queries that train models on analyst labels or discover topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedbrief.jobs import learn
from feedbrief.learning import labels
from feedbrief.learning.classifier import TextClassifier
from feedbrief.queries import sql_parts as sql
from feedbrief.queries.dataset import REPORT_KEY_COLUMNS, Dataset
from feedbrief.workspace import new_scratch_path


def language_profiles_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per labelled language and write them as a word list for the detector."""
    return learn.learn_word_lists(
        Dataset(spark, data_dir)["reviewed_articles"],
        new_scratch_path(spark, "word-lists"),
    )


LANGUAGE_PROFILES_SQL = f"""
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word) AS word_rank, word,
       count(*) AS n_occurrences, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM (SELECT lang, unnest({sql.words("summary")}) AS word FROM reviewed_articles WHERE NOT held_out)
WHERE lang IS NOT NULL AND NOT regexp_matches(word, '\\p{{Nd}}')
GROUP BY lang, word QUALIFY word_rank <= 20"""


def language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout article's language with a classifier trained on the other labelled articles."""
    _, holdout = _train_classifier(Dataset(spark, data_dir), labels.LANGUAGE_TARGET)
    return holdout.select("review_id", col("predicted").alias("predicted_lang"))


def relevance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each holdout article is to be security news, using a classifier trained on analyst labels."""
    _, holdout = _train_classifier(Dataset(spark, data_dir), labels.RELEVANCE_TARGET)
    score = labels.relevance_score()
    return holdout.select(
        "review_id", score.alias("score"), (score >= 0.5).alias("predicted_relevant")
    )


def theme_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a theme for every stored article and every labelled holdout article."""
    data = Dataset(spark, data_dir)
    classifier, holdout = _train_classifier(data, labels.THEME_TARGET)
    article_predictions = labels.predict(
        classifier, data.spread("articles"), labels.THEME_TARGET
    )
    predictions = article_predictions.select(
        lit("article"), "article_id", "predicted"
    ).union(holdout.select(lit("review"), "review_id", "predicted"))
    return predictions.toDF("kind", "item_id", "predicted_theme")


def trend_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each briefing article to one of eight discovered topics."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "topics")
    articles = data.briefing_articles()
    return learn.discover_topics(
        articles,
        REPORT_KEY_COLUMNS,
        data.stop_words(),
        f"{output_dir}/words",
        f"{output_dir}/counts",
    )


def _train_classifier(
    data: Dataset, target: labels.Target
) -> tuple[TextClassifier, DataFrame]:
    output_dir = new_scratch_path(data.spark, f"{target.label}-classifier")
    return learn.train_classifier(
        data["reviewed_articles"],
        target,
        f"{output_dir}/model",
        f"{output_dir}/quality",
    )
