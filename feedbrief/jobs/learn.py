"""Jobs that train and save classifiers, stop-word lists, topic models, translators and insight rankers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from feedbrief.functions.language import StopWords
from feedbrief.learning import insight_ranker, labels, topics, translator
from feedbrief.learning.classifier import TextClassifier
from feedbrief.learning.insight_ranker import InsightRanker
from feedbrief.learning.translator import LearnedTranslator
from feedbrief.operators.ranking import add_row_number
from feedbrief.schemas import STOP_WORDS
from feedbrief.sinks.table import write_table
from feedbrief.workspace import materialize, transient_tables

# Subdirectory where a model trained from logs stores its holdout evaluation metrics.
HELD_OUT_SCORES_DIR = "held_out_scores"


def train_classifier(
    labelled_df: DataFrame, target: labels.Target, model_path: str, metrics_path: str
) -> tuple[TextClassifier, DataFrame]:
    """Train and save a classifier, write its holdout metrics, and return it with its holdout predictions."""
    classifier = labels.train(labelled_df, target)
    classifier.save(labelled_df.sparkSession, model_path)
    predictions = materialize(
        labels.predict(classifier, labelled_df.filter("held_out"), target).drop(
            "title", "summary"
        )
    )
    write_table(labels.compute_label_metrics(predictions, target), metrics_path)
    return classifier, predictions


def learn_word_lists(labelled_df: DataFrame, stop_words_path: str) -> DataFrame:
    """Write each language's most frequent words as a stop-word table and return them with their counts."""
    profiles = materialize(labels.build_language_profiles(labelled_df))
    write_table(profiles.select(*STOP_WORDS.names), stop_words_path)
    return profiles


def discover_topics(
    articles: DataFrame,
    group_cols: Sequence[str],
    stop_words: StopWords,
    words_path: str,
    counts_path: str,
    n_topics: int = topics.N_TOPICS,
) -> DataFrame:
    """Assign a topic to each briefing article, and write each topic's top words and article counts per report."""
    assignments = topics.assign_topics(
        articles.select(*group_cols, "article_no", "body_en"), stop_words, n_topics
    )
    write_table(topics.top_topic_words(assignments), words_path)
    write_table(
        assignments.groupBy(*group_cols, "topic_no").agg(
            count("*").alias("n_articles")
        ),
        counts_path,
    )
    return assignments.drop("terms")


def learn_translator(
    translations: DataFrame, path: str
) -> tuple[LearnedTranslator, DataFrame]:
    """Train and save a translator from a translation log, holding out the newest 20% of examples.

    Holdout metrics are written to :data:`HELD_OUT_SCORES_DIR` under ``path``. Returns the model and the holdout
    texts, each with the logged ``text_en`` and the model's ``response``.
    """
    examples = _mark_held_out(
        translator.logged_examples(translations), translator.EXAMPLE_ORDER
    )
    with transient_tables(examples.sparkSession):
        model = LearnedTranslator.fit(examples.filter("NOT held_out")).save(path)
        predictions = write_table(
            model(examples.filter("held_out").select("text", "text_en")),
            f"{path}/held_out_texts",
        )
    write_table(
        translator.evaluate_translations(predictions), f"{path}/{HELD_OUT_SCORES_DIR}"
    )
    return model, predictions


def learn_insight_ranker(
    articles: DataFrame, calls: DataFrame, path: str
) -> tuple[InsightRanker, DataFrame]:
    """Train and save an insight ranker from logged replies, holding out the newest 20% of examples.

    Holdout metrics are written to :data:`HELD_OUT_SCORES_DIR` under ``path``. Returns the model and all examples,
    with columns ``summary``, ``reply`` and ``held_out``.
    """
    examples = _mark_held_out(
        insight_ranker.build_training_examples(articles, calls),
        insight_ranker.EXAMPLE_ORDER_COLUMNS,
    )
    with transient_tables(examples.sparkSession):
        model = InsightRanker.fit(examples.filter("NOT held_out")).save(path)
    write_table(
        insight_ranker.evaluate_insights(model(examples.filter("held_out"))),
        f"{path}/{HELD_OUT_SCORES_DIR}",
    )
    return model, examples.select("summary", "reply", "held_out")


def _mark_held_out(examples: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    ranked_df = add_row_number(
        examples, [], [desc(name) for name in order_cols], "_age"
    )
    return ranked_df.withColumn("held_out", col("_age") <= ranked_df.count() // 5).drop(
        "_age"
    )
