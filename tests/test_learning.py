"""Tests for classifier holdout accuracy and topic clustering quality."""

from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from feedbrief.functions.language import StopWords
from feedbrief.jobs import learn
from feedbrief.learning import labels
from feedbrief.learning.classifier import TextClassifier
from feedbrief.queries import learning
from feedbrief.queries.dataset import REPORT_KEY_COLUMNS, Dataset
from feedbrief.schemas import LABELLED_ARTICLES
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    column,
    get_data_dir,
    create_df,
    collect_rows,
    read_table_rows,
)


def held_out(data_dir: str, label_col: str) -> dict:
    return {
        row["review_id"]: row[label_col]
        for row in read_table_rows(data_dir, "reviewed_articles")
        if row["held_out"]
    }


def compute_accuracy(true_labels: dict, predicted: dict) -> float:
    assert true_labels.keys() == predicted.keys()
    return mean(
        true_labels[key] == value
        for key, value in predicted.items()
        if None not in (true_labels[key], value)
    )


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.88), ("sf0.1", 0.96)])
def test_language_accuracy(spark, scale, least):
    predicted = dict(learning.language_classifier(spark, get_data_dir(scale)).collect())
    assert compute_accuracy(held_out(get_data_dir(scale), "lang"), predicted) >= least
    for review_id, summary in held_out(get_data_dir(scale), "summary").items():
        assert (predicted[review_id] is None) == (len((summary or "").strip()) < 30)


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.80), ("sf0.1", 0.92)])
def test_relevance_recall(spark, scale, least):
    true_labels = held_out(get_data_dir(scale), "relevant")
    scored_rows = collect_rows(
        learning.relevance_classifier(spark, get_data_dir(scale))
    )
    assert len(scored_rows) == len(true_labels)
    assert all(
        0 <= row["score"] <= 1 and row["predicted_relevant"] == (row["score"] >= 0.5)
        for row in scored_rows
    )
    rows_by_label = plain.group_rows(
        scored_rows, lambda row: true_labels[row["review_id"]]
    )
    recalls = [
        mean(row["predicted_relevant"] == label for row in rows_by_label[label])
        for label in (True, False)
    ]
    assert mean(recalls) >= least


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.45), ("sf0.1", 0.78)])
def test_theme_accuracy(spark, scale, least):
    rows_by_kind = plain.group_rows(
        collect_rows(learning.theme_classifier(spark, get_data_dir(scale))),
        lambda row: row["kind"],
    )
    predicted = {
        row["item_id"]: row["predicted_theme"] for row in rows_by_kind["review"]
    }
    assert compute_accuracy(held_out(get_data_dir(scale), "theme"), predicted) >= least
    assert len(rows_by_kind["article"]) == len(
        read_table_rows(get_data_dir(scale), "articles")
    )
    assert all(row["predicted_theme"] for rows in rows_by_kind.values() for row in rows)


def test_reloaded_classifier_gives_same_predictions_without_holdout_leakage(
    spark, sample, tmp_path
):
    labelled_df = Dataset(spark, sample)["reviewed_articles"]
    paths = (str(tmp_path / "model"), str(tmp_path / "quality"))
    corrupted_df = labelled_df.withColumn(
        "theme", when(col("held_out"), "wrong").otherwise(col("theme"))
    )
    _, corrupted_predictions_df = learn.train_classifier(
        corrupted_df.repartition(3), labels.THEME_TARGET, *paths
    )
    learn.train_classifier(labelled_df, labels.THEME_TARGET, *paths)
    reloaded_predictions_df = labels.predict(
        TextClassifier.load(spark, paths[0]),
        labelled_df.filter("held_out"),
        labels.THEME_TARGET,
    )
    assert column(reloaded_predictions_df, "chances", "review_id") == column(
        corrupted_predictions_df, "chances", "review_id"
    )

    pairs = [
        (row["theme"], row["predicted"])
        for row in collect_rows(reloaded_predictions_df)
        if row["theme"]
    ]
    for row in collect_rows(spark.read.parquet(paths[1])):
        label = row["label"]
        assert row["recall"] == pytest.approx(
            mean(actual == predicted for actual, predicted in pairs if actual == label)
        )
        assert row["precision"] == pytest.approx(
            mean(
                actual == predicted for actual, predicted in pairs if predicted == label
            )
        )


@pytest.mark.parametrize(
    "verdict, predicted, score",
    [(None, None, 0.5), (True, "true", 1.0), (False, "false", 0.0)],
)
def test_training_with_single_class_or_no_labels(spark, verdict, predicted, score):
    labelled_df = create_df(
        spark,
        LABELLED_ARTICLES,
        [{"review_id": 1, "held_out": False, "relevant": verdict}],
    )
    scored_df = labels.predict(
        labels.train(labelled_df, labels.RELEVANCE_TARGET),
        labelled_df,
        labels.RELEVANCE_TARGET,
    )
    assert scored_df.select("predicted", labels.relevance_score()).collect() == [
        (predicted, score)
    ]


def test_language_detection_accuracy_with_learned_stop_words(spark, sample, tmp_path):
    labelled_df = Dataset(spark, sample)["reviewed_articles"]
    learn.learn_word_lists(labelled_df, str(tmp_path / "lists"))
    detector = StopWords.from_table(
        spark.read.parquet(str(tmp_path / "lists"))
    ).detect_language
    predictions_df = labelled_df.filter("held_out").select(
        "review_id", detector(col("summary"))
    )
    assert (
        compute_accuracy(held_out(sample, "lang"), dict(predictions_df.collect()))
        >= 0.88
    )


def test_topic_clusters_are_cohesive_and_deterministic(spark, sample, tmp_path):
    topic_rows = collect_rows(
        learning.trend_topics(spark, sample), "report_id", "article_no"
    )
    stop_words = {
        row["word"].lower()
        for row in read_table_rows(sample, "stop_words")
        if row["lang"] == "en"
    }
    rows = plain.add_english_bodies(sample, read_table_rows(sample, "report_rows"))
    articles = [row for row in rows if row["body_en"] is not None]
    articles.sort(key=lambda row: (row["report_id"], row["article_no"]))
    term_sets = [set(plain.words(row["body_en"])) - stop_words for row in articles]
    vocabulary = sorted(set().union(*term_sets))
    vectors = np.array(
        [
            [(word in terms) / max(1, len(terms)) ** 0.5 for word in vocabulary]
            for terms in term_sets
        ]
    )
    topics = np.array([row["topic_no"] - 1 for row in topic_rows])
    assert set(topics) == set(range(8))
    distances = np.stack(
        [
            ((vectors - vectors[topics == topic].mean(0)) ** 2).sum(1)
            for topic in range(8)
        ],
        1,
    )
    assigned_distances = distances[np.arange(len(topics)), topics]
    assert np.mean(assigned_distances <= distances.min(1)) >= 0.9
    assert assigned_distances.sum() <= 0.9 * ((vectors - vectors.mean(0)) ** 2).sum()

    dataset = Dataset(spark, sample)
    paths = (str(tmp_path / "words"), str(tmp_path / "counts"))
    rerun_df = learn.discover_topics(
        dataset.briefing_articles().repartition(3),
        REPORT_KEY_COLUMNS,
        dataset.stop_words(),
        *paths
    )
    assert_same_rows(rerun_df, topic_rows)
    assert spark.read.parquet(paths[0]).count() == 80
    assert sum(column(spark.read.parquet(paths[1]), "n_articles")) == len(topic_rows)
