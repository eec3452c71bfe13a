"""Sentence ranker, trained on a summarizer's replies, that extracts an insight from a summary.

The model is a pairwise ranker: within a summary, the difference between two sentences' scores should match the
difference between their overlaps with the reply. Under squared loss, the sum over all pairs reduces to a covariance
(RankRLS; Pahikkala et al., 2007), so the model is fitted with a single aggregation and no pairs are materialized.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    size,
    split,
)

from feedbrief.functions.columns import digest
from feedbrief.functions.extractive import (
    format_insight,
    extract_key_sentences,
    rouge1_f_score,
)
from feedbrief.functions.outcomes import is_successful
from feedbrief.functions.text import WHITESPACE_PATTERN, sentences, words
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.packing import collect_list_ordered
from feedbrief.operators.ranking import keep_first
from feedbrief.sinks.table import write_table
from feedbrief.workspace import materialize, materialize_as_table

EXAMPLE_ORDER_COLUMNS = ["called_at", "call_id"]

# Feature expressions for sentence ``no`` of ``n_sentences``. ``share`` is its fraction of the summary's words,
# ``echo`` is how often its words recur in the summary, and ``appeal`` is how often replies retain those words.
FEATURES = {
    "first": "no = 0",
    "second": "no = 1",
    "third": "no = 2",
    "last": "no = n_sentences - 1",
    "next_to_last": "no = n_sentences - 2",
    "depth": "no / n_sentences",
    "share": "share",
    "leading_share": "if(no < 2, share, 0)",
    "length": "ln(1 + n_words)",
    "echo": "ln(1 + echo)",
    "appeal": "appeal",
}

# Pseudo-count that smooths each word's retention rate towards the global average.
_PRIOR_COUNT = 5
_RIDGE_PENALTY = 1e-4


def build_training_examples(articles: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each distinct ``summary`` that has a successful insight call, with the latest such call's ``reply``."""
    successful_calls = articles.join(
        calls.filter((col("task") == "insight") & is_successful()),
        ["report_id", "article_no"],
    )
    latest_calls = keep_first(
        successful_calls, ["summary"], [desc(name) for name in EXAMPLE_ORDER_COLUMNS]
    )
    return latest_calls.select(
        "summary", col("response").alias("reply"), *EXAMPLE_ORDER_COLUMNS
    )


def evaluate_insights(predictions: DataFrame) -> DataFrame:
    """Compute ``mean_overlap`` (ROUGE-1 F-score) with ``reply`` for the model's ``response`` and three baselines."""
    summary_sentences = sentences("summary")
    methods = {
        "model": col("response"),
        "first_two": format_insight(F.slice(summary_sentences, 1, 2)),
        "last_two": format_insight(
            F.slice(summary_sentences, greatest(size(summary_sentences) - 1, lit(1)), 2)
        ),
        "key_sentences": extract_key_sentences("summary"),
    }
    insights = predictions.withColumns(methods).unpivot(
        "reply", list(methods), "method", "insight"
    )
    mean_overlap = avg(rouge1_f_score("insight", "reply")).alias("mean_overlap")
    return insights.groupBy("method").agg(count("*").alias("n_examples"), mean_overlap)


@dataclass(frozen=True)
class InsightRanker:
    """Linear ranker with feature ``weights`` and per-word retention counts. Usable wherever a job takes a summarizer."""

    weights: Mapping[str, float]
    word_counts: DataFrame
    min_words: int = 0

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit on one row per ``summary`` with its ``reply``. With no examples, the model selects the leading sentences."""
        examples = materialize(
            examples.select(digest("summary").alias("key"), "summary", "reply")
        )
        reply_counts = (
            examples.select("key", explode(words("reply")).alias("word"))
            .groupBy("key", "word")
            .count()
        )
        word_stats = _count_word_occurrences(examples).join(
            reply_counts.withColumnRenamed("count", "in_reply"), ["key", "word"], "left"
        )
        word_stats = materialize_as_table(
            word_stats.fillna(0, ["in_reply"]), "example-words"
        )
        grouped_by_word = (
            word_stats.select("key", "word", "in_reply").distinct().groupBy("word")
        )
        word_counts = grouped_by_word.agg(
            count("*").alias("n_seen"), count_if(expr("in_reply > 0")).alias("n_kept")
        )
        avg_retention = word_counts.agg(F.sum("n_kept") / F.sum("n_seen")).first()[0]
        word_counts = materialize_as_table(
            word_counts.withColumn("average", lit(avg_retention or 0.0)), "word-appeal"
        )

        # Exclude each example from its own word counts; otherwise rare words would leak the target.
        leave_one_out = {
            "n_seen": expr("n_seen - 1"),
            "n_kept": expr("n_kept - int(in_reply > 0)"),
        }
        features_df = _compute_sentence_features(
            examples,
            skew_safe_join(word_stats, word_counts, ["word"], "inner").withColumns(
                leave_one_out
            ),
        )
        training_df = features_df.join(
            examples.select("key", size(words("reply")).alias("n_replied")), "key"
        )
        target = expr("2 * n_shared / greatest(n_words + n_replied, 1)")
        return cls(
            _fit_pairwise_ridge(training_df.withColumn("target", target)), word_counts
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            dict(spark.read.parquet(f"{path}/weights").collect()),
            spark.read.parquet(f"{path}/word_counts"),
        )

    def save(self, path: str) -> Self:
        """Save the model under ``path`` and return it reloaded from there."""
        spark = self.word_counts.sparkSession
        write_table(
            spark.createDataFrame(
                self.weights.items(), "feature string, weight double"
            ),
            f"{path}/weights",
        )
        write_table(self.word_counts, f"{path}/word_counts")
        return self.load(spark, path)

    def __call__(self, articles: DataFrame) -> DataFrame:
        """Add the two top-ranked sentences of each ``summary`` as ``response``, and a null ``error``.

        More sentences are selected in rank order until ``min_words`` is reached. Ties go to the earlier sentence.
        """
        keyed_df = materialize(articles.withColumn("_key", digest("summary")))
        summaries = materialize(
            keyed_df.select(col("_key").alias("key"), "summary").distinct()
        )
        word_stats = skew_safe_join(
            _count_word_occurrences(summaries), self.word_counts, ["word"]
        ).withColumn("in_reply", lit(0))
        score = sum(col(name) * self.weights[name] for name in FEATURES)
        rank_window = Window.partitionBy("key").orderBy(score.desc(), "no")
        n_words = size(split("sentence", WHITESPACE_PATTERN))
        is_selected = (row_number().over(rank_window) <= 2) | (
            F.sum(n_words).over(rank_window) - n_words < self.min_words
        )
        selected_df = (
            _compute_sentence_features(summaries, word_stats)
            .withColumn("wanted", is_selected)
            .filter("wanted")
        )
        ordered_sentences = collect_list_ordered("no", "sentence")
        insights = selected_df.groupBy(col("key").alias("_key")).agg(
            format_insight(ordered_sentences).alias("response")
        )
        return (
            skew_safe_join(keyed_df, insights, ["_key"])
            .withColumn("error", lit(None).cast("string"))
            .drop("_key")
        )


def _explode_sentences(summaries: DataFrame) -> DataFrame:
    return summaries.select(
        "key", posexplode(sentences("summary")).alias("no", "sentence")
    )


def _count_word_occurrences(summaries: DataFrame) -> DataFrame:
    """Count occurrences of each ``word`` per sentence (``in_sentence``) and per summary (``in_summary``)."""
    occurrences = _explode_sentences(summaries).select(
        "key", "no", explode(words("sentence")).alias("word")
    )
    counts = occurrences.groupBy("key", "no", "word").agg(
        count("*").alias("in_sentence")
    )
    return counts.withColumn(
        "in_summary", F.sum("in_sentence").over(Window.partitionBy("key", "word"))
    )


def _compute_sentence_features(
    summaries: DataFrame, word_stats: DataFrame
) -> DataFrame:
    """Compute :data:`FEATURES` for each sentence. Only integers are summed, so results do not depend on row order."""
    excess_retention = expr(
        f"bigint(1e6 * (n_kept - average * n_seen) / (n_seen + {_PRIOR_COUNT}))"
    )
    sentence_stats = word_stats.groupBy("key", "no").agg(
        F.sum("in_sentence").alias("n_words"),
        F.sum(least("in_sentence", "in_reply")).alias("n_shared"),
        expr("sum(in_sentence * (in_summary - in_sentence)) / sum(in_sentence)").alias(
            "echo"
        ),
        (
            F.sum(col("in_sentence") * excess_retention) / F.sum("in_sentence") / 1e6
        ).alias("appeal"),
    )
    summary_window = Window.partitionBy("key")
    share = col("n_words") / greatest(F.sum("n_words").over(summary_window), lit(1))
    sentences_df = (
        _explode_sentences(summaries)
        .join(sentence_stats, ["key", "no"], "left")
        .fillna(0)
    )
    sentences_df = sentences_df.withColumns(
        {"n_sentences": count("*").over(summary_window), "share": share}
    )
    return sentences_df.withColumns(
        {name: expr(expression).cast("double") for name, expression in FEATURES.items()}
    )


def _fit_pairwise_ridge(df: DataFrame) -> dict[str, float]:
    """Fit ridge regression on the features and ``target`` centred per summary, weighting all summaries equally."""
    col_names = [*FEATURES, "target"]
    summary_window = Window.partitionBy("key")
    scaled_cols = {name: (col(name) * 1e6).cast("long") for name in col_names}
    centred_cols = (
        (value - avg(value).over(summary_window)).alias(name)
        for name, value in scaled_cols.items()
    )
    index_pairs = list(combinations_with_replacement(range(len(col_names)), 2))
    cross_products = (
        expr(f"sum(bigint(`{col_names[i]}` * `{col_names[j]}` / n_sentences / 1e5))")
        for i, j in index_pairs
    )
    n_summaries, *sums = (
        df.select("no", "n_sentences", *centred_cols)
        .agg(expr("count_if(no = 0)"), *cross_products)
        .first()
    )
    covariance = np.zeros((len(col_names), len(col_names)))
    for (i, j), total in zip(index_pairs, sums):
        covariance[i, j] = covariance[j, i] = (total or 0) / 1e7 / max(n_summaries, 1)
    weights = np.linalg.solve(
        covariance[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)),
        covariance[:-1, -1],
    )
    return dict(zip(FEATURES, weights.round(9).tolist()))
