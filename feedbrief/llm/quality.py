"""A weakly supervised quality classifier: a linear model on hashed features, trained on heuristic labels."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, length, transform
from xxhash import xxh3_64_intdigest

from feedbrief.llm import corpus
from feedbrief.llm.labellers import (
    BAD,
    BYTE_CLASSES,
    LABELLING_FUNCTIONS,
    VOWELS,
    LabellingFunction,
    LabelModel,
    TextStats,
    count_repeated_ngrams,
)
from feedbrief.llm.training import Adam, sigmoid
from feedbrief.operators.frames import with_column_no_pushdown
from feedbrief.operators.ranking import top_per_group

NUM_FEATURES = 1 << 15

_SHAPE_FEATURE_INDICES = np.array(
    [xxh3_64_intdigest(b"shape %d" % shape) % NUM_FEATURES for shape in range(8**3)]
)
_REPEAT, _CLUSTER = (
    xxh3_64_intdigest(name) % NUM_FEATURES
    for name in (b"repeated phrase", b"consonant cluster")
)
_CONSONANTS = bytes(
    bytes([byte]).isalpha() and byte not in VOWELS for byte in range(256)
)
_REPEAT_FEATURE_INDICES = {
    distance: xxh3_64_intdigest(b"echo %d" % distance) % NUM_FEATURES
    for distance in (1, 2, 3)
}

# Smooth ratios by adding this many words to the denominator, so a few unusual words cannot dominate the score.
_SMOOTHING_WORDS = 10
_BYTES_PER_WORD = 6

# Texts with BAD votes from the same labellers form a stratum. Rare strata are upweighted to this many examples.
_EXAMPLES_PER_KIND = 16
# In shorter texts, a single number or code can trigger BAD votes by chance, so they are not oversampled or upweighted.
_MIN_INFORMATIVE_BYTES = 300
_STEPS, _RATE, _SHRINKAGE = 120, 0.5, 2e-6


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on :func:`extract_hashed_features`, with the label model used to train it."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Return the probability that a text is high quality, or 0 if it has no words."""
        feature_groups = extract_hashed_features(text)
        if not feature_groups:
            return 0.0
        return float(
            sigmoid(
                self.bias
                + sum(
                    self.weights[indices].sum() * value
                    for indices, value in feature_groups
                )
            )
        )

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_score`` and ``keep`` (true if the score is at least ``threshold``) without a shuffle."""

        @arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(text.as_py()) for text in texts], pa.float64())

        scored_df = with_column_no_pushdown(
            docs, "quality_score", score_udf(corpus.as_utf8_bytes())
        )
        return scored_df.withColumn("keep", col("quality_score") >= threshold)


def classify_quality(
    docs: DataFrame,
    threshold: float = 0.5,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_docs: int = 4000,
) -> DataFrame:
    """Fit a classifier on the documents and return them with ``quality_score`` and ``keep`` columns.

    Null, empty and blank texts score 0. Texts too short for the labellers are scored by the linear model alone.
    See :mod:`feedbrief.llm` for the handling of null and duplicate ids, extra columns and empty tables.
    """
    docs = corpus.deduplicate_by_id(docs)
    return fit_quality_classifier(docs, labellers, max_training_docs).classify(
        docs, threshold
    )


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_docs: int = 4000,
) -> QualityClassifier:
    """Estimate labeller accuracies on all documents, then train the classifier on up to ``max_training_docs``.

    The label model only needs one count per vote pattern on the driver, at most 3 ** len(labellers) rows. The
    training sample is stratified by combination of BAD votes, so even one seen in a single text is represented.
    """

    def compute_votes(text: bytes) -> tuple[int, ...]:
        stats = TextStats(text)
        return tuple(labeller.vote(stats) for labeller in labellers)

    @arrow_udf("array<byte>")
    def votes_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_votes(text.as_py()) for text in texts], pa.list_(pa.int8())
        )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        field_types = {
            "votes": pa.list_(pa.int8()),
            "features": pa.list_(pa.int32()),
            "values": pa.list_(pa.float32()),
        }
        for batch in corpus.rebatch_by_bytes(batches):
            rows = pa.array(
                [
                    (compute_votes(text), *_to_sparse_vector(text))
                    for text in batch["text"].to_pylist()
                ],
                pa.struct(field_types),
            )
            yield pa.record_batch(
                [*rows.flatten(), batch["doc_id"], batch["telling"]],
                [*field_types, "doc_id", "telling"],
            )

    texts_df = docs.select(col("doc_id").cast("long"), corpus.as_utf8_bytes())
    is_informative = (length("text") >= _MIN_INFORMATIVE_BYTES).alias("telling")
    votes_df = corpus.materialize(
        texts_df.select("doc_id", votes_udf("text").alias("votes"), is_informative),
        "votes",
    )
    pattern_counts = sorted(
        votes_df.groupBy("votes").agg(count("*").alias("n")).collect()
    )
    votes = np.array([row.votes for row in pattern_counts]).reshape(-1, len(labellers))
    label_model = LabelModel.fit(votes, np.array([row.n for row in pattern_counts]))

    sample_ids_df = _sample_training_ids(
        votes_df, sum(row.n for row in pattern_counts), max_training_docs
    )
    schema = "votes array<byte>, features array<int>, values array<float>, doc_id long, telling boolean"
    training_df = corpus.filter_documents_by_ids(
        texts_df.select("*", is_informative), sample_ids_df
    )
    examples = (
        training_df.mapInArrow(featurize_batches, schema).toArrow().sort_by("doc_id")
    )
    votes = pc.list_flatten(examples["votes"]).to_numpy().reshape(-1, len(labellers))
    _, stratum_ids, stratum_sizes = np.unique(
        votes == BAD, axis=0, return_inverse=True, return_counts=True
    )
    sample_weights = np.maximum(
        1,
        examples["telling"].to_numpy()
        * _EXAMPLES_PER_KIND
        / stratum_sizes[stratum_ids],
    ) * votes.any(axis=1)
    return QualityClassifier(
        label_model,
        *_train_logistic_regression(
            examples, label_model.posterior(votes), sample_weights
        )
    )


def _sample_training_ids(
    votes_df: DataFrame, n_docs: int, max_samples: int
) -> DataFrame:
    """Sample up to ``max_samples`` ids: three quarters uniformly, the rest stratified by combination of BAD votes."""
    random_key = corpus.uniform_by_id("doc_id")
    strata_df = votes_df.filter("telling").withColumn(
        "objections", transform("votes", lambda vote: vote == BAD)
    )
    stratified_df = top_per_group(
        strata_df, ["objections"], [random_key], _EXAMPLES_PER_KIND, "rank"
    ).orderBy("rank", random_key)
    uniform_df = corpus.bounded_sample(
        votes_df.select("doc_id"), "doc_id", n_docs, max_samples - max_samples // 4
    )
    return uniform_df.union(stratified_df.limit(max_samples // 4).select("doc_id"))


def extract_hashed_features(text: bytes) -> list[tuple[np.ndarray, float]]:
    """Return one (feature index of each occurrence, value per occurrence) pair for each feature group.

    The groups cover words, byte-class trigrams, repeated words and phrases, and clusters of four
    consonants.
    """
    words = text.split()
    if not words:
        return []
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )
    byte_classes = np.frombuffer(text.translate(BYTE_CLASSES), np.uint8).astype(
        np.uint16
    )
    repeat_indices = np.repeat(
        list(_REPEAT_FEATURE_INDICES.values()),
        [np.count_nonzero(hashes[d:] == hashes[:-d]) for d in _REPEAT_FEATURE_INDICES],
    )
    shape_indices = _SHAPE_FEATURE_INDICES[
        byte_classes[:-2] << 6 | byte_classes[1:-1] << 3 | byte_classes[2:]
    ]
    per_word = 1 / (len(words) + _SMOOTHING_WORDS)
    per_byte = 1 / (len(text) + _SMOOTHING_WORDS * _BYTES_PER_WORD)
    # A few repeats or clusters are normal, so these ratios are squared to matter only when they cover most of the text.
    ratios = (
        count_repeated_ngrams(words) * per_word,
        5 * text.translate(_CONSONANTS).count(b"\1" * 4) * per_byte,
    )
    ratio_features = [
        (np.array([index]), 2 * ratio**2)
        for index, ratio in zip((_REPEAT, _CLUSTER), ratios)
    ]
    return [
        (hashes & (NUM_FEATURES - 1), per_word),
        (repeat_indices, per_word),
        (shape_indices, per_byte),
        *ratio_features,
    ]


def _to_sparse_vector(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    vector = np.zeros(NUM_FEATURES, np.float32)
    for indices, value in extract_hashed_features(text):
        np.add.at(vector, indices, np.float32(value))
    nonzero_indices = np.flatnonzero(vector > 0).astype(np.int32)
    return nonzero_indices, vector[nonzero_indices]


def _train_logistic_regression(
    examples: pa.Table, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the cross-entropy against the posterior labels, weighted by ``sample_weights``.

    The bias is fixed at a positive value, so a text is kept unless its features indicate low quality.
    """
    row_indices = pc.list_parent_indices(examples["features"]).to_numpy()
    features, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("features", "values")
    )
    features = features.astype(np.intp)
    weights = np.zeros(NUM_FEATURES)
    bias = 3.0
    optimizer = Adam({"weights": weights})
    for step in range(_STEPS):
        scores = sigmoid(
            bias + np.bincount(row_indices, weights[features] * values, len(targets))
        )
        errors = (scores - targets) * sample_weights / max(1, sample_weights.sum())
        gradient = (
            np.bincount(features, errors[row_indices] * values, NUM_FEATURES)
            + _SHRINKAGE * weights
        )
        optimizer.step({"weights": gradient}, _RATE * (1 - step / _STEPS))
    return weights, bias
