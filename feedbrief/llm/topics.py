"""Unsupervised topic modeling with spherical k-means on IDF-weighted bag-of-words vectors."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, length, log1p

from feedbrief.llm import corpus
from feedbrief.operators.frames import coalesce_by_row_count
from feedbrief.workspace import transient_tables

# Matches UTF-8 characters from scripts written without spaces between words: Thai, Lao, kana and Han.
_UNSPACED_SCRIPT_PATTERN = re.compile(rb"\xe0[\xb8-\xbb].|[\xe3-\xe9]..")
_PUNCTUATION = b'.,;:!?"()'

_TOPIC_WORD_BYTES = 3, 32
_MAX_VOCABULARY_SIZE = 8192
_WORDS_PER_TOPIC_NAME = 3
_ITERATIONS = 15

# A training example stores the vocabulary indices of a document's distinct words, packed with this dtype.
_WORD_INDEX_DTYPE = np.dtype("<u2")
_EXAMPLES_PER_TASK = 100_000
_EXAMPLE_BATCH_BYTES = 256 << 10

# Centroids are summed in fixed-point arithmetic so that results are bit-identical regardless of partitioning.
_FIXED_POINT_SCALE = 1 << 24


def simple_tokenize(text: bytes) -> list[bytes]:
    """Split text into words, lowercasing ASCII letters. In scripts without spaces, each character is a token."""
    spaced = text if text.isascii() else _UNSPACED_SCRIPT_PATTERN.sub(rb" \g<0> ", text)
    return spaced.lower().translate(None, _PUNCTUATION).split()


@dataclass(frozen=True)
class TopicModel:
    """A topic model whose ``weights`` matrix has one row per ``vocabulary`` word and one column per topic in ``names``."""

    vocabulary: Mapping[bytes, int]
    weights: np.ndarray
    names: Sequence[str]

    @classmethod
    def fit(cls, docs: DataFrame, n_topics: int = 16) -> Self:
        """Cluster all documents by their distinct words, weighted by inverse document frequency (IDF).

        Each topic is named after its three most distinctive words, so that a target share can refer to it.
        Only the vocabulary and the centroids are collected to the driver.
        """
        n_docs = docs.count()
        with transient_tables(docs.sparkSession):
            if not (word_doc_freqs := _select_vocabulary(docs, n_docs)):
                return cls({}, np.zeros((0, 0)), [])
            words, doc_freqs = zip(*word_doc_freqs)
            vocabulary = {word: index for index, word in enumerate(words)}
            idf = np.log(n_docs / np.array(doc_freqs))
            examples = coalesce_by_row_count(
                _build_examples(docs, vocabulary), n_docs, _EXAMPLES_PER_TASK
            )
            centroids = _spherical_k_means(examples, idf, n_topics)
        top_indices = np.argsort(
            centroids.sum(axis=0) / (len(centroids) + 1) - centroids, kind="stable"
        )[:, :_WORDS_PER_TOPIC_NAME]
        names = [
            b"-".join(words[index] for index in indices).decode(errors="replace")
            for indices in top_indices
        ]
        return cls(vocabulary, np.ascontiguousarray((centroids * idf).T), names)

    def topic_of(self, tokens: Sequence[bytes]) -> str | None:
        """Return the topic nearest to the distinct tokens, or None if no token is in the vocabulary."""
        word_indices = sorted(map(self.vocabulary.get, self.vocabulary.keys() & tokens))
        return (
            self.names[self.weights[word_indices].sum(axis=0).argmax()]
            if word_indices
            else None
        )


def _select_vocabulary(docs: DataFrame, n_docs: int) -> list[tuple[bytes, int]]:
    """Return the top words with their document frequencies, excluding words in only one or over 60% of documents."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.rebatch_by_bytes(batches):
            counts = Counter()
            for text in batch["text"].to_pylist():
                counts.update(set(simple_tokenize(text)))
            yield pa.record_batch(
                {
                    "word": pa.array(list(counts), "binary"),
                    "n": pa.array(counts.values(), "int64"),
                }
            )

    partial_counts = docs.select(corpus.as_utf8_bytes()).mapInArrow(
        count_doc_freqs, "word binary, n long"
    )
    doc_freqs = (
        partial_counts.filter(length("word").between(*_TOPIC_WORD_BYTES))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    top_words = (
        doc_freqs.filter(col("n").between(2, 0.6 * n_docs))
        .orderBy(desc("n"), "word")
        .limit(_MAX_VOCABULARY_SIZE)
    )
    word_doc_freqs = [
        (bytes(word), n)
        for word, n in corpus.materialize(top_words, "topic-words").collect()
    ]
    return sorted(word_doc_freqs, key=lambda entry: (-entry[1], entry[0]))


def _build_examples(docs: DataFrame, vocabulary: Mapping[bytes, int]) -> DataFrame:
    """Return ``doc_id`` and ``words`` (packed vocabulary indices) for each document containing a vocabulary word."""

    @arrow_udf("binary")
    def encode_words(texts: pa.Array) -> pa.Array:
        index_sets = (
            {*map(vocabulary.get, simple_tokenize(text.as_py()))} - {None}
            for text in texts
        )
        return pa.array(
            [
                np.sort(np.fromiter(indices, _WORD_INDEX_DTYPE)).tobytes()
                for indices in index_sets
            ],
            pa.binary(),
        )

    encoded_docs = docs.select(
        "doc_id", encode_words(corpus.as_utf8_bytes()).alias("words")
    )
    return corpus.materialize(encoded_docs, "topic-examples").filter(
        length("words") > 0
    )


def _spherical_k_means(examples: DataFrame, idf: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids with k-means++ initialization. Each step scans all examples."""
    centroids = np.zeros((0, len(idf)))
    while (
        len(centroids) < k
        and (next_centroid := _sample_next_centroid(examples, idf, centroids))
        is not None
    ):
        centroids = np.vstack([centroids, next_centroid])
    for _ in range(_ITERATIONS):
        previous = centroids
        centroids = _update_centroids(examples, idf, centroids)
        if np.array_equal(previous, centroids):
            break
    return centroids


def _sample_next_centroid(
    examples: DataFrame, idf: np.ndarray, centroids: np.ndarray
) -> np.ndarray | None:
    """Sample an example's vector, weighted by its squared cosine distance to the nearest centroid.

    Each example draws an exponential sampling key with its weight as the rate, and the smallest key is selected.
    Returns None if every example coincides with a centroid.
    """

    def sample_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.rebatch_by_bytes(batches, "words", _EXAMPLE_BATCH_BYTES):
            *_, similarities = _compute_centroid_similarities(
                batch["words"], idf, centroids
            )
            weights = np.round(1 - similarities.max(axis=0, initial=0), 9) ** 2
            if weights.any():
                keys = np.divide(
                    batch["wait"].to_numpy(),
                    weights,
                    out=np.full(len(weights), np.inf),
                    where=weights > 0,
                )
                yield pa.record_batch(
                    {
                        "wait": [keys.min()],
                        "words": batch["words"].take([keys.argmin()]),
                    }
                )

    exp_variate = -log1p(-corpus.uniform_by_id("doc_id", seed=-1 - len(centroids)))
    candidates = examples.select(exp_variate.alias("wait"), "words").mapInArrow(
        sample_per_batch, "wait double, words binary"
    )
    if (sampled_row := candidates.orderBy("wait", "words").first()) is None:
        return None
    vector = idf * np.bincount(
        np.frombuffer(sampled_row["words"], _WORD_INDEX_DTYPE), minlength=len(idf)
    )
    return vector / np.linalg.norm(vector)


def _update_centroids(
    examples: DataFrame, idf: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Recompute each centroid as the normalized mean of its nearest examples. Empty clusters are dropped."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centroids.size, np.int64)
        for batch in corpus.rebatch_by_bytes(batches, "words", _EXAMPLE_BATCH_BYTES):
            word_indices, lengths, norms, similarities = _compute_centroid_similarities(
                batch["words"], idf, centroids
            )
            flat_indices = (
                np.repeat(similarities.argmax(axis=0) * len(idf), lengths)
                + word_indices
            )
            np.add.at(
                totals,
                flat_indices,
                np.repeat(
                    np.rint(_FIXED_POINT_SCALE / norms).astype(np.int64), lengths
                ),
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_sums = examples.select("words").mapInArrow(
        sum_partition, "cell long, total long"
    )
    sparse_sums = (
        partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    dense_sums = np.zeros(centroids.shape)
    dense_sums.flat[sparse_sums["cell"].to_numpy()] = sparse_sums["total"].to_numpy()
    weighted_sums = dense_sums[dense_sums.any(axis=1)] * idf
    return weighted_sums / np.linalg.norm(weighted_sums, axis=1, keepdims=True)


def _compute_centroid_similarities(
    examples: pa.Array, idf: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the flattened word indices, per-example lengths and norms, and cosine similarities (one row per centroid)."""
    packed = examples.to_pylist()
    word_indices = np.frombuffer(b"".join(packed), _WORD_INDEX_DTYPE).astype(np.intp)
    lengths = np.fromiter(map(len, packed), np.intp) // _WORD_INDEX_DTYPE.itemsize
    offsets = np.cumsum(lengths) - lengths
    dot_products = np.array(
        [
            np.add.reduceat(row[word_indices], offsets)
            for row in np.vstack([idf, centroids]) * idf
        ]
    )
    norms = np.sqrt(dot_products[0])
    return word_indices, lengths, norms, dot_products[1:] / norms
