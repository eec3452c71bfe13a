"""Extractive summarization by word frequency (Luhn, 1958), computed per row without a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from feedbrief.functions.columns import ColumnOrName, let, array_value_counts
from feedbrief.functions.text import normalize_whitespace, sentences, words
from feedbrief.settings import INSIGHT_MAX_LENGTH


def extract_key_sentences(
    text: ColumnOrName, num_sentences: int = 2, max_words: int = INSIGHT_MAX_LENGTH
) -> Column:
    """Return the top ``num_sentences`` sentences in text order, truncated to ``max_words`` space-separated tokens.

    A sentence's score is the sum, over its word occurrences, of each word's frequency in the whole
    text. Ties go to the earlier sentence.
    """

    def select_top_sentences(candidates: Column) -> Column:
        sort_keys = let(
            transform(candidates, lambda sentence: words(sentence)), _sentence_sort_keys
        )
        top_indices = sort_array(
            F.slice(sort_array(sort_keys), 1, num_sentences)["place"]
        )
        return when(size(candidates) <= num_sentences, candidates).otherwise(
            transform(top_indices, lambda i: candidates[i])
        )

    return format_insight(let(sentences(text), select_top_sentences), max_words)


def format_insight(
    selected_sentences: Column, max_words: int = INSIGHT_MAX_LENGTH
) -> Column:
    """Join an array of sentences into one line of at most ``max_words`` space-separated tokens."""
    return substring_index(
        normalize_whitespace(array_join(selected_sentences, " ")), " ", max_words
    )


def rouge1_f_score(text: ColumnOrName, reference: ColumnOrName) -> Column:
    """Compute the ROUGE-1 F-score (Lin, 2004), or null if the reference is null.

    The score is twice the number of overlapping unigrams divided by the total number in both texts.
    """

    def to_numbered_unigrams(text_col: ColumnOrName) -> Column:
        def number_occurrences(entry: Column) -> Column:
            return transform(
                sequence(lit(1), entry["count"]),
                lambda n: concat_ws(" ", entry["value"], n),
            )

        return flatten(
            transform(array_value_counts(words(text_col)), number_occurrences)
        )

    def compute_f_score(pair: Column) -> Column:
        return (
            2
            * size(array_intersect(pair[0], pair[1]))
            / greatest(size(flatten(pair)), lit(1))
        )

    return when(
        isnotnull(reference),
        let(
            array(to_numbered_unigrams(text), to_numbered_unigrams(reference)),
            compute_f_score,
        ),
    )


def _sentence_sort_keys(sentence_words: Column) -> Column:
    """Return a ``(minus_score, place)`` sort key per sentence, so that the highest score sorts first."""

    def score_sentences(lookup: Column) -> Column:
        def build_sort_key(terms: Column, index: Column) -> Column:
            negated_score = aggregate(
                terms,
                lit(0).cast("long"),
                lambda acc, term: acc - _lookup_word_count(lookup, term),
            )
            return struct(negated_score.alias("minus_score"), index.alias("place"))

        return transform(sentence_words, build_sort_key)

    return let(
        let(array_value_counts(flatten(sentence_words)), _build_count_lookup),
        score_sentences,
    )


def _build_count_lookup(counted: Column) -> Column:
    """Build a lookup struct of sorted ``words``, their ``counts`` and the binary search step sizes, ``steps``."""
    exponents = sequence(log2(size(counted) + 1).cast("int"), lit(0))
    steps = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
    return struct(
        counted["value"].alias("words"),
        counted["count"].alias("counts"),
        steps.alias("steps"),
    )


def _lookup_word_count(lookup: Column, word: Column) -> Column:
    """Find a word's count by binary search. Spark's linear map lookup would be quadratic on very long texts."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(lookup["words"], index + step) <= word, index + step).otherwise(
            index
        )

    return get(lookup["counts"], aggregate(lookup["steps"], lit(0), advance))
