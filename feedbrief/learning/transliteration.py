"""Learn Hangul-to-English transliteration rules from known names and apply them to unseen names.

Each syllable of a name maps to a few letters, in order. The mapping is estimated by expectation-maximization:
tasks weight every segmentation of their names, and Spark sums the expected counts. The most likely segmentations
then yield rules that spell a syllable based on its neighbors. Suffixes such as 'bank' or 'city', and particles
that map to no letters, are learned the same way.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    initcap,
    lit,
    lower,
    posexplode,
    struct,
    substring,
    trim,
)

from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.packing import concat_ws_ordered
from feedbrief.operators.ranking import keep_first, top_per_group
from feedbrief.workspace import materialize

SpellingProbabilities = Mapping[tuple[str, str], float]

# Maximum syllables per name (a single word), and maximum letters per syllable.
MAX_NAME_SYLLABLES = 24
_MAX_LETTERS = 6

# Cap the spellings for each of the 11,172 syllables to bound the size of the table sent to tasks.
_MAX_SPELLINGS_PER_SYLLABLE = 48

# Probabilities for spellings missing from the table, indexed by length. The first iteration uses only these.
_FALLBACK_PROBABILITIES = [
    1e-7 * 2.5**length / math.factorial(length) for length in range(_MAX_LETTERS + 1)
]


def learn_transliteration_rules(phrases: DataFrame, iterations: int = 8) -> DataFrame:
    """Learn rules (``context``, ``letters``, ``confidence``) from the ``korean``/``english`` pairs that are names."""
    is_alignable = col("english").rlike(r"^\p{Lu}\p{Ll}") & (
        F.length("english") <= _MAX_LETTERS * F.length("korean")
    )
    names = phrases.filter(_is_name() & is_alignable).select(
        "korean", lower("english").alias("english")
    )
    names, probs = (
        materialize(
            names.repartition(
                names.sparkSession.sparkContext.defaultParallelism, "korean"
            )
        ),
        {},
    )
    for _ in range(iterations):
        probs = _reestimate_probabilities(names, probs)

    @arrow_udf("array<string>")
    def segment_names(korean: pa.Array, english: pa.Array) -> pa.Array:
        segmentations = [
            _viterbi_segmentation(*name, probs)
            for name in zip(korean.to_pylist(), english.to_pylist())
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    segments = names.select(
        "korean",
        posexplode(segment_names("korean", "english")).alias("place", "letters"),
    )
    counts = (
        segments.select(explode(_syllable_contexts()).alias("context"), "letters")
        .groupBy("context", "letters")
        .count()
    )
    return counts.groupBy("context").agg(
        F.max(struct("count", "letters"))["letters"].alias("letters"),
        (F.max("count") / (F.sum("count") + 0.5)).alias("confidence"),
    )


def transliterate_names(
    words: DataFrame, rules: DataFrame, min_confidence: float = 0.6
) -> DataFrame:
    """Return ``korean`` and ``english`` for the distinct words whose syllables all have a rule meeting ``min_confidence``."""
    positions = words.filter(_is_name()).selectExpr(
        "korean", "explode(sequence(0, length(korean) - 1)) AS place"
    )
    confident_rules = rules.filter(col("confidence") >= min_confidence)
    matches = skew_safe_join(
        positions.withColumn("context", explode(_syllable_contexts())),
        confident_rules,
        ["context"],
        "inner",
    )
    best_matches = keep_first(
        matches, ["korean", "place"], [desc("confidence"), "context"]
    ).groupBy("korean")
    english = initcap(trim(concat_ws_ordered("place", "letters", ""))).alias("english")
    return (
        best_matches.agg(english, F.count("*").alias("n"))
        .filter("n = length(korean) AND english != ''")
        .drop("n")
    )


def _is_name() -> Column:
    return col("korean").rlike(rf"\A[가-힣]{{2,{MAX_NAME_SYLLABLES}}}\z")


def _syllable_contexts() -> Column:
    """Return the syllable at ``place`` with both, one or none of its neighbors. A space is a word boundary, '?' a wildcard."""
    padded = concat(lit(" "), "korean", lit(" "))
    wildcard = lit("?")
    before, current, after = (
        substring(padded, col("place") + offset, 1) for offset in (1, 2, 3)
    )
    return array(
        *(
            concat(left, current, right)
            for left in (before, wildcard)
            for right in (after, wildcard)
        )
    )


def _reestimate_probabilities(
    names: DataFrame, probs: SpellingProbabilities
) -> SpellingProbabilities:
    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for korean, english in zip(
                batch["korean"].to_pylist(), batch["english"].to_pylist()
            ):
                counts.update(_expected_spelling_counts(korean, english, probs))
            syllables, letters = zip(*counts)
            yield pa.record_batch(
                {
                    "syllable": syllables,
                    "letters": letters,
                    "count": list(counts.values()),
                }
            )

    expected_counts = names.mapInArrow(
        compute_expected_counts, "syllable string, letters string, count long"
    )
    totals = expected_counts.groupBy("syllable", "letters").agg(
        F.sum("count").alias("count")
    )
    top_spellings = top_per_group(
        totals, ["syllable"], [desc("count"), "letters"], _MAX_SPELLINGS_PER_SYLLABLE
    ).collect()
    sums = Counter()
    for syllable, _, count in top_spellings:
        sums[syllable] += count
    return {
        (syllable, letters): count / sums[syllable]
        for syllable, letters, count in top_spellings
    }


def _steps(
    korean: str, english: str, probs: SpellingProbabilities
) -> list[tuple[int, int, int, float]]:
    """List the lattice edges (position, start, end, probability), each mapping a syllable to ``english[start:end]``.

    Only edges that are part of a complete segmentation are included.
    """
    edges, n_letters = [], len(english)
    for position, syllable in enumerate(korean):
        earliest_end = n_letters - _MAX_LETTERS * (len(korean) - position - 1)
        for start in range(
            max(0, earliest_end - _MAX_LETTERS),
            min(n_letters, _MAX_LETTERS * position) + 1,
        ):
            for end in range(
                max(start, earliest_end), min(n_letters, start + _MAX_LETTERS) + 1
            ):
                prob = (
                    probs.get((syllable, english[start:end]), 0)
                    + _FALLBACK_PROBABILITIES[end - start]
                )
                edges.append((position, start, end, prob))
    return edges


def _expected_spelling_counts(
    korean: str, english: str, probs: SpellingProbabilities
) -> Counter[tuple[str, str]]:
    """Compute one name's expected (syllable, spelling) counts, scaled by 1e6, using the forward-backward algorithm."""
    edges = _steps(korean, english, probs)
    counts = Counter()
    forward, backward = (
        [[0.0] * (len(english) + 1) for _ in range(len(korean) + 1)] for _ in range(2)
    )
    forward[0][0] = backward[-1][-1] = 1.0
    for position, start, end, prob in edges:
        forward[position + 1][end] += forward[position][start] * prob
    for position, start, end, prob in reversed(edges):
        backward[position][start] += (suffix_prob := prob * backward[position + 1][end])
        if scaled_count := int(
            1e6 * forward[position][start] * suffix_prob / forward[-1][-1]
        ):
            counts[korean[position], english[start:end]] += scaled_count
    return counts


def _viterbi_segmentation(
    korean: str, english: str, probs: SpellingProbabilities
) -> list[str]:
    best: dict[tuple[int, int], tuple[float, list[str]]] = {(0, 0): (1.0, [])}
    for position, start, end, prob in _steps(korean, english, probs):
        prefix_prob, segments = best[position, start]
        candidate = prefix_prob * prob, [*segments, english[start:end]]
        best[position + 1, end] = max(
            candidate, best.get((position + 1, end), candidate)
        )
    return best[len(korean), len(english)][1]
