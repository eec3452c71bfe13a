"""Compare term distributions between the sources of each language and find each source's most distinctive terms.

The metric is the chi-squared divergence of add-one smoothed term proportions. Proportions are fixed-point integers
in billionths, so results are exact and reproducible on any cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    inline,
    lit,
    transform,
    when,
    xxhash64,
)

from feedbrief.llm import corpus, vectors
from feedbrief.llm.term_counts import GROUP, TermCounts, count_terms
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.ranking import add_row_number, top_per_group

FIXED_POINT_SCALE = 1_000_000_000

_TERM_KEYS = ["lang", "shard", "slot"]


def audit_sources(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    shard_terms: int = 32_768,
    tile_sources: int = 64,
    max_broadcast_bytes: int = 48 << 20,
) -> DataFrame:
    """Return ranked divergences per source as ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of ASCII letters and non-ASCII characters in the full texts, with only A to Z lowercased.
    A language's vocabulary is the V terms that occur in at least ``min_docs`` of its documents. Within a source or
    a whole language, a vocabulary term has the proportion ``1 + floor(FIXED_POINT_SCALE * (count + 1) / (N + V))``,
    where N is the total count of vocabulary terms. The divergence of proportion p from q is
    ``floor((p - q) ** 2 / q)``.

    * Part 'pair': ``item`` is each other source of the language, and ``value`` is the divergence from it, summed
      over the vocabulary (0 if the vocabulary is empty).
    * Part 'term': ``item`` is a term that occurs in the source with a higher proportion than in the language
      overall, and ``value`` is that divergence. Only the highest ``top_terms`` are returned.

    Ranks start at 1 per source and part, ordered by descending value and then ascending item. A null text, language
    or source is treated as ''. Sources with no terms still get pair rows. See :mod:`feedbrief.llm` for the handling
    of null and duplicate ids, extra columns and empty input.

    The last three parameters affect only the execution plan. Each task compares two blocks of ``tile_sources``
    sources on a shard of ``shard_terms`` terms. See :func:`count_terms` for ``max_broadcast_bytes``.
    """
    texts = corpus.deduplicate_by_id(docs).select(
        *(corpus.as_valid_text(name) for name in (*GROUP, "text"))
    )
    term_counts = count_terms(texts, min_docs, shard_terms, max_broadcast_bytes)
    distributions = corpus.materialize(
        _build_term_distributions(texts.select(*GROUP).distinct(), term_counts),
        "source-profiles",
    )

    order = [desc("value"), "item"]
    pairs = add_row_number(
        corpus.materialize(
            _pair_divergences(distributions, tile_sources), "source-pairs"
        ),
        GROUP,
        order,
        "rank",
    )
    terms = top_per_group(
        _term_divergences(distributions, term_counts), GROUP, order, top_terms, "rank"
    )
    combined = pairs.withColumn("part", lit("pair")).unionByName(
        terms.withColumn("part", lit("term"))
    )
    return combined.select(*GROUP, "part", "item", "value", col("rank").cast("int"))


def _build_term_distributions(groups: DataFrame, term_counts: TermCounts) -> DataFrame:
    """Return one row per group and vocabulary shard of its language, with smoothed term proportions.

    ``shares`` holds the proportions of the observed terms in ``slots``; ``unseen`` is the proportion of any other term.
    """
    occurrences = F.sum(
        aggregate("counts", lit(0).cast("long"), lambda total, count: total + count)
    )
    groups = groups.join(
        term_counts.counts.groupBy(*GROUP).agg(occurrences.alias("n")), GROUP, "left"
    ).fillna(0, ["n"])
    groups = corpus.materialize(groups, "source-totals")
    language_totals = groups.groupBy("lang").agg(
        F.sum("n").alias("lang_n"), F.count("*").alias("n_sources")
    )
    vocab_sizes = term_counts.shards.groupBy("lang").agg(F.sum("size").alias("v"))
    # A language with an empty vocabulary gets one empty shard.
    shards = (
        term_counts.shards.select("lang", "shard", "size")
        .join(vocab_sizes, "lang")
        .join(language_totals, "lang", "right")
    )
    group_shards = groups.join(shards.fillna(0), "lang").join(
        term_counts.counts, [*GROUP, "shard"], "left"
    )
    group_shards = group_shards.withColumns(
        {name: coalesce(name, array()) for name in ("slots", "counts")}
    )
    proportions = transform("counts", lambda count: _scaled_proportion(count, "n"))
    return group_shards.withColumns(
        {"shares": proportions, "unseen": _scaled_proportion(lit(0), "n")}
    )


def _scaled_proportion(count: Column, total_col: str) -> Column:
    """Compute the smoothed fixed-point proportion, using decimals above about nine billion occurrences to avoid 64-bit overflow."""
    smoothed = count.cast("long") + 1
    denominator = col(total_col) + col("v")
    long_ratio, decimal_ratio = (
        call_function("div", smoothed.cast(dtype) * FIXED_POINT_SCALE, denominator)
        for dtype in ("long", "decimal(20)")
    )
    return 1 + when(denominator == 0, 0).when(
        smoothed < (1 << 63) // FIXED_POINT_SCALE, long_ratio
    ).otherwise(decimal_ratio)


def _term_divergences(distributions: DataFrame, term_counts: TermCounts) -> DataFrame:
    exploded = inline(arrays_zip("slots", "counts", "shares")).alias(
        "slot", "count", "p"
    )
    source_terms = distributions.select(*GROUP, "shard", "lang_n", "v", exploded)
    language_terms = source_terms.groupBy(*_TERM_KEYS, "lang_n", "v").agg(
        _scaled_proportion(F.sum("count"), "lang_n").alias("q")
    )
    baseline = language_terms.join(term_counts.vocabulary(), _TERM_KEYS).select(
        *_TERM_KEYS, "q", col("term").alias("item")
    )
    overrepresented = skew_safe_join(
        source_terms.select(*_TERM_KEYS, "source", "p"), baseline, _TERM_KEYS, "inner"
    ).filter("p > q")
    return overrepresented.selectExpr(
        *GROUP, "item", "(p - q) * (p - q) div q AS value"
    )


def _pair_divergences(distributions: DataFrame, tile_sources: int) -> DataFrame:
    n_blocks = ceil(col("n_sources") / tile_sources)
    tile_input = distributions.withColumns(
        {
            "vec_id": xxhash64("source"),
            "left_blocks": n_blocks,
            "right_blocks": n_blocks,
        }
    )
    tile_input = tile_input.drop("counts", "n", "lang_n", "v", "n_sources")
    schema = "lang string, source string, item string, value long"
    per_shard = vectors.apply_per_tile(
        tile_input, tile_input, ["lang", "shard"], _tile_divergences, schema
    )
    return (
        per_shard.filter("source != item")
        .groupBy(*GROUP, "item")
        .agg(F.sum("value").alias("value"))
    )


def _tile_divergences(sources: pa.Table, others: pa.Table) -> pa.Table:
    """Compute the divergence of each row of ``sources`` from each row of ``others`` on one shard.

    The sum first assumes that the source contains no terms, which requires only the distinct proportions in
    ``others``, and is then corrected for the observed terms. This keeps small sources cheap at any vocabulary size.
    """
    divergences = np.zeros((sources.num_rows, others.num_rows), np.int64)
    if divergences.size:
        q = np.repeat(
            others["unseen"].to_numpy()[:, None], others["size"][0].as_py(), axis=1
        )
        for row, slots, proportions in zip(
            q, others["slots"].to_numpy(), others["shares"].to_numpy()
        ):
            row[slots] = proportions
        packed_keys, key_counts = np.unique(
            np.arange(len(q))[:, None] << 32 | q, return_counts=True
        )
        source_columns = (
            sources[name].to_numpy() for name in ("slots", "shares", "unseen")
        )
        for row, slots, proportions, unseen in zip(divergences, *source_columns):
            np.add.at(
                row,
                packed_keys >> 32,
                key_counts * _chi_square_term(unseen, packed_keys & 0xFFFFFFFF),
            )
            row += (
                _chi_square_term(proportions, q[:, slots])
                - _chi_square_term(unseen, q[:, slots])
            ).sum(axis=1)
    left, right = np.indices(divergences.shape).reshape(2, -1)
    pairs = (
        sources.select(GROUP)
        .take(left)
        .append_column("item", others["source"].take(right))
    )
    return pairs.append_column("value", pa.array(divergences.ravel()))


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
