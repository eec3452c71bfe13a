"""Corpus sampling that matches target source, language and topic shares simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), finds one factor per level of each margin.
A document's sampling probability is the product of its levels' factors, capped at 1.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from feedbrief.llm import corpus
from feedbrief.llm.topics import TopicModel, simple_tokenize
from feedbrief.operators.joins import broadcast_if_small, skew_safe_join
from feedbrief.workspace import LoopState

# A cell is an observed combination of levels. Raking runs on the driver up to this limit and is distributed above it.
MAX_CELLS_IN_MEMORY = 1_000_000

_MAX_FACTOR = 1e30
_TOLERANCE = 1e-9
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """The target token distribution over the values of one column. Values are compared as strings.

    ``shares`` maps values to weights. All other values, including null, are pooled with total weight ``other``.
    Without ``shares``, each value, including null, is a separate level, weighted by its token count raised to
    ``exponent``: 1 preserves the corpus distribution, and 0 makes it uniform.
    """

    column: str
    shares: Mapping[str, float] | None = None
    other: float = 0.0
    exponent: float = 0.5

    def __post_init__(self) -> None:
        if min([self.other, *(self.shares or {}).values()]) < 0:
            raise ValueError("Shares cannot be negative.")


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities.

    ``cells`` has the ``tokens`` and ``probability`` of each ``cell``, an array with one level per margin.
    ``targets`` has the ``tokens`` and ``target_tokens`` for each ``level`` and ``place`` (the margin's index).
    ``converged`` is true if the last sweep over all margins left every probability unchanged within tolerance.
    """

    margins: Sequence[Margin]
    cells: DataFrame
    targets: DataFrame
    converged: bool

    def report(self) -> DataFrame:
        """Return one row per ``margin`` and observed ``level`` (null for values not listed in ``shares``).

        Each row has the level's ``tokens`` in the corpus, its ``target_tokens`` and the ``expected_tokens`` of a
        sample. The last two differ where the targets are infeasible, because sampling is without replacement.
        """
        expected = _aggregate_by_level(
            self.cells,
            F.sum(col("tokens") * col("probability")).alias("expected_tokens"),
        )
        margin_name = lit([margin.column for margin in self.margins])[
            col("place")
        ].alias("margin")
        grouped = self.targets.unionByName(expected, allowMissingColumns=True).groupBy(
            margin_name, "level"
        )
        return grouped.agg(
            *(
                F.sum(name).alias(name)
                for name in ("tokens", "target_tokens", "expected_tokens")
            )
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``probability`` and ``sampled``. The random draw depends only on ``doc_id`` and the seed.

        Documents with a combination of levels not seen during fitting are never sampled.
        """
        cell_col = corpus.unused_column_name(docs)
        keyed_docs = docs.drop("probability").withColumn(
            cell_col, _cell_key(self.margins)
        )
        probabilities = broadcast_if_small(
            self.cells.select(col("cell").alias(cell_col), "probability")
        )
        joined = keyed_docs.join(probabilities, cell_col, "left").drop(cell_col)
        joined = joined.withColumn("probability", coalesce("probability", lit(0.0)))
        return joined.withColumn(
            "sampled", corpus.uniform_by_id("doc_id", seed) < col("probability")
        )


# Clustered topics correlate with language, so their targets can conflict. Topic comes first to get the lowest priority.
DEFAULT_MARGINS = (Margin("topic"), Margin("lang"), Margin("source"))


def mix_documents(
    docs: DataFrame,
    margins: Sequence[Margin] = DEFAULT_MARGINS,
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Flag the documents sampled into a mixture that targets ``token_share`` of the corpus's tokens.

    Returns ``doc_id``, the margin columns, ``n_tokens``, ``probability`` and ``sampled``.
    :func:`add_token_count_and_topic` computes ``n_tokens``, and also ``topic`` if that column is missing; call
    :func:`fit_mixture` to use custom token counts. Documents without words have zero weight and are sampled at the
    same rate as the rest of their cell. See :mod:`feedbrief.llm` for the handling of null and duplicate ids, extra
    columns and empty tables.
    """
    enriched_docs = add_token_count_and_topic(corpus.deduplicate_by_id(docs))
    profiles = corpus.materialize(
        enriched_docs.select(
            "doc_id", *(margin.column for margin in margins), "n_tokens"
        ),
        "profiles",
    )
    return fit_mixture(profiles, margins, token_share).sample(profiles, seed)


def add_token_count_and_topic(
    docs: DataFrame, topic_model: TopicModel | None = None
) -> DataFrame:
    """Add each document's ``n_tokens``, counted with :func:`simple_tokenize`, and its ``topic``.

    Without ``topic_model``, an existing ``topic`` column is kept. If there is none, a model is fitted on ``docs``.
    """
    if topic_model is None and "topic" not in docs.columns:
        topic_model = TopicModel.fit(docs)

    @arrow_udf("n_tokens long, topic string")
    def profile_texts(texts: pa.Array) -> pa.Array:
        tokenized_texts = (simple_tokenize(text.as_py()) for text in texts)
        profiles = [
            (len(tokens), topic_model and topic_model.topic_of(tokens))
            for tokens in tokenized_texts
        ]
        return pa.array(
            profiles, pa.struct({"n_tokens": pa.int64(), "topic": pa.string()})
        )

    temp_col = corpus.unused_column_name(docs)
    output_cols = ["n_tokens", "topic"] if topic_model else ["n_tokens"]
    profiled_docs = docs.withColumn(temp_col, profile_texts(corpus.as_utf8_bytes()))
    return profiled_docs.withColumns(
        {name: col(temp_col)[name] for name in output_cols}
    ).drop(temp_col)


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_share: float,
    tokens_col: str = "n_tokens",
    max_sweeps: int = 500,
) -> Mixture:
    """Fit sampling probabilities by raking token counts to the margins. Null and negative counts are treated as 0.

    If the margins cannot all be satisfied, later margins take priority: raking is repeated without the first
    margin, then without the first two, and so on.
    """
    if not 0 < token_share <= 1 or not margins:
        raise ValueError(
            "Give at least one margin, and a token_share above 0 and up to 1."
        )
    weight = greatest(col(tokens_col).cast("double"), lit(0.0))
    cells = corpus.materialize(
        docs.groupBy(_cell_key(margins).alias("cell")).agg(
            F.sum(weight).alias("tokens")
        ),
        "cells",
    )
    targets = corpus.materialize(
        _compute_targets(cells, margins, token_share), "targets"
    )
    rake_fn = (
        _rake_in_memory if cells.count() <= MAX_CELLS_IN_MEMORY else _rake_distributed
    )
    fitted_cells, converged = rake_fn(
        cells, targets, len(margins), token_share, max_sweeps
    )
    if not converged:
        _log.warning(
            "Raking has not converged in %d sweeps; the mixture's report shows what is missed.",
            max_sweeps,
        )
    return Mixture(tuple(margins), fitted_cells, targets, converged)


def rake(
    counts: np.ndarray,
    level_codes: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    start: float | np.ndarray,
    max_sweeps: int,
) -> tuple[np.ndarray, bool]:
    """Fit the expected counts per level to ``targets``. Return the cell probabilities and whether they converged."""
    factors = np.full(len(counts), start, float)
    for _ in range(max_sweeps):
        previous_probabilities = np.minimum(factors, 1)
        for codes, target in zip(level_codes, targets):
            expected = np.bincount(codes, counts * np.minimum(factors, 1), len(target))
            ratios = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            factors = np.minimum(factors * ratios[codes], _MAX_FACTOR)
        if np.allclose(
            np.minimum(factors, 1), previous_probabilities, rtol=_TOLERANCE, atol=0
        ):
            return np.minimum(factors, 1), True
    return np.minimum(factors, 1), False


def _rake_in_memory(
    cells: DataFrame, targets: DataFrame, n_margins: int, start: float, max_sweeps: int
) -> tuple[DataFrame, bool]:
    """Add each cell's ``probability`` by running :func:`rake` on the driver, saving a few Spark jobs per sweep."""
    level_cols = [f"level_{margin_index}" for margin_index in range(n_margins)]
    table = cells.withColumns(
        {
            name: col("cell")[margin_index]
            for margin_index, name in enumerate(level_cols)
        }
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in level_cols])
    levels = targets.toArrow().sort_by("level")
    counts = table["tokens"].to_numpy()
    level_codes, target_counts = [], []
    for margin_index, name in enumerate(level_cols):
        margin_levels = levels.filter(pc.equal(levels["place"], margin_index))
        level_codes.append(
            pc.index_in(table[name], margin_levels["level"].combine_chunks()).to_numpy()
        )
        # Sum in level order so that floating-point rounding does not depend on partitioning.
        weights = margin_levels["weight"].to_numpy()
        target_counts.append(start * counts.sum() * weights / (weights.sum() or 1))
    probabilities, converged = rake(
        counts, level_codes, target_counts, start, max_sweeps
    )
    for first_margin in range(1, n_margins):
        probabilities, _ = rake(
            counts,
            level_codes[first_margin:],
            target_counts[first_margin:],
            probabilities,
            max_sweeps,
        )
    fitted_cells = table.select(cells.columns).append_column(
        "probability", pa.array(probabilities)
    )
    return cells.sparkSession.createDataFrame(fitted_cells), converged


def _rake_distributed(
    cells: DataFrame, targets: DataFrame, n_margins: int, start: float, max_sweeps: int
) -> tuple[DataFrame, bool]:
    """Add each cell's ``probability`` with a distributed :func:`rake` that scales to any number of cells and levels."""
    cells = cells.withColumn("probability", lit(float(start)))
    state = LoopState("raking")
    cells, converged = _run_raking_sweeps(
        cells, targets, range(n_margins), max_sweeps, state
    )
    for first_margin in range(1, n_margins):
        cells, _ = _run_raking_sweeps(
            cells, targets, range(first_margin, n_margins), max_sweeps, state
        )
    return cells, converged


def _run_raking_sweeps(
    cells: DataFrame,
    targets: DataFrame,
    margin_indices: range,
    max_sweeps: int,
    state: LoopState,
) -> tuple[DataFrame, bool]:
    """Rake ``probability`` to the margins at ``margin_indices``. Return the cells and whether raking converged."""
    probability = least("factor", lit(1.0))
    converged = False
    cells = cells.withColumnRenamed("probability", "factor")
    for _ in range(max_sweeps):
        updated_cells = cells.withColumn("before", probability)
        for margin_index in margin_indices:
            # Wrap the level in an array to make the join key null-safe.
            keyed_cells = updated_cells.withColumn(
                "key", array(col("cell")[margin_index])
            )
            expected = keyed_cells.groupBy("key").agg(
                F.sum(col("tokens") * probability).alias("expected")
            )
            margin_targets = targets.filter(col("place") == margin_index).select(
                array("level").alias("key"), "target_tokens"
            )
            ratio = when(
                col("expected") > 0, col("target_tokens") / col("expected")
            ).otherwise(1.0)
            ratios = broadcast_if_small(
                expected.join(margin_targets, "key").select("key", ratio.alias("ratio"))
            )
            factor = least(col("factor") * col("ratio"), lit(_MAX_FACTOR))
            updated_cells = (
                skew_safe_join(keyed_cells, ratios, ["key"])
                .withColumn("factor", factor)
                .drop("key", "ratio")
            )
        cells = state.advance(updated_cells)
        if converged := cells.filter(
            F.abs(probability - col("before")) > _TOLERANCE * col("before")
        ).isEmpty():
            break
    return cells.select("cell", "tokens", probability.alias("probability")), converged


def _compute_targets(
    cells: DataFrame, margins: Sequence[Margin], token_share: float
) -> DataFrame:
    """Compute each level's ``weight`` and ``target_tokens``, redistributing the shares of levels without tokens."""
    weight = array(*map(_level_weight, margins))[col("place")]
    levels = _aggregate_by_level(cells, F.sum("tokens").alias("tokens"))
    levels = levels.withColumn("weight", when(col("tokens") > 0, weight).otherwise(0.0))
    scales = levels.groupBy("place").agg(
        try_divide(token_share * F.sum("tokens"), F.sum("weight")).alias("scale")
    )
    target = coalesce(col("weight") * col("scale"), lit(0.0))
    return (
        levels.join(broadcast(scales), "place")
        .withColumn("target_tokens", target)
        .drop("scale")
    )


def _level_weight(margin: Margin) -> Column:
    if margin.shares is None:
        return F.pow("tokens", float(margin.exponent))
    listed_levels = lit(list(map(str, margin.shares))).cast("array<string>")
    share_index = coalesce(array_position(listed_levels, col("level")), lit(0))
    return lit([float(share) for share in (margin.other, *margin.shares.values())])[
        share_index
    ]


def _aggregate_by_level(cells: DataFrame, total: Column) -> DataFrame:
    return (
        cells.select("*", posexplode("cell").alias("place", "level"))
        .groupBy("place", "level")
        .agg(total)
    )


def _cell_key(margins: Sequence[Margin]) -> Column:
    """Return an array of a document's level in each margin. Values not listed in a margin's ``shares`` map to null."""

    def get_level(margin: Margin) -> Column:
        value = col(margin.column).cast("string")
        return (
            value
            if margin.shares is None
            else when(value.isin(list(map(str, margin.shares))), value)
        )

    return array(*map(get_level, margins))
