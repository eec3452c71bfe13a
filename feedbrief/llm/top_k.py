"""Exact top-k inner product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Each candidate block has one local score list per query.

1. Gather the head (top entry) of every list, with an upper bound on its remaining entries. The k-th best head is
   a safe cutoff.
2. Send each query and its cutoff only to the few lists whose upper bound reaches the cutoff, and collect the
   entries that may qualify.
3. Resolve those entries' scores as exact integers. Together with the other lists' heads, they contain the top k.

Lists are scored in floating point, which is exact for vectors of typical magnitude and has a known error bound otherwise.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    format_string,
    lit,
    raise_error,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedbrief.llm import corpus, vectors
from feedbrief.operators.ranking import top_per_group

_HEAD_SCHEMA = (
    "query_id long, block long, vec_id long, least double, rest double, rest_id long"
)
_ENTRY_SCHEMA = "query_id long, vec_id long, rounded double, score long"
_MAX_VALUES_PER_BATCH = 1 << 21


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component x quantized to ``floor(scale * x)`` and stored as a double.

    Vectors that are null or have a null or non-finite component are dropped. See :mod:`feedbrief.llm` for the
    handling of null and duplicate ids, extra columns and empty tables.
    """

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled)).otherwise(scaled)

    valid_embeddings = corpus.deduplicate_by_id(
        embeddings, "vec_id", "embedding"
    ).where(vectors.is_finite("embedding"))
    return valid_embeddings.select(
        col("vec_id").cast("long"),
        transform("embedding", quantize_component).alias("embedding"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    query_rows: int = 32_768,
    candidate_rows: int = 32_768,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs must come from :func:`quantize`. Self-matches are excluded, ties are broken by the smaller
    ``vec_id``, and a query returns fewer than ``k`` rows only if there are too few candidates. Shorter vectors are
    zero-padded. Vectors of any magnitude are supported; an error is raised only if a score in the result
    overflows 64 bits. Each task holds up to about ``query_rows`` queries and ``candidate_rows`` candidates; larger
    values mean fewer copies of each vector are shuffled.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    queries = corpus.materialize(queries.select("vec_id", "embedding"), "query-vectors")
    candidates = corpus.materialize(
        candidates.select("vec_id", "embedding"), "candidate-vectors"
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    block_counts = {
        "left_blocks": lit(max(1, math.ceil(queries.count() / query_rows))),
        "right_blocks": lit(
            max(2 * parallelism, 4 * k, math.ceil(candidates.count() / candidate_rows))
        ),
    }
    tile_inputs = queries.withColumns(block_counts), candidates.withColumns(
        block_counts
    )
    heads = corpus.materialize(
        vectors.apply_per_tile(
            *tile_inputs,
            [],
            _batch_by_queries(_Strip.heads, _HEAD_SCHEMA),
            _HEAD_SCHEMA,
        ),
        "list-heads",
    )
    kth_heads = top_per_group(
        heads, ["query_id"], [desc("least"), "vec_id"], k, "rank"
    ).where(col("rank") == k)
    heads_with_cutoff = heads.join(
        kth_heads.selectExpr("query_id", "least AS cutoff", "vec_id AS cutoff_id"),
        "query_id",
        "left",
    )
    may_beat_cutoff = expr(
        "cutoff IS NULL OR rest > cutoff OR rest = cutoff AND rest_id < cutoff_id"
    )
    needs_rescan = may_beat_cutoff & (col("rest") > -math.inf)
    score_lists = corpus.materialize(
        heads_with_cutoff.withColumn("open", needs_rescan).where(
            "open OR least >= nvl(cutoff, least)"
        ),
        "lists",
    )

    candidates_with_block = candidates.withColumn(
        "block", vectors.vector_block_id(block_counts["right_blocks"])
    )
    visits = score_lists.where("open").selectExpr(
        "query_id AS vec_id", "block", "cutoff"
    )
    rescanned_entries = _collected(
        visits, queries, candidates_with_block, k, query_rows
    )
    exact_heads = score_lists.where("NOT open").selectExpr(
        "query_id", "vec_id", "least AS rounded", "bigint(least) AS score"
    )
    sort_order = [desc("rounded"), desc("score"), "vec_id"]
    top_matches = top_per_group(
        exact_heads.unionByName(rescanned_entries), ["query_id"], sort_order, k, "rank"
    )
    overflow_error = raise_error(
        format_string(
            "The score of %s for query %s exceeds 64 bits.", "vec_id", "query_id"
        )
    )
    return top_matches.select(
        "query_id",
        col("rank").cast("int"),
        "vec_id",
        coalesce("score", overflow_error).alias("score"),
    )


def _collected(
    visits: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_rows: int,
) -> DataFrame:
    """Return the top entries that may reach ``cutoff`` for each query and ``block`` in ``visits``. Other blocks are not shuffled."""
    salts = corpus.salts_per_bucket(visits, "block", lit(1), query_rows)
    salted_queries = (
        visits.join(salts, "block")
        .withColumn("salt", vectors.vector_block_id("salts"))
        .join(queries, "vec_id")
    )
    replicated_candidates = candidates.join(salts, "block").withColumn(
        "salt", expr("explode(sequence(0L, salts - 1))")
    )
    tiles = salted_queries.groupBy("block", "salt").cogroup(
        replicated_candidates.drop("salts").groupBy("block", "salt")
    )
    return tiles.applyInArrow(
        _batch_by_queries(lambda batch: batch.sufficient_entries(k), _ENTRY_SCHEMA),
        _ENTRY_SCHEMA,
    )


def _batch_by_queries(
    phase_fn: Callable[["_Strip"], dict], schema_ddl: str
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that runs ``phase_fn`` on a tile, in query batches whose scores fit in a few megabytes."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (queries.num_rows and candidates.num_rows):
            return schema.empty_table()
        candidates, dimension = candidates.sort_by("vec_id"), vectors.max_dimension(
            queries["embedding"], candidates["embedding"]
        )
        matrix = vectors.to_matrix(candidates["embedding"], dimension)
        batch_size = 1 + _MAX_VALUES_PER_BATCH // candidates.num_rows
        candidate_block = (
            candidates["vec_id"].to_numpy(),
            matrix,
            np.linalg.norm(matrix, axis=1),
        )
        batches = (
            _Strip(queries.slice(start, batch_size), *candidate_block)
            for start in range(0, queries.num_rows, batch_size)
        )
        return pa.concat_tables(pa.table(phase_fn(batch), schema) for batch in batches)

    return process_tile


class _Strip:
    """Score lists for a batch of queries against one block of candidates, which must be sorted by id."""

    def __init__(
        self,
        queries: pa.Table,
        ids: np.ndarray,
        candidates: np.ndarray,
        norms: np.ndarray,
    ):
        self._table = queries
        self._query_ids = queries["vec_id"].to_numpy()
        self._ids = ids
        self._queries = vectors.to_matrix(queries["embedding"], candidates.shape[1])
        self._candidates = candidates
        self._query_norms = np.linalg.norm(self._queries, axis=1)
        self._norms = norms
        self._most = self._queries @ candidates.T
        if self._margin(self._query_norms.max() * norms.max()):
            self._most += self._margin(np.outer(self._query_norms, norms))
        self._most[self._query_ids[:, None] == ids] = -np.inf

    def heads(self) -> dict:
        """Return each list's head, a lower bound on its score (``least``) and an upper bound on unresolved entries (``rest``)."""
        rows = np.arange(len(self._most))
        head_indices = self._most.argmax(axis=1)
        margin = self._margin(self._query_norms * self._norms[head_indices])
        upper_bounds = self._most[rows, head_indices]
        self._most[rows, head_indices] = np.where(margin == 0, -np.inf, upper_bounds)
        rest_indices = self._most.argmax(axis=1)
        blocks = self._table["right_block"].to_numpy()
        columns = {
            "query_id": self._query_ids,
            "block": blocks,
            "vec_id": self._ids[head_indices],
        }
        columns |= {
            "least": upper_bounds - 2 * margin,
            "rest": self._most[rows, rest_indices],
            "rest_id": self._ids[rest_indices],
        }
        return {
            name: values[upper_bounds > -np.inf] for name, values in columns.items()
        }

    def sufficient_entries(self, k: int) -> dict:
        """Return each list's top ``k`` among the entries that may reach its ``cutoff``. Scores that overflow 64 bits are null."""
        cutoffs = self._table["cutoff"].fill_null(-np.finfo(float).max).to_numpy()
        entries = []
        for query_id, query, upper_bounds, cutoff in zip(
            self._query_ids, self._queries, self._most, cutoffs
        ):
            indices = np.flatnonzero(upper_bounds >= cutoff)
            is_inexact = self._margin(np.linalg.norm(query) * self._norms[indices]) > 0
            exact_indices = indices[~is_inexact][
                np.argsort(-upper_bounds[indices[~is_inexact]], kind="stable")[:k]
            ]
            scores = {index: int(upper_bounds[index]) for index in exact_indices}
            for index in indices[is_inexact]:
                scores[index] = math.sumprod(
                    map(int, query), map(int, self._candidates[index])
                )
            top_indices = sorted(scores, key=lambda index: (-scores[index], index))[:k]
            entries += [
                (query_id, self._ids[index], scores[index]) for index in top_indices
            ]
        query_ids, vec_ids, scores = zip(*entries) if entries else ((), (), ())
        int64_scores = [
            score if -(1 << 63) <= score < 1 << 63 else None for score in scores
        ]
        return {
            "query_id": query_ids,
            "vec_id": vec_ids,
            "rounded": list(map(float, scores)),
            "score": int64_scores,
        }

    def _margin(self, norm_products: np.ndarray) -> np.ndarray:
        """Return an upper bound on a score's rounding error, or 0 where every partial sum is an exact integer in a double."""
        return np.where(
            norm_products < 2.0**52,
            0,
            norm_products * (self._queries.shape[1] + 4) * 2.0**-51,
        )
