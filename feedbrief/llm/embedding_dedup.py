"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells (Abbas et al., 2023).

Assigning each vector to a single cell misses pairs that straddle a cell boundary. One vector of such a pair lies
within half the pair's distance of the boundary, so each vector is also replicated to the cells whose boundaries
are within that margin. Comparing each cell's primary vectors with its primary and replicated vectors then finds
all pairs. In high dimensions nearly every boundary is within the margin, but a match is almost always in one of
the nearest cells, so by default only those are searched.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    isnotnull,
    lit,
    size,
    struct,
    xxhash64,
)

from feedbrief.llm import corpus, vectors
from feedbrief.operators.components import (
    connected_components,
    connected_components_in_memory,
)
from feedbrief.operators.joins import broadcast_if_small, skew_safe_join

# Limit the broadcast centroid matrix to 32 MB.
MAX_CENTROID_VALUES = 1 << 22

# Vectors sampled per centroid for fitting. All vectors are still assigned to cells.
SAMPLE_PER_CELL = 64

# Exact duplicates are keyed by a 128-bit digest, so joining the results back does not shuffle the embeddings.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_POINT_KEYS = ["label", *_DIGEST_COLUMNS]
_CELL_KEYS = ["label", "width", "cell"]
_SCORES_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-9


def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    label: str | None = "label",
    cell_rows: int = 512,
    block_rows: int = 1024,
    iterations: int = 4,
    max_cells: int | None = 5,
) -> DataFrame:
    """Link vectors that have the same ``label`` (ignored if None) and a cosine similarity of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (the number of direct links), ``component_id`` (the smallest id in the connected
    component) and ``kept`` (true for the vector with that id). Vectors that are null, empty or zero, contain a null
    or non-finite value, or have a null label are never linked. Vectors of different dimensions are not linked to
    each other. See :mod:`feedbrief.llm` for the handling of null and duplicate ids, extra columns and empty input.

    Cells hold about ``cell_rows`` vectors of the most frequent label, and oversized cells are split across tasks in
    tiles of ``block_rows``. These two parameters and the k-means ``iterations`` are for performance tuning only.
    Each vector is compared in at most its ``max_cells`` nearest cells, which misses very few links; pass ``None``
    for exact results.
    """
    df = corpus.deduplicate_by_id(embeddings, "vec_id", "embedding").select(
        col("vec_id").cast("long"),
        "embedding",
        (lit(0) if label is None else col(label)).alias("label"),
    )
    df = df.withColumns(
        {
            name: xxhash64(lit(name), "embedding", size("embedding"))
            for name in _DIGEST_COLUMNS
        }
    )
    valid_df = df.filter(
        isnotnull("label")
        & vectors.is_finite("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    aggregations = (
        F.min("vec_id").alias("vec_id"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    points = corpus.materialize(
        valid_df.groupBy(*_POINT_KEYS).agg(*aggregations), "distinct-vectors"
    )

    margin = math.sqrt(max(0.0, 2 - 2 * min_cosine) + _ROUNDING_TOLERANCE) / 2
    assigned = corpus.materialize(
        _assign_cells(
            points, fit_centroids(points, cell_rows, iterations), margin, max_cells
        ),
        "cells",
    )
    edges = corpus.materialize(
        _compare(assigned, min_cosine, block_rows), "vector-links"
    )
    components = connected_components(
        edges.select(col("vec_id").alias("a"), col("linked_to").alias("b"))
    )
    degrees = edges.groupBy(col("vec_id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )

    nodes = points.drop("embedding").withColumnRenamed("vec_id", "node")
    node_stats = nodes.join(degrees, "node", "left").join(components, "node", "left")
    result_df = skew_safe_join(df, node_stats, _POINT_KEYS).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
    )
    return result_df.withColumn("kept", col("vec_id") == col("component_id"))


def fit_centroids(points: DataFrame, cell_rows: int, iterations: int) -> np.ndarray:
    """Fit unit-length centroids with Lloyd's algorithm. Tasks compute partial sums per cell, which Spark aggregates."""
    group_sizes = points.groupBy("label", size("embedding").alias("width")).count()
    n_points, largest_group = group_sizes.agg(
        F.sum("count"), F.max(struct("count", "width"))
    ).first()
    if not n_points:
        return np.ones((1, 1))
    dim = largest_group["width"]
    n_cells = max(
        1,
        min(math.ceil(largest_group["count"] / cell_rows), MAX_CENTROID_VALUES // dim),
    )
    seeds = corpus.bounded_sample(points, "vec_id", n_points, n_cells).select(
        F.slice("embedding", 1, dim)
    )
    centroids = _unit(vectors.to_matrix(seeds.toArrow().column(0), dim))
    if n_cells == 1:
        return centroids
    sample = points.filter(
        corpus.uniform_by_id("vec_id") < n_cells * SAMPLE_PER_CELL / n_points
    ).select("embedding")
    sample = corpus.materialize(
        sample.repartition(math.ceil(n_cells / SAMPLE_PER_CELL)), "centroid-sample"
    )
    for _ in range(iterations):
        sums = _sum_vectors_by_cell(sample, centroids)
        centroids = _unit(np.where(sums.any(axis=1, keepdims=True), sums, centroids))
    return centroids


def _sum_vectors_by_cell(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids_bc.value)
        for batch in batches:
            for unit_vectors, scores in _iter_centroid_similarities(
                batch["embedding"], centroids_bc.value
            ):
                np.add.at(sums, scores.argmax(axis=1), unit_vectors)
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": indices, "value": sums.flat[indices]})

    totals = (
        sample.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros_like(centroids)
    sums.flat[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return sums


def _assign_cells(
    points: DataFrame, centroids: np.ndarray, margin: float, max_cells: int | None
) -> DataFrame:
    """Add ``home``, each vector's primary cell, and ``cells``, that cell plus the nearest with a boundary within ``margin``."""
    centroids_bc = points.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("home long, cells array<long>")
    def find_cells(embeddings: pa.Array) -> pa.Array:
        chunks = []
        squared_norms = (centroids_bc.value**2).sum(axis=1)
        for _, scores in _iter_centroid_similarities(embeddings, centroids_bc.value):
            primary_cells = scores.argmax(axis=1)
            distances = np.sqrt(
                np.abs(
                    squared_norms[primary_cells, None]
                    + squared_norms
                    - 2 * centroids_bc.value[primary_cells] @ centroids_bc.value.T
                )
            )
            in_margin = (
                scores.max(axis=1, keepdims=True) - scores
                <= margin * distances + _ROUNDING_TOLERANCE
            )
            if max_cells is not None and max_cells < len(squared_norms):
                scores[np.arange(len(primary_cells)), primary_cells] = np.inf
                np.put_along_axis(
                    in_margin,
                    np.argpartition(scores, -max_cells)[:, :-max_cells],
                    False,
                    axis=1,
                )
            cells = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(in_margin.sum(axis=1))), np.nonzero(in_margin)[1]
            )
            chunks.append(
                pa.StructArray.from_arrays([primary_cells, cells], ["home", "cells"])
            )
        return pa.concat_arrays(chunks)

    return points.withColumn("place", find_cells("embedding")).select(
        *points.drop(*_DIGEST_COLUMNS).columns, "place.*"
    )


def _iter_centroid_similarities(
    embeddings: pa.Array, centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of normalized vectors, padded or truncated to the centroid dimension, and their centroid similarities."""
    n_cells, dim = centroids.shape
    batch_size = max(1, _SCORES_PER_BATCH // max(n_cells, dim))
    for start in range(0, len(embeddings), batch_size):
        batch = embeddings.slice(start, batch_size)
        unit_vectors = _unit(
            vectors.to_matrix(batch, max(dim, vectors.max_dimension(batch)))
        )[:, :dim]
        yield unit_vectors, unit_vectors @ centroids.T


def _compare(placed: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """For each tile and linked vector, return its ``n_links`` in the tile and ``linked_to``, a vector in the same component."""
    members = placed.withColumns({"width": size("embedding"), "cell": explode("cells")})
    is_primary = col("cell") == col("home")
    block_counts = members.groupBy(*_CELL_KEYS).agg(
        ceil(count_if(is_primary) / block_rows).alias("left_blocks"),
        ceil(count("*") / block_rows).alias("right_blocks"),
    )
    members = skew_safe_join(
        members,
        broadcast_if_small(block_counts.filter("left_blocks > 0")),
        _CELL_KEYS,
        "inner",
    )

    def find_edges(primaries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _find_tile_edges(primaries, candidates, min_cosine)

    return vectors.apply_per_tile(
        members.filter(is_primary),
        members,
        _CELL_KEYS,
        find_edges,
        "vec_id long, n_links long, linked_to long",
    )


def _find_tile_edges(
    primaries: pa.Table, candidates: pa.Table, min_cosine: float
) -> pa.Table:
    dim = vectors.max_dimension(primaries["embedding"], candidates["embedding"])
    left, right = (
        _rescale_rows(vectors.to_matrix(side["embedding"], dim))
        for side in (primaries, candidates)
    )
    norm_products = np.sqrt(
        np.outer((left * left).sum(axis=1), (right * right).sum(axis=1))
    )
    i, j = np.nonzero(left @ right.T / norm_products >= min_cosine)
    ids, copies, primary_cells = (
        np.concatenate([primaries[name].to_numpy(), candidates[name].to_numpy()])
        for name in ("vec_id", "copies", "home")
    )
    j += primaries.num_rows

    # Count each pair once: in id order if both share a primary cell, or in the lower cell if each is replicated to the other's.
    cells = primaries["cells"]
    membership_keys = (
        pc.list_parent_indices(cells).to_numpy() << 32
        | pc.list_flatten(cells).to_numpy()
    )
    counted_in_lower_cell = (primary_cells[j] < primary_cells[i]) & np.isin(
        i << 32 | primary_cells[j], membership_keys
    )
    keep_mask = np.where(
        primary_cells[i] == primary_cells[j], ids[i] < ids[j], ~counted_in_lower_cell
    )
    i, j = i[keep_mask], j[keep_mask]

    n_links = (
        np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    ).astype(np.int64)
    edges = pa.table(
        {
            "vec_id": ids,
            "n_links": n_links,
            "linked_to": ids[connected_components_in_memory(len(ids), i, j)],
        }
    )
    return edges.filter(n_links > 0)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Convert to float64 and scale each row by a power of two, which prevents overflow when squaring and adds no rounding error."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(matrix.astype(np.float64), -exponents)


def _unit(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    matrix = _rescale_rows(matrix)
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), _ROUNDING_TOLERANCE
    )
