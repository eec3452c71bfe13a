"""Connected components using iterated connect, shortcut and alter steps (Liu and Tarjan, 2019)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, when

from feedbrief.operators.frames import coalesce_by_row_count
from feedbrief.operators.joins import skew_safe_join
from feedbrief.workspace import LoopState

_EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge ``(a, b)`` to a different node.

    Each component is labeled with its smallest node id. In each round, every node takes its smallest
    neighbor as its parent and all edges are relinked to the parents of their endpoints, until the graph
    is a star forest. Parents are computed by a plain aggregation, so a high-degree node costs no more
    than its edges, and path lengths halve in every round.
    """
    non_loop_edges = edges.filter(col("a") != col("b"))
    state = LoopState("component-edges")
    edges = state.advance(
        _reduce_to_stars(
            non_loop_edges.select(col("a").cast("long"), col("b").cast("long"))
        )
    )
    while not _is_star_forest(edges):
        edges = state.advance(
            _reduce_to_stars(
                coalesce_by_row_count(
                    _relink_to_parents(edges), edges.count(), _EDGES_PER_TASK
                )
            )
        )
    return edges.select(
        explode(array("a", "b")).alias("node"), col("b").alias("component")
    ).distinct()


def update_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update ``components``, a result of :func:`connected_components`, with new ``edges``.

    Each endpoint is replaced by its component, so the iterations process only the new edges, and existing nodes
    are relabeled with a single join.
    """
    merged = connected_components(
        find_cross_component_edges(edges, components).selectExpr(
            "of_a AS a", "of_b AS b"
        )
    )
    relabeled = skew_safe_join(
        components, merged.toDF("component", "merged"), ["component"]
    )
    new_nodes = merged.join(components, "node", "left_anti")
    return relabeled.select(
        "node", coalesce("merged", "component").alias("component")
    ).unionByName(new_nodes)


def find_cross_component_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return edges between different components, labeled ``of_a`` and ``of_b``. An unlisted node is its own component."""
    for endpoint in ("a", "b"):
        labeled_edges = skew_safe_join(
            edges, components.toDF(endpoint, f"of_{endpoint}"), [endpoint]
        )
        edges = labeled_edges.withColumn(
            f"of_{endpoint}", coalesce(f"of_{endpoint}", endpoint)
        )
    return edges.filter(col("of_a") != col("of_b"))


def connected_components_in_memory(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, using in-memory union-find on the edges ``(a, b)``."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _reduce_to_stars(edges: DataFrame) -> DataFrame:
    """Replace each batch of edges with a star forest over the same nodes, with ``a`` greater than ``b``."""

    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.concatenate([batch["a"], batch["b"]]), return_inverse=True
            )
            roots = nodes[
                connected_components_in_memory(len(nodes), *endpoints.reshape(2, -1))
            ]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    return edges.mapInArrow(build_stars, "a long, b long")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two different parents, or both a parent and a child."""
    parents_by_node = edges.select(explode(array("a", "b")).alias("node"), "b").groupBy(
        "node"
    )
    return (
        parents_by_node.agg((F.min("b") != F.max("b")).alias("disputed"))
        .filter("disputed")
        .isEmpty()
    )


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("a").agg(F.min("b"))
    edges = skew_safe_join(edges, parents.toDF("a", "above_a"), ["a"])
    edges = skew_safe_join(edges, parents.toDF("b", "above_b"), ["b"])
    new_src = when(col("b") == col("above_a"), col("a")).otherwise(col("above_a"))
    return edges.select(
        new_src.alias("a"), coalesce("above_b", "b").alias("b")
    ).distinct()
