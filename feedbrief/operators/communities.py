"""Louvain community detection (Blondel et al., 2008) on many graphs at once.

Each node moves to the neighboring community with the highest modularity gain, communities are then contracted into
nodes, and this repeats until nothing merges. Each graph is partitioned into blocks of bounded size. A task moves the
nodes of its block sequentially, using the previous round's assignments for all other nodes. A graph with only a few
blocks runs the same steps in a single task, which avoids three shuffles of its edges per round.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from feedbrief.operators.joins import (
    skew_safe_join,
    split_by_group_size,
    repartition_and_group,
)
from feedbrief.workspace import LoopState, materialize_as_table

# Modularity resolution, in percent. At 100, noise alone would split a random sample of one dense community.
_RESOLUTION = 85

# Graphs with more blocks than this use the distributed implementation instead of a single task.
_TASK_BLOCKS = 12


def detect_communities(
    edges: DataFrame, by: Sequence[str], block_arcs: int = 200_000, rounds: int = 8
) -> DataFrame:
    """Return ``by``, ``node`` and ``community`` for every node, given the distinct edges ``(a, b)`` of each graph.

    A graph with more than ``block_arcs`` arcs (two per edge) runs ``rounds`` rounds per level. Each round freezes a
    random half of the nodes, so that nodes in different blocks do not oscillate between communities. The result is
    deterministic and independent of the input partitioning.
    """

    def assign_communities(graph_nodes: pa.Table, graph_edges: pa.Table) -> pa.Table:
        graph_nodes = graph_nodes.sort_by("node")
        a, b = (
            np.searchsorted(
                graph_nodes["node"].to_numpy(), graph_edges[endpoint].to_numpy()
            )
            for endpoint in "ab"
        )
        round_hashes = [
            graph_nodes[f"draw_{round_no}"].to_numpy() for round_no in range(rounds)
        ]
        labels = _louvain_in_memory(
            a, b, graph_nodes.num_rows, round_hashes, block_arcs
        )
        return graph_nodes.select([*by, "node"]).append_column(
            "community", graph_nodes["node"].take(labels)
        )

    edges = edges.select(*by, "a", "b").dropna()
    small_graphs, large_graphs = split_by_group_size(
        edges, by, 2 * count("*") > _TASK_BLOCKS * block_arcs
    )
    nodes = small_graphs.select(*by, explode(array("a", "b")).alias("node")).distinct()
    hashed_nodes = nodes.select(
        "*",
        *(_node_hash(round_no).alias(f"draw_{round_no}") for round_no in range(rounds)),
    )
    cogrouped = repartition_and_group(hashed_nodes, by).cogroup(
        repartition_and_group(small_graphs, by)
    )
    schema = nodes.withColumn("community", col("node")).schema
    membership = materialize_as_table(
        cogrouped.applyInArrow(assign_communities, schema), "community-members"
    )
    return (
        membership
        if large_graphs is None
        else membership.unionByName(
            _louvain_distributed(large_graphs, by, block_arcs, rounds)
        )
    )


def _node_hash(round_no: int) -> Column:
    """Hash each node for a round. In a multi-block graph, a negative hash makes it active, in block ``hash % n_blocks``."""
    return xxhash64("node", lit(round_no))


def _louvain_in_memory(
    a: np.ndarray,
    b: np.ndarray,
    n: int,
    round_hashes: Sequence[np.ndarray],
    block_arcs: int,
) -> np.ndarray:
    """Return the community of each node from 0 to ``n`` - 1, matching the result of :func:`_louvain_distributed`."""
    src, dst = np.divmod(np.sort(np.concatenate([a * n + b, b * n + a])), n)
    weight = np.ones(len(src), np.int64)
    membership = np.arange(n)
    while True:
        degree = np.bincount(src, weight, n)
        community = np.arange(n)
        total_weight, n_blocks = int(weight.sum()), math.ceil(len(src) / block_arcs)
        for node_hashes in round_hashes if n_blocks > 1 else [np.full(n, -1)]:
            snapshot = community.copy()
            volume = np.bincount(community, degree, n).astype(np.int64)
            block_ids = np.where(node_hashes < 0, node_hashes % n_blocks, -1)[src]
            for indices in (
                np.flatnonzero(block_ids == block) for block in range(n_blocks)
            ):
                active_nodes, targets = _optimize_modularity(
                    src[indices],
                    dst[indices],
                    weight[indices],
                    snapshot.tolist(),
                    volume.tolist(),
                    total_weight,
                )
                community[active_nodes] = targets
        membership = community[membership]
        if len(np.unique(membership)) == np.count_nonzero(degree):
            return membership
        arcs = pa.table({"arc": community[src] * n + community[dst], "weight": weight})
        arcs = (
            arcs.group_by("arc", use_threads=False)
            .aggregate([("weight", "sum")])
            .sort_by("arc")
        )
        (src, dst), weight = (
            np.divmod(arcs["arc"].to_numpy(), n),
            arcs["weight_sum"].to_numpy(),
        )


def _louvain_distributed(
    edges: DataFrame, by: Sequence[str], block_arcs: int, rounds: int
) -> DataFrame:
    """Run Louvain on graphs of any size, with one task per block."""
    arc_state = LoopState("community-arcs")
    membership_state = LoopState("community-members")
    label_state = LoopState("community-labels")
    both_directions = inline(
        expr(
            "array(named_struct('node', a, 'other', b), named_struct('node', b, 'other', a))"
        )
    )
    arcs = arc_state.advance(
        edges.select(*by, both_directions, lit(1).cast("long").alias("weight"))
    )
    membership = None
    while True:
        assignments = _run_local_moving(arcs, by, block_arcs, rounds, label_state)
        membership = membership_state.advance(
            assignments
            if membership is None
            else _relabel_nodes(membership, "community", assignments, by)
        )
        unconverged_graphs = (
            assignments.groupBy(*by, "community")
            .count()
            .filter("count > 1")
            .select(*by)
            .distinct()
        )
        if unconverged_graphs.isEmpty():
            return membership
        remaining_arcs = skew_safe_join(arcs, unconverged_graphs, by, "left_semi")
        contracted_arcs = _relabel_nodes(
            _relabel_nodes(remaining_arcs, "node", assignments, by),
            "other",
            assignments,
            by,
        )
        arcs = arc_state.advance(
            contracted_arcs.groupBy(*by, "node", "other").agg(
                F.sum("weight").alias("weight")
            )
        )


def _run_local_moving(
    arcs: DataFrame, by: Sequence[str], block_arcs: int, rounds: int, state: LoopState
) -> DataFrame:
    """Run the local moving phase from singleton communities and return each ``node`` with its ``community``."""
    graph_stats = F.sum("weight").alias("total"), ceil(count("*") / block_arcs).alias(
        "n_blocks"
    )
    degrees = arcs.groupBy(*by, "node").agg(
        F.sum("weight").alias("degree"), col("node").alias("community")
    )
    nodes = state.advance(
        skew_safe_join(degrees, arcs.groupBy(*by).agg(*graph_stats), by, "inner")
    )
    for round_no in range(1 if nodes.filter("n_blocks > 1").isEmpty() else rounds):
        volumes = nodes.groupBy(*by, "community").agg(F.sum("degree").alias("volume"))
        snapshot = (
            skew_safe_join(nodes, volumes, [*by, "community"])
            if round_no
            else nodes.withColumn("volume", col("degree"))
        )
        node_hash = _node_hash(round_no)
        active_nodes = snapshot.filter(
            when(col("n_blocks") == 1, round_no == 0).otherwise(node_hash < 0)
        )
        neighbors = snapshot.selectExpr(
            *by,
            "node AS other",
            "community AS other_community",
            "volume AS other_volume",
        )
        active_arcs = skew_safe_join(
            arcs,
            active_nodes.withColumn("block", pmod(node_hash, "n_blocks")),
            [*by, "node"],
            "inner",
        )
        blocks = skew_safe_join(
            active_arcs, neighbors, [*by, "other"], "inner"
        ).groupBy(*by, "block")
        moves = blocks.applyInArrow(
            lambda block: _move_block_nodes(block, by),
            nodes.selectExpr(*by, "node", "node goal").schema,
        )
        updated_nodes = nodes.join(moves, [*by, "node"], "left").withColumn(
            "community", coalesce("goal", "community")
        )
        nodes = state.advance(updated_nodes.drop("goal"))
    return nodes.select(*by, "node", "community")


def _move_block_nodes(block: pa.Table, by: Sequence[str]) -> pa.Table:
    """Return each ``node``'s target community as ``goal``. Arcs must carry the community and volume of both endpoints."""

    def concat_columns(src_column: str, dst_column: str) -> np.ndarray:
        return np.concatenate(
            [block[src_column].to_numpy(), block[dst_column].to_numpy()]
        )

    node_ids, first_indices, endpoints = np.unique(
        concat_columns("node", "other"), return_index=True, return_inverse=True
    )
    labels, community = np.unique(
        concat_columns("community", "other_community")[first_indices],
        return_inverse=True,
    )
    volume = np.zeros(len(labels), np.int64)
    volume[community] = concat_columns("volume", "other_volume")[first_indices]
    src, dst = np.split(endpoints, 2)
    order = np.argsort(src * len(node_ids) + dst)
    arcs = src[order], dst[order], block["weight"].to_numpy()[order]
    active_nodes, targets = _optimize_modularity(
        *arcs, community.tolist(), volume.tolist(), block["total"][0].as_py()
    )
    graph_keys = block.select(by).take(np.zeros(len(active_nodes), np.intp))
    return graph_keys.append_column("node", [node_ids[active_nodes]]).append_column(
        "goal", [labels[targets]]
    )


def _optimize_modularity(
    node: np.ndarray,
    other: np.ndarray,
    weight: np.ndarray,
    community: list[int],
    volume: list[int],
    total: int,
) -> tuple[np.ndarray, list[int]]:
    """Greedily move the source nodes of the sorted arcs until convergence, and return them with their communities.

    Gains use integer arithmetic, so every move strictly improves modularity.
    """
    active_nodes, offsets = np.unique(node, return_index=True)
    degrees = np.add.reduceat(weight, offsets).tolist()
    non_loop_mask = node != other
    arc_ranges = pairwise(
        [0, *np.searchsorted(node[non_loop_mask], active_nodes, "right").tolist()]
    )
    dst_nodes = other[non_loop_mask].tolist()
    weights = weight[non_loop_mask].tolist()
    adjacency = [
        (
            node_id,
            degree,
            dst_nodes[start:end],
            weights[start:end],
            sum(weights[start:end]),
        )
        for node_id, degree, (start, end) in zip(
            active_nodes.tolist(), degrees, arc_ranges
        )
    ]
    scale, converged = 100 * total, False
    while not converged:
        converged = True
        for node_id, degree, neighbors, arc_weights, weight_sum in adjacency:
            current, penalty, neighbor_communities = (
                community[node_id],
                _RESOLUTION * degree,
                [community[neighbor] for neighbor in neighbors],
            )
            volume[current] -= degree
            # Prune with an upper bound: most nodes would stay even if all other arcs led to one zero-volume community.
            if (
                scale * (2 * neighbor_communities.count(current) - weight_sum)
                < penalty * volume[current]
            ):
                weight_by_community = {current: 0}
                for candidate, arc_weight in zip(neighbor_communities, arc_weights):
                    weight_by_community[candidate] = (
                        weight_by_community.get(candidate, 0) + arc_weight
                    )
                gains = [
                    scale * community_weight - penalty * volume[candidate]
                    for candidate, community_weight in weight_by_community.items()
                ]
                community[node_id] = list(weight_by_community)[gains.index(max(gains))]
                converged &= community[node_id] == current
            volume[community[node_id]] += degree
    return active_nodes, [community[node_id] for node_id in active_nodes.tolist()]


def _relabel_nodes(
    rows: DataFrame, column: str, assignments: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its community, leaving unassigned nodes unchanged."""
    labels = assignments.select(
        *by, col("node").alias(column), col("community").alias("_label")
    )
    return (
        skew_safe_join(rows, labels, [*by, column])
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )
