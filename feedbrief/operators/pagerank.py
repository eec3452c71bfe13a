"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999) with a proven error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedbrief.operators.joins import skew_safe_join
from feedbrief.workspace import materialize

_STEPS_PER_CHECK = 4


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Return ``node`` and ``score`` for the distinct nodes linked by ``edges_df`` (``src``, ``dst``, ``weight``).

    Scores sum to 1, and a dangling node (one without outgoing edges) distributes its score evenly over
    all nodes. Every score is within the relative ``tolerance`` of its fixed point.

    Teleportation and dangling nodes give every node the same ``base_score``, so the scores are
    proportional to the solution of ``x = base_score + damping * inflow(x)`` for any ``base_score``. If
    an iteration changes no score by more than ``e * base_score``, each is within the relative error
    ``e`` of the solution. Between convergence checks, ``base_score`` is reset to the value that keeps
    the total constant, which removes the slowest-decaying error term.
    """
    out_weights_df = edges_df.groupBy("src").agg(F.sum("weight").alias("total"))
    damped_weight = (damping * col("weight") / col("total")).alias("share")
    transitions_df = materialize(
        skew_safe_join(edges_df, out_weights_df, ["src"], "inner").select(
            col("src").alias("node"), "dst", damped_weight
        )
    )
    source_nodes_df = transitions_df.select("node", lit(True).alias("sends")).distinct()
    nodes_df = materialize(nodes_df.join(source_nodes_df, "node", "left"))
    n_nodes = nodes_df.count()

    def update_scores(scores_df: DataFrame, base_score: float) -> DataFrame:
        # Scores stay partitioned by node and the edge shuffle is reused, so each iteration costs one shuffle.
        scored_edges_df = transitions_df.join(scores_df.hint("shuffle_hash"), "node")
        inflow_df = scored_edges_df.selectExpr(
            "dst AS node", "score * share AS score", "false AS sends"
        )
        contributions_df = nodes_df.withColumn("score", lit(base_score)).unionByName(
            inflow_df
        )
        return contributions_df.groupBy("node").agg(
            F.sum("score").alias("score"), F.max("sends").alias("sends")
        )

    scores_df, base_score = nodes_df.withColumn("score", lit(1.0)), 1 - damping
    while n_nodes:
        for _ in range(_STEPS_PER_CHECK - 1):
            scores_df = update_scores(scores_df, base_score)
        previous_df = scores_df.select("node", col("score").alias("previous"))
        scores_df = materialize(
            update_scores(scores_df, base_score).join(previous_df, "node")
        )
        total_score, non_dangling_score, max_delta = scores_df.selectExpr(
            "sum(score)", "sum(if(sends, score, 0))", "max(abs(score - previous))"
        ).first()
        # Normalizing by the total, which has the same relative error, can double the error.
        if max_delta <= base_score * tolerance / (2 + tolerance):
            return scores_df.select("node", (col("score") / total_score).alias("score"))
        scores_df, base_score = (
            scores_df.drop("previous"),
            (total_score - damping * non_dangling_score) / n_nodes,
        )
    return scores_df.select("node", "score")
