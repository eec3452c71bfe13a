"""Select relevant, diverse rows by maximal marginal relevance (Carbonell and Goldstein, 1998)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, struct

from feedbrief.operators.frames import union_all
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.ranking import keep_first
from feedbrief.operators.similarity import jaccard
from feedbrief.workspace import materialize_as_table


def select_top_by_mmr(
    df: DataFrame,
    by: Sequence[str],
    limit: int,
    unique_cols: Sequence[str],
    redundancy_weight: float = 1.0,
) -> DataFrame:
    """Select up to ``limit`` rows per group by maximal marginal relevance (MMR), numbered from 1 in ``pick``.

    ``df`` has a ``relevance`` score and an array of distinct ``terms``. Each pick maximizes relevance minus the
    weighted maximum similarity to earlier picks. After the first pick, a group stops once no row scores above zero.
    No two picks in a group share a value in any of ``unique_cols``, which also break ties. Large groups are
    processed in parallel across tasks.
    """
    mmr_score = col("relevance") - redundancy_weight * col("_redundancy")
    remaining_df = df.withColumn("_redundancy", lit(0.0))
    pick_dfs = []
    for pick_no in range(1, limit + 1):
        best_df = materialize_as_table(
            keep_first(remaining_df, by, [mmr_score.desc(), *unique_cols]).drop(
                "_redundancy"
            ),
            "picks",
        )
        pick_dfs.append(best_df.withColumn("pick", lit(pick_no)))
        joined_df = skew_safe_join(
            remaining_df,
            best_df.select(*by, struct("terms", *unique_cols).alias("_picked")),
            by,
            "inner",
        )
        for name in unique_cols:
            joined_df = joined_df.filter(col(name) != col("_picked")[name])
        redundancy = greatest("_redundancy", jaccard("terms", "_picked.terms"))
        remaining_df = (
            joined_df.withColumn("_redundancy", redundancy)
            .filter(mmr_score > 0)
            .drop("_picked")
        )
    return union_all(*pick_dfs)
