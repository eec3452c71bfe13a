"""Deduplication, top-N selection and row numbering that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from feedbrief.functions.columns import ColumnOrName
from feedbrief.operators.joins import broadcast_if_small
from feedbrief.workspace import materialize

# Up to this limit, Spark truncates each group before the shuffle (the default WindowGroupLimit threshold).
_MAX_PUSHDOWN_LIMIT = 1000


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_by``, numbered from 1 in ``rank_col`` if given.

    Each input task emits at most ``limit`` rows per group, so a hot key does not cause skew.
    """
    if limit > _MAX_PUSHDOWN_LIMIT:
        ranked_df = add_row_number(df, by, order_by, "_rank")
    else:
        ranked_df = df.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    top_df = ranked_df.filter(col("_rank") <= limit)
    if rank_col is not None:
        top_df = top_df.withColumn(rank_col, col("_rank").cast("long"))
    return top_df.drop("_rank")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire first row by ``order_by``."""
    return top_per_group(df, keys, order_by, 1)


def rank_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows overall, with their 1-based rank as the first column, ``rank_col``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).select(row_number.alias(rank_col), "*")


def sort_into_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort the rows into slices of similar size, regardless of value distribution.

    Adds ``_slice``, the partition ID, which increases with ``order_by``, and ``_place``, which is
    consecutive within a slice. Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def add_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``. The ``by`` columns must not be null.

    Equivalent to ``row_number()`` over a window, but a large group is sorted in parallel: each task
    numbers its own slice, and only the per-slice row counts are shuffled to a single task.
    """
    sliced_df = sort_into_slices(df, [*by, *order_by])
    slice_stats_df = sliced_df.groupBy(*by, "_slice").agg(
        F.min("_place").alias("_first"), count("*").alias("_rows")
    )
    rows_before = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_slice")) - col(
        "_rows"
    )
    offsets_df = slice_stats_df.select(
        *by, "_slice", (rows_before + 1 - col("_first")).alias("_shift")
    )
    return (
        sliced_df.join(broadcast_if_small(offsets_df), [*by, "_slice"])
        .withColumn(output_col, col("_place") + col("_shift"))
        .drop("_slice", "_place", "_shift")
    )
