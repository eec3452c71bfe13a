"""Find runs of consecutive rows with the same state (gaps and islands) in groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    struct,
)

from feedbrief.operators.frames import union_all
from feedbrief.operators.joins import broadcast_if_small
from feedbrief.operators.ranking import sort_into_slices

MAX_GROUP_ROWS = 50_000


def find_consecutive_runs(
    events_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
    carry: Sequence[str] = (),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per maximal run of a group's events, sorted by ``order_by``, with equal ``state_cols``.

    The result has the ``by`` columns, which must not be null, the ``state_cols``, a 1-based ``run_no``,
    ``n_rows``, and three structs of the ``order_by`` and ``carry`` columns: ``first`` is the run's
    first event, and ``before`` and ``after`` are the events adjacent to the run, or null.

    A group with more than ``max_group_rows`` events is range-partitioned into slices that are
    scanned in parallel, and runs that cross a slice boundary are merged afterwards.
    """
    structs_df = events_df.select(
        *by,
        struct(*order_by, *carry).alias("_event"),
        struct(*state_cols).alias("_state"),
    )
    hot_keys_df = broadcast_if_small(
        events_df.groupBy(*by).count().filter(col("count") > max_group_rows)
    )
    if hot_keys_df.isEmpty():
        runs_df = _find_runs_within_groups(structs_df, by)
    else:
        sliced_df = sort_into_slices(
            structs_df.join(hot_keys_df, list(by), "left_semi"),
            [*by, *(f"_event.{name}" for name in order_by)],
        )
        hot_runs_df = _merge_runs_across_slices(
            _find_runs_within_groups(sliced_df, [*by, "_slice"]), by
        )
        runs_df = union_all(
            _find_runs_within_groups(
                structs_df.join(hot_keys_df, list(by), "left_anti"), by
            ),
            hot_runs_df,
        )
    return runs_df.select(
        *by, "_state.*", "run_no", "n_rows", "first", "before", "after"
    )


def _find_runs_within_groups(structs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the runs in groups that each fit in a single task. All steps share one shuffle."""
    event_window = Window.partitionBy(*by).orderBy("_event")
    state_changed = ~col("_state").eqNullSafe(lag("_state").over(event_window))
    runs_df = (
        structs_df.withColumn("run_no", count_if(state_changed).over(event_window))
        .groupBy(*by, "run_no", "_state")
        .agg(
            count("*").alias("n_rows"),
            F.min("_event").alias("first"),
            F.max("_event").alias("last"),
        )
    )
    run_window = Window.partitionBy(*by).orderBy("run_no")
    return runs_df.withColumns(
        {
            "before": lag("last").over(run_window),
            "after": lead("first").over(run_window),
        }
    )


def _merge_runs_across_slices(
    partial_runs_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    slice_stats_df = partial_runs_df.groupBy(*by, "_slice").agg(
        count("*").alias("n_runs"),
        min_by("_state", "run_no").alias("opening"),
        max_by("_state", "run_no").alias("closing"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    slice_window = Window.partitionBy(*by).orderBy("_slice")
    continues_previous_run = (
        col("opening").eqNullSafe(lag("closing").over(slice_window)).cast("long")
    )
    boundaries_df = slice_stats_df.select(
        *by,
        "_slice",
        (
            F.sum(col("n_runs") - continues_previous_run).over(slice_window)
            - col("n_runs")
        ).alias("_shift"),
        lag("last").over(slice_window).alias("_before_slice"),
        lead("first").over(slice_window).alias("_after_slice"),
    )
    return (
        partial_runs_df.join(boundaries_df, [*by, "_slice"])
        .groupBy(*by, (col("run_no") + col("_shift")).alias("run_no"), "_state")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first").alias("first"),
            min_by(coalesce("before", "_before_slice"), "_slice").alias("before"),
            max_by(coalesce("after", "_after_slice"), "_slice").alias("after"),
        )
    )
