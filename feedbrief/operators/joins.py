"""Join helpers for skewed keys and growing lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import broadcast, lit, xxhash64

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate a narrow DataFrame (short keys and numbers) and mark it for broadcast if it is small.

    Adaptive query execution (AQE) would make the same choice, but only after shuffling the large side.
    A DataFrame with more than ``max_rows`` rows is returned unchanged, for a regular shuffle join.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, which has one row per key.

    AQE splits a skewed join partition only if both sides come directly from a shuffle, and a table
    just aggregated by ``keys`` would reuse its existing partitioning. Adding the hash of the keys to
    the join key forces that shuffle, and lets the sort compare numbers instead of strings.
    """
    key_hash = xxhash64(*keys)
    joined_df = df.withColumn("_hash", key_hash).join(
        lookup_df.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined_df.drop("_hash")


def split_by_group_size(
    df: DataFrame, by: Sequence[str], is_large: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into the rows of small groups and the rows of large groups.

    A group is large if the aggregate condition ``is_large`` is true. The second result is ``None`` if no group is.
    """
    keyed_df = df.withColumn("_group", xxhash64(lit(0), *by))
    large_keys_df = broadcast_if_small(
        keyed_df.groupBy("_group")
        .agg(is_large.alias("_large"))
        .filter("_large")
        .drop("_large")
    )
    if large_keys_df.isEmpty():
        return df, None
    small_df, large_df = (
        keyed_df.join(large_keys_df, "_group", how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return small_df, large_df


def repartition_and_group(df: DataFrame, by: Sequence[str]) -> GroupedData:
    """Group with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Re-alias the columns, because a cogroup drops those that both sides inherit from the same DataFrame.
    return df.toDF(*df.columns).repartition(n_partitions, *by).groupBy(*by)
