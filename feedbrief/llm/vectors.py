"""Helpers for converting embedding columns to matrices and for tiled pairwise vector comparison."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    forall,
    lit,
    pmod,
    xxhash64,
)


def is_finite(column_name: str) -> Column:
    """Return true if the vector is non-null and all its components are finite, and false otherwise."""
    all_finite = forall(
        column_name, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def max_dimension(*columns: pa.Array | pa.ChunkedArray) -> int:
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 0 for vectors in columns
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to ``width``. No vector may be longer than ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def vector_block_id(n_blocks: Column | str) -> Column:
    """Return the row's zero-based block id by hashing its ``vec_id``."""
    return pmod(xxhash64("vec_id"), n_blocks)


def apply_per_tile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every tile: a pair of ``left`` and ``right`` blocks with the same ``keys``.

    Both sides must have a ``vec_id`` column, which determines a row's block, and the block counts ``left_blocks``
    and ``right_blocks``. Either block of a tile may be empty.
    """

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Re-alias every column to avoid ambiguous references when both sides derive from the same DataFrame.
        columns = [
            col(name).alias(name)
            for name in df.columns
            if name not in ("left_blocks", "right_blocks")
        ]
        block = vector_block_id(f"{side}_blocks").alias(f"{side}_block")
        other_block = explode(expr(f"sequence(0L, {other_side}_blocks - 1)")).alias(
            f"{other_side}_block"
        )
        return df.select(*columns, block, other_block)

    tile_keys = [*keys, "left_block", "right_block"]
    grouped = replicate_to_tiles(left, "left", "right").groupBy(
        *tile_keys
    ), replicate_to_tiles(right, "right", "left").groupBy(*tile_keys)
    return grouped[0].cogroup(grouped[1]).applyInArrow(func, schema)
