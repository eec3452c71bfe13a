"""A split-block Bloom filter (Putze, Sanders and Singler, 2007), stored as a DataFrame with one row per non-empty block.

Each key hashes to one ``block`` and sets one bit in each of its eight 64-bit words. Filters with the same number of
blocks are merged by bitwise OR, which is order-independent and idempotent, and a probe is a join on ``block``. The
filter therefore never has to fit on a single machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from feedbrief.operators.joins import skew_safe_join
from feedbrief.schemas import LONG, build_schema

# At this load, the false positive rate is about three in a million.
KEYS_PER_BLOCK = 12

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
BLOOM_FILTER_SCHEMA = build_schema(block=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG))


def bloom_block_id(keys: Sequence[str], n_blocks: int) -> Column:
    return pmod(xxhash64(*keys), lit(n_blocks)).alias("block")


def build_bloom_filter(df: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    """Build a Bloom filter over the ``keys`` columns of ``df``."""
    masks = (mask.alias(word) for word, mask in _bit_masks(keys).items())
    return merge_filters(df.select(bloom_block_id(keys, n_blocks), *masks))


def merge_filters(blocks: DataFrame) -> DataFrame:
    """Merge the rows of several filters into one filter with a bitwise OR per block."""
    return blocks.groupBy("block").agg(
        *(bit_or(word).alias(word) for word in _WORD_COLUMNS)
    )


def apply_bloom_filter(
    df: DataFrame, keys: Sequence[str], blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """Return all rows whose ``keys`` are in the filter, plus rare false positives."""
    joined_df = skew_safe_join(
        df.withColumn("block", bloom_block_id(keys, n_blocks)),
        merge_filters(blocks),
        ["block"],
        "inner",
    )
    all_bits_set = least(
        *(col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(keys).items())
    )
    return joined_df.filter(all_bits_set).select(*df.columns)


def _bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    """Return a single-bit mask for each word column, derived from six bits of a secondary hash."""
    secondary_hash = xxhash64(xxhash64(*keys))
    bit_positions = (
        shiftright(secondary_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(len(_WORD_COLUMNS))
    )
    return {
        word: call_function("shiftleft", lit(1).cast("long"), position)
        for word, position in zip(_WORD_COLUMNS, bit_positions)
    }
