"""Nearest-neighbour search by Jaccard similarity, using MinHash LSH candidates and exact verification.

Each band sorts a group's rows by a few MinHash values, like a tree in an LSH forest (Bawa, Condie and
Ganesan, 2005). A large bucket is thereby subdivided by successive hash values, and each row is compared
only with nearby rows in the sort order. The cost per row is independent of group size.

Each row has dozens of candidates, so groups of bounded size are sorted and verified in a single task, and only
larger groups have their candidate pairs shuffled. Both code paths produce the same pairs.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from feedbrief.functions.columns import ColumnOrName, floor_div
from feedbrief.operators.joins import (
    skew_safe_join,
    split_by_group_size,
    repartition_and_group,
)
from feedbrief.operators.ranking import add_row_number, top_per_group
from feedbrief.workspace import materialize_as_table

_BAND_DEPTH = 4
_STRETCH_ROWS = 10_000

# A group with more row ranges (of _STRETCH_ROWS each) or more terms than this is never loaded into a single task.
_RANGES_PER_TASK = 6
_TERMS_PER_TASK = 3_000_000

# Approximate number of terms a task looks up per batch.
_STEP_TERMS = 1 << 18


def jaccard(terms: ColumnOrName, other_terms: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two arrays of distinct terms. At least one must be non-empty."""
    intersection_size = size(array_intersect(terms, other_terms))
    return intersection_size / (size(terms) + size(other_terms) - intersection_size)


def find_nearest_sets(
    sets_df: DataFrame,
    by: Sequence[str],
    k: int,
    min_similarity: float,
    bands: int = 24,
    exact: bool = False,
) -> DataFrame:
    """Find up to ``k`` nearest neighbours of each row within its group that reach ``min_similarity`` (> 0).

    ``sets_df`` has the ``by`` columns, a ``no`` that is unique within the group, and distinct ``terms``. The
    result has ``by``, ``no``, ``other_no``, the exact ``similarity`` and a 1-based ``rank``; ties go to the lower
    ``other_no``. The search is approximate, with recall improving for closer neighbours and more ``bands``,
    but the result does not depend on the input partitioning.

    An ``exact`` search misses no neighbours. It verifies every pair that shares one of its rarest terms (prefix
    filtering), which is most pairs in a group of near-duplicates.
    """
    sets_df = _hash_terms(sets_df, by)
    if exact:
        similar_df = _verified(
            _prefix_filter_candidates(sets_df, by, min_similarity),
            sets_df,
            by,
            min_similarity,
        )
    else:
        similar_df = _find_similar_pairs_lsh(
            sets_df, by, min_similarity, k, [_BAND_DEPTH] * bands
        )
    both_directions = array(
        struct("no", "other_no"), expr("named_struct('no', other_no, 'other_no', no)")
    )
    matches_df = similar_df.select(*by, inline(both_directions), "similarity")
    return top_per_group(
        matches_df, [*by, "no"], [desc("similarity"), "other_no"], k, "rank"
    )


def build_similarity_graph(
    sets_df: DataFrame,
    by: Sequence[str],
    min_similarity: float,
    bands: int = 32,
    window_size: int = 3,
    exact: bool = False,
) -> DataFrame:
    """Sample each group's pairs ``a`` < ``b`` that reach ``min_similarity``, at most ``bands * window_size`` per row.

    Each band sorts by one to three MinHash values and then pseudo-randomly. A row therefore gets its close neighbours
    plus a random sample of the rest, and a row with few neighbours is likely to get them all. An ``exact`` graph has
    every pair, at the cost described in :func:`find_nearest_sets`.
    """
    sets_df = _hash_terms(sets_df, by)
    if exact:
        similar_df = _verified(
            _prefix_filter_candidates(sets_df, by, min_similarity),
            sets_df,
            by,
            min_similarity,
        )
    else:
        band_depths = [1 + band % (_BAND_DEPTH - 1) for band in range(1, bands + 1)]
        similar_df = _find_similar_pairs_lsh(
            sets_df, by, min_similarity, window_size, band_depths
        )
    return similar_df.selectExpr(*by, "no AS a", "other_no AS b")


def _hash_terms(sets_df: DataFrame, by: Sequence[str]) -> DataFrame:
    hashed_df = sets_df.select(
        *by, "no", transform("terms", lambda term: xxhash64(term)).alias("terms")
    )
    return materialize_as_table(hashed_df, "term-sets").filter(size("terms") > 0)


def _verified(
    candidates_df: DataFrame,
    sets_df: DataFrame,
    by: Sequence[str],
    min_similarity: float,
) -> DataFrame:
    other_sets_df = sets_df.select(
        *by, col("no").alias("other_no"), col("terms").alias("other_terms")
    )
    joined_df = candidates_df.join(sets_df, [*by, "no"]).join(
        other_sets_df, [*by, "other_no"]
    )
    scored_df = joined_df.select(
        *by, "no", "other_no", jaccard("terms", "other_terms").alias("similarity")
    )
    return scored_df.filter(col("similarity") >= min_similarity)


def _prefix_filter_candidates(
    sets_df: DataFrame, by: Sequence[str], min_similarity: float
) -> DataFrame:
    """Return the distinct pairs ``no`` < ``other_no`` that pass the prefix filter, a superset of the similar pairs."""
    terms_df = sets_df.select(
        *by, "no", size("terms").alias("size"), explode("terms").alias("term")
    )
    term_counts_df = skew_safe_join(
        terms_df, terms_df.groupBy(*by, "term").count(), [*by, "term"], "inner"
    )
    frequency_rank = row_number().over(
        Window.partitionBy(*by, "no").orderBy(desc("count"), "term")
    )
    rare_terms_df = term_counts_df.withColumn("place", frequency_rank).filter(
        col("place") >= floor(min_similarity * col("size"))
    )
    prefixes_df = materialize_as_table(
        rare_terms_df.select(*by, "term", "no"), "term-prefixes"
    )
    pairs_df = prefixes_df.join(
        prefixes_df.withColumnRenamed("no", "other_no"), [*by, "term"]
    )
    return pairs_df.filter("no < other_no").drop("term").distinct()


def _find_similar_pairs_lsh(
    sets_df: DataFrame,
    by: Sequence[str],
    min_similarity: float,
    window_size: int,
    band_depths: Sequence[int],
) -> DataFrame:
    """Return the LSH candidate pairs (see :func:`_lsh_candidates_distributed`) that reach ``min_similarity``.

    ``band_depths`` gives the number of MinHash values that each band sorts by.
    """

    def find_pairs_in_group(sets_table: pa.Table, keys: pa.Table) -> pa.Table:
        sets_table = sets_table.sort_by("no")
        keys = pc.list_flatten(keys.sort_by("no")["keys"]).to_numpy()
        first, second = _lsh_candidates_in_memory(
            keys.reshape(sets_table.num_rows, -1, _BAND_DEPTH).T, window_size
        )
        similarity = _compute_jaccard_similarities(
            sets_table["terms"].combine_chunks(), first, second
        )
        is_similar = similarity >= min_similarity
        pairs = (
            sets_table.select([*by, "no"])
            .take(first[is_similar])
            .append_column("other_no", sets_table["no"].take(second[is_similar]))
        )
        return pairs.append_column("similarity", [similarity[is_similar]])

    is_large = (count("*") > _RANGES_PER_TASK * _STRETCH_ROWS) | (
        F.sum(size("terms")) > _TERMS_PER_TASK
    )
    # The in-memory path aligns sets and keys by ``no``, so groups with a null or duplicate ``no`` also use the distributed path.
    small_df, large_df = split_by_group_size(
        sets_df.dropna(subset=list(by)),
        by,
        is_large | (count_distinct("no") < count("*")),
    )
    cogrouped = repartition_and_group(small_df, by).cogroup(
        repartition_and_group(_compute_minhash_sort_keys(small_df, by, band_depths), by)
    )
    small_pairs_df = cogrouped.applyInArrow(
        find_pairs_in_group,
        sets_df.selectExpr(*by, "no", "no AS other_no", "0D AS similarity").schema,
    )
    if large_df is None:
        return small_pairs_df
    candidates_df = _lsh_candidates_distributed(
        _compute_minhash_sort_keys(large_df, by, band_depths),
        by,
        window_size,
        len(band_depths),
    )
    return small_pairs_df.unionByName(
        _verified(candidates_df, large_df, by, min_similarity)
    )


def _compute_minhash_sort_keys(
    sets_df: DataFrame, by: Sequence[str], band_depths: Sequence[int]
) -> DataFrame:
    """Compute each row's sort ``keys``: per band, MinHash values up to its depth, padded with a pseudo-random number.

    Spark generates code for an aggregate over exploded terms, but would interpret a higher-order array function.
    """
    key_exprs = ", ".join(
        (
            f"min(hash(term, {band}, {depth}))"
            if depth < band_depth
            else f"hash(no, {band})"
        )
        for band, band_depth in enumerate(band_depths, 1)
        for depth in range(_BAND_DEPTH)
    )
    terms_df = sets_df.select(*by, "no", explode("terms").alias("term"))
    return terms_df.groupBy(*by, "no").agg(expr(f"array({key_exprs})").alias("keys"))


def _lsh_candidates_in_memory(
    keys: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one group's candidates as sorted row index pairs, matching :func:`_lsh_candidates_distributed`.

    ``keys`` has the shape (depth, band, row).
    """
    n_rows = keys.shape[-1]
    sort_order = np.lexsort(keys[::-1])
    buckets = np.take_along_axis(keys[0], sort_order, axis=1)

    def encode_pairs_at_offset(offset: int) -> np.ndarray:
        same_bucket = buckets[:, :-offset] == buckets[:, offset:]
        left = sort_order[:, :-offset][same_bucket]
        right = sort_order[:, offset:][same_bucket]
        return np.minimum(left, right) * n_rows + np.maximum(left, right)

    encoded_pairs = np.concatenate(
        [encode_pairs_at_offset(offset) for offset in range(1, window_size + 1)]
    )
    encoded_pairs.sort()
    return np.divmod(
        np.delete(
            encoded_pairs, np.flatnonzero(encoded_pairs[1:] == encoded_pairs[:-1])
        ),
        n_rows,
    )


def _compute_jaccard_similarities(
    term_sets: pa.ListArray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute the :func:`jaccard` similarity for each pair of set indices. Pairs must be sorted by ``first``.

    Each batch covers up to 64 ``first`` sets. A bitmask per term records which of them contain it, and the terms
    of the ``second`` sets are probed against those bitmasks.
    """
    encoded = term_sets.flatten().dictionary_encode()
    sizes = term_sets.value_lengths().to_numpy()
    term_ids = encoded.indices.to_numpy()
    set_offsets = np.concatenate([[0], np.cumsum(sizes)])
    set_bits = 1 << np.arange(len(term_sets), dtype=np.uint64) % 64
    term_masks = np.zeros(len(encoded.dictionary), np.uint64)
    batch_starts = np.flatnonzero(
        np.diff(first // 64 + np.cumsum(sizes[second]) // _STEP_TERMS, prepend=-1)
    )
    similarity = np.empty(len(first))
    for batch in (
        slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(first)])
    ):
        build_idx, probe_idx = first[batch], second[batch]
        build_rows = slice(build_idx[0], build_idx[-1] + 1)
        probe_sizes = sizes[probe_idx]
        build_terms = term_ids[
            set_offsets[build_rows.start] : set_offsets[build_rows.stop]
        ]
        probe_offsets = np.cumsum(probe_sizes) - probe_sizes
        np.bitwise_or.at(
            term_masks, build_terms, np.repeat(set_bits[build_rows], sizes[build_rows])
        )
        probe_terms = term_ids[
            np.repeat(set_offsets[probe_idx] - probe_offsets, probe_sizes)
            + np.arange(probe_sizes.sum())
        ]
        n_shared = np.add.reduceat(
            (term_masks.take(probe_terms) & np.repeat(set_bits[build_idx], probe_sizes))
            != 0,
            probe_offsets,
            dtype=np.int64,
        )
        similarity[batch] = n_shared / (sizes[build_idx] + probe_sizes - n_shared)
        term_masks[build_terms] = 0
    return similarity


def _lsh_candidates_distributed(
    keys_df: DataFrame, by: Sequence[str], window_size: int, bands: int
) -> DataFrame:
    """Return the distinct pairs ``no`` < ``other_no`` sharing a bucket in any band, at most ``window_size`` rows apart."""
    banded_df = keys_df.withColumn("band", explode(sequence(lit(0), lit(bands - 1))))
    hash_cols = {
        f"h{depth}": col("keys")[col("band") * _BAND_DEPTH + depth]
        for depth in range(_BAND_DEPTH)
    }
    numbered_df = add_row_number(
        banded_df.withColumns(hash_cols).drop("keys"),
        by,
        ["band", *hash_cols, "no"],
        "place",
    )
    # Split the sorted rows into ranges that overlap by the window size, so a large bucket is spread across tasks.
    range_ids = array_distinct(
        array(
            *(
                floor_div(col("place") + offset, _STRETCH_ROWS)
                for offset in (0, window_size)
            )
        )
    )
    bucket_window = Window.partitionBy(*by, "band", "h0", "stretch").orderBy("place")
    next_nos = array(
        *(
            lead("no", offset).over(bucket_window)
            for offset in range(1, window_size + 1)
        )
    )
    neighbours_df = numbered_df.withColumn("stretch", explode(range_ids)).select(
        *by, "no", next_nos.alias("others")
    )
    pairs_df = neighbours_df.withColumn("other", explode("others")).filter(
        isnotnull("other")
    )
    return pairs_df.select(
        *by, least("no", "other").alias("no"), greatest("no", "other").alias("other_no")
    ).distinct()
