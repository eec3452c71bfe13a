"""Compute the longest previous factor (LPF) array for one bucket of suffixes (Crochemore and Ilie, 2008)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    text: np.ndarray, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any earlier-listed one, capped at ``max_length``.

    ``starts`` are offsets into the byte array ``text``, each with at least ``max_length`` bytes remaining. The
    best match among earlier suffixes is the nearest one on either side in the suffix array.
    """
    prefixes = sliding_window_view(text, max_length)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{max_length}").ravel(), kind="stable")
    prefixes = prefixes[suffix_array]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), max_length)
    left_lcp = _lcp_with_previous_smaller(suffix_array, np.append(0, lcp))
    right_lcp = _lcp_with_previous_smaller(suffix_array[::-1], np.append(0, lcp[::-1]))[
        ::-1
    ]
    lpf = np.empty(len(starts), np.int64)
    lpf[suffix_array] = np.maximum(left_lcp, right_lcp)
    return lpf


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with the nearest suffix to its left that has a smaller position, or 0.

    ``lcp[i]`` is the LCP length of suffixes ``i - 1`` and ``i``, so the result is a range minimum over ``lcp``.
    The search is vectorized over all suffixes: each ascends a min segment tree until it finds a node
    containing a smaller position, then descends into that node.
    """
    levels = [(positions, lcp)]
    while len(levels[-1][0]) > 2:
        pair_starts = np.arange(0, len(levels[-1][0]), 2)
        levels.append(
            tuple(np.minimum.reduceat(values, pair_starts) for values in levels[-1])
        )

    match_lengths = lcp.copy()
    nodes = np.zeros(len(positions), np.int64)
    found_level = np.full(len(positions), -1)
    ascending = np.flatnonzero(match_lengths)
    for level, (min_position, min_lcp) in enumerate(levels):
        in_right_child = ascending[(ascending >> level) & 1 == 1]
        left_sibling = (in_right_child >> level) - 1
        found = min_position[left_sibling] < positions[in_right_child]
        nodes[in_right_child[found]], found_level[in_right_child[found]] = (
            left_sibling[found],
            level,
        )
        match_lengths[in_right_child[~found]] = np.minimum(
            match_lengths[in_right_child[~found]], min_lcp[left_sibling[~found]]
        )
        ascending = ascending[
            (found_level[ascending] < 0) & (match_lengths[ascending] > 0)
        ]

    for level in reversed(range(len(levels) - 1)):
        min_position, min_lcp = levels[level]
        descending = np.flatnonzero(found_level > level)
        right_child = 2 * nodes[descending] + 1
        skip_right = min_position[right_child] > positions[descending]
        match_lengths[descending[skip_right]] = np.minimum(
            match_lengths[descending[skip_right]], min_lcp[right_child[skip_right]]
        )
        nodes[descending] = right_child - skip_right
    return match_lengths
