"""Greedy maximum coverage, with several exact picks per pass over the data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from feedbrief.functions.columns import collection_literal
from feedbrief.operators.joins import skew_safe_join

# Items are counted per combination of this many candidate sets, so the driver collects at most 2**16 counts.
_CANDIDATES_PER_ROUND = 16


def greedy_set_cover(
    memberships_df: DataFrame, limit: int, n_candidates: int = _CANDIDATES_PER_ROUND
) -> list[tuple[str, int]]:
    """Return up to ``limit`` sets in greedy order, each with the number of items it newly covers.

    ``memberships_df`` holds distinct pairs of ``name`` and ``item`` and is scanned several times. Each
    pick is the set with the most uncovered items, with ties broken by the smallest name.

    A set's marginal gain never increases (Minoux, 1978). Each pass therefore counts the overlaps
    between the top ``n_candidates`` sets, and picks are made from those counts for as long as they beat
    the best non-candidate's gain at the start of the pass. Only then is another pass needed.
    """
    picks: list[tuple[str, int]] = []
    while len(picks) < limit:
        covered_df = (
            memberships_df.filter(col("name").isin([name for name, _ in picks]))
            .select("item")
            .distinct()
        )
        uncovered_df = skew_safe_join(memberships_df, covered_df, ["item"], "left_anti")
        top_sets = (
            uncovered_df.groupBy("name")
            .count()
            .orderBy(desc("count"), "name")
            .take(n_candidates + 1)
        )
        candidates = [row["name"] for row in top_sets[:n_candidates]]
        bit_by_name = collection_literal(
            {name: 1 << i for i, name in enumerate(candidates)}, "map<string,long>"
        )
        item_masks_df = (
            uncovered_df.filter(col("name").isin(candidates))
            .groupBy("item")
            .agg(F.sum(bit_by_name[col("name")]))
        )
        mask_counts = dict(
            item_masks_df.toDF("item", "holders").groupBy("holders").count().collect()
        )
        best_excluded = top_sets[n_candidates] if len(top_sets) > n_candidates else None
        picks.extend(_iter_guaranteed_picks(candidates, mask_counts, best_excluded))
        if best_excluded is None:
            break
    return picks[:limit]


def _iter_guaranteed_picks(
    candidates: list[str], mask_counts: dict[int, int], best_excluded: Row | None
) -> Iterator[tuple[str, int]]:
    while mask_counts:
        gains = [
            sum(n for mask, n in mask_counts.items() if mask >> i & 1)
            for i in range(len(candidates))
        ]
        best_idx = min(range(len(candidates)), key=lambda i: (-gains[i], candidates[i]))
        if best_excluded is not None and (
            -best_excluded["count"],
            best_excluded["name"],
        ) < (-gains[best_idx], candidates[best_idx]):
            return
        yield candidates[best_idx], gains[best_idx]
        mask_counts = {
            mask: n for mask, n in mask_counts.items() if not mask >> best_idx & 1
        }
