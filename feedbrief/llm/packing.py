"""Bulk-synchronous best-fit packing of documents into training sequences, without unnecessary splits.

Each round range-sorts the pending pieces and the gaps (unused capacity) of all sequences, ranks them within
each size, matches pieces to their successors (the smallest gaps they fit in) and updates the gaps. Pieces of
the same size are interchangeable, as are gaps, so matching needs only the row counts per size. Each row
then derives its assignment from its own rank.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from feedbrief.llm import corpus
from feedbrief.llm.tokens import tokenize_into_pieces
from feedbrief.operators.frames import union_all
from feedbrief.operators.ranking import add_row_number

_PIECE_KEY = ["doc_id", "piece"]


class GapAssignment(NamedTuple):
    """An assignment of ``count`` same-size pieces, starting at rank ``first``, to gaps starting at ``first_gap``.

    Every gap receives ``each`` pieces. Gaps are identified by their size and rank at the start of the round.
    Full-capacity gaps are new sequences, and their ranks are their sequence ids.
    """

    piece_size: int
    first: int
    count: int
    each: int
    gap_size: int
    first_gap: int
    first_offset: int


class _GapRange(NamedTuple):
    """A range of ``count`` gaps of the same ``size``, starting at rank ``first``, each with ``free`` tokens left."""

    free: int
    stale: bool
    size: int
    first: int
    count: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_token_id: int = 2,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack the output of :func:`~feedbrief.llm.tokens.tokenize_into_pieces`, adding ``sequence_id`` and ``offset``.

    Only documents longer than ``capacity`` are split. Null and empty texts occupy one token. See
    :mod:`feedbrief.llm` for the handling of null and duplicate ids, extra columns and empty tables.
    """
    pieces = tokenize_into_pieces(
        corpus.deduplicate_by_id(docs), tokenizer_path, capacity, end_token_id, keep_ids
    )
    pieces = corpus.materialize(pieces, "token-pieces")
    return pieces.join(pack_best_fit(pieces, capacity), _PIECE_KEY)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces packed with ``keep_ids`` into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) ids",
        "pieces.doc_id doc_ids",
        "pieces.offset offsets",
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Return the ``doc_id``, ``piece``, zero-based ``sequence_id`` and ``offset`` of each piece.

    Each ``length`` must be between 1 and ``capacity``. Longer pieces are placed first, with ties broken by
    ``doc_id`` and ``piece``, so the result does not depend on partitioning.
    """
    state = pieces.select(
        *_PIECE_KEY,
        col("length").cast("long").alias("size"),
        lit(None).cast("long").alias("sequence_id"),
    )
    placements, n_sequences = [], 0
    while True:
        flagged = state.withColumn("is_gap", isnotnull("sequence_id"))
        ranked = add_row_number(
            flagged, ["size", "is_gap"], ["sequence_id", *_PIECE_KEY], "rank"
        )
        counts = (
            ranked.groupBy("size", "is_gap").count().limit(2 * capacity + 1).collect()
        )
        piece_counts, gap_counts = (
            {row["size"]: row["count"] for row in counts if row.is_gap == is_gap}
            for is_gap in (False, True)
        )
        if not all(1 <= size <= capacity for size in piece_counts):
            raise ValueError(f"Pieces must be 1 to {capacity} tokens long.")
        assignments, n_sequences = match_pieces_to_gaps(
            piece_counts, gap_counts, capacity, n_sequences
        )
        round_result = corpus.materialize(
            _apply(ranked, assignments, capacity), "packing-round"
        )
        placements.append(
            round_result.filter(isnotnull("offset")).select(
                *_PIECE_KEY, "sequence_id", "offset"
            )
        )
        if sum(assignment.count for assignment in assignments) == sum(
            piece_counts.values()
        ):
            return union_all(*placements)
        open_gaps = round_result.filter(col("free") >= min(piece_counts)).select(
            "sequence_id", col("free").alias("size")
        )
        state = union_all(
            round_result.filter(isnull("sequence_id")).select(*_PIECE_KEY, "size"),
            open_gaps,
        )


def match_pieces_to_gaps(
    piece_counts: Mapping[int, int],
    gap_counts: Mapping[int, int],
    capacity: int,
    n_sequences: int,
) -> tuple[list[GapAssignment], int]:
    """Compute one round's assignments from the counts per size, and return them with the updated sequence count.

    Sizes are processed in descending order, and pieces that fit no gap start new sequences. A gap accepts pieces
    until its free space drops below the current piece size, and thus below half its original size. It is then
    ``stale``: its rank is out of date, and pieces for which it is the best fit are deferred to the next round.
    """
    assignments: list[GapAssignment] = []
    gap_ranges = sorted(
        _GapRange(size, False, size, 1, count) for size, count in gap_counts.items()
    )
    for size in sorted(piece_counts, reverse=True):
        next_rank, n_remaining = 1, piece_counts[size]
        while n_remaining:
            if not gap_ranges or gap_ranges[-1].free < size:
                gap_ranges.append(
                    _GapRange(
                        capacity,
                        False,
                        capacity,
                        n_sequences,
                        -(-n_remaining // (capacity // size)),
                    )
                )
                n_sequences += gap_ranges[-1].count
            best_fit = gap_ranges.pop(bisect_left(gap_ranges, (size,)))
            pieces_per_gap = min(best_fit.free // size, n_remaining)
            n_gaps_used = min(best_fit.count, n_remaining // pieces_per_gap)
            if not best_fit.stale:
                assignments.append(
                    GapAssignment(
                        size,
                        next_rank,
                        n_gaps_used * pieces_per_gap,
                        pieces_per_gap,
                        best_fit.size,
                        best_fit.first,
                        capacity - best_fit.free,
                    )
                )
                next_rank += n_gaps_used * pieces_per_gap
            n_remaining -= n_gaps_used * pieces_per_gap
            if n_gaps_used < best_fit.count:
                insort(
                    gap_ranges,
                    best_fit._replace(
                        first=best_fit.first + n_gaps_used,
                        count=best_fit.count - n_gaps_used,
                    ),
                )
            if free := best_fit.free - pieces_per_gap * size:
                insort(
                    gap_ranges,
                    best_fit._replace(
                        free=free,
                        stale=best_fit.stale or free < size,
                        count=n_gaps_used,
                    ),
                )
    return assignments, n_sequences


def _apply(
    ranked: DataFrame, assignments: list[GapAssignment], capacity: int
) -> DataFrame:
    """Apply one round's assignments, setting ``sequence_id`` and ``offset`` on the pieces that were placed.

    One row per sequence has ``free`` set. There are only a few assignments per size, so ``capacity`` bounds
    the size of the broadcast, as well as the number of pieces per gap.
    """
    assignment_type = pa.struct(dict.fromkeys(GapAssignment._fields, pa.int64()))
    assignments_df = ranked.sparkSession.createDataFrame(
        pa.Table.from_struct_array(
            pa.array(list(map(tuple, assignments)), assignment_type)
        )
    )
    join_condition = expr(
        "size = piece_size AND rank >= first AND rank < first + count"
    )
    joined = ranked.filter("NOT is_gap").join(
        broadcast(assignments_df), join_condition, "left"
    )
    placed_pieces = joined.filter("each IS NOT NULL").selectExpr(
        *_PIECE_KEY,
        "size",
        "gap_size",
        "first_gap + (rank - first) DIV each AS gap_rank",
        "first_offset + (rank - first) % each * size AS offset",
    )
    placed_pieces = placed_pieces.withColumn(
        "sequence_id", when(col("gap_size") == capacity, col("gap_rank"))
    )
    open_gaps = ranked.filter("is_gap").selectExpr(
        "sequence_id", "size AS gap_size", "rank AS gap_rank"
    )
    gap_window = Window.partitionBy("gap_size", "gap_rank")
    free_space = coalesce(capacity - col("offset") - col("size"), "gap_size")
    pieces_and_gaps = union_all(placed_pieces, open_gaps).select(
        *_PIECE_KEY,
        "size",
        "offset",
        F.max("sequence_id").over(gap_window).alias("sequence_id"),
        when(free_space == F.min(free_space).over(gap_window), free_space).alias(
            "free"
        ),
    )
    return union_all(
        pieces_and_gaps, joined.filter("each IS NULL").select(*_PIECE_KEY, "size")
    )
