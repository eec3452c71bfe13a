"""Concatenate numbered texts in order, either in full or greedily packed into length-limited chunks."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from feedbrief.functions.columns import floor_div
from feedbrief.schemas import LONG, STRING, build_schema

SEGMENT_ROWS = 20_000

# If the open chunk has ``needs`` code points of remaining capacity, the segment starts ``opens`` new chunks
# and puts ``used`` code points in the last one (or appends them to the open chunk, if it starts none).
_EXIT_STATES_TYPE = ArrayType(build_schema(needs=LONG, opens=LONG, used=LONG))


def collect_list_ordered(order_col: str, value_col: str) -> Column:
    """Aggregate a group's values into an array ordered by ``order_col``."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def concat_ws_ordered(order_col: str, text_col: str, separator: str) -> Column:
    """Aggregate a group's texts into one delimited string ordered by ``order_col``."""
    return array_join(collect_list_ordered(order_col, text_col), separator)


def concat_texts_by_group(
    texts_df: DataFrame,
    by: Sequence[str],
    separator: str,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Return one row per group, with ``text`` concatenated in ``no`` order and the count in ``n_texts``.

    Segments are sorted and concatenated in parallel, but each group's result must fit in a single
    row. Use :func:`pack_chunks` for groups that may be too large for that.
    """
    segments_df = texts_df.groupBy(
        *by, floor_div(col("no"), segment_rows).alias("segment")
    ).agg(
        count("*").alias("n_texts"),
        concat_ws_ordered("no", "text", separator).alias("text"),
    )
    return segments_df.groupBy(*by).agg(
        F.sum("n_texts").alias("n_texts"),
        concat_ws_ordered("segment", "text", separator).alias("text"),
    )


def pack_chunks(
    texts_df: DataFrame,
    by: Sequence[str],
    separator: str,
    max_chars: int,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Pack each group's ``text`` values into chunks, ordered by ``no``, which is unique within the group.

    A chunk holds as many texts as fit in ``max_chars`` code points, including separators; a longer
    text gets its own chunk. The result has ``chunk_no`` from 1 to the group's ``n_chunks``,
    ``first_no``, ``last_no``, ``n_texts`` and ``text``. The input is read twice.

    Greedy packing is sequential, but a segment depends on earlier segments only through the remaining
    capacity of their last chunk. Each segment therefore first computes its exit state for every
    possible remaining capacity. A sequential scan over those short lists gives each segment its actual
    start state, and the segments are then packed in parallel.
    """
    capacity = max_chars + len(separator)
    size = length("text").cast("long") + len(separator)
    segment = floor_div(col("no"), segment_rows)
    texts_df = texts_df.select(
        *by, segment.alias("segment"), "no", size.alias("size"), "text"
    )
    key_schema = texts_df.select(*by).schema
    start_state_schema = build_schema(
        key_schema, segment=LONG, room=LONG, open_chunk=LONG, n_chunks=LONG
    )
    fragment_schema = build_schema(
        key_schema,
        n_chunks=LONG,
        chunk_no=LONG,
        first_no=LONG,
        last_no=LONG,
        n_texts=LONG,
        text=STRING,
    )

    @arrow_udf(_EXIT_STATES_TYPE)
    def exit_states_udf(size_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_compute_exit_states(sizes, capacity))
                for sizes in size_lists.to_pylist()
            ],
            to_arrow_type(_EXIT_STATES_TYPE),
        )

    def resolve_start_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        for group_key, segments in groupby(
            sorted_rows, lambda row: [row[name] for name in by]
        ):
            yield from _table(
                start_state_schema, group_key, _compute_start_states(segments, capacity)
            ).to_batches()

    def pack_segment(
        key: tuple[pa.Scalar, ...], segment_table: pa.Table, start_state_table: pa.Table
    ) -> pa.Table:
        fragments = _split_segment_into_chunks(
            segment_table.sort_by("no"),
            start_state_table.to_pylist()[0],
            capacity,
            separator,
        )
        return _table(fragment_schema, [value.as_py() for value in key[:-1]], fragments)

    ordered_sizes = sort_array(collect_list(struct("no", "size")))["size"]
    segments_df = texts_df.groupBy(*by, "segment").agg(ordered_sizes.alias("sizes"))
    exit_states_df = segments_df.select(
        *by, "segment", exit_states_udf("sizes").alias("exits")
    )
    start_states_df = (
        exit_states_df.repartition(*by)
        .sortWithinPartitions(*by, "segment")
        .mapInArrow(resolve_start_states, start_state_schema)
    )
    fragments_df = (
        texts_df.groupBy(*by, "segment")
        .cogroup(start_states_df.groupBy(*by, "segment"))
        .applyInArrow(pack_segment, fragment_schema)
    )
    return fragments_df.groupBy(*by, "chunk_no", "n_chunks").agg(
        F.min("first_no").alias("first_no"),
        F.max("last_no").alias("last_no"),
        F.sum("n_texts").alias("n_texts"),
        concat_ws_ordered("first_no", "text", separator).alias("text"),
    )


def _find_chunk_boundaries(
    prefix_sums: list[int], remaining_capacity: int, capacity: int
) -> list[int]:
    """Return the indices at which new chunks start. ``prefix_sums[i]`` is the total size of the first ``i`` texts."""
    boundaries = []
    idx = bisect_right(prefix_sums, remaining_capacity) - 1
    while idx < len(prefix_sums) - 1:
        boundaries.append(idx)
        idx = max(idx + 1, bisect_right(prefix_sums, prefix_sums[idx] + capacity) - 1)
    return boundaries


def _compute_exit_states(
    sizes: list[int], capacity: int
) -> Iterator[tuple[int, int, int]]:
    """Yield a segment's exit state for each prefix of its texts that could fit in the open chunk."""
    prefix_sums = [0, *accumulate(sizes)]
    for prefix_size in prefix_sums[: bisect_right(prefix_sums, capacity)]:
        boundaries = _find_chunk_boundaries(prefix_sums, prefix_size, capacity)
        yield prefix_size, len(boundaries), prefix_sums[-1] - prefix_sums[
            boundaries[-1] if boundaries else 0
        ]


def _compute_start_states(
    segments: Iterable[dict], capacity: int
) -> list[tuple[int, ...]]:
    """Return each segment with the remaining capacity and number of the chunk open at its start, and the chunk count."""
    start_states, remaining_capacity, open_chunk_no = [], 0, 0
    for segment in segments:
        start_states.append((segment["segment"], remaining_capacity, open_chunk_no))
        exit_state = [
            state for state in segment["exits"] if state["needs"] <= remaining_capacity
        ][-1]
        open_chunk_no += exit_state["opens"]
        remaining_capacity = max(
            0,
            (capacity if exit_state["opens"] else remaining_capacity)
            - exit_state["used"],
        )
    return [(*start_state, open_chunk_no) for start_state in start_states]


def _split_segment_into_chunks(
    segment_table: pa.Table, start_state: dict, capacity: int, separator: str
) -> Iterator[tuple]:
    """Yield a segment's fragment of each chunk. The first and last chunks may span adjacent segments."""
    text_nos, sizes, texts = (
        segment_table[name].to_pylist() for name in ("no", "size", "text")
    )
    boundaries = _find_chunk_boundaries(
        [0, *accumulate(sizes)], start_state["room"], capacity
    )
    for chunk_no, (start, end) in enumerate(
        pairwise([0, *boundaries, len(texts)]), start_state["open_chunk"]
    ):
        if start < end:
            text = separator.join(texts[start:end])
            yield start_state["n_chunks"], chunk_no, text_nos[start], text_nos[
                end - 1
            ], end - start, text


def _table(schema: StructType, group_key: list, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, (*group_key, *row))) for row in rows],
        to_arrow_schema(schema),
    )
