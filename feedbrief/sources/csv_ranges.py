"""Divide large CSV files into record-aligned splits that can be parsed in parallel.

A line feed inside quotes does not end a record, and a task that starts in the middle of a file cannot tell whether it
is inside quotes. Each task therefore first scans its byte range under both assumptions. A prefix scan over those
results resolves each range's actual quote state, and with it the offset of its first record.
"""

import io
import math
import re
from codecs import BOM_UTF8
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    last,
    lead,
    lit,
    max_by,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from feedbrief.operators.frames import union_all
from feedbrief.schemas import BOOLEAN, LONG, build_schema
from feedbrief.storage import FILE_OPEN_ERRORS, get_task_filesystem

RANGE_BYTES = 16 << 20

# A quote opens a quoted section only at the start of a field. Anywhere else it is a literal character.
_QUOTES_PATTERN = rb'(?<=[^,\n])"|"(?:[^"]++|"")*+"'
_BALANCED_QUOTES_RE = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTES_PATTERN)
_RECORD_RE = re.compile(rb'(?:[^"\n]++|%s)*+\n' % _QUOTES_PATTERN)

_SCAN_SCHEMA = build_schema(first_record=LONG, ends_inside=BOOLEAN)
_SCAN_PAIR_SCHEMA = build_schema(from_outside=_SCAN_SCHEMA, from_inside=_SCAN_SCHEMA)


def compute_file_splits(
    files_df: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Expand each listed file to one row per split, with record-aligned ``start`` and ``end`` byte offsets.

    A large file that ends inside quotes gets a single split with a null ``end``. If no file is larger than
    ``range_bytes``, the listing is returned unchanged.
    """
    max_bytes, total_bytes = files_df.agg(
        F.max("file_bytes"), F.sum("file_bytes")
    ).first()
    if (max_bytes or 0) <= range_bytes:
        return files_df
    n_tasks = min(
        math.ceil(total_bytes / range_bytes),
        max(files_df.sparkSession.sparkContext.defaultParallelism, total_bytes >> 26),
    )
    is_large = col("file_bytes") > range_bytes
    arrow_type = to_arrow_type(_SCAN_PAIR_SCHEMA)

    @arrow_udf(_SCAN_PAIR_SCHEMA)
    def scan_ranges(uris: pa.Array, offsets: pa.Array) -> pa.Array:
        ranges = zip(uris.to_pylist(), offsets.to_pylist())
        return pa.array(
            [_scan_range(uri, offset, range_bytes) for uri, offset in ranges],
            arrow_type,
        )

    offsets = explode(sequence(lit(0), col("file_bytes") - 1, lit(range_bytes)))
    ranges_df = (
        files_df.where(is_large)
        .withColumn("_offset", offsets)
        .repartition(n_tasks, "uri", "_offset")
    )
    splits_df = _ranges_to_splits(
        _resolve_quote_state(
            ranges_df.withColumn("_scans", scan_ranges("uri", "_offset"))
        )
    )
    small_files_df = files_df.where(~is_large).withColumns(
        {"start": lit(0), "end": col("file_bytes")}
    )
    return union_all(
        splits_df.select(*small_files_df.columns), small_files_df
    ).repartition(n_tasks, "uri", "start")


def read_piece(file: pa.NativeFile, start: int, end: int | None) -> bytes:
    """Read a split as standalone CSV, prefixed with the file's header. A truncated file yields only an unclosed quote."""
    if end is None:
        return b'"'
    reader = io.BufferedReader(file)
    header = bytearray()
    in_quotes = False
    for line in reader:
        text = line if header else line.removeprefix(BOM_UTF8)
        header += line
        in_quotes = _ends_inside_quotes(text, in_quotes)
        if not in_quotes and text not in (b"\n", b"\r\n"):
            break
    start = reader.seek(max(start, len(header)))
    return bytes(header) + reader.read(max(0, end - start))


def _resolve_quote_state(ranges_df: DataFrame) -> DataFrame:
    """Add ``_scan``, the one of the two ``_scans`` that matches the quote state after the preceding ranges.

    A range either preserves the state, toggles it, or resets it to a fixed value. The current state is therefore the
    last reset value, toggled once for each toggle since. Odd parity means inside quotes.
    """
    preceding_window = (
        Window.partitionBy("uri")
        .orderBy("_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens_quote = col("_scans.from_outside.ends_inside")
    stays_open = col("_scans.from_inside.ends_inside")
    with_flips_df = ranges_df.withColumn(
        "_flips", count_if(opens_quote & ~stays_open).over(preceding_window)
    )
    last_reset = last(
        when(opens_quote == stays_open, opens_quote.cast("long") + col("_flips")),
        ignorenulls=True,
    ).over(preceding_window)
    in_quotes = (coalesce(last_reset, lit(0)) + col("_flips")) % 2 == 1
    scan = when(in_quotes, col("_scans.from_inside")).otherwise(
        col("_scans.from_outside")
    )
    return with_flips_df.withColumn("_scan", scan)


def _ranges_to_splits(ranges_df: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("uri")
    is_truncated = max_by("_scan.ends_inside", "_offset").over(file_window)
    flagged_df = ranges_df.withColumns(
        {"start": col("_scan.first_record"), "_cut_off": is_truncated}
    )
    split_starts_df = flagged_df.where("if(_cut_off, start = 0, start < file_bytes)")
    end = coalesce(lead("start").over(file_window.orderBy("_offset")), "file_bytes")
    return split_starts_df.withColumn("end", when(~col("_cut_off"), end)).where(
        "end IS NULL OR start < end"
    )


def _scan_range(
    uri: str, offset: int, length: int
) -> tuple[tuple[int | None, bool], ...]:
    """Scan the lines that start in a range, returning (first record offset, ends inside quotes) for both initial states."""
    filesystem, path = get_task_filesystem(uri)
    try:
        with io.BufferedReader(filesystem.open_input_file(path)) as file:
            first_line_offset, lines = _read_lines_in_range(file, offset, length)
    except FILE_OPEN_ERRORS:
        # Fall back to a single split, whose reader reports the error.
        return ((None if offset else 0, True),) * 2
    rest_of_record = _RECORD_RE.match(b'"' + lines)
    from_outside = first_line_offset if lines else None, _ends_inside_quotes(
        lines if offset else lines.removeprefix(BOM_UTF8), False
    )
    return from_outside, (
        first_line_offset + rest_of_record.end() - 1 if rest_of_record else None,
        _ends_inside_quotes(lines, True),
    )


def _read_lines_in_range(file: BinaryIO, offset: int, length: int) -> tuple[int, bytes]:
    if offset:
        file.seek(offset - 1)
        file.readline(length + 1)
    first_line_offset = file.tell()
    lines = file.read(offset + length - first_line_offset)
    return first_line_offset, (
        lines if not lines or lines.endswith(b"\n") else lines + file.readline()
    )


def _ends_inside_quotes(lines: bytes, starts_in_quotes: bool) -> bool:
    return not _BALANCED_QUOTES_RE.fullmatch(
        b'"' + lines if starts_in_quotes else lines
    )
