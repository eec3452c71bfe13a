"""Readers for daily files and weekly reports in CSV format.

Each file is parsed with Python's ``csv`` module inside a task. Spark's CSV source maps columns by
position, so it cannot read files with differing headers. It also cannot number a file's records or
reject a malformed file as a whole.
"""

import csv
import io
import itertools
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from feedbrief.batches import build_arrow_array, small_batches
from feedbrief.operators.joins import broadcast_if_small
from feedbrief.operators.ranking import keep_first
from feedbrief.schemas import (
    ARTICLE_CSV_COLUMNS,
    CSV_RECORD,
    LONG,
    STRING,
    build_schema,
)
from feedbrief.sources.csv_ranges import RANGE_BYTES, compute_file_splits, read_piece
from feedbrief.sources.folders import parse_content
from feedbrief.storage import FILE_OPEN_ERRORS
from feedbrief.workspace import materialize

# File name templates for a desk's folders; %s is a date or a report name without '.csv'.
DAILY_FILE = "daily_news_%s.csv"
WEEKLY_FILE = "weekly_security_report_%s.csv"
INSIGHT_PREFIX = "ai_insight_summary_"
INSIGHT_FILE = INSIGHT_PREFIX + "%s_en_only.csv"
BRIEFING_FILE = "ai_overall_insights_%s.txt"

_PARSE_OUTCOME_SCHEMA = build_schema(n_bytes=LONG, outcome=STRING, reason=STRING)
_PARSED_FILE_SCHEMA = build_schema(_PARSE_OUTCOME_SCHEMA, records=ArrayType(CSV_RECORD))
_PARSED_ALL_COLUMNS_SCHEMA = build_schema(
    _PARSE_OUTCOME_SCHEMA,
    header=ArrayType(STRING),
    records=ArrayType(ArrayType(STRING)),
)

# The csv module treats a lone CR as a record terminator. Mask it with a surrogate, which valid UTF-8 never contains.
_LONE_CR = re.compile("\r(?!\n)")
_CR_PLACEHOLDER = "\ud80d"

# Decoded text and parsed records use many times a file's size in memory, so process them in bounded chunks.
_DECODE_CHUNK_BYTES = 1 << 18
_RECORD_BATCH_SIZE = 1000


def daily_files(files: DataFrame) -> DataFrame:
    """Select files whose name matches the daily file pattern with a valid date, and add it as ``file_date``.

    An archive can contain several versions of a file; only the most recently modified is kept.
    """
    pattern = r"\A\Q" + DAILY_FILE % r"\E((?!0000)\d{4}-\d\d-\d\d)\Q" + r"\E\z"
    file_date = regexp_extract("file_name", pattern, 1).try_cast("date")
    daily_df = files.withColumn("file_date", file_date).where(isnotnull("file_date"))
    if "uri" in files.columns:
        return daily_df
    latest_df = keep_first(
        daily_df, ["folder", "file_name"], [desc("modified_at"), desc("file_id")]
    )
    superseded_df = daily_df.select("file_id").join(
        latest_df.select("file_id"), "file_id", "left_anti"
    )
    return daily_df.join(broadcast_if_small(superseded_df), "file_id", "left_anti")


def get_latest_reports(files: DataFrame) -> DataFrame:
    """Return the most recently modified CSV file in each folder, excluding insight files.

    Ranking uses file metadata only, so the other files' content is never shuffled.
    """
    file_name = col("file_name")
    candidates_df = files.where(
        file_name.endswith(".csv") & ~file_name.startswith(INSIGHT_PREFIX)
    )
    newest_first_order = [desc("modified_at"), desc("file_name"), desc("file_id")]
    latest_keys_df = keep_first(candidates_df, ["folder"], newest_first_order).select(
        "folder", "file_id"
    )
    return candidates_df.join(
        broadcast_if_small(latest_keys_df), ["folder", "file_id"], "left_semi"
    )


def derive_file_name(report_name: Column, template: str) -> Column:
    """Build a derived file's name by formatting ``template`` with the report name, without '.csv'."""
    return format_string(template, regexp_replace(report_name, r"\.csv\z", ""))


def daily_file_name(day: str) -> Column:
    return format_string(DAILY_FILE, col(day).cast("string"))


def parse_files(files: DataFrame, all_columns: bool = False) -> DataFrame:
    """Parse the files, replacing their content with ``n_bytes``, ``outcome``, ``reason`` and ``records``.

    ``outcome`` is 'loaded', 'empty' (no header) or 'unreadable' (missing, access denied, invalid UTF-8, truncated
    inside quotes, or a record with more fields than the header). Only loaded files have records. Each record has the
    six standard fields or, with ``all_columns``, is a list of raw fields matching an added ``header`` column.
    """
    schema = _PARSED_ALL_COLUMNS_SCHEMA if all_columns else _PARSED_FILE_SCHEMA
    arrow_type = to_arrow_type(schema)
    record_type = arrow_type["records"].type.value_type

    def parse(content: bytes | None) -> list[pa.Array]:
        csv.field_size_limit(sys.maxsize)
        parsed_file = _read_file(content, all_columns, record_type)
        records = parsed_file.pop("records", pa.array([], record_type))
        *metadata_arrays, _ = pa.array([parsed_file], arrow_type).flatten()
        return [*metadata_arrays, pa.ListArray.from_arrays([0, len(records)], records)]

    if "first_row" not in files.columns:
        files = files.withColumn("first_row", lit(1).cast("long"))
    split_reader_args = (read_piece, "start", "end") if "start" in files.columns else ()
    return parse_content(
        files, parse, schema, *split_reader_args, tolerated=FILE_OPEN_ERRORS
    )


def read_files(
    files: DataFrame, range_bytes: int = RANGE_BYTES, all_columns: bool = False
) -> DataFrame:
    """Run :func:`parse_files` on files of any size and eagerly materialize the result.

    A listed file larger than ``range_bytes`` is read in parallel and yields one row per split, just as a multipart
    export yields one row per part. One unreadable split or part makes the whole file unreadable.
    """
    if "uri" not in files.columns:
        with small_batches(files.sparkSession):
            return materialize(parse_files(files, all_columns))
    parsed_df = materialize(
        parse_files(compute_file_splits(files, range_bytes), all_columns)
    )
    if "start" in parsed_df.columns:
        parsed_df = _add_split_offsets(parsed_df)
    file_key = "file_id" if "file_id" in files.columns else "uri"
    is_unreadable = col("outcome") == "unreadable"
    unreadable_df = (
        parsed_df.where(is_unreadable)
        .select(file_key, lit(True).alias("_broken"))
        .distinct()
    )
    flagged_df = parsed_df.join(broadcast_if_small(unreadable_df), file_key, "left")
    return flagged_df.where(is_unreadable | isnull("_broken")).drop("_broken")


def explode_records(parsed_df: DataFrame, *keep: str | Column) -> DataFrame:
    """Explode parsed files to one row per record, with the ``keep`` columns, a 1-based ``row_no`` and the six fields."""
    exploded_df = parsed_df.select(
        "*", posexplode("records").alias("_place", "_record")
    )
    return exploded_df.select(
        *keep, (col("first_row") + col("_place")).alias("row_no"), "_record.*"
    )


def _add_split_offsets(splits_df: DataFrame) -> DataFrame:
    """Set each parsed split's ``first_row`` and ``n_bytes``. A file's first unreadable split represents the whole file."""
    preceding_window = (
        Window.partitionBy("uri")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_unreadable = col("outcome") == "unreadable"
    running_counts = F.sum(size("records")).over(preceding_window).alias(
        "_rows"
    ), count_if(is_unreadable).over(preceding_window).alias("_faults")
    with_counts_df = splits_df.join(
        broadcast_if_small(splits_df.select("uri", "start", *running_counts)),
        ["uri", "start"],
    )
    columns = {
        "first_row": col("first_row") + coalesce("_rows", lit(0)),
        "n_bytes": when(is_unreadable, col("file_bytes")).otherwise(
            col("end") - col("start")
        ),
        "reason": expr(
            "if(start > 0, concat(reason, ', counted from byte ', start), reason)"
        ),
    }
    return (
        with_counts_df.where("_faults = 0")
        .withColumns(columns)
        .drop("start", "end", "_rows", "_faults")
    )


def _read_file(
    content: bytes | None, all_columns: bool, record_type: pa.DataType
) -> dict[str, object]:
    if content is None:
        return {"outcome": "unreadable", "reason": "it has gone or may not be opened"}
    metadata = {"n_bytes": len(content)}
    try:
        rows = _rows(content)
        header = next(rows, None)
        if header is None:
            return metadata | {"outcome": "empty", "reason": "no header"}
        records = build_arrow_array(
            _iter_records(rows, header, all_columns), record_type, _RECORD_BATCH_SIZE
        )
    except (UnicodeDecodeError, csv.Error) as exc:
        return metadata | {"outcome": "unreadable", "reason": str(exc)}
    return metadata | {"outcome": "loaded", "header": header, "records": records}


def _iter_records(
    rows: Iterator[list[str]], header: list[str], all_columns: bool
) -> Iterator[Sequence[str]]:
    n_columns = len(header)
    # Short records are padded, and missing columns map to the last padding field.
    get_fields = itemgetter(
        *(
            header.index(name) if name in header else n_columns
            for name in ARTICLE_CSV_COLUMNS
        )
    )
    for row_no, row in enumerate(rows, 1):
        if len(row) > n_columns:
            raise csv.Error(
                f"record {row_no} has {len(row)} fields, the header {n_columns}"
            )
        yield (
            row if all_columns else get_fields(row + [""] * (n_columns + 1 - len(row)))
        )


def _rows(content: bytes) -> Iterator[list[str]]:
    # This first pass also validates the encoding, so decode errors take precedence over parse errors.
    n_lone_crs = sum(len(_LONE_CR.findall(text)) for text in _decode_chunks(content))
    buffers = (
        io.StringIO(_LONE_CR.sub(_CR_PLACEHOLDER, text), newline="")
        for text in _decode_chunks(content)
    )
    # Append a blank line as a sentinel. It parses as an empty row unless an unclosed quote consumes it.
    row: list[str] = []
    for row in csv.reader(
        itertools.chain(itertools.chain.from_iterable(buffers), ["\n"])
    ):
        if row:
            yield (
                [field.replace(_CR_PLACEHOLDER, "\r") for field in row]
                if n_lone_crs
                else row
            )
    if row:
        raise csv.Error("the file ends inside quotes")


def _decode_chunks(content: bytes) -> Iterator[str]:
    """Yield the decoded text in chunks of whole lines, skipping any byte order mark."""
    text_start = start = len(BOM_UTF8) if content.startswith(BOM_UTF8) else 0
    while start < len(content):
        end = content.find(b"\n", start + _DECODE_CHUNK_BYTES) + 1 or len(content)
        try:
            yield content[start:end].decode()
        except UnicodeDecodeError as exc:
            error_span = exc.start + start - text_start, exc.end + start - text_start
            raise UnicodeDecodeError(
                exc.encoding, content[text_start:end], *error_span, exc.reason
            ) from None
        start = end
