"""Writers for CSV and text files with exact file names, intended for end users and spreadsheets.

Spark's built-in writers generate their own file names, but a desk's folder needs names such as
``daily_news_2024-02-05.csv``. Lines are therefore formatted in the JVM and tasks write the files directly.

The output layout is set by the job and never depends on the row count: a desk's file is always a single
file, and a full store export is always a folder of ordered part files.
"""

import codecs
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from feedbrief.batches import small_batches
from feedbrief.functions.columns import ColumnOrName, or_empty
from feedbrief.functions.text import contains_any
from feedbrief.sources.folders import PART_FILE
from feedbrief.storage import (
    SharedPath,
    StagingFolder,
    replace_file_atomically,
    replace_file_if_unchanged,
    get_task_filesystem,
)
from feedbrief.workspace import materialize_as_table, get_shared_folder

ROWS_PER_PART = 100_000

_LINE_END = "\r\n"
_COPY_BUFFER_BYTES = 8 << 20


def build_relative_path(folder: ColumnOrName, file_name: ColumnOrName) -> Column:
    """Build a path relative to the output root. Names come from data and are escaped to prevent path traversal."""

    def escape_segment(name: Column) -> Column:
        name = replace(replace(name, lit("%"), lit("%25")), lit("/"), lit("%2F"))
        return when(name.isin("", ".", ".."), concat(lit("%"), name)).otherwise(name)

    folder_segments = when(
        length(folder) > 0, transform(split(folder, "/"), escape_segment)
    )
    return concat_ws("/", folder_segments, escape_segment(or_empty(file_name)))


def format_csv_line(fields: ColumnOrName) -> Column:
    """Format an array as a CSV record. Fields with a comma, quote or line break are quoted, with quotes doubled."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(contains_any(field, ['"', ",", "\r", "\n"]), quoted).otherwise(
            field
        )

    return concat(
        array_join(transform(fields, quote_if_needed), ",", null_replacement=""),
        lit(_LINE_END),
    )


def write_csv_files(
    rows: DataFrame,
    root: str,
    path: Column,
    order: str,
    fields: Mapping[str, ColumnOrName],
) -> int:
    """Write one CSV file per distinct ``path`` under ``root`` and return the number of files.

    Files are UTF-8 with a byte order mark and overwrite existing files. ``fields`` maps header names to values.
    ``order`` is the sort column within a file. A row with a null ``order`` is skipped, but its file is still
    written with at least the header. Lines are streamed from Spark's sort, so no file is buffered in memory.
    """
    return _sum_written_counts(
        _write_csv_lines(rows, root, path, order, fields), lit(1)
    )


def write_long_csv_files(
    rows: DataFrame,
    root: str,
    path: Column,
    order: str,
    fields: Mapping[str, ColumnOrName],
) -> int:
    """Write the same output as :func:`write_csv_files` for files too large to sort in a single task."""
    return write_large_files(
        rows,
        root,
        path,
        order,
        format_csv_line(array(*fields.values())),
        _encode_csv_header(fields),
    )


def write_large_files(
    rows: DataFrame,
    root: str,
    path: Column,
    order: str,
    text: Column,
    start: bytes = b"",
) -> int:
    """Write one file per ``path``: the ``start`` bytes, then ``text`` sorted by ``order``. Return the file count.

    Rows are range-partitioned, sorted and written in parallel as part files in the shared folder. The final
    task for each file only has to concatenate its parts.
    """
    root_uri = str(SharedPath(rows.sparkSession, root))
    with _stage_parts(rows, path, order, text, start) as (parts_by_path, read_parts):

        @arrow_udf("long")
        def concat_parts(paths: pa.Array, parts: pa.Array) -> pa.Array:
            for relative_path, part_names in zip(paths.to_pylist(), parts.to_pylist()):
                replace_file_atomically(
                    *get_task_filesystem(f"{root_uri}/{relative_path}"),
                    read_parts(part_names),
                )
            return pa.repeat(1, len(paths))

        return _sum_written_counts(
            parts_by_path, concat_parts.asNondeterministic()("path", "parts")
        )


def update_long_files(
    files: DataFrame,
    rows: DataFrame,
    root: str,
    path: Column,
    order: str,
    text: Column,
    start: bytes = b"",
) -> DataFrame:
    """Like :func:`write_large_files`, with optimistic concurrency control for files that users may also edit.

    Each row of ``files`` holds the ``version`` that was read. The result adds ``fault`` and ``reason`` columns,
    both null on success. A file that was modified since it was read ('changed') or cannot be written
    ('unwritable') is left untouched and does not block the other files.
    """
    root_uri = str(SharedPath(rows.sparkSession, root))
    with _stage_parts(rows, path, order, text, start) as (parts_by_path, read_parts):

        def update_file(
            relative_path: str, part_names: list[str], version: str
        ) -> tuple[str, str] | None:
            try:
                replaced = replace_file_if_unchanged(
                    *get_task_filesystem(f"{root_uri}/{relative_path}"),
                    read_parts(part_names),
                    version,
                )
            except OSError as exc:
                return "unwritable", str(exc)
            return (
                None
                if replaced
                else ("changed", "it was changed after it had been read")
            )

        @arrow_udf("fault string, reason string")
        def concat_parts(
            paths: pa.Array, parts: pa.Array, versions: pa.Array
        ) -> pa.Array:
            errors = map(
                update_file, paths.to_pylist(), parts.to_pylist(), versions.to_pylist()
            )
            return pa.array(
                errors, pa.struct({"fault": pa.string(), "reason": pa.string()})
            )

        pending_files = parts_by_path.join(files.withColumn("path", path), "path")
        results = pending_files.withColumn(
            "_result", concat_parts.asNondeterministic()("path", "parts", "version")
        )
        with small_batches(rows.sparkSession):
            return materialize_as_table(
                results.select(*files.columns, "_result.*"), "updated-files"
            )


def write_csv_parts(
    rows: DataFrame,
    root: str,
    path: Column,
    row_no: str,
    fields: Mapping[str, ColumnOrName],
    rows_per_part: int = ROWS_PER_PART,
) -> int:
    """Write one folder of CSV part files per distinct ``path`` under ``root`` and return the number of exports.

    ``row_no`` is the 1-based row number within an export. Each part is a complete CSV file written by a single
    task, and part names sort in row order. Stale parts from a larger previous export are truncated to the header.
    """
    root_uri = str(SharedPath(rows.sparkSession, root))
    header = _encode_csv_header(fields)

    @arrow_udf("long")
    def truncate_stale_parts(export_paths: pa.Array, parts: pa.Array) -> pa.Array:
        for export_path, current_parts in zip(
            export_paths.to_pylist(), map(set, parts.to_pylist())
        ):
            filesystem, folder = get_task_filesystem(f"{root_uri}/{export_path}")
            for file_info in filesystem.get_file_info(arrow_fs.FileSelector(folder)):
                if (
                    _is_part_file(file_info.base_name)
                    and file_info.base_name not in current_parts
                ):
                    replace_file_atomically(filesystem, file_info.path, [header])
        return pa.repeat(1, len(export_paths))

    first_row_no = coalesce(
        col(row_no) - pmod(col(row_no) - 1, lit(rows_per_part)), lit(1)
    ).cast("long")
    written_parts = _write_csv_lines(
        rows,
        root,
        concat_ws("/", path, format_string(PART_FILE, first_row_no)),
        row_no,
        fields,
    )
    exports = written_parts.groupBy(
        regexp_replace("path", "/[^/]*$", "").alias("export")
    )
    exports = exports.agg(collect_list(substring_index("path", "/", -1)).alias("parts"))
    return _sum_written_counts(
        exports, truncate_stale_parts.asNondeterministic()("export", "parts")
    )


def write_text_files(df: DataFrame, root: str, path: Column, text: str) -> int:
    """Write each row's ``text`` to a UTF-8 file at its ``path`` and return the number of files."""
    root_uri = str(SharedPath(df.sparkSession, root))

    @arrow_udf("long")
    def write_text(paths: pa.Array, contents: pa.Array) -> pa.Array:
        for relative_path, content in zip(paths.to_pylist(), contents.to_pylist()):
            replace_file_atomically(
                *get_task_filesystem(f"{root_uri}/{relative_path}"), [content]
            )
        return pa.repeat(1, len(paths))

    return _sum_written_counts(
        df, write_text.asNondeterministic()(path, col(text).cast("binary"))
    )


def _sum_written_counts(rows: DataFrame, n_written: Column) -> int:
    with small_batches(rows.sparkSession):
        return rows.select(n_written.alias("n")).agg(F.sum("n")).first()[0] or 0


def _write_csv_lines(
    rows: DataFrame,
    root: str,
    path: Column,
    order: str,
    fields: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Return a DataFrame with the ``path`` of each CSV file. The files are written when it is evaluated."""
    root_uri = str(SharedPath(rows.sparkSession, root))
    header = _encode_csv_header(fields)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for relative_path, lines in _group_lines_by_path(batches):
            replace_file_atomically(
                *get_task_filesystem(f"{root_uri}/{relative_path}"),
                chain([header], lines),
            )
            yield pa.record_batch({"path": [relative_path]})

    line = when(isnotnull(order), format_csv_line(array(*fields.values()))).cast(
        "binary"
    )
    lines = rows.select(
        path.alias("path"), col(order).alias("order"), line.alias("line")
    )
    sorted_lines = lines.repartition("path").sortWithinPartitions("path", "order")
    return sorted_lines.drop("order").mapInArrow(write_partition, "path string")


@contextmanager
def _stage_parts(
    rows: DataFrame, path: Column, order: str, text: Column, start: bytes
) -> Iterator[tuple[DataFrame, Callable[[list[str]], Iterator[bytes]]]]:
    """Yield a DataFrame of ordered ``parts`` per ``path`` and a function that streams a file's bytes from its parts.

    The parts are written to a staging folder when the DataFrame is evaluated, and discarded on exit.
    """
    spark = rows.sparkSession
    staging_folder = StagingFolder(spark, f"{get_shared_folder(spark)}/feedbrief")
    staging_uri = str(staging_folder)

    def read_parts(part_names: list[str]) -> Iterator[bytes]:
        filesystem, folder = get_task_filesystem(staging_uri)
        yield start
        for part_name in part_names:
            with filesystem.open_input_file(f"{folder}/{part_name}") as stream:
                while chunk := stream.read(_COPY_BUFFER_BYTES):
                    yield chunk

    # The part lists are tiny, so without an explicit partition count a single task would concatenate every file.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written_parts = _write_range_parts(
        rows, staging_uri, path, order, text
    ).repartition(n_partitions, "path")
    parts_by_path = written_parts.groupBy("path").agg(
        sort_array(collect_list(struct("range", "part")))["part"].alias("parts")
    )
    try:
        yield parts_by_path, read_parts
    finally:
        staging_folder.discard()


def _write_range_parts(
    rows: DataFrame, folder_uri: str, path: Column, order: str, text: Column
) -> DataFrame:
    """Return one row per part file, with its target ``path``, ``part`` name and ``range`` partition ID.

    ``range`` increases with ``order``. The parts are written when the DataFrame is evaluated. Each task attempt
    generates unique part names, so output from a failed attempt is never read.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for relative_path, lines in _group_lines_by_path(batches):
            part_name = uuid.uuid4().hex
            replace_file_atomically(
                *get_task_filesystem(f"{folder_uri}/{part_name}"), lines
            )
            yield pa.record_batch({"path": [relative_path], "part": [part_name]})

    sorted_rows = (
        rows.withColumn("_path", path)
        .repartitionByRange("_path", order)
        .sortWithinPartitions("_path", order)
    )
    lines = sorted_rows.select(
        "_path", when(isnotnull(order), text).cast("binary").alias("line")
    )
    return lines.mapInArrow(write_partition, "path string, part string").withColumn(
        "range", spark_partition_id()
    )


def _group_lines_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    pairs = (
        pair
        for batch in batches
        for pair in zip(*(column.to_numpy(False) for column in batch.columns))
    )
    for relative_path, group in groupby(pairs, itemgetter(0)):
        yield relative_path, (line for _, line in group if line)


def _encode_csv_header(fields: Iterable[str]) -> bytes:
    return codecs.BOM_UTF8 + (",".join(fields) + _LINE_END).encode()


def _is_part_file(name: str) -> bool:
    digits = "".join(filter(str.isdecimal, name))
    return bool(digits) and name == PART_FILE % int(digits)
