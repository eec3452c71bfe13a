"""File listings as DataFrames with ``file_id``, ``folder``, ``file_name`` and ``modified_at`` columns.

A filesystem listing also has each file's ``uri`` and ``file_bytes``, while a Parquet archive of the files
has their ``content`` instead. Jobs accept either form.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedbrief.batches import BATCH_BYTES
from feedbrief.operators.frames import union_all
from feedbrief.schemas import BINARY, BOOLEAN, LONG, STRING, select_fields, build_schema
from feedbrief.storage import (
    FILE_OPEN_ERRORS,
    SharedPath,
    get_file_version,
    get_task_filesystem,
)
from feedbrief.workspace import materialize

# A multipart export is a folder ``<name>.csv`` of part files, each named after its first row number.
PART_FILE = "rows-%012d.csv"

# Jobs store their internal tables in this folder, next to their files.
STATUS_FOLDER = "_status"

# Capture groups: folder, file name, first row number of a part file.
_RELATIVE_PATH_PATTERN = (
    r"(?s)\A(?:(.*?)/)??([^/]+?)(?:(?<=\.csv)/rows-(\d{12})\.csv)?\z"
)
# Internal paths excluded from listings: the status folder, temp files of in-progress writes, and Hadoop checksums.
_INTERNAL_PATH_PATTERN = (
    rf"(?:\A|/)(?:{STATUS_FOLDER}|\.[0-9a-f]{{32}}\.tmp|\.[^/]+\.crc)\z"
)
_LISTING_SCHEMA = build_schema(
    path=STRING, is_file=BOOLEAN, modified=LONG, file_bytes=LONG
)
_FILE_STATUS_SCHEMA = build_schema(
    select_fields(_LISTING_SCHEMA, "is_file", "file_bytes"), version=STRING
)
_ENTRIES_PER_TASK = 1000


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """List a folder's direct children with ``path``, ``is_file``, ``modified`` (microseconds) and ``file_bytes``."""
    folder = SharedPath(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"There is no folder {root}.")
    return _children(
        spark.range(1, numPartitions=1).select(lit("").alias("path")), str(folder)
    )


def scan_folders(
    spark: SparkSession, root: str, entries_df: DataFrame | None = None
) -> DataFrame:
    """Recursively list the files under ``root``, or under ``entries_df``, a subset of its :func:`list_folder` result.

    ``folder`` is relative to the root, and '' for the root itself. Tasks traverse the tree breadth-first, so the
    work is distributed regardless of how folders are nested. Spark's ``binaryFile`` source is unsuitable: it skips
    zero-byte files and names that start with '_'.

    The parts of a multipart export are listed under the export's name, each with its ``first_row``.
    """
    entries_df = list_folder(spark, root) if entries_df is None else entries_df
    root_uri = str(SharedPath(spark, root))
    level_dfs = [entries_df]
    n_files = 0
    while True:
        n_level_files, n_folders = (
            level_dfs[-1]
            .selectExpr("count_if(is_file)", "count_if(NOT is_file)")
            .first()
        )
        n_files += n_level_files
        if not n_folders:
            break
        level_dfs.append(
            _children(
                _repartition_by_path(level_dfs[-1].where("NOT is_file"), n_folders),
                root_uri,
            )
        )
    parent, file_name, first_row = (
        regexp_extract("path", _RELATIVE_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return _repartition_by_path(union_all(*level_dfs).where("is_file"), n_files).select(
        xxhash64(parent, file_name).alias("file_id"),
        parent.alias("folder"),
        file_name.alias("file_name"),
        timestamp_micros("modified").alias("modified_at"),
        concat(lit(f"{root_uri}/"), "path").alias("uri"),
        "file_bytes",
        coalesce(first_row.try_cast("long"), lit(1)).alias("first_row"),
    )


def find_files(df: DataFrame, root: str, path: Column) -> DataFrame:
    """Look up each row's ``path`` and add ``uri``, ``is_file`` (null if not found), ``file_bytes`` and ``version``.

    Nothing under ``root`` is listed, so the cost does not depend on the other files in a folder. An inaccessible
    path is reported as a file, and fails when it is opened.
    """
    arrow_type = to_arrow_type(_FILE_STATUS_SCHEMA)
    spark = df.sparkSession

    def get_file_status(uri: str) -> tuple[bool | None, int | None, str]:
        filesystem, file_path = get_task_filesystem(uri)
        try:
            info = filesystem.get_file_info(file_path)
        except FILE_OPEN_ERRORS:
            return True, 0, ""
        return (
            None if info.type == arrow_fs.FileType.NotFound else info.is_file,
            info.size,
            get_file_version(info),
        )

    @arrow_udf(_FILE_STATUS_SCHEMA)
    def get_file_statuses(uris: pa.Array) -> pa.Array:
        return pa.array(map(get_file_status, uris.to_pylist()), arrow_type)

    with_uri_df = df.withColumn("uri", concat(lit(f"{SharedPath(spark, root)}/"), path))
    with_status_df = with_uri_df.repartition(
        spark.sparkContext.defaultParallelism, "uri"
    ).withColumn("_found", get_file_statuses("uri"))
    return with_status_df.select(*with_uri_df.columns, "_found.*")


def with_content(files_df: DataFrame) -> DataFrame:
    """Read the listed files and add their ``content``. An archive already has it and is returned unchanged."""
    if "content" in files_df.columns:
        return files_df
    return parse_content(
        files_df,
        lambda content: [pa.array([content], pa.binary())],
        build_schema(content=BINARY),
    )


def parse_content(
    files_df: DataFrame,
    parse_fn: Callable[[bytes | None], Sequence[pa.Array]],
    schema: StructType,
    read_fn: Callable[..., bytes] = pa.NativeFile.read,
    *read_arg_columns: str,
    tolerated: tuple[type[OSError], ...] = (),
) -> DataFrame:
    """Replace file content with the columns of ``schema``. ``parse_fn`` returns one single-element array per column.

    A listed file is read in full by default, or with ``read_fn(file, *values)`` using the row's ``read_arg_columns``.
    Its content is None if a ``tolerated`` error occurs. Each file is parsed on the worker that reads it.
    """
    passthrough_schema = files_df.drop("content").schema
    output_schema = build_schema(passthrough_schema, schema)

    def read_content(uri: str, *read_args: object) -> bytes | None:
        filesystem, path = get_task_filesystem(uri)
        with suppress(*tolerated), filesystem.open_input_file(path) as file:
            return read_fn(file, *read_args)
        return None

    def iter_contents(batch: pa.RecordBatch) -> Iterator[bytes | None]:
        if "content" in batch.schema.names:
            return (content.as_py() for content in batch["content"])
        return (
            read_content(*row.values())
            for row in batch.select(["uri", *read_arg_columns]).to_pylist()
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Process one file at a time to bound memory: a small batch of URIs can refer to gigabytes of content.
        for batch in batches:
            buffer, n_bytes = [], 0
            for end, arrays in enumerate(map(parse_fn, iter_contents(batch)), 1):
                buffer.append(arrays)
                n_bytes += sum(array.get_total_buffer_size() for array in arrays)
                if (
                    n_bytes >= BATCH_BYTES
                    or len(buffer) == _ENTRIES_PER_TASK
                    or end == batch.num_rows
                ):
                    passthrough_batch = batch.select(passthrough_schema.names).take(
                        list(range(end - len(buffer), end))
                    )
                    yield pa.record_batch(
                        [
                            *passthrough_batch.columns,
                            *map(pa.concat_arrays, zip(*buffer)),
                        ],
                        output_schema.names,
                    )
                    buffer, n_bytes = [], 0

    return files_df.mapInArrow(parse_batches, output_schema)


def _children(folders_df: DataFrame, root_uri: str) -> DataFrame:
    arrow_type = to_arrow_type(_LISTING_SCHEMA)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = get_task_filesystem(root_uri)
        parents = (
            f"{base_path}/{path}".rstrip("/")
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        children = (
            (
                info.path.removeprefix(f"{base_path}/"),
                info.is_file,
                (info.mtime_ns or 0) // 1000,
                info.size,
            )
            for parent in parents
            for info in filesystem.get_file_info(
                arrow_fs.FileSelector(parent, allow_not_found=True)
            )
            if info.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory)
        )
        for entries in batched(children, _ENTRIES_PER_TASK):
            yield pa.RecordBatch.from_struct_array(pa.array(entries, arrow_type))

    return materialize(
        folders_df.mapInArrow(list_children, _LISTING_SCHEMA).where(
            ~col("path").rlike(_INTERNAL_PATH_PATTERN)
        )
    )


def _repartition_by_path(entries_df: DataFrame, n_entries: int) -> DataFrame:
    parallelism = entries_df.sparkSession.sparkContext.defaultParallelism
    return entries_df.repartition(
        max(1, min(n_entries, parallelism), math.ceil(n_entries / _ENTRIES_PER_TASK)),
        "path",
    )
