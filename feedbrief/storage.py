"""Direct file system access for operations that Spark's readers and writers do not support."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from hashlib import file_digest
from typing import NamedTuple

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Non-retryable per-file errors: a retried task would fail the same way.
FILE_OPEN_ERRORS = (FileNotFoundError, PermissionError)


class FileStatus(NamedTuple):
    n_bytes: int
    modified_millis: int


class SharedPath:
    """A path resolved through Spark's Hadoop file system, for driver-side marker files and listings."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every cluster node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def files(self, pattern: str) -> dict[str, FileStatus]:
        """Return the status of each file matching a glob pattern, keyed by its path relative to this folder."""
        depth = pattern.count("/") + 1
        glob = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self)) + f"/{pattern}"
        statuses = (
            self._files.globStatus(self._spark._jvm.org.apache.hadoop.fs.Path(glob))
            or []
        )
        names = (
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )
        return {
            name: FileStatus(status.getLen(), status.getModificationTime())
            for name, status in zip(names, statuses)
        }

    def n_bytes(self) -> int:
        """Return the total size in bytes of everything under this folder, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def copy_to(self, target: "SharedPath") -> None:
        """Copy this small file or folder to a path that does not exist yet."""
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        if not copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            False,
            self._files.getConf(),
        ):
            raise OSError(f"Could not create {target}.")

    def move_onto(self, target: "SharedPath") -> None:
        """Move this file to ``target``, overwriting any existing file."""
        self._files.mkdirs(target._path.getParent())
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(
            self._files.makeQualified(self._path),
            self._files.makeQualified(target._path),
            options,
        )

    def read_text(self) -> str:
        """Return the file's content, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Atomically create a new small file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"Could not create {self}.")


class StagingFolder(SharedPath):
    """A new, uniquely named folder. The library only ever deletes these folders and its own temporary files."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def discard(self, first: str | None = None) -> None:
        """Delete the folder, starting with the commit marker named by ``first``, if given."""
        if first is not None:
            self._files.delete(self._path.suffix(f"/{first}"), False)
        self._files.delete(self._path, True)


@dataclass(frozen=True)
class Journal:
    """Small job state persisted between runs as numbered JSON files. The latest file wins; single writer only."""

    spark: SparkSession
    path: str

    def read(self) -> dict:
        """Return the last committed state, or an empty dict if there is none."""
        return json.loads(self._entry(self._length() - 1).read_text() or "{}")

    def write(self, **state: object) -> None:
        self._entry(self._length()).create(json.dumps(state, default=str))

    def _length(self) -> int:
        """Count the entries by exponential search, to avoid listing a long journal."""
        upper_bound = 0
        while self._entry(upper_bound).exists():
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound),
            True,
            (upper_bound + 1) // 2,
            key=lambda index: not self._entry(index).exists(),
        )

    def _entry(self, index: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{index}.json")


def get_task_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a :class:`SharedPath` URI to a PyArrow file system and path for use in a Python task."""
    scheme, _, remainder = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, path = remainder.removeprefix("//").partition("/")
    filesystem, base_path = arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return filesystem, f"{base_path.rstrip('/')}/{path}"


def get_file_version(info: arrow_fs.FileInfo) -> str:
    """Return a version tag from the file's size and modification time, or an empty string if it does not exist."""
    return (
        ""
        if info.type == arrow_fs.FileType.NotFound
        else f"{info.size} bytes of {info.mtime_ns}"
    )


def replace_file_atomically(
    files: arrow_fs.FileSystem, path: str, pieces: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file and move it into place.

    Readers never see a partial file, and the write is safe if a task fails or runs twice.
    """
    with _write_temp_file(files, path, pieces) as temp_path:
        files.move(temp_path, path)


def replace_file_if_unchanged(
    files: arrow_fs.FileSystem,
    path: str,
    pieces: Iterable[bytes],
    expected_version: str,
) -> bool:
    """Like :func:`replace_file_atomically`, but only if the file is still at ``expected_version``.

    The version is checked with :func:`get_file_version` just before the move. Returns whether the file now
    contains ``pieces``, which is also the case if an earlier attempt of the task already wrote them.
    """
    with _write_temp_file(files, path, pieces) as temp_path:
        if (
            get_file_version(current_info := files.get_file_info(path))
            != expected_version
        ):
            return current_info.is_file and _compute_sha256(
                files, path
            ) == _compute_sha256(files, temp_path)
        files.move(temp_path, path)
        return True


@contextmanager
def _write_temp_file(
    files: arrow_fs.FileSystem, path: str, pieces: Iterable[bytes]
) -> Iterator[str]:
    """Write ``pieces`` to a hidden temporary file next to ``path``, yield its path and clean it up on exit."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    files.create_dir(folder)
    try:
        with files.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for chunk in pieces:
                stream.write(chunk)
        yield temp_path
    finally:
        with suppress(OSError):
            files.delete_file(temp_path)


def _compute_sha256(files: arrow_fs.FileSystem, path: str) -> bytes:
    with files.open_input_file(path) as stream:
        return file_digest(stream, "sha256").digest()
