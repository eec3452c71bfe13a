"""Plain partitioned Parquet tables with incremental updates at partition or file level."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import md5

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    lit,
    replace,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from feedbrief.operators.frames import conform_to_schema, empty_frame, union_all
from feedbrief.operators.joins import broadcast_if_small
from feedbrief.schemas import LONG, STRING, build_schema
from feedbrief.storage import FileStatus, SharedPath, StagingFolder
from feedbrief.workspace import cached

Partition = date | int

# A row's physical location: its file path relative to the table root, and its row index in that file.
LOCATION_COLUMNS = [FILE, ROW] = ["_file", "_row"]

_STAGING_DIR = "_staged"
_READY_MARKER = "READY"
_PUBLISHED_MARKER = "PUBLISHED"
_NEW_FILES_DIR = "new"
_COMMITTER_FILES = ("_SUCCESS", "_temporary")


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table, partitioned by one date or integer column.

    Spark's partition overwrite deletes before it renames, so a crash in between would lose existing
    rows. Updates that depend on existing rows are therefore written to a staging directory and marked
    ready first. If the overwrite is then interrupted, :meth:`read` serves the staged rows, and the
    next update completes the commit. The same recovery applies to staged files that are moved into place,
    which avoids writing rows twice. A partition is overwritten only when its file count shrinks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the others. A new table reads as empty."""
        existing_partitions = (
            None if partitions is None else sorted({*partitions} & {*self._stored()})
        )
        stages = self._interrupted()
        df = self._scan(self.path, existing_partitions, located=bool(stages))
        for stage in stages:
            is_stale = self._among(_read_commit_plan(stage)["replaced"]) | col(
                FILE
            ).isin(list(_get_pending_moves(stage).values()))
            df = df.filter(~is_stale).unionByName(
                self._scan(f"{stage}/rows", located=True)
            )
        return (df if partitions is None else df.filter(self._among(partitions))).drop(
            *LOCATION_COLUMNS
        )

    def locate(self, partitions: Sequence[Partition]) -> DataFrame:
        """Read the given partitions with :data:`LOCATION_COLUMNS`. Only the writer may call this."""
        self._finish_interrupted()
        return self._scan(
            self.path, sorted({*partitions} & {*self._stored()}), located=True
        )

    def files(self, partition: Partition) -> dict[str, FileStatus]:
        """List a partition's data files, keyed by path relative to the table root. Only the writer may call this."""
        self._finish_interrupted()
        return self._listed(partition)

    def read_files(self, file_names: Sequence[str]) -> DataFrame:
        """Read the given :meth:`files` with :data:`LOCATION_COLUMNS`."""
        return self._scan_paths(
            self.path, [f"{self.path}/{name}" for name in file_names], located=True
        )

    def n_bytes(self, partition: Partition) -> int:
        return SharedPath(
            self.spark, f"{self.path}/{self._folder(partition)}"
        ).n_bytes()

    def partitions(self) -> list[Partition]:
        """Return the sorted partitions that have been written, including empty ones."""
        plans = [_read_commit_plan(stage) for stage in self._interrupted()]
        replaced_partitions = (
            self._parsed(value) for plan in plans for value in plan["replaced"]
        )
        target_partitions = self.partitions_holding(
            [name for plan in plans for name in plan.get("moves", {}).values()]
        )
        return sorted({*self._stored(), *replaced_partitions, *target_partitions})

    def partitions_holding(self, file_names: Sequence[str]) -> list[Partition]:
        """Return the sorted partitions that contain the given :meth:`files`."""
        return sorted({self._partition_of(name) for name in file_names})

    def versions(self) -> dict[Partition, int]:
        """Return a fingerprint per partition that changes whenever its files do. Files are listed but not opened."""
        if not (
            partition_dirs := [
                f"{self.path}/{self._folder(partition)}" for partition in self._stored()
            ]
        ):
            return {}
        files_df = (
            self.spark.read.format("binaryFile")
            .option("basePath", self.path)
            .load(partition_dirs)
        )
        version = bit_xor(xxhash64("path", "length", "modificationTime"))
        return (
            dict(files_df.groupBy(self.partition).agg(version).collect())
            if self.partition in files_df.columns
            else {}
        )

    def add(self, df: DataFrame) -> None:
        """Append ``df`` to its partitions as new files, without reading or modifying existing files.

        This is not atomic: a crash can leave a partial write, so callers must skip existing rows or tolerate duplicates.
        """
        self._finish_interrupted()
        self._appending(df).parquet(self.path)

    def add_missing(self, batch_df: DataFrame, keys: Sequence[str]) -> None:
        """:meth:`add` only rows whose ``keys`` are not yet in the batch's partitions, so replays are idempotent."""
        if self.partitions():
            batch_df = batch_df.join(
                self.read(self.partitions_of(batch_df)), list(keys), "left_anti"
            )
        self.add(batch_df)

    def count_writes(self, partition: Partition) -> int:
        """Count the writes that produced a partition's files, using the write ID that Spark puts in file names."""
        file_names = SharedPath(
            self.spark, f"{self.path}/{self._folder(partition)}"
        ).child_names()
        return len(
            {name.split("-")[2] for name in file_names if name.startswith("part-")}
        )

    def empty_out(self, partitions: Sequence[Partition]) -> None:
        """Truncate the given partitions, skipping any that do not exist."""
        for partition in sorted({*partitions} & {*self.partitions()}):
            self.overwrite_partition(partition, empty_frame(self.spark, self.schema))

    def overwrite(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from this table.

        Rows that are already ``clustered`` by partition are written without another shuffle.
        """
        self._finish_interrupted()
        self._write(df, clustered)

    def overwrite_partition(self, partition: Partition, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, which must not be derived from that partition."""
        self._finish_interrupted()
        self._write_partition(partition, df)

    def append(self, df: DataFrame) -> int:
        """Write ``df`` as the next partition of a table whose partitions are numbered sequentially from 1."""
        next_partition = 1 + max(self.partitions(), default=0)
        self.overwrite_partition(next_partition, df)
        return next_partition

    def merge(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> list[Partition]:
        """Replace the partitions present in ``batch_df`` with ``merge_fn(existing_df, batch_df)``.

        ``merge_fn`` must leave at least one row in each of them. The batch is evaluated more than once, so
        cache it if it is expensive. Returns the affected partitions; an empty batch writes nothing.
        """
        affected_partitions = self.partitions_of(batch_df)
        if not affected_partitions:
            return []
        if {*affected_partitions} & {*self.partitions()}:
            self.rewrite(
                affected_partitions, lambda existing_df: merge_fn(existing_df, batch_df)
            )
        else:
            self.overwrite(merge_fn(empty_frame(self.spark, self.schema), batch_df))
        return affected_partitions

    def upsert(self, batch_df: DataFrame, keys: Sequence[str]) -> list[Partition]:
        """Insert the batch's rows, replacing any existing rows with the same ``keys``."""

        def apply_upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
                conform_to_schema(updates_df, self.schema)
            )

        return self.merge(batch_df, apply_upsert)

    def rewrite(
        self,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions' rows with ``transform(existing_df)``, which may leave a partition empty."""
        if partitions:
            self._finish_interrupted()
            self._replace(partitions, transform(self.read(partitions)))

    def replace_rows(
        self,
        stale_df: DataFrame,
        replacements_df: DataFrame | None = None,
        additions: DataFrame | None = None,
    ) -> list[str]:
        """Delete rows by location and return the affected files. Each is rewritten once; no other file is opened.

        Each row of ``replacements_df`` goes to the affected file named in its :data:`FILE` column, and ``additions``
        go to new files. The whole operation is atomic.
        """
        with cached(stale_df.select(*LOCATION_COLUMNS)) as locations_df:

            def replace_stale_rows(existing_df: DataFrame) -> DataFrame:
                retained_df = existing_df.join(
                    broadcast_if_small(locations_df), LOCATION_COLUMNS, "left_anti"
                )
                return (
                    retained_df
                    if replacements_df is None
                    else union_all(retained_df, replacements_df)
                )

            file_names = collect_file_names(locations_df)
            self.rewrite_files(file_names, replace_stale_rows, additions)
        return file_names

    def rewrite_files(
        self,
        file_names: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        additions: DataFrame | None = None,
    ) -> None:
        """Rewrite the given :meth:`files` with ``transform(existing_df)``, and append ``additions`` as new files.

        ``transform`` receives rows with :data:`LOCATION_COLUMNS`. Each output row goes to the input file named in its
        :data:`FILE` column. Every row is written once: a file's new version is staged, then renamed over the old one.
        """
        if not file_names and additions is None:
            return
        self._finish_interrupted()
        stage = StagingFolder(self.spark, f"{self.path}/{_STAGING_DIR}")
        moves = (
            self._stage_versions(
                stage, file_names, transform(self.read_files(file_names))
            )
            if file_names
            else {}
        )
        if additions is not None:
            moves |= self._stage_additions(stage, additions)
        self._commit(stage, replaced=[], emptied=[], moves=moves)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the sorted distinct partition values in ``df``. There is one per directory, so collecting is safe."""
        return sorted(row[0] for row in df.select(self.partition).distinct().collect())

    def _stage_versions(
        self, stage: SharedPath, file_names: Sequence[str], df: DataFrame
    ) -> dict[str, str]:
        """Stage one replacement file per name, and return a mapping from staged path to target name."""
        names_by_hash = {md5(name.encode()).hexdigest(): name for name in file_names}
        writer = (
            df.select(*self.schema.names, F.md5(FILE).alias("swap"))
            .repartition("swap")
            .write
        )
        writer.option("maxRecordsPerFile", 0).partitionBy(
            "swap", self.partition
        ).parquet(f"{stage}/rows")
        empty_template_dir = None
        for name_hash, name in names_by_hash.items():
            if not (
                output_dir := stage / f"rows/swap={name_hash}/{name.partition('/')[0]}"
            ).exists():
                if empty_template_dir is None:
                    empty_frame(self.spark, self.schema).drop(
                        self.partition
                    ).write.parquet(str(empty_template_dir := output_dir))
                else:
                    empty_template_dir.copy_to(output_dir)
        staged_files = (stage / "rows").files("*/*/[!_.]*")
        return {
            path: names_by_hash[path.partition("/")[0].removeprefix("swap=")]
            for path in staged_files
        }

    def _stage_additions(self, stage: SharedPath, df: DataFrame) -> dict[str, str]:
        """Stage new files, and map each staged path to a target that keeps Spark's unique file name."""
        output_dir = stage / f"rows/swap={_NEW_FILES_DIR}"
        self._appending(df).parquet(str(output_dir))
        return {
            f"swap={_NEW_FILES_DIR}/{name}": name
            for name in output_dir.files("[!_.]*/[!_.]*")
        }

    def _appending(self, df: DataFrame) -> DataFrameWriter:
        rebalanced_df = conform_to_schema(df, self.schema).hint(
            "rebalance", self.partition
        )
        return rebalanced_df.write.mode("append").partitionBy(self.partition)

    def _replace(self, partitions: Sequence[Partition], df: DataFrame) -> None:
        """Rename staged files over each partition's existing files, or overwrite it if there are too few to do so."""
        stage = StagingFolder(self.spark, f"{self.path}/{_STAGING_DIR}")
        staged_by_partition: dict[Partition, dict[str, str]] = {
            partition: {} for partition in partitions
        }
        for path, name in self._stage_additions(stage, df).items():
            staged_by_partition.setdefault(self._partition_of(name), {})[path] = name
        moves, partitions_to_overwrite = {}, []
        for partition, staged_files in staged_by_partition.items():
            if staged_files and len(staged_files) >= len(
                existing_files := self._listed(partition)
            ):
                moves |= staged_files | dict(zip(staged_files, existing_files))
            else:
                partitions_to_overwrite.append(partition)
        empty_partitions = [
            partition
            for partition in partitions_to_overwrite
            if not staged_by_partition[partition]
        ]
        self._commit(
            stage,
            replaced=partitions_to_overwrite,
            emptied=empty_partitions,
            moves=moves,
        )

    def _commit(self, stage: StagingFolder, **plan: object) -> None:
        (stage / _READY_MARKER).create(json.dumps(plan, default=str))
        self._publish(stage)
        stage.discard(first=_READY_MARKER)

    def _publish(self, stage: SharedPath) -> None:
        for path, name in _get_pending_moves(stage).items():
            (stage / f"rows/{path}").move_onto(
                SharedPath(self.spark, f"{self.path}/{name}")
            )
        plan = _read_commit_plan(stage)
        if len(plan["replaced"]) > len(plan["emptied"]):
            self._write(self._scan(f"{stage}/rows"))
        for partition in plan["emptied"]:
            self._write_partition(partition, empty_frame(self.spark, self.schema))

    def _interrupted(self) -> list[SharedPath]:
        staging_root = SharedPath(self.spark, f"{self.path}/{_STAGING_DIR}")
        stages = [staging_root / name for name in staging_root.child_names()]
        return [
            stage
            for stage in stages
            if (stage / _READY_MARKER).exists()
            and not (stage / _PUBLISHED_MARKER).exists()
        ]

    def _finish_interrupted(self) -> None:
        for stage in self._interrupted():
            self._publish(stage)
            (stage / _PUBLISHED_MARKER).create()

    def _write(self, df: DataFrame, clustered: bool = False) -> None:
        df = conform_to_schema(df, self.schema)
        if not clustered:
            # Rebalancing coalesces a small partition into one file and splits a skewed one across many tasks.
            df = df.hint("rebalance", self.partition)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.partition).parquet(self.path)

    def _write_partition(self, partition: Partition | str, df: DataFrame) -> None:
        writer = (
            conform_to_schema(df, self.schema)
            .drop(self.partition)
            .write.mode("overwrite")
        )
        writer.parquet(f"{self.path}/{self._folder(partition)}")

    def _scan(
        self,
        path: str,
        partitions: Sequence[Partition] | None = None,
        located: bool = False,
    ) -> DataFrame:
        if partitions is None:
            return self._scan_paths(
                path, [path] if SharedPath(self.spark, path).exists() else [], located
            )
        return self._scan_paths(
            path,
            [f"{path}/{self._folder(partition)}" for partition in partitions],
            located,
        )

    def _scan_paths(
        self, base_path: str, paths: Sequence[str], located: bool
    ) -> DataFrame:
        if not paths:
            return empty_frame(
                self.spark,
                build_schema(
                    self.schema, **{FILE: STRING, ROW: LONG} if located else {}
                ),
            )
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*paths)
        )
        if not located:
            return df.select(*self.schema.names)
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        relative_path = concat(
            lit(self._folder("")),
            col(self.partition).cast("string"),
            lit("/"),
            file_name,
        )
        return df.select(
            *self.schema.names,
            relative_path.alias(FILE),
            col("_metadata.row_index").alias(ROW),
        )

    def _stored(self) -> list[Partition]:
        prefix = self._folder("")
        names = SharedPath(self.spark, self.path).child_names()
        return [
            self._parsed(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    def _listed(self, partition: Partition) -> dict[str, FileStatus]:
        return SharedPath(self.spark, self.path).files(
            f"{self._folder(partition)}/[!_.]*"
        )

    def _partition_of(self, file_name: str) -> Partition:
        return self._parsed(file_name.partition("/")[0].removeprefix(self._folder("")))

    def _parsed(self, value: str | int) -> Partition:
        return (
            date.fromisoformat(value)
            if isinstance(self.schema[self.partition].dataType, DateType)
            else int(value)
        )

    def _folder(self, partition: Partition | str) -> str:
        return f"{self.partition}={partition}"

    def _among(self, partitions: Sequence[Partition | str]) -> Column:
        return (
            col(self.partition)
            .cast("string")
            .isin([str(partition) for partition in partitions])
        )


def collect_file_names(located: DataFrame) -> list[str]:
    """Return the sorted distinct file names in the :data:`FILE` column of ``located``."""
    return sorted(name for (name,) in located.select(FILE).distinct().collect())


def _read_commit_plan(stage: SharedPath) -> dict:
    return json.loads((stage / _READY_MARKER).read_text())


def _get_pending_moves(stage: SharedPath) -> dict[str, str]:
    """Return a mapping from staged path to target name for the files that have not been moved yet."""
    return {
        path: name
        for path, name in _read_commit_plan(stage).get("moves", {}).items()
        if (stage / f"rows/{path}").exists()
    }


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a complete Parquet table and read it back.

    Overwrites earlier output with the same columns. Raises ``FileExistsError`` if the path contains
    anything else, so a mistyped argument cannot cause data loss.
    """
    spark = df.sparkSession
    existing_names = [
        name
        for name in SharedPath(spark, path).child_names()
        if not name.startswith(_COMMITTER_FILES)
    ]
    if existing_names:
        has_only_part_files = all(
            name.startswith("part-") and name.endswith(".parquet")
            for name in existing_names
        )
        if not has_only_part_files or set(spark.read.parquet(path).columns) != set(
            df.columns
        ):
            raise FileExistsError(
                f"{path} holds something other than an earlier version of this table."
            )
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
