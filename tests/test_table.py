"""Tests for partitioned tables: which files an update rewrites, and recovery from a crash during a write."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, upper

from feedbrief.schemas import LONG, STRING, build_schema
from feedbrief.sinks.table import PartitionedTable, write_table
from feedbrief.storage import Journal, SharedPath
from feedbrief.workspace import (
    LoopState,
    materialize_as_table,
    get_shared_folder,
    transient_tables,
)
from tests.support import SimulatedCrash, column, create_df

SCHEMA = build_schema(key=STRING, value=STRING, day=LONG)


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    seeded_table.overwrite(
        create_df(
            spark, SCHEMA, [("a", "old a", 1), ("b", "old b", 1), ("c", "old c", 2)]
        )
    )
    return seeded_table


@pytest.fixture
def batch(spark):
    return create_df(spark, SCHEMA, [("a", "new a", 1), ("d", "new d", 3)])


def list_table_files(table: PartitionedTable, pattern: str = "**/*") -> set[Path]:
    return set(Path(table.path).glob(pattern))


def test_upsert_rewrites_only_affected_partitions(spark, table, batch):
    unaffected_files = list_table_files(table, "day=2/*"), table.files(2)
    assert table.upsert(batch, ["key"]) == [1, 3]
    assert column(spark.read.parquet(table.path), "value") == [
        "new a",
        "new d",
        "old b",
        "old c",
    ]
    assert (list_table_files(table, "day=2/*"), table.files(2)) == unaffected_files
    assert not list_table_files(table, "_staged/*")


def test_upsert_of_empty_batch_writes_nothing(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    assert table.upsert(create_df(spark, SCHEMA, []), ["key"]) == []
    assert table.read().count() == 0
    assert not Path(table.path).exists()


def test_crash_during_partition_overwrite_loses_no_data(
    spark, table, batch, monkeypatch
):
    def delete_partition_and_crash(self, df):
        shutil.rmtree(Path(self.path) / "day=1")
        raise SimulatedCrash

    table.add(create_df(spark, SCHEMA, [("a", "a in a second file", 1)]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "_write", delete_partition_and_crash)
        table.upsert(batch, ["key"])
    assert column(table.read(), "value") == ["new a", "new d", "old b", "old c"]

    table.upsert(create_df(spark, SCHEMA, [("b", "new b", 1)]), ["key"])
    expected = ["new a", "new b", "new d", "old c"]
    assert (
        column(spark.read.parquet(table.path), "value")
        == column(table.read(), "value")
        == expected
    )


def test_crash_before_staging_completes_leaves_table_unchanged(
    table, batch, monkeypatch
):
    def crash_on_create(self, text=""):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("feedbrief.storage.SharedPath.create", crash_on_create)
        table.upsert(batch, ["key"])
    assert column(table.read(), "value") == ["old a", "old b", "old c"]


def test_rewrite_can_empty_a_partition(table):
    table.rewrite([1, 2], lambda df: df.filter("key = 'a'"))
    assert column(table.read(), "value") == ["old a"]
    assert table.partitions_of(table.read()) == [1]


def read_data_files(table: PartitionedTable) -> dict[str, bytes]:
    return {
        str(file.relative_to(table.path)): file.read_bytes()
        for file in list_table_files(table, "day=*/*.parquet")
    }


def test_replace_rows_rewrites_only_affected_file_in_one_write(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path / "a table %41"), SCHEMA, "day")
    write_calls = []
    for keys in ("ab", "cd", "e"):
        table.add(create_df(spark, SCHEMA, [(key, f"old {key}", 1) for key in keys]))
    files_before = read_data_files(table)
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: write_calls.append(write_parquet(writer, path)),
    )

    stale_df = table.locate([1]).filter("key = 'c'")
    (file_name,) = table.replace_rows(
        stale_df, stale_df.withColumn("value", lit("new c"))
    )
    assert len(write_calls) == 1 and {
        file for file, _ in files_before.items() ^ read_data_files(table).items()
    } == {file_name}
    assert table.replace_rows(table.locate([1]).filter("key = 'x'")) == []
    assert len(table.replace_rows(table.locate([1]).filter("key IN ('a', 'e')"))) == 2
    assert column(spark.read.parquet(table.path), "value") == [
        "new c",
        "old b",
        "old d",
    ]
    assert table.files(1).keys() == files_before.keys() and not list_table_files(
        table, "_staged/*"
    )


def test_crash_between_file_replacements_loses_no_data(
    spark, table, batch, monkeypatch
):
    move_onto = SharedPath.move_onto

    def crash_on_second_partition(staged, target):
        if "day=2" not in str(target):
            return move_onto(staged, target)
        Path(str(target).removeprefix("file:")).unlink()
        raise SimulatedCrash

    stale_df = table.locate([1, 2]).filter("key != 'b'")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SharedPath, "move_onto", crash_on_second_partition)
        table.replace_rows(stale_df, stale_df.withColumn("value", upper("key")))
    assert column(table.read(), "value") == ["A", "C", "old b"] and column(
        table.read([2]), "value"
    ) == ["C"]
    table.add(batch.filter("day = 3"))
    assert column(spark.read.parquet(table.path), "value") == [
        "A",
        "C",
        "new d",
        "old b",
    ]


@pytest.mark.parametrize("n_moved", [0, 1, 2])
def test_replace_rows_with_additions_is_atomic(
    spark, table, batch, monkeypatch, n_moved
):
    move_onto, move_calls = SharedPath.move_onto, []

    def crash_after_n_moves(staged, target):
        if len(move_calls) == n_moved:
            raise SimulatedCrash
        move_calls.append(move_onto(staged, target))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SharedPath, "move_onto", crash_after_n_moves)
        table.replace_rows(table.locate([1]).filter("key = 'a'"), additions=batch)
    expected = ["new a", "new d", "old b", "old c"]
    assert column(table.read(), "value") == expected
    assert table.partitions() == [1, 2, 3] and column(table.read([3]), "value") == [
        "new d"
    ]
    assert (
        column(table.locate([1, 2, 3]), "value")
        == column(spark.read.parquet(table.path), "value")
        == expected
    )


def test_upsert_writes_rows_once(spark, table, batch, monkeypatch):
    file_names = table.files(1).keys()
    write_parquet = DataFrameWriter.parquet
    write_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: write_calls.append(write_parquet(writer, path)),
    )
    table.upsert(batch, ["key"])
    assert len(write_calls) == 1 and table.files(1).keys() == file_names


def test_rewrite_compacts_replaces_and_empties_partitions_in_one_call(
    spark, table, batch
):
    table.add(batch)
    table.rewrite(
        [1, 2, 3],
        lambda df: df.filter("key != 'c'").withColumn("value", upper("value")),
    )
    assert column(spark.read.parquet(table.path), "value") == [
        "NEW A",
        "NEW D",
        "OLD A",
        "OLD B",
    ]
    assert [len(table.files(day)) for day in (1, 2, 3)] == [1, 1, 1]


@pytest.mark.parametrize("n_moved", [0, 1])
def test_upsert_recovers_previous_upsert_interrupted_between_file_moves(
    spark, table, batch, monkeypatch, n_moved
):
    move_onto, move_calls = SharedPath.move_onto, []

    def crash_after_n_moves(staged, target):
        if len(move_calls) == n_moved:
            raise SimulatedCrash
        move_calls.append(move_onto(staged, target))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SharedPath, "move_onto", crash_after_n_moves)
        table.upsert(batch, ["key"])
    assert column(table.read(), "value") == ["new a", "new d", "old b", "old c"]
    table.upsert(
        create_df(spark, SCHEMA, [("b", "new b", 1), ("e", "new e", 3)]), ["key"]
    )
    assert column(spark.read.parquet(table.path), "value") == [
        "new a",
        "new b",
        "new d",
        "new e",
        "old c",
    ]


def test_emptied_files_share_one_write_and_remain_readable(spark, table, monkeypatch):
    file_names = [*table.files(1), *table.files(2)]
    write_parquet = DataFrameWriter.parquet
    write_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: write_calls.append(write_parquet(writer, path)),
    )
    table.rewrite_files(file_names, lambda df: df.filter("key = 'x'"))
    assert len(write_calls) == 2 and sorted(read_data_files(table)) == sorted(
        file_names
    )
    assert spark.read.parquet(table.path).count() == 0


def test_journal_returns_latest_state(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.read() == {}
    for number in range(20):
        journal.write(number=number)
        assert journal.read() == {"number": number}


def test_loop_state_retains_only_latest_iteration(spark):
    state = LoopState("test")
    first_df = state.advance(spark.range(3))
    second_df = state.advance(first_df.selectExpr("id + 1 AS id"))
    assert (
        column(second_df, "id") == [1, 2, 3]
        and not SharedPath(spark, first_df.inputFiles()[0]).exists()
    )


def test_scope_exit_deletes_its_transient_tables_and_preserves_loop_state(spark):
    def table_exists(df):
        return SharedPath(spark, df.inputFiles()[0]).exists()

    with transient_tables(spark):
        outer_df = materialize_as_table(spark.range(3), "test")
        with pytest.raises(SimulatedCrash), transient_tables(spark):
            inner_df = materialize_as_table(outer_df, "test")
            raise SimulatedCrash
        assert table_exists(outer_df) and not table_exists(inner_df)
        result_df = LoopState("test").advance(materialize_as_table(outer_df, "test"))
    assert not table_exists(outer_df) and column(
        materialize_as_table(result_df, "test"), "id"
    ) == [0, 1, 2]


def test_add_missing_inserts_new_keys_without_modifying_existing_files(table, batch):
    files_before = read_data_files(table)
    for _ in range(2):
        table.add_missing(batch, ["key"])
    assert column(table.read(), "value") == ["new d", "old a", "old b", "old c"]
    assert files_before.items() < read_data_files(table).items()


def test_append_increments_partition_number(table, batch):
    assert table.append(batch) == 3
    assert column(table.read([3]), "value") == ["new a", "new d"]


def test_write_table_overwrites_only_previous_version_of_same_table(
    spark, table, batch, tmp_path
):
    path = str(tmp_path / "result")
    write_table(spark.range(5), path)
    assert write_table(spark.range(2), path).count() == 2
    for existing_path in (path, table.path, str(tmp_path)):
        with pytest.raises(FileExistsError):
            write_table(batch, existing_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
