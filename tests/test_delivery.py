"""Tests for desk delivery: pending days, custom columns and restart recovery."""

from datetime import date

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql.functions import explode, lit

from feedbrief.jobs import collect, deliver
from feedbrief.jobs.deliver import DeskDelivery
from feedbrief.sinks.table import PartitionedTable
from feedbrief.storage import replace_file_if_unchanged
from tests.odd_rows import CSV_HEADER
from tests.support import (
    SimulatedCrash,
    column,
    read_text_files,
    collect_rows,
    write_files,
)
from tests.test_jobs import CollectionHarness, articles
from tests.test_streaming import unreadable

FIRST = "daily_news_2024-01-01.csv"
SECOND = "daily_news_2024-01-02.csv"


@pytest.fixture
def desk(tmp_path):
    return tmp_path / "desk"


@pytest.fixture
def store(spark, tmp_path):
    table = collect.article_store_table(spark, str(tmp_path / "store"))
    table.add(articles(spark, (1, "one"), (1, "old"), (2, "two")))
    return table


def test_repaired_file_is_backfilled_on_next_collection_without_new_snapshot(
    spark, tmp_path, desk
):
    collector = CollectionHarness(spark, tmp_path)
    collector.land("2024-01-01", "worm A")
    collector.land("2024-01-02", "worm B")
    collector.run(desk_folder=write_files(desk, {FIRST: 'Title\n"cut off'}))
    delivery = DeskDelivery(
        collect.article_store_table(spark, collector.store), str(desk)
    )
    (pending,) = delivery.owed().collect()
    assert (pending.file_date, pending.n_articles, pending.reason) == (
        date(2024, 1, 1),
        1,
        "the file ends inside quotes",
    )
    assert read_text_files(desk)[FIRST] == 'Title\n"cut off'

    write_files(desk, {FIRST: 'Title\n"mended"'})
    mtime_before = (desk / SECOND).stat().st_mtime_ns
    with unreadable(tmp_path.glob("store/collection_date=2024-01-02/*.parquet")):
        assert collector.run(desk_folder=str(desk)) == []
    assert [
        line.partition(",")[0] for line in read_text_files(desk)[FIRST].splitlines()[1:]
    ] == ["mended", "worm A"]
    assert (
        collect_rows(delivery.owed()) == []
        and (desk / SECOND).stat().st_mtime_ns == mtime_before
    )


def test_preserves_desk_column_names_order_and_values_in_split_file(store, desk):
    write_files(
        desk,
        {FIRST: 'Note,Title,"a, b",Title\n"keep\nme",old,,mine\nrepeat,old\nshort\n'},
    )
    report_df = DeskDelivery(store, str(desk), range_bytes=8).run()
    assert column(report_df, "own_columns", "file_date") == [
        ["Note", "a, b", "Title"],
        [],
    ]
    assert read_text_files(desk) == {
        FIRST: '﻿Note,Title,"a, b",Title,Date,Time,Link,Summary,Source\r\n"keep\nme",old,,mine,,,,,\r\n'
        "short,,,,,,,,\r\n,one,,,2024-01-01,09:00:00,,,\r\n",
        SECOND: f"﻿{CSV_HEADER}\r\n2024-01-02,09:00:00,two,,,\r\n",
    }


def test_merge_without_store_appends_and_reports_custom_columns(spark, desk):
    collect.merge_daily_files(
        articles(spark, (1, "old")),
        write_files(desk, {FIRST: "Note,Title\nmine,old\n"}),
    )
    assert read_text_files(desk) == {FIRST: f"﻿{CSV_HEADER},Note\r\n,,old,,,,mine\r\n"}
    assert spark.read.parquet(f"{desk}/{collect.CUSTOM_COLUMNS_DIR}").collect() == [
        (date(2024, 1, 1), "Note")
    ]


def test_reads_only_changed_partitions_and_writes_only_files_with_pending_rows(
    spark, store, desk
):
    partitions_read = []

    def spy_router(df):
        partitions_read.append(store.partitions_of(df))
        return deliver.to_one_desk(df)

    delivery = DeskDelivery(store, str(desk), spy_router)
    assert [
        delivery.run(days).count() for days in (None, None, store.partitions())
    ] == [2, 0, 0]
    store.add(articles(spark, (2, "late")))
    mtime_before = (desk / FIRST).stat().st_mtime_ns
    assert delivery.run().select("run_no", "file_date", "n_articles").collect() == [
        (3, date(2024, 1, 2), 2)
    ]
    assert partitions_read == [
        store.partitions(),
        store.partitions(),
        [date(2024, 1, 2)],
    ]
    assert (desk / FIRST).stat().st_mtime_ns == mtime_before and read_text_files(desk)[
        SECOND
    ].count("\r\n") == 3


def test_concurrent_edit_is_preserved_and_day_stays_pending(store, desk, monkeypatch):
    def edit_then_update(*args, original_update=deliver.update_long_files):
        write_files(desk, {FIRST: "Title,Note\nold,just added\n"})
        return original_update(*args)

    delivery = DeskDelivery(store, write_files(desk, {FIRST: "Title\nold\n"}))
    with monkeypatch.context() as patch:
        patch.setattr(deliver, "update_long_files", edit_then_update)
        assert column(delivery.run(), "outcome", "file_date") == [
            "changed",
            "delivered",
        ]
    assert (
        read_text_files(desk).keys() == {FIRST, SECOND}
        and read_text_files(desk)[FIRST] == "Title,Note\nold,just added\n"
    )
    assert column(delivery.run(), "own_columns") == [["Note"]]
    assert read_text_files(desk)[FIRST].splitlines()[1:] == [
        "old,just added,,,,,",
        "one,,2024-01-01,09:00:00,,,",
    ]


def test_retried_task_does_not_treat_its_own_write_as_conflict(tmp_path):
    fs = LocalFileSystem()
    path = str(tmp_path / "file")
    assert [
        replace_file_if_unchanged(fs, path, [content], "")
        for content in (b"new", b"new", b"other")
    ] == [True, True, False]
    assert read_text_files(tmp_path) == {"file": "new"}


def test_unwritable_desk_does_not_block_others_and_is_backfilled(store, desk):
    def route_to_both_desks(df):
        return deliver.to_one_desk(df).withColumn(
            "folder", explode(lit(["blocked", "fine"]))
        )

    delivery = DeskDelivery(
        store,
        write_files(desk, {"blocked": "a file in the place of a folder"}),
        route_to_both_desks,
    )
    assert (
        column(delivery.run(), "outcome", "folder")
        == ["unwritable"] * 2 + ["delivered"] * 2
    )
    (desk / "blocked").unlink()
    assert (
        delivery.run().select("folder", "outcome").collect()
        == [("blocked", "delivered")] * 2
    )
    assert read_text_files(desk / "blocked") == read_text_files(desk / "fine")


@pytest.mark.parametrize(
    "step",
    [(deliver, "update_long_files"), (PartitionedTable, "add")],
    ids=lambda step: step[1],
)
def test_interrupted_delivery_resumes_without_duplicates(
    store, desk, monkeypatch, step
):
    def crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*step, crash)
        DeskDelivery(store, str(desk)).run([date(2024, 1, 2)])
    assert column(DeskDelivery(store, str(desk)).run([]), "outcome") == ["delivered"]
    assert read_text_files(desk) == {
        SECOND: f"﻿{CSV_HEADER}\r\n2024-01-02,09:00:00,two,,,\r\n"
    }


def test_skips_daily_file_path_that_is_a_directory(store, desk):
    write_files(desk, {f"{FIRST}/rows-000000000001.csv": "Title\npart\n"})
    assert column(DeskDelivery(store, str(desk)).run(), "reason", "file_date") == [
        "it is a folder",
        None,
    ]
