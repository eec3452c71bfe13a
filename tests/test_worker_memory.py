"""Tests that Python workers process files and feed documents in bounded memory. All test data is synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, expr, length

from feedbrief.jobs import collect
from feedbrief.plans import snapshots
from feedbrief.queries import briefings, collection, store
from feedbrief.queries.dataset import Dataset
from feedbrief.sinks.files import write_text_files
from feedbrief.sources import article_csv
from feedbrief.sources.feeds import parse_feed
from feedbrief.sources.folders import scan_folders
from tests import support


def with_batch_size_check(content: Column) -> Column:
    """Pass a binary column through unchanged, failing if an Arrow batch sent to Python exceeds 4 MiB."""

    @arrow_udf("binary")
    def check_batch_size(batch: pa.Array) -> pa.Array:
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    return check_batch_size(content)


def test_files_are_written_in_small_batches_and_read_and_parsed_in_one_udf(
    spark, tmp_path, capsys
):
    text = expr(r"binary('Title\n' || repeat(id || repeat('x', 999) || '\n', 100))")
    files_df = spark.range(100, numPartitions=1).withColumn(
        "text", with_batch_size_check(text)
    )
    assert (
        write_text_files(files_df, str(tmp_path), col("id").cast("string"), "text")
        == 100
    )
    parsed_df = article_csv.parse_files(scan_folders(spark, str(tmp_path)).coalesce(1))
    parsed_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") + plan.count("ArrowEvalPython") == 1
    assert (
        article_csv.explode_records(parsed_df, "file_name")
        .filter("title = file_name || repeat('x', 999)")
        .count()
        == 10_000
    )


def test_large_file_is_never_fully_materialized_as_text_or_python_records():
    content = ("\ufeffTitle,Link\r\n" + f'"🚨\n{"x" * 200}",a\rb\r\n' * 40_000).encode()
    record_type = pa.list_(pa.string())
    article_csv._read_file(b"Title\na", True, record_type)
    tracemalloc.start()
    try:
        records = article_csv._read_file(content, True, record_type)["records"]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        peak_bytes < len(content)
        and records.to_pylist() == [[f"🚨\n{'x' * 200}", "a\rb"]] * 40_000
    )

    malformed_csv = content + b"1,2,3\n" + content
    assert (
        article_csv._read_file(malformed_csv, True, record_type)["reason"]
        == "record 40001 has 3 fields, the header 2"
    )
    with pytest.raises(UnicodeDecodeError) as exc_info:
        (malformed_csv + b"\xff").decode("utf-8-sig")
    assert article_csv._read_file(malformed_csv + b"\xff", True, record_type)[
        "reason"
    ] == str(exc_info.value)


def test_large_export_part_file_is_read_in_chunks(spark, tmp_path, monkeypatch):
    read_file = article_csv._read_file
    max_bytes = article_csv.RANGE_BYTES + (1 << 20)

    def read_file_with_size_limit(content: bytes, *options: object) -> dict:
        if len(content) > max_bytes:
            raise MemoryError(f"a piece of {len(content)} bytes")
        return read_file(content, *options)

    monkeypatch.setattr(article_csv, "_read_file", read_file_with_size_limit)
    collected_at = support.parse_timestamp("2024-03-25 01:00:00")
    base_row = {
        "collected_at": collected_at,
        "collection_date": collected_at.date(),
        "summary": ("x" * 999 + "\n") * 100,
    }
    dataset_dir = support.write_dataset(
        tmp_path,
        articles=[base_row | {"article_id": n, "title": str(n)} for n in range(200)],
    )
    records_df = store.daily_csv_export(spark, dataset_dir).select(
        "row_no", "title", length("summary")
    )
    assert sorted(records_df.collect()) == [
        (n + 1, str(n), 100_000) for n in range(200)
    ]


@pytest.fixture
def long_snapshots(tmp_path, monkeypatch):
    """Write a dataset of 100 snapshots (100 kB and one story each) and patch the parser to fail on large batches."""
    monkeypatch.setattr(
        snapshots,
        "parse_feed",
        lambda payload: parse_feed(with_batch_size_check(payload)),
    )
    payload_template = (
        b"<rss><channel><item><title>botnet %d</title></item>"
        + b" " * 100_000
        + b"</channel></rss>"
    )
    base_row = {
        "collected_at": support.parse_timestamp("2024-03-25 01:00:00"),
        "feed_pos": 1,
    }
    return support.write_dataset(
        tmp_path,
        feed_payloads=[
            base_row | {"snapshot_id": n, "payload": payload_template % n}
            for n in range(100)
        ],
        feeds=[(1, "https://feed.example")],
        keywords=[("botnet", "malware")],
    )


def test_collection_parses_snapshots_in_small_batches_and_restores_arrow_config(
    spark, long_snapshots
):
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    titles = support.column(collection.daily_collection(spark, long_snapshots), "title")
    assert sorted(titles) == sorted(f"botnet {n}" for n in range(100))
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_weekly_run_parses_snapshots_in_small_batches(spark, long_snapshots):
    report_df = briefings.feeds_to_briefing(spark, long_snapshots)
    assert support.column(report_df, "title", "article_no") == [
        f"botnet {n}" for n in range(100)
    ]


def test_incremental_collection_parses_backlog_in_small_batches(
    spark, long_snapshots, tmp_path
):
    dataset = Dataset(spark, long_snapshots)
    store_path = str(tmp_path / "store")
    for snapshots_df in (
        dataset.snapshots().filter("snapshot_id < 3"),
        dataset.snapshots(),
    ):
        collect.collect_snapshots(
            snapshots_df,
            dataset["feeds"],
            store_path,
            dataset.rules(),
            str(tmp_path / "quarantine"),
        )
    added_per_run_df = (
        collect.processed_snapshots_table(spark, store_path)
        .read()
        .groupBy("run_no")
        .sum("n_added")
    )
    assert sorted(added_per_run_df.collect()) == [(1, 3), (2, 97)]
