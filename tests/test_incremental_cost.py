"""Tests that listing, read and rewrite costs scale with new data rather than with total history."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, sha2

from feedbrief.functions.keywords import Lexicon
from feedbrief.jobs import maintain
from feedbrief.jobs.collect import article_store_table
from feedbrief.operators import bloom
from feedbrief.plans.collection import CollectionRules
from feedbrief.queries import collection, streams
from feedbrief.queries.dataset import Dataset
from feedbrief.schemas import LONG, STRING, build_schema
from feedbrief.sources.folders import scan_folders
from feedbrief.sources.landing import LandingArea
from feedbrief.storage import Journal
from feedbrief.streaming.ingest import ingest_entries
from feedbrief.streaming.keyed_log import KeyedLog
from feedbrief.streaming.logs import TranslationMatches
from feedbrief.streaming.story_filter import StoryBloomFilter
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    parse_timestamp,
    column,
    collect_rows,
    write_files,
)
from tests.test_jobs import CollectionHarness, articles
from tests.test_streaming import StreamingHarness, assert_matches_sql

SECONDS_PER_DAY = 86_400
NOTE_SCHEMA = build_schema(id=LONG, note=STRING)


class SnapshotListingHarness:
    """Simulate a landing area with one run per day and report which days each listing returns."""

    def __init__(self, spark, home: Path, **options):
        self.root = home / "landed"
        self.frontier = Journal(spark, str(home / "frontier"))
        self.area = LandingArea(str(self.root), **options)

    def land(self, *days: int, feed: int = 1) -> None:
        write_files(
            self.root,
            {f"run={day * SECONDS_PER_DAY}/feed_pos={feed}/a.xml": "" for day in days},
        )

    def listed(self, until: date | None = None) -> list[int]:
        with self.area.unsettled(self.frontier, until) as snapshots_df:
            return [
                int(ts.timestamp()) // SECONDS_PER_DAY
                for ts in column(snapshots_df, "collected_at")
            ]


def test_incremental_listing_does_not_rescan_all_old_runs(spark, tmp_path):
    harness = SnapshotListingHarness(spark, tmp_path, sweep_runs=2)
    harness.land(*range(1, 1001))
    assert len(harness.listed()) == 1000
    harness.land(1001)
    assert harness.listed() == [998, 999, 1000, 1001]
    harness.land(5, feed=2)
    assert harness.listed() == [5, 5, 996, 997, 1001]


def test_sweep_wraps_around_and_checkpoint_never_skips_unprocessed_runs(
    spark, tmp_path
):
    harness = SnapshotListingHarness(spark, tmp_path, sweep_runs=2)
    future_day = 900_000
    harness.land(1, 2, 3, 4, future_day)
    with pytest.raises(SimulatedCrash), harness.area.unsettled(harness.frontier):
        raise SimulatedCrash
    assert harness.listed(until=date(1970, 1, 2)) == [1]
    assert harness.listed() == [1, 2, 3, 4, future_day]
    assert [harness.listed()[:-2] for _ in range(2)] == [[2, 3], [1, 3]]


def test_late_snapshot_is_collected_without_directory_mtimes(spark, tmp_path):
    collector = CollectionHarness(spark, tmp_path)
    landing_area = LandingArea(str(tmp_path / "landed"), sweep_runs=1)
    collector.land("2024-01-09", "worm A")
    assert collector.run(landing_area) == [9]
    collector.land("2024-01-01", "worm B")
    for run_dir in (tmp_path / "landed").iterdir():
        os.utime(run_dir, (0, 0))
    assert collector.run(landing_area) == [1] and collector.receipts() == [
        (1, "ok", 1, 1),
        (2, "ok", 1, 1),
    ]


def test_merged_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    n_blocks = 120_000 // bloom.KEYS_PER_BLOCK
    keys_df = spark.range(120_000)
    filters = (
        bloom.build_bloom_filter(keys_df.filter(predicate), ["id"], n_blocks)
        for predicate in ("id < 70000", "id >= 50000")
    )
    combined_df = next(filters).union(next(filters))
    assert_same_rows(
        bloom.merge_filters(combined_df),
        collect_rows(bloom.build_bloom_filter(keys_df, ["id"], n_blocks)),
    )
    matched_df = bloom.apply_bloom_filter(
        spark.range(620_000), ["id"], combined_df, n_blocks
    )
    n_true_positives, n_false_positives = matched_df.selectExpr(
        "count_if(id < 120000)", "count_if(id >= 120000)"
    ).first()
    assert n_true_positives == 120_000 and n_false_positives <= 10


def test_new_stories_skip_indexed_files_and_late_row_rewrites_one_file(spark, tmp_path):
    def ingest_entry(entry_id: int, collected_at: str, title: str) -> set[Path]:
        entry = {
            "entry_id": entry_id,
            "collected_at": parse_timestamp(collected_at),
            "feed_pos": 1,
            "entry_pos": 0,
            "title_raw": title,
        }
        harness.deliver(job, feed_entries=[entry])
        return set(Path(harness.home).glob("collection_date=*/*.parquet"))

    harness = StreamingHarness(spark, tmp_path)
    job = ingest_entries(
        harness.stream("feed_entries"),
        harness.home,
        CollectionRules(Lexicon(["worm"])),
        0,
    )
    (first_file,) = ingest_entry(1, "2024-01-01T05:00", "worm A")
    ingest_entry(2, "2024-01-01T06:00", "worm B")
    original_stat = first_file.stat()
    content = first_file.read_bytes()
    # Corrupt the file but preserve its size and mtime, so the job fails if it opens the file.
    first_file.write_bytes(bytes(len(content)))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    files = ingest_entry(3, "2024-01-01T07:00", "worm C")
    first_file.write_bytes(content)

    contents_before = {file: file.read_bytes() for file in files}
    assert ingest_entry(4, "2024-01-01T04:00", "worm A") == files
    assert [file for file in files if file.read_bytes() != contents_before[file]] == [
        first_file
    ]
    assert column(
        article_store_table(spark, harness.home).read(), "entry_id", "title"
    ) == [4, 2, 3]


def test_story_filter_indexes_rows_from_other_writers_and_resizes(spark, tmp_path):
    store = article_store_table(spark, str(tmp_path))
    story_filter = StoryBloomFilter(store, min_day_bytes=0)
    lookup_df = articles(spark, (1, "s0"), (1, "s400"), (2, "s0")).fillna("")
    store.add(articles(spark, (1, "s0")))
    assert column(story_filter.holders(lookup_df), "title") == ["s0"]
    store.add(articles(spark, *((1, f"s{i}") for i in range(1, 500))))
    assert column(story_filter.holders(lookup_df), "title") == ["s0", "s400"]
    assert (
        story_filter.suspects(
            articles(spark, *((1, f"new {i}") for i in range(500))).fillna("")
        )[0]
        == []
    )


def test_filtered_ingest_handles_out_of_order_and_replayed_batches(
    spark, odd, tmp_path
):
    harness = StreamingHarness(spark, tmp_path)
    job = ingest_entries(
        harness.stream("feed_entries"), harness.home, Dataset(spark, odd).rules(), 0
    )
    harness.deliver_roughly(job, odd, "feed_entries")
    assert_matches_sql(
        article_store_table(spark, harness.home).read(),
        odd,
        collection.DAILY_ARTICLES_SQL,
    )


def create_notes_df(spark, start: int, end: int):
    return spark.range(start, end).withColumn(
        "note", sha2(col("id").cast("string"), 256)
    )


def test_lookup_bytes_read_stay_bounded_when_log_grows_tenfold(spark, tmp_path):
    log = KeyedLog(
        spark,
        str(tmp_path),
        NOTE_SCHEMA,
        "id",
        2,
        lambda df: df.distinct(),
        max_bytes=100_000,
    )
    bytes_read = []
    for start, end in [(0, 2000), (2000, 5000), (5000, 20_000)]:
        log.add(create_notes_df(spark, start, end))
        result_df = log.rows_for(spark.range(3))
        assert column(result_df, "id") == [0, 1, 2]
        bytes_read.append(
            sum(Path.from_uri(file).stat().st_size for file in result_df.inputFiles())
        )
    assert max(bytes_read) <= 3 * 100_000 and len(log.buckets()) >= 16
    assert (
        column(log.read(), "id")
        == column(spark.read.parquet(str(tmp_path)), "id")
        == list(range(20_000))
    )


def test_interrupted_bucket_split_loses_no_rows_and_hot_key_is_not_resplit(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_, **__):
        raise SimulatedCrash

    log = KeyedLog(
        spark,
        str(tmp_path),
        NOTE_SCHEMA,
        "id",
        1,
        lambda df: df.distinct(),
        max_bytes=50_000,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Journal, "write", simulate_crash)
        log.add(create_notes_df(spark, 0, 2000).withColumn("id", lit(7).cast("long")))
    assert log.read().count() == 2000 and list(log.buckets()) == [0]
    log.add(create_notes_df(spark, 7, 8))
    buckets_after_split = log.buckets()
    log.add(create_notes_df(spark, 0, 20))
    assert (
        log.buckets() == buckets_after_split
        and len(buckets_after_split) > 1
        and log.read().distinct().count() == 2019
    )


def test_bucket_splits_do_not_change_translation_matches(spark, odd, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    matches = TranslationMatches(spark, harness.home, buckets=1, bucket_bytes=2000)
    job = matches.follow(harness.stream("report_rows"), harness.stream("translations"))
    harness.deliver_roughly(job, odd, "report_rows", "translations")
    assert_matches_sql(matches.read(), odd, streams.TRANSLATION_MATCHES_SQL)
    assert len(list(Path(harness.home).glob("matches/bucket=*"))) > 1


def get_file_versions(table_path: Path) -> set[tuple[Path, int]]:
    return {
        (file, file.stat().st_mtime_ns)
        for file in table_path.glob("collection_date=*/*.parquet")
    }


def test_refilter_rewrites_only_files_with_removed_rows(spark, tmp_path):
    store = article_store_table(spark, str(tmp_path))
    for titles in (["worm 1", "worm 2"], ["worm 3", "weather"], ["worm 4"]):
        store.add(articles(spark, *((1, title) for title in titles)))
    versions_before = get_file_versions(tmp_path)
    assert maintain.refilter_store(spark, store.path, Lexicon(["worm"])) == [
        date(2024, 1, 1)
    ]
    assert column(store.read(), "title") == ["worm 1", "worm 2", "worm 3", "worm 4"]
    assert (
        len(versions_before) == len(get_file_versions(tmp_path)) == 3
        and len(versions_before - get_file_versions(tmp_path)) == 1
    )


def test_import_does_not_rewrite_files_from_other_folders(spark, tmp_path):
    table_path = tmp_path / "table"

    def import_folder(folder_name: str, title: str) -> list[str]:
        input_dir = write_files(
            tmp_path / folder_name,
            {f"{folder_name}/daily_news_2024-01-01.csv": f"Title\n{title}\n"},
        )
        imported_df = maintain.import_daily_files(
            scan_folders(spark, input_dir),
            str(table_path),
            str(tmp_path / "quarantine"),
        )
        return column(imported_df, "title")

    assert import_folder("a", "first") == ["first"]
    first_folder_versions = get_file_versions(table_path)
    assert import_folder("b", "mistaken") == ["first", "mistaken"]
    assert import_folder("b", "mended") == ["first", "mended"]
    assert first_folder_versions < get_file_versions(table_path)
