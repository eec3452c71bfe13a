"""Tests for streaming jobs under out-of-order delivery, restarts and micro-batch replay after a crash."""

import random
import uuid
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pytest

from feedbrief.functions.keywords import Lexicon
from feedbrief.jobs.collect import article_store_table
from feedbrief.jobs.report import report_table
from feedbrief.plans.collection import CollectionRules
from feedbrief.queries import collection, streams
from feedbrief.queries.dataset import TABLES, Dataset
from feedbrief.schemas import LONG, build_schema
from feedbrief.sources.tables import stream_table
from feedbrief.streaming.articles import (
    HeadlineLeaderboard,
    KeywordWindows,
    refresh_reports,
)
from feedbrief.streaming.ingest import (
    FeedStatusTracker,
    SnapshotIngestor,
    ingest_entries,
    emit_new_story_alerts,
)
from feedbrief.streaming.keyed_log import KeyedLog
from feedbrief.streaming.logs import (
    QuotaEpisodes,
    TranslationMatches,
    TranslationMemory,
)
from feedbrief.streaming.runner import run_available_now
from tests import brute_force as plain
from tests.odd_rows import KOREAN_TEXT
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    column,
    create_df,
    run_sql,
    read_table_rows,
    write_rows,
)


class StreamingHarness:
    """Manages the landing directories and the checkpoint for a streaming job under test."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.home = str(folder / "home")

    def stream(self, table: str):
        (self.folder / table).mkdir()
        return stream_table(self.spark, str(self.folder / table), TABLES[table])

    def deliver(self, job, **rows_by_table: list) -> None:
        """Write the rows to the landing directories, then run the job to completion from its checkpoint."""
        for table, rows in rows_by_table.items():
            write_rows(
                self.folder / table / f"{uuid.uuid4().hex}.parquet", TABLES[table], rows
            )
        run_available_now(job, str(self.folder / "checkpoint"))

    def deliver_roughly(self, job, source_dir: str, *tables: str) -> None:
        """Deliver the tables in two randomly ordered batches, then replay the second as if it crashed before commit."""
        rows_by_table = {table: read_table_rows(source_dir, table) for table in tables}
        shuffled = {
            table: random.Random(1).sample(rows, len(rows))
            for table, rows in rows_by_table.items()
        }
        for batch_index in (0, 1):
            self.deliver(
                job, **{table: rows[batch_index::2] for table, rows in shuffled.items()}
            )
        for commit_file in (self.folder / "checkpoint" / "commits").glob("*1*"):
            commit_file.unlink()
        self.deliver(job)


@pytest.fixture
def landing(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def assert_matches_sql(result_df, folder: str, sql: str) -> None:
    expected = run_sql(folder, sql)
    assert_same_rows(result_df.select(*expected.column_names), expected.to_pylist())


@contextmanager
def unreadable(files):
    """Temporarily corrupt Parquet files so that the test fails if a job reads or rewrites any of them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    yield
    for file, content in original_contents.items():
        assert file.read_bytes() == b"not Parquet"
        file.write_bytes(content)


def test_daily_ingest(spark, odd, landing):
    job = ingest_entries(
        landing.stream("feed_entries"), landing.home, Dataset(spark, odd).rules()
    )
    landing.deliver_roughly(job, odd, "feed_entries")
    assert_matches_sql(
        article_store_table(spark, landing.home).read(),
        odd,
        collection.DAILY_ARTICLES_SQL,
    )


def test_new_story_alerts(spark, odd, landing):
    job = emit_new_story_alerts(
        landing.stream("feed_entries"), landing.home, Dataset(spark, odd).rules()
    )
    landing.deliver_roughly(job, odd, "feed_entries")
    stories_sql = f"SELECT DISTINCT title, link FROM ({collection.DAILY_ARTICLES_SQL})"
    assert_matches_sql(spark.read.parquet(landing.home), odd, stories_sql)


def test_snapshot_ingest(spark, odd, landing):
    ingestor = SnapshotIngestor(spark, landing.home)
    job = ingestor.follow(landing.stream("feed_payloads"), Dataset(spark, odd)["feeds"])
    landing.deliver_roughly(job, odd, "feed_payloads")
    assert_same_rows(
        ingestor.entries.read().drop("collection_date"), plain.entries(odd)
    )
    compared_cols = ("snapshot_id", "status", "payload")
    rejected_rows = [
        plain.select_columns(row, *compared_cols)
        for row in plain.snapshots(odd)
        if row["status"] != "ok"
    ]
    assert_same_rows(ingestor.quarantine.read().select(*compared_cols), rejected_rows)


def test_feed_status(spark, odd, landing):
    tracker = FeedStatusTracker(spark, landing.home)
    landing.deliver_roughly(
        tracker.follow(landing.stream("feed_payloads")), odd, "feed_payloads"
    )
    assert_matches_sql(tracker.read(), odd, streams.FEED_STATUS_SQL)


def test_report_refresh(spark, odd, landing):
    job = refresh_reports(landing.stream("articles"), landing.home)
    landing.deliver_roughly(job, odd, "articles")
    assert_matches_sql(
        report_table(spark, landing.home).read(), odd, streams.MONDAY_REPORTS_SQL
    )

    def get_file_mtimes():
        return {
            (file, file.stat().st_mtime_ns)
            for file in Path(landing.home).glob("*/*.parquet")
        }

    mtimes_before = get_file_mtimes()
    late_article = {
        "article_id": 999,
        "collection_date": date(2024, 2, 2),
        "collected_at": parse_timestamp("2024-02-02"),
    }
    landing.deliver(job, articles=[late_article])
    assert {file.parent.name for file, _ in mtimes_before ^ get_file_mtimes()} == {
        "report_date=2024-02-05"
    }


def test_keyword_windows(spark, odd, landing):
    windows = KeywordWindows(spark, landing.home)
    landing.deliver_roughly(
        windows.follow(landing.stream("articles"), Dataset(spark, odd).lexicon()),
        odd,
        "articles",
    )
    assert_matches_sql(windows.read(), odd, streams.KEYWORD_WINDOWS_SQL)


def test_headline_leaderboard(spark, odd, landing):
    leaderboard = HeadlineLeaderboard(spark, landing.home)
    landing.deliver_roughly(
        leaderboard.follow(landing.stream("articles"), Dataset(spark, odd).lexicon()),
        odd,
        "articles",
    )
    assert_matches_sql(leaderboard.read(), odd, streams.LATEST_HEADLINES_SQL)


def test_late_arriving_first_version_promotes_another_story_into_leaderboard(
    spark, landing
):
    def make_article(article_id: int, title: str, published_at: str) -> dict:
        timestamps = {
            "collected_at": parse_timestamp("2024-01-09"),
            "published_at": parse_timestamp(published_at),
        }
        return {"article_id": article_id, "title": title} | timestamps

    leaderboard = HeadlineLeaderboard(spark, landing.home, size=1)
    job = leaderboard.follow(landing.stream("articles"), Lexicon(["worm"]))
    landing.deliver(
        job,
        articles=[
            make_article(2, "worm A", "2024-01-08"),
            make_article(3, "worm B", "2024-01-07"),
        ],
    )
    assert column(leaderboard.read(), "title") == ["worm A"]
    landing.deliver(job, articles=[make_article(1, "worm A", "2024-01-01")])
    assert column(leaderboard.read(), "title") == ["worm B"]


def test_translation_matches(spark, odd, landing):
    matches = TranslationMatches(spark, landing.home)
    job = matches.follow(landing.stream("report_rows"), landing.stream("translations"))
    landing.deliver_roughly(job, odd, "report_rows", "translations")
    assert_matches_sql(matches.read(), odd, streams.TRANSLATION_MATCHES_SQL)

    text = f"{KOREAN_TEXT} 셋째"
    n_pending = sum(
        row["summary"] == text for row in read_table_rows(odd, "report_rows")
    )
    landing.deliver(
        job, translations=[(99, parse_timestamp("2020-01-01"), text, "at last", None)]
    )
    assert n_pending > 0
    assert (
        column(matches.read().filter("body_en = 'at last'"), "state")
        == ["translated"] * n_pending
    )


def test_translation_memory_handles_overlapping_out_of_order_batches(
    spark, odd, tmp_path
):
    memory = TranslationMemory(spark, str(tmp_path))
    attempts = read_table_rows(odd, "translations")
    for batch in (attempts[3:], attempts[1:5], attempts[3:], attempts[:1]):
        memory.apply(create_df(spark, TABLES["translations"], batch))
    assert_matches_sql(memory.read(), odd, streams.TRANSLATION_MEMORY_SQL)


def test_quota_episodes(spark, odd, landing):
    episodes = QuotaEpisodes(spark, landing.home)
    landing.deliver_roughly(
        episodes.follow(landing.stream("model_calls")), odd, "model_calls"
    )
    assert_matches_sql(episodes.read(), odd, streams.QUOTA_EPISODES_SQL)


def test_late_arriving_call_merges_only_adjacent_episodes(spark, landing):
    def make_calls(*minutes: int) -> list[tuple]:
        return [
            (
                minute,
                parse_timestamp("2024-01-01") + timedelta(minutes=minute),
                "t",
                1,
                1,
                None,
                "quota",
            )
            for minute in minutes
        ]

    episodes = QuotaEpisodes(spark, landing.home)
    job = episodes.follow(landing.stream("model_calls"))
    landing.deliver(job, model_calls=make_calls(0, 10, 19, 28, 40, 49, 59))
    assert column(episodes.read(), "n_calls", "first_at") == [1, 3, 2, 1]
    landing.deliver(job, model_calls=make_calls(35))
    assert column(episodes.read(), "n_calls", "first_at") == [1, 6, 1]


def test_ingest_appends_new_stories_and_rewrites_partition_only_to_replace_a_row(
    spark, landing
):
    def make_entry(entry_id: int, collected_at: str, title: str) -> dict:
        return {
            "entry_id": entry_id,
            "collected_at": parse_timestamp(collected_at),
            "feed_pos": 1,
            "entry_pos": 0,
            "title_raw": title,
        }

    job = ingest_entries(
        landing.stream("feed_entries"), landing.home, CollectionRules(Lexicon(["worm"]))
    )
    landing.deliver(
        job,
        feed_entries=[
            make_entry(1, "2024-01-01", "worm A"),
            make_entry(2, "2024-01-02T05:00", "worm B"),
        ],
    )
    (first_day_file,), (second_day_file,) = (
        list(partition.glob("*.parquet"))
        for partition in sorted(Path(landing.home).glob("coll*"))
    )
    with unreadable([first_day_file]):
        landing.deliver(
            job,
            feed_entries=[
                make_entry(3, "2024-01-02T06:00", "worm B"),
                make_entry(4, "2024-01-02", "worm C"),
            ],
        )
        assert second_day_file.exists()
        landing.deliver(job, feed_entries=[make_entry(5, "2024-01-02T04:00", "worm B")])
    assert column(
        article_store_table(spark, landing.home).read(), "entry_id", "title"
    ) == [1, 5, 4]


def test_translation_memory_applies_small_batch_without_reading_existing_files(
    spark, tmp_path
):
    def make_attempts_df(*ids: int):
        return create_df(
            spark,
            TABLES["translations"],
            [
                (i, parse_timestamp("2024-01-01"), f"t{i % 500}", f"e{i}", None)
                for i in ids
            ],
        )

    memory = TranslationMemory(spark, str(tmp_path))
    memory.apply(make_attempts_df(*range(500)))
    with unreadable(tmp_path.rglob("*.parquet")):
        memory.apply(make_attempts_df(507))
    assert memory.read().filter("text = 't7'").select(
        "text_en", "n_attempts"
    ).collect() == [("e507", 2)]


def test_keyed_log_prunes_buckets_and_compacts_after_max_appends(spark, tmp_path):
    log = KeyedLog(
        spark,
        str(tmp_path),
        build_schema(id=LONG),
        "id",
        8,
        lambda df: df.distinct(),
        max_appends=2,
    )
    log.add(spark.range(100))
    target_bucket = (
        f"bucket={spark.read.parquet(str(tmp_path)).filter('id = 0').first().bucket}"
    )
    with unreadable(
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != target_bucket
    ):
        log.add(spark.range(1))
        assert column(log.rows_for(spark.range(1)), "id") == [0, 0]
        log.add(spark.range(1))
    assert column(log.read(), "id") == list(range(100))


def test_compaction_preserves_translation_memory_contents(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "feedbrief.sinks.table.PartitionedTable.count_writes", lambda *_: 1000
    )
    memory = TranslationMemory(spark, str(tmp_path), buckets=2)
    attempts = read_table_rows(odd, "translations")
    for batch in (attempts[2:], attempts[:4]):
        memory.apply(create_df(spark, TABLES["translations"], batch))
    assert_matches_sql(memory.read(), odd, streams.TRANSLATION_MEMORY_SQL)


def test_feed_status_reads_failure_log_only_from_late_successful_fetch_onward(
    spark, landing
):
    def make_fetches(payload: bytes | None, *days: int) -> list[tuple]:
        return [
            (day, parse_timestamp(f"2024-01-{day:02}"), 1, payload, None)
            for day in days
        ]

    tracker = FeedStatusTracker(spark, landing.home)
    job = tracker.follow(landing.stream("feed_payloads"))
    landing.deliver(job, feed_payloads=make_fetches(None, 1, 3))
    with unreadable(Path(landing.home).glob("failures/*/*.parquet")):
        landing.deliver(job, feed_payloads=make_fetches(None, 4))
    assert column(tracker.read(), "failure_streak") == [3]
    with unreadable(Path(landing.home).glob("failures/day=2024-01-01/*.parquet")):
        landing.deliver(job, feed_payloads=make_fetches(b"<rss/>", 2))
    assert column(tracker.read(), "failure_streak") == [2]


def test_episode_spanning_midnight_is_rebuilt_without_reading_older_partitions(
    spark, landing
):
    def make_calls(*call_times: str) -> list[tuple]:
        return [
            (
                int(parse_timestamp(call_time).timestamp()),
                parse_timestamp(call_time),
                "t",
                1,
                1,
                None,
                "quota",
            )
            for call_time in call_times
        ]

    episodes = QuotaEpisodes(spark, landing.home)
    job = episodes.follow(landing.stream("model_calls"))
    landing.deliver(job, model_calls=make_calls("2024-01-01T12:00", "2024-01-02T23:58"))
    with unreadable(Path(landing.home).glob("*/day=2024-01-01/*.parquet")):
        landing.deliver(job, model_calls=make_calls("2024-01-03T00:03"))
    assert column(episodes.read(), "n_calls", "first_at") == [1, 2]
