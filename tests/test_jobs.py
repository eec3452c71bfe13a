"""Tests for batch job outputs, idempotent reruns and crash recovery."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from feedbrief import schemas
from feedbrief.functions.keywords import Lexicon
from feedbrief.functions.language import StopWords
from feedbrief.jobs import analyse, collect, maintain, report
from feedbrief.jobs.end_to_end import WeeklyRun
from feedbrief.models.inference import Model
from feedbrief.plans.briefings import ModelWriter
from feedbrief.plans.collection import CollectionRules
from feedbrief.plans.insights import model_summarizer
from feedbrief.plans.translation import make_model_translator
from feedbrief.queries.dataset import Dataset
from feedbrief.sources.feeds import scan_snapshots
from feedbrief.sources.folders import scan_folders
from feedbrief.storage import StagingFolder
from tests.odd_rows import ENGLISH_TEXT, CSV_HEADER, KOREAN_TEXT
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    parse_timestamp,
    column,
    read_text_files,
    create_df,
    collect_rows,
    write_files,
)

LANGUAGE_DETECTOR = StopWords.built_in().detect_language
INSIGHTS_FOOTER = "\n\n--- End of Overall Insights ---"
FIRST_PART_FILE = "rows-000000000001.csv"
INSIGHT_HEADER = "\ufefftitle,summary,ai_insight,url,source\r\n"


def articles(spark, *rows: tuple[int, str]):
    """Create an articles DataFrame from (day of January 2024, title) pairs."""
    fields = ("article_id", "collection_date", "collected_at", "published_at", "title")
    values = [
        (
            article_id,
            date(2024, 1, day),
            parse_timestamp(f"2024-01-{day:02}"),
            parse_timestamp(f"2024-01-{day:02}"),
            title,
        )
        for article_id, (day, title) in enumerate(rows)
    ]
    return create_df(
        spark, schemas.ARTICLES, [dict(zip(fields, row)) for row in values]
    )


def make_failing_model(fail_on: str, error_message: str) -> Model:
    def generate(prompt: str) -> str:
        if fail_on in prompt:
            raise RuntimeError(error_message)
        return " fine "

    return Model(
        "test", lambda: lambda prompts: [generate(prompt) for prompt in prompts]
    )


@pytest.fixture
def desks(spark, tmp_path):
    contents = {
        "mixed/week.csv": f"Title,Summary\none,{ENGLISH_TEXT}\ntwo,short\nbad,{ENGLISH_TEXT}\n",
        "korean/week.csv": "Title,Summary\n"
        + f"k,{KOREAN_TEXT}\n" * 6
        + f"seventh,{ENGLISH_TEXT}\n",
        "bare/week.csv": "Title,Summary\n",
        "broken/week.csv": 'Title\n"cut off',
        "none/notes.txt": "",
    }
    return scan_folders(spark, write_files(tmp_path / "in", contents))


def test_collection_is_idempotent(spark, odd, tmp_path, caplog):
    dataset = Dataset(spark, odd)
    store_path, quarantine_path, export_path = (
        str(tmp_path / name) for name in ("store", "quarantine", "daily")
    )

    def run_and_read_outputs():
        collect.collect_snapshots(
            dataset["feed_payloads"],
            dataset["feeds"],
            store_path,
            dataset.rules(),
            quarantine_path,
            export_path,
        )
        stored_rows = collect_rows(
            collect.article_store_table(spark, store_path).read(),
            "collection_date",
            "title",
            "link",
        )
        return (
            stored_rows,
            collect_rows(spark.read.parquet(quarantine_path), "snapshot_id"),
            read_text_files(tmp_path / "daily"),
        )

    stored_rows, rejected_rows, files = run_and_read_outputs()
    assert files.keys() == {
        f"daily_news_{row['collection_date']}.csv/{FIRST_PART_FILE}"
        for row in stored_rows
    }
    assert all(text.startswith(f"\ufeff{CSV_HEADER}\r\n") for text in files.values())
    assert all(row["reason"] is not None for row in rejected_rows)
    assert all(row["payload"] for row in rejected_rows if row["status"] == "malformed")
    assert caplog.records[-1].args == Counter(row["status"] for row in rejected_rows)
    assert run_and_read_outputs() == (stored_rows, rejected_rows, files)


class CollectionHarness:
    """Run the daily collection job against a landing area with a single feed."""

    def __init__(self, spark, home):
        self.spark = spark
        self.home = home
        self.store = str(home / "store")

    def land(self, collected_at: str, *titles: str) -> None:
        items = "".join(f"<item><title>{title}</title></item>" for title in titles)
        path = f"landed/run={int(parse_timestamp(collected_at).timestamp())}/feed_pos=1/a.xml"
        write_files(self.home, {path: f"<rss><channel>{items}</channel></rss>"})

    def run(self, source=None, **options):
        snapshots = source or scan_snapshots(self.spark, str(self.home / "landed"))
        feeds_df = create_df(self.spark, schemas.FEEDS, [(1, "u")])
        rules = CollectionRules(Lexicon(["worm"]))
        output_dirs = str(self.home / "quarantine"), str(self.home / "daily")
        return [
            day.day
            for day in collect.collect_snapshots(
                snapshots, feeds_df, self.store, rules, *output_dirs, **options
            )
        ]

    def written(self) -> set:
        files = [
            *self.home.glob("store/collection_date=*/*"),
            *self.home.glob("daily/*/*"),
        ]
        return {(file, file.stat().st_mtime_ns) for file in files}

    def receipts(self) -> list[tuple]:
        processed_df = collect.processed_snapshots_table(self.spark, self.store).read()
        return sorted(
            processed_df.select("run_no", "status", "n_entries", "n_added").collect()
        )


def test_collection_reads_only_new_snapshots_and_writes_only_changed_partitions(
    spark, tmp_path
):
    collector = CollectionHarness(spark, tmp_path)
    collector.land("2024-01-01", "worm A")
    collector.land("2024-01-02", "worm B", "weather")
    assert collector.run(until=date(2024, 1, 1)) == [1]
    assert collector.run() == [2]
    versions_before = collector.written()
    processed_files = list(tmp_path.glob("landed/*/*/*"))
    assert collector.run() == [] and collector.written() == versions_before

    collector.land("2024-01-01T01:00", "worm A")
    collector.land("2024-01-02T01:00", "worm B", "worm C")
    snapshots_df = scan_snapshots(spark, str(tmp_path / "landed"))
    for file in processed_files:
        file.unlink()
    assert collector.run(snapshots_df) == [2]
    assert all(
        "2024-01-02" in file.parent.name
        for file, _ in versions_before ^ collector.written()
    )
    assert collector.receipts() == [
        (1, "ok", 1, 1),
        (2, "ok", 2, 1),
        (4, "ok", 1, 0),
        (4, "ok", 2, 1),
    ]


def test_collection_recovers_from_crash_before_export(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise SimulatedCrash

    collector = CollectionHarness(spark, tmp_path)
    collector.land("2024-01-01", "worm A")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(collect, "export_daily_files", simulate_crash)
        collector.run()
    assert collector.run() == [1] and collector.receipts() == [(1, "ok", 1, 1)]
    assert column(spark.read.parquet(collector.store), "title") == ["worm A"]
    assert "".join(read_text_files(tmp_path / "daily").values()).count("worm A") == 1


def test_snapshot_with_invalid_path_is_quarantined(spark, tmp_path):
    write_files(tmp_path, {"landed/run=1704067200000/feed_pos=1/a.xml": "<rss/>"})
    assert CollectionHarness(spark, tmp_path).run() == []
    (rejected,) = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert (rejected.status, rejected.payload) == (
        "misplaced",
        b"<rss/>",
    ) and "run=1704067200000" in rejected.reason


def test_merge_preserves_existing_records_and_skips_unreadable_files(spark, tmp_path):
    unchanged_files = {
        "daily_news_2024-01-02.csv": 'Title\n"cut off',
        "daily_news_2024-01-03.csv": "Title\nx\nx\n",
    }
    daily_dir = write_files(
        tmp_path,
        unchanged_files
        | {"daily_news_2024-01-01.csv": "Summary,Title\n NA ,old\nrepeat,old\n,z\n"},
    )
    batch_df = articles(spark, (1, "new"), (1, "old"), (2, "has to wait"), (4, "first"))
    for _ in range(2):
        assert collect.merge_daily_files(batch_df, daily_dir) == [
            date(2024, 1, 1),
            date(2024, 1, 4),
        ]
        assert read_text_files(tmp_path) == unchanged_files | {
            "daily_news_2024-01-01.csv": f"\ufeff{CSV_HEADER}\r\n,,old,, NA ,\r\n,,z,,,\r\n2024-01-01,09:00:00,new,,,\r\n",
            "daily_news_2024-01-04.csv": f"\ufeff{CSV_HEADER}\r\n2024-01-04,09:00:00,first,,,\r\n",
        }
    assert column(
        spark.read.parquet(f"{daily_dir}/{collect.SKIPPED_DAYS_DIR}"), "file_date"
    ) == [date(2024, 1, 2)]


def test_daily_file_written_by_multiple_tasks_preserves_row_order(
    spark, tmp_path, many_tasks, monkeypatch
):
    original_discard = StagingFolder.discard
    discard_calls = []

    def count_and_discard(staging_dir):
        discard_calls.append((staging_dir, len(staging_dir.child_names())))
        original_discard(staging_dir)

    monkeypatch.setattr(StagingFolder, "discard", count_and_discard)
    stories = [(1, f"story {i}") for i in range(300)]
    assert (
        collect.export_daily_files(
            articles(spark, *stories[:200]), str(tmp_path), in_parts=False
        )
        == 1
    )
    collect.merge_daily_files(articles(spark, *stories[100:]), str(tmp_path))
    expected_lines = "".join(
        f"2024-01-01,09:00:00,{title},,,\r\n" for _, title in stories
    )
    assert read_text_files(tmp_path) == {
        "daily_news_2024-01-01.csv": f"\ufeff{CSV_HEADER}\r\n{expected_lines}"
    }
    assert len(discard_calls) == 2 and all(
        n_parts > 1 and not staging_dir.exists()
        for staging_dir, n_parts in discard_calls
    )


def test_report_rows_are_deleted_when_window_becomes_empty(spark, tmp_path):
    table_path = str(tmp_path / "reports")
    export_path = tmp_path / "csv"
    before_df = articles(spark, (1, "a"), (4, "withdrawn"), (8, "c"))
    after_df = articles(spark, (1, "a"), (8, "c"))
    report.backfill_reports(before_df, table_path, report_days=1)
    assert column(
        report.backfill_reports(after_df, table_path, report_days=1), "title"
    ) == ["a", "a", "c"]
    for articles_df, n_rows in [(before_df, 1), (after_df, 0)]:
        assert (
            report.publish_weekly_report(
                articles_df, table_path, date(2024, 1, 4), 1, str(export_path)
            ).count()
            == n_rows
        )
    assert list(read_text_files(export_path).values()) == [f"\ufeff{CSV_HEADER}\r\n"]


def test_reimporting_header_only_file_deletes_its_rows(spark, tmp_path):
    paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
    for content, expected_titles in [
        ("Title\ngone\n", ["gone", "stays"]),
        ("Title\n", ["stays"]),
    ]:
        contents = {
            "a/daily_news_2024-01-01.csv": content,
            "b/daily_news_2024-01-02.csv": "Title\nstays\n",
        }
        files_df = scan_folders(spark, write_files(tmp_path / "in", contents))
        assert (
            column(maintain.import_daily_files(files_df, *paths), "title")
            == expected_titles
        )


def test_weekly_report_overwrites_only_its_own_date(spark, tmp_path):
    table_path = str(tmp_path / "reports")
    export_path = str(tmp_path / "csv")
    original_df = articles(
        spark, (2, "too early"), (3, "first day"), (10, "last day"), (11, "too late")
    )
    for articles_df, day in [
        (original_df, 10),
        (original_df, 2),
        (articles(spark, (2, "corrected")), 2),
        (original_df, 31),
    ]:
        report.publish_weekly_report(
            articles_df, table_path, date(2024, 1, day), export_folder=export_path
        )
    titles = column(
        spark.read.parquet(table_path), "title", "report_date", "article_no"
    )
    assert titles == ["corrected", "last day", "first day"]
    assert read_text_files(tmp_path / "csv") == {
        f"weekly_security_report_2024-01-02.csv/{FIRST_PART_FILE}": (
            f"\ufeff{CSV_HEADER}\r\n2024-01-02,09:00:00,corrected,,,\r\n"
        ),
        f"weekly_security_report_2024-01-10.csv/{FIRST_PART_FILE}": (
            f"\ufeff{CSV_HEADER}\r\n2024-01-10,09:00:00,last day,,,\r\n2024-01-03,09:00:00,first day,,,\r\n"
        ),
    }


def test_backfill_is_idempotent(spark, tmp_path):
    articles_df = articles(spark, (1, "a"), (3, "a"), (3, "b"))
    first_run_rows = collect_rows(
        report.backfill_reports(articles_df, str(tmp_path), report_days=1)
    )
    assert len(first_run_rows) == 4
    assert_same_rows(
        report.backfill_reports(articles_df, str(tmp_path), report_days=1),
        first_run_rows,
    )


def test_folder_reports_skip_bad_files(spark, tmp_path):
    contents = {
        "good/daily_news_2024-01-09.csv": "Title,Date\nkept,junk\n",
        "good/daily_news_2024-01-10.csv": "Title\ntoo,wide\n",
        "bare/daily_news_2024-01-10.csv": "Title\n",
        "empty/daily_news_2024-01-10.csv": "",
    }
    files_df = scan_folders(spark, write_files(tmp_path / "in", contents))
    report.publish_folder_reports(
        files_df, str(tmp_path / "out"), str(tmp_path / "skipped"), date(2024, 1, 10)
    )
    assert read_text_files(tmp_path / "out") == {
        "good/weekly_security_report_2024-01-10.csv": f"\ufeff{CSV_HEADER}\r\njunk,,kept,,,\r\n",
        "bare/weekly_security_report_2024-01-10.csv": f"\ufeff{CSV_HEADER}\r\n",
    }
    assert column(
        spark.read.parquet(str(tmp_path / "skipped")), "outcome", "folder"
    ) == ["empty", "unreadable"]


def test_import_is_idempotent_and_preserves_other_folders(spark, odd, tmp_path):
    files_df = Dataset(spark, odd)["daily_files"]
    paths = (str(tmp_path / "table"), str(tmp_path / "quarantine"))
    first_run_rows = collect_rows(maintain.import_daily_files(files_df, *paths))
    assert "the file ends inside quotes" in column(
        spark.read.parquet(paths[1]), "reason"
    )
    assert_same_rows(
        maintain.import_daily_files(
            files_df.filter(col("folder") == first_run_rows[0]["folder"]), *paths
        ),
        first_run_rows,
    )


def test_refilter_rewrites_only_partitions_with_removed_rows(spark, tmp_path):
    maintain.load_store(
        articles(spark, (1, "worm"), (2, "worm"), (2, "weather"), (3, "sports")),
        str(tmp_path),
    )
    unchanged_files = set(tmp_path.glob("collection_date=2024-01-01/*"))
    assert maintain.refilter_store(spark, str(tmp_path), Lexicon(["worm"])) == [
        date(2024, 1, 2),
        date(2024, 1, 3),
    ]
    assert column(spark.read.parquet(str(tmp_path)), "collection_date") == [
        date(2024, 1, 1),
        date(2024, 1, 2),
    ]
    assert set(tmp_path.glob("collection_date=2024-01-01/*")) == unchanged_files
    assert maintain.refilter_store(spark, str(tmp_path), Lexicon(["worm"])) == []


def test_validation_rejects_store_with_schema_mismatch(spark, tmp_path):
    invalid_df = (
        articles(spark, (1, "a"))
        .drop("link")
        .withColumn("published_at", lit("yesterday"))
    )
    invalid_df.write.parquet(str(tmp_path / "store"))
    with pytest.raises(
        ValueError, match="link is missing.*published_at is string, expected timestamp"
    ):
        maintain.validate_store(
            spark, str(tmp_path / "store"), str(tmp_path / "faults")
        )


def test_newly_collected_store_satisfies_collection_rules(spark, odd, tmp_path):
    dataset = Dataset(spark, odd)
    store_path = str(tmp_path / "store")
    collect.store_entries(dataset["feed_entries"], store_path, dataset.rules())
    violations = set(
        column(
            maintain.validate_store(spark, store_path, str(tmp_path / "faults")),
            "fault",
        )
    )
    assert violations == {"no_title", "no_link", "future"}


def test_publish_insights_writes_files_and_status_tables(spark, desks, tmp_path):
    output_dir = tmp_path / "out"
    summarizer = model_summarizer(
        make_failing_model("bad", "no luck"), str(tmp_path / "log")
    )
    analyse.publish_insights(desks, str(output_dir), LANGUAGE_DETECTOR, summarizer)
    assert read_text_files(output_dir) == {
        "mixed/ai_insight_summary_week_en_only.csv": (
            f"{INSIGHT_HEADER}one,{ENGLISH_TEXT}, fine ,,\r\nbad,{ENGLISH_TEXT},(Insight extraction failed: no luck),,\r\n"
        ),
        "korean/ai_insight_summary_week_en_only.csv": INSIGHT_HEADER,
        "bare/ai_insight_summary_week_en_only.csv": INSIGHT_HEADER,
    }
    assert spark.read.parquet(str(tmp_path / "log")).count() == 2
    counts_df = spark.read.parquet(str(output_dir / "_status/insight_counts")).select(
        "folder", "n_reviewed", "n_successes"
    )
    assert sorted(counts_df.collect()) == [
        ("bare", 0, 0),
        ("korean", 6, 0),
        ("mixed", 3, 1),
    ]
    errors_df = spark.read.parquet(str(output_dir / "_status/insight_errors")).select(
        "folder", "outcome"
    )
    assert sorted(errors_df.collect()) == [
        ("broken", "unreadable"),
        ("none", "missing"),
    ]


def test_publish_briefings_writes_files_and_returns_statuses(spark, desks, tmp_path):
    writer = ModelWriter(
        make_failing_model("Title: bad", "Quota spent"), str(tmp_path / "log")
    )
    inputs = (
        LANGUAGE_DETECTOR,
        create_df(spark, schemas.TRANSLATIONS, []),
        Lexicon(["worm"]),
    )
    briefings_df = analyse.publish_briefings(
        desks, str(tmp_path / "out"), *inputs, writer
    )
    assert column(briefings_df, "status", "folder") == [
        "too_short",
        "ok",
        "rate_limited",
    ]
    assert spark.read.parquet(str(tmp_path / "log")).count() == 2
    files = read_text_files(tmp_path / "out")
    assert "Too little content" in files.pop("bare/ai_overall_insights_week.txt")
    assert files == {
        "korean/ai_overall_insights_week.txt": f"fine{INSIGHTS_FOOTER}",
        "mixed/ai_overall_insights_week.txt": f"(상위 레벨 종합 인사이트 추출 실패: Quota spent){INSIGHTS_FOOTER}",
    }


def test_no_briefings_are_written_when_model_fails_to_load(spark, desks, tmp_path):
    def load_model():
        raise RuntimeError("no weights")

    inputs = (
        LANGUAGE_DETECTOR,
        create_df(spark, schemas.TRANSLATIONS, []),
        Lexicon([]),
    )
    writer = ModelWriter(Model("broken", load_model), str(tmp_path / "log"))
    with pytest.raises(PythonException, match="no weights"):
        analyse.publish_briefings(desks, str(tmp_path / "out"), *inputs, writer)
    assert not (tmp_path / "out").exists()


def test_rerun_overwrites_files_published_from_call_log(spark, tmp_path):
    report_df = create_df(
        spark,
        schemas.REPORT_ROWS,
        [
            {"report_id": 7, "article_no": article_no, "title": f"t{article_no}"}
            for article_no in (10, 9)
        ],
    )
    for response in ("a long first reply", "new"):
        requests = [("insight", 9), ("insight", 10), ("briefing", None)]
        calls = [
            (
                call_id,
                parse_timestamp("2024-01-01"),
                task,
                7,
                article_no,
                response,
                None,
            )
            for call_id, (task, article_no) in enumerate(requests)
        ]
        analyse.publish_logged_insights(
            report_df, create_df(spark, schemas.MODEL_CALLS, calls), str(tmp_path)
        )
        analyse.publish_logged_briefings(
            create_df(spark, schemas.MODEL_CALLS, calls), str(tmp_path)
        )
    assert read_text_files(tmp_path) == {
        "ai_insight_summary_7_en_only.csv": f"{INSIGHT_HEADER}t9,,new,,\r\nt10,,new,,\r\n",
        "ai_overall_insights_7.txt": f"new{INSIGHTS_FOOTER}",
    }


def test_weekly_run_resumes_from_failed_stage(spark, odd, tmp_path):
    def simulate_crash(*_):
        raise SimulatedCrash

    dataset = Dataset(spark, odd)
    inputs = (
        dataset["feed_payloads"],
        dataset["feeds"],
        dataset["translations"],
        dataset.rules(),
        dataset.detector(),
    )
    job = WeeklyRun(str(tmp_path), date(2024, 3, 26), *inputs)
    with pytest.raises(SimulatedCrash):
        replace(job, writer=simulate_crash).run()
    files_before_resume = set(tmp_path.glob("**/*.parquet"))

    counts = replace(job, summarizer=simulate_crash).run()
    assert set(tmp_path.glob("**/*.parquet")) == files_before_resume
    analysed_rows = collect_rows(job.analysed_report())
    assert counts == {
        "collect": spark.read.parquet(str(tmp_path / "store")).count(),
        "report": len(analysed_rows),
        "analyse": sum(row["body_en"] is not None for row in analysed_rows),
        "insights": sum(row["has_insight"] for row in analysed_rows),
        "briefing": 1,
    }
    assert [
        name
        for stage in ("weekly", "insights", "briefings")
        for name in read_text_files(tmp_path / stage)
    ] == [
        f"weekly_security_report_2024-03-26.csv/{FIRST_PART_FILE}",
        "ai_insight_summary_weekly_security_report_2024-03-26_en_only.csv",
        "ai_overall_insights_weekly_security_report_2024-03-26.txt",
    ]


def test_weekly_run_retries_failed_translation_and_briefing(spark, tmp_path):
    title = "봇넷" * 40
    feed_xml = f"<rss><channel><item><title>{title}</title><description>{KOREAN_TEXT}</description></item></channel></rss>"
    job = WeeklyRun(
        str(tmp_path / "home"),
        date(2024, 1, 1),
        create_df(
            spark,
            schemas.SNAPSHOTS,
            [(1, parse_timestamp("2024-01-01"), 1, feed_xml.encode(), None)],
        ),
        create_df(spark, schemas.FEEDS, [(1, "https://a.example/rss")]),
        create_df(spark, schemas.TRANSLATIONS, []),
        CollectionRules(Lexicon(["봇넷"])),
        LANGUAGE_DETECTOR,
        translator=make_model_translator(
            make_failing_model("never", "unused"), str(tmp_path / "log")
        ),
    )
    replace(job, translator=None).run()
    replace(
        job,
        translator=make_model_translator(
            make_failing_model(KOREAN_TEXT, "quota spent"), str(tmp_path / "log")
        ),
    ).run()
    assert "Too little content" in "".join(
        read_text_files(tmp_path / "home" / "briefings").values()
    )
    rate_limited_writer = ModelWriter(
        make_failing_model("Title", "quota spent"), str(tmp_path / "log")
    )
    assert replace(job, writer=rate_limited_writer).run()["translate"] == 1
    assert job.analysed_report().select("title", "body_en").collect() == [
        (title, " fine ")
    ]
    assert "quota spent" in "".join(
        read_text_files(tmp_path / "home" / "briefings").values()
    )
    job.run()
    assert "1. 봇넷" in "".join(
        read_text_files(tmp_path / "home" / "briefings").values()
    )


def test_briefing_publisher_rewrites_only_changed_or_failed_briefings(spark, tmp_path):
    summaries = [
        (1, "done", ENGLISH_TEXT),
        (2, "waits", KOREAN_TEXT),
        (2, "t", ENGLISH_TEXT),
        (3, "bad", ENGLISH_TEXT),
        (4, "t", "short"),
    ]
    fields = ("article_no", "report_id", "title", "summary")
    report_df = create_df(
        spark,
        schemas.REPORT_ROWS,
        [
            dict(zip(fields, (article_no, *row)))
            for article_no, row in enumerate(summaries)
        ],
    )
    output_dir = tmp_path / "out"
    log_path = str(tmp_path / "log")

    def run_publisher(translator_fail_on: str, writer_fail_on: str) -> list[tuple]:
        translator = make_model_translator(
            make_failing_model(translator_fail_on, "busy"), log_path
        )
        publisher = analyse.BriefingPublisher(
            str(output_dir),
            LANGUAGE_DETECTOR,
            Lexicon([]),
            translator,
            ModelWriter(make_failing_model(writer_fail_on, "no"), log_path),
        )
        return (
            publisher.run(report_df)
            .orderBy("report_id")
            .select("n_translated", "n_waiting", "status", "written")
            .collect()
        )

    assert run_publisher(KOREAN_TEXT, "Title: bad") == [
        (0, 0, "ok", True),
        (0, 1, "ok", True),
        (0, 0, "failed", True),
        (0, 0, "too_short", True),
    ]
    write_files(output_dir, {"ai_overall_insights_1.txt": "edited by hand"})
    assert run_publisher("@", "@") == [
        (0, 0, "ok", False),
        (1, 0, "ok", True),
        (0, 0, "ok", True),
        (0, 0, "too_short", False),
    ]
    assert read_text_files(output_dir)["ai_overall_insights_1.txt"] == "edited by hand"
