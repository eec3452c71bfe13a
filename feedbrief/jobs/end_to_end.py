"""Restartable end-to-end job: snapshots to daily store, weekly report, insights and briefing."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from feedbrief.functions.language import Detector
from feedbrief.jobs.analyse import (
    translate_backlog,
    translation_attempts_table,
    write_insight_files,
)
from feedbrief.jobs.collect import collect_snapshots, article_store_table
from feedbrief.jobs.report import publish_weekly_report, report_table
from feedbrief.operators.frames import union_all
from feedbrief.plans.analysis import (
    is_usable_translation,
    add_article_language,
    add_english_body,
)
from feedbrief.plans.briefings import (
    BriefingWriter,
    outline_writer,
    generate_trend_briefings,
)
from feedbrief.plans.collection import CollectionRules
from feedbrief.plans.insights import (
    Summarizer,
    extractive_summarizer,
    format_insight_rows,
)
from feedbrief.plans.translation import Translator
from feedbrief.schemas import BOOLEAN, REPORTS, STRING, build_schema
from feedbrief.settings import (
    INSIGHT_LIMIT,
    MIN_CORPUS_CHARS,
    MIN_SUMMARY_CHARS,
    REPORT_DAYS,
)
from feedbrief.sinks.files import write_text_files
from feedbrief.sinks.table import PartitionedTable
from feedbrief.sources.article_csv import (
    BRIEFING_FILE,
    INSIGHT_FILE,
    WEEKLY_FILE,
    derive_file_name,
)
from feedbrief.sources.landing import LandingArea
from feedbrief.storage import SharedPath
from feedbrief.workspace import materialize

ANALYSED_REPORTS_SCHEMA = build_schema(
    REPORTS, lang=STRING, body_en=STRING, has_insight=BOOLEAN
)

_REPORT_KEYS = ["report_date"]
_POST_TRANSLATION_STAGES = ("analyse", "briefing")
_log = logging.getLogger(__name__)


class _StageOutcome(NamedTuple):
    n_rows: int
    n_failed_calls: int = 0


@dataclass(frozen=True)
class WeeklyRun:
    """Runs the pipeline for one report date, from landed snapshots to briefing, storing all output under ``home``.

    Each stage reads the previous stage's persisted output and is safe to rerun. A completed stage writes a
    marker with its row count to ``home/progress/<report date>/`` and is skipped on restart. If a model call
    fails, the insight or briefing is written with the error and retried on the next run.

    If a ``translator`` is given, the report's Korean summaries missing from ``translations`` are translated first.
    As long as any translation fails, each run retries the failures and rewrites the briefing. Snapshots collected
    after the ``until`` date are deferred to a later run.
    """

    home: str
    report_date: date
    snapshots: DataFrame | LandingArea
    feeds: DataFrame
    translations: DataFrame
    rules: CollectionRules
    detector: Detector
    summarizer: Summarizer = extractive_summarizer
    writer: BriefingWriter = outline_writer
    translator: Translator | None = None
    report_days: int = REPORT_DAYS
    insight_limit: int = INSIGHT_LIMIT
    min_chars: int = MIN_SUMMARY_CHARS
    min_corpus_chars: int = MIN_CORPUS_CHARS
    until: date | None = None

    def run(self) -> dict[str, int]:
        """Run all incomplete stages and return the row count of every stage."""
        stages: dict[str, Callable[[], _StageOutcome]] = {
            "collect": self._collect,
            "report": self._report,
            **({"translate": self._translate} if self.translator else {}),
            "analyse": self._analyse,
            "insights": self._insights,
            "briefing": self._briefing,
        }
        progress_dir = SharedPath(
            self._spark, f"{self.home}/progress/{self.report_date}"
        )
        counts, incomplete_stages = {}, set()
        for name, stage in stages.items():
            # Marker names include dependencies, so a stage completed without a translator reruns once one is set.
            dependencies = (
                ["translate"]
                if self.translator and name in _POST_TRANSLATION_STAGES
                else []
            )
            marker = progress_dir / ("-".join([*dependencies, name]) + ".json")
            if marker.exists():
                counts[name] = json.loads(marker.read_text())["rows"]
                continue
            counts[name], n_failed_calls = stage()
            _log.info(
                "Stage %s gave %d rows, with %d failed model calls.",
                name,
                counts[name],
                n_failed_calls,
            )
            if n_failed_calls or incomplete_stages.intersection(dependencies):
                incomplete_stages.add(name)
            else:
                marker.create(json.dumps({"rows": counts[name]}))
        return counts

    def analysed_report(self) -> DataFrame:
        """Return the stored report with each article's ``lang``, ``body_en`` and ``has_insight``."""
        return self._analysed.read([self.report_date])

    @property
    def _spark(self) -> SparkSession:
        return self.feeds.sparkSession

    @property
    def _analysed(self) -> PartitionedTable:
        return PartitionedTable(
            self._spark, f"{self.home}/analysed", ANALYSED_REPORTS_SCHEMA, "report_date"
        )

    def _collect(self) -> _StageOutcome:
        store_path, quarantine_path, export_folder = (
            f"{self.home}/{name}" for name in ("store", "quarantine", "daily")
        )
        days = collect_snapshots(
            self.snapshots,
            self.feeds,
            store_path,
            self.rules,
            quarantine_path,
            export_folder,
            until=self.until,
        )
        return _StageOutcome(
            article_store_table(self._spark, store_path).read(days).count()
        )

    def _report(self) -> _StageOutcome:
        store_path, reports_path, export_folder = (
            f"{self.home}/{name}" for name in ("store", "reports", "weekly")
        )
        articles = article_store_table(self._spark, store_path).read()
        rules = self.rules
        report = publish_weekly_report(
            articles,
            reports_path,
            self.report_date,
            self.report_days,
            export_folder,
            rules.tz,
            rules.keys,
        )
        return _StageOutcome(report.count())

    def _stored_report(self) -> DataFrame:
        return report_table(self._spark, f"{self.home}/reports").read(
            [self.report_date]
        )

    def _translate(self) -> _StageOutcome:
        report = self._stored_report()
        attempts_path = f"{self.home}/translations"
        now = datetime.now(UTC)
        attempts = translate_backlog(
            report,
            _REPORT_KEYS,
            self.detector,
            self.translations,
            attempts_path,
            self.translator,
            now,
            self.min_chars,
        )
        return _StageOutcome(
            *attempts.agg(count("*"), count_if(~is_usable_translation())).first()
        )

    def _analyse(self) -> _StageOutcome:
        all_translations = union_all(
            self.translations,
            translation_attempts_table(self._spark, f"{self.home}/translations").read(),
        )
        has_insight = (col("article_no") <= self.insight_limit) & col(
            "lang"
        ).eqNullSafe("en")
        analysed = add_english_body(
            add_article_language(self._stored_report(), self.detector, self.min_chars),
            all_translations,
        )
        self._analysed.overwrite_partition(
            self.report_date, analysed.withColumn("has_insight", has_insight)
        )
        return _StageOutcome(
            self.analysed_report().filter(isnotnull("body_en")).count()
        )

    def _insights(self) -> _StageOutcome:
        insights = materialize(
            format_insight_rows(
                self.summarizer(self.analysed_report().filter("has_insight")),
                _REPORT_KEYS,
            )
        )
        file_name = derive_file_name(lit(WEEKLY_FILE % self.report_date), INSIGHT_FILE)
        write_insight_files(
            insights, f"{self.home}/insights", file_name, self._report_if_any()
        )
        return _summarize_stage_outcome(insights)

    def _briefing(self) -> _StageOutcome:
        report = self._report_if_any()
        articles = self.analysed_report().filter(isnotnull("body_en"))
        briefings = materialize(
            generate_trend_briefings(
                report,
                articles,
                _REPORT_KEYS,
                self.rules.lexicon,
                self.writer,
                self.min_corpus_chars,
            )
        )
        file_name = derive_file_name(lit(WEEKLY_FILE % self.report_date), BRIEFING_FILE)
        write_text_files(briefings, f"{self.home}/briefings", file_name, "text")
        return _summarize_stage_outcome(briefings)

    def _report_if_any(self) -> DataFrame:
        return (
            self.analysed_report().filter(col("article_no") == 1).select(*_REPORT_KEYS)
        )


def _summarize_stage_outcome(results: DataFrame) -> _StageOutcome:
    return _StageOutcome(
        *results.agg(
            count("*"), count_if(col("status").isin("failed", "rate_limited"))
        ).first()
    )
