"""Jobs that publish insight files and briefings and translate the summaries they depend on."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    desc,
    expr,
    format_string,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from feedbrief.functions.keywords import Lexicon
from feedbrief.functions.language import Detector, StopWords
from feedbrief.functions.outcomes import BRIEFING_END_MARKER
from feedbrief.operators.frames import empty_frame, union_all
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.ranking import keep_first
from feedbrief.plans.analysis import (
    briefing_articles,
    add_article_language,
    add_english_body,
)
from feedbrief.plans.briefings import (
    BriefingWriter,
    outline_writer,
    generate_trend_briefings,
)
from feedbrief.plans.desk_files import folders_without_report, extract_report_records
from feedbrief.plans.discovery import discover_trends
from feedbrief.plans.insights import (
    Summarizer,
    generate_article_insights,
    extractive_summarizer,
    count_insights,
)
from feedbrief.plans.model_log import extract_logged_briefings, extract_logged_insights
from feedbrief.plans.translation import Translator, get_translation_backlog
from feedbrief.schemas import BOOLEAN, LONG, STRING, TRANSLATIONS, build_schema
from feedbrief.settings import INSIGHT_LIMIT, MIN_CORPUS_CHARS, MIN_SUMMARY_CHARS
from feedbrief.sinks.files import (
    build_relative_path,
    write_csv_files,
    write_large_files,
    write_text_files,
)
from feedbrief.sinks.table import PartitionedTable, write_table
from feedbrief.sources.article_csv import (
    BRIEFING_FILE,
    INSIGHT_FILE,
    get_latest_reports,
    derive_file_name,
    read_files,
)
from feedbrief.sources.folders import STATUS_FOLDER
from feedbrief.workspace import materialize

INSIGHT_CSV_COLUMNS = ("title", "summary", "ai_insight", "url", "source")

# Status tables, stored under each job's output folder alongside the published files.
INSIGHT_COUNTS_DIR = f"{STATUS_FOLDER}/insight_counts"
INSIGHT_ERRORS_DIR = f"{STATUS_FOLDER}/insight_errors"
BRIEFING_ERRORS_DIR = f"{STATUS_FOLDER}/briefing_errors"
BRIEFING_RUNS_DIR = f"{STATUS_FOLDER}/briefing_runs"
TREND_COVERAGE_DIR = f"{STATUS_FOLDER}/trend_coverage"
TRANSLATION_ATTEMPTS_DIR = f"{STATUS_FOLDER}/translations"

_REPORT_FILE_KEYS = ["folder", "file_name"]
_BRIEFING_OUTCOME_SCHEMA = build_schema(
    corpus_chars=LONG, status=STRING, chapters=ArrayType(STRING)
)
_BRIEFING_RUN_SCHEMA = build_schema(
    build_schema(
        run_no=LONG, report_id=LONG, n_english=LONG, n_translated=LONG, n_waiting=LONG
    ),
    _BRIEFING_OUTCOME_SCHEMA,
    written=BOOLEAN,
    fingerprint=LONG,
)


def load_latest_reports(files: DataFrame, errors_path: str) -> DataFrame:
    """Parse each folder's latest report. Folders without a readable report are recorded at ``errors_path``."""
    parsed = read_files(get_latest_reports(files))
    write_table(folders_without_report(files, parsed), errors_path)
    return parsed.filter(col("outcome") == "loaded")


def write_insight_files(
    insights: DataFrame, root: str, path: Column, reports: DataFrame | None = None
) -> int:
    """Write the five-column insight CSV files. Any of ``reports`` without insights gets a header-only file."""
    rows = insights if reports is None else union_all(insights, reports)
    return write_csv_files(
        rows, root, path, "article_no", {name: name for name in INSIGHT_CSV_COLUMNS}
    )


def publish_insights(
    files: DataFrame,
    output_root: str,
    detector: Detector,
    summarizer: Summarizer = extractive_summarizer,
    limit: int | None = INSIGHT_LIMIT,
    min_chars: int = MIN_SUMMARY_CHARS,
) -> DataFrame:
    """Write an insight file under ``output_root`` for each folder's latest report and return the insight rows.

    Folders without a readable report are recorded in :data:`INSIGHT_ERRORS_DIR`. Per-report counts of
    reviewed rows and successful insights are written to :data:`INSIGHT_COUNTS_DIR`.
    """
    reports = load_latest_reports(files, f"{output_root}/{INSIGHT_ERRORS_DIR}")
    rows = extract_report_records(reports)
    insights = materialize(
        generate_article_insights(
            rows, _REPORT_FILE_KEYS, detector, summarizer, limit, min_chars
        )
    )
    path = build_relative_path(
        "folder", derive_file_name(col("file_name"), INSIGHT_FILE)
    )
    write_insight_files(insights, output_root, path, reports.select(*_REPORT_FILE_KEYS))

    n_reviewed = least(F.sum(size("records")), lit(limit)).alias("n_reviewed")
    counts = reports.groupBy(*_REPORT_FILE_KEYS).agg(n_reviewed)
    counts = counts.join(
        count_insights(insights, _REPORT_FILE_KEYS), _REPORT_FILE_KEYS, "left"
    ).fillna(0)
    write_table(counts, f"{output_root}/{INSIGHT_COUNTS_DIR}")
    return insights


def publish_briefings(
    files: DataFrame,
    output_root: str,
    detector: Detector,
    translations: DataFrame,
    lexicon: Lexicon,
    writer: BriefingWriter = outline_writer,
    translator: Translator | None = None,
    min_chars: int = MIN_SUMMARY_CHARS,
    min_corpus_chars: int = MIN_CORPUS_CHARS,
) -> DataFrame:
    """Write a briefing under ``output_root`` for each folder's latest report and return the briefing rows.

    If given, ``translator`` first translates the Korean summaries not covered by ``translations`` or a previous
    run. Folders without a readable report are recorded in :data:`BRIEFING_ERRORS_DIR`. A failed model call
    still produces a file containing the error, but nothing is written if the writer raises.
    """
    parsed = read_files(get_latest_reports(files))
    reports = (
        parsed.filter(col("outcome") == "loaded").select(*_REPORT_FILE_KEYS).distinct()
    )
    # A file is parsed by a single task, so rebalance to analyse a large report's articles in parallel.
    rows = extract_report_records(parsed).hint("rebalance")
    translations = _with_new_translations(
        translations, translator, rows, detector, output_root, min_chars
    )
    articles = briefing_articles(rows, detector, translations, min_chars)
    briefings = materialize(
        generate_trend_briefings(
            reports, articles, _REPORT_FILE_KEYS, lexicon, writer, min_corpus_chars
        )
    )
    write_table(
        folders_without_report(files, parsed), f"{output_root}/{BRIEFING_ERRORS_DIR}"
    )
    path = build_relative_path(
        "folder", derive_file_name(col("file_name"), BRIEFING_FILE)
    )
    write_text_files(briefings, output_root, path, "text")
    return briefings


def publish_discovered_trends(
    reports: DataFrame,
    rows: DataFrame,
    translations: DataFrame,
    stop_words: StopWords,
    output_root: str,
    path: Column,
    min_chars: int = MIN_SUMMARY_CHARS,
    all_links: bool = False,
) -> DataFrame:
    """Write a briefing per report from trends discovered without keywords; return each article's chapter and quote.

    ``reports`` must contain only the key columns that identify a report in ``rows``; ``path`` derives the output
    file from them. A report with no chapters gets a notice instead. :data:`TREND_COVERAGE_DIR` records how many of
    each report's articles are assigned to a chapter. See :func:`discover_trends` for ``all_links``.
    """
    articles = briefing_articles(
        rows, stop_words.detect_language, translations, min_chars
    )
    reports, trends = materialize(reports), discover_trends(
        articles, reports.columns, stop_words, all_links=all_links
    )
    quotes = trends.quotes()
    paragraphs = trends.paragraphs(reports, quotes).withColumn(
        "text", expr(r"if(no > 0, '\n\n', '') || text")
    )
    end_markers = reports.withColumns(
        {"no": lit(sys.maxsize), "text": lit(BRIEFING_END_MARKER)}
    )
    write_large_files(
        materialize(union_all(paragraphs, end_markers)),
        output_root,
        path,
        "no",
        col("text"),
    )
    write_table(trends.coverage(reports), f"{output_root}/{TREND_COVERAGE_DIR}")
    return trends.by_article(quotes)


def publish_folder_trends(
    files: DataFrame,
    output_root: str,
    translations: DataFrame,
    stop_words: StopWords,
    translator: Translator | None = None,
    min_chars: int = MIN_SUMMARY_CHARS,
    all_links: bool = False,
) -> DataFrame:
    """Run :func:`publish_discovered_trends` on each folder's latest report, translating as in :func:`publish_briefings`."""
    parsed = load_latest_reports(files, f"{output_root}/{BRIEFING_ERRORS_DIR}")
    reports = parsed.select(*_REPORT_FILE_KEYS).distinct()
    rows = extract_report_records(parsed).hint("rebalance")
    all_translations = _with_new_translations(
        translations,
        translator,
        rows,
        stop_words.detect_language,
        output_root,
        min_chars,
    )
    path = build_relative_path(
        "folder", derive_file_name(col("file_name"), BRIEFING_FILE)
    )
    return publish_discovered_trends(
        reports,
        rows,
        all_translations,
        stop_words,
        output_root,
        path,
        min_chars,
        all_links,
    )


def _with_new_translations(
    translations: DataFrame,
    translator: Translator | None,
    rows: DataFrame,
    detector: Detector,
    output_root: str,
    min_chars: int,
) -> DataFrame:
    """Translate pending Korean summaries and union ``translations`` with the attempts from this and previous runs."""
    if translator is None:
        return translations
    attempts_table = translation_attempts_table(
        rows.sparkSession, f"{output_root}/{TRANSLATION_ATTEMPTS_DIR}"
    )
    translate_backlog(
        rows,
        _REPORT_FILE_KEYS,
        detector,
        translations,
        attempts_table.path,
        translator,
        datetime.now(UTC),
        min_chars,
    )
    return union_all(translations, attempts_table.read())


@dataclass(frozen=True)
class BriefingPublisher:
    """Incrementally publishes one briefing file per report to ``folder`` as translations become available.

    Each run calls the translator once per untranslated Korean summary, then writes the briefings that are
    new, whose articles have changed, or whose last attempt failed. All other briefings are left unchanged.
    """

    folder: str
    detector: Detector
    lexicon: Lexicon
    translator: Translator
    writer: BriefingWriter = outline_writer
    min_chars: int = MIN_SUMMARY_CHARS
    min_corpus_chars: int = MIN_CORPUS_CHARS

    def run(self, rows: DataFrame) -> DataFrame:
        """Translate ``rows`` and publish briefings; return each report's counts, outcome and ``written`` flag."""
        spark = rows.sparkSession
        report_keys = ["report_id"]
        attempts_table = translation_attempts_table(
            spark, f"{self.folder}/{TRANSLATION_ATTEMPTS_DIR}"
        )
        runs_table = PartitionedTable(
            spark, f"{self.folder}/{BRIEFING_RUNS_DIR}", _BRIEFING_RUN_SCHEMA, "run_no"
        )
        empty_translations = empty_frame(spark, TRANSLATIONS)
        now = datetime.now(UTC)
        translate_backlog(
            rows,
            report_keys,
            self.detector,
            empty_translations,
            attempts_table.path,
            self.translator,
            now,
            self.min_chars,
        )

        analysed = add_english_body(
            add_article_language(rows, self.detector, self.min_chars),
            attempts_table.read(),
        )
        analysed = materialize(
            analysed.select(*report_keys, "article_no", "title", "lang", "body_en")
        )
        has_body = isnotnull("body_en")
        is_korean = col("lang") == "ko"
        reports = analysed.groupBy(*report_keys).agg(
            count_if(col("lang") == "en").alias("n_english"),
            count_if(is_korean & has_body).alias("n_translated"),
            count_if(is_korean & ~has_body).alias("n_waiting"),
            bit_xor(
                when(has_body, xxhash64("article_no", "title", "body_en")).otherwise(0)
            ).alias("fingerprint"),
        )
        completed = keep_first(runs_table.read(), report_keys, [desc("run_no")]).filter(
            col("status").isin("ok", "too_short")
        )
        completed = completed.select(
            *report_keys, "fingerprint", *_BRIEFING_OUTCOME_SCHEMA.names
        )
        reports = reports.join(
            completed, [*report_keys, "fingerprint"], "left"
        ).withColumn("written", isnull("status"))
        reports = materialize(reports)

        pending_reports = reports.filter("written").drop(
            *_BRIEFING_OUTCOME_SCHEMA.names
        )
        articles = skew_safe_join(
            analysed.filter(has_body),
            pending_reports.select(*report_keys),
            report_keys,
            "left_semi",
        )
        briefings = materialize(
            generate_trend_briefings(
                pending_reports,
                articles,
                report_keys,
                self.lexicon,
                self.writer,
                self.min_corpus_chars,
            )
        )
        write_text_files(
            briefings, self.folder, format_string(BRIEFING_FILE, "report_id"), "text"
        )
        return runs_table.read(
            [runs_table.append(union_all(reports.filter("NOT written"), briefings))]
        ).drop("fingerprint")


def publish_logged_insights(
    rows: DataFrame, calls: DataFrame, output_folder: str
) -> DataFrame:
    """Write each report's insight file from the call log, and its success count to :data:`INSIGHT_COUNTS_DIR`."""
    insights = materialize(extract_logged_insights(rows, calls))
    write_insight_files(
        insights, output_folder, format_string(INSIGHT_FILE, "report_id")
    )
    write_table(
        count_insights(insights, ["report_id"]), f"{output_folder}/{INSIGHT_COUNTS_DIR}"
    )
    return insights


def publish_logged_briefings(calls: DataFrame, output_folder: str) -> DataFrame:
    """Write each report's briefing file from the call log, including reports whose call failed."""
    briefings = materialize(extract_logged_briefings(calls))
    write_text_files(
        briefings, output_folder, format_string(BRIEFING_FILE, "report_id"), "text"
    )
    return briefings


def translation_attempts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the translation log written by :func:`translate_backlog`, partitioned by run."""
    return PartitionedTable(
        spark, path, build_schema(TRANSLATIONS, run_no=LONG), "run_no"
    )


def translate_backlog(
    rows: DataFrame,
    report_keys: Sequence[str],
    detector: Detector,
    translations: DataFrame,
    attempts_path: str,
    translator: Translator,
    started_at: datetime,
    min_chars: int = MIN_SUMMARY_CHARS,
) -> DataFrame:
    """Make one translation attempt per untranslated Korean summary and return this run's attempts.

    Successes and failures are both appended to the table at ``attempts_path``, which uses the translation
    log schema. Later runs skip the successful translations and retry the rest.
    """
    attempts_table = translation_attempts_table(rows.sparkSession, attempts_path)
    backlog = get_translation_backlog(
        rows,
        report_keys,
        detector,
        union_all(translations, attempts_table.read()),
        min_chars,
    )
    attempts = translator(materialize(backlog.select("text"))).select(
        xxhash64("text", lit(started_at)).alias("translation_id"),
        lit(started_at).alias("translated_at"),
        "text",
        col("response").alias("text_en"),
        "error",
    )
    return attempts_table.read([attempts_table.append(attempts)]).drop("run_no")
