"""Run the security news jobs from the command line."""

import argparse
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedbrief import schemas, settings
from feedbrief.functions.keywords import Lexicon
from feedbrief.functions.language import Detector, StopWords
from feedbrief.jobs import analyse, collect, deliver, learn, maintain, report
from feedbrief.jobs.end_to_end import WeeklyRun
from feedbrief.jobs.search import DEFAULT_MAX_HITS, ArchiveIndex
from feedbrief.learning.insight_ranker import InsightRanker
from feedbrief.learning.translator import LearnedTranslator, logged_examples
from feedbrief.models.adapters import (
    TRANSLATION_INSTRUCTION,
    hosted_chat_model,
    pretrained_summarizer,
)
from feedbrief.operators.frames import empty_frame, union_all
from feedbrief.plans.analysis import filter_by_language
from feedbrief.plans.briefings import BriefingWriter, ModelWriter, outline_writer
from feedbrief.plans.collection import CollectionRules
from feedbrief.plans.desk_files import extract_report_records
from feedbrief.plans.discovery import TrendWriter
from feedbrief.plans.insights import Summarizer, extractive_summarizer, model_summarizer
from feedbrief.plans.translation import Translator, make_model_translator
from feedbrief.session import build_session
from feedbrief.sinks.table import write_table
from feedbrief.sources.article_csv import get_latest_reports, read_files
from feedbrief.sources.feeds import read_snapshots
from feedbrief.sources.folders import STATUS_FOLDER, scan_folders
from feedbrief.sources.landing import LandingArea
from feedbrief.sources.tables import read_lookup_table, read_table, stream_table
from feedbrief.streaming.ingest import ingest_entries
from feedbrief.streaming.runner import run_available_now
from feedbrief.workspace import transient_tables

Args = argparse.Namespace


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"feedbrief.queries.{name}")
    except (ImportError, AttributeError) as exc:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from exc


_OPTIONS: dict[str, dict] = {
    "snapshots": {
        "required": True,
        "help": "landing folder of feed documents, or a table named *.parquet",
    },
    "feeds": {
        "required": True,
        "help": "feed registry (feed_pos, feed_url), CSV or Parquet",
    },
    "entries": {"required": True, "help": "Parquet folder of parsed feed entries"},
    "keywords": {
        "required": True,
        "help": "keyword list (keyword, theme), CSV or Parquet",
    },
    "store": {"required": True, "help": "the daily article store"},
    "quarantine": {"required": True, "help": "table for input that cannot be read"},
    "reports": {"required": True, "help": "table of weekly reports"},
    "folders": {
        "required": True,
        "help": "a desk's folder of CSV files, or a parent of many",
    },
    "output": {"required": True, "help": "folder for the results"},
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "report date, yyyy-mm-dd",
    },
    "name": {
        "required": True,
        "type": _resolve_query,
        "help": "module and query, such as feeds.feed_health",
    },
    "data": {"required": True, "help": "folder of input tables"},
    "rows": {"required": True, "help": "Parquet table of report rows"},
    "calls": {"required": True, "help": "Parquet log of model calls for those rows"},
    "index": {"required": True, "help": "folder of the archive's search index"},
    "texts": {
        "required": True,
        "nargs": "+",
        "help": "what to search for, in English or Korean",
    },
    "hits": {
        "type": int,
        "default": DEFAULT_MAX_HITS,
        "help": "stories to return for each search",
    },
    "subscriptions": {
        "help": "each desk's feeds (folder, source), CSV or Parquet; one desk takes all by default"
    },
    "all-days": {
        "action": "store_true",
        "help": "also deliver from unchanged days, as a new desk needs",
    },
    "all-links": {
        "action": "store_true",
        "help": "find every pair of similar articles, not a sample for each",
    },
    "discover": {
        "action": "store_true",
        "help": "brief on the trends found in the articles, not by keyword",
    },
    "sweep-runs": {
        "type": int,
        "default": LandingArea.sweep_runs,
        "help": "old runs to search for late snapshots",
    },
    "translator": {"help": "folder of a translator from learn-translator"},
    "ranker": {"help": "folder of a sentence ranker from learn-insights"},
    "export": {"help": "folder for CSV copies, each a folder of ordered parts"},
    "desk": {
        "help": "a desk's folder of daily CSV files, to which the new articles are added"
    },
    "until": {
        "type": date.fromisoformat,
        "help": "leave snapshots collected after this day for a later run",
    },
    "keys": {
        "nargs": "+",
        "choices": schemas.ARTICLE_TEXT.names,
        "default": schemas.STORY_KEY,
        "help": "repeats share these",
    },
    "min-chars": {
        "type": int,
        "default": settings.MIN_SUMMARY_CHARS,
        "help": "shortest summary worth analysing",
    },
    "min-corpus-chars": {
        "type": int,
        "default": settings.MIN_CORPUS_CHARS,
        "help": "least text worth a briefing",
    },
    "days": {
        "type": int,
        "default": settings.REPORT_DAYS,
        "help": "days before the report date to include",
    },
    "lookback-days": {
        "type": int,
        "default": settings.LOOKBACK_DAYS,
        "help": "greatest age of a collected entry",
    },
    "limit": {
        "type": int,
        "default": settings.INSIGHT_LIMIT,
        "help": "rows from the top of a report to review",
    },
    "tz": {
        "default": settings.TIME_ZONE,
        "help": "zone of calendar dates and clock times",
    },
    "stop-words": {
        "help": "common words (lang, word) for language detection; built-in lists by default"
    },
    "translations": {
        "nargs": "+",
        "default": [],
        "help": "logs of earlier translations of Korean summaries",
    },
    "summarizer": {
        "help": "pretrained summarization model; key sentences are extracted by default"
    },
    "chat": {
        "nargs": 2,
        "metavar": ("URL", "MODEL"),
        "help": "hosted model to use instead of the offline default",
    },
    "key-variable": {
        "help": "environment variable that holds the hosted model's key on the executors"
    },
}


def _collect(spark: SparkSession, args: Args) -> dict:
    """Store recent, relevant articles from the feed snapshots that have landed since the last run."""
    feeds = read_lookup_table(spark, args.feeds, schemas.FEEDS)
    rules = _build_collection_rules(spark, args)
    days = collect.collect_snapshots(
        _load_snapshots(spark, args),
        feeds,
        args.store,
        rules,
        args.quarantine,
        args.export,
        args.desk,
        args.until,
    )
    return {"days": days}


def _deliver(spark: SparkSession, args: Args) -> dict:
    """Add undelivered articles from the store to each desk's daily CSV files."""
    route = deliver.to_one_desk
    if args.subscriptions is not None:
        route = deliver.route_by_subscription(
            read_lookup_table(spark, args.subscriptions, schemas.SUBSCRIPTIONS)
        )
    delivery = deliver.DeskDelivery(
        collect.article_store_table(spark, args.store),
        args.folders,
        route,
        args.keys,
        args.tz,
    )
    attempts = delivery.run(delivery.store.partitions() if args.all_days else None)
    file_outcomes = attempts.select("folder", "file_date", "outcome").distinct()
    return dict(file_outcomes.groupBy("outcome").count().collect())


def _store_entries(spark: SparkSession, args: Args) -> dict:
    """Store recent, relevant articles from already parsed entries."""
    entries = read_table(spark, args.entries, schemas.ENTRIES)
    return {
        "days": collect.store_entries(
            entries, args.store, _build_collection_rules(spark, args)
        )
    }


def _merge_files(spark: SparkSession, args: Args) -> dict:
    """Merge recent, relevant articles from parsed entries into the daily CSV files in the output folder."""
    entries = read_table(spark, args.entries, schemas.ENTRIES)
    return {
        "days": collect.collect_into_daily_files(
            entries, args.output, _build_collection_rules(spark, args)
        )
    }


def _ingest(spark: SparkSession, args: Args) -> dict:
    """Ingest the entries that have landed since the last run with this checkpoint."""
    entries = stream_table(spark, args.entries, schemas.ENTRIES)
    run_available_now(
        ingest_entries(entries, args.store, _build_collection_rules(spark, args)),
        args.checkpoint,
    )
    return {
        "stored_rows": collect.article_store_table(spark, args.store).read().count()
    }


def _report(spark: SparkSession, args: Args) -> dict:
    """Publish a weekly report from the store."""
    articles = collect.article_store_table(spark, args.store).read()
    report_rows = report.publish_weekly_report(
        articles, args.reports, args.date, args.days, args.export, args.tz, args.keys
    )
    return {"rows": report_rows.count()}


def _report_from_files(spark: SparkSession, args: Args) -> dict:
    """Write each folder's weekly report from its daily CSV files."""
    files = scan_folders(spark, args.folders)
    skipped_path = f"{args.output}/{STATUS_FOLDER}/skipped_files"
    return {
        "rows": report.publish_folder_reports(
            files, args.output, skipped_path, args.date, args.days, args.keys
        ).count()
    }


def _insights(spark: SparkSession, args: Args) -> dict:
    """Write an insight file for each folder's latest weekly report."""
    files = scan_folders(spark, args.folders)
    detector = _build_detector(spark, args)
    summarizer = _build_summarizer(spark, args)
    insights = analyse.publish_insights(
        files, args.output, detector, summarizer, args.limit, args.min_chars
    )
    return _summarize_outcomes(insights, f"{args.output}/{analyse.INSIGHT_ERRORS_DIR}")


def _translate(spark: SparkSession, args: Args) -> dict:
    """Translate the Korean summaries in each folder's latest report; pass the output to --translations."""
    translations = _load_translations(spark, args)
    translator = _build_translator(spark, args) or LearnedTranslator.fit(
        logged_examples(translations)
    )
    report_rows = extract_report_records(
        read_files(get_latest_reports(scan_folders(spark, args.folders)))
    )
    detector = _build_detector(spark, args)
    attempts = analyse.translate_backlog(
        report_rows,
        ["folder"],
        detector,
        translations,
        args.output,
        translator,
        datetime.now(UTC),
        args.min_chars,
    )
    return (
        attempts.selectExpr("count(text_en) AS translated", "count(error) AS failed")
        .first()
        .asDict()
    )


def _briefing(spark: SparkSession, args: Args) -> dict:
    """Write a trend briefing for each folder's latest weekly report; --chat or --translator translates new summaries."""
    briefings = analyse.publish_briefings(
        scan_folders(spark, args.folders),
        args.output,
        _build_detector(spark, args),
        _load_translations(spark, args),
        _load_lexicon(spark, args),
        _build_briefing_writer(args),
        _build_translator(spark, args),
        args.min_chars,
        args.min_corpus_chars,
    )
    return _summarize_outcomes(
        briefings, f"{args.output}/{analyse.BRIEFING_ERRORS_DIR}"
    )


def _publish_trends(spark: SparkSession, args: Args) -> dict:
    """Write a briefing on the trends detected in each folder's latest weekly report, without using keywords."""
    inputs = (
        _load_translations(spark, args),
        _load_stop_words(spark, args),
        _build_translator(spark, args),
        args.min_chars,
    )
    articles = analyse.publish_folder_trends(
        scan_folders(spark, args.folders), args.output, *inputs, args.all_links
    )
    return (
        articles.selectExpr("count(*) AS articles", "count(chapter_no) AS in_chapters")
        .first()
        .asDict()
    )


def _learn_translator(spark: SparkSession, args: Args) -> dict:
    """Train an offline translator on translation logs; pass the output to --translator."""
    learn.learn_translator(_load_translations(spark, args), args.output)
    return (
        spark.read.parquet(f"{args.output}/{learn.HELD_OUT_SCORES_DIR}")
        .first()
        .asDict()
    )


def _learn_insights(spark: SparkSession, args: Args) -> dict:
    """Train an insight sentence ranker on logged summarizer responses; pass the output to --ranker."""
    articles = filter_by_language(
        "en",
        read_table(spark, args.rows, schemas.REPORT_ROWS),
        _build_detector(spark, args),
    )
    learn.learn_insight_ranker(
        articles, read_table(spark, args.calls, schemas.MODEL_CALLS), args.output
    )
    return dict(
        spark.read.parquet(f"{args.output}/{learn.HELD_OUT_SCORES_DIR}")
        .select("method", "mean_overlap")
        .collect()
    )


def _build_index(spark: SparkSession, args: Args) -> dict:
    """Build the search index of all stored stories."""
    return (
        ArchiveIndex(spark, args.index)
        .build(collect.article_store_table(spark, args.store).read())
        .sizes()
    )


def _search(spark: SparkSession, args: Args) -> dict:
    """Return the top-ranked archived stories for each search query."""
    queries = spark.createDataFrame(
        [(text,) for text in args.texts], "search_text string"
    )
    hits = (
        ArchiveIndex(spark, args.index)
        .search(queries, args.hits)
        .orderBy("search_text", "hit_no")
    )
    return {"hits": [hit.asDict() for hit in hits.collect()]}


def _run(spark: SparkSession, args: Args) -> dict:
    """Run all stages for one report date, skipping those that are already finished."""
    return WeeklyRun(
        home=args.output,
        report_date=args.date,
        snapshots=_load_snapshots(spark, args),
        feeds=read_lookup_table(spark, args.feeds, schemas.FEEDS),
        translations=_load_translations(spark, args),
        rules=_build_collection_rules(spark, args),
        detector=_build_detector(spark, args),
        summarizer=_build_summarizer(spark, args),
        writer=(
            TrendWriter(_load_stop_words(spark, args))
            if args.discover
            else _build_briefing_writer(args)
        ),
        translator=_build_translator(spark, args),
        report_days=args.days,
        insight_limit=args.limit,
        min_chars=args.min_chars,
        min_corpus_chars=args.min_corpus_chars,
        until=args.until,
    ).run()


def _import_files(spark: SparkSession, args: Args) -> dict:
    """Import folders of daily CSV files into one typed table."""
    files = scan_folders(spark, args.folders)
    return {
        "rows": maintain.import_daily_files(
            files, args.output, args.quarantine, args.tz
        ).count()
    }


def _validate(spark: SparkSession, args: Args) -> dict:
    """List the stored rows that violate the collection rules."""
    return {
        "faults": maintain.validate_store(
            spark, args.store, args.output, args.lookback_days, args.tz
        ).count()
    }


def _refilter(spark: SparkSession, args: Args) -> dict:
    """Drop stored articles that no longer match the updated keyword list."""
    return {
        "days": maintain.refilter_store(spark, args.store, _load_lexicon(spark, args))
    }


def _deduplicate_store(spark: SparkSession, args: Args) -> dict:
    """Deduplicate the store by day and story, keeping the first row and rewriting only files with duplicates."""
    return {"files": len(maintain.deduplicate_store(spark, args.store, args.keys))}


def _run_query(spark: SparkSession, args: Args) -> dict:
    """Run a predefined query on a folder of tables and write its result as Parquet."""
    return {"rows": write_table(args.name(spark, args.data), args.output).count()}


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Args], dict], str]] = {
    "collect": (
        _collect,
        "snapshots feeds keywords store quarantine export desk until sweep-runs lookback-days tz keys",
    ),
    "deliver": (_deliver, "store folders subscriptions all-days tz keys"),
    "store-entries": (_store_entries, "entries keywords store lookback-days tz keys"),
    "merge-files": (_merge_files, "entries keywords output lookback-days tz keys"),
    "ingest": (_ingest, "entries keywords store checkpoint lookback-days tz keys"),
    "report": (_report, "store reports date days export tz keys"),
    "report-from-files": (_report_from_files, "folders output date days keys"),
    "insights": (
        _insights,
        "folders output limit min-chars stop-words summarizer ranker",
    ),
    "translate": (
        _translate,
        "folders output translations min-chars stop-words translator chat key-variable",
    ),
    "briefing": (
        _briefing,
        "folders output keywords translations min-chars min-corpus-chars stop-words translator chat key-variable",
    ),
    "trends": (
        _publish_trends,
        "folders output translations min-chars stop-words translator chat key-variable all-links",
    ),
    "run": (
        _run,
        "snapshots feeds keywords output date translations stop-words summarizer ranker translator chat key-variable"
        " discover until sweep-runs lookback-days days limit min-chars min-corpus-chars tz keys",
    ),
    "learn-translator": (_learn_translator, "translations output"),
    "learn-insights": (_learn_insights, "rows calls output stop-words"),
    "index": (_build_index, "store index"),
    "search": (_search, "index texts hits"),
    "import-files": (_import_files, "folders output quarantine tz"),
    "validate": (_validate, "store output lookback-days tz"),
    "refilter": (_refilter, "store keywords"),
    "drop-repeats": (_deduplicate_store, "store keys"),
    "query": (_run_query, "name data output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result as a line of JSON."""
    parser = argparse.ArgumentParser(prog="feedbrief", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with transient_tables(spark):
        print(json.dumps(args.action(spark, args), default=str))


def _load_snapshots(spark: SparkSession, args: Args) -> DataFrame | LandingArea:
    if args.snapshots.rstrip("/").endswith(".parquet"):
        return read_snapshots(spark, args.snapshots)
    return LandingArea(args.snapshots, sweep_runs=args.sweep_runs)


def _load_lexicon(spark: SparkSession, args: Args) -> Lexicon:
    return Lexicon.from_table(read_lookup_table(spark, args.keywords, schemas.KEYWORDS))


def _build_collection_rules(spark: SparkSession, args: Args) -> CollectionRules:
    return CollectionRules(
        _load_lexicon(spark, args), args.lookback_days, args.tz, args.keys
    )


def _load_stop_words(spark: SparkSession, args: Args) -> StopWords:
    if args.stop_words is None:
        return StopWords.built_in()
    return StopWords.from_table(
        read_lookup_table(spark, args.stop_words, schemas.STOP_WORDS)
    )


def _build_detector(spark: SparkSession, args: Args) -> Detector:
    return _load_stop_words(spark, args).detect_language


def _load_translations(spark: SparkSession, args: Args) -> DataFrame:
    logs = [read_table(spark, path, schemas.TRANSLATIONS) for path in args.translations]
    return union_all(empty_frame(spark, schemas.TRANSLATIONS), *logs)


def _build_summarizer(spark: SparkSession, args: Args) -> Summarizer:
    if args.ranker is not None:
        return InsightRanker.load(spark, args.ranker)
    if args.summarizer is None:
        return extractive_summarizer
    return model_summarizer(
        pretrained_summarizer(args.summarizer), _reply_log_path(args)
    )


def _build_briefing_writer(args: Args) -> BriefingWriter:
    if args.chat is None:
        return outline_writer
    model = hosted_chat_model(*args.chat, key_variable=args.key_variable)
    return ModelWriter(model, _reply_log_path(args), settings.HOSTED_MODEL_CHARS)


def _build_translator(spark: SparkSession, args: Args) -> Translator | None:
    if args.translator is not None:
        return LearnedTranslator.load(spark, args.translator)
    if args.chat is None:
        return None
    return make_model_translator(
        hosted_chat_model(*args.chat, args.key_variable, TRANSLATION_INSTRUCTION),
        _reply_log_path(args),
    )


def _reply_log_path(args: Args) -> str:
    return f"{args.output}/{STATUS_FOLDER}/model_replies"


def _summarize_outcomes(results: DataFrame, errors_path: str) -> dict:
    status_counts = dict(results.groupBy("status").count().collect())
    return status_counts | {
        "folders_without_report": results.sparkSession.read.parquet(errors_path).count()
    }
