"""Input tables for the predefined queries."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedbrief import schemas
from feedbrief.functions.keywords import Lexicon
from feedbrief.functions.language import Detector, StopWords
from feedbrief.plans.analysis import briefing_articles
from feedbrief.plans.collection import CollectionRules
from feedbrief.sources.feeds import read_snapshots
from feedbrief.sources.tables import read_table, read_table_repartitioned, replay_table
from feedbrief.workspace import new_scratch_path

# A feed is domestic if its URL contains one of these substrings.
DOMESTIC = ("kr.example", "korea.test")

# Report date used by the queries on the article store.
REPORT_DATE = date(2024, 3, 4)

# Key columns that identify a report in report_rows.
REPORT_KEY_COLUMNS = ["report_id"]

STREAM_BATCHES = 3

TABLES = {
    "feeds": schemas.FEEDS,
    "keywords": schemas.KEYWORDS,
    "stop_words": schemas.STOP_WORDS,
    "feed_payloads": schemas.SNAPSHOTS,
    "feed_entries": schemas.ENTRIES,
    "articles": schemas.ARTICLES,
    "daily_files": schemas.FILES,
    "report_files": schemas.FILES,
    "report_rows": schemas.REPORT_ROWS,
    "translations": schemas.TRANSLATIONS,
    "model_calls": schemas.MODEL_CALLS,
    "reviewed_articles": schemas.LABELLED_ARTICLES,
    "entities": schemas.ENTITIES,
    "briefing_drafts": schemas.BRIEFING_DRAFTS,
}


@dataclass(frozen=True)
class Dataset:
    """A directory containing each table in :data:`TABLES` as a ``<name>.parquet`` file or subdirectory."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLES[name])

    def spread(self, name: str) -> DataFrame:
        """Read and repartition the table, for queries that start with expensive text processing."""
        return read_table_repartitioned(self.spark, self.path(name), TABLES[name])

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream(self, name: str) -> DataFrame:
        """Replay the whole table as a stream of several micro-batches."""
        landing_dir = new_scratch_path(self.spark, f"{name}-landing")
        return replay_table(
            self.spark, self.path(name), TABLES[name], landing_dir, STREAM_BATCHES
        )

    def snapshots(self) -> DataFrame:
        return read_snapshots(self.spark, self.path("feed_payloads"))

    def lexicon(self) -> Lexicon:
        return Lexicon.from_table(self["keywords"])

    def rules(self) -> CollectionRules:
        return CollectionRules(self.lexicon())

    def stop_words(self) -> StopWords:
        return StopWords.from_table(self["stop_words"])

    def detector(self) -> Detector:
        return self.stop_words().detect_language

    def briefing_articles(self) -> DataFrame:
        """Return the report rows that have an English body."""
        return briefing_articles(
            self.spread("report_rows"), self.detector(), self["translations"]
        )

    def reports(self) -> DataFrame:
        """Return the distinct report keys in report_rows."""
        return self["report_rows"].select(*REPORT_KEY_COLUMNS).distinct()
