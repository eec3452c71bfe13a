"""Maintenance jobs that load, import, validate, deduplicate and refilter stored articles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedbrief.functions.keywords import Lexicon
from feedbrief.functions.text import search_text
from feedbrief.jobs.collect import article_store_table
from feedbrief.operators.joins import skew_safe_join
from feedbrief.plans.collection import filter_by_keywords, find_stored_duplicates
from feedbrief.plans.desk_files import file_audit, to_typed_articles
from feedbrief.plans.store import find_store_violations
from feedbrief.schemas import (
    ARTICLE_TEXT,
    ARTICLES,
    DATE,
    TIMESTAMP,
    LONG,
    STORY_KEY,
    STRING,
    build_schema,
)
from feedbrief.settings import LOOKBACK_DAYS, TIME_ZONE
from feedbrief.sinks.table import PartitionedTable, collect_file_names, write_table
from feedbrief.sources.article_csv import daily_files, read_files
from feedbrief.sources.tables import require_columns

IMPORTED_SCHEMA = build_schema(
    build_schema(
        folder=STRING, collection_date=DATE, row_no=LONG, published_at=TIMESTAMP
    ),
    ARTICLE_TEXT,
)


def load_store(articles: DataFrame, store_path: str) -> None:
    """Load existing articles into the store unchanged, overwriting the partitions for their collection dates."""
    article_store_table(articles.sparkSession, store_path).overwrite(articles)


def validate_store(
    spark: SparkSession,
    store_path: str,
    violations_path: str,
    lookback_days: int = LOOKBACK_DAYS,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Write and return the stored rows that fail validation. Raises if a column is missing or has the wrong type."""
    # Read without an explicit schema, because the schema of the files is what is being validated.
    articles = spark.read.parquet(store_path)
    require_columns(articles, ARTICLES)
    return write_table(
        find_store_violations(articles, lookback_days, tz), violations_path
    )


def refilter_store(
    spark: SparkSession, store_path: str, lexicon: Lexicon
) -> Sequence[date]:
    """Delete stored articles that match no keyword, and return the affected partition dates.

    Only files containing such articles are rewritten, once each, so a small lexicon change causes few writes.
    """
    store = article_store_table(spark, store_path)
    file_names = collect_file_names(
        store.locate(store.partitions()).filter(~lexicon.matches(search_text()))
    )
    store.rewrite_files(file_names, lambda df: filter_by_keywords(df, lexicon))
    return store.partitions_holding(file_names)


def deduplicate_store(
    spark: SparkSession, store_path: str, keys: Sequence[str] = STORY_KEY
) -> list[str]:
    """Keep the first collected row per story and collection date, and return the names of the rewritten files."""
    store = article_store_table(spark, store_path)
    return store.replace_rows(
        find_stored_duplicates(
            store.locate(store.partitions()), [*keys, "collection_date"]
        )
    )


def import_daily_files(
    files: DataFrame, table_path: str, quarantine_path: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Import daily CSV files into a table partitioned by collection date, and return that table.

    The import is idempotent: a file's records replace any previously imported from it. Only the data files that
    contain replaced records are rewritten, so importing a new desk rewrites none. This run's unreadable files are
    listed at ``quarantine_path`` with the failure reason.
    """
    parsed_files = read_files(daily_files(files))
    write_table(
        parsed_files.filter(col("outcome") == "unreadable").drop("records"),
        quarantine_path,
    )
    join_keys = ["folder", "collection_date"]
    source_keys_df = (
        parsed_files.filter(col("outcome") != "unreadable")
        .select("folder", "file_date")
        .toDF(*join_keys)
    )
    table = PartitionedTable(
        files.sparkSession, table_path, IMPORTED_SCHEMA, "collection_date"
    )
    dates = table.partitions_of(source_keys_df)
    incoming_df = to_typed_articles(parsed_files, tz)
    if {*dates} & {*table.partitions()}:
        table.replace_rows(
            skew_safe_join(table.locate(dates), source_keys_df, join_keys, "left_semi"),
            additions=incoming_df,
        )
    else:
        table.overwrite(incoming_df)
    return table.read()


def audit_daily_files(files: DataFrame, audit_path: str) -> DataFrame:
    """Write and return the status of each folder's daily files: loaded, empty, unreadable or missing."""
    return write_table(file_audit(read_files(daily_files(files))), audit_path)
