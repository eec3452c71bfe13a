"""Process desk folders: import and audit daily files, and build and locate reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from feedbrief.functions.times import combine_date_time
from feedbrief.operators.frames import fill_missing_dates
from feedbrief.operators.ranking import keep_first, add_row_number
from feedbrief.plans.reports import newest_first_order
from feedbrief.schemas import ARTICLE_TEXT, CSV_RECORD, STORY_KEY
from feedbrief.settings import TIME_ZONE
from feedbrief.sources.article_csv import explode_records


def to_typed_articles(parsed_daily: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Convert parsed daily files to typed article rows. An invalid date or time gives a null ``published_at``."""
    records = explode_records(
        parsed_daily, "folder", col("file_date").alias("collection_date")
    )
    published_at = combine_date_time("pub_date", "pub_time", tz).alias("published_at")
    return records.select(
        "folder", "collection_date", "row_no", published_at, *ARTICLE_TEXT.names
    )


def file_audit(parsed_daily: DataFrame) -> DataFrame:
    """Return the load outcome for each date from a folder's first daily file to its last, including missing dates."""
    # An export can have multiple part files. max() works because the outcome names happen to sort by precedence.
    per_day = parsed_daily.groupBy("folder", "file_date").agg(
        F.max("outcome").alias("outcome"),
        when(F.max("outcome") == "loaded", F.sum(size("records"))).alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    return fill_missing_dates(per_day, "file_date", by=["folder"]).fillna(
        {"outcome": "missing", "n_rows": 0}
    )


def build_folder_reports(
    parsed_daily: DataFrame, report_date: date, keys: Sequence[str] = STORY_KEY
) -> DataFrame:
    """Build each folder's deduplicated weekly report from its parsed daily files. The six CSV fields are unchanged."""
    arrival_columns = ["file_date", "file_id", "row_no"]
    deduplicated = keep_first(
        explode_records(parsed_daily, "folder", "file_date", "file_id"),
        [*keys, "folder"],
        arrival_columns,
    )
    # The timestamps are only used for sorting, so parse them as UTC to avoid DST transitions.
    timestamped = deduplicated.withColumn(
        "published_at", combine_date_time("pub_date", "pub_time", "UTC")
    )
    reports = add_row_number(
        timestamped, ["folder"], newest_first_order(arrival_columns), "article_no"
    )
    return reports.select(
        "folder", lit(report_date).alias("report_date"), "article_no", *CSV_RECORD.names
    )


def extract_report_records(parsed_reports: DataFrame) -> DataFrame:
    """Explode parsed report files into records, numbered by ``article_no`` in file order."""
    return explode_records(parsed_reports, "folder", "file_name").withColumnRenamed(
        "row_no", "article_no"
    )


def folders_without_report(files: DataFrame, parsed_reports: DataFrame) -> DataFrame:
    """Return folders that have no report or whose latest report is unreadable, with the reason."""
    outcomes = parsed_reports.select("folder", "file_name", "outcome", "reason")
    folders = files.select("folder").distinct().join(outcomes, "folder", "left")
    return folders.filter(~col("outcome").eqNullSafe("loaded")).fillna(
        {"outcome": "missing", "reason": "the folder holds no report"}
    )
