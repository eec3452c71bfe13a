"""Jobs that publish weekly reports from the article store or from folders of daily files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedbrief.functions.times import format_date_time
from feedbrief.operators.frames import union_all
from feedbrief.plans.desk_files import build_folder_reports
from feedbrief.plans.reports import (
    is_in_report_window,
    build_rolling_reports,
    build_weekly_report,
)
from feedbrief.schemas import ARTICLE_CSV_COLUMNS, REPORTS, STORY_KEY
from feedbrief.settings import REPORT_DAYS, TIME_ZONE
from feedbrief.sinks.files import build_relative_path, write_csv_files, write_csv_parts
from feedbrief.sinks.table import PartitionedTable, write_table
from feedbrief.sources.article_csv import WEEKLY_FILE, daily_files, read_files


def report_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of published reports, partitioned by report date."""
    return PartitionedTable(spark, path, REPORTS, "report_date")


def publish_weekly_report(
    articles: DataFrame,
    reports_path: str,
    report_date: date,
    report_days: int = REPORT_DAYS,
    export_folder: str | None = None,
    tz: str = TIME_ZONE,
    keys: Sequence[str] = STORY_KEY,
) -> DataFrame:
    """Write the report to its date partition, optionally export it as CSV part files, and return it.

    If the window has no articles, no report is created and any existing report for this date is truncated.
    """
    spark = articles.sparkSession
    table = report_table(spark, reports_path)
    export_name = WEEKLY_FILE % report_date
    report = build_weekly_report(articles, report_date, report_days, keys)
    should_truncate = report_date in table.partitions() and report.isEmpty()
    table.overwrite(report, clustered=True)
    table.empty_out([report_date] if should_truncate else [])
    if export_folder is not None:
        export_df = report.withColumns(format_date_time("published_at", tz))
        export_df = (
            union_all(export_df, spark.range(1).select())
            if should_truncate
            else export_df
        )
        write_csv_parts(
            export_df,
            export_folder,
            lit(export_name),
            "article_no",
            ARTICLE_CSV_COLUMNS,
        )
    return table.read([report_date])


def backfill_reports(
    articles: DataFrame,
    reports_path: str,
    report_days: int = REPORT_DAYS,
    keys: Sequence[str] = STORY_KEY,
) -> DataFrame:
    """Write a report for every date in the articles' date range, and return all stored reports.

    Existing reports in that range are truncated if their window is now empty.
    """
    table = report_table(articles.sparkSession, reports_path)
    existing_dates = table.partitions()
    reports = build_rolling_reports(articles, report_days, keys)
    table.overwrite(reports, clustered=True)
    if existing_dates and (written_dates := table.partitions_of(reports)):
        table.empty_out(
            [
                day
                for day in {*existing_dates} - {*written_dates}
                if written_dates[0] < day < written_dates[-1]
            ]
        )
    return table.read()


def publish_folder_reports(
    files: DataFrame,
    export_root: str,
    skipped_path: str,
    report_date: date,
    report_days: int = REPORT_DAYS,
    keys: Sequence[str] = STORY_KEY,
) -> DataFrame:
    """Write each folder's weekly report CSV to the matching folder under ``export_root``, and return the rows.

    Empty and unreadable daily files are listed at ``skipped_path``. Folders with no successfully loaded file
    get no report.
    """
    parsed_files = read_files(
        daily_files(files).filter(
            is_in_report_window("file_date", report_date, report_days)
        )
    )
    is_loaded = col("outcome") == "loaded"
    write_table(parsed_files.filter(~is_loaded).drop("records"), skipped_path)
    reports = build_folder_reports(parsed_files, report_date, keys)
    path = build_relative_path("folder", lit(WEEKLY_FILE % report_date))
    reports_with_placeholders = union_all(
        reports, parsed_files.filter(is_loaded).select("folder")
    )
    write_csv_files(
        reports_with_placeholders, export_root, path, "article_no", ARTICLE_CSV_COLUMNS
    )
    return reports
