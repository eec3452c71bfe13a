"""Queries that build and compare weekly reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedbrief.jobs import report
from feedbrief.jobs.analyse import load_latest_reports
from feedbrief.plans import reports
from feedbrief.plans.desk_files import extract_report_records
from feedbrief.queries import sql_parts as sql
from feedbrief.queries.dataset import REPORT_KEY_COLUMNS, REPORT_DATE, Dataset
from feedbrief.workspace import new_scratch_path

# Report date used for reports built from the desks' daily files.
FOLDER_REPORT_DATE = date(2024, 2, 1)

REPORT_COLUMNS = [
    "report_date",
    "article_no",
    "article_id",
    "published_at",
    "title",
    "link",
]


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the week's deduplicated stories, newest first, under the report date and export them as CSV."""
    articles = Dataset(spark, data_dir)["articles"]
    output_dir = new_scratch_path(spark, "weekly")
    published = report.publish_weekly_report(
        articles,
        f"{output_dir}/reports",
        REPORT_DATE,
        export_folder=f"{output_dir}/csv",
    )
    return published.select(*REPORT_COLUMNS, "summary", "source")


WEEKLY_REPORT_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, {sql.build_reports_cte(f"SELECT DATE '{REPORT_DATE}' AS report_date")}
SELECT {", ".join(REPORT_COLUMNS)}, summary, source FROM reports"""


def rolling_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the weekly report for every date in a single job and return the headlines."""
    articles = Dataset(spark, data_dir)["articles"]
    return report.backfill_reports(articles, new_scratch_path(spark, "reports")).select(
        *REPORT_COLUMNS
    )


ROLLING_REPORTS_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, {sql.build_reports_cte("FROM calendar")}
SELECT {", ".join(REPORT_COLUMNS)} FROM reports"""


def weekly_report_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly report deduplicated by link, so a retitled article appears only once."""
    return reports.build_weekly_report_by_link(
        Dataset(spark, data_dir)["articles"], REPORT_DATE
    )


REPORT_BY_LINK_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, counted AS (
    SELECT *, if(link = '', title, '') AS lone_title, count(*) OVER same_link AS n_rows,
           count(DISTINCT title) OVER same_link AS n_titles
    FROM stored WHERE collection_date BETWEEN DATE '{REPORT_DATE}' - 7 AND DATE '{REPORT_DATE}'
    WINDOW same_link AS (PARTITION BY link, if(link = '', title, ''))
)
SELECT row_number() OVER (ORDER BY {sql.NEWEST_FIRST}) AS article_no, article_id, published_at, title, link,
       n_rows, n_titles
FROM ({sql.first_row_per_key("counted", "link, lone_title")})"""


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the weekly report against the previous week's, marking each story as ``new``, ``carried`` or ``gone``."""
    return reports.diff_reports(Dataset(spark, data_dir)["articles"], REPORT_DATE)


REPORT_CHANGES_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, {sql.build_reports_cte(f"SELECT DATE '{REPORT_DATE}' - unnest([0, 7]) AS report_date")}
SELECT title, link,
       CASE WHEN earlier.article_no IS NULL THEN 'new' WHEN later.article_no IS NULL THEN 'gone' ELSE 'carried' END
           AS state,
       later.article_no, earlier.article_no AS previous_no,
       coalesce(later.summary <> earlier.summary, false) AS summary_changed
FROM (FROM reports WHERE report_date = '{REPORT_DATE}') later
FULL JOIN (FROM reports WHERE report_date < '{REPORT_DATE}') earlier USING (title, link)"""


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored row count, new story count and weekly report size for each calendar date."""
    return reports.compute_daily_counts(Dataset(spark, data_dir)["articles"])


RUN_COUNTS_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, sightings AS (
    SELECT collection_date, (title, link) AS story, min(collection_date) OVER (PARTITION BY title, link) AS first_date
    FROM stored
)
SELECT report_date AS run_date, count(*) FILTER (collection_date = report_date) AS n_stored,
       count(DISTINCT story) FILTER (collection_date = report_date) AS n_stories,
       count(DISTINCT story) FILTER (first_date = report_date) AS n_new,
       count(DISTINCT collection_date) AS days_loaded, count(story) AS window_rows,
       count(DISTINCT story) AS report_size
FROM calendar LEFT JOIN sightings ON collection_date BETWEEN report_date - 7 AND report_date
GROUP BY report_date"""


def weekly_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each desk's weekly report from its daily CSV files and write it as CSV."""
    files = Dataset(spark, data_dir)["daily_files"]
    output_dir = new_scratch_path(spark, "desk-reports")
    return report.publish_folder_reports(
        files, f"{output_dir}/csv", f"{output_dir}/skipped", FOLDER_REPORT_DATE
    )


def latest_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from each folder's most recently modified weekly report."""
    files = Dataset(spark, data_dir)["report_files"]
    return extract_report_records(
        load_latest_reports(files, new_scratch_path(spark, "report-errors"))
    )


def report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report rows that duplicate a story, have an invalid timestamp, or violate newest-first ordering."""
    return reports.find_report_violations(
        Dataset(spark, data_dir)["report_rows"], REPORT_KEY_COLUMNS
    )


REPORT_VIOLATIONS_SQL = """
WITH timed AS (
    SELECT *, try_strptime(pub_date || ' ' || pub_time, '%Y-%m-%d %H:%M:%S') AS parsed,
           if(parsed::VARCHAR = pub_date || ' ' || pub_time, parsed, '-infinity') AS moment
    FROM report_rows
), checked AS (
    SELECT report_id, article_no, NOT isfinite(moment) AS invalid_time,
           lag(article_no) OVER report = article_no - 1 AND moment > lag(moment) OVER report AS out_of_order,
           article_no > min(article_no) OVER (PARTITION BY report_id, coalesce(title, ''), coalesce(link, ''))
               AS "repeat"
    FROM timed WINDOW report AS (PARTITION BY report_id ORDER BY article_no)
)
SELECT report_id, article_no, fault
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (report_id, article_no)) INTO NAME fault VALUE broken) WHERE broken"""
