"""Weekly reports: deduplicated stories from a window of collection dates, sorted newest first."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc_nulls_last,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from feedbrief.functions.columns import ColumnOrName
from feedbrief.functions.times import combine_date_time
from feedbrief.operators.frames import (
    fill_missing_dates,
    union_all,
    explode_failed_checks,
)
from feedbrief.operators.ranking import keep_first, add_row_number
from feedbrief.plans.store import (
    get_arrival_order_columns,
    deduplicate_stories,
    fill_null_text,
)
from feedbrief.schemas import STORY_KEY
from feedbrief.settings import REPORT_DAYS


def is_in_report_window(
    date_col: str, report_date: date, report_days: int = REPORT_DAYS
) -> Column:
    """Return whether the date is in the report window. Both bounds are inclusive, so 7 days span 8 dates."""
    return col(date_col).between(report_date - timedelta(days=report_days), report_date)


def report_dates_covering(
    date_col: ColumnOrName, report_days: int = REPORT_DAYS
) -> Column:
    """Return the dates of all reports whose window contains the given date."""
    return sequence(date_col, date_add(date_col, report_days))


def newest_first_order(arrival_cols: Sequence[str]) -> list[ColumnOrName]:
    """Return the report sort order: publication time descending, nulls last, ties broken by arrival order."""
    return [desc_nulls_last("published_at"), *arrival_cols]


def assemble_reports(articles: DataFrame, keys: Sequence[str] = STORY_KEY) -> DataFrame:
    """Deduplicate articles per ``report_date`` and number them with ``article_no``.

    Deduplication precedes sorting, so a story's first collected version is kept even if a later one is newer.
    """
    deduplicated = deduplicate_stories(articles, "report_date", keys=keys)
    return add_row_number(
        deduplicated,
        ["report_date"],
        newest_first_order(get_arrival_order_columns(articles)),
        "article_no",
    )


def build_weekly_report(
    articles: DataFrame,
    report_date: date,
    report_days: int = REPORT_DAYS,
    keys: Sequence[str] = STORY_KEY,
) -> DataFrame:
    """Build the report for one date, reading only the store partitions in its window."""
    return assemble_reports(
        _get_report_window_rows(articles, report_date, report_days), keys
    )


def build_rolling_reports(
    articles: DataFrame, report_days: int = REPORT_DAYS, keys: Sequence[str] = STORY_KEY
) -> DataFrame:
    """Build a report for every date from the store's first collection date to its last."""
    last_date = articles.agg(F.max("collection_date")).scalar()
    # A story has at most one row per day here, so repartitioning by story key cannot cause skew. Its rows are
    # then exploded into the overlapping windows and deduplicated within the partition, without another shuffle.
    per_day = deduplicate_stories(articles, "collection_date", keys=keys).repartition(
        *keys
    )
    exploded = per_day.withColumn(
        "report_date", explode(report_dates_covering("collection_date", report_days))
    )
    return assemble_reports(exploded.filter(col("report_date") <= last_date), keys)


def build_weekly_report_by_link(
    articles: DataFrame, report_date: date, report_days: int = REPORT_DAYS
) -> DataFrame:
    """Build a report deduplicated by link, merging retitled copies. Rows without a link are deduplicated by title."""
    arrival_cols = get_arrival_order_columns(articles)
    deduplicated = (
        fill_null_text(_get_report_window_rows(articles, report_date, report_days))
        .groupBy("link", when(col("link") == "", col("title")), "report_date")
        .agg(
            F.min(struct(*arrival_cols, "published_at", "title")).alias("first"),
            count("*").alias("n_rows"),
            count_distinct("title").alias("n_titles"),
        )
        .select("report_date", "first.*", "link", "n_rows", "n_titles")
    )
    report = add_row_number(
        deduplicated, ["report_date"], newest_first_order(arrival_cols), "article_no"
    )
    return report.select(
        "article_no", "article_id", "published_at", *STORY_KEY, "n_rows", "n_titles"
    )


def diff_reports(
    articles: DataFrame, report_date: date, report_days: int = REPORT_DAYS
) -> DataFrame:
    """Compare a report with the previous one, classifying each story as 'new', 'carried' or 'gone'."""
    previous_date = report_date - timedelta(days=report_days)
    window_rows = union_all(
        *(
            _get_report_window_rows(articles, day, report_days)
            for day in (previous_date, report_date)
        )
    )
    reports = assemble_reports(window_rows.drop("source"))
    is_current = col("report_date") == report_date
    compared = reports.groupBy(*STORY_KEY).agg(
        F.max(when(is_current, col("article_no"))).alias("article_no"),
        F.max(when(~is_current, col("article_no"))).alias("previous_no"),
        (F.min("summary") != F.max("summary")).alias("summary_changed"),
    )
    state = (
        when(isnull("previous_no"), "new")
        .when(isnull("article_no"), "gone")
        .otherwise("carried")
    )
    return compared.select(
        *STORY_KEY, state.alias("state"), "article_no", "previous_no", "summary_changed"
    )


def compute_daily_counts(
    articles: DataFrame, report_days: int = REPORT_DAYS
) -> DataFrame:
    """For each calendar date, compute the stored counts and the size of the report ending on that date.

    Report sizes are computed without building the reports. A story enters the sliding window when it
    occurs after a gap longer than the window, and exits one window length after its last occurrence
    before such a gap. The report size is cumulative entries minus cumulative exits.
    """
    day = col("collection_date")
    story_window = Window.partitionBy(*STORY_KEY).orderBy(day)
    days_since_previous = datediff(day, lag(day).over(story_window))
    days_until_next = datediff(lead(day).over(story_window), day)
    per_story_day = (
        fill_null_text(articles)
        .groupBy(*STORY_KEY, day)
        .count()
        .select(
            day.alias("run_date"),
            "count",
            days_since_previous.isNull().alias("new"),
            coalesce(days_since_previous > report_days, lit(True)).alias("enters"),
            coalesce(days_until_next > report_days, lit(True)).alias("leaves"),
        )
    )
    per_day = per_story_day.groupBy("run_date").agg(
        F.sum("count").alias("n_stored"),
        count("*").alias("n_stories"),
        count_if("new").alias("n_new"),
        count_if("enters").alias("n_entering"),
        count_if("leaves").alias("n_leaving"),
    )
    cumulative_window = Window.orderBy("run_date")
    report_window = cumulative_window.rowsBetween(-report_days, 0)
    expired_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, -report_days - 1
    )
    cumulative_exits = coalesce(F.sum("n_leaving").over(expired_window), lit(0))
    return (
        fill_missing_dates(per_day, "run_date")
        .fillna(0)
        .select(
            "run_date",
            "n_stored",
            "n_stories",
            "n_new",
            count_if(col("n_stored") > 0).over(report_window).alias("days_loaded"),
            F.sum("n_stored").over(report_window).alias("window_rows"),
            (F.sum("n_entering").over(cumulative_window) - cumulative_exits).alias(
                "report_size"
            ),
        )
    )


def find_report_violations(report_rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Validate finished reports, returning one row per failed check, named in ``fault``.

    Insights and briefings assume that a report is deduplicated and sorted newest first. 'repeat' marks
    a duplicate of an earlier row's story, 'invalid_time' a missing or unparseable date and time, and
    'out_of_order' a row that should sort before the row with the previous ``article_no``.
    """
    row_key = [*by, "article_no"]
    timestamps = report_rows.select(
        *row_key, combine_date_time("pub_date", "pub_time", "UTC").alias("time")
    )
    previous_rows = timestamps.select(
        *by,
        (col("article_no") + 1).alias("article_no"),
        struct("time").alias("preceding")
    )
    first_rows = keep_first(
        fill_null_text(report_rows), [*STORY_KEY, *by], ["article_no"]
    ).select(*row_key, lit(1).alias("first"))
    time = col("time")
    previous_time = col("preceding.time")
    checks = {
        "repeat": isnull("first"),
        "invalid_time": time.isNull(),
        "out_of_order": time.isNotNull()
        & isnotnull("preceding")
        & (previous_time.isNull() | (time > previous_time)),
    }
    joined = timestamps.join(previous_rows, row_key, "left").join(
        first_rows, row_key, "left"
    )
    return explode_failed_checks(joined, checks).select(*row_key, "fault")


def _get_report_window_rows(
    articles: DataFrame, report_date: date, report_days: int
) -> DataFrame:
    window_rows = articles.filter(
        is_in_report_window("collection_date", report_date, report_days)
    )
    return window_rows.withColumn("report_date", lit(report_date))
