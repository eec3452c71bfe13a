"""Analyze the remote model call log: call outcomes, pending work and response quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lag,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from feedbrief.functions.columns import floor_div
from feedbrief.functions.language import Detector, StopWords, is_korean
from feedbrief.functions.outcomes import (
    briefing_text,
    call_status,
    rate_limited,
    is_successful,
)
from feedbrief.functions.text import words
from feedbrief.functions.times import MICROS_PER_MINUTE, local_date, micros_between
from feedbrief.operators.frames import with_column_no_pushdown
from feedbrief.operators.ranking import keep_first
from feedbrief.plans.analysis import normalize_article_text, filter_by_language
from feedbrief.plans.insights import format_insight_rows
from feedbrief.settings import TIME_ZONE

EPISODE_GAP_MINUTES = 10

_ARTICLE_KEY = ["report_id", "article_no"]
# Matches the start of a line and any Markdown heading or emphasis markers. Only a line feed ends a line.
_LINE_START_PATTERN = r"(?md)^[#* ]*+"
_CHAPTER_NUMBER_PATTERN = r"[0-9]++\. "
CHAPTER_START_PATTERN = _LINE_START_PATTERN + _CHAPTER_NUMBER_PATTERN


def count_calls(calls: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Per day and task, how many calls succeeded, were rate-limited or failed."""
    distinct_calls = calls.select(
        "call_id",
        local_date("called_at", tz).alias("call_date"),
        "task",
        "report_id",
        call_status().alias("status"),
    ).distinct()
    return distinct_calls.groupBy("call_date", "task").agg(
        count("*").alias("n_calls"),
        *(
            count_if(col("status") == status).alias(f"n_{status}")
            for status in ("ok", "rate_limited", "failed")
        ),
        count_distinct("report_id").alias("n_reports"),
    )


def select_final_calls(calls: DataFrame, task: str, keys: Sequence[str]) -> DataFrame:
    """Return the task's latest successful call per key, or its latest call if none succeeded."""
    order = [is_successful().desc(), desc("called_at"), desc("call_id")]
    return keep_first(calls.filter(col("task") == task), keys, order)


def extract_logged_insights(report_rows: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the insight for each report row with a logged call, using placeholders for failures."""
    responses = normalize_article_text(
        report_rows.join(
            select_final_calls(calls, "insight", _ARTICLE_KEY), _ARTICLE_KEY
        )
    )
    return format_insight_rows(responses, ["report_id"])


def extract_logged_briefings(calls: DataFrame) -> DataFrame:
    """Return the text of each report's briefing file, built from the response or, on failure, the error."""
    final_calls = select_final_calls(calls, "briefing", ["report_id"])
    return final_calls.select(
        "report_id",
        "call_id",
        call_status().alias("status"),
        briefing_text().alias("text"),
    )


def find_pending_insights(
    report_rows: DataFrame, calls: DataFrame, detector: Detector
) -> DataFrame:
    """Return the English articles that have no successful insight call yet, with the reason."""
    attempt = struct("called_at", "call_id", rate_limited().alias("rate_limited"))
    attempt_stats = (
        calls.filter(col("task") == "insight")
        .groupBy(*_ARTICLE_KEY)
        .agg(
            count_distinct("call_id").alias("n_attempts"),
            bool_or(is_successful()).alias("finished"),
            F.max(attempt).alias("latest"),
        )
    )
    pending_rows = report_rows.join(attempt_stats, _ARTICLE_KEY, "left").filter(
        ~col("finished").eqNullSafe(True)
    )
    reason = when(isnull("latest"), "never_called").when(
        col("latest.rate_limited"), "rate_limited"
    )
    return filter_by_language("en", pending_rows, detector).select(
        *_ARTICLE_KEY,
        coalesce("n_attempts", lit(0)).alias("n_attempts"),
        col("latest.called_at").alias("last_called_at"),
        reason.otherwise("failed").alias("reason"),
    )


def insight_grounding(
    report_rows: DataFrame, calls: DataFrame, stop_words: StopWords
) -> DataFrame:
    """For each generated insight, return the words absent from its article and the share that are present."""
    insight_words = _replies(calls, "insight").select(
        "call_id",
        *_ARTICLE_KEY,
        stop_words.removed_from(array_distinct(words("response")), "en").alias(
            "claimed"
        ),
    )
    unsupported = sort_array(array_except("claimed", words("title", "summary")))
    n_words = size("claimed").cast("long")
    return with_column_no_pushdown(
        insight_words.join(report_rows, _ARTICLE_KEY), "unsupported", unsupported
    ).select(
        "call_id",
        *_ARTICLE_KEY,
        n_words.alias("n_words"),
        "unsupported",
        try_divide(n_words - size("unsupported"), n_words).alias("grounded_share"),
    )


def check_briefing_rules(calls: DataFrame) -> DataFrame:
    """Check that each generated briefing is in Korean, has chapters, cites no article numbers and has no conclusion."""
    citation_pattern = r"(?i)(?:article|기사) *+\[?[0-9]"
    conclusion_pattern = (
        rf"(?i){_LINE_START_PATTERN}(?:{_CHAPTER_NUMBER_PATTERN})?(?:conclusion|결론)"
    )
    check_results = _replies(calls, "briefing").select(
        "call_id",
        "report_id",
        is_korean("response").alias("korean"),
        regexp_count("response", lit(CHAPTER_START_PATTERN))
        .cast("long")
        .alias("n_chapters"),
        regexp_count("response", lit(citation_pattern))
        .cast("long")
        .alias("n_citations"),
        col("response").rlike(conclusion_pattern).alias("has_conclusion"),
    )
    return check_results.withColumn(
        "passed",
        expr("korean AND n_chapters > 0 AND n_citations = 0 AND NOT has_conclusion"),
    )


def sessionize_rate_limited_calls(
    rate_limited_calls: DataFrame, gap_minutes: int = EPISODE_GAP_MINUTES
) -> DataFrame:
    """Group rate-limited calls into episodes per task; a pause of ``gap_minutes`` ends one.

    A session window would send all calls of a task through one sort. Calls in the same slot of that
    length always share an episode, so only the slots, which the calendar bounds, are put in order.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    time_range_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    time_bucket = floor_div(unix_micros("called_at"), gap_micros).alias("slot")
    per_report = rate_limited_calls.groupBy("task", time_bucket, "report_id").agg(
        F.min("called_at").alias("first_at"),
        F.max("called_at").alias("last_at"),
        count_distinct("call_id").alias("n_calls"),
    )
    task_window = Window.partitionBy("task").orderBy("slot")
    is_new_episode = (
        micros_between(lag("last_at").over(task_window), "first_at") >= gap_micros
    )
    buckets = per_report.groupBy("task", "slot").agg(*time_range_aggs)
    episodes = buckets.select(
        "task", "slot", count_if(is_new_episode).over(task_window).alias("episode")
    )
    return (
        per_report.join(episodes, ["task", "slot"])
        .groupBy("task", "episode")
        .agg(
            *time_range_aggs,
            F.sum("n_calls").alias("n_calls"),
            count_distinct("report_id").alias("n_reports"),
        )
        .drop("episode")
    )


def _replies(calls: DataFrame, task: str) -> DataFrame:
    return (
        calls.filter((col("task") == task) & is_successful())
        .select("call_id", *_ARTICLE_KEY, "response")
        .distinct()
    )
