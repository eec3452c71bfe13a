"""Korean-to-English translation of summaries: backlog, quality checks and the service-backed translator."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    size,
)

from feedbrief.functions.language import Detector, is_korean
from feedbrief.functions.text import trim_whitespace
from feedbrief.models.inference import Model, call_model
from feedbrief.operators.frames import explode_failed_checks
from feedbrief.plans.analysis import (
    filter_by_language,
    is_usable_translation,
    latest_translations,
)
from feedbrief.settings import MIN_SUMMARY_CHARS

# A translator takes one row per distinct Korean ``text`` and adds ``response`` (English) and ``error`` columns.
Translator = Callable[[DataFrame], DataFrame]


def get_translation_backlog(
    report_rows: DataFrame,
    key_columns: Sequence[str],
    detector: Detector,
    translations: DataFrame,
    min_chars: int = MIN_SUMMARY_CHARS,
) -> DataFrame:
    """Return each distinct Korean summary without a usable translation, with its row and report counts."""
    korean_summaries = (
        filter_by_language("ko", report_rows, detector, min_chars)
        .groupBy(col("summary").alias("text"))
        .agg(
            count("*").alias("n_rows"), count_distinct(*key_columns).alias("n_reports")
        )
    )
    attempt_counts = translations.groupBy("text").agg(
        count("*").alias("failed_attempts"),
        count_if(is_usable_translation()).alias("n_usable"),
    )
    return (
        korean_summaries.join(attempt_counts, "text", "left")
        .fillna(0, ["failed_attempts", "n_usable"])
        .filter(col("n_usable") == 0)
        .select(
            "text",
            length("text").cast("long").alias("n_chars"),
            "n_rows",
            "n_reports",
            "failed_attempts",
        )
    )


def find_translation_issues(translations: DataFrame) -> DataFrame:
    """Run quality checks on the translations in use and return one row per translation and ``fault``.

    The translator reported no error for these, so they go into briefings without review. The faults
    are 'empty', 'still_korean' and 'lost_numbers'. The last means that a sequence of three or more
    digits, such as an advisory number, is missing from the English text.
    """

    def extract_numbers(column_name: str) -> Column:
        return regexp_extract_all(column_name, lit("[0-9]{3,}"), 0)

    is_empty = trim_whitespace("text_en") == ""
    checks = {
        "empty": is_empty,
        "still_korean": is_korean("text_en"),
        "lost_numbers": ~is_empty
        & (size(array_except(extract_numbers("text"), extract_numbers("text_en"))) > 0),
    }
    active_translations = latest_translations(translations.filter(isnotnull("text")))
    return explode_failed_checks(active_translations, checks).select(
        "translation_id", "fault", "text", "text_en"
    )


def make_model_translator(model: Model, log_path: str) -> Translator:
    """Create a translator that sends each text to a translation service."""
    return lambda texts: call_model(texts, col("text"), model, log_path)
