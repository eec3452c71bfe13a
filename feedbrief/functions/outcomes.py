"""Model call status expressions and the placeholder text published for failed calls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from feedbrief.functions.columns import or_empty
from feedbrief.functions.text import contains_any, trim_whitespace

# Phrases that identify a quota or rate limit error. These calls can be retried later unchanged.
RATE_LIMIT_PHRASES = ("quota", "rate limit")

# Fixed strings used in the published insight and briefing files.
INSIGHT_FAILURE_TEMPLATE = "(Insight extraction failed: %s)"
BRIEFING_FAILURE_TEMPLATE = "(상위 레벨 종합 인사이트 추출 실패: %s)"
BRIEFING_TOO_SHORT_MESSAGE = "기사 내용이 부족하여 브리핑을 작성하지 않았습니다. (Too little content for a briefing.)"
BRIEFING_END_MARKER = "\n\n--- End of Overall Insights ---"


def is_successful() -> Column:
    """Check whether ``response`` is non-null and ``error`` is null. An empty string still counts as an error."""
    return isnull("error") & isnotnull("response")


def rate_limited() -> Column:
    """Check whether ``error`` mentions a quota or rate limit, case-insensitively."""
    return contains_any(lower("error"), RATE_LIMIT_PHRASES)


def call_status() -> Column:
    """Return 'ok', 'rate_limited' or 'failed', based on ``response`` and ``error``."""
    return (
        when(is_successful(), "ok")
        .when(rate_limited(), "rate_limited")
        .otherwise("failed")
    )


def insight_text() -> Column:
    """Return ``response``, or a placeholder containing ``error`` if the call failed."""
    return when(is_successful(), col("response")).otherwise(
        format_string(INSIGHT_FAILURE_TEMPLATE, or_empty("error"))
    )


def briefing_text() -> Column:
    """Return the trimmed ``response``, or a placeholder containing ``error``, followed by the end marker."""
    failure_text = format_string(BRIEFING_FAILURE_TEMPLATE, or_empty("error"))
    return concat(
        when(is_successful(), trim_whitespace("response")).otherwise(failure_text),
        lit(BRIEFING_END_MARKER),
    )
