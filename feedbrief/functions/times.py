"""Parsing and formatting of publication timestamps, independent of the session and system time zones."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    expr,
    format_string,
    from_utc_timestamp,
    lit,
    lpad,
    regexp_replace,
    split,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    try_element_at,
    unix_micros,
    upper,
    when,
)

from feedbrief.functions.columns import ColumnOrName, collection_literal, let
from feedbrief.functions.text import trim_whitespace
from feedbrief.settings import TIME_ZONE

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_MONTHS = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]

# Time zone abbreviations used in RSS dates. Each maps to a fixed offset, with no DST adjustment.
_ZONE_OFFSETS = {
    "GMT": "+0000",
    "UT": "+0000",
    "UTC": "+0000",
    "KST": "+0900",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
# Groups: day, month, year, hour and minute, seconds, zone.
_RFC_822_PATTERN = (
    rf"(?i)\A(?:[a-z]+, *)?(\d\d?) +({'|'.join(_MONTHS)}) +((?!0000)\d{{4}}|\d\d)"
    rf" +(\d\d:\d\d)(:\d\d)?(?: +([+-]\d{{4}}|{'|'.join(_ZONE_OFFSETS)}))?\z"
)
# Groups: date, hour and minute, seconds, zone.
_ISO_8601_PATTERN = (
    rf"\A({_DATE_PATTERN})(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?\z"
)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def to_local_timestamp(timestamp: ColumnOrName, tz: str = TIME_ZONE) -> Column:
    """Convert a timestamp to local time in ``tz``, as a ``TIMESTAMP_NTZ``."""
    local_micros = unix_micros(from_utc_timestamp(timestamp, tz))
    return timestamp_add(
        "MICROSECOND", local_micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def local_date(timestamp: ColumnOrName, tz: str = TIME_ZONE) -> Column:
    """Return the timestamp's calendar date in ``tz``."""
    return to_local_timestamp(timestamp, tz).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def format_date_time(timestamp: ColumnOrName, tz: str = TIME_ZONE) -> dict[str, Column]:
    """Format a timestamp as ``pub_date`` (yyyy-MM-dd) and ``pub_time`` (HH:mm:ss) in ``tz``; both are '' for null."""
    formatted = coalesce(to_local_timestamp(timestamp, tz).cast("string"), lit(""))
    return {
        "pub_date": substring_index(formatted, " ", 1),
        "pub_time": substring(substring_index(formatted, " ", -1), 1, 8),
    }


def combine_date_time(
    date: ColumnOrName, time: ColumnOrName, tz: str = TIME_ZONE
) -> Column:
    """Parse the output of :func:`format_date_time` into a timestamp; null if either string is missing or invalid."""
    datetime_str = concat(date, lit(" "), time)
    is_well_formed = datetime_str.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z")
    return when(is_well_formed, concat(datetime_str, lit(f" {tz}"))).try_cast(
        "timestamp"
    )


def parse_feed_time(raw: ColumnOrName, tz: str = TIME_ZONE) -> Column:
    """Parse an RFC 822 or ISO 8601 date into a timestamp. Other formats and invalid dates return null.

    The time zone defaults to ``tz``, and an ISO date without a time defaults to midnight.
    """

    def normalize_rfc_822(
        day: Column,
        month: Column,
        year: Column,
        hour_minute: Column,
        seconds: Column,
        zone: Column,
    ):
        month_number = array_position(
            collection_literal(_MONTHS, "array<string>"), month
        )
        offset = coalesce(
            try_element_at(
                collection_literal(_ZONE_OFFSETS, "map<string,string>"), zone
            ),
            _default_if_empty(zone, tz),
        )
        full_year = lpad(year, 4, "20")
        return format_string(
            "%s-%s-%s %s%s %s",
            full_year,
            month_number,
            day,
            hour_minute,
            _default_if_empty(seconds, ":00"),
            offset,
        )

    def normalize_iso_8601(
        date: Column, hour_minute: Column, seconds: Column, zone: Column
    ):
        return concat_ws(
            " ",
            date,
            concat(
                _default_if_empty(hour_minute, "00:00"),
                _default_if_empty(seconds, ":00"),
            ),
            _default_if_empty(zone, tz),
        )

    def normalize(text: Column) -> Column:
        return coalesce(
            _rewrite_match(text, _ISO_8601_PATTERN, 4, normalize_iso_8601),
            _rewrite_match(text, _RFC_822_PATTERN, 6, normalize_rfc_822),
        )

    return let(trim_whitespace(raw), normalize).try_cast("timestamp")


def _rewrite_match(
    text: Column, pattern: str, n_groups: int, formatter: Callable[..., Column]
) -> Column:
    """Apply ``formatter`` to the pattern's uppercased capture groups, or return null if the text does not match."""
    template = " ".join(f"${group + 1}" for group in range(n_groups))
    groups = split(upper(regexp_replace(text, pattern, template)), " ")
    return when(
        text.rlike(pattern),
        let(
            groups, lambda captures: formatter(*(captures[i] for i in range(n_groups)))
        ),
    )


def _default_if_empty(text: Column, default: str) -> Column:
    return when(text == "", default).otherwise(text)
