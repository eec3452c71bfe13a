"""Feed monitoring: detect feeds that are silent, failing or polled too infrequently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from feedbrief.functions.columns import floor_div, or_empty, null_if_empty
from feedbrief.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, micros_between
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.ranking import add_row_number
from feedbrief.operators.runs import find_consecutive_runs
from feedbrief.settings import LOOKBACK_DAYS
from feedbrief.workspace import materialize

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def fetch_outcomes(snapshots: DataFrame) -> DataFrame:
    """Return each fetch without its payload, flagged ``failed`` on an error or a null or empty payload."""
    failed = isnotnull("error") | isnull("payload") | (length("payload") == 0)
    return snapshots.select(
        "snapshot_id", "feed_pos", "collected_at", "error", failed.alias("failed")
    )


def feed_outages(snapshots: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return each feed's runs of consecutive failed fetches. ``beyond_lookback`` marks outages that lose articles."""
    fetches = materialize(fetch_outcomes(snapshots).distinct())
    runs = find_consecutive_runs(
        fetches,
        ["feed_pos"],
        ["collected_at", "snapshot_id"],
        ["failed"],
        carry=["error"],
    )
    last_good_at = col("before.collected_at")
    recovered_at = col("after.collected_at")
    return runs.filter("failed").select(
        "feed_pos",
        # Failed and successful runs alternate, so every second run is an outage.
        floor_div(col("run_no") + 1, 2).alias("outage_no"),
        col("first.collected_at").alias("started_at"),
        col("n_rows").alias("n_failed"),
        col("first.error").alias("first_error"),
        last_good_at.alias("last_good_at"),
        recovered_at.alias("recovered_at"),
        _gap_exceeds_days(last_good_at, recovered_at, lookback_days).alias(
            "beyond_lookback"
        ),
    )


def feed_health(
    feeds: DataFrame, entries: DataFrame, stalled_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Classify each registered feed as 'active', 'stalled' (no new link in ``stalled_days``) or 'silent' (no entries)."""
    poll_stats = (
        entries.select("entry_id", "feed_pos", "collected_at")
        .distinct()
        .groupBy("feed_pos")
        .agg(
            count_distinct("collected_at").alias("n_polls"),
            count("*").alias("n_entries"),
            F.max("collected_at").alias("last_poll_at"),
        )
    )
    link_stats = (
        entries.filter(col("link") != "")
        .groupBy("feed_pos", "link")
        .agg(F.min("collected_at").alias("first_at"))
        .groupBy("feed_pos")
        .agg(count("*").alias("n_links"), F.max("first_at").alias("last_new_at"))
    )
    latest_poll_at = entries.agg(F.max("collected_at")).scalar()
    is_stalled = isnull("last_new_at") | _gap_exceeds_days(
        col("last_new_at"), latest_poll_at, stalled_days
    )
    state = (
        when(col("n_entries") == 0, "silent")
        .when(is_stalled, "stalled")
        .otherwise("active")
    )
    count_cols = ["n_polls", "n_entries", "n_links"]
    return (
        feeds.join(poll_stats, "feed_pos", "left")
        .join(link_stats, "feed_pos", "left")
        .fillna(0, count_cols)
        .select(
            "feed_pos",
            "feed_url",
            *count_cols,
            "last_poll_at",
            "last_new_at",
            state.alias("state"),
        )
    )


def feed_turnover(entries: DataFrame) -> DataFrame:
    """Compare each poll's links with the feed's previous poll. No overlap means articles may have been missed."""
    poll_links = entries.select(
        "feed_pos", "collected_at", null_if_empty("link").alias("link")
    ).distinct()
    link_counts = poll_links.groupBy("feed_pos", "collected_at").agg(
        count("link").alias("n_links")
    )
    polls = add_row_number(link_counts, ["feed_pos"], ["collected_at"], "poll_no")
    previous_polls = polls.select(
        "feed_pos",
        (col("poll_no") + 1).alias("poll_no"),
        col("collected_at").alias("previous_at"),
        col("n_links").alias("n_before"),
    )
    # Emit each link for its own poll (age 0) and the next (age 1). A poll with both ages retained the link.
    exploded_links = (
        entries.filter(col("link") != "")
        .join(polls, ["feed_pos", "collected_at"])
        .select(
            "feed_pos",
            "link",
            posexplode(array("poll_no", col("poll_no") + 1)).alias("age", "poll_no"),
        )
    )
    retained_counts = (
        exploded_links.groupBy("feed_pos", "poll_no", "link")
        .agg((F.min("age") < F.max("age")).alias("kept"))
        .groupBy("feed_pos", "poll_no")
        .agg(count_if("kept").alias("n_kept"))
    )
    n_links = col("n_links")
    n_before = col("n_before")
    n_kept = col("n_kept")
    return (
        polls.join(previous_polls, ["feed_pos", "poll_no"], "left")
        .join(retained_counts, ["feed_pos", "poll_no"], "left")
        .fillna(0, ["n_before", "n_kept"])
        .select(
            "feed_pos",
            "collected_at",
            "previous_at",
            "n_links",
            (n_links - n_kept).alias("n_new"),
            (n_before - n_kept).alias("n_dropped"),
            ((n_links > 0) & (n_before > 0) & (n_kept == 0)).alias("may_have_missed"),
        )
    )


def poll_plan(entries: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compute each feed's longest safe polling interval: the shortest time a link was observed in the feed.

    A "stay" in the output is a run of consecutive polls containing the same link. Runs that include a feed's
    first or last poll have unknown duration and are excluded. The interval is capped at the lookback period;
    0 means that some link was seen only once, so no interval is known to be safe.
    """
    polls = add_row_number(
        entries.select("feed_pos", "collected_at").distinct(),
        ["feed_pos"],
        ["collected_at"],
        "poll_no",
    )
    poll_counts = polls.groupBy("feed_pos").agg(count("*").alias("n_polls"))
    poll_links = (
        entries.filter(col("link") != "")
        .select("feed_pos", "link", "collected_at")
        .distinct()
    )
    poll_links = skew_safe_join(
        poll_links, polls, ["feed_pos", "collected_at"], "inner"
    )
    poll_links = add_row_number(poll_links, ["feed_pos"], ["link", "poll_no"], "no")
    link_runs = poll_links.groupBy("feed_pos", "link", col("poll_no") - col("no")).agg(
        F.min("poll_no").alias("first_poll"),
        F.max("poll_no").alias("last_poll"),
        floor_div(
            micros_between(F.min("collected_at"), F.max("collected_at")),
            MICROS_PER_SECOND,
        ).alias("seconds"),
    )
    complete_runs = skew_safe_join(
        link_runs, poll_counts, ["feed_pos"], "inner"
    ).filter("first_poll > 1 AND last_poll < n_polls")
    durations = complete_runs.selectExpr(
        "feed_pos", "seconds", "first_poll = last_poll AS once"
    )
    ranked = add_row_number(durations, ["feed_pos"], ["seconds"], "no")
    run_stats = ranked.groupBy("feed_pos").agg(
        count("*").alias("n_stays"),
        count_if("once").alias("n_once"),
        floor_div(count("*") + 1, 2).alias("no"),
        least(
            F.min("seconds"), lit(lookback_days * MICROS_PER_DAY // MICROS_PER_SECOND)
        ).alias("shortest"),
    )
    with_median = run_stats.join(ranked, ["feed_pos", "no"]).selectExpr(
        "feed_pos",
        "n_stays",
        "n_once",
        "seconds AS median_stay_seconds",
        "shortest AS safe_interval_seconds",
    )
    return poll_counts.join(with_median, "feed_pos", "left").fillna(
        0, ["n_stays", "n_once"]
    )


def collection_delay(articles: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the publication-to-collection delay per feed, in seconds."""
    delay = floor_div(micros_between("published_at", "collected_at"), MICROS_PER_SECOND)
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        articles.filter(isnotnull("published_at"))
        .groupBy(or_empty("source").alias("source"))
        .agg(count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .select(
            "source",
            "n_rows",
            *(
                col("quantiles")[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def _gap_exceeds_days(start: Column, end: Column, days: int) -> Column:
    return micros_between(start, end) > days * MICROS_PER_DAY
