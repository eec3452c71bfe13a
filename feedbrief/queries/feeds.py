"""Queries for feed monitoring and syndication analysis."""

from pyspark.sql import DataFrame, SparkSession

from feedbrief.plans import feed_monitoring, feed_network
from feedbrief.queries import sql_parts as sql
from feedbrief.queries.dataset import Dataset


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each registered feed as active, stalled or silent."""
    data = Dataset(spark, data_dir)
    return feed_monitoring.feed_health(data["feeds"], data["feed_entries"])


FEED_HEALTH_SQL = f"""
WITH entries AS (
    SELECT DISTINCT entry_id, feed_pos, {sql.to_utc("collected_at")} AS collected_at, nullif(link, '') AS link
    FROM feed_entries
), dated AS (SELECT *, min(collected_at) OVER (PARTITION BY feed_pos, link) AS first_at FROM entries)
SELECT feed_pos, feed_url, count(DISTINCT collected_at) AS n_polls, count(entry_id) AS n_entries,
       count(DISTINCT link) AS n_links, max(collected_at) AS last_poll_at,
       max(first_at) FILTER (link IS NOT NULL) AS last_new_at,
       CASE WHEN n_entries = 0 THEN 'silent'
            WHEN last_new_at >= (SELECT max(collected_at) FROM entries) - INTERVAL 48 HOUR THEN 'active'
            ELSE 'stalled' END AS state
FROM feeds LEFT JOIN dated USING (feed_pos) GROUP BY feed_pos, feed_url"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's runs of consecutive failed fetches and flag those long enough to lose articles."""
    return feed_monitoring.feed_outages(Dataset(spark, data_dir)["feed_payloads"])


FEED_OUTAGES_SQL = f"""
WITH {sql.FETCHES_CTE}, outages AS (
    SELECT feed_pos, min(place) AS first_place, count(*) AS n_failed
    FROM (SELECT *, place - row_number() OVER (PARTITION BY feed_pos ORDER BY place) AS run FROM fetches WHERE failed)
    GROUP BY feed_pos, run
)
SELECT o.feed_pos, row_number() OVER (PARTITION BY o.feed_pos ORDER BY first_place) AS outage_no,
       opening.collected_at AS started_at, n_failed, opening.error AS first_error,
       earlier.collected_at AS last_good_at, later.collected_at AS recovered_at,
       recovered_at > last_good_at + INTERVAL 48 HOUR AS beyond_lookback
FROM outages o
JOIN fetches opening ON opening.feed_pos = o.feed_pos AND opening.place = first_place
LEFT JOIN fetches earlier ON earlier.feed_pos = o.feed_pos AND earlier.place = first_place - 1
LEFT JOIN fetches later ON later.feed_pos = o.feed_pos AND later.place = first_place + n_failed"""


def feed_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links added and dropped in each poll compared with the feed's previous poll."""
    return feed_monitoring.feed_turnover(Dataset(spark, data_dir)["feed_entries"])


FEED_TURNOVER_SQL = f"""
WITH polls AS (
    SELECT feed_pos, {sql.to_utc("collected_at")} AS collected_at, list_distinct(list(nullif(link, ''))) AS links
    FROM feed_entries GROUP BY ALL
), compared AS (
    SELECT *, lag(collected_at) OVER feed AS previous_at, coalesce(lag(links) OVER feed, []) AS earlier
    FROM polls WINDOW feed AS (PARTITION BY feed_pos ORDER BY collected_at)
)
SELECT feed_pos, collected_at, previous_at, len(links) AS n_links,
       len(links) - len(list_intersect(links, earlier)) AS n_new,
       len(earlier) - len(list_intersect(links, earlier)) AS n_dropped,
       n_links > 0 AND len(earlier) > 0 AND n_new = n_links AS may_have_missed
FROM compared"""


def feed_poll_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's maximum safe polling interval from how long links remain in the feed."""
    return feed_monitoring.poll_plan(Dataset(spark, data_dir)["feed_entries"])


FEED_POLL_PLAN_SQL = """
WITH shown AS (
    SELECT DISTINCT feed_pos, link, epoch_us(collected_at) AS micros,
           dense_rank() OVER (PARTITION BY feed_pos ORDER BY collected_at) AS poll_no
    FROM feed_entries
), polls AS (SELECT feed_pos, max(poll_no) AS n_polls FROM shown GROUP BY feed_pos), stays AS (
    SELECT feed_pos, count(*) AS n_seen, (max(micros) - min(micros)) // 1000000 AS seconds
    FROM (SELECT *, poll_no - row_number() OVER (PARTITION BY feed_pos, link ORDER BY poll_no) AS run
          FROM shown WHERE link <> '') JOIN polls USING (feed_pos)
    GROUP BY feed_pos, link, run, n_polls HAVING min(poll_no) > 1 AND max(poll_no) < n_polls
)
SELECT feed_pos, n_polls, count(seconds) AS n_stays, count(*) FILTER (n_seen = 1) AS n_once,
       quantile_disc(seconds, 0.5) AS median_stay_seconds,
       min(if(seconds > 172800, 172800, seconds)) AS safe_interval_seconds
FROM polls LEFT JOIN stays USING (feed_pos) GROUP BY feed_pos, n_polls"""


def approx_collection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each feed's collection latency."""
    return feed_monitoring.collection_delay(Dataset(spark, data_dir)["articles"])


def feed_syndication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which feeds republish links first seen in another feed, and with what lag."""
    return feed_network.syndication_stats(Dataset(spark, data_dir)["articles"])


FEED_SYNDICATION_SQL = f"""
WITH {sql.STORED_ARTICLES_CTE}, linked AS (FROM stored WHERE link <> '' AND source <> ''), lags AS (
    SELECT o.source AS origin, f.source AS follower,
           (epoch_us(f.collected_at) - epoch_us(o.collected_at)) / 3.6e9 AS lag_hours
    FROM ({sql.first_row_per_key("linked", "link")}) o JOIN ({sql.first_row_per_key("linked", "link, source")}) f USING (link)
)
SELECT origin, follower, count(*) AS n_links, avg(lag_hours) AS mean_lag_hours, max(lag_hours) AS max_lag_hours
FROM lags WHERE origin <> follower GROUP BY ALL"""


def feed_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feeds by PageRank on the syndication graph to distinguish original sources from republishers."""
    return feed_network.rank_feeds_by_influence(Dataset(spark, data_dir)["articles"])


def feed_cover_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select thirteen feeds to maximize coverage of distinct links."""
    return feed_network.select_feeds_by_coverage(Dataset(spark, data_dir)["articles"])
