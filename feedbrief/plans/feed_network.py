"""Feed relationships derived from shared links: syndication, influence and coverage."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, inline

from feedbrief.functions.columns import collection_literal
from feedbrief.functions.times import MICROS_PER_HOUR, micros_between
from feedbrief.operators.cover import greedy_set_cover
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.pagerank import pagerank
from feedbrief.operators.ranking import keep_first
from feedbrief.plans.store import get_arrival_order_columns
from feedbrief.workspace import materialize, materialize_as_table

DEFAULT_SHORTLIST_SIZE = 13


def syndication_stats(articles: DataFrame) -> DataFrame:
    """Per ``origin`` and ``follower``, count the shared links that the origin had first and measure the lag.

    Followers are paired only with the origin, so the rows for a link grow linearly with the number of feeds.
    """
    linked_articles = _filter_with_link_and_source(articles)
    origins = keep_first(
        linked_articles, ["link"], get_arrival_order_columns(articles)
    ).select(
        "link", col("source").alias("origin"), col("collected_at").alias("origin_at")
    )
    first_seen = linked_articles.groupBy("link", col("source").alias("follower")).agg(
        F.min("collected_at").alias("first_at")
    )
    lag = micros_between("origin_at", "first_at")
    return (
        skew_safe_join(first_seen, origins, ["link"], "inner")
        .filter(col("follower") != col("origin"))
        .groupBy("origin", "follower")
        .agg(
            count("*").alias("n_links"),
            (avg(lag) / MICROS_PER_HOUR).alias("mean_lag_hours"),
            (F.max(lag) / MICROS_PER_HOUR).alias("max_lag_hours"),
        )
    )


def rank_feeds_by_influence(articles: DataFrame) -> DataFrame:
    """Compute each feed's PageRank in the syndication graph, whose edges run from follower to origin."""
    edges = materialize(
        syndication_stats(articles).selectExpr(
            "follower AS src", "origin AS dst", "n_links AS weight"
        )
    )
    nodes = (
        articles.filter(col("source") != "")
        .select(col("source").alias("node"))
        .distinct()
    )
    follower_counts = edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("n_followers")
    )
    ranked = (
        pagerank(nodes, edges)
        .join(follower_counts, "node", "left")
        .fillna(0, ["n_followers"])
    )
    return ranked.select(col("node").alias("source"), "n_followers", "score")


def select_feeds_by_coverage(
    articles: DataFrame, n_feeds: int = DEFAULT_SHORTLIST_SIZE
) -> DataFrame:
    """Select up to ``n_feeds`` feeds by greedy set cover, each adding the most links not yet covered."""
    feed_links = materialize_as_table(
        _filter_with_link_and_source(articles)
        .selectExpr("source AS name", "link AS item")
        .distinct(),
        "feed-links",
    )
    selected = greedy_set_cover(feed_links, n_feeds)
    rows = [
        {
            "pick_no": pick_no,
            "source": source,
            "n_added": n_added,
            "n_covered": n_covered,
        }
        for pick_no, ((source, n_added), n_covered) in enumerate(
            zip(selected, accumulate(n for _, n in selected)), 1
        )
    ]
    rows_literal = collection_literal(
        rows, "array<struct<pick_no long, source string, n_added long, n_covered long>>"
    )
    total_links = feed_links.agg(count_distinct("item").alias("n_links"))
    return (
        total_links.select(inline(rows_literal), "n_links")
        .withColumn("covered_share", col("n_covered") / col("n_links"))
        .drop("n_links")
    )


def _filter_with_link_and_source(articles: DataFrame) -> DataFrame:
    return articles.filter((col("link") != "") & (col("source") != ""))
