"""Views over the full daily store: stories, revisions, clusters and data quality violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from feedbrief.functions.columns import or_empty, null_if_empty
from feedbrief.functions.times import local_date
from feedbrief.operators.components import connected_components
from feedbrief.operators.frames import explode_failed_checks
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.ranking import keep_first
from feedbrief.operators.runs import find_consecutive_runs
from feedbrief.plans.collection import DAILY_KEY, is_recent
from feedbrief.schemas import ARRIVAL_ORDER, ARTICLE_TEXT, STORY_KEY
from feedbrief.settings import LOOKBACK_DAYS, TIME_ZONE
from feedbrief.workspace import materialize_as_table


def fill_null_text(articles: DataFrame) -> DataFrame:
    """Replace nulls in title, link, summary and source with empty strings."""
    return articles.fillna(
        "", [name for name in ARTICLE_TEXT.names if name in articles.columns]
    )


def get_arrival_order_columns(articles: DataFrame) -> list[str]:
    """Return the available columns that sort the rows in collection order."""
    return [name for name in ARRIVAL_ORDER if name in articles.columns]


def deduplicate_stories(
    articles: DataFrame, *group_cols: str, keys: Sequence[str] = STORY_KEY
) -> DataFrame:
    """Keep each story's first collected row, either overall or within each group of ``group_cols``."""
    return keep_first(
        fill_null_text(articles),
        [*keys, *group_cols],
        get_arrival_order_columns(articles),
    )


def build_story_archive(articles: DataFrame) -> DataFrame:
    """Return each story's first collected version with its last-seen date and row, day and source counts."""
    version = struct(
        *get_arrival_order_columns(articles), "summary", "source", "published_at"
    )
    return (
        fill_null_text(articles)
        .groupBy(*STORY_KEY)
        .agg(
            F.min(version).alias("first"),
            F.max("collection_date").alias("last_date"),
            count("*").alias("n_rows"),
            # The set size is bounded by the date range. A second distinct count would triple the shuffle.
            size(collect_set("collection_date")).cast("long").alias("n_days"),
            count_distinct(null_if_empty("source")).alias("n_sources"),
        )
        .select(
            "first.article_id",
            *STORY_KEY,
            "first.summary",
            "first.source",
            "first.published_at",
            "first.collected_at",
            "last_date",
            "n_rows",
            "n_days",
            "n_sources",
        )
    )


def build_article_revisions(articles: DataFrame) -> DataFrame:
    """Build the title and summary history per feed and link, with validity intervals (SCD Type 2)."""
    linked_articles = fill_null_text(articles.filter(col("link") != ""))
    versions = find_consecutive_runs(
        linked_articles,
        ["source", "link"],
        get_arrival_order_columns(articles),
        ["title", "summary"],
    )
    return versions.select(
        "source",
        "link",
        col("run_no").alias("version_no"),
        "title",
        "summary",
        col("first.collected_at").alias("valid_from"),
        col("after.collected_at").alias("valid_to"),
        "n_rows",
    )


def find_store_violations(
    articles: DataFrame, lookback_days: int = LOOKBACK_DAYS, tz: str = TIME_ZONE
) -> DataFrame:
    """Return the rows that violate the collector's rules, unchanged, once per failed check (``fault``)."""
    # Detect duplicates by joining on each row's arrival key, so a heavily duplicated story is not a hot key.
    with_arrival = articles.withColumn(
        "_arrival", struct(*get_arrival_order_columns(articles))
    )
    first_rows = deduplicate_stories(with_arrival, "collection_date").select(
        "_arrival", lit(True).alias("_first")
    )
    flagged = skew_safe_join(with_arrival, first_rows, ["_arrival"])
    checks = {
        "no_title": or_empty("title") == "",
        "no_link": or_empty("link") == "",
        "no_source": or_empty("source") == "",
        "no_time": isnull("published_at"),
        "stale": ~is_recent(lookback_days),
        "future": col("published_at") > col("collected_at"),
        "wrong_day": col("collection_date") != local_date("collected_at", tz),
        "repeat": isnull("_first"),
    }
    return explode_failed_checks(flagged, checks).drop("_arrival", "_first")


def cluster_stories(articles: DataFrame) -> DataFrame:
    """Cluster rows that are transitively connected by shared titles or links, using connected components.

    Each title and link is represented by the smallest ``article_id`` that has it, so a row is an edge
    between two node IDs, and a common title forms a star rather than a clique. Most rows are
    self-loops and never enter the graph. A null ``article_id`` is replaced by a hash of the row's
    collection date and story key.
    """
    article_id = coalesce("article_id", xxhash64(*DAILY_KEY)).alias("article_id")
    texts = posexplode(array(*STORY_KEY)).alias("kind", "text")
    # Empty titles and links must not connect rows, so salt their keys with the article ID.
    salt = when(col("text") == "", col("article_id")).otherwise(0)
    exploded = (
        fill_null_text(articles)
        .select(article_id, "collected_at", texts)
        .withColumn("owner", salt)
    )
    node_key = ["text", "kind", "owner"]
    nodes = exploded.groupBy(*node_key).agg(F.min("article_id").alias("node"))
    endpoints = skew_safe_join(exploded, nodes, node_key, "inner").groupBy(
        "article_id", "collected_at"
    )
    edges = materialize_as_table(
        endpoints.agg(F.min("node").alias("a"), F.max("node").alias("b")),
        "cluster-edges",
    )

    members = edges.join(
        connected_components(edges), col("a") == col("node"), "left"
    ).select(
        "article_id", "collected_at", coalesce("component", "a").alias("component")
    )
    clusters = members.groupBy("component").agg(
        F.min(struct("collected_at", "article_id"))["article_id"].alias("cluster_id"),
        count("*").alias("cluster_size"),
    )
    return skew_safe_join(members, clusters, ["component"], "inner").select(
        "article_id", "cluster_id", "cluster_size"
    )
