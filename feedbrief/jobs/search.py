"""Persistent inverted index of archived stories, with BM25 search in English and Korean."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    inline,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    size,
)

from feedbrief.functions.columns import hash_bucket, array_value_counts
from feedbrief.functions.text import search_text, search_tokens
from feedbrief.operators.joins import broadcast_if_small, skew_safe_join
from feedbrief.operators.ranking import top_per_group
from feedbrief.plans.store import deduplicate_stories
from feedbrief.schemas import LONG, STRING, build_schema
from feedbrief.sinks.table import PartitionedTable
from feedbrief.sources.tables import read_table
from feedbrief.storage import Journal
from feedbrief.workspace import materialize_as_table

DEFAULT_MAX_HITS = 10

_STORIES_SCHEMA = build_schema(
    story_no=LONG, article_id=LONG, title=STRING, link=STRING
)
_POSTINGS_SCHEMA = build_schema(
    token=STRING,
    story_no=LONG,
    article_id=LONG,
    frequency=LONG,
    n_tokens=LONG,
    bucket=LONG,
)
_MIN_BUCKETS = 16
_TOKENS_PER_BUCKET = 20_000_000


@dataclass(frozen=True)
class ArchiveIndex:
    """Inverted index stored under ``path``: postings hash-partitioned by token, plus story titles and links.

    Each posting includes its document length, so a query reads only its tokens' buckets and never the summaries.
    """

    spark: SparkSession
    path: str

    def build(self, articles: DataFrame) -> Self:
        """Index the full title and summary of each story's first collected row.

        Each build writes to a new directory, and searches switch to it only once the build is complete.
        """
        tokens = search_tokens(search_text()).alias("tokens")
        stories = deduplicate_stories(articles).withColumn(
            "story_no", monotonically_increasing_id()
        )
        tokenized = materialize_as_table(
            stories.select(*_STORIES_SCHEMA.names, tokens), "story-tokens"
        )
        n_stories, n_tokens = tokenized.agg(
            count("*"), coalesce(F.sum(size("tokens")), lit(0))
        ).first()
        n_buckets = max(_MIN_BUCKETS, math.ceil(n_tokens / _TOKENS_PER_BUCKET))

        state = self._journal.read()
        build_no = state.get("builds_begun", 0) + 1
        self._journal.write(**state | {"builds_begun": build_no})
        term_frequencies = inline(array_value_counts("tokens")).alias(
            "token", "frequency"
        )
        with_lengths = tokenized.withColumn("n_tokens", size("tokens"))
        postings = with_lengths.select(
            "story_no", "article_id", "n_tokens", term_frequencies
        )
        bucketed = postings.withColumn("bucket", hash_bucket("token", n_buckets)).hint(
            "rebalance", "bucket"
        )
        self._postings(build_no).overwrite(
            bucketed.sortWithinPartitions("bucket", "token", "story_no"), clustered=True
        )
        tokenized.select(*_STORIES_SCHEMA.names).write.parquet(
            f"{self.path}/build-{build_no}/stories"
        )
        stats = {"n_stories": n_stories, "n_tokens": n_tokens, "n_buckets": n_buckets}
        self._journal.write(builds_begun=build_no, build_no=build_no, **stats)
        return self

    def sizes(self) -> dict[str, int]:
        """Return the active build number and its story, token and bucket counts."""
        if "build_no" not in (state := self._journal.read()):
            raise FileNotFoundError(f"No index has been built at {self.path}.")
        return {
            name: state[name]
            for name in ("build_no", "n_stories", "n_tokens", "n_buckets")
        }

    def search(
        self,
        queries: DataFrame,
        max_hits: int = DEFAULT_MAX_HITS,
        k1: float = 1.2,
        b: float = 0.75,
    ) -> DataFrame:
        """Return the top stories sharing a token with each distinct ``search_text``, ranked by 1-based ``hit_no``.

        Each hit has ``article_id``, ``title``, ``link`` and its BM25 ``score`` (Robertson and Zaragoza, 2009).
        Scores are compared at six decimal places, and ties are broken by descending ``article_id``.
        """
        stats = self.sizes()
        token = explode(array_distinct(search_tokens(lower("search_text")))).alias(
            "token"
        )
        query_tokens = (
            queries.select("search_text").distinct().select("search_text", token)
        )
        query_tokens = materialize_as_table(
            query_tokens.withColumn("bucket", hash_bucket("token", stats["n_buckets"])),
            "searches",
        )
        table = self._postings(stats["build_no"])
        postings = table.read(table.partitions_of(query_tokens)).join(
            query_tokens.select("token"), "token", "left_semi"
        )

        idf = log1p((stats["n_stories"] - count("*") + 0.5) / (count("*") + 0.5)).alias(
            "rarity"
        )
        weighted_tokens = query_tokens.join(
            postings.groupBy("token").agg(idf), "token"
        ).drop("bucket")
        matches = skew_safe_join(
            postings,
            materialize_as_table(weighted_tokens, "search-tokens"),
            ["token"],
            "inner",
        )
        tf = col("frequency")
        avg_doc_length = max(stats["n_tokens"], 1) / max(stats["n_stories"], 1)
        term_score = (
            col("rarity")
            * (k1 + 1)
            * tf
            / (tf + k1 * (1 - b + b * col("n_tokens") / avg_doc_length))
        )
        # Decimal sums are order-independent, so identical stories tie on every run.
        score = F.sum(term_score.cast("decimal(18, 15)")).cast("double").alias("score")
        scored = matches.groupBy("search_text", "story_no", "article_id").agg(score)

        order_by = [
            F.round("score", 6).desc(),
            desc_nulls_last("article_id"),
            "story_no",
        ]
        top_hits = materialize_as_table(
            top_per_group(scored, ["search_text"], order_by, max_hits, "hit_no"),
            "search-hits",
        )
        titles = read_table(
            self.spark,
            f"{self.path}/build-{stats['build_no']}/stories",
            _STORIES_SCHEMA,
        ).drop("article_id")
        titles = titles.join(
            broadcast_if_small(top_hits.select("story_no")), "story_no", "left_semi"
        )
        return top_hits.join(titles, "story_no").select(
            "search_text", "hit_no", "article_id", "title", "link", "score"
        )

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/builds")

    def _postings(self, build_no: int) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.path}/build-{build_no}/postings",
            _POSTINGS_SCHEMA,
            "bucket",
        )
