"""Discover each report's trends by clustering its articles, without predefined keywords.

Similar articles are linked in a graph, and each detected community becomes a chapter. A chapter's heading is
made up of its most distinctive terms relative to the report, and its body quotes a few member sentences containing
those terms. The latest headline follows as an example, along with whether coverage is rising or falling.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    format_string,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from feedbrief.functions.columns import floor_div
from feedbrief.functions.language import StopWords
from feedbrief.functions.outcomes import BRIEFING_TOO_SHORT_MESSAGE
from feedbrief.functions.text import normalize_whitespace, sentences, trim_whitespace
from feedbrief.operators.communities import detect_communities
from feedbrief.operators.diversity import select_top_by_mmr
from feedbrief.operators.frames import union_all, with_column_no_pushdown
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.packing import concat_texts_by_group, concat_ws_ordered
from feedbrief.operators.ranking import add_row_number, top_per_group
from feedbrief.operators.similarity import build_similarity_graph
from feedbrief.plans.analysis import content_terms
from feedbrief.workspace import materialize_as_table

MIN_LINK_SIMILARITY = 0.2
TERMS_PER_HEADING = 3
QUOTES_PER_CHAPTER = 3

# Number of top terms in a chapter profile. A sentence's relevance is its cosine similarity to that profile.
_PROFILE_TERMS = 20

# High enough to avoid quoting near-duplicate sentences that differ only in a name or number.
_REDUNDANCY_WEIGHT = 2.0

# A trend is rising or falling if its split between the report's two halves is this many standard deviations from even.
_MOMENTUM_THRESHOLD = 2

_INTRO_TEMPLATE = (
    "이 브리핑은 보도 %s건 가운데 내용이 비슷한 %s건을 %s개 흐름으로 묶은 것이다."
    " 언어 모델이 쓴 글이 아니며, 인용문은 영어 본문 그대로이다."
)
_CHAPTER_TEMPLATE = "%s. %s\n이번 보고 기간에 이 흐름에 속하는 보도는 %s건이며, 그 내용을 잘 보여 주는 문장은 다음과 같다.\n- %s"
_RECENT_CASE_PREFIX = "최근 사례: "
_MOMENTUM_TEMPLATE = "추이: 그 가운데 %s건이 보고서의 최근 절반에 실려, %s."
_RISING = "보도가 늘고 있다"
_FALLING = "보도가 줄고 있다"
_LEVEL = "뚜렷한 증감은 보이지 않는다"


@dataclass(frozen=True)
class Trends:
    """Trend discovery results for reports keyed by the ``by`` columns.

    ``articles`` has every article's ``chapter_no``, or null if unassigned. ``chapters`` has each chapter's
    ``n_members``, ``heading``, ``newest_title`` and recent member count ``n_recent``. ``sentences`` has the member
    sentences that contain a heading term, in the ``quote`` column.
    """

    by: Sequence[str]
    articles: DataFrame
    chapters: DataFrame
    sentences: DataFrame

    @property
    def chapter(self) -> list[str]:
        return [*self.by, "chapter_no"]

    def quotes(self) -> DataFrame:
        """Select each chapter's most relevant, non-redundant sentences, at most one per article."""
        return _select_best_quotes(self.sentences, self.chapter)

    def coverage(self, reports: DataFrame) -> DataFrame:
        """Return ``n_articles``, ``n_in_chapters`` and ``n_chapters`` for each report in ``reports``."""
        counts = self.articles.groupBy(*self.by).agg(
            count("*").alias("n_articles"),
            count("chapter_no").alias("n_in_chapters"),
            F.max("chapter_no").alias("n_chapters"),
        )
        return reports.select(*self.by).join(counts, list(self.by), "left").fillna(0)

    def paragraphs(self, reports: DataFrame, quotes: DataFrame) -> DataFrame:
        """Return each briefing's paragraphs as ``text``, numbered by ``no``: 0 is the introduction or a notice, then chapters."""
        grouped_quotes = quotes.withColumn(
            "quote", normalize_whitespace("quote")
        ).groupBy(*self.chapter)
        chapters_with_quotes = self.chapters.join(
            grouped_quotes.agg(
                concat_ws_ordered("pick", "quote", "\n- ").alias("lines")
            ),
            self.chapter,
        )
        introduction = format_string(
            _INTRO_TEMPLATE, "n_articles", "n_in_chapters", "n_chapters"
        )
        opening = when(col("n_chapters") > 0, introduction).otherwise(
            BRIEFING_TOO_SHORT_MESSAGE
        )
        return union_all(
            chapters_with_quotes.select(
                *self.by,
                col("chapter_no").alias("no"),
                _format_chapter_text().alias("text"),
            ),
            self.coverage(reports).select(
                *self.by, lit(0).alias("no"), opening.alias("text")
            ),
        )

    def by_article(self, quotes: DataFrame) -> DataFrame:
        """Return every article with its ``chapter_no``, chapter ``heading`` and ``quote``, each null if absent."""
        article_key = [*self.by, "article_no"]
        with_headings = skew_safe_join(self.articles, self.chapters, self.chapter)
        return with_headings.join(
            quotes.select(*article_key, "quote"), article_key, "left"
        ).select(*article_key, "chapter_no", "heading", "quote")


def discover_trends(
    articles: DataFrame,
    by: Sequence[str],
    stop_words: StopWords,
    min_similarity: float = MIN_LINK_SIMILARITY,
    all_links: bool = False,
) -> Trends:
    """Cluster each report's briefing articles into chapters, numbered from 1 in descending order of size.

    Two articles can be linked if the Jaccard similarity of their terms is at least ``min_similarity``, and every
    chapter member is linked to another member. By default each article's links are sampled, so the cost per article
    is independent of report size. With ``all_links`` every link is computed, and the cost grows with the link count.
    """
    article_key = [*by, "article_no"]
    chapter_key = [*by, "chapter_no"]
    articles = articles.select(
        *article_key, "title", "body_en", content_terms(stop_words).alias("terms")
    )
    articles = materialize_as_table(articles, "article-terms")
    edges = build_similarity_graph(
        articles.withColumnRenamed("article_no", "no"),
        by,
        min_similarity,
        exact=all_links,
    )
    clustered = articles.join(
        _assign_chapter_members(materialize_as_table(edges, "article-links"), by),
        article_key,
        "left",
    )
    clustered = materialize_as_table(clustered, "placed-articles")
    chapters = materialize_as_table(
        _build_chapter_profiles(clustered, by).join(
            _compute_chapter_recency(clustered, by), chapter_key
        ),
        "chapters",
    )

    members = skew_safe_join(
        clustered.select(*article_key, "chapter_no", "body_en"),
        chapters,
        chapter_key,
        "inner",
    )
    member_sentences = members.withColumn(
        "quote", explode(array_distinct(sentences(trim_whitespace("body_en"))))
    ).drop("body_en")
    on_topic = with_column_no_pushdown(
        member_sentences, "terms", content_terms(stop_words, "quote")
    ).filter("arrays_overlap(terms, heading)")
    matched_weights = F.filter(
        "profile", lambda entry: array_contains("terms", entry["term"])
    )["weight"]
    squared_norm = aggregate(
        "profile.weight", lit(0.0), lambda acc, weight: acc + weight * weight
    )
    relevance = aggregate(
        matched_weights, lit(0.0), lambda acc, weight: acc + weight
    ) / sqrt(squared_norm * size("terms"))
    candidates = on_topic.select(
        *chapter_key, "article_no", "quote", "terms", relevance.alias("relevance")
    )
    return Trends(
        by,
        clustered.select(*article_key, "chapter_no"),
        chapters.drop("profile"),
        materialize_as_table(candidates, "chapter-sentences"),
    )


@dataclass(frozen=True)
class TrendWriter:
    """An extractive briefing writer that produces a chapter of quotes per discovered trend, without a model or keywords.

    If ``chunk_articles`` is set, each range of that many article numbers is first reduced to its best quotes. The
    results are then merged ``fan_in`` chunks at a time in materialized rounds. The writer also adds ``n_levels``.
    """

    stop_words: StopWords
    chunk_articles: int | None = None
    fan_in: int = 8

    def __call__(
        self, reports: DataFrame, articles: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        trends = discover_trends(articles, by, self.stop_words)
        quotes = self._condensed(trends)
        texts = concat_texts_by_group(
            trends.paragraphs(reports, quotes), by, "\n\n"
        ).select(*by, col("text").alias("response"))
        levels = quotes.groupBy(*by).agg(F.max("n_levels").alias("n_levels"))
        briefings = (
            reports.join(texts, list(by))
            .join(levels, list(by), "left")
            .fillna(1, ["n_levels"])
        )
        return briefings.withColumn("error", lit(None).cast("string"))

    def _condensed(self, trends: Trends) -> DataFrame:
        chunk_id = (
            floor_div(F.abs("article_no"), self.chunk_articles)
            if self.chunk_articles
            else lit(0)
        )
        candidates = trends.sentences.withColumn("chunk", chunk_id)
        finished = []
        by = trends.by
        for level in itertools.count(1):
            candidates = _select_best_quotes(candidates, [*trends.chapter, "chunk"])
            multi_chunk_reports = (
                candidates.groupBy(*by)
                .agg((F.min("chunk") < F.max("chunk")).alias("split"))
                .filter("split")
            )
            finished.append(
                skew_safe_join(
                    candidates, multi_chunk_reports, by, "left_anti"
                ).withColumn("n_levels", lit(level).cast("long"))
            )
            if multi_chunk_reports.isEmpty():
                return union_all(*finished)
            candidates = skew_safe_join(
                candidates, multi_chunk_reports, by, "left_semi"
            ).withColumn("chunk", floor_div(col("chunk"), self.fan_in))


def _format_chapter_text() -> Column:
    quotes = format_string(
        _CHAPTER_TEMPLATE,
        "chapter_no",
        array_join("heading", ", "),
        "n_members",
        "lines",
    )
    latest_headline = concat(
        lit(_RECENT_CASE_PREFIX), normalize_whitespace("newest_title")
    )
    momentum = expr("(2 * n_recent - n_members) / sqrt(n_members)")
    direction = (
        when(momentum >= _MOMENTUM_THRESHOLD, _RISING)
        .when(momentum <= -_MOMENTUM_THRESHOLD, _FALLING)
        .otherwise(_LEVEL)
    )
    return concat_ws(
        "\n",
        quotes,
        latest_headline,
        format_string(_MOMENTUM_TEMPLATE, "n_recent", direction),
    )


def _select_best_quotes(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return select_top_by_mmr(
        candidates,
        keys,
        QUOTES_PER_CHAPTER,
        ["article_no", "quote"],
        _REDUNDANCY_WEIGHT,
    )


def _assign_chapter_members(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``article_no``, ``chapter_no`` and ``n_members`` for articles with an edge inside their community."""
    communities = detect_communities(edges, by)
    community_key = [*by, "community"]
    for endpoint in ("a", "b"):
        edges = skew_safe_join(
            edges,
            communities.selectExpr(
                *by, f"node AS {endpoint}", f"community AS of_{endpoint}"
            ),
            [*by, endpoint],
            "inner",
        )
    intra_community_nodes = edges.filter("of_a = of_b").selectExpr(
        *by, "of_a AS community", "explode(array(a, b)) AS article_no"
    )
    members = materialize_as_table(intra_community_nodes.distinct(), "chapter-members")
    sizes = members.groupBy(*community_key).agg(
        count("*").alias("n_members"), F.min("article_no").alias("first")
    )
    chapters = add_row_number(sizes, by, [desc("n_members"), "first"], "chapter_no")
    return skew_safe_join(members, chapters, community_key, "inner").drop(
        "community", "first"
    )


def _build_chapter_profiles(clustered: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build each chapter's ``heading`` and a ``profile`` of weighted terms.

    A term's lift is its relative document frequency in the chapter minus that in the report. Lifts are scaled to
    integers for comparison. Weights include a fraction of the chapter frequency as smoothing, because a chapter
    that covers its whole report has zero lift.
    """
    chapter_columns = [*by, "chapter_no", "n_members"]
    chapter_term_counts = (
        clustered.select(*chapter_columns, explode("terms").alias("term"))
        .groupBy(*chapter_columns, "term")
        .count()
    )
    chapter_term_counts = materialize_as_table(chapter_term_counts, "chapter-terms")
    report_term_counts = chapter_term_counts.groupBy(*by, "term").agg(
        F.sum("count").alias("in_report")
    )
    term_stats = skew_safe_join(
        chapter_term_counts.filter(isnotnull("chapter_no")),
        report_term_counts,
        [*by, "term"],
        "inner",
    )
    term_stats = skew_safe_join(
        term_stats,
        clustered.groupBy(*by).agg(count("*").alias("n_articles")),
        by,
        "inner",
    )
    lift = expr("count * n_articles - in_report * n_members")
    top_terms = top_per_group(
        term_stats, chapter_columns, [lift.desc(), "term"], _PROFILE_TERMS, "rank"
    )
    weight = (greatest(lift, lit(0)) / col("n_articles") + col("count") / 10) / col(
        "n_members"
    )
    profile = sort_array(
        collect_list(struct("rank", "term", weight.alias("weight")))
    ).alias("profile")
    return (
        top_terms.groupBy(*chapter_columns)
        .agg(profile)
        .withColumn("heading", F.slice("profile.term", 1, TERMS_PER_HEADING))
    )


def _compute_chapter_recency(clustered: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each chapter's ``newest_title`` and ``n_recent``, its member count in the report's first (newer) half."""
    midpoints = clustered.groupBy(*by).agg(
        expr("min(article_no) / 2 + max(article_no) / 2").alias("middle")
    )
    members = skew_safe_join(
        clustered.filter(isnotnull("chapter_no")), midpoints, by, "inner"
    )
    return members.groupBy(*by, "chapter_no").agg(
        expr("min_by(title, article_no) FILTER (WHERE title != '')").alias(
            "newest_title"
        ),
        expr("count_if(article_no < middle)").alias("n_recent"),
    )
