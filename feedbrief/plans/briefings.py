"""Generate one trend briefing per report from the English bodies of its articles.

``articles`` contains rows from :func:`feedbrief.plans.analysis.briefing_articles`. ``reports`` has one
row per report, including reports with no such articles.
"""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    format_string,
    length,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from feedbrief.functions.keywords import Lexicon
from feedbrief.functions.outcomes import (
    BRIEFING_END_MARKER,
    BRIEFING_TOO_SHORT_MESSAGE,
    briefing_text,
    call_status,
    is_successful,
)
from feedbrief.functions.prompts import (
    BLOCK_SEPARATOR,
    article_block,
    briefing_prompt,
    notes_prompt,
)
from feedbrief.functions.text import search_text
from feedbrief.models.inference import Model, call_model, require_loadable
from feedbrief.operators.frames import union_all
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.packing import concat_texts_by_group, pack_chunks
from feedbrief.operators.ranking import keep_first, top_per_group
from feedbrief.settings import CHUNK_CHARS, MIN_CORPUS_CHARS
from feedbrief.workspace import materialize, materialize_as_table

# writer(reports, articles, by) adds ``response`` and ``error`` to ``reports``, which already has
# ``n_articles`` and ``outline`` columns.
BriefingWriter = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# A single row holds both the corpus and its prompt, and Spark limits rows to 2 GB.
MAX_CORPUS_BYTES = 900_000_000


def format_article_blocks(articles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Format each article as a ``text`` block, with ``no`` giving its position in the report's corpus."""
    block = article_block("article_no", "title", "body_en")
    return articles.select(*by, col("article_no").alias("no"), block.alias("text"))


def add_corpus_sizes(
    reports: DataFrame, articles: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``n_articles`` and ``corpus_chars`` to ``reports``, without building any corpus."""
    separator_len = len(BLOCK_SEPARATOR)
    sizes = (
        format_article_blocks(articles, by)
        .groupBy(*by)
        .agg(
            count("*").alias("n_articles"),
            (F.sum(length("text") + separator_len) - separator_len).alias(
                "corpus_chars"
            ),
        )
    )
    return reports.join(sizes, list(by), "left").fillna(
        0, ["n_articles", "corpus_chars"]
    )


def build_briefing_corpus(
    reports: DataFrame,
    articles: DataFrame,
    by: Sequence[str],
    min_chars: int = MIN_CORPUS_CHARS,
) -> DataFrame:
    """Build each report's full corpus, plus its briefing prompt if the corpus has at least ``min_chars`` characters.

    Intended for a single model call. Raises ``ValueError`` before concatenating any text if a corpus would not fit
    in one row. The briefing jobs process chunks instead (see :func:`chunk_corpus`) and have no size limit.
    """
    blocks = materialize_as_table(format_article_blocks(articles, by), "article-blocks")
    sizes = blocks.groupBy(*by).agg(
        F.sum(octet_length("text") + len(BLOCK_SEPARATOR)).alias("n_bytes")
    )
    if too_large := sizes.filter(col("n_bytes") > MAX_CORPUS_BYTES).first():
        raise ValueError(
            f"The corpus of {too_large.asDict()} does not fit in one row; use corpus_chunks."
        )
    corpora = concat_texts_by_group(blocks, by, BLOCK_SEPARATOR)
    corpus = col("text")
    n_articles = col("n_texts")
    is_long_enough = length(corpus) >= min_chars
    return (
        reports.join(corpora, list(by), "left")
        .fillna({"n_texts": 0, "text": ""})
        .select(
            *by,
            n_articles.alias("n_articles"),
            length(corpus).cast("long").alias("corpus_chars"),
            is_long_enough.alias("enough"),
            corpus.alias("corpus"),
            when(is_long_enough, briefing_prompt(corpus, n_articles)).alias("prompt"),
        )
    )


def chunk_corpus(
    articles: DataFrame, by: Sequence[str], max_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Split each report's corpus into ordered chunks sized for model input, without splitting any article."""
    return pack_chunks(
        materialize(format_article_blocks(articles, by)), by, BLOCK_SEPARATOR, max_chars
    ).select(
        *by,
        "chunk_no",
        "first_no",
        "last_no",
        col("n_texts").alias("n_articles"),
        length("text").cast("long").alias("n_chars"),
        "text",
    )


def build_outlines(
    articles: DataFrame, by: Sequence[str], lexicon: Lexicon, n_titles: int = 3
) -> DataFrame:
    """Build an ``outline`` for each report with at least one keyword match.

    An outline lists keywords by descending article count, each with its latest titles. It has at most one
    chapter per keyword, regardless of report size.
    """
    hits = lexicon.hits(search_text("title", "body_en")).alias("hits")
    tagged = materialize(articles.select(*by, "article_no", "title", hits)).withColumn(
        "keyword", explode("hits")
    )
    keys = [*by, "keyword"]
    counts = tagged.groupBy(*keys).agg(count("*").alias("n_articles"))
    latest_titles = (
        top_per_group(tagged, keys, ["article_no"], n_titles)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("article_no", "title")))["title"].alias(
                "titles"
            )
        )
    )
    chapter = struct(
        (-col("n_articles")).alias("order"), "keyword", "n_articles", "titles"
    )
    return (
        counts.join(latest_titles, keys)
        .groupBy(*by)
        .agg(sort_array(collect_list(chapter)).alias("outline"))
    )


def build_briefing_chapters(
    articles: DataFrame, by: Sequence[str], lexicon: Lexicon
) -> DataFrame:
    """Explode the outlines into one row per chapter, numbered from 1."""
    chapters = build_outlines(articles, by, lexicon).select(
        *by, posexplode("outline").alias("place", "chapter")
    )
    chapter_no = (col("place") + 1).cast("long").alias("chapter_no")
    return chapters.select(
        *by, chapter_no, "chapter.keyword", "chapter.n_articles", "chapter.titles"
    )


def outline_writer(
    reports: DataFrame, _articles: DataFrame, _by: Sequence[str]
) -> DataFrame:
    """Render an introduction followed by each chapter's keyword and latest titles (the default, offline writer)."""

    def format_chapter(chapter: Column, index: Column) -> Column:
        titles = array_join(chapter["titles"], "\n- ")
        return format_string(
            "%s. %s (%s in all)\n- %s",
            index + 1,
            chapter["keyword"],
            chapter["n_articles"],
            titles,
        )

    introduction = format_string(
        "This briefing lists the report's trends by keyword, the most frequent first. News items covered: %s.",
        "n_articles",
    )
    response = concat_ws("\n\n", introduction, transform("outline", format_chapter))
    return reports.withColumns(
        {"response": response, "error": lit(None).cast("string")}
    )


@dataclass(frozen=True)
class ModelWriter:
    """A briefing writer that calls a language model and supports reports of any size.

    A corpus that fits in ``max_chars`` takes one call. A larger one is summarized hierarchically: each chunk
    is reduced to notes, which are chunked and summarized again until one chunk remains for the briefing. Every
    response is logged, so a restart runs only failed or outstanding calls. The writer also adds
    ``n_levels`` and ``n_calls``.
    """

    model: Model
    log_path: str
    max_chars: int = CHUNK_CHARS
    language: str = "Korean"

    def __call__(
        self, reports: DataFrame, articles: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        require_loadable(reports.sparkSession, self.model)
        texts = format_article_blocks(articles, by)
        finished = []
        pending = reports.select(
            *by, "n_articles", lit(0).alias("n_calls"), lit(0).alias("n_notes")
        )
        for level in itertools.count(1):
            responses = materialize(self._replies(pending, texts, by))
            # Fail the whole report if any chunk fails, so a briefing never silently omits articles.
            report_results = materialize(
                keep_first(responses, by, [is_successful(), "chunk_no"])
            )
            needs_next_level = is_successful() & (col("n_chunks") > 1)
            finished.append(
                report_results.filter(~needs_next_level).withColumn(
                    "n_levels", lit(level).cast("long")
                )
            )
            pending = report_results.filter(needs_next_level).select(
                *by, "n_articles", "n_calls", col("n_chunks").alias("n_notes")
            )
            if pending.isEmpty():
                break
            notes = skew_safe_join(responses, pending, by, "left_semi")
            texts = notes.select(
                *by, col("chunk_no").alias("no"), col("response").alias("text")
            )
        return reports.join(
            union_all(*finished).select(
                *by, "n_levels", "n_calls", "response", "error"
            ),
            list(by),
        )

    def _replies(
        self, pending: DataFrame, texts: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        chunks = skew_safe_join(
            pack_chunks(texts, by, BLOCK_SEPARATOR, self.max_chars),
            pending,
            by,
            "inner",
        )
        n_chunks = col("n_chunks")
        # If no two notes fit in one chunk, summarization would never terminate, so skip the model call.
        is_stalled = n_chunks == col("n_notes")
        prompt = when(
            n_chunks == 1, briefing_prompt("text", "n_articles", self.language)
        )
        prompt = prompt.when(~is_stalled, notes_prompt("text", self.max_chars // 8))
        return call_model(chunks, prompt, self.model, self.log_path).select(
            *by,
            "n_articles",
            "chunk_no",
            n_chunks,
            (col("n_calls") + when(is_stalled, 0).otherwise(n_chunks)).alias("n_calls"),
            "response",
            when(is_stalled, "the model's notes are too long to combine")
            .otherwise(col("error"))
            .alias("error"),
        )


def generate_trend_briefings(
    reports: DataFrame,
    articles: DataFrame,
    by: Sequence[str],
    lexicon: Lexicon,
    writer: BriefingWriter = outline_writer,
    min_chars: int = MIN_CORPUS_CHARS,
) -> DataFrame:
    """Add ``n_articles``, ``corpus_chars``, ``status``, ``chapters`` and ``text`` to ``reports``.

    Reports with a corpus shorter than ``min_chars`` get a notice and are not passed to the writer. If a call
    fails, its error is used as the text.
    """
    articles = materialize(articles.select(*by, "article_no", "title", "body_en"))
    reports_with_sizes = materialize(add_corpus_sizes(reports, articles, by))
    eligible_reports = reports_with_sizes.filter(col("corpus_chars") >= min_chars)
    with_outlines = eligible_reports.join(
        build_outlines(articles, by, lexicon), list(by), "left"
    )
    with_outlines = with_outlines.withColumn("outline", coalesce("outline", array()))
    briefings = writer(
        with_outlines,
        skew_safe_join(articles, eligible_reports.select(*by), by, "left_semi"),
        by,
    ).withColumns(
        {
            "status": call_status(),
            "chapters": col("outline.keyword"),
            "text": briefing_text(),
        }
    )
    notices = reports_with_sizes.filter(col("corpus_chars") < min_chars).withColumns(
        {
            "status": lit("too_short"),
            "chapters": array(),
            "text": lit(BRIEFING_TOO_SHORT_MESSAGE + BRIEFING_END_MARKER),
        }
    )
    return union_all(notices, briefings.drop("outline", "response", "error"))
