"""Evaluate the keyword filter and suggest new keywords."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    length,
    size,
    try_divide,
)

from feedbrief.functions.columns import or_empty
from feedbrief.functions.keywords import Lexicon, contains_whole_word
from feedbrief.functions.language import StopWords
from feedbrief.functions.text import search_text, words
from feedbrief.operators.frames import union_all, with_column_no_pushdown
from feedbrief.operators.ranking import rank_top_n


def keyword_yield(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per keyword, count the rows it matches: in total, as the only match, and only inside longer words."""
    with_text = with_column_no_pushdown(articles, "text", search_text())
    hits = (
        with_column_no_pushdown(with_text, "hits", lexicon.hits("text"))
        .withColumn("keyword", explode("hits"))
        .select(
            "keyword",
            (size("hits") == 1).alias("sole"),
            (~contains_whole_word("keyword", "text")).alias("embedded"),
        )
    )
    all_keywords = articles.sparkSession.range(1, numPartitions=1).select(
        explode(lexicon.as_array()).alias("keyword")
    )
    return (
        union_all(hits, all_keywords)
        .groupBy("keyword")
        .agg(
            count("sole").alias("n_hits"),
            count_if("sole").alias("n_sole"),
            count_if("embedded").alias("n_embedded"),
        )
    )


def evaluate_keyword_filter(labelled: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the keyword filter's precision and recall per language against analyst labels."""
    predictions = with_column_no_pushdown(
        labelled.filter(isnotnull("relevant")), "kept", lexicon.matches(search_text())
    )
    is_kept = col("kept")
    is_relevant = col("relevant")
    true_positives = count_if(is_kept & is_relevant)
    return predictions.groupBy(or_empty("lang").alias("lang")).agg(
        true_positives.alias("kept_relevant"),
        count_if(is_kept & ~is_relevant).alias("kept_irrelevant"),
        count_if(~is_kept & is_relevant).alias("dropped_relevant"),
        count_if(~is_kept & ~is_relevant).alias("dropped_irrelevant"),
        try_divide(true_positives, count_if(is_kept)).alias("filter_precision"),
        try_divide(true_positives, count_if(is_relevant)).alias("filter_recall"),
    )


def suggest_keywords(
    labelled: DataFrame,
    lexicon: Lexicon,
    stop_words: StopWords,
    limit: int = 50,
    min_rows: int = 3,
    min_relevant_percent: int = 90,
) -> DataFrame:
    """Rank high-precision terms by how many of the filter's false negatives they would match."""
    training = labelled.filter(~col("held_out") & isnotnull("relevant"))
    flagged = with_column_no_pushdown(
        training, "missed", col("relevant") & ~lexicon.matches(search_text())
    )
    terms = stop_words.removed_from(array_distinct(words(search_text())))
    term, n_rows = col("term"), col("n_rows")
    candidates = (
        flagged.select("relevant", "missed", explode(terms).alias("term"))
        .groupBy(term)
        .agg(
            count("*").alias("n_rows"),
            count_if("relevant").alias("n_relevant"),
            count_if("missed").alias("n_missed"),
        )
        .filter((length(term) >= 2) & ~term.rlike(r"\p{Nd}"))
        .filter((col("n_missed") > 0) & (n_rows >= min_rows))
        .filter(col("n_relevant") * 100 >= n_rows * min_relevant_percent)
    )
    return rank_top_n(
        candidates, [desc("n_missed"), "n_rows", "term"], limit, "term_rank"
    )
