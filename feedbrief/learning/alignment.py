"""Span alignment between Korean sentences and their English translations.

Sentences that share a distinctive anchor word tend to follow the same template. Words in either language that
almost always co-occur with the anchor form the template's fixed parts. The spans between them are variable, and
are aligned across the two languages by expectation-maximisation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    ln,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from feedbrief.functions.columns import ColumnOrName
from feedbrief.functions.language import has_hangul
from feedbrief.functions.text import normalize_whitespace, sentences
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.packing import collect_list_ordered
from feedbrief.operators.ranking import keep_first
from feedbrief.workspace import LoopState, materialize_as_table

_LANGUAGE_COLUMNS = ("korean", "english")
_SEPARATORS = ' ,.!?:;"'
_HANGUL_WORD_PATTERN = "[가-힣]++"
_NON_HANGUL_PATTERN = f"[^가-힣{_SEPARATORS}]++"
_WORD_PATTERN = (
    f"{_HANGUL_WORD_PATTERN}|{_NON_HANGUL_PATTERN}(?:[,.:]{_NON_HANGUL_PATTERN})*+"
)

# Minimum share of an anchor's sentences containing a fixed word, and of a sentence's words covered by its template.
_FIXED_SHARE = 0.9
_WORDING_SHARE = 0.35


def extract_hangul_words(text: ColumnOrName) -> Column:
    return array_distinct(regexp_extract_all(text, lit(_HANGUL_WORD_PATTERN), 0))


def build_sentence_pairs(examples: DataFrame) -> DataFrame:
    """Count ``korean``/``english`` sentence pairs from rows whose ``text`` and ``text_en`` have equal sentence counts."""
    sentence_cols = (
        sentences(normalize_whitespace(text)).alias(lang)
        for text, lang in zip(("text", "text_en"), _LANGUAGE_COLUMNS)
    )
    pairs = (
        examples.select(*sentence_cols)
        .filter("size(korean) = size(english)")
        .select(inline(arrays_zip(*_LANGUAGE_COLUMNS)))
    )
    return (
        pairs.filter("korean != '' AND english != ''")
        .filter(~has_hangul("english"))
        .groupBy(*_LANGUAGE_COLUMNS)
        .count()
    )


def extract_variable_spans(
    pairs: DataFrame, max_anchor_candidates: int = 16
) -> DataFrame:
    """Split sentence pairs into fixed parts and variable spans, returned with ``pair`` ID, ``count`` and ``anchor``.

    ``korean_parts`` holds the fixed text before, between and after the ``korean_spans``, and likewise for English.
    A word that appears in both languages, such as a number, is always variable. At most ``max_anchor_candidates``
    words per sentence are considered as its anchor, which keeps the cost linear in sentence length.
    """
    korean_words, english_words = (
        regexp_extract_all(lang, lit(_WORD_PATTERN), 0) for lang in _LANGUAGE_COLUMNS
    )
    hashed_words = transform(
        extract_hangul_words("korean"),
        lambda word: struct(xxhash64(word), word.alias("word")),
    )
    derived_cols = {
        "pair": monotonically_increasing_id(),
        "words": array_except(
            array_union(korean_words, english_words),
            array_intersect(korean_words, english_words),
        ),
        "anchors": F.slice(sort_array(hashed_words)["word"], 1, max_anchor_candidates),
    }
    pairs = materialize_as_table(pairs.withColumns(derived_cols), "sentence-words")
    candidates = pairs.select("pair", "words", explode("anchors").alias("anchor"))
    support = candidates.groupBy("anchor").agg(count("*").alias("support"))
    cooccurrences = (
        candidates.select("anchor", explode("words").alias("word"))
        .groupBy("anchor", "word")
        .count()
    )
    fixed_words = skew_safe_join(cooccurrences, support, ["anchor"], "inner").filter(
        col("count") >= _FIXED_SHARE * col("support")
    )
    templates = fixed_words.groupBy("anchor", "support").agg(
        collect_list("word").alias("fixed")
    )

    matches = skew_safe_join(candidates, templates, ["anchor"], "inner").filter(
        size("fixed") >= _WORDING_SHARE * size("words")
    )
    matches = matches.filter("size(array_except(fixed, words)) = 0")
    best_matches = keep_first(
        matches, ["pair"], [(size("fixed") * ln("support")).desc(), "anchor"]
    )
    anchored_pairs = pairs.join(best_matches.select("pair", "anchor", "fixed"), "pair")
    return anchored_pairs.withColumns(
        {lang: _mark_variable_spans(lang) for lang in _LANGUAGE_COLUMNS}
    ).select(
        "pair",
        "count",
        "anchor",
        *(
            split(lang, "\t[^\n]*\n").alias(f"{lang}_parts")
            for lang in _LANGUAGE_COLUMNS
        ),
        *(
            regexp_extract_all(lang, lit("\t([^\n]*)\n")).alias(f"{lang}_spans")
            for lang in _LANGUAGE_COLUMNS
        ),
    )


def align_spans(
    spans_df: DataFrame, iterations: int = 3, max_distance: int = 8
) -> DataFrame:
    """Add ``order``: the 0-based index of each English span's Korean source, at most ``max_distance`` positions away.

    As in IBM Model 1 (Brown et al., 1993), an English span may align to any Korean span in the sentence. Most
    names occur only once, so spans are modelled by two cues that do recur: their prefix and their suffix. Sentences
    without a one-to-one alignment, such as noisy translations, are dropped.
    """
    pairs = materialize_as_table(
        spans_df.filter("size(korean_spans) = size(english_spans)"), "sentence-spans"
    )
    targets = pairs.select(
        "pair", "korean_spans", posexplode("english_spans").alias("target", "english")
    )
    source_indices = expr(
        f"sequence(greatest(0, target - {max_distance}), least(size(korean_spans) - 1, target + {max_distance}))"
    )
    links = targets.withColumn("source", explode(source_indices)).withColumn(
        "korean", expr("korean_spans[source]")
    )
    cues = {
        "korean_start": substring("korean", 1, 1),
        "korean_end": substring("korean", -2, 2),
        "english_start": lower(substring("english", 1, 2)),
        "english_end": lower(substring("english", -3, 3)),
    }
    # A source span without Hangul can only be copied verbatim, and a verbatim copy cannot align to any other span.
    is_valid_link = expr("korean = english") | has_hangul("korean") & ~array_contains(
        "korean_spans", col("english")
    )
    links = (
        links.filter(is_valid_link)
        .withColumns(cues)
        .selectExpr("pair", "target", "source", *cues, "1D AS chance")
    )

    state = LoopState("span-links")
    target_window = Window.partitionBy("pair", "target")
    # Store probabilities as integers scaled by 1e6 so that their sums are order-independent.
    normalized_prob = 1 + (
        1e6 * col("chance") / F.sum("chance").over(target_window) + 0.5
    ).cast("long")
    links = state.advance(links.withColumn("chance", normalized_prob))
    for _ in range(iterations):
        scored = links
        for edge in ("start", "end"):
            scored = skew_safe_join(
                scored,
                _estimate_cue_probabilities(links, edge),
                [f"korean_{edge}", f"english_{edge}"],
                "inner",
            )
        scored = scored.withColumn("chance", expr("start * end")).select(*links.columns)
        links = state.advance(scored.withColumn("chance", normalized_prob))

    best_links = keep_first(links, ["pair", "target"], [desc("chance"), "source"])
    alignments = best_links.groupBy("pair").agg(
        collect_list_ordered("target", "source").alias("order")
    )
    return pairs.join(alignments, "pair").filter(
        "size(array_distinct(order)) = size(english_spans)"
    )


def _estimate_cue_probabilities(links: DataFrame, edge: str) -> DataFrame:
    """Estimate P(English cue | Korean cue) in the column named by ``edge``, smoothed to discount cues seen only once."""
    korean_col = f"korean_{edge}"
    english_col = f"english_{edge}"
    totals = links.groupBy(korean_col).agg((F.sum("chance") + 1e6).alias("total"))
    expected_counts = skew_safe_join(
        links.groupBy(korean_col, english_col).agg(F.sum("chance").alias("expected")),
        totals,
        [korean_col],
        "inner",
    )
    return expected_counts.select(
        korean_col, english_col, expr("expected / total").alias(edge)
    )


def _mark_variable_spans(sentence_col: str) -> Column:
    """Delimit each run of variable words with a tab and a line feed, neither of which occurs in the sentence."""

    def mark_token(token: Column) -> Column:
        is_fixed = lit(_SEPARATORS).contains(token) | array_contains("fixed", token)
        return when(is_fixed, token).otherwise(concat(lit("\t"), token, lit("\n")))

    tokens = regexp_extract_all(sentence_col, lit(f"(?s){_WORD_PATTERN}|."), 0)
    return regexp_replace(
        array_join(transform(tokens, mark_token), ""), "\n( ?)\t", "$1"
    )
