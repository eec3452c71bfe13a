"""An offline Korean-to-English translator, trained on examples such as a translation service's log.

The model consists of exact sentence translations, sentence templates with slots, phrases that fill those slots,
and transliteration rules for unseen names. It returns an error instead of guessing when a text contains a
sentence that has neither an exact match nor a template whose slots can all be filled.
"""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    rlike,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from feedbrief.functions.columns import digest, or_empty
from feedbrief.functions.language import has_hangul
from feedbrief.functions.text import (
    normalize_whitespace,
    sentences,
    trim_whitespace,
    words,
)
from feedbrief.learning.alignment import (
    align_spans,
    extract_hangul_words,
    build_sentence_pairs,
    extract_variable_spans,
)
from feedbrief.learning.transliteration import (
    learn_transliteration_rules,
    transliterate_names,
)
from feedbrief.operators.frames import union_all
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.packing import concat_ws_ordered, collect_list_ordered
from feedbrief.operators.ranking import keep_first
from feedbrief.sinks.table import write_table
from feedbrief.workspace import materialize_as_table

EXAMPLE_ORDER = ["translated_at", "translation_id"]


def logged_examples(translations: DataFrame) -> DataFrame:
    """Return the earliest successful, non-empty translation for each distinct trimmed text in a translation log."""
    successful = translations.withColumn("text", trim_whitespace("text")).filter(
        "error IS NULL AND text != '' AND text_en != ''"
    )
    return keep_first(successful, ["text"], EXAMPLE_ORDER).select(
        "text", "text_en", *EXAMPLE_ORDER
    )


def evaluate_translations(predictions: DataFrame) -> DataFrame:
    """Compute ``coverage`` and ``precision``. A ``response`` is correct if it has the same words as ``text_en``."""
    n_correct = count_if(
        isnotnull("response") & (words("response") == words("text_en"))
    ).alias("n_right")
    counts = predictions.agg(
        count("*").alias("n_texts"), count("response").alias("n_translated"), n_correct
    )
    metrics = {
        "coverage": try_divide("n_translated", "n_texts"),
        "precision": try_divide("n_right", "n_translated"),
    }
    return counts.withColumns(metrics)


@dataclass(frozen=True)
class LearnedTranslator:
    """A translator backed by joins against four lookup tables of any size, usable in any job that takes a translator."""

    sentences: DataFrame
    wordings: DataFrame
    phrases: DataFrame
    spellings: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Train on rows of ``text`` and ``text_en``, resolving conflicts in favor of the most frequent translation."""
        pairs = materialize_as_table(build_sentence_pairs(examples), "sentence-pairs")
        aligned = materialize_as_table(
            align_spans(extract_variable_spans(pairs)), "aligned-sentences"
        )
        korean = transform("order", lambda index: col("korean_spans")[index]).alias(
            "korean"
        )
        span_pairs = aligned.select(
            inline(arrays_zip(korean, col("english_spans").alias("english"))), "count"
        )
        phrases = materialize_as_table(
            _most_frequent_per_key(span_pairs, ["korean"], ["english"]), "phrases"
        )
        templates = _most_frequent_per_key(
            aligned, ["anchor", "korean_parts"], ["english_parts", "order"]
        )
        transliteration_rules = materialize_as_table(
            learn_transliteration_rules(phrases), "spelling-rules"
        )
        return cls(
            _most_frequent_per_key(pairs, ["korean"], ["english"]),
            templates,
            phrases,
            transliteration_rules,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            *(spark.read.parquet(f"{path}/{table.name}") for table in fields(cls))
        )

    def save(self, path: str) -> Self:
        """Write the tables under ``path`` and return a translator backed by the saved tables."""
        return type(self)(
            *(
                write_table(getattr(self, table.name), f"{path}/{table.name}")
                for table in fields(self)
            )
        )

    def __call__(self, texts: DataFrame) -> DataFrame:
        """Translate each distinct ``text``, adding the result as ``response`` or the failure reason as ``error``."""
        keyed = texts.withColumn("_text_key", digest("text"))
        exploded = posexplode(sentences(normalize_whitespace(or_empty("text")))).alias(
            "no", "korean"
        )
        sentence_df = materialize_as_table(
            keyed.select("_text_key", exploded), "sentences-to-translate"
        )
        unseen = materialize_as_table(
            sentence_df.select("korean")
            .distinct()
            .join(self.sentences, "korean", "left_anti"),
            "new",
        )
        translations = union_all(self.sentences, self._by_wordings(unseen)).select(
            "korean", "english"
        )

        n_untranslated = count_if(isnull("english"))
        error_message = format_string(
            "%s of %s sentences were never translated before",
            n_untranslated,
            count("*"),
        )
        responses = (
            skew_safe_join(sentence_df, translations, ["korean"])
            .groupBy("_text_key")
            .agg(
                when(
                    n_untranslated == 0, concat_ws_ordered("no", "english", " ")
                ).alias("response"),
                when(n_untranslated > 0, error_message).alias("error"),
            )
        )
        return keyed.join(responses, "_text_key").drop("_text_key")

    def _by_wordings(self, unseen: DataFrame) -> DataFrame:
        """Translate each ``korean`` sentence using the most frequent matching template whose slots can all be filled."""
        anchored = unseen.withColumn("anchor", explode(extract_hangul_words("korean")))
        candidates = skew_safe_join(
            anchored,
            self.wordings.withColumn("pattern", _template_regex()),
            ["anchor"],
            "inner",
        )
        slot_values = expr(
            "transform(order, place -> regexp_extract(korean, pattern, place + 1))"
        )
        matches = candidates.filter(rlike("korean", "pattern")).select(
            monotonically_increasing_id().alias("fit"),
            "korean",
            "english_parts",
            "count",
            slot_values.alias("fillers"),
        )
        matches = materialize_as_table(matches, "fitting-wordings")
        slots = matches.select("fit", posexplode("fillers").alias("slot", "korean"))
        filled = skew_safe_join(
            slots, self._fillers(slots.select("korean").distinct()), ["korean"], "inner"
        ).groupBy("fit")
        filled = filled.agg(collect_list_ordered("slot", "english").alias("filled"))

        english = concat_ws(
            "",
            zip_with(
                "english_parts", "filled", lambda part, slot: concat_ws("", part, slot)
            ),
        )
        complete = (
            matches.join(filled, "fit")
            .filter("size(filled) = size(fillers)")
            .withColumn("english", english)
        )
        return keep_first(complete, ["korean"], [desc("count"), "english"]).select(
            "korean", "english"
        )

    def _fillers(self, spans: DataFrame) -> DataFrame:
        """Translate slot values: copy spans without Hangul, look up known phrases and transliterate the rest as names."""
        copied = spans.filter(~has_hangul("korean")).withColumn(
            "english", col("korean")
        )
        transliterated = transliterate_names(
            spans.join(self.phrases, "korean", "left_anti"), self.spellings
        )
        return union_all(
            copied,
            self.phrases.filter(has_hangul("korean")).drop("count"),
            transliterated,
        )


def _most_frequent_per_key(
    df: DataFrame, keys: list[str], values: list[str]
) -> DataFrame:
    counts = df.groupBy(*keys, *values).agg(F.sum("count").alias("count"))
    return keep_first(counts, keys, [desc("count"), *values])


def _template_regex() -> Column:
    """Build a regex from ``korean_parts``. Atomic groups end each slot at the next part's first match to avoid backtracking."""
    last_index = size("korean_parts") - 1

    def build_part_pattern(part: Column, index: Column) -> Column:
        literal = regexp_replace(part, r"\p{Punct}", r"\\$0")
        slot_pattern = format_string(
            "(?>(.+?)%s%s)", literal, when(index == last_index, r"\z").otherwise("")
        )
        return when(index == 0, concat(lit(r"\A"), literal)).otherwise(slot_pattern)

    return array_join(transform("korean_parts", build_part_pattern), "")
