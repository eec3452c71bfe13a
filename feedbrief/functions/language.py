"""Language detection. A detector is any function from a text column to a language-code column."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    when,
)

from feedbrief.functions.columns import ColumnOrName, let, or_empty
from feedbrief.functions.text import words
from feedbrief.functions.wordlists import collect_word_list

Detector = Callable[[Column], Column]

_HANGUL_SYLLABLES = r"\uAC00-\uD7A3"
_MIN_HANGUL_PERCENT = 30

# Short default stop word lists, used when the user does not supply any.
_DEFAULT_STOP_WORDS = {
    "en": "the of and to in is that for on with as by at from are was has have it this be which their been",
    "de": "der die das und den von zu mit ist des sich auf für nicht ein eine dem auch wird werden bei nach",
    "fr": "le la les de des et du un une est dans que pour qui sur par pas au avec ce sont ont aux",
    "es": "el la los las de y que en del un una por con para es se su al como más fue han",
}


def has_hangul(text: ColumnOrName) -> Column:
    """Check whether the text contains any Hangul syllable or letter. Text without one cannot be Korean."""
    return or_empty(text).rlike(rf"[{_HANGUL_SYLLABLES}\u1100-\u11FF\u3130-\u318F]")


def is_korean(text: ColumnOrName) -> Column:
    """Check whether the text contains letters and at least 30% of them are Hangul syllables."""
    text = or_empty(text)
    hangul_count = length(regexp_replace(text, f"[^{_HANGUL_SYLLABLES}]+", "")).cast(
        "long"
    )
    letter_count = length(regexp_replace(text, r"\P{L}+", "")).cast("long")
    return text.rlike(f"[{_HANGUL_SYLLABLES}]") & (
        hangul_count * 100 >= letter_count * _MIN_HANGUL_PERCENT
    )


class StopWords:
    """Lowercased stop word lists, keyed by language code."""

    def __init__(self, words_by_language: Mapping[str, Iterable[str]]):
        self._lists = {
            lang: sorted({word.lower() for word in word_list})
            for lang, word_list in words_by_language.items()
        }

    @classmethod
    def from_table(cls, stop_words: DataFrame) -> Self:
        """Load from a table with ``lang`` and ``word`` columns."""
        words_by_language: dict[str, list[str]] = {}
        for lang, word in collect_word_list(
            stop_words.dropna(subset=["lang", "word"]), "lang", "word"
        ):
            words_by_language.setdefault(lang, []).append(word)
        return cls(words_by_language)

    @classmethod
    def built_in(cls) -> Self:
        """Return the default lists for English, German, French and Spanish."""
        return cls(
            {lang: word_list.split() for lang, word_list in _DEFAULT_STOP_WORDS.items()}
        )

    def removed_from(self, terms: ColumnOrName, lang: str | None = None) -> Column:
        """Remove the stop words of ``lang``, or of all languages by default, from an array of words."""
        stop_words = {
            word
            for code, word_list in self._lists.items()
            if lang in (None, code)
            for word in word_list
        }
        return F.filter(terms, lambda term: ~term.isin(sorted(stop_words)))

    def detect_language(self, text: Column) -> Column:
        """Detect the language offline, based on the common-word method of Grefenstette (1995).

        Korean is detected by script. Any other text is assigned the language with the most stop word
        occurrences, with ties broken by the smallest language code, or null if no stop word matches.
        """
        stop_word_lang = (
            let(words(lower(text)), self._best_language) if self._lists else lit(None)
        )
        return when(is_korean(text), "ko").otherwise(stop_word_lang)

    def _best_language(self, terms: Column) -> Column:
        def build_sort_key(lang: str, word_list: list[str]) -> Column:
            score = size(F.filter(terms, lambda term: term.isin(word_list)))
            return struct((-score).alias("minus_score"), lit(lang).alias("lang"))

        # A null language code sorts first, so it wins the tie when every language scores zero.
        unknown = struct(
            lit(0).alias("minus_score"), lit(None).cast("string").alias("lang")
        )
        return least(
            unknown,
            *(
                build_sort_key(lang, word_list)
                for lang, word_list in self._lists.items()
            ),
        )["lang"]


def python_detector(
    load_detector: Callable[[], Callable[[str], str | None]],
) -> Detector:
    """Wrap a Python detector in a UDF. ``load_detector`` runs once per task; detection errors yield null."""

    def detect_or_none(detect: Callable[[str], str | None], text: str) -> str | None:
        try:
            code = detect(text)
        except Exception:
            return None
        return code if isinstance(code, str) else None

    @arrow_udf("string")
    def detect_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        detect = load_detector()
        for batch in batches:
            yield pa.array(
                [detect_or_none(detect, text) for text in batch.to_pylist()],
                pa.string(),
            )

    return lambda text: detect_language(or_empty(text))
