"""Keyword matching used to filter articles by relevance."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    concat,
    flatten,
    length,
    lit,
    octet_length,
    regexp_replace,
    rlike,
    size,
    sort_array,
    transform,
    when,
)

from feedbrief.functions.columns import ColumnOrName, collection_literal, let
from feedbrief.functions.wordlists import collect_word_list

# Lists of up to this many keywords are matched in the JVM. Longer lists use an Aho-Corasick automaton
# (Aho and Corasick, 1975), whose cost per text does not depend on the number of keywords.
MAX_INLINE_KEYWORDS = 128


class Lexicon:
    """Lowercased keywords and their themes.

    Keywords match as literal substrings, ignoring word boundaries: 'rat' matches 'strategy'. Methods
    expect lowercased text, as returned by :func:`feedbrief.functions.text.search_text`.
    """

    def __init__(
        self, keywords: Iterable[str], themes: Mapping[str, Iterable[str]] | None = None
    ):
        self.keywords = sorted({keyword.lower() for keyword in keywords})
        self._themes = {
            keyword.lower(): sorted(theme_names)
            for keyword, theme_names in (themes or {}).items()
        }

    @classmethod
    def from_table(cls, keywords: DataFrame) -> Self:
        """Load from a table with ``keyword`` and ``theme`` columns. A keyword may have zero or more themes."""
        themes: dict[str, set[str]] = {}
        for keyword, theme in collect_word_list(
            keywords.dropna(subset="keyword"), "keyword", "theme"
        ):
            themes.setdefault(keyword.lower(), set()).update({theme} - {None})
        return cls(themes.keys(), themes)

    def as_array(self) -> Column:
        """Return all keywords as an array literal, sorted by code point."""
        return collection_literal(self.keywords, "array<string>")

    def matches(self, text: ColumnOrName) -> Column:
        """Check whether any keyword occurs in the text. An empty lexicon matches nothing."""
        if 0 < len(self.keywords) <= MAX_INLINE_KEYWORDS and all(self.keywords):
            return rlike(text, lit(_build_keyword_pattern(self.keywords)))
        return size(self.hits(text)) > 0

    def hits(self, text: ColumnOrName) -> Column:
        """Return the sorted, distinct keywords found in the text, including nested and overlapping matches."""
        if len(self.keywords) > MAX_INLINE_KEYWORDS:
            return _match_with_automaton(self.keywords, text)
        return let(
            text,
            lambda bound: F.filter(
                self._possible_in(bound), lambda keyword: bound.contains(keyword)
            ),
        )

    def themes_of(self, hits: ColumnOrName) -> Column:
        """Return the sorted, distinct themes for an array of keywords."""
        themes = collection_literal(
            {key: self._themes.get(key, []) for key in self.keywords},
            "map<string,array<string>>",
        )
        return sort_array(
            array_distinct(flatten(transform(hits, lambda key: themes[key])))
        )

    def _possible_in(self, text: Column) -> Column:
        """Return the candidate keywords for the text. ASCII text can only contain ASCII keywords."""
        ascii_keywords = collection_literal(
            [keyword for keyword in self.keywords if keyword.isascii()], "array<string>"
        )
        return when(octet_length(text) == length(text), ascii_keywords).otherwise(
            self.as_array()
        )


def contains_whole_word(keyword: ColumnOrName, text: ColumnOrName) -> Column:
    """Check whether the keyword occurs in the lowercased text with no adjacent ASCII letter or digit."""
    escaped_keyword = regexp_replace(keyword, r"\p{Punct}", r"\\$0")
    return rlike(
        text, concat(lit("(?<![a-z0-9])"), escaped_keyword, lit("(?![a-z0-9])"))
    )


def _build_keyword_pattern(keywords: list[str]) -> str:
    """Build a regex matching any of the sorted keywords. First-character range lookaheads skip most alternatives."""
    groups = batched(keywords, math.isqrt(len(keywords)))
    return "|".join(
        f"(?=[{re.escape(group[0][0])}-{re.escape(group[-1][0])}])(?:{'|'.join(map(re.escape, group))})"
        for group in groups
    )


def _match_with_automaton(keywords: list[str], text: ColumnOrName) -> Column:
    @arrow_udf("array<string>")
    def keyword_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for keyword in keywords:
            automaton.add_word(keyword, keyword)
        automaton.make_automaton()
        always_matched = {""}.intersection(keywords)
        for batch in batches:
            hits_per_row = (
                {hit for _, hit in automaton.iter(value)} for value in batch.to_pylist()
            )
            yield pa.array(
                [sorted(hits | always_matched) for hits in hits_per_row],
                pa.list_(pa.string()),
            )

    return keyword_hits(text)
