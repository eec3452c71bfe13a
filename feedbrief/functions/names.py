"""Multi-pattern matching of literal names in text (Aho and Corasick, 1975)."""

import string
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, lower

from feedbrief.functions.columns import ColumnOrName, or_empty
from feedbrief.functions.wordlists import collect_word_list

_WORD_CHARACTERS = frozenset(string.ascii_letters + string.digits)


class NameMatcher:
    """Match names that occur in a text with no adjacent ASCII letter or digit.

    This allows a Korean particle to follow a name directly. The cost per text does not depend on the number of names.
    """

    def __init__(self, names: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for name in names:
            self._automaton.add_word(name, name)
        self._automaton.make_automaton()

    def mentioned(self, texts: Iterable[str], nested: bool = True) -> list[str]:
        """Return the sorted, distinct names in the texts. If ``nested`` is false, ignore matches inside longer ones."""
        matched_names = set()
        for text in texts:
            max_end = 0
            for _, negated_end, name in sorted(self._mentions(text)):
                if nested or -negated_end > max_end:
                    matched_names.add(name)
                max_end = max(max_end, -negated_end)
        return sorted(matched_names)

    def _mentions(self, text: str) -> Iterator[tuple[int, int, str]]:
        for last_index, name in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            start = last_index + 1 - len(name)
            end = last_index + 1
            if (
                text[start - 1 : start] not in _WORD_CHARACTERS
                and text[end : end + 1] not in _WORD_CHARACTERS
            ):
                yield start, -end, name


def lowercase_texts(*texts: ColumnOrName) -> Column:
    """Return the lowercased texts as an array, with null replaced by '', so each is searched separately."""
    return array(*(lower(or_empty(text)) for text in texts))


def find_mentioned_names(
    names: DataFrame, texts: Column, nested: bool = True
) -> Column:
    """Return the values in a manually maintained list's ``name`` column that are mentioned in the ``texts`` array."""
    name_list = [
        row.name for row in collect_word_list(names.select("name").distinct(), "name")
    ]

    @arrow_udf("array<string>")
    def find_names(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = NameMatcher(name_list)
        for batch in batches:
            yield pa.array(
                [matcher.mentioned(row, nested) for row in batch.to_pylist()],
                pa.list_(pa.string()),
            )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in a filter.
    return find_names.asNondeterministic()(texts)
