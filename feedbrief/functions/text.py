"""Text cleaning and tokenization. Functions operate on code points and apply no Unicode normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
)

from feedbrief.functions.columns import ColumnOrName, or_empty

# The Unicode White_Space characters and the four ASCII separators U+001C to U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]+"

# The second alternative captures the rest of a line with no '>' so the replacement can restore it.
# Without it, a line full of '<' would be rescanned to the end for each one, taking quadratic time.
_TAG_PATTERN = r"<(?:[^>\n]*+>|(?<=(<))([^>\n]*+))"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace. Null input returns ''."""
    text = or_empty(text)
    whitespace = lit(WHITESPACE_CHARS)
    # btrim indexes the entire string, so only call it when there is something to trim.
    needs_trim = whitespace.contains(F.substring(text, 1, 1)) | whitespace.contains(
        F.substring(text, -1, 1)
    )
    return when(needs_trim, btrim(text, whitespace)).otherwise(text)


def strip_tags(text: ColumnOrName) -> Column:
    """Remove each span from '<' to the next '>' on the same line. HTML entities are not decoded."""
    return regexp_replace(text, _TAG_PATTERN, "$1$2")


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, WHITESPACE_PATTERN, " "))


def clean_text(text: ColumnOrName) -> Column:
    """Convert a feed title or summary to a single line of plain text. Null input returns ''."""
    return normalize_whitespace(strip_tags(or_empty(text)))


def search_text(
    title: ColumnOrName = "title", body: ColumnOrName = "summary"
) -> Column:
    """Concatenate the title and body with a space and lowercase the result for keyword matching."""
    return lower(concat(or_empty(title), lit(" "), or_empty(body)))


def words(*texts: ColumnOrName) -> Column:
    """Split the texts into lowercase tokens of letters and decimal digits, preserving order and duplicates."""
    space_delimited = regexp_replace(
        concat_ws(" ", *texts), r"[^\p{javaLetterOrDigit}]+", " "
    )
    return array_remove(split(lower(space_delimited), " "), "")


def search_tokens(text: ColumnOrName) -> Column:
    """Tokenize Hangul into syllable bigrams (unigrams if isolated) and other letters and digits into words.

    Korean attaches particles to words and spaces compounds inconsistently, so whole words would rarely match.
    """
    hangul_tokens = regexp_extract_all(
        text, lit("(?=([가-힣]{2}|(?<![가-힣])[가-힣]))")
    )
    return concat(
        hangul_tokens,
        regexp_extract_all(text, lit(r"[\p{javaLetterOrDigit}&&[^가-힣]]+"), 0),
    )


def sentences(text: ColumnOrName) -> Column:
    """Split the text into sentences on whitespace that follows '.', '!' or '?'."""
    return split(text, r"(?<=[.!?])" + WHITESPACE_PATTERN)


def contains_any(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of a short list of substrings (case-sensitive). Null returns false."""
    text, has_match = or_empty(text), lit(False)
    for substring in substrings:
        has_match |= text.contains(substring)
    return has_match
