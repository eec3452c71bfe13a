"""Edge-case tests for column expressions."""

import re
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    substring,
    timestamp_micros,
    unix_micros,
)

from feedbrief.functions import keywords, text, times, wordlists
from feedbrief.functions.columns import digest, floor_div
from feedbrief.functions.extractive import extract_key_sentences
from feedbrief.functions.keywords import Lexicon, contains_whole_word
from feedbrief.functions.language import StopWords, python_detector
from feedbrief.functions.outcomes import briefing_text, call_status, insight_text
from feedbrief.schemas import KEYWORDS
from tests import brute_force as plain
from tests.support import parse_timestamp, column, create_df

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def text_batches(*tokens: str):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=25).map("".join),
        min_size=60,
        max_size=60,
    )


def evaluate_expression(spark, expression, values, schema="value string"):
    rows = [
        (index, *(value if isinstance(value, tuple) else [value]))
        for index, value in enumerate(values)
    ]
    return column(
        create_df(spark, f"place long, {schema}", rows).withColumn(
            "result", expression
        ),
        "result",
        "place",
    )


def assert_expression_results(spark, expression, expected, schema="value string"):
    assert (
        dict(
            zip(
                expected, evaluate_expression(spark, expression, list(expected), schema)
            )
        )
        == expected
    )


def test_clean_text(spark):
    expected = {
        None: "",
        "a<br>b": "ab",
        "1 < 2 and 3 > 2": "1 2",
        "x<a\nhref>y &amp; z": "x<a href>y &amp; z",
        "x<a\rhref>y": "xy",
        "<open\n<b>text": "<open text",
        "costs <$1 or \\2": "costs <$1 or \\2",
        "\ta\xa0\u3000b\u200b\n": "a b\u200b",
    }
    assert_expression_results(spark, text.clean_text("value"), expected)


def test_clean_text_preserves_long_line_of_unclosed_tags(spark):
    assert evaluate_expression(
        spark, length(text.clean_text("value")), ["<" * 2_000_000]
    ) == [2_000_000]


def test_whitespace_matches_python_isspace(spark):
    chars = [chr(code) for code in range(0x3100)]
    whitespace_chars = [char for char in chars if char.isspace()]
    assert sorted(text.WHITESPACE_CHARS) == whitespace_chars
    normalized = evaluate_expression(spark, text.normalize_whitespace("value"), chars)
    assert [
        char for char, result in zip(chars, normalized) if not result
    ] == whitespace_chars


@few_examples
@given(
    values=text_batches("<", ">", "\n", "\r", " ", "\x85", "\x1c", "a", "한", "🚨", "$")
)
def test_clean_and_trim_match_python_reference(spark, values):
    assert evaluate_expression(spark, text.clean_text("value"), values) == [
        plain.clean_text(value) for value in values
    ]
    assert evaluate_expression(spark, text.trim_whitespace("value"), values) == [
        value.strip() for value in values
    ]


def test_word_tokenization(spark):
    expected = {
        None: [],
        "--": [],
        "Über_C2, ٣ ½x 봇넷!": ["über", "c2", "٣", "x", "봇넷"],
        "İs": ["İs".lower()],
    }
    assert_expression_results(spark, text.words("value"), expected)


def test_parse_feed_time(spark):
    expected = {
        "Tue, 09 Jan 2024 16:30:00 +0000": parse_timestamp("2024-01-09T16:30"),
        "fri, 9 jun 24 10:00 est": parse_timestamp("2024-06-09T15:00"),
        "9 Jan 99 10:00:01 -0330": parse_timestamp("2099-01-09T13:30:01"),
        "Tue, 9 Jan 2024 10:00": parse_timestamp("2024-01-09T01:00"),
        "2024-01-10": parse_timestamp("2024-01-09T15:00"),
        " 2024-03-10 02:30\n": parse_timestamp("2024-03-09T17:30"),
        "2024-03-10T02:30Z": parse_timestamp("2024-03-10T02:30"),
        "2024-01-10T08:00:00.1234569+09:00": parse_timestamp(
            "2024-01-09T23:00:00.123456"
        ),
    }
    unparseable = [None, "", "3시간 전", "2024-1-10", "1 Jan 2024 10:00 CET"]
    out_of_range = ["2023-02-29", "0000-01-01", "2024-01-10 23:59:60"]
    assert_expression_results(
        spark,
        times.parse_feed_time("value"),
        expected | dict.fromkeys(unparseable + out_of_range),
    )


def test_seoul_times_round_trip_across_session_timezone_dst_transitions(spark):
    local_times = [
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
        *(f"2024-11-03 {hour:02}:30:00" for hour in (1, 17, 18)),
    ]
    timestamp = times.combine_date_time(
        substring("value", 1, 10), substring("value", 12, 8)
    )
    assert evaluate_expression(spark, timestamp, local_times) == [
        parse_timestamp(f"{value}+09:00") for value in local_times
    ]
    end_of_second = timestamp_micros(unix_micros(timestamp) + 999_999)
    assert (
        evaluate_expression(
            spark,
            concat_ws(" ", *times.format_date_time(end_of_second).values()),
            local_times,
        )
        == local_times
    )


def test_local_date_rolls_over_at_local_midnight(spark):
    expected = {
        parse_timestamp("2024-01-09T14:59:59.999999"): date(2024, 1, 9),
        parse_timestamp("2024-01-09T15:00"): date(2024, 1, 10),
    }
    assert_expression_results(
        spark, times.local_date("value"), expected, "value timestamp"
    )


@pytest.mark.parametrize(
    "max_inline", [keywords.MAX_INLINE_KEYWORDS, 0], ids=["inline", "automaton"]
)
def test_keywords_match_as_literal_substrings(spark, monkeypatch, max_inline):
    monkeypatch.setattr(keywords, "MAX_INLINE_KEYWORDS", max_inline)
    lexicon = Lexicon(["APT", "apt", "Data Leak", "leak", "C++", "a.c", "봇넷"])
    expected = {
        ("New laptop", None): ["apt"],
        ("Big data", "leak found"): ["data leak", "leak"],
        (None, "c++ 봇넷들"): ["c++", "봇넷"],
        ("abc", "dataleek"): [],
    }
    schema = "title string, summary string"
    assert_expression_results(spark, lexicon.hits(text.search_text()), expected, schema)
    assert_expression_results(
        spark,
        lexicon.matches(text.search_text()),
        {row: bool(hits) for row, hits in expected.items()},
        schema,
    )
    assert evaluate_expression(spark, Lexicon([]).matches("value"), ["anything"]) == [
        False
    ]
    assert evaluate_expression(spark, Lexicon(["", "x"]).hits("value"), ["", "x"]) == [
        [""],
        ["", "x"],
    ]


def test_keyword_can_start_with_any_character(spark):
    chars = [chr(code) for code in range(1, 128) if not chr(code).isupper()] + [
        "é",
        "한",
        "🚨",
    ]
    lexicon = Lexicon(f"{char}{char}q" for char in chars)
    assert all(
        evaluate_expression(
            spark, lexicon.matches("value"), [f"a{char}{char}q" for char in chars]
        )
    )
    assert not any(
        evaluate_expression(
            spark, lexicon.matches("value"), [f"{char}q" for char in chars]
        )
    )


def test_rejects_oversized_keyword_table(spark, monkeypatch):
    monkeypatch.setattr(wordlists, "MAX_LIST_ROWS", 2)
    with pytest.raises(ValueError, match="at most 2 rows"):
        Lexicon.from_table(
            create_df(spark, KEYWORDS, [("a", None), ("b", None), ("c", None)])
        )


def test_contains_whole_word(spark):
    expected = {
        ("rat", "strategy"): False,
        ("rat", "strategy, rat"): True,
        ("rat", "rat이"): True,
    }
    metachar_cases = {("(rce)", "x(rce)"): False, ("*.o\\e", "a *.o\\e"): True}
    assert_expression_results(
        spark,
        contains_whole_word("keyword", "text"),
        expected | metachar_cases,
        "keyword string, text string",
    )


def test_language_detection(spark):
    detector = StopWords(
        {"en": ["The", "the", "a"], "es": ["a", "el"], "de": ["der"]}
    ).detect_language
    expected = {
        None: None,
        "123": None,
        "zzz": None,
        "A": "en",
        "el EL the": "es",
        "the der": "de",
    }
    assert_expression_results(
        spark,
        detector(col("value")),
        expected | {"가나다 the worm": "ko", "가나다 the worms": "en"},
    )
    assert evaluate_expression(
        spark, StopWords({}).detect_language(col("value")), ["the", "가"]
    ) == [None, "ko"]


def test_custom_detector_returns_null_for_failed_rows(spark):
    detector = python_detector(lambda: {"hello": "en", "odd": 7}.__getitem__)
    assert_expression_results(
        spark,
        detector(col("value")),
        {"hello": "en", "unknown": None, "odd": None, None: None},
    )


@few_examples
@given(values=text_batches("a ", "A ", "b ", "cc ", "d. ", "e!\n", "? ", "f.g ", "- "))
def test_key_sentences_match_python_reference(spark, values):
    def compute_expected(value):
        sentences = re.split(r"(?<=[.!?])\s+", value)
        word_counts = Counter(plain.words(value))
        ranked_indices = sorted(
            range(len(sentences)),
            key=lambda i: -sum(word_counts[word] for word in plain.words(sentences[i])),
        )
        return " ".join(
            " ".join(sentences[i] for i in sorted(ranked_indices[:2])).split()[:7]
        )

    values = [value.strip() for value in values]
    assert evaluate_expression(
        spark, extract_key_sentences("value", max_words=7), values
    ) == [compute_expected(value) for value in values]


def test_extracts_key_sentences_from_end_of_long_text(spark):
    long_text = (
        " ".join(f"Filler{i}." for i in range(100_000)) + " Worm" * 30 + ". Worm worm."
    )
    assert evaluate_expression(spark, extract_key_sentences("value"), [long_text]) == [
        "Worm" + " Worm" * 29 + ". Worm worm."
    ]


def test_model_call_status_and_output_text(spark):
    calls = [(" hi ", None), (None, "RATE LIMIT"), ("hi", ""), (None, None)]
    schema = "response string, error string"
    assert evaluate_expression(spark, call_status(), calls, schema) == [
        "ok",
        "rate_limited",
        "failed",
        "failed",
    ]
    assert evaluate_expression(spark, insight_text(), calls[::3], schema) == [
        " hi ",
        "(Insight extraction failed: )",
    ]
    assert evaluate_expression(spark, briefing_text(), calls[:1], schema) == [
        "hi\n\n--- End of Overall Insights ---"
    ]


def test_digest_distinguishes_column_boundaries_and_nulls(spark):
    values = [("ab", ""), ("a", "b"), ("", "ab"), (None, "ab"), ("ab", None)]
    assert len(
        set(evaluate_expression(spark, digest("a", "b"), values, "a string, b string"))
    ) == len(values)


def test_floor_div(spark):
    assert_expression_results(
        spark,
        floor_div(col("value"), 10),
        {n: n // 10 for n in (-11, -10, -1, 0, 9, 2**62 + 1)},
        "value long",
    )
