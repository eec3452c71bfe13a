import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedbrief.llm.suffix_array import longest_previous_factors
from feedbrief.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import make_documents_df, generate_prose
from tests.support import collect_rows


def brute_force_suffix_dedup(texts, min_bytes):
    seen_windows, results = set(), []
    for text in texts:
        content, removed_offsets = (text or "").encode(), set()
        for start in range(len(content) - min_bytes + 1):
            window = content[start : start + min_bytes]
            if window in seen_windows:
                removed_offsets.update(range(start, start + min_bytes))
            seen_windows.add(window)
        n_spans = sum(offset - 1 not in removed_offsets for offset in removed_offsets)
        results.append(
            (
                bytes(
                    byte
                    for offset, byte in enumerate(content)
                    if offset not in removed_offsets
                ),
                n_spans,
            )
        )
    return results


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=90), st.integers(1, 6)
)
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = range(len(text) - depth + 1)
    expected = [
        max(
            (
                len(os.path.commonprefix([text[i : i + depth], text[j : j + depth]]))
                for j in range(i)
            ),
            default=0,
        )
        for i in starts
    ]
    assert (
        longest_previous_factors(
            np.array(text, np.uint8), np.array(starts), depth
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "min_bytes, task_suffixes", [(100, 200_000), (100, 25), (13, 200_000)]
)
def test_substring_dedup_matches_brute_force(
    spark, many_tasks, min_bytes, task_suffixes
):
    rng = random.Random(min_bytes)
    passage = generate_prose(rng, 4)
    long_text = generate_prose(rng, 1000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 500,
        "ab" * 300,
        "한글🙂" * 40,
        "\0" * 120,
        passage,
        passage,
        long_text,
    ]
    texts += [long_text[32_000:34_000], passage[:60], passage[60:]]
    for length in range(90, 112):
        start = rng.randrange(60)
        texts.append(
            generate_prose(rng, 1)
            + passage[start : start + length]
            + generate_prose(rng, 1)
        )
    texts += ["".join(rng.choices("ab", weights=[30, 1], k=700)) for _ in range(5)]
    rng.shuffle(texts)
    cleaned = collect_rows(
        remove_repeated_substrings(
            make_documents_df(spark, texts), min_bytes, task_suffixes
        ),
        "doc_id",
    )
    assert [
        (row["kept_bytes"], len(row["removed_spans"])) for row in cleaned
    ] == brute_force_suffix_dedup(texts, min_bytes)


def test_keeps_first_occurrence_and_reports_spans_as_input_offsets(spark):
    cleaned_df = remove_repeated_substrings(
        make_documents_df(spark, ["0123456789", "<<0123456789>>", "0123", "456789"]), 10
    )
    assert [
        (row["text"], row["removed_spans"], row["n_removed"])
        for row in collect_rows(cleaned_df, "doc_id")
    ] == [
        ("0123456789", [], 0),
        ("<<>>", [{"start": 2, "end": 12}], 10),
        ("0123", [], 0),
        ("456789", [], 0),
    ]
