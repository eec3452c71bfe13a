import random
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from feedbrief.llm.queries import repeated_passages
from feedbrief.llm.unit_dedup import UNIT_SPLITTERS, remove_repeated_units
from tests.llm.support import make_documents_df, generate_prose, words
from tests.support import column, create_df, collect_rows, read_table_rows


@pytest.mark.parametrize("unit", UNIT_SPLITTERS)
@given(
    text=st.lists(
        st.sampled_from([*"aßİ.!。 \n\r\t", " " * 25, "A b C d E f G h I j K l "])
    ).map("".join)
)
def test_splitting_is_lossless_and_case_insensitive(unit, text):
    units = UNIT_SPLITTERS[unit](text)
    assert "".join(units) == text and all(units)
    assert len(UNIT_SPLITTERS[unit](text.casefold())) == len(units)


def test_removes_duplicate_lines_and_reports_original_offsets(spark):
    texts = ["Straße  eins\nown\n\nOWN", None, "é\n\nSTRASSE eins \nend"]
    deduped_rows = collect_rows(
        remove_repeated_units(make_documents_df(spark, texts)), "doc_id"
    )
    assert [row["text"] for row in deduped_rows] == [
        "Straße  eins\nown\n\n",
        "",
        "é\n\nend",
    ]
    assert [row["removed_spans"] for row in deduped_rows] == [
        [{"start": 18, "end": 21}],
        [],
        [{"start": 3, "end": 17}],
    ]


def test_line_dedup_matches_brute_force_on_skewed_data(spark, many_tasks):
    rng = random.Random(1)
    line_pool = ["hot line"] * 100 + [f"line {i}" for i in range(200)]
    texts = [
        "".join(line + "\n" for line in rng.choices(line_pool, k=rng.randrange(8)))
        for _ in range(150)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append(
            "".join(
                line
                for line in text.splitlines(True)
                if line not in seen and not seen.add(line)
            )
        )
    assert (
        column(
            remove_repeated_units(make_documents_df(spark, texts, 5)), "text", "doc_id"
        )
        == expected
    )


def test_rank_determines_which_duplicate_paragraph_is_kept(spark):
    rows = [(1, "one\ntwo\n\nmine", None), (2, "One two", 7), (3, "one  two\n", 7)]
    docs_df = create_df(spark, "doc_id long, text string, rank int", rows)
    assert column(
        remove_repeated_units(docs_df, "paragraph", rank=col("rank")), "text", "doc_id"
    ) == ["mine", "One two", ""]


def test_sentence_dedup_removes_inline_passage_and_keeps_short_duplicates(spark):
    rng = random.Random(2)
    passage = generate_prose(rng, 7)
    prefix = generate_prose(rng, 2)
    suffix = generate_prose(rng, 2)
    texts = [
        f"Thank you. {passage}",
        f"{prefix} {passage} {suffix}",
        f"{generate_prose(rng, 3)} Thank you.",
    ]
    deduped_df = remove_repeated_units(
        make_documents_df(spark, texts), "sentence", min_words=25
    )
    assert column(deduped_df, "text", "doc_id") == [
        texts[0],
        f"{prefix} {suffix}",
        texts[2],
    ]


def test_reports_short_duplicate_lines_and_documents(spark, tmp_path):
    texts = [
        "Free to use.\nFirst.",
        "Straße.\nFREE  to use.\nEnd.",
        "Free to use.\nFirst.",
        "End. First.",
        "End.",
    ]
    make_documents_df(spark, [*texts, "", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_rows(repeated_passages(spark, str(tmp_path)), "doc_id")
    spans = [
        [(span["start"], span["end"]) for span in row["copied_line_spans"]]
        for row in actual
    ]
    assert spans == [[], [(8, 22)], [(0, 19)], [], [(0, 4)], [], []]
    assert [row["is_copy"] for row in actual] == [
        False,
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert [row["text"] for row in actual] == [*texts, "", ""]


def test_detects_unpunctuated_duplicate_passage_within_sentence(spark):
    rng = random.Random(3)
    passage = words(rng, 55)
    texts = [
        " ".join(
            words(rng, rng.randrange(30)) + passage + words(rng, rng.randrange(30))
        )
        for _ in range(20)
    ]
    first_row, *remaining_rows = collect_rows(
        remove_repeated_units(
            make_documents_df(spark, texts), "sentence", min_words=25
        ),
        "doc_id",
    )
    assert first_row["text"] == texts[0]
    for text, row in zip(texts[1:], remaining_rows):
        (span,) = row["removed_spans"]
        assert text[span["start"] : span["end"]].strip() in " ".join(passage)


def test_repeated_passages_match_reference_on_sample_data(spark, sample):
    def find_duplicate_spans(
        units: list[str], seen: set[str], min_words: int
    ) -> list[dict]:
        keys = [" ".join(unit.casefold().split()) for unit in units]
        spans = []
        end = 0
        duplicate_flags = [
            bool(key) and (key in seen or bool(seen.add(key))) for key in keys
        ]
        for is_duplicate, run in groupby(zip(duplicate_flags, units), itemgetter(0)):
            texts = [unit for _, unit in run]
            start, end = end, end + sum(map(len, texts))
            if is_duplicate and sum(len(text.split()) for text in texts) >= min_words:
                spans.append({"start": start, "end": end})
        return spans

    seen_sentences = set()
    seen_lines = set()
    seen_docs = set()
    expected = []
    for row in sorted(read_table_rows(sample, "documents"), key=itemgetter("doc_id")):
        text = deduped_text = row["text"] or ""
        spans = find_duplicate_spans(
            UNIT_SPLITTERS["sentence"](text), seen_sentences, 25
        )
        for span in reversed(spans):
            deduped_text = deduped_text[: span["start"]] + deduped_text[span["end"] :]
        duplicate_fields = find_duplicate_spans(
            UNIT_SPLITTERS["line"](text), seen_lines, 1
        ), bool(find_duplicate_spans([text], seen_docs, 1))
        expected.append(
            (
                row["doc_id"],
                len(text) - len(deduped_text),
                len(spans),
                spans,
                deduped_text,
                *duplicate_fields,
            )
        )
    assert [
        tuple(row.values())
        for row in collect_rows(repeated_passages(spark, sample), "doc_id")
    ] == expected
