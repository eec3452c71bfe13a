"""Tests that fill-in-the-middle output matches a string-slicing reference and round-trips to the original text."""

import random
import re
from hashlib import sha256

import pytest

from feedbrief.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from tests.llm.support import DOCUMENTS_SCHEMA, make_documents_df, generate_prose
from tests.support import column, create_df, collect_rows

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"[^ \t-\r]+[ \t-\r]*|[ \t-\r]+",
    "line": r"[^\n]*\n|[^\n]+",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "x",
    "😀",
    "é 한글\r\n\x00",
    "a <M> b",
    "<S>",
    "<<<SSS>>>" * 3,
    "<P<S<M",
    "\n\na  b \n",
]


def reference_fill_in_middle(doc_id: int, text: str | None, unit: str) -> dict:
    text = text or ""
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    units = re.findall(UNIT_PATTERNS[unit], text)
    split_draw_a, split_draw_b, fim_draw, spm_draw = (
        int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)
    )
    start, end = sorted(
        draw % (len(units) + 1) for draw in (split_draw_a, split_draw_b)
    )
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    row = {
        "doc_id": doc_id,
        "n_units": len(units),
        "prefix_chars": len(prefix),
        "middle_chars": len(middle),
    }
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 90:
        return row | {
            "form": "plain",
            "prefix_chars": None,
            "middle_chars": None,
            "output": text,
        }
    if spm_draw % 100 < 20:
        return row | {"form": "spm", "output": f"<S>{suffix}<P>{prefix}<M>{middle}"}
    return row | {"form": "psm", "output": f"<P>{prefix}<S>{suffix}<M>{middle}"}


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_output_matches_reference_and_round_trips(spark, unit):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 8,
        *("\n".join(generate_prose(rng, 2) for _ in range(3)) for _ in range(60)),
        *["é 😀\n" * 300_000] * 2,
    ]
    rows = [
        *enumerate(texts),
        (-7, "a negative id"),
        ((1 << 63) - 1, "the greatest id"),
    ]
    result_df = fill_in_middle(
        create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3), unit
    )
    actual = collect_rows(
        result_df.withColumn("text", restore_text("output", "form")), "doc_id"
    )
    assert actual == [
        reference_fill_in_middle(doc_id, text, unit) | {"text": text or ""}
        for doc_id, text in sorted(rows)
    ]
    assert {row["form"] for row in actual} == {"plain", "psm", "spm"}


def test_rates_seed_and_sentinels_are_configurable(spark):
    docs_df = make_documents_df(spark, ["some <P> words here"] * 40)
    sentinels = Sentinels("[pre]", "[mid]", "[suf]")
    result_df = fill_in_middle(
        docs_df, "word", fim_percent=100, spm_percent=100, sentinels=sentinels
    )
    assert all(output.startswith("[suf]") for output in column(result_df, "output"))
    assert (
        result_df.filter(
            restore_text("output", "form", sentinels) == result_df["text"]
        ).count()
        == 40
    )
    assert set(
        column(fill_in_middle(docs_df, fim_percent=0, sentinels=sentinels), "form")
    ) == {"plain"}
    outputs = [
        column(
            fill_in_middle(docs_df, seed=seed, sentinels=sentinels), "output", "doc_id"
        )
        for seed in (1, 2)
    ]
    assert outputs[0] != outputs[1]


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>", "<b>"), ("<a>", "", "<b>"), ("|a|", "|b|", "|c|")]
)
def test_rejects_sentinels_that_can_overlap(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)
