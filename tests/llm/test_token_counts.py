"""Verify token counts against the tokenizer's own encoding of each full text."""

import random

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.normalizers import Prepend

from feedbrief.llm import corpus
from feedbrief.llm.queries import TOKENIZER, WORD_TOKENIZER, document_token_counts
from feedbrief.llm.token_counts import count_tokens
from feedbrief.llm.tokens import resolve_tokenizer_path
from tests.llm.support import make_documents_df, generate_prose
from tests.support import assert_same_rows, column, read_table_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 ​　́가'.,<|>09²İΣßǅ😀\U00011f02Ɤ",
    *[
        "  ",
        " a",
        "It",
        "'S",
        "'ll",
        "漢字",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "▁",
        "<s>",
        "<0x41>",
    ],
]


def reference_token_counts(
    tokenizer_name: str, rows: list[tuple[int, str | None]], limit: int = 2048
) -> list[dict]:
    texts = [text or "" for _, text in rows]
    if tokenizer_name == SENTENCEPIECE_MODEL:
        encodings = SentencePieceProcessor(
            model_file=resolve_tokenizer_path(tokenizer_name)
        ).encode(texts)
    else:
        encodings = Tokenizer.from_file(
            resolve_tokenizer_path(tokenizer_name)
        ).encode_batch(texts, add_special_tokens=False)
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": len(token_ids),
            "over_limit": len(token_ids) > limit,
        }
        for (doc_id, _), text, token_ids in zip(rows, texts, encodings)
    ]


@pytest.mark.parametrize(
    "name, n_broadcast",
    [
        (WORD_TOKENIZER, 200_000),
        (WORD_TOKENIZER, 0),
        (TOKENIZER, 20),
        (SENTENCEPIECE_MODEL, 20),
    ],
)
def test_token_counts_match_encoding_length(spark, many_tasks, name, n_broadcast):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(1500)
    ]
    texts = [
        None,
        "",
        " \n",
        "a " * 19 + "a",
        "a " * 20 + "a",
        "x" * 50_000,
        generate_prose(rng, 30_000),
        *random_texts,
        random_texts[0],
    ]
    result_df = count_tokens(
        make_documents_df(spark, texts), resolve_tokenizer_path(name), 20, n_broadcast
    )
    assert_same_rows(
        result_df, reference_token_counts(name, list(enumerate(texts)), 20)
    )


def test_document_token_counts_match_reference_on_sample_data(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ]
    assert_same_rows(
        document_token_counts(spark, sample),
        reference_token_counts(WORD_TOKENIZER, rows),
    )


def test_rejects_tokenizer_with_prepend_normalizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    tokenizer.normalizer = Prepend("_")
    tokenizer.save(str(tmp_path / "prepending.json"))
    with pytest.raises(ValueError, match="start of a word"):
        count_tokens(
            make_documents_df(spark, ["a b"]), str(tmp_path / "prepending.json")
        )


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(make_documents_df(spark, ["a b"]), "vocabulary.txt")


def test_broadcast_selects_highest_document_frequencies_within_budget(spark):
    frequencies_df = spark.range(1, 1001).selectExpr("id AS n_docs")
    selected = column(
        frequencies_df.filter(
            corpus.is_top_frequency_within_budget(frequencies_df, lit(1), 300)
        ),
        "n_docs",
    )
    assert 250 < len(selected) <= 300 and selected == list(range(selected[0], 1001))
