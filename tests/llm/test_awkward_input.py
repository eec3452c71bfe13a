"""Edge-case tests for all corpus operators: ids, nulls, long texts, column name conflicts and empty tables."""

import pytest
from pyspark.sql.functions import col, lit

from feedbrief.llm.corpus import deduplicate_by_id
from feedbrief.llm.embedding_dedup import embedding_duplicates
from feedbrief.llm.fill_in_middle import fill_in_middle
from feedbrief.llm.html.extraction import extract_main_text
from feedbrief.llm.jaccard_join import near_duplicate_groups, find_similar_pairs
from feedbrief.llm.line_dedup import remove_boilerplate_lines
from feedbrief.llm.mixing import mix_documents
from feedbrief.llm.packing import pack_documents
from feedbrief.llm.quality import classify_quality
from feedbrief.llm.queries import TOKENIZER, WORD_TOKENIZER
from feedbrief.llm.suffix_dedup import remove_repeated_substrings
from feedbrief.llm.token_counts import count_tokens
from feedbrief.llm.tokens import resolve_tokenizer_path
from feedbrief.llm.top_k import quantize, top_inner_products
from feedbrief.llm.unit_dedup import remove_repeated_units
from tests.support import column, create_df, collect_rows

SCHEMA = "doc_id long, text string, source string, lang string, embedding array<float>, label int"
ROWS = [
    (-5, "same words", "web", "en", [1.0, 0.0], 1),
    (1, "same words", None, None, [1.0, 0.0], None),
    (1, "same words", None, None, [1.0, 0.0], None),
    (2, "a version", "web", "en", [0.0, 1.0], 1),
    (2, "the greater version", "web", "en", [0.0, 2.0], 1),
    (3, None, "web", None, [0.0, 0.0], 1),
    (
        4,
        " ".join(f"w{n}" for n in range(100_000)) + "x" * 100_000,
        "web",
        "en",
        [0.5] * 5000,
        1,
    ),
    (1 << 62, "", None, "de", [], 1),
    (None, "no id", "web", "en", [1.0, 1.0], 1),
]
CONFLICTING_COLUMNS = (
    "_result _rank _hash row count rank bucket salt start size node component cell topic n_tokens probability sampled"
    " keep quality_score n_removed n_lines offset length score copies form output n_bytes pre_token term shard a.b"
).split()

OPERATORS = {
    "mixing": mix_documents,
    "substrings": remove_repeated_substrings,
    "html": extract_main_text,
    "quality": classify_quality,
    "jaccard": near_duplicate_groups,
    "link_counts": lambda df: find_similar_pairs(df).link_counts(),
    "lines": remove_boilerplate_lines,
    "units": remove_repeated_units,
    "passages": lambda df: remove_repeated_units(
        df, "sentence", min_words=25, report_copies=True
    ),
    "embeddings": embedding_duplicates,
    "packing": lambda df: pack_documents(df, resolve_tokenizer_path(TOKENIZER)).filter(
        "piece = 0"
    ),
    "top_k": lambda df: top_inner_products(quantize(df), quantize(df), k=1),
    "infilling": fill_in_middle,
    "token_counts": lambda df: count_tokens(df, resolve_tokenizer_path(WORD_TOKENIZER)),
}
PASSTHROUGH_OPERATORS = (
    "substrings",
    "html",
    "quality",
    "lines",
    "units",
    "passages",
    "infilling",
)

IDS = [-5, 1, 2, 3, 4, 1 << 62]
LENGTHS = [10, 10, 19, 0, 788_889, 0]
# Maps each operator to a SQL expression over its output and the expected value for each id in IDS.
EXPECTED = {
    "mixing": ("n_tokens", [2, 2, 3, 0, 100_000, 0]),
    "substrings": ("n_removed", [0, 0, 0, 0, 99_999, 0]),
    "html": ("length(text)", LENGTHS),
    "quality": ("quality_score = 0", [False, False, False, True, False, True]),
    "jaccard": ("component_id", [-5, -5, *IDS[2:]]),
    "link_counts": ("n_links", [1, 1, 0, 0, 0, 0]),
    "lines": ("length(text)", LENGTHS),
    "units": ("n_removed", [0, 10, 0, 0, 0, 0]),
    "passages": ("is_copy", [False, True, False, False, False, False]),
    "embeddings": ("component_id", IDS),
    "packing": ("least(length, 5)", [3, 3, 4, 1, 5, 1]),
    "top_k": ("vec_id", [1, -5, 4, -5, 2, -5]),
    "infilling": ("n_units", LENGTHS),
    "token_counts": ("least(n_tokens, 100000)", [2, 2, 3, 0, 100_000, 0]),
}


def table(spark, rows):
    """Create a DataFrame that can be used as documents, pages or embeddings input."""
    aliases = {"page_id": col("doc_id"), "vec_id": col("doc_id"), "html": col("text")}
    return create_df(spark, SCHEMA, rows).withColumns(
        aliases | dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_id_and_handles_empty_input(spark, name):
    result_df = OPERATORS[name](table(spark, ROWS))
    empty_result_df = OPERATORS[name](table(spark, []))
    expression, expected = EXPECTED[name]
    assert sorted(
        result_df.selectExpr(result_df.columns[0], expression).collect()
    ) == list(zip(IDS, expected))
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert (
        collect_rows(empty_result_df) == []
        and empty_result_df.dtypes == result_df.dtypes
    )
    if name in PASSTHROUGH_OPERATORS:
        assert result_df.select(
            "_result", "row", "start", "`a.b`"
        ).distinct().collect() == [("mine",) * 4]


def test_deduplicate_by_id_keeps_max_text(spark):
    texts = column(
        deduplicate_by_id(table(spark, ROWS)).filter("doc_id != 4"), "text", "doc_id"
    )
    assert texts == ["same words", "same words", "the greater version", None, ""]
