"""Test the corpus queries against their reference SQL, and the pipeline on a small synthetic corpus."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from feedbrief.llm import corpus, queries
from feedbrief.schemas import LONG, STRING, build_schema
from tests.llm.support import generate_prose, words
from tests.llm.test_awkward_input import CONFLICTING_COLUMNS
from tests.support import (
    assert_same_rows,
    column,
    create_df,
    collect_rows,
    run_sql,
    write_rows,
)

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG, keep=STRING
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_substrings, queries.REPEATED_SUBSTRINGS_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.boilerplate_lines, queries.BOILERPLATE_LINES_SQL),
        (queries.duplicate_embeddings, queries.DUPLICATE_EMBEDDINGS_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.infilling_texts, queries.INFILLING_TEXTS_SQL),
        (queries.source_divergence, queries.SOURCE_DIVERGENCE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    assert_same_rows(query(spark, sample), run_sql(sample, statement).to_pylist())


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    boilerplate = "\nThis notice stands at the end of a great many documents."
    bodies = [generate_prose(rng, 20) for _ in range(80)]
    texts = [text + boilerplate for text in bodies] + [
        bodies[3] + " More.",
        " | ".join(words(rng, 99)),
        None,
    ]
    rows = [
        (i, text, rng.choice(["en", None]), rng.choice(["a", "a", "b"]), None, "mine")
        for i, text in enumerate(texts)
    ]
    docs_df = create_df(spark, DOCUMENT_SCHEMA, [*rows, rows[0], (None, *rows[1][1:])])
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = corpus.materialize(stage(spark, docs_df, "unused"), name)
        stage_outputs.append(docs_df)

    filtered_df, line_deduped_df, deduped_df, mixed_df, packed_df = stage_outputs
    assert all(
        df.dtypes == filtered_df.dtypes and df.columns == DOCUMENT_SCHEMA.names
        for df in stage_outputs[:-1]
    )
    assert column(filtered_df, "doc_id") == list(range(81)) and set(
        column(mixed_df, "keep")
    ) == {"mine"}
    assert column(line_deduped_df, "text", "doc_id")[:80] == [
        *bodies[:79],
        bodies[79] + boilerplate,
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for row in collect_rows(line_deduped_df)
    )
    assert column(deduped_df, "doc_id") == list(range(80))
    assert 25 <= mixed_df.count() <= 55 and set(column(packed_df, "doc_id")) == set(
        column(mixed_df, "doc_id")
    )


def test_pipeline_runs_on_empty_table(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, [])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_long_text_empty_text_and_conflicting_columns(
    spark, name, stage
):
    rng = random.Random(0)
    conflicting_cols = [
        col_name for col_name in CONFLICTING_COLUMNS if col_name != "keep"
    ]
    texts = [
        generate_prose(rng, 20_000),
        None,
        "",
        *(generate_prose(rng, 9) for _ in range(40)),
    ]
    rows = [
        (i, text, "en", None, len(text or ""), "mine") for i, text in enumerate(texts)
    ]
    docs_df = create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        dict.fromkeys(conflicting_cols, lit("mine"))
    )
    input_rows = collect_rows(docs_df, "doc_id")
    output_rows = collect_rows(stage(spark, docs_df, "unused"), "doc_id")
    if name == "best_fit_packing":
        n_pieces = Counter(row["doc_id"] for row in output_rows)
        assert n_pieces.pop(0) > 100 and n_pieces == dict.fromkeys(
            range(1, len(texts)), 1
        )
    elif name == "source_mixing":
        assert 10 < len(output_rows) < 33 and all(
            row == input_rows[row["doc_id"]] for row in output_rows
        )
    elif name == "line_dedup":
        assert output_rows == [row | {"text": row["text"] or ""} for row in input_rows]
    else:
        assert output_rows == [
            row for row in input_rows if row["text"] or name != "quality_classifier"
        ]
