"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema. Every stage handles texts of any length without truncation and treats null text as
empty. Extra columns pass through unchanged, regardless of name, and ``topic`` is used for mixing if present. Rows
with a null id are dropped, rows are deduplicated by id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from feedbrief.llm import corpus
from feedbrief.llm.jaccard_join import remove_near_duplicates
from feedbrief.llm.line_dedup import remove_boilerplate_lines
from feedbrief.llm.mixing import mix_documents
from feedbrief.llm.packing import pack_documents
from feedbrief.llm.quality import classify_quality
from feedbrief.llm.queries import TOKENIZER, read_corpus_table
from feedbrief.llm.tokens import resolve_tokenizer_path
from feedbrief.workspace import LoopState, transient_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all documents with no words."""
    return classify_quality(_with_row_struct(docs)).filter("keep").select("row.*")


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines from each text and recompute ``n_chars``. No documents are dropped."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return (
        remove_boilerplate_lines(_with_row_struct(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster. Texts with no words are always kept."""
    return remove_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, rebalancing by source, language and topic. Null counts as its own category."""
    return corpus.filter_documents_by_ids(
        corpus.deduplicate_by_id(docs), mix_documents(docs).filter("sampled")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 1,024-token sequence."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output replaces the previous one in the shared checkpoint directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint_state = LoopState("corpus")
    for _, stage in STAGES:
        with transient_tables(spark):
            docs = corpus.materialize(stage(spark, docs, sf_dir), checkpoint_state)
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator input columns, plus all columns in a ``row`` struct to avoid name collisions with outputs."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
