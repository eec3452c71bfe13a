"""Queries that run the corpus operators with production settings on a directory of ``<table>.parquet`` files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from feedbrief.llm.divergence import audit_sources
from feedbrief.llm.embedding_dedup import embedding_duplicates
from feedbrief.llm.fill_in_middle import fill_in_middle, restore_text
from feedbrief.llm.html.extraction import extract_main_text
from feedbrief.llm.jaccard_join import near_duplicate_groups
from feedbrief.llm.line_dedup import remove_boilerplate_lines
from feedbrief.llm.mixing import mix_documents
from feedbrief.llm.packing import pack_documents
from feedbrief.llm.quality import classify_quality
from feedbrief.llm.suffix_dedup import remove_repeated_substrings
from feedbrief.llm.token_counts import count_tokens
from feedbrief.llm.tokens import resolve_tokenizer_path
from feedbrief.llm.top_k import quantize, top_inner_products
from feedbrief.llm.unit_dedup import remove_repeated_units

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and random draw for a mixture of half the tokens.

    The mixture is rebalanced across source, language and topic.
    """
    return mix_documents(read_corpus_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics after deduplicating 100-byte substrings, keeping first occurrences."""
    deduplicated_df = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) n_spans",
        "sha2(kept_bytes, 256) kept_sha256",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and ``keep`` flag."""
    return classify_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "quality_score", "keep"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing boilerplate lines.

    A long line that appears in at least five documents is kept only in the last of them.
    """
    cleaned_df = remove_boilerplate_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 25 words whose lines and sentences have all occurred earlier.

    Duplicates of whole lines and documents are reported at any length, in ``copied_line_spans`` and ``is_copy``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    deduplicated_df = remove_repeated_units(
        docs, "sentence", min_words=25, report_copies=True
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_removed",
        "bigint(size(removed_spans)) n_spans",
        "removed_spans",
        "text",
        "copied_line_spans",
        "is_copy",
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and duplicate group, using a cosine threshold of 0.98 within its label."""
    return embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document's tokens."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth vector, ranked by quantized inner product."""
    vectors_df = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5
    )


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return fill_in_middle(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text("output", "form"), 256).alias("restored_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2,048 tokens."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in its language, and its 200 most overrepresented terms."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))


REPEATED_SUBSTRINGS_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents
), windows AS (
    SELECT doc_id, unnest(range(n_bytes - 99)) AS start,
           unnest([bytes[i + 1 : i + 100] FOR i IN range(n_bytes - 99)]) AS content
    FROM texts
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), neighbours AS (
    SELECT doc_id, start, lag(start) OVER own AS before, lead(start) OVER own AS after
    FROM repeats WINDOW own AS (PARTITION BY doc_id ORDER BY start)
), spans AS (
    SELECT doc_id, list(start ORDER BY start) FILTER (before IS NULL OR before + 100 < start) AS starts,
           list(start + 100 ORDER BY start) FILTER (after IS NULL OR start + 100 < after) AS ends
    FROM neighbours GROUP BY doc_id
), remaining AS (
    SELECT doc_id, n_bytes, coalesce(len(starts), 0) AS n_spans,
           list_zip(list_concat([0], ends), list_concat(starts, [n_bytes])) AS gaps,
           unhex(array_to_string([hex(bytes[gap[1] + 1 : gap[2]]) FOR gap IN gaps], '')) AS kept
    FROM texts LEFT JOIN spans USING (doc_id)
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM remaining
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, range(least(len(words), greatest(len(words) - 4, 1))) AS starts,
           list_distinct([array_to_string(words[i + 1 : i + 5], ' ') FOR i IN starts]) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""

BOILERPLATE_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS text,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5 AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

_FINITE_VECTORS_SQL = """
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
"""

DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    {_FINITE_VECTORS_SQL} AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

NEAREST_VECTORS_SQL = f"""
WITH whole AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x) FOR x IN v] AS v FROM ({_FINITE_VECTORS_SQL})
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

INFILLING_TEXTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || substr(sha256('1:' || doc_id), 1 + 8 * i, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           '<P>' || substr(whole, 1, a) AS p, '<M>' || substr(whole, a + 1, b - a) AS m,
           '<S>' || substr(whole, b + 1) AS s,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars, if(form = 'plain', NULL, b - a) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS (
    SELECT doc_id, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, q, count(doc_id) AS n,
           1 + 1000000000::HUGEINT * (n + 1) // sum(count(doc_id) + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY lang, source, term, q
), pairs AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source)
    LEFT JOIN pairs USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""
