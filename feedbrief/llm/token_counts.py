"""Per-document token counts, computed without materializing token ids.

A tokenizer splits a text into pre-tokens and then splits each one into subword pieces independently. Pieces are
therefore counted once per distinct pre-token, joined to the documents' pre-token frequencies and summed.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
)

from feedbrief.llm import corpus
from feedbrief.llm.pre_tokens import PRE_TOKENIZERS, PreTokenizer
from feedbrief.operators.frames import union_all
from feedbrief.operators.joins import skew_safe_join

# Pre-tokens longer than this many bytes are still counted, but never broadcast.
_SHORT_BYTES = 48

# Larger batches deduplicate more, so fewer words are split and fewer pre-token rows are joined.
_BATCH_BYTES = 16 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    token_limit: int = 2048,
    broadcast_pre_tokens: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (above ``token_limit``) per document.

    Counts match ``tokenizers`` for a .json file and ``sentencepiece`` for a .model file. They cover the full text,
    regardless of length, without BOS/EOS tokens, truncation or padding. Special token strings in the text follow
    the library's default behavior. A null or empty text has no tokens. The file is broadcast to the executors,
    so it only needs to exist on the driver. See :mod:`feedbrief.llm` for the handling of null and duplicate ids,
    extra columns and empty tables.

    Up to ``broadcast_pre_tokens`` short pre-tokens with the highest document frequency use a broadcast join,
    which avoids hot keys. The rest use a shuffle join.
    """
    path = Path(tokenizer_path)
    if path.suffix not in PRE_TOKENIZERS:
        raise ValueError(f"A tokenizer file must end in {' or '.join(PRE_TOKENIZERS)}.")
    tokenizer_bytes = path.read_bytes()
    pre_tokenizer = PRE_TOKENIZERS[path.suffix](tokenizer_bytes)
    texts = corpus.deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), corpus.as_valid_text()
    )

    frequencies = corpus.materialize(
        _count_pre_tokens(texts, pre_tokenizer), "pre-token-frequencies"
    )
    distinct_pre_tokens = frequencies.groupBy("pre_token").agg(
        F.sum("n_docs").alias("n_docs")
    )
    piece_counts = corpus.materialize(
        _add_piece_counts(distinct_pre_tokens, pre_tokenizer, tokenizer_bytes),
        "piece-counts",
    )
    joined = _join_piece_counts(frequencies, piece_counts, broadcast_pre_tokens)

    doc_pre_tokens = joined.select(
        inline(arrays_zip("doc_id", "frequency")), "n_pieces"
    )
    doc_sizes = texts.select("doc_id", octet_length("text").alias("n_bytes"))
    n_tokens = coalesce(F.sum(col("frequency") * col("n_pieces")), lit(0))
    totals = (
        union_all(doc_pre_tokens, doc_sizes)
        .groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), n_tokens.alias("n_tokens"))
    )
    return totals.withColumn("over_limit", col("n_tokens") > token_limit)


def _count_pre_tokens(texts: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    """Return one row per batch and ``pre_token``, with ``doc_id`` and ``frequency`` arrays of length ``n_docs``."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in corpus.rebatch_by_bytes(batches, batch_bytes=_BATCH_BYTES):
            occurrences, occurrences_per_row = pre_tokenizer.occurrences(
                batch["text"].cast(pa.string())
            )
            row_indices = np.repeat(np.arange(batch.num_rows), occurrences_per_row)
            packed_keys, counts = np.unique(
                occurrences.indices.to_numpy().astype(np.int64) << 32 | row_indices,
                return_counts=True,
            )
            offsets = np.searchsorted(
                packed_keys >> 32, np.arange(len(occurrences.dictionary) + 1)
            ).astype(np.int32)
            doc_ids = pa.ListArray.from_arrays(
                offsets, batch["doc_id"].take(packed_keys & 0xFFFFFFFF)
            )
            list_columns = {
                "doc_id": doc_ids,
                "frequency": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
            yield pa.record_batch(
                {
                    "pre_token": occurrences.dictionary,
                    **list_columns,
                    "n_docs": np.diff(offsets),
                }
            )

    return texts.mapInArrow(
        count_frequencies,
        "pre_token string, doc_id array<long>, frequency array<int>, n_docs int",
    )


def _add_piece_counts(
    pre_tokens: DataFrame, pre_tokenizer: PreTokenizer, tokenizer_bytes: bytes
) -> DataFrame:
    tokenizer_broadcast = pre_tokens.sparkSession.sparkContext.broadcast(
        tokenizer_bytes
    )

    @arrow_udf("long")
    def count_pieces_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_pieces = pre_tokenizer.piece_counter(tokenizer_broadcast.value)
        for batch in batches:
            yield pa.array(map(count_pieces, batch.to_pylist()), pa.int64())

    return pre_tokens.withColumn("n_pieces", count_pieces_udf("pre_token"))


def _join_piece_counts(
    frequencies: DataFrame, piece_counts: DataFrame, broadcast_pre_tokens: int
) -> DataFrame:
    """Join each pre-token's ``n_pieces`` onto its frequency rows."""
    short_tokens = piece_counts.filter(octet_length("pre_token") <= _SHORT_BYTES)
    hot_tokens = broadcast(
        short_tokens.filter(
            corpus.is_top_frequency_within_budget(
                short_tokens, lit(1), broadcast_pre_tokens
            )
        ).drop("n_docs")
    )
    shuffle_joined = skew_safe_join(
        frequencies.join(hot_tokens, "pre_token", "left_anti"),
        piece_counts.drop("n_docs"),
        ["pre_token"],
        "inner",
    )
    return frequencies.join(hot_tokens, "pre_token").unionByName(shuffle_joined)
