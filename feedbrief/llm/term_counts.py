"""Exact counts of frequent terms per language and source, computed in two passes over the texts.

The first pass finds the terms that meet a minimum document frequency. They are built into sharded minimal perfect hashes
and broadcast, so the second pass counts into one dense array per group and shuffles slot indices instead of terms.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    octet_length,
    posexplode,
    spark_partition_id,
    struct,
)

from feedbrief.functions.columns import floor_div
from feedbrief.llm import corpus
from feedbrief.llm.perfect_hash import PerfectHash, build_shard, compute_fingerprints
from feedbrief.operators.joins import broadcast_if_small, skew_safe_join
from feedbrief.workspace import LoopState

GROUP = ["lang", "source"]

# Terms are runs of ASCII letters (lowercased) and non-ASCII characters. Every other character is a delimiter.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F else byte | 0x20 if chr(byte).isalpha() else 0x20
    for byte in range(256)
)

# Storage overhead per key: an offset plus the key's share of a pilot value.
_SLOT_BYTES = 8

# Number of partial counts merged at each node of the tree aggregation.
_FAN_IN = 64

_SHARD_SCHEMA = "lang string, broadcast boolean, n_shards long, shard long, size long, terms array<string>, pilots array<int>"


@dataclass(frozen=True)
class TermCounts:
    """The frequent terms and their occurrence counts. A term is keyed by ``lang``, ``shard`` and ``slot``.

    ``shards`` holds each shard's ``terms`` in slot order and their count, ``size``. ``counts`` has one row per
    ``lang``, ``source`` and ``shard`` in which any term occurs, with the array columns ``slots`` and ``counts``.
    """

    shards: DataFrame
    counts: DataFrame

    def vocabulary(self) -> DataFrame:
        """Return one row per term, with ``lang``, ``shard``, ``slot`` and ``term``."""
        return _explode_vocabulary(self.shards)


def count_terms(
    texts: DataFrame, min_docs: int, shard_terms: int, max_broadcast_bytes: int
) -> TermCounts:
    """Count the terms that occur in at least ``min_docs`` documents of their language.

    ``lang``, ``source`` and ``text`` must be non-null. Each shard holds about ``shard_terms`` terms and is built by
    a single task. If the vocabulary exceeds ``max_broadcast_bytes``, the terms with the highest document frequency
    are broadcast and the rest are mapped to their slots with a join.
    """
    frequent_terms = corpus.materialize(
        _compute_document_frequencies(texts).filter(col("n_docs") >= min_docs),
        "frequent-terms",
    )
    shards = corpus.materialize(
        _build_shards(frequent_terms, shard_terms, max_broadcast_bytes), "term-shards"
    )
    overflow_shards = shards.filter("NOT broadcast")
    if overflow_shards.isEmpty():
        blocks = _count_terms_per_task(texts, _load_hashes(shards), pass_misses=False)
    else:
        task_counts = corpus.materialize(
            _count_terms_per_task(
                texts, _load_hashes(shards.filter("broadcast")), True
            ),
            "recounted-terms",
        )
        misses = task_counts.filter(isnull("shard")).select(
            *GROUP, inline(arrays_zip("terms", "counts"))
        )
        matched = skew_safe_join(
            misses.withColumnRenamed("terms", "term"),
            _explode_vocabulary(overflow_shards),
            ["lang", "term"],
            "inner",
        )
        slot_counts = matched.groupBy(*GROUP, "shard", "slot").agg(
            F.sum("counts").alias("count")
        )
        shard_counts = slot_counts.groupBy(*GROUP, "shard").agg(
            collect_list(struct("slot", "count")).alias("cells")
        )
        overflow_blocks = shard_counts.selectExpr(
            *GROUP, "shard", "cells.slot slots", "cells.count counts", "0L sender"
        )
        blocks = task_counts.filter(isnotnull("shard")).unionByName(
            overflow_blocks, allowMissingColumns=True
        )
    return TermCounts(shards, _sum_count_blocks(blocks.drop("terms")))


def _compute_document_frequencies(texts: DataFrame) -> DataFrame:
    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (lang,), run_texts in _iter_text_runs(batches, ["lang"]):
            terms, row_indices = _terms(run_texts)
            row_term_keys = np.sort(row_indices << 32 | terms.indices.to_numpy())
            n_docs = np.bincount(
                row_term_keys[np.diff(row_term_keys, prepend=-1) > 0] & 0xFFFFFFFF
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(n_docs)),
                    "term": terms.dictionary,
                    "n_docs": n_docs,
                }
            )

    sorted_texts = texts.select("lang", "text").sortWithinPartitions("lang")
    partial_counts = sorted_texts.mapInArrow(
        count_docs_per_term, "lang string, term string, n_docs long"
    )
    return partial_counts.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"))


def _build_shards(
    frequent_terms: DataFrame, shard_terms: int, max_broadcast_bytes: int
) -> DataFrame:
    """Build one row per shard. Within a language, broadcast shards are numbered up from 0 and the rest down from -1."""
    stored_bytes = octet_length("term") + octet_length("lang") + _SLOT_BYTES
    tiered = frequent_terms.withColumn(
        "broadcast",
        corpus.is_top_frequency_within_budget(
            frequent_terms, stored_bytes, max_broadcast_bytes
        ),
    )
    shards_per_tier = tiered.groupBy("lang", "broadcast").agg(
        ceil(count("*") / shard_terms).alias("n_shards")
    )

    @arrow_udf("long")
    def shard_hash(terms: pa.Array) -> pa.Array:
        return pa.array(compute_fingerprints(terms)["shard"].astype(np.int64))

    def build_shard_row(shard: pa.Table) -> pa.Table:
        terms, pilots = build_shard(shard["term"].combine_chunks())
        metadata = (
            shard.slice(0, 1).drop_columns("term").append_column("size", [[len(terms)]])
        )
        return metadata.append_column(
            "terms", _to_single_list_array(terms)
        ).append_column("pilots", _to_single_list_array(pilots))

    sharded = tiered.join(broadcast_if_small(shards_per_tier), ["lang", "broadcast"])
    sharded = sharded.withColumn("shard", shard_hash("term") % col("n_shards"))
    assignments = sharded.selectExpr(
        "lang", "broadcast", "n_shards", "if(broadcast, shard, ~shard) shard", "term"
    )
    return assignments.groupBy("lang", "shard").applyInArrow(
        build_shard_row, _SHARD_SCHEMA
    )


def _load_hashes(shards: DataFrame) -> dict[str, PerfectHash]:
    table = shards.toArrow().combine_chunks()
    hashes = {}
    row_by_key = {
        key: row
        for row, key in enumerate(
            zip(table["lang"].to_pylist(), table["shard"].to_pylist())
        )
    }
    for lang, n_shards in dict(
        zip(table["lang"].to_pylist(), table["n_shards"].to_pylist())
    ).items():
        lang_shards = table.take(
            pa.array(
                [row_by_key.get((lang, shard)) for shard in range(n_shards)], pa.int64()
            )
        )
        hashes[lang] = PerfectHash.of_shards(
            lang_shards["terms"].combine_chunks(),
            lang_shards["pilots"].combine_chunks(),
        )
    return hashes


def _count_terms_per_task(
    texts: DataFrame, hashes: dict[str, PerfectHash], pass_misses: bool
) -> DataFrame:
    """Count terms per task (``sender``), group and shard. With ``pass_misses``, emit unmatched terms under a null shard."""
    # Unlike task closures, broadcast variables cannot ship class definitions, so broadcast only the arrays.
    hashes_broadcast = texts.sparkSession.sparkContext.broadcast(
        {lang: vars(term_hash) for lang, term_hash in hashes.items()}
    )
    element_types = {"terms": pa.string(), "slots": pa.int32(), "counts": pa.int64()}

    def make_block(
        group: tuple[str, str], shard: int | None, **values: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        list_columns = [
            _to_single_list_array(pa.array(values.get(name, []), dtype))
            for name, dtype in element_types.items()
        ]
        key_columns = [*([value] for value in group), pa.array([shard], pa.int64())]
        return pa.record_batch(
            [*key_columns, *list_columns], [*GROUP, "shard", *element_types]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, runs in groupby(_iter_text_runs(batches, GROUP), itemgetter(0)):
            term_hash = (
                PerfectHash(**hashes_broadcast.value[group[0]])
                if group[0] in hashes_broadcast.value
                else None
            )
            dense_counts = np.zeros(len(term_hash.keys) if term_hash else 0, np.int64)
            for _, run_texts in runs:
                terms, _ = _terms(run_texts)
                counts = np.bincount(terms.indices)
                slots = (
                    term_hash.find(terms.dictionary)
                    if term_hash
                    else np.full(len(counts), -1)
                )
                dense_counts[slots[slots >= 0]] += counts[slots >= 0]
                if pass_misses:
                    yield make_block(
                        group,
                        None,
                        terms=terms.dictionary.filter(slots < 0),
                        counts=counts[slots < 0],
                    )
            for shard, (start, end) in enumerate(
                pairwise(term_hash.first_slots) if term_hash else []
            ):
                if len(used_slots := np.flatnonzero(dense_counts[start:end])):
                    yield make_block(
                        group,
                        shard,
                        slots=used_slots,
                        counts=dense_counts[start + used_slots],
                    )

    schema = "lang string, source string, shard long, terms array<string>, slots array<int>, counts array<long>"
    blocks = (
        texts.select(*GROUP, "text")
        .sortWithinPartitions(*GROUP)
        .mapInArrow(count_partition, schema)
    )
    return blocks.withColumn("sender", spark_partition_id().cast("long"))


def _sum_count_blocks(blocks: DataFrame) -> DataFrame:
    """Sum the partial counts into one block per group and shard.

    A hot group has a block from every task, so this uses tree aggregation: :data:`_FAN_IN` blocks at a time
    are streamed into one dense array, which becomes an input to the next level.
    """

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense_counts = np.zeros(0, np.int64)
        for batch in batches:
            slots = batch["slots"].flatten().to_numpy()
            dense_counts = np.pad(
                dense_counts, (0, max(0, slots.max() + 1 - len(dense_counts)))
            )
            np.add.at(dense_counts, slots, batch["counts"].flatten().to_numpy())
        used_slots = np.flatnonzero(dense_counts).astype(np.int32)
        key_columns = batch.slice(0, 1).drop_columns(["slots", "counts"])
        yield key_columns.append_column(
            "slots", _to_single_list_array(used_slots)
        ).append_column("counts", _to_single_list_array(dense_counts[used_slots]))

    loop_state = LoopState("term-counts")
    while True:
        grouped = blocks.withColumn(
            "sender", floor_div(col("sender"), _FAN_IN)
        ).groupBy(*GROUP, "shard", "sender")
        blocks = corpus.materialize(
            grouped.applyInArrow(merge_blocks, blocks.schema), loop_state
        )
        if blocks.filter("sender > 0").isEmpty():
            return blocks.drop("sender")


def _explode_vocabulary(shards: DataFrame) -> DataFrame:
    return shards.select("lang", "shard", posexplode("terms").alias("slot", "term"))


def _iter_text_runs(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[tuple[str, ...], pa.Array]]:
    """Yield the key values and texts of each size-bounded run of consecutive rows with equal ``keys``."""
    for batch in corpus.rebatch_by_bytes(batches):
        key_changed = np.any(
            [
                pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(False)
                for key in keys
            ],
            axis=0,
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), batch.num_rows]
        ):
            yield tuple(batch[key][start].as_py() for key in keys), batch["text"][
                start:end
            ]


def _terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all term occurrences in the texts, dictionary-encoded, and the row index of each."""
    normalized = pa.array(
        [
            text.translate(_TERM_TRANSLATION_TABLE)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.binary(),
    )
    term_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
    is_nonempty = pc.not_equal(pc.binary_length(term_lists.values), 0)
    return (
        term_lists.values.filter(is_nonempty).dictionary_encode(),
        pc.list_parent_indices(term_lists).filter(is_nonempty).to_numpy(),
    )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
