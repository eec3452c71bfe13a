"""Exact substring deduplication using longest-previous-factor arrays, keeping the first occurrence.

A suffix array with one entry per byte is many times larger than its corpus. As in prefix-free parsing
(Boucher et al., 2019), it is built over the distinct phrases of the text instead:

1. A suffix's *anchor* is the minimum n-gram hash (minimizer) within its first ``min_bytes`` bytes. Suffixes
   that share that prefix have the same anchor, so anchors partition the suffix array into independent buckets.
   Adjacent suffixes with the same anchor form a *phrase*.
2. Phrase digests are shuffled by anchor. A phrase with a unique anchor has no matches. A duplicate phrase
   would sort directly after its first occurrence, so only that occurrence needs sorting.
3. The suffixes of all phrases that share an anchor with a different phrase are sorted within each bucket.
   Their previous and next smaller positions give their longest previous factors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, make_valid_utf8, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from feedbrief.llm import corpus, records
from feedbrief.llm.suffix_array import longest_previous_factors

_ALONE, _TO_SORT, _COPY = range(3)
_PHRASE_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("digest", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("suffixes", "i4"),
        ("state", "i1"),
        ("settled", "?"),
    ]
)
_PIECE_SCHEMA = pa.schema(
    {
        "bucket": "i8",
        "salt": "i8",
        "text": "binary",
        "doc_id": "i8",
        "start": "i4",
        "offsets": "binary",
    }
)
_OUTPUT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
_BUCKET_BYTES = 4 << 20
_CACHED_SUFFIXES = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, task_suffixes: int = 200_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    Earlier means in a smaller ``doc_id`` or at a lower offset in the same text. Matches may overlap, never cross
    documents and are evaluated against the original input. Returns the documents with ``n_bytes``, ``n_removed``,
    ``removed_spans`` (maximal byte ranges of the input, end exclusive) and ``kept_bytes``. ``text`` is replaced
    by the decoded ``kept_bytes``, with U+FFFD where a removal split a character.

    Null, empty and short texts have nothing removed. See :mod:`feedbrief.llm` for the handling of null and duplicate
    ids, extra columns and empty tables. Each task sorts about ``task_suffixes`` suffixes at a time.
    """
    if not 8 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must be between 8 and 10,000.")
    docs = corpus.deduplicate_by_id(docs)
    n_buckets = records.bucket_count(corpus.total_bytes(docs), _BUCKET_BYTES)
    phrases = corpus.materialize(
        _find_candidate_phrases(docs, min_bytes, n_buckets), "phrases"
    )
    duplicates = phrases.where(col("state") == _COPY).select(
        "doc_id", "start", "suffixes"
    )
    to_sort = phrases.where(col("state") == _TO_SORT)
    repeats = duplicates.unionByName(
        _find_repeated_suffixes(docs, to_sort, min_bytes, task_suffixes)
    )
    edited = corpus.edit_documents(
        docs, repeats, partial(_remove_repeated_spans, min_bytes), _OUTPUT_SCHEMA
    )
    return edited.withColumn("text", make_valid_utf8(col("kept_bytes").cast("string")))


def _find_candidate_phrases(
    docs: DataFrame, min_bytes: int, n_buckets: int
) -> DataFrame:
    """Return the phrases whose anchor occurs more than once, each marked as a duplicate or as needing sorting."""
    exchange = records.Exchange.between(_PHRASE_DTYPE, n_buckets)

    def partition_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Only one phrase per anchor in each batch is partitioned by anchor. The others are resolved map-side
        # and can go to any bucket, so a frequent anchor does not cause skew.
        for batch in corpus.rebatch_by_bytes(batches):
            parsed = _parse_phrases(
                batch["doc_id"].to_numpy(), batch["text"].to_pylist(), min_bytes
            )
            phrases = _merge_adjacent_copies(_resolve_phrase_states(parsed))
            shuffle_keys = np.where(
                phrases["settled"],
                phrases["doc_id"].astype("u8") * _HASH_MULTIPLIER >> 20,
                phrases["anchor"],
            )
            phrases["digest"][phrases["settled"]] = 0
            yield exchange.blocks(phrases, shuffle_keys % n_buckets)

    def resolve_bucket(phrases: np.ndarray) -> pa.Table:
        phrases = np.concatenate(
            [
                phrases[phrases["settled"]],
                _resolve_phrase_states(phrases[~phrases["settled"]]),
            ]
        )
        phrases = phrases[phrases["state"] != _ALONE]
        columns = {
            name: phrases[name] for name in ("doc_id", "start", "suffixes", "state")
        }
        return pa.table(
            {"bucket": (phrases["anchor"] % n_buckets).astype("i8"), **columns}
        )

    blocks = corpus.sorted_text_bytes(docs).mapInArrow(
        partition_phrases, exchange.schema
    )
    schema = "bucket long, doc_id long, start int, suffixes int, state byte"
    return exchange.per_bucket(blocks, resolve_bucket, schema)


def _parse_phrases(
    doc_ids: np.ndarray, texts: list[bytes], min_bytes: int
) -> np.ndarray:
    """Split the texts into phrases that together cover every suffix of at least ``min_bytes`` bytes."""
    buffer = b"".join(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    doc_ends = np.cumsum(lengths)
    doc_starts = doc_ends - lengths
    suffix_limits = np.maximum(doc_ends - min_bytes + 1, doc_ends - lengths)
    change_positions, anchors = _find_anchor_changes(buffer, min_bytes)
    boundaries = np.sort(np.concatenate([change_positions, doc_starts, suffix_limits]))
    boundaries = boundaries[records.mark_run_starts(boundaries)]
    doc_indices = np.searchsorted(doc_ends, boundaries[:-1], "right")
    is_valid = boundaries[:-1] < suffix_limits[doc_indices]
    starts = boundaries[:-1][is_valid]
    suffix_counts = np.diff(boundaries)[is_valid]
    doc_indices = doc_indices[is_valid]
    spans = zip(memoryview(starts), memoryview(starts + suffix_counts + min_bytes - 1))
    return records.make_records(
        _PHRASE_DTYPE,
        len(starts),
        anchor=anchors[np.searchsorted(change_positions, starts, "right") - 1],
        digest=np.fromiter(
            (xxh3_64_intdigest(buffer[start:end]) for start, end in spans), "u8"
        ),
        doc_id=doc_ids[doc_indices],
        start=starts - doc_starts[doc_indices],
        suffixes=suffix_counts,
    )


def _find_anchor_changes(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix positions where the leftmost minimum n-gram changes, and each new n-gram's hash.

    Between two changes the n-gram has a different offset in each suffix, so those suffixes are all distinct.
    """
    positions = [np.empty(0, "i8")]
    anchors = [np.empty(0, "u8")]
    for chunk_start in range(0, len(text) - min_bytes + 1, _CACHED_SUFFIXES):
        chunk = text[chunk_start : chunk_start + _CACHED_SUFFIXES + min_bytes]
        hashes = _mix_hashes(
            np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)).copy()
        )
        ngram_bytes = 8
        while 6 * ngram_bytes <= min_bytes:
            hashes = _mix_hashes(
                hashes[:-ngram_bytes] * _HASH_MULTIPLIER + hashes[ngram_bytes:]
            )
            ngram_bytes = 2 * ngram_bytes
        min_hashes, window_bytes = hashes, ngram_bytes
        while window_bytes < min_bytes:
            step = min(window_bytes - ngram_bytes + 1, min_bytes - window_bytes)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window_bytes = window_bytes + step
        min_leaves_window = hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        change_offsets = np.flatnonzero(
            np.append(
                chunk_start == 0,
                min_leaves_window | (min_hashes[1:] != min_hashes[:-1]),
            )
        )
        positions.append(chunk_start + change_offsets)
        anchors.append(min_hashes[change_offsets])
    return np.concatenate(positions), np.concatenate(anchors)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIER
    values ^= values >> 29
    return values


def _resolve_phrase_states(phrases: np.ndarray) -> np.ndarray:
    """Update states in place by comparing phrases that share an anchor. Mark all but one per anchor as ``settled``."""
    indices = np.flatnonzero(records.mark_duplicates(phrases["anchor"]))
    indices = indices[
        np.lexsort(
            [phrases[name][indices] for name in ("start", "doc_id", "digest", "anchor")]
        )
    ]
    is_new_anchor = records.mark_run_starts(phrases["anchor"][indices])
    is_new_text = is_new_anchor | records.mark_run_starts(phrases["digest"][indices])
    group_ids = np.cumsum(is_new_anchor)
    needs_sort = (
        np.bincount(
            group_ids,
            (is_new_text & ~is_new_anchor) | (phrases["state"][indices] == _TO_SORT),
        )
        > 0
    )
    phrases["state"][indices] = np.where(
        is_new_text, np.where(needs_sort[group_ids], _TO_SORT, _ALONE), _COPY
    )
    phrases["settled"][indices] = ~is_new_anchor
    return phrases


def _merge_adjacent_copies(phrases: np.ndarray) -> np.ndarray:
    """Merge adjacent ``settled`` duplicates into one record, since periodic text produces a phrase per period."""
    is_copy = phrases["settled"] & (phrases["state"] == _COPY)
    run_starts = np.flatnonzero(
        records.mark_run_starts(phrases["doc_id"], is_copy) | ~is_copy
    )
    merged = phrases.take(run_starts)
    merged["suffixes"] = np.add.reduceat(phrases["suffixes"], run_starts)
    return merged


def _find_repeated_suffixes(
    docs: DataFrame, phrases: DataFrame, min_bytes: int, task_suffixes: int
) -> DataFrame:
    """Return runs of the phrases' suffixes whose longest previous factor is at least ``min_bytes``.

    Skewed buckets are salted with a hash of each suffix's prefix, which keeps matching suffixes in the same group.
    """
    salted = phrases.join(
        corpus.salts_per_bucket(phrases, "bucket", col("suffixes"), task_suffixes),
        "bucket",
    )
    phrase_list = sort_array(
        collect_list(struct("start", "suffixes", "bucket", "salts"))
    ).alias("phrases")
    docs_with_phrases = docs.select("doc_id", "text").join(
        salted.groupBy("doc_id").agg(phrase_list), "doc_id"
    )
    sorted_docs = corpus.sorted_text_bytes(docs_with_phrases, col("phrases"))
    phrase_texts = sorted_docs.mapInArrow(
        partial(_extract_phrase_texts, min_bytes), from_arrow_schema(_PIECE_SCHEMA)
    )

    def find_group_repeats(table: pa.Table) -> pa.Table:
        return _find_repeat_runs(
            table.sort_by([("doc_id", "ascending"), ("start", "ascending")]), min_bytes
        )

    return phrase_texts.groupBy("bucket", "salt").applyInArrow(
        find_group_repeats, "doc_id long, start int, suffixes int"
    )


def _extract_phrase_texts(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per phrase and salt, with the phrase's bytes and the offsets of its suffixes that have that salt."""
    all_offsets = np.arange(min_bytes, dtype="<i2").tobytes()
    for batch in corpus.rebatch_by_bytes(batches):
        doc_ids = batch["doc_id"].to_pylist()
        texts = batch["text"].to_pylist()
        seen = set()
        rows = []
        fields = [
            pc.list_parent_indices(batch["phrases"]),
            *batch["phrases"].flatten().flatten(),
        ]
        for doc_index, start, suffixes, bucket, n_salts in zip(
            *(field.to_numpy().tolist() for field in fields)
        ):
            text = texts[doc_index][start : start + suffixes + min_bytes - 1]
            by_salt = (
                {0: all_offsets[: 2 * suffixes]}
                if n_salts == 1
                else _group_offsets_by_salt(text, min_bytes, n_salts, seen)
            )
            for salt, offsets in by_salt.items():
                salt_and_text = (
                    (doc_ids[doc_index] % n_salts, b"")
                    if salt is None
                    else (salt, text)
                )
                rows.append(
                    (bucket, *salt_and_text, doc_ids[doc_index], start, offsets)
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))


def _group_offsets_by_salt(
    phrase: bytes, min_bytes: int, n_salts: int, seen: set[bytes]
) -> dict[int | None, bytes]:
    """Group suffix offsets by salt. Prefixes already ``seen`` in the batch are known repeats and get None to avoid a hot salt."""
    by_salt: dict[int | None, bytes] = {}
    for offset in range(len(phrase) - min_bytes + 1):
        prefix = phrase[offset : offset + min_bytes]
        salt = None if prefix in seen else xxh3_64_intdigest(prefix) % n_salts
        by_salt[salt] = by_salt.get(salt, b"") + offset.to_bytes(2, "little")
        seen.add(prefix)
    return by_salt


def _find_repeat_runs(pieces: pa.Table, min_bytes: int) -> pa.Table:
    """Return the run from each piece's first repeated suffix to its last. ``pieces`` must be in corpus order.

    The two suffixes are fewer than ``min_bytes`` apart, so they cover every byte that the suffixes between them
    would. A piece with empty text contains only known repeats.
    """
    text = np.frombuffer(b"".join([*pieces["text"].to_numpy(), bytes(min_bytes)]), "u1")
    offsets = np.frombuffer(b"".join(pieces["offsets"].to_numpy()), "<i2")
    lengths = pc.binary_length(pieces["text"]).to_numpy()
    piece_indices = np.repeat(
        np.arange(pieces.num_rows), pc.binary_length(pieces["offsets"]).to_numpy() // 2
    )
    is_repeat = lengths[piece_indices] == 0
    starts = ((np.cumsum(lengths) - lengths)[piece_indices] + offsets)[~is_repeat]
    is_repeat[~is_repeat] = (
        longest_previous_factors(text, starts, min_bytes) == min_bytes
    )
    piece_indices = piece_indices[is_repeat]
    offsets = offsets[is_repeat]
    run_starts = np.flatnonzero(records.mark_run_starts(piece_indices))
    return pa.table(
        {
            "doc_id": pieces["doc_id"].to_numpy()[piece_indices[run_starts]],
            "start": pieces["start"].to_numpy()[piece_indices[run_starts]]
            + offsets[run_starts],
            "suffixes": np.maximum.reduceat(offsets, run_starts, dtype="i4")
            - offsets[run_starts]
            + 1,
        }
    )


def _remove_repeated_spans(
    min_bytes: int, text: bytes, starts: np.ndarray, suffixes: np.ndarray
) -> tuple:
    """Remove the byte ranges covered by runs of repeated suffixes from a single text."""
    if not len(starts):
        return len(text), 0, [], text
    starts, ends = np.sort(starts), np.sort(starts + suffixes) + (min_bytes - 1)
    has_gap = starts[1:] > ends[:-1]
    starts, ends = [int(starts[0]), *starts[1:][has_gap].tolist()], [
        *ends[:-1][has_gap].tolist(),
        int(ends[-1]),
    ]
    kept_bytes = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return len(text), len(text) - len(kept_bytes), list(zip(starts, ends)), kept_bytes
