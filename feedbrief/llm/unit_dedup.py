"""Hash-based deduplication of passages at the paragraph, line or sentence level."""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from feedbrief.llm import corpus, records

# Each pattern splits text losslessly: a unit includes its terminator and any trailing whitespace.
_PARAGRAPH_PATTERN = re.compile(r"(?=.)(?:[^\n]++|\n(?![^\S\n]*+\n))*+\s*+", re.DOTALL)
_LINE_PATTERN = re.compile(r"(?=.)[^\n]*+(?:\n(?:[^\S\n]*+\n)*+)?", re.DOTALL)
_SENTENCE_PATTERN = re.compile(
    r"(?=.)(?:[^\n.!?。！？]++|[.!?]++(?=\S))*+[.!?。！？]*+\s*+", re.DOTALL
)
_WORD_PATTERN = re.compile(r"\s*+\S++\s*+")

_LONG_SENTENCE_WORDS = 20
_CUT_RADIUS = 3

_UNIT_DTYPE = np.dtype(
    [
        ("digest", "u8"),
        ("check", "u4"),
        ("rank", "i8"),
        ("doc_id", "i8"),
        ("kind", "i1"),
        ("unit", "i4"),
        ("words", "i4"),
        ("later", "?"),
    ]
)
_OUTPUT_SCHEMA = (
    "n_removed long, removed_spans array<struct<start: long, end: long>>, text string"
)
_COPY_REPORT_SCHEMA = (
    "copied_line_spans array<struct<start: long, end: long>>, is_copy boolean"
)
_BUCKET_BYTES = 8 << 20
_MAX_RANK = (1 << 63) - 1

Splitter = Callable[[str], list[str]]


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, which never span lines.

    Long sentences are split further by content-defined chunking, after each word whose hash is a local minimum.
    These boundaries are the same in every copy of a passage, even one without punctuation.
    """
    units = []
    for sentence in _SENTENCE_PATTERN.findall(text):
        if sentence.count(" ") <= _LONG_SENTENCE_WORDS or sentence.isspace():
            units.append(sentence)
            continue
        words = _WORD_PATTERN.findall(sentence)
        hashes = [
            xxh3_64_intdigest(word.encode()) for word in sentence.casefold().split()
        ]
        windows = zip(*(hashes[shift:] for shift in range(2 * _CUT_RADIUS + 1)))
        boundaries = [
            index
            for index, window in enumerate(windows, _CUT_RADIUS + 1)
            if window.index(min(window)) == _CUT_RADIUS
        ]
        units += [
            "".join(words[start:end])
            for start, end in pairwise([0, *boundaries, len(words)])
        ]
    return units


UNIT_SPLITTERS: dict[str, Splitter] = {
    "paragraph": _PARAGRAPH_PATTERN.findall,
    "line": _LINE_PATTERN.findall,
    "sentence": split_sentences,
}


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    rank: Column | None = None,
    report_copies: bool = False,
) -> DataFrame:
    """Deduplicate text by ``unit`` (a key of :data:`UNIT_SPLITTERS`), keeping the first occurrence of each.

    Units are compared after case folding and collapsing whitespace. Occurrences are ordered by the integer
    ``rank`` of their document (ascending, nulls last), then by ``doc_id`` and offset. A run of consecutive
    duplicates is removed only if it totals at least ``min_words`` words, so a higher value removes copied passages
    but keeps phrases that repeat by chance. Sentence-level deduplication also finds passages pasted into a line.

    Returns the documents with the remaining ``text``, ``removed_spans`` (end-exclusive code point ranges in the
    original text) and ``n_removed`` (in code points). Null text becomes an empty string, and blank units never
    count as duplicates. See :mod:`feedbrief.llm` for null and duplicate ids, extra columns and empty tables.

    ``report_copies`` also reports duplicates regardless of ``min_words``: ``copied_line_spans`` covers every
    duplicate line in the original text, and ``is_copy`` flags a document that duplicates an earlier one in full.
    """
    if unit not in UNIT_SPLITTERS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_SPLITTERS)}.")
    docs = corpus.deduplicate_by_id(docs)
    exchange = records.Exchange.between(
        _UNIT_DTYPE, records.bucket_count(corpus.total_bytes(docs), _BUCKET_BYTES)
    )
    rank = lit(0) if rank is None else coalesce(rank.cast("long"), lit(_MAX_RANK))
    texts = corpus.sorted_text_bytes(docs, rank.alias("rank"))
    splitters = (
        [UNIT_SPLITTERS[unit], UNIT_SPLITTERS["line"], _as_single_unit]
        if report_copies
        else [UNIT_SPLITTERS[unit]]
    )
    blocks = texts.mapInArrow(
        partial(_shuffle_units, splitters, exchange), exchange.schema
    )
    duplicates = exchange.per_bucket(
        blocks, _select_duplicate_units, "doc_id long, kind byte, unit int, words int"
    )
    if report_copies:
        edit_fn = partial(
            _remove_runs_and_report_copies, UNIT_SPLITTERS[unit], min_words
        )
        return corpus.edit_documents(
            docs, duplicates, edit_fn, f"{_OUTPUT_SCHEMA}, {_COPY_REPORT_SCHEMA}"
        )
    return corpus.edit_documents(
        docs,
        duplicates.drop("kind"),
        partial(_remove_duplicate_runs, UNIT_SPLITTERS[unit], min_words),
        _OUTPUT_SCHEMA,
    )


def _as_single_unit(text: str) -> list[str]:
    return [text]


def _build_unit_records(
    batch: pa.RecordBatch, units_per_doc: list[list[str]], kind: int
) -> np.ndarray:
    """Build one record per non-blank unit. ``kind`` seeds the hash, so a line never matches a sentence."""
    keys = [
        " ".join(unit.split()).encode() for units in units_per_doc for unit in units
    ]
    digests = np.frombuffer(
        b"".join([xxh3_128_digest(key, kind) for key in keys]), "<u8"
    ).reshape(-1, 2)
    doc_indices = np.repeat(
        np.arange(batch.num_rows), [len(units) for units in units_per_doc]
    )
    return records.make_records(
        _UNIT_DTYPE,
        len(keys),
        digest=digests[:, 0],
        check=digests[:, 1] >> 32,
        rank=batch["rank"].to_numpy()[doc_indices],
        doc_id=batch["doc_id"].to_numpy()[doc_indices],
        kind=kind,
        unit=records.positions_in_runs(records.mark_run_starts(doc_indices)),
        words=[key.count(b" ") + 1 for key in keys],
    )[np.fromiter(map(bool, keys), bool, len(keys))]


def _shuffle_units(
    splits: list[Splitter],
    exchange: records.Exchange,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bucket each unit's first occurrence in a batch by digest and the rest by ``doc_id``, so frequent units cause no skew."""
    for batch in corpus.rebatch_by_bytes(batches):
        texts = [
            text.decode(errors="replace").casefold()
            for text in batch["text"].to_pylist()
        ]
        units = np.concatenate(
            [
                _build_unit_records(batch, list(map(split, texts)), kind)
                for kind, split in enumerate(splits)
            ]
        )
        _mark_duplicate_units(units)
        units["digest"][units["later"]] = units["check"][units["later"]] = 0
        shuffle_keys = np.where(
            units["later"], units["doc_id"].astype("u8"), units["digest"]
        )
        yield exchange.blocks(units, shuffle_keys % exchange.n_buckets)


def _mark_duplicate_units(units: np.ndarray) -> None:
    """Set the ``later`` flag in place on all but the first-ranked of each group of equal, unflagged units."""
    indices = np.flatnonzero(~units["later"])
    indices = indices[records.mark_duplicates(units["digest"][indices])]
    indices = indices[
        np.lexsort(
            [
                units[name][indices]
                for name in ("unit", "doc_id", "rank", "check", "digest")
            ]
        )
    ]
    units["later"][indices] = ~records.mark_run_starts(
        units["digest"][indices], units["check"][indices]
    )


def _select_duplicate_units(units: np.ndarray) -> pa.Table:
    _mark_duplicate_units(units)
    return pa.table(
        {
            name: units[name][units["later"]]
            for name in ("doc_id", "kind", "unit", "words")
        }
    )


def _remove_duplicate_runs(
    split: Splitter,
    min_words: int,
    encoded: bytes,
    numbers: np.ndarray,
    words: np.ndarray,
) -> tuple:
    """Remove runs of consecutive duplicate units that total at least ``min_words`` words from one text.

    ``numbers`` holds the duplicates' unit indices and ``words`` their word counts. The text is re-split only if
    there is a run to remove.
    """
    text, runs = encoded.decode(errors="replace"), []
    for index, n_words in sorted(zip(numbers.tolist(), words.tolist())):
        start, _, run_words = (
            runs.pop() if runs and runs[-1][1] == index else (index, index, 0)
        )
        runs.append((start, index + 1, run_words + n_words))
    long_runs = [(start, end) for start, end, n_words in runs if n_words >= min_words]
    if not long_runs:
        return 0, [], text
    offsets = [0, *accumulate(map(len, split(text)))]
    spans = [(offsets[start], offsets[end]) for start, end in long_runs]
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    deduplicated_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return len(text) - len(deduplicated_text), spans, deduplicated_text


def _remove_runs_and_report_copies(
    split: Splitter,
    min_words: int,
    encoded: bytes,
    kinds: np.ndarray,
    numbers: np.ndarray,
    words: np.ndarray,
) -> tuple:
    """Return the result of :func:`_remove_duplicate_runs`, plus duplicate line spans and a duplicate-document flag."""
    unit_mask, line_mask, doc_mask = (kinds == kind for kind in range(3))
    _, line_spans, _ = _remove_duplicate_runs(
        UNIT_SPLITTERS["line"], 1, encoded, numbers[line_mask], words[line_mask]
    )
    return (
        *_remove_duplicate_runs(
            split, min_words, encoded, numbers[unit_mask], words[unit_mask]
        ),
        line_spans,
        bool(doc_mask.any()),
    )
