"""Fill-in-the-middle (FIM) training data (Bavarian et al., 2022): move the middle span of a text to the end.

Split points and formats are derived from a hash of the document id, so the output is independent of
partitioning and deterministic across task retries. Texts are transformed in batches with Arrow kernels.
"""

from dataclasses import dataclass
from itertools import permutations, product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    equal_null,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from feedbrief.functions.columns import ColumnOrName
from feedbrief.functions.text import contains_any
from feedbrief.llm import corpus

Unit = Literal["code_point", "word", "line"]

_SEGMENT_NAMES = ("prefix", "middle", "suffix")
_SEGMENT_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
_RESULT_FIELDS = {
    "n_units": "long",
    "form": "string",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output": "string",
}

# Approximate number of units processed at once. Bounds memory, since each flattened unit takes about 40 bytes.
_UNITS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three segments. They must not overlap, or a segment boundary could form a false match."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = [self[role] for role in _SEGMENT_NAMES]
        has_substring = any(a in b for a, b in permutations(tokens, 2))
        has_overlap = any(
            b.startswith(a[i:])
            for a, b in product(tokens, repeat=2)
            for i in range(1, len(a))
        )
        if has_substring or has_overlap:
            raise ValueError(f"The sentinels {tokens} can overlap.")

    def __getitem__(self, role: str) -> str:
        return getattr(self, role)


def fill_in_middle(
    docs: DataFrame,
    unit: Unit = "code_point",
    fim_percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the FIM-transformed text as ``output``.

    Sampling uses the first four 32-bit integers of the SHA-256 of ``<seed>:<doc_id>``. The first two, modulo
    ``n_units + 1``, are the split points; equal split points give an empty middle. The third selects the
    ``fim_percent`` of documents to transform, and the fourth selects the ``spm_percent`` of those that use the
    'spm' form (suffix, prefix, middle) instead of 'psm'. Words include their trailing whitespace, and lines
    their trailing newline.

    All other texts pass through unchanged, with form 'plain' and null ``prefix_chars`` and ``middle_chars``.
    This includes null and empty texts and texts that contain a sentinel. Splitting is done at the document
    level, regardless of length. See :mod:`feedbrief.llm` for the handling of null and duplicate ids, extra
    columns and empty tables. Text data is never shuffled.
    """
    if unit not in ("code_point", "word", "line"):
        raise ValueError(f"There is no unit {unit!r}.")

    @arrow_udf(", ".join(map(" ".join, _RESULT_FIELDS.items())))
    def apply_fim(
        texts: pa.Array, forms: pa.Array, hash_a: pa.Array, hash_b: pa.Array
    ) -> pa.Array:
        rows = pa.record_batch(
            {
                "text": texts.cast(pa.string()),
                "form": forms,
                "first": hash_a,
                "second": hash_b,
            }
        )
        batches = corpus.rebatch_by_bytes([rows], batch_bytes=_UNITS_PER_BATCH)
        return pa.concat_arrays(
            [_apply_fim_to_batch(batch, unit, sentinels) for batch in batches]
        )

    digest = sha2(
        concat(lit(f"{seed}:"), col("doc_id").cast("long").cast("string")), 256
    )
    hash_a, hash_b, fim_hash, spm_hash = (
        conv(substring(digest, pos, 8), 16, 10).cast("long") for pos in (1, 9, 17, 25)
    )
    text = corpus.as_valid_text()
    is_plain = (
        (text == "")
        | (fim_hash % 100 >= fim_percent)
        | contains_any("text", [sentinels[role] for role in _SEGMENT_NAMES])
    )
    form = (
        when(is_plain, "plain")
        .when(spm_hash % 100 < spm_percent, "spm")
        .otherwise("psm")
    )

    docs = corpus.deduplicate_by_id(docs)
    temp_col = corpus.unused_column_name(docs)
    result_df = docs.withColumn(temp_col, apply_fim(text, form, hash_a, hash_b))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in _RESULT_FIELDS}
    ).drop(temp_col)


def restore_text(
    output: ColumnOrName, form: ColumnOrName, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns of :func:`fill_in_middle`."""
    restored = concat(output)
    for form_name, order in _SEGMENT_ORDERS.items():
        segments = {
            role: substring_index(output, sentinels[role], -1) for role in order
        }
        for role, next_role in zip(order, order[1:]):
            segments[role] = substring_index(segments[role], sentinels[next_role], 1)
        original_text = concat(*(segments[role] for role in _SEGMENT_NAMES))
        restored = when(equal_null(form, lit(form_name)), original_text).otherwise(
            restored
        )
    return restored


def _apply_fim_to_batch(
    batch: pa.RecordBatch, unit: Unit, sentinels: Sentinels
) -> pa.StructArray:
    units = _split_units(batch["text"], unit)
    n_units = pc.list_value_length(units).cast(pa.int64())
    split_points = [
        batch[hash_col].to_numpy() % (n_units.to_numpy() + 1)
        for hash_col in ("first", "second")
    ]
    prefix_end = pc.min_element_wise(*split_points)
    middle_end = pc.max_element_wise(*split_points)

    max_units, windows = pc.max(n_units).as_py(), []
    for start in range(0, max(max_units, 1), _UNITS_PER_BATCH):
        window = (
            units
            if max_units <= _UNITS_PER_BATCH
            else pc.list_slice(units, start, start + _UNITS_PER_BATCH)
        )
        windows.append(
            _build_segments(
                window, pc.subtract(prefix_end, start), pc.subtract(middle_end, start)
            )
        )
    segments = {
        role: pc.binary_join_element_wise(*(window[role] for window in windows), "")
        for role in _SEGMENT_NAMES
    }

    output = batch["text"]
    for form, order in _SEGMENT_ORDERS.items():
        fim_text = pc.binary_join_element_wise(
            *(part for role in order for part in (sentinels[role], segments[role])), ""
        )
        output = pc.if_else(pc.equal(batch["form"], form), fim_text, output)
    is_plain = pc.equal(batch["form"], "plain")
    char_counts = [
        pc.if_else(is_plain, None, pc.utf8_length(segments[role])).cast(pa.int64())
        for role in ("prefix", "middle")
    ]
    return pa.StructArray.from_arrays(
        [n_units, batch["form"], *char_counts, output], list(_RESULT_FIELDS)
    )


def _build_segments(
    units: pa.ListArray, prefix_end: pa.Array, middle_end: pa.Array
) -> dict[str, pa.Array]:
    """Split each list of units at ``prefix_end`` and ``middle_end``, and concatenate the units of each segment."""
    flat_units = pc.list_flatten(units)
    parent_indices = pc.list_parent_indices(units)
    positions = pc.subtract(
        np.arange(len(flat_units)), units.offsets.take(parent_indices)
    )
    in_prefix = pc.less(positions, prefix_end.take(parent_indices))
    in_suffix = pc.greater_equal(positions, middle_end.take(parent_indices))
    masks = {
        "prefix": in_prefix,
        "middle": pc.invert(pc.or_(in_prefix, in_suffix)),
        "suffix": in_suffix,
    }

    def concat_units(mask: pa.Array) -> pa.Array:
        offsets = np.searchsorted(
            pc.filter(parent_indices, mask), np.arange(len(units) + 1)
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, pc.filter(flat_units, mask)), ""
        )

    return {role: concat_units(mask) for role, mask in masks.items()}


def _split_units(texts: pa.StringArray, unit: Unit) -> pa.ListArray:
    """Split each text into a list of units. Builds the offsets directly, as Arrow's split kernels drop separators."""
    text_offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data_buffer = (texts.buffers()[2] or pa.py_buffer(b""))[
        text_offsets[0] : text_offsets[-1]
    ]
    data = np.frombuffer(data_buffer, np.uint8)
    text_offsets = text_offsets - text_offsets[0]
    is_unit_start = np.zeros(len(data) + 1, bool)
    if unit == "code_point":
        is_unit_start[:-1] = data & 0xC0 != 0x80
    elif unit == "line":
        is_unit_start[1:] = data == 0x0A
    else:
        is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
        is_unit_start[1:-1] = is_space[:-1] & ~is_space[1:]
    is_unit_start[text_offsets] = True
    unit_offsets = np.flatnonzero(is_unit_start).astype(np.int32)
    flat_units = pa.Array.from_buffers(
        pa.string(),
        len(unit_offsets) - 1,
        [None, pa.py_buffer(unit_offsets), data_buffer],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(unit_offsets, text_offsets).astype(np.int32), flat_units
    )
