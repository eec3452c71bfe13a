"""Tokenize documents and split their token ids into pieces of bounded length."""

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedbrief.llm import corpus

# False for bytes that can start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_WORDS_PER_CALL = 512

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_PLACEHOLDERS = {
    byte: chr(code)
    for code, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 256)
}

# A space followed by up to 60 Latin, Cyrillic, Chinese or Hangul characters that are stable across Unicode versions.
_SIMPLE_WORD_PATTERN = (
    r"^ [!-~\x{A1}-\x{24F}\x{400}-\x{4FF}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}]{1,60}$"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Pass the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int, keep_ids: bool
) -> DataFrame:
    """Encode each full text, append ``end_id`` and split the token ids into pieces of ``max_tokens``.

    Only a document's first piece may be shorter. A null or empty text yields one piece containing ``end_id``.
    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset), ``length``, ``ids_crc32`` (over the ids as
    little-endian 32-bit integers) and, with ``keep_ids``, the ``ids``. The file must be a byte-level BPE from the
    ``tokenizers`` library; it is broadcast to the executors, so it only needs to exist on the driver. That library
    uses a few hundred bytes of memory per byte of the longest run of text without a space.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, get_merge_ranks(Tokenizer.from_str(tokenizer_json)))
    )
    schema = StructType.fromDDL(
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + (", ids array<int>" if keep_ids else "")
    )
    row_type = to_arrow_type(schema)

    def split_into_pieces(doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(ids, end_id).astype("<i4")
        boundaries = [0, *reversed(range(len(ids), 0, -max_tokens))]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            row = doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])
            yield (*row, ids[start:end]) if keep_ids else row

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = WordDedupEncoder(
            Tokenizer.from_str(tokenizer_broadcast.value[0]),
            tokenizer_broadcast.value[1],
        )
        for batch in batches:
            encoded = zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
            rows = [
                row for doc_id, ids in encoded for row in split_into_pieces(doc_id, ids)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return docs.select(col("doc_id").cast("long"), corpus.as_valid_text()).mapInArrow(
        tokenize_partition, schema
    )


class WordDedupEncoder:
    """Produces the same ids as a byte-level BPE tokenizer, but encodes each distinct word only once per batch.

    These tokenizers never merge across the space before a word, so texts can be split there. Given the ranks from
    :func:`get_merge_ranks`, simple words are encoded with ``tiktoken``, which is ten times as fast.
    """

    def __init__(self, tokenizer: Tokenizer, ranks: dict[bytes, int] | None):
        self._tokenizer = tokenizer
        self._merger = ranks and tiktoken.Encoding(
            "ranks",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        lengths |= {
            token_id: len(str(token).encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.zeros(max(lengths) + 1, np.int32)
        self._token_bytes[list(lengths)] = list(lengths.values())

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. ``texts`` must not contain nulls."""
        words, word_offsets = split_before_spaces(texts.cast(pa.string()))
        words = words.dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary)
        for start, end in pairwise(word_offsets.tolist()):
            yield ids_by_word.take(words.indices[start:end]).values.to_numpy()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN).to_numpy(
            False
        ) & bool(self._merger)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_simple &= ~pc.match_substring(words, str(token)).to_numpy(False)
        simple_ids = self._in_calls(
            words.filter(is_simple),
            lambda chunk: self._merger.encode_ordinary("".join(chunk)),
        )
        encode_pretokenized = partial(
            self._tokenizer.encode, is_pretokenized=True, add_special_tokens=False
        )
        fallback_ids = self._in_calls(
            words.filter(~is_simple), lambda chunk: encode_pretokenized(chunk).ids
        )
        indices = (
            np.where(
                is_simple, np.cumsum(is_simple), len(simple_ids) + np.cumsum(~is_simple)
            )
            - 1
        )
        return pa.concat_arrays([simple_ids, fallback_ids]).take(indices)

    def _in_calls(
        self, words: pa.Array, encode: Callable[[list[str]], list[int]]
    ) -> pa.ListArray:
        """Encode words in chunks, then recover each word's ids from the byte lengths of the tokens."""
        chunks = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                encode(chunk.to_numpy(False).tolist()) for chunk in chunks
            ),
            np.int32,
        )
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.append(0, word_ends), "right"
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def split_before_spaces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words that keep their leading space (zero-copy). Return the words and each text's word offset."""
    text_offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data_buffer = texts.buffers()[2] or pa.py_buffer(b"")
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    split_points = [text_offsets]
    for start in range(text_offsets[0], text_offsets[-1], corpus.BATCH_BYTES):
        chunk = data[start : start + corpus.BATCH_BYTES + 1]
        spaces = np.flatnonzero(chunk[:-1] == 0x20)
        split_points.append(
            (start + spaces[_IS_WORD_START_BYTE[chunk[spaces + 1]]]).astype(np.int32)
        )
    offsets = np.concatenate(split_points)
    offsets.sort()
    words = pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), data_buffer]
    )
    return words, np.searchsorted(offsets, text_offsets)


def to_byte_level(words: pa.StringArray) -> pa.StringArray:
    """Map each byte to its character in a byte-level vocabulary. ``words`` must not contain line feeds."""
    lines = (
        "\n".join(words.to_numpy(False))
        .encode()
        .decode("latin-1")
        .translate(_BYTE_PLACEHOLDERS | {0x0A: "\n"})
    )
    return pc.split_pattern(pa.array([lines]), "\n").values[: len(words)]


def get_merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Return a mapping of token bytes to ids, or None if the ids cannot serve as merge ranks.

    Merging the lowest id first matches the tokenizer when ids increase in merge order and every token encodes to
    itself. Raises ``ValueError`` if the tokenizer is not a plain byte-level BPE.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    model = json.loads(tokenizer.to_str())["model"]
    splits_on_words = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if not splits_on_words or tokenizer.normalizer or model["type"] != "BPE":
        raise ValueError(
            "The tokenizer must be a byte-level BPE without a normalizer or a prefix space."
        )
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    ids_increase = all(
        model["vocab"][earlier] < model["vocab"][later]
        for earlier, later in pairwise(merged_tokens)
    )
    char_to_byte = {
        _BYTE_PLACEHOLDERS.get(byte, chr(byte)): byte for byte in range(256)
    }
    if not (ids_increase and char_to_byte.keys() <= model["vocab"].keys()):
        return None
    if any(len(tokenizer.model.tokenize(token)) > 1 for token in merged_tokens):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
