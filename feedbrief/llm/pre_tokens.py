"""Pre-tokenization: splitting text into the spans that a tokenizer encodes independently into subword pieces."""

import re
import string
from collections.abc import Callable, Collection
from itertools import product, starmap
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from feedbrief.llm.tokens import to_byte_level, split_before_spaces

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,:;!?)"'
_SIMPLE_WORD_PATTERN = f"^ ?[{_LETTERS}]+[{_PUNCTUATION}]?$"

# Sentinel for any added token, such as an end-of-sequence token. Real pre-tokens are never empty.
_ADDED_TOKEN = ""

# Sample text covering the word-boundary edge cases on which tokenizers tend to differ.
_PROBE_TEXT = "It's  12 o'clock,\n\n İ said -- été ́x ΟΔΟΣ \xa0(한국어) "

# SentencePiece encodes a space as the metaspace character (U+2581), which occurs only at the start of a piece.
_METASPACE_WORD_PATTERN = re.compile("▁*+[^▁]++|▁++")

# When appended to a serialized SentencePiece model, these protobuf fields disable its character map, dummy prefix
# (leading space) and whitespace trimming.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PreTokenizer(Protocol):
    """A tokenizer's two stages. The piece counts of a text's pre-tokens sum to its encoded length."""

    def occurrences(
        self, texts: pa.StringArray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all pre-tokens and the number of pre-tokens per text. ``texts`` must not contain nulls."""

    def piece_counter(self, definition: bytes) -> Callable[[str], int]:
        """Return a function that counts the pieces in a pre-token. Only this stage needs the full vocabulary."""


class JsonPreTokenizer:
    """Applies the stages of a ``tokenizers`` file that precede its model: added tokens, normalizer and pre-tokenizer.

    Most words are Latin letters followed by at most one punctuation mark. These take a fast path through Arrow
    kernels, provided a :class:`_PlainRule` matches the tokenizer on every letter pair and punctuation mark.
    """

    def __init__(self, definition: bytes):
        tokenizer = Tokenizer.from_buffer(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added = re.compile(
            "|".join(
                map(re.escape, sorted(map(str, added_tokens), key=len, reverse=True))
            )
            or "(?!)"
        )
        self._require_word_borders(added_tokens)
        may_match_simple_word = any(
            set(str(token)) <= {*_LETTERS, *_PUNCTUATION} for token in added_tokens
        )
        self._rule = None if may_match_simple_word else self._fitting_rule()

    def occurrences(
        self, texts: pa.StringArray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all pre-tokens and their count per text, splitting each distinct word only once."""
        words, word_offsets = split_before_spaces(texts)
        words = words.dictionary_encode()
        word_splits = self._split_words(words.dictionary)
        pre_tokens = word_splits.values.dictionary_encode()
        indices_per_word = pa.ListArray.from_arrays(
            word_splits.offsets, pre_tokens.indices
        ).take(words.indices)
        counts_per_text = np.diff(indices_per_word.offsets.to_numpy()[word_offsets])
        return (
            pa.DictionaryArray.from_arrays(
                indices_per_word.values, pre_tokens.dictionary
            ),
            counts_per_text,
        )

    @staticmethod
    def piece_counter(definition: bytes) -> Callable[[str], int]:
        tokenize = Tokenizer.from_buffer(definition).model.tokenize
        return lambda pre_token: (
            1 if pre_token == _ADDED_TOKEN else len(tokenize(pre_token))
        )

    def _split(self, text: str) -> list[str]:
        """Split a text into pre-tokens. Added tokens, which are always a single piece, are returned as ''."""
        segments = self._added.split(text)
        pre_tokens = [_ADDED_TOKEN] * (len(segments) - 1)
        for segment in segments:
            normalized = (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            pre_tokens += [
                pre_token
                for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
            ]
        return pre_tokens

    def _split_words(self, words: pa.Array) -> pa.ListArray:
        """Split an array of words, each including its leading space, into pre-tokens."""
        if self._rule is None:
            return self._one_by_one(words)
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN).to_numpy(
            False
        )
        combined = pa.concat_arrays(
            [
                self._rule.split(words.filter(is_simple)),
                self._one_by_one(words.filter(~is_simple)),
            ]
        )
        return combined.take(
            np.where(
                is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
            )
            - 1
        )

    def _one_by_one(self, words: pa.Array) -> pa.ListArray:
        return pa.array(map(self._split, words.to_numpy(False)), pa.list_(pa.string()))

    def _fitting_rule(self) -> "_PlainRule | None":
        suffixes = ["", *_LETTERS, *_PUNCTUATION]
        words = pa.array(
            [
                *(f" {letter}{suffix}" for letter in _LETTERS for suffix in suffixes),
                *_LETTERS,
                _LETTERS,
            ]
        )
        expected = self._one_by_one(words)
        candidate_rules = starmap(_PlainRule, product((False, True), repeat=3))
        return next(
            (rule for rule in candidate_rules if rule.split(words).equals(expected)),
            None,
        )

    def _require_word_borders(self, added_tokens: Collection[AddedToken]) -> None:
        words = split_before_spaces(pa.array([_PROBE_TEXT]))[0]
        splits_per_word = self._splitter and self._one_by_one(
            words
        ).flatten().to_pylist() == self._split(_PROBE_TEXT)
        crosses_boundary = any(
            token.lstrip or token.rstrip or token.single_word or " " in str(token)
            for token in added_tokens
        )
        if (
            not splits_per_word
            or crosses_boundary
            or self._normalizer
            and any(token.normalized for token in added_tokens)
        ):
            raise ValueError(
                "The tokenizer's pre-tokens and added tokens must not reach across the start of a word."
            )


class _PlainRule(NamedTuple):
    """How a tokenizer normalizes the letters of a simple word. Trailing punctuation is a separate pre-token."""

    drops_space: bool
    lower_cases: bool
    shows_bytes: bool

    def split(self, words: pa.Array) -> pa.ListArray:
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        has_punctuation = pc.not_equal(letters, words).to_numpy(False)
        letters = pc.ascii_ltrim(letters, " ") if self.drops_space else letters
        letters = pc.utf8_lower(letters) if self.lower_cases else letters
        letters = to_byte_level(letters) if self.shows_bytes else letters
        punctuation = pc.utf8_slice_codeunits(words.filter(has_punctuation), -1)
        text_order = np.argsort(
            np.append(np.arange(len(words)), np.flatnonzero(has_punctuation)),
            kind="stable",
        )
        offsets = np.append(0, np.cumsum(1 + has_punctuation)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays([letters, punctuation]).take(text_order)
        )


class SentencePiecePreTokenizer:
    """Normalizes text with a SentencePiece model and splits it into words, each including all its leading spaces."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        if not all(
            map(
                _METASPACE_WORD_PATTERN.fullmatch,
                self._model.id_to_piece(list(range(len(self._model)))),
            )
        ):
            raise ValueError(
                "The model's pieces must not reach across the start of a word."
            )

    def occurrences(
        self, texts: pa.StringArray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        words = [
            pa.array(
                _METASPACE_WORD_PATTERN.findall(self._model.normalize(text.as_py())),
                pa.string(),
            )
            for text in texts
        ]
        return pa.concat_arrays(words).dictionary_encode(), np.array(
            list(map(len, words))
        )

    @staticmethod
    def piece_counter(definition: bytes) -> Callable[[str], int]:
        processor = SentencePieceProcessor(
            model_proto=definition + _IDENTITY_NORMALIZER_SPEC
        )
        return lambda pre_token: len(processor.encode(pre_token))


# Pre-tokenizer implementations, keyed by tokenizer file extension.
PRE_TOKENIZERS: dict[str, Callable[[bytes], PreTokenizer]] = {
    ".json": JsonPreTokenizer,
    ".model": SentencePiecePreTokenizer,
}
