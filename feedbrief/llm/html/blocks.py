"""Parse HTML pages into text blocks and convert the blocks to feature vectors."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from feedbrief.llm.html import paths
from feedbrief.llm.html.paths import FIRST_HASHED_BIT, PATH_BITS, Block, Element

# HTML tags grouped by how they affect text extraction.
_NON_RENDERED_TAGS = "script style title textarea noscript template iframe".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small"
    " source span strike strong sub sup time tt u var wbr".split()
)
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "tr": {"tr"},
}
_IMPLICIT_CLOSE_RULES |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

_WORD_BUCKETS = 32
# Features with large magnitudes are learned first, so scale down the hashed names, which are mostly noise.
_BIT_SCALES = np.repeat(
    np.float32([1, 0.1]), [FIRST_HASHED_BIT, PATH_BITS - FIRST_HASHED_BIT]
)
BLOCK_FEATURE_DIM = PATH_BITS + _WORD_BUCKETS + 5

_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        |({"|".join(_NON_RENDERED_TAGS)})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True)
class _OpenBlock:
    element: int
    linked: int = 0
    texts: list[str] = field(default_factory=list)


class _OpenTag(NamedTuple):
    """An entry in the parser's stack of open tags.

    If ``breaks`` is set, the tag starts a new ``element`` with its own blocks. ``interrupts`` holds the
    enclosing block, if any, to resume when the tag closes.
    """

    tag: str
    element: int
    breaks: bool
    interrupts: _OpenBlock | None = None


def split_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed.

    Tolerates unclosed and unmatched tags. Runs in time linear in the page size, regardless of nesting depth.
    """
    parser = _ParserState()
    parts = _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


def vectorize(blocks: Sequence[Block]) -> np.ndarray:
    """Return :data:`BLOCK_FEATURE_DIM` features per block: tag path bits, hashed word frequencies and block statistics."""
    packed_paths = np.frombuffer(
        b"".join(block.path.to_bytes(PATH_BITS // 8, "little") for block in blocks),
        np.uint8,
    )
    words_by_block = [block.text.encode().lower().split() for block in blocks]
    n_words = np.array([len(words) for words in words_by_block], np.int64)
    hashes = np.array(
        [xxh3_64_intdigest(word) for words in words_by_block for word in words],
        np.uint64,
    )
    flat_indices = np.repeat(np.arange(len(blocks)), n_words) * _WORD_BUCKETS + (
        hashes % _WORD_BUCKETS
    ).astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    n_chars = np.array([len(block.text) for block in blocks])
    features = [
        np.unpackbits(packed_paths, bitorder="little").reshape(-1, PATH_BITS)
        * _BIT_SCALES,
        bucket_counts / (n_words[:, None] + 2),
        np.minimum(np.log1p(n_chars / 6), 5) / 3,
        n_chars < 24,
        [block.link_share for block in blocks],
        [block.text[-1] in ".!?。" for block in blocks],
        [min(block.distance, 4) / 2 for block in blocks],
    ]
    return np.column_stack([np.asarray(feature, np.float32) for feature in features])


class _ParserState:
    """Tracks the open elements and the text buffered for the current block."""

    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._elements = [Element("", 0, 0, 0)]
        self._stack = [_OpenTag("", 0, True)]
        self._open: Counter[str] = Counter()
        self._block: _OpenBlock | None = None
        self._distance = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if self._block is None:
            if not text.strip():
                return
            self._block = _OpenBlock(self._stack[-1].element)
        self._block.texts.append(text)
        if self._open["a"]:
            self._block.linked += len(text)

    def open(self, tag: str, attributes: str) -> None:
        """Handle a start tag. Inline boilerplate (e.g. a button) gets its own block without splitting the enclosing one."""
        is_inline = tag in _INLINE_TAGS or tag in paths.CONTROL_TAGS
        if not is_inline:
            self._end_block()
        if (
            tag in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        if not is_inline and not self._open["svg"] and not self._open["select"]:
            self.close("p")
            while tag in _IMPLICIT_CLOSE_RULES.get(self._stack[-1].tag, ()):
                self.close(self._stack[-1].tag)
        flags = paths.compute_element_flags(tag, attributes)
        parent = self._stack[-1].element
        if is_inline and not flags & (paths.UNREAD | paths.FURNITURE_NAME):
            self._stack.append(_OpenTag(tag, parent, False))
        else:
            self._stack.append(_OpenTag(tag, len(self._elements), True, self._block))
            self._elements.append(Element(tag, flags, parent, len(self._blocks)))
            self._block = None
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        while self._open[tag] and self._close_innermost() != tag:
            pass

    def finish(self) -> list[Block]:
        while self._stack:
            self._close_innermost()
        if self._blocks:
            paths.assign_block_paths(self._blocks, self._elements)
        return self._blocks

    def _close_innermost(self) -> str:
        closed = self._stack.pop()
        self._open[closed.tag] -= 1
        if closed.breaks:
            self._end_block()
            self._elements[closed.element].end = len(self._blocks)
            self._block, self._distance = closed.interrupts, self._distance + 1
        return closed.tag

    def _end_block(self) -> None:
        if block := self._block:
            text = "".join(block.texts)
            self._blocks.append(
                Block(
                    " ".join(text.split()),
                    block.element,
                    block.linked / len(text),
                    self._distance,
                )
            )
            self._block, self._distance = None, 0
