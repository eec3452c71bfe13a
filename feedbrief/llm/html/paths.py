"""Encode each text block's DOM path as a bitmask of its ancestors' features and their scope within the page.

A name such as 'sidebar' is only a hint. It means one thing on a box beside the text and another on a wrapper
around the whole page, so each element's flags are recorded per scope. Interpreting them is left to the
neural network.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from xxhash import xxh3_64_intdigest

CONTROL_TAGS = frozenset("button label select svg".split())

# Per-element flags, derived from the tag and from the class, id and role attributes.
_FLAG_BITS_PER_SCOPE = 14
NAV, HEADER, FOOTER, ASIDE, FORM, UNREAD, ARTICLE, MAIN, SECTION = (
    1 << bit for bit in range(9)
)
FURNITURE_NAME, DOUBTFUL_CLASS, DOUBTFUL_ID, CONTENT_NAME, HEADER_NAME = (
    1 << bit for bit in range(9, _FLAG_BITS_PER_SCOPE)
)
_SEMANTIC_TAG_FLAGS = {
    "nav": NAV,
    "menu": NAV,
    "header": HEADER,
    "footer": FOOTER,
    "aside": ASIDE,
    "dialog": ASIDE,
}
_SEMANTIC_TAG_FLAGS |= {
    "form": FORM,
    "article": ARTICLE,
    "main": MAIN,
    "section": SECTION,
    **dict.fromkeys(CONTROL_TAGS, UNREAD),
}

# Common words in class, id and role names. A name mixing boilerplate and unknown words, like 'related-work', is ambiguous.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr header login"
    " masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
AMBIGUOUS_WORDS = frozenset("discussion feedback responses thread".split())
_CONTENT_WORDS = frozenset("article entry post story content main".split())
_NEUTRAL_WORDS = _CONTENT_WORDS | frozenset(
    "area bar block box container list posts section site slot wrap".split()
)
_COMPOUND_NAME_PATTERN = re.compile(
    f"({'|'.join(sorted(BOILERPLATE_WORDS))})({'|'.join(sorted(_NEUTRAL_WORDS))})"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# A path starts with the flags for four scopes: whether an element contains the headline, and whether it has most of the text.
# These are followed by the block's position flags, then the tag bits and hashed names of its small ancestors.
_SCOPE_SHIFTS = [scope * _FLAG_BITS_PER_SCOPE for scope in range(4)]
_POSITION_FLAGS = [1 << 4 * _FLAG_BITS_PER_SCOPE + bit for bit in range(14)]
(
    IN_BEST_ARTICLE,
    BESIDE_BEST_ARTICLE,
    IN_BEST_NAMED,
    BESIDE_BEST_NAMED,
    IN_CHAPTER,
    IN_LINKS,
    IN_PROSE,
) = _POSITION_FLAGS[:7]
(
    IN_HEADLINED,
    BESIDE_HEADLINED,
    IN_BODY,
    AMONG_PARAGRAPHS,
    BEFORE_HEADLINE,
    HEADLINE,
    IN_RECORDS,
) = _POSITION_FLAGS[7:]
_INSIDE_TO_BESIDE_FLAG = {
    IN_BEST_ARTICLE: BESIDE_BEST_ARTICLE,
    IN_BEST_NAMED: BESIDE_BEST_NAMED,
    IN_HEADLINED: BESIDE_HEADLINED,
}
_FEATURE_TAGS = "p div h1 h2 h3 h4 ul ol li dl table blockquote pre figure".split()
_TAG_BITS = {
    tag: _POSITION_FLAGS[-1] << offset for offset, tag in enumerate(_FEATURE_TAGS, 1)
}
FIRST_HASHED_BIT = max(_TAG_BITS.values()).bit_length()
PATH_BITS = 104

_HINT_FLAGS = (
    NAV
    | HEADER
    | FOOTER
    | ASIDE
    | FORM
    | UNREAD
    | FURNITURE_NAME
    | DOUBTFUL_CLASS
    | DOUBTFUL_ID
)
ANY_HINT_MASK = sum(_HINT_FLAGS << shift for shift in _SCOPE_SHIFTS)

_HEADING_TAGS = frozenset("h1 h2 h3 h4".split())
_SHORT_BLOCK_CHARS = 60
_BULK_SHARE = 0.6


@dataclass(slots=True)
class Element:
    """An HTML element spanning blocks ``first`` to ``end`` (exclusive). Parents have lower indices than their children."""

    tag: str
    evidence: int
    parent: int
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """The text between two block-level tags. ``distance`` counts the elements closed since the previous block."""

    text: str
    element: int
    link_share: float
    distance: int
    path: int = 0

    @property
    def weight(self) -> float:
        """Approximate number of prose characters, with links and short lines down-weighted."""
        return (
            len(self.text)
            * (1.01 - self.link_share)
            * (1 if len(self.text) >= _SHORT_BLOCK_CHARS else 0.2)
        )


def compute_element_flags(tag: str, attributes: str) -> int:
    attribute_flags = (
        _flags_from_attributes(attributes)
        if attributes and tag not in ("html", "body")
        else 0
    )
    return attribute_flags | _SEMANTIC_TAG_FLAGS.get(tag, 0) | _TAG_BITS.get(tag, 0)


def assign_block_paths(blocks: Sequence[Block], elements: Sequence[Element]) -> None:
    """Set every block's ``path`` in place, in time linear in the page size. The first element is the page root."""
    prefix_sums = _BlockPrefixSums(blocks, elements)
    landmarks = prefix_sums.landmarks()
    paths = [0] * len(elements)
    for element_idx in _find_repeated_records(blocks, elements, prefix_sums.headings):
        paths[element_idx] = IN_RECORDS
    for inside_flag, element_idx in landmarks.items():
        paths[element_idx] |= inside_flag
    for element_idx, element in enumerate(elements):
        paths[element_idx] |= prefix_sums.extended(paths[element.parent], element)
    for block_idx, block in enumerate(blocks):
        path = paths[block.element] | AMONG_PARAGRAPHS * (
            elements[block.element].parent == landmarks[IN_BODY]
        )
        path |= sum(
            beside
            for inside, beside in _INSIDE_TO_BESIDE_FLAG.items()
            if inside in landmarks and not path & inside
        )
        block.path = (
            path
            | BEFORE_HEADLINE * (block_idx < prefix_sums.headline)
            | HEADLINE * (block_idx == prefix_sums.headline)
        )


class _BlockPrefixSums:
    """Prefix sums over a page's blocks, giving the totals for any element in constant time."""

    def __init__(self, blocks: Sequence[Block], elements: Sequence[Element]):
        self._blocks = blocks
        self._elements = elements
        self._weights = [block.weight for block in blocks]
        self._text = [0, *accumulate(self._weights)]
        self._links = [0, *accumulate(block.link_share > 0.5 for block in blocks)]
        self._long = [
            0,
            *accumulate(weight >= _SHORT_BLOCK_CHARS for weight in self._weights),
        ]
        self.headings = [
            elements[block.element].tag in _HEADING_TAGS and block.link_share < 0.5
            for block in blocks
        ]
        self.headline = _find_headline(blocks, elements, self._text)

    def landmarks(self) -> dict[int, int]:
        """Map position flags to the best main-content element, if any, by tag, name, headline and paragraph weight."""
        weight_by_parent = Counter()
        candidates = {IN_BEST_ARTICLE: [], IN_BEST_NAMED: [], IN_HEADLINED: []}
        for block, weight in zip(self._blocks, self._weights):
            weight_by_parent[self._elements[block.element].parent] += weight
        n_articles = Counter(
            element.parent for element in self._elements if element.evidence & ARTICLE
        )
        for element_idx, element in enumerate(self._elements):
            has_headline = element.first <= self.headline < element.end - 1
            if element.evidence & ARTICLE and (
                has_headline or n_articles[element.parent] == 1
            ):
                candidates[IN_BEST_ARTICLE].append(
                    (has_headline, _sum_over_element(self._text, element), -element_idx)
                )
            if (
                element.evidence & (CONTENT_NAME | MAIN)
                and not element.evidence & FURNITURE_NAME
            ):
                candidates[IN_BEST_NAMED].append(
                    (_sum_over_element(self._text, element), -element_idx)
                )
            if has_headline and self._long[element.end] > self._long[self.headline + 1]:
                candidates[IN_HEADLINED].append((element_idx, -element_idx))
        best = {flag: -max(scores)[-1] for flag, scores in candidates.items() if scores}
        return best | {IN_BODY: max(weight_by_parent, key=weight_by_parent.get)}

    def extended(self, path: int, element: Element) -> int:
        """Extend a parent's path with the element's scoped flags and, if it has boilerplate hints, its structure flags."""
        has_headline = element.first <= self.headline < element.end
        n_blocks = element.end - element.first
        shift = _SCOPE_SHIFTS[
            has_headline
            + 2
            * (_sum_over_element(self._text, element) >= _BULK_SHARE * self._text[-1])
        ]
        flags = element.evidence % (1 << _FLAG_BITS_PER_SCOPE)
        if flags & _HINT_FLAGS and n_blocks and not has_headline:
            path = path & ~(IN_CHAPTER | IN_PROSE) | IN_LINKS * (
                3 * _sum_over_element(self._links, element) >= n_blocks
            )
            if 2 * _sum_over_element(self._long, element) >= n_blocks:
                path |= IN_CHAPTER if self.headings[element.first] else IN_PROSE
        return (
            path
            | flags << shift
            | (element.evidence - flags) * (n_blocks == 1 or not shift)
        )


def _sum_over_element(prefix_sums: Sequence[float], element: Element) -> float:
    return prefix_sums[element.end] - prefix_sums[element.first]


def clear_hint_flags(path: int) -> int:
    """Return the path as it would be on a page without semantic tags or descriptive names."""
    return path & (1 << FIRST_HASHED_BIT) - IN_HEADLINED


def _find_headline(
    blocks: Sequence[Block], elements: Sequence[Element], prefix_sums: Sequence[float]
) -> int:
    """Return the index of the ``h1`` block followed by the most text before the next ``h1``, or -1 if there is none."""
    h1_indices = [
        idx for idx, block in enumerate(blocks) if elements[block.element].tag == "h1"
    ]
    scores = (
        (prefix_sums[end] - prefix_sums[idx + 1], idx)
        for idx, end in zip(h1_indices, [*h1_indices[1:], len(blocks)])
    )
    return max(scores, default=(0, -1))[1]


def _find_repeated_records(
    blocks: Sequence[Block], elements: Sequence[Element], is_heading: Sequence[bool]
) -> list[int]:
    """Return the indices of multi-block siblings that share a tag and block count and start or end with a short block.

    Their parent is included if it contains nothing else apart from an optional leading heading.
    """
    sibling_groups: dict[tuple[int, str, int], list[int]] = {}
    for element_idx, element in enumerate(elements):
        if (
            element.end - element.first >= 2
            and not is_heading[element.first]
            and element.tag in ("li", "div", "article", "dd")
        ):
            if (
                min(len(blocks[element.first].text), len(blocks[element.end - 1].text))
                < _SHORT_BLOCK_CHARS
            ):
                sibling_groups.setdefault(
                    (element.parent, element.tag, element.end - element.first), []
                ).append(element_idx)
    record_indices = []
    for (parent, _, n_blocks), siblings in sibling_groups.items():
        if len(siblings) > 1:
            first = elements[parent].first
            end = elements[parent].end
            fills_parent = end - first - is_heading[first] == n_blocks * len(siblings)
            record_indices += [*siblings, parent] if fills_parent else siblings
    return record_indices


def _flags_from_attributes(attributes: str) -> int:
    flags = 0
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            flags |= UNREAD
        elif name == "role" and value.lower() == "main":
            flags |= MAIN
        elif name in ("class", "id", "role"):
            for label in value.split():
                flags |= _flags_from_label(
                    label, DOUBTFUL_ID if name == "id" else DOUBTFUL_CLASS
                )
    return flags


def _flags_from_label(label: str, ambiguous_flag: int) -> int:
    words = set()
    for word in map(str.lower, _NAME_WORD_PATTERN.findall(label)):
        words.update(
            compound.groups()
            if (compound := _COMPOUND_NAME_PATTERN.fullmatch(word))
            else [word]
        )
    flags = CONTENT_NAME * bool(words & _CONTENT_WORDS) | HEADER_NAME * (
        "header" in words
    )
    if words & BOILERPLATE_WORDS and words <= BOILERPLATE_WORDS | _NEUTRAL_WORDS:
        flags |= FURNITURE_NAME
    elif words & (BOILERPLATE_WORDS | AMBIGUOUS_WORDS):
        flags |= ambiguous_flag
    for word in words:
        flags |= 1 << FIRST_HASHED_BIT + xxh3_64_intdigest(word.encode()) % (
            PATH_BITS - FIRST_HASHED_BIT
        )
    return flags
