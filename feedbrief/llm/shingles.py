"""Word shingles and token-combination prefix signatures for an exact Jaccard similarity join.

Prefix filtering orders all tokens (shingles) by ascending frequency. Two similar sets can differ in only a
bounded number of tokens, so their prefixes must overlap. Frequent tokens are not selective, so tokens in the
k-th frequency class are indexed in combinations of k. The prefix is extended until at least one signature
remains intact even if the other set is missing the maximum allowed number of tokens (Wang et al., 2016).
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from xxhash import xxh3_64_intdigest

from feedbrief.llm.records import mark_run_starts


def intersection_and_union_sizes(left: set, right: set) -> tuple[int, int]:
    """Return the sizes of the intersection and the union of two sets."""
    intersection_size = len(left & right)
    return intersection_size, len(left) + len(right) - intersection_size


@dataclass(frozen=True)
class ShingleSimilarity:
    """Two texts are similar if their sets of ``words``-word shingles have a Jaccard index of ``percent`` or more.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``words`` words has
    one shingle, and a text with no words has none. A token in more than ``class_borders[i]`` documents is
    indexed in combinations of ``i + 2``. These boundaries affect only performance, never the result.
    """

    percent: int = 75
    words: int = 5
    class_borders: tuple[int, ...] = (32,)

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.words > 0):
            raise ValueError(
                "percent must be between 1 and 100, and words must be positive."
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def hashed_shingles(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        weights = np.array(
            [xxh3_64_intdigest(b"", seed) | 1 for seed in range(self.words)], "u8"
        )
        shingle_sets = []
        for text in texts:
            words = text.lower().split()
            hashes = np.fromiter(map(xxh3_64_intdigest, words), "u8", len(words))
            if words:
                hashes = np.sort(np.correlate(hashes, weights[: len(words)]))
            shingle_sets.append(hashes[mark_run_starts(hashes)])
        return shingle_sets

    def holds(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that meet the threshold, given their :func:`intersection_and_union_sizes`."""
        return (intersection_sizes > 0) & (
            100 * intersection_sizes >= self.percent * union_sizes
        )

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum number of tokens that a set of this size shares with any similar set."""
        return -(-self.percent * size // 100)

    def signatures(
        self, tokens: Sequence[int], frequencies: Sequence[int], size: int
    ) -> dict[int, int]:
        """Map each signature of a set to the maximum size of a similar set whose first match is that signature.

        ``tokens`` must be in the global order and exclude tokens unique to this set. A pair uses the token groups
        of the smaller set's size class, so signatures are generated for every class a smaller match could be in.
        """
        max_match_sizes: dict[int, int] = {}
        for size_class in range(
            self.least_overlap(size).bit_length(), size.bit_length() + 1
        ):
            for signature, n_missing in self._prefix(
                tokens, frequencies, size, self._token_groups(size_class)
            ):
                max_size = (size - n_missing) * (
                    100 + self.percent
                ) // self.percent - size
                max_match_sizes[signature] = max(
                    max_size, max_match_sizes.get(signature, 0)
                )
        return max_match_sizes

    def _token_groups(self, size_class: int) -> int:
        """Return the number of hash groups per frequency class for sets in ``size_class``.

        Tokens are combined only within a group, which limits the number of combinations in a long prefix. The
        first k - 1 tokens of a group produce no signature, so the group count is the largest that the smallest
        set in the size class can support. It is 0 for very small sets, which index single tokens.
        """
        unused_per_group = sum(range(len(self.class_borders) + 1))
        max_groups = (self.least_overlap(1 << (size_class - 1)) - 1) // max(
            1, 2 * unused_per_group
        )
        return 1 << max_groups.bit_length() >> 1

    def _prefix(
        self,
        tokens: Sequence[int],
        frequencies: Sequence[int],
        size: int,
        n_groups: int,
    ) -> Iterator[tuple[int, int]]:
        """Yield each prefix signature with the number of tokens another set must lack to match no earlier one."""
        n_missing = size - len(tokens)
        max_missing = size - self.least_overlap(size)
        tokens_by_group: dict[tuple[int, int], list[int]] = defaultdict(list)
        for token, frequency in zip(tokens, frequencies):
            if n_missing > max_missing:
                return
            n_extra_tokens = (
                bisect_left(self.class_borders, frequency) if n_groups else 0
            )
            if not n_extra_tokens:
                yield token, n_missing
                n_missing += 1
                continue
            group = tokens_by_group[n_extra_tokens, token % n_groups]
            for extra_tokens in combinations(group, n_extra_tokens):
                yield hash((*extra_tokens, token)), n_missing
            n_missing += len(group) >= n_extra_tokens
            group.append(token)
