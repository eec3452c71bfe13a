"""Heuristic labelling functions for text quality, and a label model that estimates their accuracies."""

import math
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np

from feedbrief.llm.training import sigmoid

GOOD, ABSTAIN, BAD = 1, 0, -1

VOWELS = b"aeiouyAEIOUY"
_MAX_WORD_LETTERS = 20

# The most common function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    b"the of and to in a is that for it as was with be by on are this from"
    b" der die das und zu den von mit ist nicht auf ein eine dem des sich im"
    b" de la le les et un une du en que qui est pour dans par sur au"
    b" el los las y del se por con una para es no su al lo".split()
)

LOWER, UPPER, DIGIT, SPACE, STOP, PUNCTUATION, NON_ASCII, SYMBOL = range(8)
_ASCII_CHAR_CLASSES = {
    **dict.fromkeys(string.ascii_lowercase, LOWER),
    **dict.fromkeys(string.ascii_uppercase, UPPER),
    **dict.fromkeys(string.digits, DIGIT),
    **dict.fromkeys(string.whitespace, SPACE),
    **dict.fromkeys(".?", STOP),
    **dict.fromkeys(",;:'\"()-", PUNCTUATION),
}
BYTE_CLASSES = bytes(
    _ASCII_CHAR_CLASSES.get(chr(byte), SYMBOL) if byte < 0x80 else NON_ASCII
    for byte in range(256)
)


def count_repeated_ngrams(words: Sequence[bytes]) -> int:
    """Count the word 4-grams that duplicate an earlier one."""
    return max(0, len(words) - 3) - len(
        set(zip(words, words[1:], words[2:], words[3:]))
    )


class TextStats:
    """Statistics used by the labelling functions, computed once over a whole UTF-8 text.

    ``length`` is in words. Long unbroken runs of Latin letters, as in encoded data, count as multiple words.
    """

    def __init__(self, text: bytes):
        self.whole, self.words = text, text.split()
        self.word_counts = Counter(self.words)
        self.kinds = np.bincount(
            np.frombuffer(text.translate(BYTE_CLASSES), np.uint8), minlength=8
        ).tolist()
        self.length = max(
            len(self.words),
            (self.kinds[LOWER] + self.kinds[UPPER]) // _MAX_WORD_LETTERS,
        )

    def per_word(self, count: int) -> float:
        return count / len(self.words)

    def is_latin(self) -> bool:
        return self.kinds[NON_ASCII] < self.kinds[LOWER] + self.kinds[UPPER]


@dataclass(frozen=True)
class LabellingFunction:
    """Votes ``GOOD`` if ``measure`` is at or beyond the ``good`` threshold, and ``BAD`` if at or beyond ``bad``.

    It abstains between the thresholds, when the measure is None, and on texts of fewer than ``min_words`` words.
    """

    measure: Callable[[TextStats], float | None]
    good: float
    bad: float
    min_words: int = 15

    def vote(self, text: TextStats) -> int:
        value = self.measure(text) if text.length >= max(1, self.min_words) else None
        if value is None:
            return ABSTAIN
        scaled_value = (value - self.good) / (self.bad - self.good)
        return GOOD if scaled_value <= 0 else BAD if scaled_value >= 1 else ABSTAIN


def symbols_per_word(text: TextStats) -> float:
    return text.per_word(text.kinds[SYMBOL])


def capital_share(text: TextStats) -> float | None:
    return (
        text.kinds[UPPER] / (text.kinds[UPPER] + text.kinds[LOWER])
        if text.is_latin()
        else None
    )


def letter_share(text: TextStats) -> float:
    return (text.kinds[LOWER] + text.kinds[UPPER] + text.kinds[NON_ASCII]) / (
        sum(text.kinds) - text.kinds[SPACE]
    )


def plain_word_share(text: TextStats) -> float | None:
    """Return the fraction of lowercase words, as opposed to words with capitals, numbers and standalone symbols."""
    return (
        text.per_word(sum(map(bytes.islower, text.words))) if text.is_latin() else None
    )


def function_word_share(text: TextStats) -> float | None:
    n_function_words = sum(
        text.word_counts[word] for word in FUNCTION_WORDS if word in text.word_counts
    )
    return text.per_word(n_function_words) if text.is_latin() else None


def top_word_share(text: TextStats) -> float:
    return text.per_word(max(text.word_counts.values()))


def stutter_share(text: TextStats) -> float:
    """Return the fraction of words that repeat the previous word."""
    return text.per_word(sum(map(eq, text.words, text.words[1:])))


def echo_share(text: TextStats) -> float:
    """Return the fraction of words that repeat the word two positions earlier, as list separators do."""
    return text.per_word(sum(map(eq, text.words, text.words[2:])))


def vocabulary_richness(text: TextStats) -> float:
    """Return Herdan's C, which unlike the type-token ratio is nearly independent of text length."""
    return math.log(len(text.word_counts) + 1) / math.log(len(text.words) + 1)


def repeated_phrase_share(text: TextStats) -> float:
    return text.per_word(count_repeated_ngrams(text.words))


def repeated_line_share(text: TextStats) -> float | None:
    """Return the fraction of bytes in lines and sentences that duplicate an earlier one."""
    lines = text.whole.replace(b". ", b".\n").splitlines()
    return (
        1 - sum(map(len, set(lines))) / sum(map(len, lines)) if len(lines) > 2 else None
    )


def vowel_share(text: TextStats) -> float | None:
    """Return the fraction of letters that are vowels. Non-ASCII bytes are treated as two-byte accented vowels."""
    n_accented = text.kinds[NON_ASCII] / 2
    n_ascii_vowels = len(text.whole) - len(text.whole.translate(None, VOWELS))
    return (
        (n_ascii_vowels + n_accented)
        / (text.kinds[LOWER] + text.kinds[UPPER] + n_accented)
        if text.is_latin()
        else None
    )


def stops_per_word(text: TextStats) -> float | None:
    return text.kinds[STOP] / text.length if text.is_latin() else None


LABELLING_FUNCTIONS = (
    LabellingFunction(symbols_per_word, good=0.1, bad=0.25),
    LabellingFunction(capital_share, good=0.15, bad=0.4),
    LabellingFunction(letter_share, good=0.9, bad=0.8),
    LabellingFunction(plain_word_share, good=0.7, bad=0.55),
    LabellingFunction(function_word_share, good=0.15, bad=0.06),
    LabellingFunction(top_word_share, good=0.15, bad=0.25),
    LabellingFunction(stutter_share, good=0.1, bad=0.3),
    LabellingFunction(echo_share, good=0.1, bad=0.25),
    LabellingFunction(vocabulary_richness, good=0.85, bad=0.75),
    LabellingFunction(repeated_phrase_share, good=0.2, bad=0.7),
    LabellingFunction(repeated_line_share, good=0.2, bad=0.7),
    LabellingFunction(vowel_share, good=0.3, bad=0.15),
    LabellingFunction(stops_per_word, good=0.03, bad=0.002, min_words=60),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each labelling function's accuracy on good and bad texts."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iter: int = 200
    ) -> "LabelModel":
        """Fit by expectation-maximisation (Dawid and Skene, 1979) on the distinct rows of votes and their counts.

        Pseudo-counts and lower bounds on the accuracies prevent the two classes from swapping or collapsing,
        even if the corpus is tiny or contains only one class.
        """
        good_votes = (votes == GOOD) * counts[:, None]
        bad_votes = (votes == BAD) * counts[:, None]
        prior = model = cls(
            0.8, np.full(votes.shape[1], 0.95), np.full(votes.shape[1], 0.5)
        )
        for _ in range(max_iter):
            p_good = model.posterior(votes)
            p_bad = 1 - p_good
            model = cls(
                _smoothed_rate(p_good @ counts, counts.sum(), prior.good_share),
                np.clip(
                    _smoothed_rate(
                        p_good @ good_votes,
                        p_good @ (good_votes + bad_votes),
                        prior.right_on_good,
                    ),
                    0.9,
                    0.999,
                ),
                np.clip(
                    _smoothed_rate(
                        p_bad @ bad_votes,
                        p_bad @ (good_votes + bad_votes),
                        prior.right_on_bad,
                    ),
                    0.2,
                    0.9,
                ),
            )
            if np.allclose(model.posterior(votes), p_good, rtol=0, atol=1e-7):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes. Abstentions contribute no evidence."""
        good_vote_weight = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_vote_weight = np.log((1 - self.right_on_good) / self.right_on_bad)
        prior_log_odds = math.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weight
            + (votes == BAD) @ bad_vote_weight
        )


def _smoothed_rate(
    successes: np.ndarray,
    trials: np.ndarray,
    prior_rate: np.ndarray,
    pseudo_count: int = 10,
) -> np.ndarray:
    return (successes + pseudo_count * prior_rate) / (trials + pseudo_count)
