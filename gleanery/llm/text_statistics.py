"""Language-agnostic statistics for documents or lines, computed without word lists."""

from __future__ import annotations

import operator
import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

LOWER, UPPER, ACCENT, DIGIT, SPACE, PAUSE, SYMBOL = _CLASSES = range(7)

# Prose punctuation not covered by the Unicode quote, bracket and dash categories.
_PUNCTUATION = ".,;:'\"。，、।"
_CLASS_BY_CATEGORY = {
    **dict.fromkeys(("Ll", "Lm", "Lo"), LOWER),
    **dict.fromkeys(("Lu", "Lt"), UPPER),
    **dict.fromkeys(("Mn", "Mc", "Me"), ACCENT),
    **dict.fromkeys(("Nd", "Nl", "No"), DIGIT),
    **dict.fromkeys(("Zs", "Zl", "Zp"), SPACE),
    **dict.fromkeys(("Pd", "Ps", "Pe", "Pi", "Pf"), PAUSE),
}


class TextStatistics(NamedTuple):
    """One array per statistic, with one value per text. ``*_share`` fields are ratios in [0, 1]."""

    log_words: np.ndarray
    log_word_length: np.ndarray
    letter_share: np.ndarray
    upper_share: np.ndarray
    digit_share: np.ndarray
    pause_share: np.ndarray
    symbol_share: np.ndarray
    repeated_word_share: np.ndarray
    repeated_pair_share: np.ndarray
    stutter_share: np.ndarray


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (_CLASS_BY_CATEGORY.get(name, SYMBOL) for name in categories), np.uint8
    )
    table[to_code_points("\t\n\v\f\r")] = SPACE
    table[to_code_points(_PUNCTUATION)] = PAUSE
    return table


def compute_text_statistics(texts: list[bytes]) -> TextStatistics:
    """Compute statistics for UTF-8 texts. All statistics are 0 for an empty text."""
    counts = _count_char_classes([text.decode(errors="replace") for text in texts]).T
    num_non_space = counts.sum(axis=0) - counts[SPACE]
    num_letters = counts[LOWER] + counts[UPPER] + counts[ACCENT]
    num_words, *repeat_counts = (
        np.array([_count_words(text) for text in texts]).reshape(-1, 4).T
    )
    return TextStatistics(
        np.log1p(num_words),
        np.log1p(_safe_ratio(num_non_space, num_words)),
        _safe_ratio(num_letters, num_non_space),
        _safe_ratio(counts[UPPER], num_letters),
        *(
            _safe_ratio(counts[char_class], num_non_space)
            for char_class in (DIGIT, PAUSE, SYMBOL)
        ),
        *(_safe_ratio(count, num_words) for count in repeat_counts),
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_char_classes(texts: list[str]) -> np.ndarray:
    num_classes = len(_CLASSES)
    bins = np.repeat(
        np.arange(len(texts)) * num_classes, np.fromiter(map(len, texts), np.int64)
    )
    bins += character_classes()[to_code_points("".join(texts))]
    return np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )


def _count_words(text: bytes) -> tuple[int, int, int, int]:
    """Count total words, duplicate words, duplicate bigrams and consecutive duplicate words."""
    words = text.split()
    next_words = words[1:]
    return (
        len(words),
        len(words) - len(set(words)),
        len(next_words) - len(set(zip(words, next_words))),
        sum(map(operator.eq, words, next_words)),
    )
