"""Checks for whether a window of a document leaks a benchmark item."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class LeakCriteria:
    """Leak detection thresholds. Coverage is the fraction of an item's words that appear in order in a window.

    A window of up to twice the item's length is a leak if it reaches ``min_coverage``; if it reaches
    ``answer_coverage`` with the item's answer nearby, which catches looser paraphrases; or if it contains
    ``excerpt_words`` consecutive words of the item. An item with no answer is treated as a completion task, with its
    last ``closing_words`` words as the answer. Items shorter than ``min_words`` are skipped because they cannot be
    distinguished from ordinary prose.
    """

    min_cosine: float = 0.25
    min_coverage: float = 0.7
    answer_coverage: float = 0.45
    excerpt_words: int = 13
    closing_words: int = 5
    min_words: int = 6


class LeakMatch(NamedTuple):
    """The item's coverage, the check that matched, and the approximate word offset of the match in the window."""

    coverage: float
    evidence: str
    word: int


def check_window(
    window: list[int], item: list[int], answer: list[int], criteria: LeakCriteria
) -> LeakMatch | None:
    """Compare a window of words with an item and its answer. Return None if the window does not leak the item."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    min_lcs_length = min(
        criteria.excerpt_words,
        min(criteria.answer_coverage, criteria.min_coverage) * len(item),
    )
    if lcs_length(window, position_masks, len(item)) < min_lcs_length:
        return None
    offsets = range(0, max(len(window) - len(item), 0) + 1, max(len(item) // 4, 1))
    best_length, best_offset = max(
        (
            lcs_length(
                window[offset : offset + 2 * len(item)], position_masks, len(item)
            ),
            offset,
        )
        for offset in offsets
    )
    coverage = best_length / len(item)
    if coverage >= criteria.min_coverage:
        return LeakMatch(coverage, "subsequence", best_offset)
    if not answer and len(item) >= 3 * criteria.closing_words:
        answer = item[-criteria.closing_words :]
    if (
        answer
        and coverage >= criteria.answer_coverage
        and tuple(answer) in _word_ngrams(window, len(answer))
    ):
        return LeakMatch(coverage, "answer", best_offset)
    if _word_ngrams(item, criteria.excerpt_words) & _word_ngrams(
        window, criteria.excerpt_words
    ):
        return LeakMatch(coverage, "excerpt", best_offset)
    return None


def lcs_length(
    words: list[int], position_masks: dict[int, int], item_length: int
) -> int:
    """Return the length of the longest common subsequence of ``words`` and an item of ``item_length`` words.

    ``position_masks`` maps each word to a bitmask of its positions in the item. One integer holds a whole row of the
    dynamic programming table (Hyyrö, "Bit-Parallel LCS-length Computation Revisited", 2004).
    """
    unmatched = full_mask = (1 << item_length) - 1
    for mask in filter(None, map(position_masks.get, words)):
        matches = unmatched & mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return item_length - unmatched.bit_count()


def _word_ngrams(words: list[int], n: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[start:] for start in range(n))))
