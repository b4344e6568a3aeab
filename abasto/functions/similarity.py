"""Fuzzy matching of manually entered names, scored from 0 to 100. Runs on executors.

Scores are based on the longest common subsequence (LCS), which penalizes transpositions less than
Spark's ``levenshtein``. Each score is a single division of two integers, so equal fractions give
equal floats and rounding error never pushes a score of exactly 80 above 80.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)

# Score weights, in thousandths, that discount token-reordered and partial matches.
_FULL_WEIGHT = 1000
_TOKEN_WEIGHT = 950
_PARTIAL_WEIGHT = 900
_SHORT_PARTIAL_WEIGHT = 600


def name_similarity(a: str, b: str, floor: float = 0.0) -> float:
    """Return the best full-string, token-based or partial similarity, or ``floor`` if higher.

    Names of similar length are compared in full; otherwise the shorter is matched against
    substrings of the longer. A high ``floor`` prunes comparisons that cannot exceed it.
    """
    min_len, max_len = sorted((len(a), len(b)))
    if not min_len:
        return floor
    best = max(floor, lcs_similarity(a, b))
    tokens_a = sorted(_WORD_PATTERN.findall(a))
    tokens_b = sorted(_WORD_PATTERN.findall(b))
    similar_length = 2 * max_len < 3 * min_len
    weight = (
        _FULL_WEIGHT
        if similar_length
        else _PARTIAL_WEIGHT if max_len <= 8 * min_len else _SHORT_PARTIAL_WEIGHT
    )
    if not similar_length:
        best = _partial_similarity(a, b, weight, best)
    if tokens_a == [a] and tokens_b == [b]:
        return best

    weight = weight * _TOKEN_WEIGHT // _FULL_WEIGHT
    shared = sorted(set(tokens_a) & set(tokens_b))
    only_a = sorted(set(tokens_a) - set(shared))
    only_b = sorted(set(tokens_b) - set(shared))
    if similar_length:
        all_a, all_b = shared + only_a, shared + only_b
        pairs = _join_token_pairs(
            (tokens_a, tokens_b), (shared, all_a), (shared, all_b), (all_a, all_b)
        )
        return max([best, *(lcs_similarity(x, y, weight) for x, y in pairs)])
    if shared:
        return max(best, 100 * weight / _FULL_WEIGHT)
    for x, y in _join_token_pairs((tokens_a, tokens_b), (only_a, only_b)):
        best = _partial_similarity(x, y, weight, best)
    return best


def lcs_similarity(a: str, b: str, weight: int = _FULL_WEIGHT) -> float:
    """Return the weighted score ``200 * LCS length / (len(a) + len(b))`` for non-empty strings."""
    return _weighted_score(
        _lcs_length(_char_bitmasks(a), len(a), b), len(a) + len(b), weight
    )


def _partial_similarity(a: str, b: str, weight: int, best: float) -> float:
    for pattern, text in ((a, b), (b, a)):
        pattern_len = len(pattern)
        if pattern_len > len(text):
            continue
        bitmasks = _char_bitmasks(pattern)
        max_lcs_len = _lcs_length(bitmasks, pattern_len, text)
        if _weighted_score(max_lcs_len, pattern_len + max_lcs_len, weight) > best:
            for window in _candidate_windows(text, pattern_len, bitmasks):
                lcs_len = _lcs_length(bitmasks, pattern_len, window)
                best = max(
                    best, _weighted_score(lcs_len, pattern_len + len(window), weight)
                )
    return best


def _candidate_windows(
    text: str, pattern_len: int, bitmasks: dict[str, int]
) -> Iterator[str]:
    """Yield substrings of length ``pattern_len``, plus shorter prefixes and suffixes.

    A window is skipped if its last character (first, for a suffix) is not in the pattern, since
    it cannot score higher than the adjacent window.
    """
    for end, char in enumerate(text, 1):
        if char in bitmasks:
            yield text[max(0, end - pattern_len) : end]
            if len(text) - end + 1 < pattern_len:
                yield text[end - 1 :]


def _lcs_length(bitmasks: dict[str, int], pattern_len: int, text: str) -> int:
    """Compute the LCS length with the bit-parallel algorithm (Hyyrö, 2004)."""
    state = all_bits = (1 << pattern_len) - 1
    for char in text:
        if char in bitmasks:
            matches = state & bitmasks[char]
            state = (state + matches) | (state - matches)
    return pattern_len - (state & all_bits).bit_count()


def _char_bitmasks(text: str) -> dict[str, int]:
    bitmasks: dict[str, int] = {}
    for index, char in enumerate(text):
        bitmasks[char] = bitmasks.get(char, 0) | 1 << index
    return bitmasks


def _join_token_pairs(*pairs: tuple[list[str], list[str]]) -> set[tuple[str, str]]:
    return {(" ".join(x), " ".join(y)) for x, y in pairs if x and y}


def _weighted_score(lcs_len: int, total_len: int, weight: int) -> float:
    return 200 * lcs_len * weight / (total_len * _FULL_WEIGHT)
