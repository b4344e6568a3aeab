"""Match passages against license templates using the Dice coefficient of their word bigrams.

A notice is only a small part of a document, so each span of consecutive sentences and lines is
scored separately. Bigrams are compared as multisets. Within a longer sentence, such as a page
footer, only exact matches are accepted: a fuzzy match with arbitrary boundaries could exclude the
license name or version.

The Dice coefficient, ``2 |A & B| / (|A| + |B|)``, can only reach ``t`` if ``|A| / |B|`` is between
``t / (2 - t)`` and its reciprocal. This bound is used for two filters: a template is skipped if the
document has too few of its bigrams, and a passage is only compared with templates of similar size.

A template's best match is accepted only if the passage names the same license and version and is
not negated (see ``wording``).
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from abasto.llm.arrays import lengths_to_offsets
from abasto.llm.batches import add_columns_from_text
from abasto.llm.licenses import wording
from abasto.llm.licenses.templates import TEMPLATES, Template
from abasto.llm.licenses.wording import (
    OPENING_WORDS,
    extract_claims,
    normalize_words,
    extract_opening,
)

_SENTENCE_PATTERN = re.compile(r"\S.*?(?:[.!?](?!\S)|$)", re.MULTILINE)
_EPSILON = 1e-9

# Templates with more bigrams than this can match on their body alone, even if the title is missing.
_NOTICE_BIGRAMS = 400


class LicenseMatch(NamedTuple):
    """A matched passage, with its license, code point offsets and Dice score."""

    license: str
    start: int
    end: int
    dice: float


class NormalizedTemplate:
    """A template preprocessed for matching into normalized words, bigrams and claims."""

    def __init__(self, template: Template) -> None:
        self.license = template.license
        self.words = normalize_words(template.text)
        self.bigrams = Counter(pairwise(self.words))
        self.size = self.bigrams.total()
        self.allowed = extract_claims(extract_opening(template.text, 2 * OPENING_WORDS))
        is_notice = self.size <= _NOTICE_BIGRAMS
        self.required = (
            extract_claims(extract_opening(template.text)) - {"not"}
            if is_notice
            else frozenset()
        )

    def is_stated(self, text: str, start: int, end: int) -> bool:
        """Check that a matched passage names this license and version and is not negated."""
        opening = extract_opening(text[start:end], 2 * OPENING_WORDS)
        return (
            extract_claims(extract_opening(opening)) <= self.allowed
            and self.required <= extract_claims(opening)
            and wording.extract_name_compounds(extract_opening(opening)).issubset(
                self.words
            )
            and not wording.is_negated(text, start)
            and not wording.is_followed_by_version(text, end)
        )


class TemplateIndex:
    """An inverted index from bigrams to templates, with one entry per occurrence."""

    def __init__(self, templates: Sequence[Template], threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self.threshold = threshold - _EPSILON
        self.least_ratio = self.threshold / (2 - self.threshold)
        self.wordings = [
            template for template in map(NormalizedTemplate, templates) if template.size
        ]
        self.least_shared = np.array(
            [self.least_ratio * template.size for template in self.wordings]
        )
        postings = defaultdict(list)
        for template_id, template in enumerate(self.wordings):
            for bigram in template.bigrams.elements():
                postings[bigram].append(template_id)
        self.holders = dict(postings)

    def matches(self, text: str) -> list[LicenseMatch]:
        """Return the passages that declare a license, keeping the best of any that overlap."""
        if not (candidates := self._candidates(text)):
            return []
        passages, fuzzy_matches = _PassageIndex(text), []
        for template in candidates:
            best = _drop_overlapping_matches(
                sorted(passages.fits(template, self.threshold)), len(text)
            )
            fuzzy_matches += [
                entry
                for entry in best
                if template.is_stated(text, entry[1].start, entry[1].end)
            ]
        selected = _drop_overlapping_matches(
            [*sorted(fuzzy_matches), *sorted(_find_exact_matches(text, candidates))],
            len(text),
        )
        return sorted((match for _, match in selected), key=lambda match: match.start)

    def _candidates(self, text: str) -> list[NormalizedTemplate]:
        """Return the templates that share enough bigrams with the text for a passage to match."""
        words = normalize_words(text)
        posting_lists = filter(None, map(self.holders.get, set(pairwise(words))))
        template_ids = np.array(
            [template_id for postings in posting_lists for template_id in postings],
            np.intp,
        )
        shared_counts = np.minimum(
            np.bincount(template_ids, minlength=len(self.wordings)), len(words) - 1
        )
        return [
            self.wordings[template_id]
            for template_id in np.flatnonzero(shared_counts >= self.least_shared)
        ]


class _PassageIndex:
    """The sentence and line spans of a text, with a positional index of its word bigrams."""

    def __init__(self, text: str) -> None:
        tokenized = (
            (sentence, normalize_words(sentence[0]))
            for sentence in _SENTENCE_PATTERN.finditer(text)
        )
        sentences = [(sentence.span(), words) for sentence, words in tokenized if words]
        self.spans = [span for span, _ in sentences]
        word_offsets = lengths_to_offsets([len(words) for _, words in sentences])
        self.lows = word_offsets[:-1]
        self.highs = word_offsets[1:] - 1
        self.places = defaultdict(list)
        for position, bigram in enumerate(
            pairwise(word for _, words in sentences for word in words)
        ):
            self.places[bigram].append(position)

    def fits(
        self, template: NormalizedTemplate, threshold: float
    ) -> Iterator[tuple[int, LicenseMatch]]:
        """Yield ``(rank, match)`` for each span of sentences that reaches the threshold.

        The rank is the number of differing bigrams minus the number shared, so lower is better.
        """
        hits, prior_positions = self._hits(template)
        min_ratio = threshold / (2 - threshold)
        min_ends = self.lows + min_ratio * template.size
        max_ends = self.lows + template.size / min_ratio
        hit_starts = np.searchsorted(hits, self.lows)
        hit_ends = np.searchsorted(hits, max_ends)
        for first in np.flatnonzero(hit_ends - hit_starts >= min_ratio * template.size):
            window = slice(hit_starts[first], hit_ends[first])
            shared_hits = hits[window][prior_positions[window] < self.lows[first]]
            last_indices = np.arange(
                *np.searchsorted(self.highs, [min_ends[first], max_ends[first]])
            )
            shared_counts = np.searchsorted(shared_hits, self.highs[last_indices])
            totals = self.highs[last_indices] - self.lows[first] + template.size
            matching = np.stack([last_indices, shared_counts, totals], axis=1)[
                2 * shared_counts >= threshold * totals
            ]
            for last, n_shared, total in matching.tolist():
                span = self.spans[first][0], self.spans[last][1]
                yield total - 3 * n_shared, LicenseMatch(
                    template.license, *span, 2 * n_shared / total
                )

    def _hits(self, template: NormalizedTemplate) -> np.ndarray:
        """Return the positions of the template's bigrams in the text, and a prior position for each.

        If a bigram occurs ``k`` times in the template, the prior position is that of its ``k``-th
        previous occurrence in the text, or -1. A hit counts as shared only in passages that start
        after that position, which caps the bigram's count at ``k``.
        """
        hits = []
        for bigram in template.bigrams.keys() & self.places.keys():
            hits += zip(
                self.places[bigram],
                [-1] * template.bigrams[bigram] + self.places[bigram],
            )
        return np.array(sorted(hits), np.int64).reshape(-1, 2).T.copy()


def _find_exact_matches(
    text: str, candidates: Sequence[NormalizedTemplate]
) -> Iterator[tuple[int, LicenseMatch]]:
    """Yield ``(rank, match)`` for each word sequence that equals a template and declares its license."""
    by_first_bigram = defaultdict(list)
    for template in candidates:
        by_first_bigram[tuple(template.words[:2])].append(template)
    words, starts, ends = map(list, zip(*wording.words_with_offsets(text)))
    for position, bigram in enumerate(pairwise(words)):
        for template in by_first_bigram.get(bigram, ()):
            if words[position : position + len(template.words)] == template.words:
                span = starts[position], ends[position + template.size]
                if template.is_stated(text, *span):
                    yield -template.size, LicenseMatch(template.license, *span, 1.0)


def _drop_overlapping_matches(
    ranked_matches: Iterable[tuple[int, LicenseMatch]], text_length: int
) -> Iterator[tuple[int, LicenseMatch]]:
    """Greedily select matches in input order, skipping any that overlap one already selected."""
    covered = bytearray(text_length)
    for rank, match in ranked_matches:
        if covered.find(1, match.start, match.end) < 0:
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            yield rank, match


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.85,
    column: str = "text",
) -> DataFrame:
    """Detect licenses in each document and add ``license``, ``dice`` and ``matches`` columns.

    ``matches`` lists all license passages in text order. ``license`` and ``dice`` come from the
    longest match and are null if there is none, as for null or empty text. Negated notices and
    versions without a template do not match. Ties are broken alphabetically by license. Each text
    is scanned in full, in time linear in its length.
    """
    index = TemplateIndex(templates, threshold)

    def scan_text(text: str) -> tuple:
        matches = index.matches(text)
        longest = max(matches, key=lambda match: match.end - match.start, default=None)
        return longest and longest.license, longest and longest.dice, matches

    matches_type = "array<struct<license: string, start: int, end: int, dice: double>>"
    return add_columns_from_text(
        docs, column, scan_text, f"license string, dice double, matches {matches_type}"
    )
