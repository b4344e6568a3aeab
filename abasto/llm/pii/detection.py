"""PII detection over full texts: decode overlapping windows, then reconcile the spans per text."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from abasto.llm.arrays import to_python_strings
from abasto.llm.batches import add_batch_columns, sanitize_utf8
from abasto.llm.pii.network import OUTSIDE, Tagger, encode_character_classes
from abasto.llm.pii.patterns import KINDS, Span, sort_spans, find_pattern_spans

WINDOW = 384
OVERLAP = 48

_WINDOWS_PER_BATCH = 1024
# A span can be on the Viterbi path due to transition scores alone, and still needs a positive score.
_MIN_EVIDENCE = 0.01
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


class CandidateSpan(NamedTuple):
    """A span predicted in one window, with its total emission score as ``evidence``."""

    kind: str
    start: int
    end: int
    evidence: float


def find_personal_data(
    docs: DataFrame, tagger: Tagger, column: str = "text"
) -> DataFrame:
    """Add ``pattern_spans`` (regex matches) and ``spans`` (those plus the tagger's predictions).

    Each span has a ``kind`` and code-point offsets ``start`` and ``end``, and spans are sorted by
    position. Texts are never truncated, and a predicted span is dropped only in favor of an
    overlapping one (see :func:`reconcile`). A null or empty text has no spans.
    """

    def detect_batch(texts: pa.Array) -> tuple[list, list]:
        texts = to_python_strings(texts)
        pattern_spans = [find_pattern_spans(text) for text in texts]
        return pattern_spans, list(
            map(reconcile, texts, propose_spans(texts, tagger), pattern_spans)
        )

    return add_batch_columns(
        docs,
        sanitize_utf8(column),
        detect_batch,
        f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}",
    )


def redact(df: DataFrame, column: str = "text") -> DataFrame:
    """Replace each span in ``spans`` with a placeholder such as ``<EMAIL>``, preserving nulls."""

    def mask_spans(text: str | None, spans: Sequence[Span]) -> str | None:
        parts, cursor = [], 0
        for kind, start, end in spans or ():
            parts += (
                [text[cursor:start], f"<{kind.upper()}>"] if start >= cursor else []
            )
            cursor = max(cursor, end)
        return text and "".join(parts) + text[cursor:]

    mask_udf = udf(mask_spans, "string", useArrow=True)
    return df.withColumn(column, mask_udf(sanitize_utf8(column), "spans"))


def propose_spans(
    texts: Sequence[str], tagger: Tagger, window: int = WINDOW, overlap: int = OVERLAP
) -> list[list[CandidateSpan]]:
    """Run the tagger over sliding windows and return the candidate spans for each text.

    A window has little context at its edges, so a span whose midpoint lies in the outer half of an
    overlap is deferred to the adjacent window, which contains the whole span.
    """
    # Prepend a newline, as in training, so the first word is not read as a truncated span's tail.
    texts = [f"\n{text}" for text in texts]
    windows = (
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(0, max(len(text) - overlap, 1), window - overlap)
    )
    candidates: list[list[CandidateSpan]] = [[] for _ in texts]
    while batch := list(islice(windows, _WINDOWS_PER_BATCH)):
        window_texts = [texts[row][offset : offset + window] for row, offset in batch]
        tagged_windows, tags, evidence = tagger.decode(
            encode_character_classes(window_texts, window)
        )
        for index, window_tags, window_evidence in zip(
            tagged_windows, tags.T, evidence.T
        ):
            row, offset = batch[index]
            low = overlap // 2 if offset else 0
            high = (
                window - overlap // 2 if offset + window < len(texts[row]) else window
            )
            for kind, start, end in _tags_to_spans(
                window_tags[: len(window_texts[index])]
            ):
                if 2 * low <= start + end <= 2 * high:
                    score = max(float(window_evidence[start:end].sum()), _MIN_EVIDENCE)
                    text_start = max(offset + start - 1, 0)
                    text_end = offset + end - 1
                    candidates[row] += (
                        [CandidateSpan(kind, text_start, text_end, score)]
                        if text_end
                        else []
                    )
    return candidates


def reconcile(
    text: str, candidates: Sequence[CandidateSpan], certain: list[Span]
) -> list[Span]:
    """Combine the ``certain`` spans with the highest-scoring non-overlapping candidates.

    Overlapping candidates of the same kind are merged, and those that overlap a ``certain`` span
    are dropped. From the rest, the non-overlapping subset with the highest total evidence is
    selected. Ties are broken by earliest end, then alphabetically by kind.
    """
    if not candidates:
        return certain
    merged: list[CandidateSpan] = []
    for candidate in sorted(candidates):
        if (
            merged
            and merged[-1].kind == candidate.kind
            and candidate.start < merged[-1].end
        ):
            kind, start, end, evidence = merged.pop()
            candidate = CandidateSpan(
                kind, start, max(end, candidate.end), max(evidence, candidate.evidence)
            )
        merged.append(candidate)
    is_covered = np.zeros(len(text), bool)
    for _, start, end in certain:
        is_covered[start:end] = True
    eligible = [span for span in merged if not is_covered[span.start : span.end].any()]
    return sort_spans([*certain, *_select_non_overlapping_spans(eligible)])


def _tags_to_spans(tags: np.ndarray) -> Iterator[Span]:
    boundaries = np.flatnonzero(
        np.diff(tags != OUTSIDE, prepend=False, append=False)
    ).tolist()
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        yield Span(KINDS[(tags[start] - 1) % len(KINDS)], start, end)


def _select_non_overlapping_spans(
    candidates: Sequence[CandidateSpan],
) -> Iterator[Span]:
    """Select the spans that maximize total evidence, using weighted interval scheduling."""
    sorted_by_end = sorted(candidates, key=lambda candidate: candidate.end)
    ends = [candidate.end for candidate in sorted_by_end]
    best = [0.0]
    for candidate in sorted_by_end:
        best.append(
            max(
                best[-1], best[bisect_right(ends, candidate.start)] + candidate.evidence
            )
        )
    remaining = len(sorted_by_end)
    while remaining:
        if best[remaining] > best[remaining - 1]:
            kind, start, end, _ = sorted_by_end[remaining - 1]
            yield Span(kind, start, end)
            remaining = bisect_right(ends, start)
        else:
            remaining -= 1
