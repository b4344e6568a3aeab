"""Vectorized pairwise source divergences, computed from contingency tables of count levels.

A term's share in a source depends only on its count there. The divergence of two sources therefore
depends only on their contingency table: how many terms have count ``c`` in one and ``d`` in the
other. Given a one-hot matrix with a row per term and a column per (source, count) level, its Gram
matrix holds the tables of all pairs. The divergence is then evaluated once per nonzero cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SHARE_SCALE = 1_000_000_000
SMOOTHING = 2

# Together these limit each matrix product to a few MB. Its entries are at most BLOCK_TERMS, far
# below 2**24, so float32 arithmetic is exact.
BLOCK_TERMS = 1 << 11
BLOCK_LEVELS = 1 << 10


class CountPanel(NamedTuple):
    """A term-by-source count matrix and each source's smoothed total."""

    counts: np.ndarray
    totals: np.ndarray


class CountLevels(NamedTuple):
    """The distinct (source, count) levels in a block, and the level index of each cell."""

    sources: np.ndarray
    counts: np.ndarray
    of_cells: np.ndarray

    def one_hot(self) -> np.ndarray:
        """Return a term-by-level indicator matrix marking each term's level in each source."""
        indicators = np.zeros((len(self.of_cells), len(self.counts)), np.float32)
        np.put_along_axis(indicators, self.of_cells, 1, axis=1)
        return indicators


def pairwise_divergences(
    left: CountPanel, right: CountPanel, n_terms: int
) -> np.ndarray:
    """Compute the divergence over ``n_terms`` terms for each pair of left and right sources.

    Terms missing from the panels have a count of 0 in both sources. The result is linear in
    ``n_terms``, which may therefore be less than the number of rows: one block can pass the full
    vocabulary size while the others pass 0.
    """
    zero_count_shares = [
        shares(np.zeros_like(panel.totals), panel.totals) for panel in (left, right)
    ]
    divergences = (n_terms - len(left.counts)) * term_divergence(
        zero_count_shares[0][:, None], zero_count_shares[1]
    )
    for left_levels, right_levels in _iter_level_blocks(left.counts, right.counts):
        tables = joint_tables(left_levels, right_levels)
        rows, columns = np.nonzero(tables)
        p = shares(left_levels.counts, left.totals[left_levels.sources])
        q = shares(right_levels.counts, right.totals[right_levels.sources])
        contributions = tables[rows, columns].astype(np.int64) * term_divergence(
            p[rows], q[columns]
        )
        np.add.at(
            divergences,
            (left_levels.sources[rows], right_levels.sources[columns]),
            contributions,
        )
    return divergences


def encode_count_levels(counts: np.ndarray) -> CountLevels:
    """Dictionary-encode the distinct (source, count) pairs of a count matrix."""
    n_sources = counts.shape[1]
    keys, level_ids = np.unique(
        counts * n_sources + np.arange(n_sources), return_inverse=True
    )
    return CountLevels(
        keys % n_sources, keys // n_sources, level_ids.reshape(counts.shape)
    )


def joint_tables(ours: CountLevels, theirs: CountLevels) -> np.ndarray:
    """Compute contingency tables: for each pair of levels, the number of terms that have both."""
    indicators = ours.one_hot()
    return indicators.T @ (indicators if theirs is ours else theirs.one_hot())


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute smoothed shares in parts per billion, with a minimum of 1.

    Uses Python integers because the intermediate products can overflow 64 bits.
    """
    scaled = (counts.astype(object) + SMOOTHING) * SHARE_SCALE
    return 1 + (scaled // np.maximum(totals, SMOOTHING).astype(object)).astype(np.int64)


def term_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return a term's contribution to the triangular discrimination of two sources, floored."""
    return (p - q) ** 2 // (p + q)


def _iter_level_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[CountLevels, CountLevels]]:
    """Yield the left and right count levels for each block of terms.

    Terms are sorted by frequency to keep the number of levels per block small.
    """
    pending = [np.argsort(left.sum(axis=1) + right.sum(axis=1))]
    while pending:
        terms = pending.pop()
        if len(terms) <= BLOCK_TERMS:
            left_levels = encode_count_levels(left[terms])
            right_levels = (
                left_levels if right is left else encode_count_levels(right[terms])
            )
            if (
                max(len(left_levels.counts), len(right_levels.counts)) <= BLOCK_LEVELS
                or len(terms) == 1
            ):
                yield left_levels, right_levels
                continue
        pending += np.array_split(terms, 2)
