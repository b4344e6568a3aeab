"""Fuzzy matching of names by longest common subsequence (LCS) similarity.

Two names match if ``200 * lcs_length / (len(a) + len(b))`` exceeds the threshold. The returned
edges form the same connected components as the full set of matching pairs, but are far fewer: a
thousand variants of one name need about a thousand edges rather than half a million.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations, groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from abasto.functions.similarity import lcs_similarity
from abasto.operators.components import DisjointSets
from abasto.operators.lookups import lookup_join
from abasto.operators.python_rows import map_rows
from abasto.operators.tiles import TILE_SIZE, partition_into_tiles
from abasto.session import repartition_across_cores

# Names up to this length have at most a few hundred subsequences long enough to produce a match.
_SHORT_NAME_LENGTH = 12

# A task resets its union-find state after this many names, which only adds redundant edges.
_MAX_CACHED_NAMES = 500_000


def link_similar_spellings(
    df: DataFrame, column: str, threshold: int = 80, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` between similar values of ``column``, which must be distinct."""
    if not 50 <= threshold < 100 or threshold != int(threshold):
        raise ValueError("threshold must be a whole number from 50 to 99")
    names = df.selectExpr(f"{column} AS name").filter("name <> ''")
    return _link_short_names(names, int(threshold)).union(
        _link_long_names(names, int(threshold), tile_size)
    )


def _link_short_names(names: DataFrame, threshold: int) -> DataFrame:
    """Match short names by joining on common subsequences, without pairwise comparison.

    If two names match on a subsequence, both also match the shortest name that contains it.
    """

    def generate_subsequences(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (name,) in rows:
            for length in range(
                threshold * len(name) // (200 - threshold) + 1, len(name) + 1
            ):
                yield from (
                    ("".join(chars), name) for chars in set(combinations(name, length))
                )

    short_names = repartition_across_cores(
        names.filter(f"length(name) <= {_SHORT_NAME_LENGTH}"), "name"
    )
    subsequences = map_rows(
        short_names, generate_subsequences, "common string, a string"
    )
    representatives = subsequences.groupBy("common").agg(
        expr("min_by(a, struct(length(a), a)) AS b")
    )
    # Force a sort-merge join: Spark's size estimate misses the expansion and could cause a broadcast.
    joined = lookup_join(subsequences, representatives.hint("merge"), "common")
    is_match = f"200 * length(common) > {threshold} * (length(a) + length(b))"
    return joined.filter(f"a <> b AND {is_match}").select("a", "b")


def piece_keys(name: str, threshold: int) -> set[str]:
    """Return the segment blocking keys for a long name.

    Every matching name of equal or shorter length has one of these in its :func:`substring_keys`.
    The name is split into more segments than the maximum number of edits, so some segment ``n`` is
    unchanged and preceded by ``n`` edits (Li et al., 2011), which also bounds how far it can shift.
    Each key combines the segment with bands for the candidate's length and the position within it.
    """
    width = _max_ngram_width(threshold)
    length = len(name)
    keys = set()
    min_length = threshold * length // (200 - threshold) + 1
    while min_length <= length:
        band_width = _band_width(min_length)
        max_length = min(length, min_length // band_width * band_width + band_width - 1)
        max_edits = ((100 - threshold) * (length + max_length) - 1) // 100
        max_insertions = (max_edits - (length - max_length)) // 2
        max_deletions = length - threshold * (length + min_length) // 200 - 1
        for n in range(max_edits + 1):
            start, remaining_edits = n * width, max_edits - n
            min_start = start - min(
                n, max_deletions, length - min_length + remaining_edits
            )
            max_start = start + min(
                n, max_insertions, remaining_edits - (length - max_length)
            )
            position_bands = range(min_start // band_width, max_start // band_width + 1)
            keys.update(
                _blocking_key(
                    name[start : start + width], min_length, band * band_width
                )
                for band in position_bands
            )
        min_length = max_length + 1
    return keys


def substring_keys(name: str, threshold: int) -> set[str]:
    """Return the n-gram blocking keys of a name, to be joined with :func:`piece_keys`."""
    width = _max_ngram_width(threshold)
    return {
        _blocking_key(name[start : start + width], len(name), start)
        for start in range(len(name) - width + 1)
    }


def _blocking_key(ngram: str, length: int, position: int) -> str:
    band_width = _band_width(length)
    return f"{length // band_width * band_width}/{position // band_width}/{ngram}"


def _band_width(length: int) -> int:
    """Return a power of two between a sixteenth and an eighth of ``length``, and at least 1."""
    return 1 << max(length.bit_length() - 4, 0)


def _max_ngram_width(threshold: int) -> int:
    """Return the largest segment width valid for all long names; rounding has a period of 50."""
    lengths = range(_SHORT_NAME_LENGTH + 1, _SHORT_NAME_LENGTH + 51)
    return min(
        length // math.ceil(length * (100 - threshold) / 50) for length in lengths
    )


def _link_long_names(names: DataFrame, threshold: int, tile_size: int) -> DataFrame:
    """Compare names that share a blocking key in tiles, emitting only edges that merge clusters."""

    def explode_keys(
        condition: str, key_func: Callable[[str, int], set[str]]
    ) -> DataFrame:
        def generate_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (key, name) for (name,) in rows for key in key_func(name, threshold)
            )

        return map_rows(
            repartition_across_cores(names.filter(condition), "name"),
            generate_keys,
            "piece string, name string",
        )

    def link_tiles(rows: Iterator[tuple]) -> Iterator[tuple]:
        linker = _TileLinker(threshold)
        for _, tile in groupby(rows, key=lambda row: row[:2]):
            names_by_side = {True: [], False: []}
            for _, _, is_left, name in tile:
                names_by_side[is_left].append(name)
            if len(linker) > _MAX_CACHED_NAMES:
                linker = _TileLinker(threshold)
            yield from linker.links(names_by_side[True], names_by_side[False])

    length_filter = (
        f"length(name) * {200 - threshold} > {threshold * (_SHORT_NAME_LENGTH + 1)}"
    )
    long_name_keys = explode_keys(f"length(name) > {_SHORT_NAME_LENGTH}", piece_keys)
    tiles = partition_into_tiles(
        long_name_keys, explode_keys(length_filter, substring_keys), "piece", tile_size
    )
    # The emitted edges depend on row order, so use a total ordering to keep retries deterministic.
    sort_cols = ["piece", "tile", "is_left", "name"]
    return map_rows(
        tiles.select(sort_cols).sortWithinPartitions(sort_cols),
        link_tiles,
        "a string, b string",
    )


class _TileLinker:
    """Compares the names in one task's tiles, skipping pairs that are already connected."""

    def __init__(self, threshold: int) -> None:
        self.threshold = threshold
        self._numbers: dict[str, int] = {}
        self._connected = DisjointSets()

    def __len__(self) -> int:
        return len(self._numbers)

    def links(
        self, long_names: list[str], candidates: list[str]
    ) -> Iterator[tuple[str, str]]:
        if not candidates:
            return
        lengths = np.array([len(name) for name in candidates])
        histograms = np.array([_letter_histogram(name) for name in candidates])
        clusters = np.array([self._cluster(name) for name in candidates])
        for a in long_names:
            # Each edit changes one bin by one, so this lower bound cheaply prunes most pairs.
            min_edits = np.abs(histograms - _letter_histogram(a)).sum(axis=1)
            may_match = (lengths <= len(a)) & (
                100 * min_edits < (100 - self.threshold) * (lengths + len(a))
            )
            for index in np.flatnonzero(
                may_match & (clusters != self._cluster(a))
            ).tolist():
                b = candidates[index]
                roots = self._cluster(a), self._cluster(b)
                if roots[0] != roots[1] and lcs_similarity(a, b) > self.threshold:
                    self._connected.union(*roots)
                    yield a, b
                clusters[index] = self._cluster(b)

    def _cluster(self, name: str) -> int:
        return self._connected.find(self._numbers.setdefault(name, len(self._numbers)))


def _letter_histogram(name: str) -> np.ndarray:
    code_points = np.frombuffer(name.encode("utf-32-le"), np.int32)
    return np.bincount(code_points % 32, minlength=32).astype(np.int32)
