"""Keys and functional dependencies that nearly hold, by level-wise search (Huhtala et al., 1999).

"The order number fixes the supplier" nearly holds if few rows must go to make it true. Those rows
are its exceptions, and usually errors. A key is the special case of fixing the row itself.

Column sets are tried by size, and each only for what none of its subsets already fixes. All
candidates of one size are counted together. Exceptions among some rows are exceptions among all, so
most candidates are refuted by what each task sees on its own, and only the rest are shuffled.
Values travel as 64-bit hashes, and a value that most rows have costs no more than any other.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, get, inline, lit, struct

from abasto.functions.sqltext import literal, quoted
from abasto.operators.lookups import lookup_join, union_all
from abasto.session import materialize

# Exceptions add up over groups. So one slice of the groups is counted first, and a candidate that
# has too many there is refuted without the rest being shuffled.
_NUM_SLICES = 8
_WHOLE_ROW = -1

# A task looks for exceptions among this many of its rows at a time.
CHUNK_ROWS = 1 << 18
# A group with one row in this many of some chunk is large there; a chunk has few such groups.
_LARGE_SHARE = 512
# A group that is known to have fewer rows than this is never worth sharing out among tasks.
CROWDED_ROWS = 1 << 12


class Dependency(NamedTuple):
    """The ``determinant`` fixes the column ``dependent``, or is a key if that is None.

    ``n_tested`` rows repeat another's determinant, and so could have been exceptions. Where they
    are few, the dependency may hold by mere chance.
    """

    determinant: list[str]
    dependent: str | None
    n_rows: int
    n_tested: int
    n_exceptions: int


class _Candidate(NamedTuple):
    column_bits: int
    dependent: int

    def as_key(self) -> _Candidate:
        return _Candidate(self.column_bits, _WHOLE_ROW)


def near_dependencies(
    rows: DataFrame, columns: Sequence[str], max_share: float = 0.02, max_size: int = 3
) -> list[Dependency]:
    """The minimal keys and dependencies of ``columns`` with at most ``max_share`` exceptions.

    Determinants have up to ``max_size`` columns; an empty one marks a nearly constant column. A key
    fixes everything, which is not listed again. Null is a value like any other, a repeated row is
    an exception to every key, and an empty table has no dependencies. The result is bounded by the
    number of columns, and the work grows with their combinations.
    """
    if not 0 < len(columns) < 64 or not 0 <= max_share < 1:
        raise ValueError("Expected 1 to 63 columns, and a max_share from 0 to below 1")
    # Each column has a seed of its own, so the XOR of a row's hashes can name its group.
    numbered = enumerate(map(quoted, columns))
    hashes = ", ".join(f"xxhash64({n}, {name} IS NULL, {name})" for n, name in numbered)
    hashed = materialize(rows.selectExpr(f"array({hashes}) AS hashes"), "hashes")
    n_rows = hashed.count()
    allowed = math.floor(Fraction(str(max_share)) * n_rows)

    holding: list[_Candidate] = []
    exceptions: Counter[_Candidate] = Counter()
    for size in range(max_size + 1 if n_rows else 0):
        candidates = _candidates(len(columns), size, holding)
        if not candidates:
            break
        crowded_rows = max(CROWDED_ROWS, n_rows // _LARGE_SHARE)
        at_least, crowded = _compute_partition_stats(
            hashed, len(columns), candidates, crowded_rows
        )
        candidates = [own for own in candidates if at_least[own] <= allowed]
        for in_slice in ("= 0", "> 0") if size else (">= 0",):
            exceptions += _count_exceptions(
                hashed, len(columns), candidates, in_slice, crowded
            )
            candidates = [own for own in candidates if exceptions[own] <= allowed]
        holding += (
            c for c in candidates if c == c.as_key() or exceptions[c.as_key()] > allowed
        )
    return [
        Dependency(
            [name for bit, name in enumerate(columns) if own.column_bits >> bit & 1],
            None if own == own.as_key() else columns[own.dependent],
            n_rows,
            exceptions[own.as_key()],
            exceptions[own],
        )
        for own in holding
    ]


def find_violations(
    rows: DataFrame, dependencies: Sequence[Dependency], row_id: str
) -> DataFrame:
    """For each dependency but keys, the rows where the value ``found`` is not the ``usual`` one.

    Both are given as text. Of equally common values the first is the usual one, with null last.
    """

    def as_text(names: Sequence[str]) -> Column:
        return array(*(col(quoted(name)).cast("string") for name in names))

    # Rows carry only a rule's number through the shuffles.
    rules = [
        (given, dependent)
        for given, dependent, *_ in dependencies
        if dependent is not None
    ]
    statements = (
        struct(lit(number), as_text(given), as_text([dependent])[0])
        for number, (given, dependent) in enumerate(rules)
    )
    fields = "rule int, given array<string>, found string"
    stated = rows.select(
        row_id, inline(array(*statements).cast(f"array<struct<{fields}>>"))
    )
    commonest = "min(struct(-n, found IS NULL, found)).found"
    usual = (
        stated.groupBy("rule", "given", "found")
        .agg(expr("count(*) AS n"))
        .groupBy("rule", "given")
        .agg(expr(f"{commonest} AS usual"), expr("count(*) AS n"))
        .filter("n > 1")
    )
    # Few groups disagree. Stored, they are known to be few, and rows need not move to meet them.
    compared = lookup_join(stated, materialize(usual, "usual-values"), "rule", "given")
    determinants = lit([list(given) for given, _ in rules]).cast("array<array<string>>")
    dependents = lit([dependent for _, dependent in rules]).cast("array<string>")
    return compared.filter("n IS NOT NULL AND NOT found <=> usual").select(
        row_id,
        get(determinants, "rule").alias("determinant"),
        get(dependents, "rule").alias("dependent"),
        "found",
        "usual",
    )


def _candidates(
    n_columns: int, size: int, holding: Collection[_Candidate]
) -> list[_Candidate]:
    """What sets of ``size`` columns might fix that none of their subsets does."""
    candidates = []
    for members in combinations(range(n_columns), size):
        bits = sum(1 << member for member in members)
        fixed = {own.dependent for own in holding if own.column_bits & ~bits == 0}
        if _WHOLE_ROW not in fixed:
            dependents = {_WHOLE_ROW, *range(n_columns)} - fixed - set(members)
            candidates += (
                _Candidate(bits, dependent) for dependent in sorted(dependents)
            )
    return candidates


def _group_dependents_by_determinant(
    candidates: Sequence[_Candidate],
) -> dict[int, list[int]]:
    dependents = defaultdict(list)
    for bits, dependent in candidates:
        dependents[bits].append(dependent)
    return dependents


def _compute_partition_stats(
    hashed: DataFrame,
    n_columns: int,
    candidates: Sequence[_Candidate],
    crowded_rows: int,
) -> tuple[Counter[_Candidate], dict[int, list[int]]]:
    """The fewest exceptions that each candidate can have, and each determinant's crowded groups.

    No row is shuffled. A group is crowded if it has ``crowded_rows`` in chunks where it is large.
    """
    dependents = _group_dependents_by_determinant(candidates)
    chunk_rows = CHUNK_ROWS
    large_share = _LARGE_SHARE
    whole_row = _WHOLE_ROW

    def in_chunk(hashes: np.ndarray) -> Iterator[tuple]:
        size = len(hashes)
        values = [np.unique(column, return_inverse=True)[1] for column in hashes.T]
        for bits, own in dependents.items():
            members = hashes[:, [n for n in range(n_columns) if bits >> n & 1]]
            named = np.bitwise_xor.reduce(members, axis=1)
            names, groups, sizes = np.unique(
                named, return_inverse=True, return_counts=True
            )
            for group in np.flatnonzero(sizes * large_share >= size):
                yield bits, None, int(names[group]), int(sizes[group])
            shared = np.flatnonzero(sizes[groups] > 1)
            offsets = groups[shared] * size
            for dependent in own:
                n_exceptions = size - len(sizes)
                if n_exceptions and dependent != whole_row:
                    pairs, n = np.unique(
                        offsets + values[dependent][shared], return_counts=True
                    )
                    starts = np.flatnonzero(np.diff(pairs // size, prepend=-1))
                    n_exceptions = len(shared) - int(
                        np.maximum.reduceat(n, starts).sum()
                    )
                yield bits, dependent, None, n_exceptions

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            batch[0].flatten().to_numpy().reshape(-1, n_columns) for batch in batches
        )
        for first in arrays:
            chunk = [first]
            while (
                sum(map(len, chunk)) < chunk_rows
                and (more := next(arrays, None)) is not None
            ):
                chunk.append(more)
            found = [
                pa.array(own, pa.int64())
                for own in zip(*in_chunk(np.concatenate(chunk)))
            ]
            yield pa.record_batch(found, ["bits", "dependent", "group", "n"])

    seen = (
        hashed.mapInArrow(in_task, "bits long, dependent long, group long, n long")
        .groupBy("bits", "dependent", "group")
        .agg(expr("sum(n) AS n"))
        .filter(f"group IS NULL OR n >= {crowded_rows}")
    )
    at_least, crowded = Counter(), defaultdict(list)
    for bits, dependent, group, n in seen.collect():
        if group is None:
            at_least[_Candidate(bits, dependent)] = n
        else:
            crowded[bits].append(group)
    return at_least, crowded


def _count_exceptions(
    hashed: DataFrame,
    n_columns: int,
    candidates: Sequence[_Candidate],
    in_slice: str,
    crowded: dict[int, list[int]],
) -> Counter[_Candidate]:
    """Per candidate, the rows beyond the commonest value of each group in some of the slices.

    Each determinant is also counted as a key. A row is shuffled once per determinant, for all its
    dependents. Only crowded groups are counted before they are shuffled, value by value.
    """
    if not candidates:
        return Counter()
    dependents = {
        bits: [dependent for dependent in own if dependent != _WHOLE_ROW] or own
        for bits, own in _group_dependents_by_determinant(candidates).items()
    }
    listed = (
        f"struct({bits}L AS bits, {literal(own)} AS own)"
        for bits, own in dependents.items()
    )
    members = (f"IF(getbit(bits, {n}) = 1, hashes[{n}], 0)" for n in range(n_columns))
    rows = (
        hashed.selectExpr("hashes", f"inline(array({', '.join(listed)}))")
        .withColumn("group", expr(" ^ ".join(members)))
        .filter(f"pmod(group, {_NUM_SLICES}) {in_slice}")
    )
    width = range(max(map(len, dependents.values())))
    rows = rows.selectExpr(
        "bits", "group", *(f"get(hashes, get(own, {n})) AS v{n}" for n in width)
    )
    n_own = " ".join(
        f"WHEN {bits}L THEN {len(own)}" for bits, own in dependents.items()
    )
    values = (
        f"slice(array({', '.join(f'v{n}' for n in width)}), 1, CASE bits {n_own} END)"
    )

    def per_group(rows: DataFrame) -> DataFrame:
        return (
            rows.selectExpr("bits", "group", f"posexplode({values}) AS (place, value)")
            .groupBy("bits", "place", "group", "value")
            .agg(expr("count(*) AS n"))
            .groupBy("bits", "place", "group")
            .agg(expr("sum(n) - max(n) AS n_other"), expr("sum(n) - 1 AS n_repeats"))
        )

    large = ", ".join(
        f"{group}L" for bits in dependents for group in crowded.get(bits, ())
    )
    is_crowded = expr(f"group IN ({large})" if large else "false")
    sides = rows.filter(is_crowded), rows.filter(~is_crowded).repartition(
        "bits", "group"
    )
    counts = (
        union_all(map(per_group, sides))
        .groupBy("bits", "place")
        .sum("n_other", "n_repeats")
    )
    exceptions: Counter[_Candidate] = Counter()
    for bits, place, n_other, n_repeats in counts.collect():
        exceptions[_Candidate(bits, dependents[bits][place])] = n_other
        exceptions[_Candidate(bits, _WHOLE_ROW)] = n_repeats
    return exceptions
