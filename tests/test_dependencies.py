"""Test approximate functional dependency discovery against a brute-force reference."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from abasto.operators import dependencies
from abasto.operators.dependencies import Dependency, find_violations, near_dependencies
from tests.support import create_df, sorted_rows, collect_sorted, get_shuffles

COLUMNS = ["site", "po", "item", "seller", "a.b", "total", "noise"]
SCHEMA = ", ".join(f"`{name}` int" for name in COLUMNS)


def make_rows_with_dependencies() -> list[tuple]:
    """Generate rows with a constant, a composite key, skew, nulls, a sum and ~1% corrupt values."""
    rng, rows = Random(1), []
    for n in range(300):
        po, item = (None, n) if n < 100 else divmod(n, 4)
        seller = po and po % 5
        extra = rng.choice([0, 1, 2, None])
        row = [
            1,
            po,
            item,
            seller,
            extra,
            (seller or 0) + (extra or 0),
            rng.randrange(3),
        ]
        rows.append(tuple(value if rng.random() > 0.01 else 99 for value in row))
    return rows + rows[:3]


def reference_dependencies(rows: list[tuple], max_share: float) -> list[tuple]:
    def count_violations(lhs: tuple, rhs: int | None) -> int:
        groups = defaultdict(Counter)
        for n, row in enumerate(rows):
            groups[tuple(row[i] for i in lhs)][n if rhs is None else row[rhs]] += 1
        return len(rows) - sum(max(values.values()) for values in groups.values())

    def holds(lhs: tuple, rhs: int | None) -> bool:
        return count_violations(lhs, rhs) <= max_share * len(rows)

    results, indices = [], range(len(COLUMNS))
    for lhs in (subset for size in range(4) for subset in combinations(indices, size)):
        subsets = list(combinations(lhs, len(lhs) - 1)) if lhs else []
        for rhs in [None] if holds(lhs, None) else set(indices) - set(lhs):
            if holds(lhs, rhs) and not any(holds(subset, rhs) for subset in subsets):
                names = [COLUMNS[i] for i in lhs], dict(enumerate(COLUMNS)).get(rhs)
                counts = (
                    len(rows),
                    count_violations(lhs, None),
                    count_violations(lhs, rhs),
                )
                results.append((*names, *counts))
    return results


@pytest.mark.parametrize("max_share", [0, 0.03, 0.2])
def test_matches_brute_force(spark, max_share):
    actual = near_dependencies(
        create_df(spark, SCHEMA, make_rows_with_dependencies()), COLUMNS, max_share
    )
    assert sorted_rows(actual) == sorted_rows(
        reference_dependencies(make_rows_with_dependencies(), max_share)
    )
    if max_share == 0.03:
        expected_rules = [([], "site"), (["po"], "seller"), (["po", "item"], None)]
        assert all(
            rule in [dependency[:2] for dependency in actual] for rule in expected_rules
        )


@pytest.mark.parametrize("n_tasks", [1, 8])
def test_tasks_prune_most_candidates_before_shuffle(spark, monkeypatch, n_tasks):
    shuffled_candidates = set()
    original_count = dependencies._count_exceptions

    def recording_count(hashed, n_columns, candidates, *args):
        shuffled_candidates.update(candidates)
        return original_count(hashed, n_columns, candidates, *args)

    monkeypatch.setattr(dependencies, "_count_exceptions", recording_count)
    monkeypatch.setattr(dependencies, "CROWDED_ROWS", 20)
    df = create_df(spark, SCHEMA, make_rows_with_dependencies()).repartition(n_tasks)
    actual = near_dependencies(df, COLUMNS, 0.03)
    assert sorted_rows(actual) == sorted_rows(
        reference_dependencies(make_rows_with_dependencies(), 0.03)
    )
    assert len(shuffled_candidates) <= 3 * len(actual)


def test_violations_report_the_most_frequent_value(spark):
    sellers_by_po = {
        1: ["x", "x", "y", None],
        None: ["z", None],
        2: ["b", "a"],
        3: [None, None, "c"],
    }
    pairs = [
        (po, seller) for po, sellers in sellers_by_po.items() for seller in sellers
    ]
    df = create_df(
        spark, "id int, po int, seller string", [(n, *p) for n, p in enumerate(pairs)]
    )
    rules = [Dependency(["po"], "seller", 11, 7, 5), Dependency(["id"], None, 11, 0, 0)]
    assert collect_sorted(find_violations(df, rules, "id"), "id", "found", "usual") == [
        (2, "y", "x"),
        (3, None, "x"),
        (5, None, "z"),
        (6, "b", "a"),
        (10, "c", None),
    ]
    assert find_violations(df, [], "id").isEmpty()


def test_join_with_few_violating_groups_avoids_shuffle(spark):
    df = spark.range(3000).selectExpr(
        "id", "id div 3 AS po", "IF(id = 7, 'y', 'x') AS seller"
    )
    violations_df = find_violations(
        df, [Dependency(["po"], "seller", 3000, 2000, 1)], "id"
    )
    assert get_shuffles(violations_df) == []
    assert collect_sorted(violations_df) == [(7, ["po"], "seller", "y", "x")]
