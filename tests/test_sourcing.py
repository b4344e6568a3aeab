"""Tests for skylines, change point detection and risk propagation.

Operators are checked against brute force, and the plans using them against hand-computed results.
"""

import math
from datetime import date
from decimal import Decimal
from itertools import groupby, pairwise
from random import Random
from statistics import median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from abasto.operators.change_points import find_change_points
from abasto.operators.propagation import propagate_until_converged
from abasto.operators.skyline import with_dominating_row
from abasto.plans import sourcing
from abasto.queries import purchasing
from tests.support import (
    AS_OF,
    assert_same_rows,
    create_df,
    sorted_rows,
    collect_sorted,
    get_sql_rows,
    table,
)


def reference_change_points(
    values: list[float], penalty: float, min_size: int
) -> list[int]:
    """Search all segmentations, pruning a branch only once its cost exceeds the best so far."""
    candidates = []

    def search(boundaries: list[int], cost: float) -> None:
        for end in reversed(range(boundaries[-1] + min_size, len(values) + 1)):
            segment_median = median(values[boundaries[-1] : end])
            total_cost = cost + sum(
                abs(value - segment_median) for value in values[boundaries[-1] : end]
            )
            if not candidates or total_cost <= min(candidates)[0] + 1e-9:
                if end == len(values):
                    candidates.append((total_cost, boundaries[1:]))
                search([*boundaries, end], total_cost + penalty)

    search([0], 0)
    return min(
        (len(points), points)
        for cost, points in candidates
        if cost <= min(candidates)[0] + 1e-9
    )[1]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from([0.0, 0.1, 0.2, 0.3, 1.0, -2.5]), min_size=3, max_size=11),
    st.sampled_from([0.0, 0.1, 0.3, 1.0]),
    st.integers(1, 3),
)
def test_change_points_minimize_cost_with_deterministic_tie_breaking(
    values, penalty, min_size
):
    assert find_change_points(values, penalty, min_size) == reference_change_points(
        values, penalty, min_size
    )


def test_price_periods_match_brute_force(spark, folder):
    expected = []
    for material, material_rows in groupby(
        sorted(get_sql_rows(folder, "monthly_prices")), lambda row: row[0]
    ):
        months, log_prices = zip(
            *((month, math.log(price)) for _, month, price in material_rows)
        )
        boundaries = (
            [0, *reference_change_points(log_prices, 0.3, 3), len(log_prices)]
            if len(log_prices) >= 3
            else []
        )
        prev_price = None
        for start, end in pairwise(boundaries):
            price = math.exp(median(log_prices[start:end]))
            period = months[start], months[end - 1], end - start
            expected.append(
                (material, *period, price, prev_price and price / prev_price)
            )
            prev_price = price
    assert_same_rows(purchasing.price_level_shifts(spark, folder).collect(), expected)


def test_sustained_price_increase_starts_new_period_but_outlier_does_not(spark):
    prices_by_month = {
        1: [10],
        2: [100],
        3: [9, 11],
        4: [10],
        7: [12],
        8: [12],
        9: [12, 12, 1],
        11: [12],
    }
    rows = [
        {
            "material": "7",
            "po_date": f"2023-{month:02}-15",
            "net_price": price,
            "ordered_qty": 1,
        }
        for month, prices in prices_by_month.items()
        for price in prices
    ]
    po_lines_df = table(
        spark, "po_lines", *({**row, "po_no": n} for n, row in enumerate(rows))
    )
    tables = po_lines_df, table(spark, "fx_rates")
    assert_same_rows(
        sourcing.detect_price_level_shifts(*tables).collect(),
        [
            ("7", date(2023, 1, 1), date(2023, 4, 1), 4, 10.0, None),
            ("7", date(2023, 7, 1), date(2023, 11, 1), 4, 12.0, 1.2),
        ],
    )
    assert collect_sorted(
        sourcing.detect_price_level_shifts(*tables, cost_per_cut=1), "n_months"
    ) == [(8,)]


@pytest.mark.parametrize("n_trading_off", [0, 150])
def test_skyline_matches_brute_force_when_groups_span_many_pages(spark, n_trading_off):
    rng = Random(4)
    points = [(rng.choice("aaaabc"), *rng.choices(range(9), k=3)) for _ in range(400)]
    points += [("wide", n, -n, rng.randrange(2)) for n in [*range(n_trading_off)] * 2]
    rows = [(f"name{rng.random()}", *point) for point in points]
    expected = []
    for name, group, *row_costs in rows:
        candidates = (
            (costs, other_name)
            for other_name, kind, *costs in rows
            if kind == group and costs != row_costs
        )
        dominators = [
            candidate
            for candidate in candidates
            if all(a <= b for a, b in zip(candidate[0], row_costs))
        ]
        expected.append((name, min(dominators)[1] if dominators else None))
    offers_df = create_df(spark, "name string, kind string, x int, y int, z int", rows)
    result_df = with_dominating_row(
        offers_df, "kind", [*map(col, "xyz")], "name", "better", page_rows=24
    )
    assert collect_sorted(result_df, "name", "better") == sorted_rows(expected)


def test_shortlist_avoids_double_rounding_and_ranks_null_lead_times_last(spark):
    # 999.99 / 20,000,000 is 0.0000499995, which would round up if first rounded to six decimals.
    offers = [
        ("a", "999.99", 0),
        ("b", 1000, 0),
        ("c", 1000, 0),
        ("d", 1000, 5),
        ("e", 1000, 0),
    ]
    base_line = {"material": "7", "po_date": "2023-01-01", "ordered_qty": 20_000_000}
    po_lines = (
        {
            **base_line,
            "po_no": n,
            "supplier": name,
            "net_price": price,
            "open_qty": open_qty,
        }
        for n, (name, price, open_qty) in enumerate(offers)
    )
    postings = (
        {"po_no": n, "material": "7", "receipt_date": "2023-01-09"} for n in (1, 2, 3)
    )
    result_df = sourcing.build_sourcing_shortlist(
        table(spark, "po_lines", *po_lines),
        table(spark, "postings", *postings),
        table(spark, "fx_rates"),
    )
    assert collect_sorted(
        result_df, "supplier", "unit_price_usd", "lead_days", "switch_to"
    ) == [
        ("a", 0, None, None),
        ("b", Decimal("0.0001"), 8, None),
        ("c", Decimal("0.0001"), 8, None),
        ("d", Decimal("0.0001"), 8, "b"),
        ("e", Decimal("0.0001"), None, "a"),
    ]


def test_propagation_converges_to_exact_solution_within_tolerance(spark):
    rng = np.random.default_rng(5)
    damping = 0.6
    tolerance = 1e-3
    weights = rng.integers(1, 9, (30, 40)) * (rng.random((30, 40)) < 0.08)
    weights[0], weights[1] = 1, 0
    base_scores = rng.random(30)
    row_normalized = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    transition_matrix = row_normalized @ (weights / weights.sum(axis=0)).T + np.diag(
        ~weights.any(axis=1)
    )
    expected = np.linalg.solve(
        np.eye(30) - damping * transition_matrix, (1 - damping) * base_scores
    )

    edges = [
        (*index, int(weights[tuple(index)])) for index in np.argwhere(weights).tolist()
    ]
    scores_df = propagate_until_converged(
        create_df(spark, "node int, via int, weight int", edges),
        create_df(spark, "node int, own double", enumerate(base_scores)),
        *("node", "via", damping, tolerance),
    )
    actual = [score for _, score in collect_sorted(scores_df, "node", "score")]
    assert actual == pytest.approx(expected, abs=tolerance)


def test_late_supplier_risk_propagates_to_equipment(spark):
    orders = [
        ("late", "7", "01"),
        ("good", "7", "01"),
        ("sure", "8", "01"),
        ("new", "9", "12"),
    ]
    po_lines = (
        {
            "po_no": n,
            "supplier": name,
            "material": material,
            "po_date": f"2023-{month}-01",
        }
        for n, (name, material, month) in enumerate(orders)
    )
    receipts = [
        ("7", "2023-03-03"),
        ("7", "2023-03-02"),
        ("8", "2023-01-02"),
        ("9", None),
    ]
    postings = (
        {
            "po_no": n,
            "material": material,
            "receipt_date": receipt_date,
            "work_order": "4",
        }
        for n, (material, receipt_date) in enumerate(receipts)
    )
    result_df = sourcing.compute_supply_risk(
        table(spark, "po_lines", *po_lines),
        table(spark, "postings", *postings),
        table(spark, "work_orders", {"work_order": "004", "equipment": "pump"}),
        AS_OF,
    )
    expected = [
        ("supplier", "late", 0.9, 1.0, 1),
        ("supplier", "good", 0.1, 0.0, 1),
        ("supplier", "sure", 0.0, 0.0, 1),
        ("material", "7", 0.5, None, 2),
        ("material", "8", 0.0, None, 1),
        ("equipment", "pump", 0.25, None, 2),
    ]
    assert_same_rows(result_df.collect(), expected)
