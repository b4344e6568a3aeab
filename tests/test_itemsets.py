"""Tests for closed itemset mining, against brute force and on baskets too large to enumerate."""

from itertools import combinations
from random import Random

import pytest

from abasto.operators import itemsets
from abasto.operators.itemsets import mine_closed_itemset_rules
from abasto.plans.spares import mine_spare_kits
from tests.support import assert_same_rows, create_df, collect_sorted, table


def make_basket_items_df(spark, baskets):
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    return create_df(
        spark, "basket int, item string", rows + rows[:5] + [(None, "a"), (-1, None)]
    )


def reference_rules(baskets: list[set], min_support: int) -> list[tuple]:
    def find_baskets_with(items) -> list[set]:
        return [basket for basket in baskets if basket >= set(items)]

    all_items = sorted(set().union(*baskets))
    rules = []
    for itemset in (
        list(itemset)
        for n in range(2, len(all_items) + 1)
        for itemset in combinations(all_items, n)
    ):
        if len(
            supporting := find_baskets_with(itemset)
        ) >= min_support and set.intersection(*supporting) == set(itemset):
            for item in itemset:
                confidence = len(supporting) / len(
                    find_baskets_with(set(itemset) - {item})
                )
                lift = confidence / (len(find_baskets_with([item])) / len(baskets))
                rules.append((itemset, len(supporting), item, confidence, lift))
    return rules


@pytest.mark.parametrize(
    ("least", "task_rows", "staples"), [(3, 10**6, ""), (1, 60, "z"), (4, 25, "")]
)
def test_rules_match_brute_force_for_any_task_row_limit(
    spark, monkeypatch, least, task_rows, staples
):
    rng = Random(least)
    original_search = itemsets._search
    probabilities = {
        "a": 0.8,
        "B": 0.6,
        "cd": 0.5,
        "é": 0.4,
        "🙂": 0.3,
        "￮": 0.2,
        "h": 0.05,
    }
    samples = (
        "".join(group for group, p in probabilities.items() if rng.random() < p)
        for _ in range(45)
    )
    baskets = [set(items + staples) for items in samples if items]

    def search_with_size_check(task_input, *args):
        assert sum(map(len, task_input)) <= task_rows
        return original_search(task_input, *args)

    monkeypatch.setattr(itemsets, "_search", search_with_size_check)
    rules_df = mine_closed_itemset_rules(
        make_basket_items_df(spark, baskets), least, task_rows
    )
    assert_same_rows(rules_df.collect(), reference_rules(baskets, least))


def test_repeated_basket_yields_one_itemset_and_large_basket_avoids_quadratic_join(
    spark, monkeypatch
):
    repeated_basket = [f"part{n:03}" for n in range(150)]
    pairs = [[f"left{n}", f"right{n}"] for n in range(1_500)]
    large_basket = [item for pair in pairs for item in pair]
    joined_dfs = []
    original_join = itemsets.tiled_join
    monkeypatch.setattr(
        itemsets,
        "tiled_join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    rules_df = mine_closed_itemset_rules(
        make_basket_items_df(spark, [repeated_basket] * 3 + pairs * 2 + [large_basket]),
        3,
    )
    itemsets_df = rules_df.select("items", "n_baskets", "confidence").distinct()
    assert collect_sorted(itemsets_df) == sorted(
        (itemset, 3, 1.0) for itemset in [repeated_basket, *pairs]
    )
    assert sum(df.count() for df in joined_dfs) <= len(large_basket)


def test_spare_kits_group_by_normalized_work_order_number(spark):
    work_orders = {
        "1": "007 8",
        "01": "7.0",
        "2": "7 8 9",
        "3.0": "7 9",
        "4": "nan",
        "S/O": "8 9",
    }
    postings = [
        {"work_order": n, "material": m}
        for n, materials in work_orders.items()
        for m in materials.split()
    ]
    assert_same_rows(
        mine_spare_kits(
            table(spark, "postings", *postings), min_work_orders=2
        ).collect(),
        [
            (["7", "8"], "7", 2, 1.0, 1.0),
            (["7", "8"], "8", 2, 2 / 3, 1.0),
            (["7", "9"], "7", 2, 1.0, 1.0),
            (["7", "9"], "9", 2, 2 / 3, 1.0),
        ],
    )
