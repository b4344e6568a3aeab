"""Test the set containment join against brute force, and missing kit parts on known examples."""

from decimal import Decimal
from random import Random

import pytest

from abasto.operators.containment import find_containing_baskets, find_missing_items
from abasto.plans.spares import find_missing_kit_parts
from tests.support import create_df, sorted_rows, collect_sorted, settings, table

BASKET_ITEMS_SCHEMA = "basket int, item string"
RULES_SCHEMA = (
    "items array<string>, item string, n_baskets bigint, confidence double, lift double"
)


@pytest.mark.parametrize("tile_size", [4, 300])
def test_containment_join_matches_brute_force(spark, many_partitions, tile_size):
    rng = Random(tile_size)
    items = [f"part{n}" for n in range(300)]
    baskets = {
        n: {"common", *rng.sample(items[:12], rng.randrange(7))} for n in range(80)
    }
    # A basket this large saturates its signature, so the prefilter prunes almost nothing.
    baskets[80] = set(items[:280])
    itemsets = [
        rng.choices([*items[:12], "common"], k=rng.randint(1, 4)) for _ in range(60)
    ]
    itemsets += [[items[0], item] for item in items[270:]] + [
        [],
        None,
        ["common", None],
        ["absent"],
    ]
    basket_rows = [
        (n, item) for n, basket_items in baskets.items() for item in basket_items
    ]
    basket_rows += [(81, item) for item in items[280:]] + [(None, "common"), (0, None)]
    result_df = find_containing_baskets(
        create_df(spark, "set_id int, items array<string>", enumerate(itemsets)),
        create_df(spark, BASKET_ITEMS_SCHEMA, basket_rows),
        tile_size,
    )
    expected = [
        (set_id, basket)
        for set_id, itemset in enumerate(itemsets)
        for basket, basket_items in baskets.items()
        if itemset and basket_items.issuperset(itemset)
    ]
    no_broadcast_conf = {
        f"spark.sql.{prefix}autoBroadcastJoinThreshold": "-1"
        for prefix in ("", "adaptive.")
    }
    with settings(spark, no_broadcast_conf):
        assert collect_sorted(result_df) == sorted_rows(expected)


def test_applies_existing_rules_to_new_baskets_and_keeps_strongest(spark):
    rules = [
        (["a", "x"], "x", 9, 0.7, 2.0),
        (["b", "x"], "x", 3, 1.0, 3.0),
        (["d", "x"], "x", 5, 1.0, 4.0),
        (["c", "x"], "x", 5, 1.0, 5.0),
        (["a", "y"], "y", 9, 0.5, 6.0),
    ]
    baskets = {1: "aa", 2: "ab", 3: "abcd", 4: "abx", 5: "z"}
    baskets_df = create_df(
        spark,
        BASKET_ITEMS_SCHEMA,
        [(n, item) for n, items in baskets.items() for item in items],
    )
    result_df = find_missing_items(
        baskets_df, create_df(spark, RULES_SCHEMA, rules), min_confidence=0.7
    )
    assert collect_sorted(result_df, "basket", "item", "lift") == [
        (1, "x", 2),
        (2, "x", 3),
        (3, "x", 5),
    ]


def test_finds_work_orders_missing_one_kit_part(spark):
    work_orders = {
        "1": "789",
        "2": "789",
        "3": "789",
        "004": "778",
        "5": "7",
        "S/O": "78",
    }
    postings = [
        {"work_order": order, "material": f"0{m}"}
        for order, materials in work_orders.items()
        for m in materials
    ]
    stock_df = table(spark, "stock", *[{"material": "9.0", "free_qty": 2}] * 2)
    result_df = find_missing_kit_parts(table(spark, "postings", *postings), stock_df)
    assert collect_sorted(result_df) == [
        ("4", "9", ["7", "8", "9"], 3, 0.75, 1.25, Decimal(4)),
        ("5", "8", ["7", "8"], 4, 0.8, 1.0, None),
    ]
