"""Set containment join between itemsets and baskets, without a cross join.

Each itemset is joined only to the baskets that contain its least frequent item, using a tiled join,
so a very common item adds no candidate pairs unless the itemset has no rarer item. A 64-bit
signature then prunes most non-matching pairs (Helmer and Moerkotte, 1997), and the rest are
verified item by item. Baskets are never collected into a single row, so they can be of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from abasto.operators.lookups import lookup_join
from abasto.operators.tiles import TILE_SIZE, tiled_join
from abasto.session import materialize

_SIGNATURE_EXPR = "bit_or(shiftleft(1L, pmod(hash(item), 64)))"


def find_containing_baskets(
    itemsets: DataFrame, basket_items: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the ``set_id`` and ``basket`` pairs where the basket has all of the set's ``items``.

    ``itemsets`` has one row per ``set_id``, and ``basket_items`` one per ``basket`` and ``item``.
    Both are read more than once. An itemset that is empty or contains a null matches no basket, and
    ``basket_items`` rows with a null are ignored. ``tile_size`` does not affect the result.
    """
    basket_items = basket_items.select("basket", "item").dropna()
    frequencies = basket_items.groupBy("item").agg(expr("count(*) AS n_holding"))
    # An item that appears in no basket sorts first, so its itemset gets no candidates.
    rarest_items = (
        lookup_join(
            itemsets.selectExpr("set_id", "explode(items) AS item"), frequencies, "item"
        )
        .groupBy("set_id")
        .agg(
            expr("min(struct(n_holding, item)).item AS item"),
            expr(f"{_SIGNATURE_EXPR} AS needed"),
        )
        .join(itemsets.select("set_id", "items"), "set_id")
    )
    signatures = basket_items.groupBy("basket").agg(
        expr(f"{_SIGNATURE_EXPR} AS offered")
    )
    candidate_items = (
        tiled_join(
            rarest_items,
            lookup_join(basket_items, signatures, "basket"),
            "item",
            tile_size,
        )
        .filter("(needed & offered) = needed")
        .selectExpr("set_id", "basket", "explode(items) AS item")
    )
    return (
        _with_in_basket_flag(candidate_items, basket_items)
        .groupBy("set_id", "basket")
        .agg(expr("every(is_held) AS is_whole"))
        .filter("is_whole")
        .drop("is_whole")
    )


def find_missing_items(
    basket_items: DataFrame,
    rules: DataFrame,
    min_confidence: float,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each ``item`` missing from a ``basket`` that has the rest of a rule's ``items``.

    ``rules`` is the output of :func:`abasto.operators.itemsets.mine_closed_itemset_rules`, mined
    from these baskets or earlier ones. Rules below ``min_confidence`` are ignored. If several rules
    predict an item, the one with the highest confidence is reported, with ties broken by highest
    support and then by ``items``. Duplicate ``basket_items`` rows and rows with a null are ignored.
    """
    if not 0 <= min_confidence <= 1:
        raise ValueError("min_confidence must be from 0 to 1")
    basket_items = materialize(
        basket_items.select("basket", "item").distinct(), "baskets"
    )
    rules = rules.filter(col("confidence") >= min_confidence)
    rules = rules.selectExpr("*", "unhex(md5(to_json(struct(items, item)))) AS set_id")
    rules = materialize(rules, "rules")
    antecedents = rules.selectExpr("set_id", "array_remove(items, item) AS items")
    expected = lookup_join(
        find_containing_baskets(antecedents, basket_items, tile_size), rules, "set_id"
    )
    best_rule_expr = """min_by(
        struct(items, n_baskets, confidence, lift), struct(-confidence, -n_baskets, items))"""
    return (
        _with_in_basket_flag(expected, basket_items)
        .filter("NOT is_held")
        .groupBy("basket", "item")
        .agg(expr(f"{best_rule_expr} AS rule"))
        .select("basket", "item", "rule.*")
    )


def _with_in_basket_flag(df: DataFrame, basket_items: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, basket_items.withColumn("is_held", lit(True)), "basket", "item"
    )
    return joined.fillna(False, ["is_held"])
