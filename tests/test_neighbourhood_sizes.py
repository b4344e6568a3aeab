"""Tests that small and skewed blocks use different query plans but yield the same pairs."""

from abasto.operators import neighbourhoods
from tests.support import collect_sorted, get_shuffles


def test_only_skewed_blocks_require_multiple_shuffles(spark, monkeypatch):
    df = spark.range(6000).selectExpr(
        "id", "IF(id < 4000, 0, id div 9) AS shop", "id AS day"
    )
    input_dfs = df.filter("id % 2 = 1"), df.filter("id % 2 = 0")
    shop_by_id = dict(collect_sorted(df, "id", "shop"))
    neighbour_pairs = (
        (n, n + offset) for n in range(1, 6000, 2) for offset in (-3, -1, 1, 3)
    )
    expected = [
        (record, target)
        for record, target in neighbour_pairs
        if shop_by_id[record] == shop_by_id.get(target)
    ]

    pairs_df = neighbourhoods.generate_candidate_pairs(*input_dfs, [["shop"]], "day", 2)
    assert len(get_shuffles(pairs_df)) == 1
    assert collect_sorted(pairs_df) == expected

    monkeypatch.setattr(neighbourhoods, "CROWDED_ROWS", 1000)
    pairs_df = neighbourhoods.generate_candidate_pairs(*input_dfs, [["shop"]], "day", 2)
    assert len(get_shuffles(pairs_df)) > 1
    assert collect_sorted(pairs_df) == expected
