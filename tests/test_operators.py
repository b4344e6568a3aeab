"""Unit tests for the generic operators on small DataFrames."""

import random
from datetime import date
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lag, lead, row_number, zeroifnull

from abasto.operators import checks
from abasto.operators.casting import cast_columns, count_cast_failures
from abasto.operators.dedupe import (
    deduplicate_rows,
    first_per_key,
    last_per_key,
    latest_per_key,
)
from abasto.operators.lookups import (
    Lookup,
    combine_lookups,
    guarded_join,
    lookup_join,
    with_membership_flag,
)
from abasto.operators.ordering import exact_median, number_rows, scan_in_order
from abasto.operators.tiles import partition_into_tiles, tiled_join
from tests.support import create_df, collect_sorted


@pytest.fixture
def history(spark):
    rows = [
        (1, "a", None, "undated"),
        (2, "a", "2023-01-05", "old"),
        (4, "a", "2023-01-09", "tied, later row"),
        (3, "a", "2023-01-09", None),
        (6, None, None, "second"),
        (5, None, None, "first"),
    ]
    return create_df(
        spark, "src_row bigint, key string, day date, note string", rows
    ).repartition(3)


def test_latest_per_key_keeps_whole_row_and_breaks_ties_by_earliest_row(history):
    latest_df = latest_per_key(history, ["key"], "day", count("*").alias("n"))
    expected = [(None, 5, "first", 2), ("a", 3, None, 4)]
    assert collect_sorted(latest_df, "key", "src_row", "note", "n") == expected


def test_first_and_last_row_per_key(history):
    assert collect_sorted(first_per_key(history, ["key"]), "src_row", "day") == [
        (1, None),
        (5, None),
    ]
    assert collect_sorted(last_per_key(history, ["key"], ["src_row"]), "src_row") == [
        (4,),
        (6,),
    ]


def test_deduplicate_rows_distinguishes_null_from_empty_string(spark):
    df = create_df(
        spark, "src_row bigint, text string", [(3, None), (1, None), (2, ""), (4, " ")]
    )
    assert collect_sorted(deduplicate_rows(df)) == [
        (1, None, 2),
        (2, "", 1),
        (4, " ", 1),
    ]


@pytest.fixture
def left(spark):
    return create_df(
        spark, "id int, code string", [(1, "7"), (2, "8"), (3, None), (4, "")]
    )


def test_lookup_join_matches_null_keys_only_when_null_safe(spark, left):
    lookup_df = create_df(
        spark, "code string, label string", [("7", "seven"), (None, "none")]
    )
    labels = [
        row[1]
        for row in collect_sorted(lookup_join(left, lookup_df, "code"), "id", "label")
    ]
    assert labels == ["seven", None, None, None]
    null_safe_df = lookup_join(left, lookup_df, "code", null_safe=True)
    assert [row[1] for row in collect_sorted(null_safe_df, "id", "label")] == [
        "seven",
        None,
        "none",
        None,
    ]


def test_combine_lookups_preserves_all_keys(spark):
    sizes_df = create_df(spark, "code string, size int", [("7", 1), ("8", None)])
    labels_df = create_df(
        spark, "code string, label string", [("7", "seven"), ("9", "nine")]
    )
    combined_df = combine_lookups("code", sizes_df, labels_df)
    assert collect_sorted(combined_df) == [
        ("7", 1, "seven"),
        ("8", None, None),
        ("9", None, "nine"),
    ]


def test_membership_flag_does_not_fan_out_on_duplicate_members(spark, left):
    members_df = create_df(spark, "code string", [("7",), ("7",), (None,)])
    flags = collect_sorted(
        with_membership_flag(left, members_df, "code", "listed"), "id", "listed"
    )
    assert flags == [(1, True), (2, False), (3, False), (4, False)]


@pytest.mark.parametrize(
    ("schema", "rows", "error", "cause"),
    [
        (
            "code string, label string",
            [("7", "a"), ("7", "a")],
            checks.DuplicateKeyError,
            "not unique",
        ),
        (
            "code int, label string",
            [(7, "a")],
            checks.KeyMismatchError,
            "is int but must be string",
        ),
        (
            "other string, label string",
            [("7", "a")],
            checks.KeyMismatchError,
            "is absent",
        ),
    ],
)
def test_guarded_join_raises_or_skips_on_invalid_lookup(
    spark, left, schema, rows, error, cause
):
    lookups = [Lookup("labels", create_df(spark, schema, rows), "code", ["label"])]
    with pytest.raises(error, match=f"code of labels.*{cause}"):
        guarded_join(left, lookups)
    joined_df, skipped = guarded_join(left, lookups, on_violation="skip")
    assert cause in skipped["labels"]
    assert collect_sorted(joined_df, "label") == [(None,)] * 4


def test_guarded_join_chains_lookups_and_warns_on_null_keys(spark, left, caplog):
    parents_df = create_df(
        spark, "code string, parent int", [("7", 70), (None, 1), (None, 2)]
    )
    names_df = create_df(spark, "parent int, name string", [(70, "seventy")])
    lookups = [
        Lookup("parents", parents_df, "code", ["parent"]),
        Lookup("names", names_df, "parent", ["name"]),
    ]
    joined_df, skipped = guarded_join(left, lookups)
    assert collect_sorted(joined_df, "id", "name") == [
        (1, "seventy"),
        (2, None),
        (3, None),
        (4, None),
    ]
    assert skipped == {}
    assert (
        "1 rows have no code" in caplog.text and "3 rows have no parent" in caplog.text
    )


def test_missing_lookup_columns_raise_even_in_skip_mode(left):
    with pytest.raises(
        checks.MissingColumnsError, match="labels lacks the columns size, colour"
    ):
        guarded_join(left, [Lookup("labels", left, "code", ["size", "colour"])], "skip")


def test_surplus_row_count_includes_duplicate_and_null_keys(history):
    assert checks.count_surplus_rows(history, "key") == 5
    assert checks.count_surplus_rows(history, "src_row") == 0


def test_cast_columns_fills_missing_values_but_not_malformed_ones(spark):
    rows = [
        ("", None, "", "x"),
        ("12.5", "2023-01-02", "a", None),
        ("n/a", "n/a", None, ""),
    ]
    df = create_df(
        spark, "n string, `Últ.mov.` string, text string, other string", rows
    )
    types = {"n": "int", "Últ.mov.": "date", "text": "string", "absent": "int"}
    assert collect_sorted(cast_columns(df, types, fill=True)) == [
        (None, None, "Unknown", ""),
        (0, date(1970, 1, 1), "Unknown", "x"),
        (12, date(2023, 1, 2), "a", None),
    ]
    assert count_cast_failures(df, types) == {"n": 1, "Últ.mov.": 1}


@pytest.fixture
def hot_groups(spark, many_partitions):
    """Return skewed data in which one hot key holds most rows and so spans many slices."""
    rng = random.Random(7)
    groups = ["hot"] * 12 + [None] * 4 + ["a", "b", "c", "z"]
    rows = [
        (rng.choice(groups), n, rng.choice([None, *range(-2, 6)])) for n in range(600)
    ]
    return create_df(spark, "key string, turn int, amount int", rows).repartition(4)


@pytest.mark.parametrize(
    ("keys", "slice_rows"), [(["key"], 1), (["key"], 16), ([], 1 << 16)]
)
def test_scan_in_order_matches_window_functions(
    hot_groups, monkeypatch, keys, slice_rows
):
    monkeypatch.setattr("abasto.operators.ordering.SLICE_ROWS", slice_rows)
    scanned_df = scan_in_order(
        hot_groups,
        keys,
        [desc("turn")],
        position="position",
        running={"so_far": "amount"},
        previous={"before": "amount"},
        following={"after": "amount"},
    )
    window = Window.partitionBy(*keys).orderBy(desc("turn"))
    window_exprs = (
        row_number(),
        F.sum(zeroifnull("amount")),
        lag("amount"),
        lead("amount"),
    )
    assert collect_sorted(scanned_df) == collect_sorted(
        hot_groups.select("*", *(c.over(window) for c in window_exprs))
    )


def test_number_rows_output_is_sorted_across_partitions(hot_groups):
    numbered_df = number_rows(hot_groups, ["turn"], "position")
    assert numbered_df.rdd.getNumPartitions() > 1
    positions = [(row.turn, row.position) for row in numbered_df.collect()]
    assert positions == [(n, n + 1) for n in range(600)]


def test_exact_median(hot_groups):
    amounts_by_key = {}
    for key, _, amount in hot_groups.dropna(subset="amount").collect():
        amounts_by_key.setdefault(key, []).append(amount)
    medians_df = exact_median(hot_groups, ["key"], "amount", "median")
    assert dict(medians_df.collect()) == {
        key: median(amounts) for key, amounts in amounts_by_key.items()
    }


def test_tiled_join_matches_inner_join_with_bounded_tile_size(spark):
    left_df = create_df(
        spark, "key string, a int", [("lonely", 0), *(("hot", n) for n in range(40))]
    )
    right_df = create_df(
        spark, "key string, b int", [(None, 0), *(("hot", n) for n in range(60))]
    )
    assert collect_sorted(tiled_join(left_df, right_df, "key", 10)) == collect_sorted(
        left_df.join(right_df, "key")
    )
    tile_sizes = (
        partition_into_tiles(left_df, right_df, "key", 10)
        .groupBy("tile")
        .count()
        .collect()
    )
    assert max(size for _, size in tile_sizes) < 40
