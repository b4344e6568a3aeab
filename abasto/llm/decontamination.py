"""Detect benchmark contamination in training documents by phrase search in a positional index.

Benchmarks often prefix every item with the same instructions. Each distinct window (word n-gram)
is therefore searched only once, labelled with a key for the set of items that contain it. Labels
are expanded to item lists only in the final step, once per distinct combination of labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    concat_ws,
    expr,
    lit,
    sort_array,
    xxhash64,
)

from abasto.llm.corpus import ROW_KEY, anti_join_rows
from abasto.llm.phrase_index import PhraseIndex, build_index, with_words
from abasto.operators.lookups import lookup_join, union_all
from abasto.operators.tiles import tiled_join
from abasto.session import materialize, materialize_with_cleanup

WINDOW_WORDS = 13
MIN_PERCENT_HIT = 5
ITEM_LIST_COLUMNS = ("item_ids", "near_item_ids")


class BenchmarkWindows(NamedTuple):
    """Distinct ``phrases`` labelled by item set, and the mapping from label to ``items``."""

    phrases: DataFrame
    items: DataFrame


def build_benchmark_windows(
    benchmark: DataFrame, width: int = WINDOW_WORDS
) -> BenchmarkWindows:
    """Split benchmark items into sliding windows of ``width`` words.

    An item shorter than ``width`` produces one window, and an item with no words produces none.
    """
    window_starts = (
        f"explode(sequence(1, greatest(size(words) - {width - 1}, 1))) AS first"
    )
    item_windows = (
        with_words(benchmark.selectExpr("string(item_id) AS item_id", "text"))
        .filter("size(words) > 0")
        .selectExpr("item_id", "words", window_starts)
        .selectExpr("item_id", f"slice(words, first, {width}) AS words")
    )
    item_windows = materialize(item_windows.distinct(), "windows")
    # XOR the item hashes into a 128-bit key for the set, to avoid collecting its items.
    hash_halves = (F.hex(bit_xor(xxhash64(lit(salt), "item_id"))) for salt in range(2))
    phrases = item_windows.groupBy("words").agg(
        concat_ws(":", *hash_halves).alias("label")
    )
    items = (
        lookup_join(item_windows, phrases, "words")
        .select("label", "item_id")
        .distinct()
    )
    return BenchmarkWindows(phrases, items)


def detect_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    min_percent_hit: int = MIN_PERCENT_HIT,
    slop: int = 0,
    item_columns: Sequence[Column | str] = ITEM_LIST_COLUMNS,
) -> DataFrame:
    """Return the row key, ``n_words`` and benchmark overlap of each indexed row.

    ``n_hit`` counts the words covered by any exact window match, and ``item_ids`` lists the
    matched items as sorted strings. A row is ``contaminated`` if it has hits and they cover at
    least ``min_percent_hit`` percent of its words. ``near_item_ids`` lists the items that match
    only with up to ``slop`` words inserted in a window; these are for review and affect no other
    column. If the lists get long, pass summary expressions as ``item_columns`` to avoid copying
    the full lists to every row.

    Null and empty texts have no words and are clean, as is every row if the benchmark is empty.
    Items that share an id are treated as one. An item with a null id produces hits but is not
    listed.
    """
    windows = build_benchmark_windows(benchmark, width)
    scores = materialize(
        _score_contamination(index, windows, min_percent_hit, slop), "verdicts"
    )
    matched = scores.filter("quote_key IS NOT NULL")
    item_lists = _collect_item_lists(matched, windows.items).select(
        "quote_key", *item_columns
    )
    empty_lists = dict.fromkeys(ITEM_LIST_COLUMNS, array().cast("array<string>"))
    base_columns = (*ROW_KEY, "n_words", "n_hit")
    unmatched = scores.filter("quote_key IS NULL").withColumns(empty_lists)
    unmatched = unmatched.select(*base_columns, *item_columns, "contaminated")
    matched_with_items = lookup_join(
        matched, materialize(item_lists, "item-lists"), "quote_key"
    )
    return unmatched.union(matched_with_items.select(unmatched.columns))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    min_percent_hit: int = MIN_PERCENT_HIT,
) -> DataFrame:
    """Drop the rows that :func:`detect_contamination` would flag, using a temporary index."""

    def find_contaminated_keys() -> DataFrame:
        scores = _score_contamination(
            build_index(docs),
            build_benchmark_windows(benchmark, width),
            min_percent_hit,
        )
        return scores.filter("contaminated").select(*ROW_KEY).distinct()

    return anti_join_rows(
        docs,
        materialize_with_cleanup(
            docs.sparkSession, "contaminated", find_contaminated_keys
        ),
    )


def _score_contamination(
    index: PhraseIndex, windows: BenchmarkWindows, min_percent_hit: int, slop: int = 0
) -> DataFrame:
    """Compute each row's hit count, contamination flag and ``quote_key``.

    ``quote_key`` is a hash of the matched labels, or null if there are none.
    """
    labels_hash = "md5(to_json(array(sort_array(labels), sort_array(near_labels))))"
    return index.coverage(windows.phrases, slop).selectExpr(
        "* EXCEPT (n_covered)",
        "n_covered AS n_hit",
        f"n_hit > 0 AND 100 * n_hit >= {min_percent_hit} * n_words AS contaminated",
        f"IF(size(labels) + size(near_labels) > 0, {labels_hash}, NULL) AS quote_key",
    )


def _collect_item_lists(matched: DataFrame, items: DataFrame) -> DataFrame:
    """Collect the exact-match and near-match item ids for each ``quote_key``."""
    labels = union_all(
        matched.selectExpr(
            "quote_key", f"explode({column}) AS label", f"{is_exact} AS is_exact"
        )
        for column, is_exact in (("labels", True), ("near_labels", False))
    )
    return (
        tiled_join(labels.distinct(), items, "label")
        .groupBy("quote_key")
        .agg(
            expr("sort_array(collect_set(IF(is_exact, item_id, NULL))) AS item_ids"),
            expr("collect_set(IF(is_exact, NULL, item_id)) AS near"),
        )
        .withColumn("near_item_ids", sort_array(array_except("near", "item_ids")))
    )
