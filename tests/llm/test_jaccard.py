from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from abasto.llm import queries
from abasto.llm.jaccard import drop_near_duplicates, homes, jaccard_groups
from abasto.llm.jaccard.set_relations import BlockIndex, IncrementalOverlaps, link_tile
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_checking_passthrough,
    corpus,
    generate_words,
)
from tests.support import sorted_rows, collect_sorted, settings

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def replace_words(
    words: list[str], positions: Sequence[int], replacement: str = "x"
) -> str:
    return " ".join(
        replacement if i in positions else word for i, word in enumerate(words)
    )


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus that covers the main near-duplicate patterns.

    Includes exact duplicates, a cluster near the similarity threshold, templated documents,
    a long chain of overlapping documents, and documents that share a passage.
    """
    random, texts = Random(7), []
    base, template, chain, passage = (
        generate_words(random, n) for n in (90, 60, 160, 30)
    )
    for _ in range(120):
        variant = list(base[: random.randint(80, 90)])
        for _ in range(random.randint(0, 2)):
            variant[random.randrange(80)] = random.choice(("one", "two"))
        texts.append(variant)
    texts += [[*template, f"serial{n}"] for n in range(30)]
    texts += [[*template[:50], *generate_words(random, 8)] for _ in range(3)] + [
        template[:50]
    ]
    texts += [chain[start : start + 50] for start in range(0, 110, 4)]
    texts += [passage + generate_words(random, n) for n in range(40)]
    boundary_words = generate_words(random, 14)
    texts += [
        boundary_words,
        boundary_words[:12],
        boundary_words[:10],
        ["Two", "WORDS"],
        ["two", "\twords\n"],
        ["É"],
        ["é"],
    ]
    ids = random.sample(range(1_000), len(texts))
    rows = [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]
    return rows + EDGE_CASE_ROWS + [(None, " ".join(base)), (9010, " ".join(template))]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_sets"), [(5, "0.8", 16), (2, "0.55", 256)]
)
def test_matches_brute_force(spark, many_partitions, width, threshold, tile_sets):
    rows = make_near_duplicate_corpus()
    result = jaccard_groups(corpus(spark, rows), width, float(threshold), tile_sets)
    assert collect_sorted(result, *COLUMNS) == sorted_rows(
        brute_force.jaccard_groups(rows, width, threshold)
    )


@pytest.mark.parametrize("tile_sets", [3, 32])
def test_groups_are_the_same_without_counting_links(spark, many_partitions, tile_sets):
    rows = make_near_duplicate_corpus()
    result = jaccard_groups(corpus(spark, rows), tile_sets=tile_sets, count_links=False)
    actual = result.selectExpr(*COLUMNS[:3], "group_key IS NOT NULL AS linked")
    expected = [
        (*row[:3], row[3] > 0) for row in brute_force.jaccard_groups(rows, 5, "0.8")
    ]
    assert "n_links" not in result.columns
    assert collect_sorted(actual, *actual.columns) == sorted_rows(expected)


def test_link_counts_are_exact_at_clique_boundary(spark):
    """Check link counts for pairs close to the similarity threshold.

    An edit changes five of the 90 shingles, or fewer near either end of the text. Two sets
    are linked if their edits affect at most ten shingles in total.
    """
    base = generate_words(Random(5), 94)
    edits = [(i,) for i in range(94)] + [
        (i, end) for i in range(1, 93) for end in (0, 93)
    ]
    rows = list(
        enumerate(replace_words(base, positions) for positions in edits + edits[:20])
    )
    result = jaccard_groups(corpus(spark, rows), tile_sets=64)
    assert collect_sorted(result, *COLUMNS) == sorted_rows(
        brute_force.jaccard_groups(rows, 5, "0.8")
    )


@pytest.fixture
def pairs(spark, monkeypatch):
    """Return an accumulator that counts candidate set pairs across all tiles."""
    counter = spark.sparkContext.accumulator(0)

    def link_tile_spy(tile, threshold):
        counter.add(sum(tile["probing"].to_pylist()) * sum(tile["indexed"].to_pylist()))
        return link_tile(tile, threshold)

    monkeypatch.setattr(homes, "link_tile", link_tile_spy)
    return counter


def make_near_duplicates(size: int, n_edits: int) -> list[str]:
    """Generate `size` variants of one text, each with `n_edits` words replaced.

    With two edits every pair meets the similarity threshold; with three, many pairs do not.
    """
    random = Random(2)
    base = generate_words(random, 265)
    return [
        replace_words(base, random.sample(range(265), n_edits), f"own{n}")
        for n in range(size)
    ]


@pytest.mark.parametrize(("n_edits", "count_links"), [(2, True), (3, False)])
def test_large_near_duplicate_cluster_avoids_all_pairs_join(
    spark, pairs, n_edits, count_links
):
    size = 5_000
    result = jaccard_groups(
        corpus(spark, enumerate(make_near_duplicates(size, n_edits))),
        count_links=count_links,
    )
    assert collect_sorted(result, "component_id") == [(0,)] * size
    assert not count_links or collect_sorted(result, "n_links") == [(size - 1,)] * size
    assert 0 < pairs.value < size**2 / 20


def test_candidate_pairs_scale_linearly_for_partially_linked_cluster(
    spark, pairs, tmp_path, record_property
):
    pair_counts = {}
    for size in (2_000, 4_000):
        docs = corpus(spark, enumerate(make_near_duplicates(size, 3))).select(
            "doc_id", "text"
        )
        docs.write.parquet(f"{tmp_path}/{size}/documents.parquet")
        result = queries.near_duplicates(spark, f"{tmp_path}/{size}")
        assert collect_sorted(result, "component_id") == [(0,)] * size
        pair_counts[size] = pairs.value - sum(pair_counts.values())
    record_property("pairs", pair_counts)
    assert pair_counts[4_000] < 2.6 * pair_counts[2_000]


def test_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.near_duplicates(spark, sample), sample, "near_duplicates"
    )


def test_keeps_one_row_per_group_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("abasto.llm.corpus.BROADCAST_ROWS", 0)
    no_broadcast_conf = {
        f"spark.sql.{prefix}autoBroadcastJoinThreshold": "-1"
        for prefix in ("", "adaptive.")
    }
    text = " ".join(generate_words(Random(1), 80))
    duplicates = [(7, text), (8, f"{text} more"), (None, text), EDGE_CASE_ROWS[8]]
    expected = [(3, f"{text} else"), (4, ""), *dict.fromkeys(EDGE_CASE_ROWS)]
    with settings(spark, no_broadcast_conf):
        actual = collect_checking_passthrough(
            drop_near_duplicates(corpus(spark, duplicates + expected))
        )
    assert sorted_rows((row.doc_id, row.text) for row in actual) == sorted_rows(
        expected
    )


def test_index_applies_positional_and_length_filters():
    prefixes = [np.array([7]) for _ in range(4)]
    index = BlockIndex(
        prefixes, np.array([0, 11, 12, 0]), np.array([100, 100, 100, 130])
    )
    assert index.probe(np.array([5, 7]), 0, 100, Fraction(4, 5))[0].tolist() == [0, 1]
    assert index.probe(np.array([5, 7]), 11, 100, Fraction(4, 5))[0].tolist() == []


@given(st.lists(st.sets(st.integers(0, 11), min_size=6), min_size=1, max_size=12))
def test_incremental_overlaps_match_intersection_sizes(sets):
    arrays = [np.array(sorted(members)) for members in sets]
    overlaps = IncrementalOverlaps(arrays, 12)
    for members, tokens in zip(sets, arrays):
        assert overlaps.of(tokens).tolist() == [len(members & other) for other in sets]
