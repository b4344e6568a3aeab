from __future__ import annotations

import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from abasto.llm import queries
from abasto.llm.divergence import (
    TermProfiles,
    audit_sources,
    distinctive_terms,
    levels,
    source_divergences,
    term_profiles,
)
from tests.llm import brute_force
from tests.llm.corpora import COLLIDING_COLUMNS, EDGE_CASE_ROWS, assert_matches_sql
from tests.support import create_df, sorted_rows, get_physical_plan, collect_sorted

SCHEMA = "lang string, source string, text string"


def make_mixed_rows() -> list[tuple]:
    """Build rows with skewed, small, identical and empty sources, and a language with no terms."""
    random = Random(3)
    vocabulary = ["".join(letters) for letters in product("aBé🙂￮", repeat=3)]
    rows = []
    for n in range(240):
        source = (
            "hot"
            if n % 3 == 0
            else random.choice([None, "", "Z", "é", "🙂", "￮", "s7"])
        )
        source_vocabulary = Random(source or "").sample(vocabulary, 60)
        terms = random.choices(
            source_vocabulary,
            [1 / rank for rank in range(1, 61)],
            k=random.randrange(60),
        )
        rows.append((random.choice(["en", "en", None, ""]), source, "1, ".join(terms)))
    rows += [
        ("en", source_name, " ".join(vocabulary))
        for source_name in ("twin a", "twin b")
    ]
    rows += [("en", "silent", None), ("en", "digits", "12 34")]
    rows += [("xx", "a", "rare"), ("xx", "b", "")]
    rows += [("solo", "only", "same words")] * 12 + [("solo", "only", "other")]
    return rows + [("en", "odd", text) for _, text in EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("min_documents", "tile_terms", "panel_sources"),
    [(10, 1 << 14, 32), (3, 16, 3), (10, 50, 1)],
)
def test_matches_brute_force_across_tile_and_panel_sizes(
    spark, many_partitions, min_documents, tile_terms, panel_sources
):
    extra_columns = dict.fromkeys(
        [*COLLIDING_COLUMNS, "n", "total", "item", "value", "rank"], lit("extra")
    )
    docs = (
        create_df(spark, SCHEMA, make_mixed_rows())
        .withColumns(extra_columns)
        .repartition(5)
    )
    result = audit_sources(docs, min_documents, 10, tile_terms, panel_sources)
    assert collect_sorted(result) == sorted_rows(
        brute_force.source_audit(make_mixed_rows(), min_documents)
    )


def test_sources_without_text_have_zero_divergence(spark):
    docs = create_df(spark, SCHEMA, [(None, None, None), (None, "a", "")])
    expected = [("", "", "pair", "a", 0, 1), ("", "a", "pair", "", 0, 1)]
    assert collect_sorted(audit_sources(docs)) == expected


def test_joint_tables_cover_every_source_pair():
    counts = np.random.default_rng(1).poisson(1.5, (200, 4))
    encoded = levels.encode_count_levels(counts)
    tables = levels.joint_tables(encoded, encoded)
    labels = list(zip(encoded.sources, encoded.counts))
    cells = {(labels[a], labels[b]): tables[a, b] for a, b in np.argwhere(tables)}
    assert cells == Counter(
        pair for term in counts for pair in product(enumerate(term), repeat=2)
    )


def test_block_size_is_bounded_for_high_cardinality_counts(monkeypatch):
    counts = np.random.default_rng(2).integers(0, 10**6, (3_000, 6))
    shapes = []
    joint_tables = levels.joint_tables

    def joint_tables_spy(left, right):
        shapes.append((len(left.counts), len(right.counts)))
        return joint_tables(left, right)

    monkeypatch.setattr(levels, "joint_tables", joint_tables_spy)
    panel = levels.CountPanel(counts, (counts + 2).sum(axis=0))
    p = 1 + 10**9 * (counts + 2) // panel.totals
    expected = ((p[:, :, None] - p[:, None]) ** 2 // (p[:, :, None] + p[:, None])).sum(
        axis=0
    )
    assert (
        levels.pairwise_divergences(panel, panel, len(counts)).tolist()
        == expected.tolist()
    )
    assert max(map(max, shapes)) <= levels.BLOCK_LEVELS


def test_divergence_is_exact_for_counts_in_the_trillions(spark):
    counts = {
        "a": {"x": 7 * 10**12 + 1, "y": 3},
        "b": {"x": 10**11, "y": 2 * 10**12 + 9},
    }
    totals = {
        source: sum(term_counts.values()) + 4 for source, term_counts in counts.items()
    }
    lang_n = Counter(counts["a"]) + Counter(counts["b"])
    lang_total = sum(totals.values()) - 4
    profiles = TermProfiles(
        create_df(
            spark,
            "lang string, source string, term string, n long, lang_n long",
            [
                ("", s, t, n, lang_n[t])
                for s, term_counts in counts.items()
                for t, n in term_counts.items()
            ],
        ),
        create_df(
            spark,
            "lang string, source string, total long, lang_total long, n_terms long, n_sources long",
            [("", source, total, lang_total, 2, 2) for source, total in totals.items()],
        ),
    )

    def term_divergence(n: int, total: int, other_n: int, other_total: int) -> int:
        p = 1 + 10**9 * (n + 2) // total
        q = 1 + 10**9 * (other_n + 2) // other_total
        return (p - q) ** 2 // (p + q)

    expected_divergence = sum(
        term_divergence(counts["a"][t], totals["a"], counts["b"][t], totals["b"])
        for t in "xy"
    )
    assert (
        collect_sorted(source_divergences(profiles), "value")
        == [(expected_divergence,)] * 2
    )
    top_terms = distinctive_terms(profiles)
    assert collect_sorted(top_terms, "source", "item", "value") == [
        (s, t, term_divergence(counts[s][t], totals[s], lang_n[t], lang_total))
        for s, t in ("ax", "by")
    ]


def test_top_terms_limit_is_applied_before_shuffle(spark):
    top_terms = distinctive_terms(
        term_profiles(create_df(spark, SCHEMA, make_mixed_rows()))
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(top_terms)
    )


def test_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.source_divergence(spark, sample), sample, "source_divergence"
    )
