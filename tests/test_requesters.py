"""Tests for name similarity and correction, against a brute-force scorer using exact fractions.

All user IDs and spellings are synthetic.
"""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from abasto.functions.similarity import name_similarity
from abasto.operators import fuzzy
from abasto.plans.requesters import correct_requesters
from abasto.queries import cleaning
from tests import brute_force
from tests.support import (
    assert_same_rows,
    corrections,
    database,
    make_requester_master,
    collect_sorted,
    table,
)

names = st.one_of(
    st.text("AB \t", max_size=8),
    st.text("ABCDÑ🔧  ", max_size=14),
    st.text("ABC ", max_size=80),
)

ALL_REQUESTERS_SQL = """
    SELECT 'requisitions', src_row, requester FROM requisitions
    UNION ALL SELECT 'po_lines', src_row, requester FROM po_lines
    UNION ALL SELECT 'postings', src_row, requester FROM postings
"""


@settings(max_examples=1500, deadline=None, database=None)
@given(names, names, st.sampled_from([0, 50, 80]))
def test_name_similarity_matches_brute_force(a, b, min_score):
    assert name_similarity(a, b, min_score) == float(
        max(min_score, brute_force.score(a, b))
    )


@pytest.mark.parametrize(
    ("a", "b", "score"),
    [
        ("BDIAX", "BDIAZ", 80),
        ("A B", "B A", 95),
        ("ING BDIAZ", "BDIAZ", 90),
        ("X" * 8 + "A", "A", 60),
    ],
)
def test_name_similarity_matches_hand_computed_scores(a, b, score):
    assert name_similarity(a, b) == name_similarity(b, a) == score


@pytest.mark.parametrize("names_per_page", [200, 1])
def test_threshold_is_exclusive_and_ties_resolve_to_earliest_entry(
    spark, monkeypatch, names_per_page
):
    monkeypatch.setattr(fuzzy, "NAMES_PER_PAGE", names_per_page)
    monkeypatch.setattr(fuzzy, "MAX_BROADCAST_PAGES", 1)
    master_df = make_requester_master(spark, "ALOPEZR", "BDIAZ", "CRUIZB", "CRUIZA")
    raw_names = ["alopezr", "ALOEPZR", "BDIAX", "CRUIZ", "cruiza", "zzzzzz", None]
    tables = {
        "requisitions": table(
            spark, "requisitions", *({"requester": name} for name in raw_names)
        )
    }

    def get_corrected_names(threshold):
        result_df = correct_requesters(tables, master_df, threshold)
        return [
            row[1]
            for row in collect_sorted(result_df, "src_row", "requester_corrected")
        ]

    assert get_corrected_names(80) == [
        "ALOPEZR",
        "ALOPEZR",
        "BDIAX",
        "CRUIZB",
        "CRUIZA",
        "ZZZZZZ",
        None,
    ]
    assert get_corrected_names(79)[2] == "BDIAZ"


def test_every_spelling_is_scored_against_every_known_requester(spark, folder):
    master_rows = (
        database(folder).sql("SELECT user_id FROM requester_master").fetchall()
    )
    expected = [
        (name, user_id, float(brute_force.score(name, user_id)))
        for name in corrections(folder)
        for (user_id,) in master_rows
    ]
    assert_same_rows(cleaning.requester_scores(spark, folder).collect(), expected)


def test_fuzzy_correct_applies_corrections_to_every_row(spark, folder):
    expected = []
    for table_name, src_row, raw_name in (
        database(folder).sql(ALL_REQUESTERS_SQL).fetchall()
    ):
        name = raw_name and raw_name.upper()
        match = corrections(folder).get(name)
        expected.append((table_name, src_row, name, match or name, match is not None))
    assert_same_rows(cleaning.fuzzy_correct(spark, folder).collect(), expected)
