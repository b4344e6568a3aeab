from __future__ import annotations

import re
from random import Random

import pytest

from abasto.llm import queries
from abasto.llm.fill_in_middle import (
    CHARACTER,
    LINE,
    WORD_OR_SYMBOL,
    Sentinels,
    apply_fill_in_middle,
    restored,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_checking_passthrough,
    corpus,
)
from tests.support import get_physical_plan, collect_sorted

RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")
TEXT_FRAGMENTS = [
    "ab",
    "Z",
    " ",
    "\n",
    "\r\n",
    "é",
    "🙂",
    " ",
    "<",
    ">",
    "P",
    "S>",
    "<M",
    "$1",
    "\\",
]


def make_edge_case_rows(count: int) -> list[tuple]:
    """Generate texts with line endings, non-BMP characters, regex syntax and partial sentinels."""
    rng = Random(4)
    return [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("unit", "seed"), [(WORD_OR_SYMBOL, 1), (CHARACTER, 2), (LINE, 3)]
)
def test_matches_brute_force_and_round_trips(spark, unit, seed):
    rows = (
        EDGE_CASE_ROWS
        + make_edge_case_rows(600)
        + [(700, "a <M> b"), (701, "<P>"), (702, "x<S>")]
    )
    result_df = apply_fill_in_middle(corpus(spark, rows), seed=seed, unit=unit)
    actual = collect_checking_passthrough(result_df.withColumn("restored", restored()))
    assert len(actual) == len(rows)
    for row in actual:
        expected = brute_force.fill_in_middle(row.doc_id, row.text, unit, seed)
        assert tuple(row[name] for name in RESULT_COLUMNS) == expected
        assert row.restored == (row.text or "")
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert any(row.middle_chars == 0 for row in actual)


def test_handles_a_million_units_without_stack_overflow(spark):
    rows = [(doc_id, "ab 🙂" * 350_000) for doc_id in (1, 2)]
    expected = [
        (doc_id, *brute_force.fill_in_middle(doc_id, text)) for doc_id, text in rows
    ]
    assert (
        collect_sorted(
            apply_fill_in_middle(corpus(spark, rows)), "doc_id", *RESULT_COLUMNS
        )
        == expected
    )


def test_supports_custom_sentinels_and_rates(spark):
    sentinels = Sentinels(prefix="1$pre]", middle="\\mid}", suffix="<|suffix|>")
    docs_df = corpus(spark, [row for row in make_edge_case_rows(200) if row[1]])
    result_df = apply_fill_in_middle(
        docs_df, percent=100, spm_percent=100, sentinels=sentinels
    )
    for row in result_df.withColumn(
        "restored", restored(sentinels=sentinels)
    ).collect():
        assert row.output.startswith(sentinels.suffix) and row.restored == row.text


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>", "<b>"), ("", "x", "y"), ("##", "<m>", "<s>")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="ambiguous"):
        Sentinels(*marks)


def test_overwrites_existing_result_columns_and_replaces_invalid_utf8(spark):
    # The 0xFF byte is intentional: it never occurs in valid UTF-8.
    conflicting_columns = ", ".join(f"'old' AS {name}" for name in RESULT_COLUMNS)
    docs_df = spark.sql(
        f"SELECT 1L AS doc_id, string(X'61FF62') AS text, {conflicting_columns}"
    )
    assert collect_sorted(apply_fill_in_middle(docs_df), *RESULT_COLUMNS) == [
        brute_force.fill_in_middle(1, "a�b")
    ]


def test_plan_evaluates_each_regex_once_without_python_udfs_or_shuffle(spark, sample):
    plan = get_physical_plan(
        apply_fill_in_middle(queries.read_corpus_table(spark, sample))
    )
    assert plan.count("regexp_replace") == plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.infilling_examples(spark, sample), sample, "infilling_examples"
    )
