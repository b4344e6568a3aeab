from __future__ import annotations

import time
from random import Random

import pytest

from abasto.llm import queries
from abasto.llm.quality import (
    RULES,
    DocumentMetrics,
    QualityRule,
    apply_rule_cascade,
    estimate_rules,
    evaluate_quality,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    corpus,
    generate_words,
    sample_rows,
)
from tests.support import collect_sorted

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORDS = generate_words(Random(0), 50)
CLEAN_TEXT = " ".join(WORDS)

# One text per quality rule, constructed to violate that rule.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": CLEAN_TEXT + "\nmore" * 4,
    "symbols": CLEAN_TEXT.replace("the", "the##").replace("of", "of##"),
    "word_length": f"{CLEAN_TEXT} {'x' * 400}",
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": f"{CLEAN_TEXT} {' '.join(map(str, range(20)))}",
    "bullet_list": "\n".join(f"•{word}{n} {word}" for n, word in enumerate(WORDS)),
    "cut_off_lines": CLEAN_TEXT + "\none...\ntwo…\nthree...",
    "no_stop_words": CLEAN_TEXT.replace(" ", "x "),
}


@pytest.mark.parametrize("name", [None, *LOW_QUALITY_TEXTS])
def test_each_rule_rejects_only_matching_low_quality_text(name):
    metrics = DocumentMetrics(text=LOW_QUALITY_TEXTS.get(name, CLEAN_TEXT))
    assert [rule.name for rule in RULES if rule.rejects(metrics)] == [name] * bool(name)


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def make_rule(name: str, delay_seconds: float, n_rejected: int) -> QualityRule:
        return QualityRule(
            name, lambda m: time.sleep(delay_seconds) or int(m["text"]) < n_rejected
        )

    docs_df = corpus(spark, [(n, str(n)) for n in range(10)])
    rules = [
        make_rule("idle", 0, 0),
        make_rule("slow", 0.2, 9),
        make_rule("quick", 0.002, 3),
    ]
    rejection_rates = [
        (e.rule.name, e.rejection_rate) for e in estimate_rules(docs_df, rules)
    ]
    assert rejection_rates == [("quick", 0.3), ("slow", 0.9), ("idle", 0.0)]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        QualityRule("empty", lambda m: not m["n_words"]),
        QualityRule("two", lambda m: 1 / m["n_words"] < 1),
    ]
    result_df = apply_rule_cascade(
        corpus(spark, [(1, None), (2, "a"), (3, "a b")]), rules
    )
    expected = [(1, False, "empty"), (2, True, None), (3, False, "two")]
    assert collect_sorted(result_df, "doc_id", "kept", "rejected_by") == expected


def test_counts_match_brute_force_and_filtering_is_independent_of_rule_order(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                CLEAN_TEXT,
                "a a a a\n \n \na a a a\n a a a a",
                *LOW_QUALITY_TEXTS.values(),
            ]
        ),
    ]
    result = collect_checking_passthrough(
        evaluate_quality(corpus(spark, rows), report=COUNT_COLUMNS, sample_size=5)
    )
    assert len(result) == len(rows)
    for row in result:
        assert tuple(
            row[name] for name in COUNT_COLUMNS
        ) == brute_force.compute_quality_counts(row.text)
        assert row.kept != any(
            rule.rejects(DocumentMetrics(text=row.text or "")) for rule in RULES
        )


def test_quality_verdicts_query_agrees_with_sample_labels(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample).collect()
    }
    for doc_id, text in sample_rows(sample):
        row, counts = rows_by_id[doc_id], brute_force.compute_quality_counts(text)
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.base_failed and row.kept)
    labelled_rows = [
        (rows_by_id[doc_id], label) for doc_id, label in sample_rows(sample, "labels")
    ]
    matches = [row.kept == label for row, label in labelled_rows if not row.base_failed]
    assert sum(matches) / len(matches) > 0.98
