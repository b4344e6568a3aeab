"""All addresses, numbers and keys in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import re
from itertools import permutations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from abasto.llm import pii, queries
from abasto.llm.pii.detection import (
    OVERLAP,
    WINDOW,
    CandidateSpan,
    propose_spans,
    reconcile,
)
from abasto.llm.pii.examples import (
    LONG_HARD_NEGATIVE_FORMATS,
    HARD_NEGATIVE_FORMATS,
    PII_FORMATS,
    generate_examples,
    generate_random_value,
)
from abasto.llm.pii.network import (
    ALLOWED_TRANSITIONS,
    N_TAGS,
    Tagger,
    encode_character_classes,
)
from abasto.llm.pii.patterns import PATTERN_KINDS, Span, find_pattern_spans
from abasto.llm.pii.training import compute_loss_and_gradients, init_random_tagger
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    corpus,
    sample_rows,
)
from tests.support import create_df

TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    "+",
    " ",
    "(",
    "1",
    "0255",
    "256",
    "x@y.z",
    "1.2.3.4",
    "é",
    "٣",
]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 555 555 0100"]

# Formats absent from the training examples; those under the None key are not PII.
UNSEEN_FORMATS = {
    "email": ("W+W@W.T", "W-W@W.W.T", "W.W[at]W[dot]T"),
    "ip": ("N.N.N[.]N",),
    "card": ("####-######-#####", "#### #### #### #### ###"),
    "phone": ("+## # ## ## ## ##", "(0##) #### ####", "(###) ### ####"),
    "secret": ('K="{BBBB}"', "W_K={HHHHHH}"),
    None: (
        "20######-######",
        "N.N x N.N",
        "M-M-M",
        "INV-####-######",
        "N N N",
        "L.###",
        "HHHHHH",
    ),
}


@pytest.fixture(scope="module")
def tagger(spark, sample):
    docs_df = queries.read_corpus_table(spark, sample)
    return pii.fit_tagger(pii.planted_examples(docs_df.filter("doc_id < 800")))


def predict_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    return [
        reconcile(text, candidates, [])
        for text, candidates in zip(texts, propose_spans(texts, tagger))
    ]


def make_noisy_tagger(seed: int) -> Tagger:
    rng = np.random.default_rng(seed)
    return Tagger(
        *(w + rng.normal(0, 0.3, w.shape) for w in init_random_tagger(3, rng))
    )


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_brute_force(text):
    assert find_pattern_spans(text) == brute_force.pattern_spans(text)


def test_long_runs_do_not_cause_catastrophic_backtracking():
    text = f"{'a' * 10**6} {'1' * 10**6} 1.2.3.{'0' * 10**4}7 {'@a.b' * 10**4}"
    assert {span.kind for span in find_pattern_spans(text)} == {"ip", "email"}


def test_gradients_match_finite_differences():
    network = make_noisy_tagger(0)
    rng = np.random.default_rng(1)
    char_classes = encode_character_classes(["ab@c.de", "1.2 x"], 7)
    tags = np.array([[1, 6, 6, 6, 6, 6, 6], [7, 7, 7, 0, 0, 0, 0]]).T
    _, gradients = compute_loss_and_gradients(network, char_classes, tags)
    for name, weights, gradient in zip(Tagger._fields, network, gradients):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_plus, loss_minus = (
            compute_loss_and_gradients(
                network._replace(**{name: perturbed}), char_classes, tags
            )[0]
            for perturbed in (weights + step, weights - step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-13
        )


@pytest.mark.parametrize("seed", range(4))
def test_decoding_finds_highest_scoring_path(seed):
    network = make_noisy_tagger(seed)
    char_classes = encode_character_classes(["a1@. "], 5)
    emission_scores = (network.output @ network.states(char_classes))[:, :, 0]
    paths = np.array(list(product(range(N_TAGS), repeat=5)))
    transition_scores = np.where(ALLOWED_TRANSITIONS, network.transitions, -np.inf)[
        paths[:, :-1], paths[:, 1:]
    ]
    best_path = paths[
        (
            emission_scores[np.arange(5), paths].sum(axis=1)
            + transition_scores.sum(axis=1)
        ).argmax()
    ]
    _, tags, _ = network.decode(char_classes)
    assert tags.ravel().tolist() == (best_path.tolist() if best_path.any() else [])


def test_exact_match_precision_and_recall_on_held_out_spans(tagger, sample):
    passages = [text[:200] for doc_id, text in sample_rows(sample) if doc_id >= 800]
    examples = generate_examples(passages, 400, seed=1)
    predictions = predict_spans(tagger, [example.text for example in examples])
    n_correct = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predictions, examples)
    )
    assert n_correct / sum(map(len, predictions)) > 0.95
    assert n_correct / sum(len(example.spans) for example in examples) > 0.95


def test_tagger_generalizes_to_unseen_formats(tagger, sample, record_property):
    training_formats = set().union(
        *PII_FORMATS.values(), HARD_NEGATIVE_FORMATS, LONG_HARD_NEGATIVE_FORMATS
    )
    assert training_formats.isdisjoint(set().union(*UNSEEN_FORMATS.values()))
    rng = Random(5)
    held_out_text = " ".join(
        text for doc_id, text in sample_rows(sample) if doc_id >= 800
    )
    words = [word for word in held_out_text.split() if word.isalpha()]
    texts = []
    labels = []
    for kind, template in [
        (kind, fmt) for kind in UNSEEN_FORMATS for fmt in UNSEEN_FORMATS[kind]
    ] * 30:
        value = generate_random_value(
            template if "{" in template else f"{{{template}}}", words, rng
        )
        annotated_text = " ".join([*rng.sample(words, 6), value, *rng.sample(words, 6)])
        texts.append(re.sub("[{}]", "", annotated_text))
        labels.append(
            kind and (annotated_text.index("{"), annotated_text.index("}") - 1)
        )
    predictions = [
        [span[1:] for span in spans] for spans in predict_spans(tagger, texts)
    ]
    flagged_labels = [label for label, spans in zip(labels, predictions) if spans]
    n_positives = sum(map(bool, labels))
    n_true_positives = sum(map(bool, flagged_labels))
    n_exact = sum([label] == spans for label, spans in zip(labels, predictions))
    metrics = (
        n_true_positives / len(flagged_labels),
        n_true_positives / n_positives,
        n_exact / n_positives,
    )
    record_property("precision, recall, exact", metrics)
    assert metrics[0] > 0.9 and metrics[1] > 0.75 and metrics[2] > 0.6


def test_ignores_non_pii_numbers_and_hashes(tagger):
    values = [
        "1700000000000",
        "12 15 18 21 24",
        "9fceb02d0ae598e95dc970b74767f19372d61af8",
    ]
    texts = [f"it was {value} in the end" for value in [*values, "020 7946 0958"]]
    assert predict_spans(tagger, texts) == [[], [], [], [("phone", 7, 20)]]


def test_windowed_decoding_agrees_with_full_text_decoding(
    tagger, sample, record_property
):
    passages = [text[:200] for doc_id, text in sample_rows(sample) if doc_id >= 800]
    examples = [example.text for example in generate_examples(passages, 400, seed=2)]
    texts = [" ".join(examples[start : start + 20]) for start in range(0, 400, 20)]
    candidates = propose_spans(texts, tagger, window=max(map(len, texts)) + OVERLAP)
    full_text_spans = {
        (n, s)
        for n, text in enumerate(texts)
        for s in reconcile(text, candidates[n], [])
    }
    windowed_spans = {
        (n, span)
        for n, spans in enumerate(predict_spans(tagger, texts))
        for span in spans
    }
    record_property(
        "spans, differing",
        (len(full_text_spans), len(full_text_spans ^ windowed_spans)),
    )
    assert len(full_text_spans) > 1_500 and len(
        full_text_spans ^ windowed_spans
    ) < 0.01 * len(full_text_spans)


def test_reconcile_keeps_short_spans_and_breaks_ties_by_earliest_end():
    tied = [
        CandidateSpan(*span, 3.0)
        for span in (("phone", 4, 12), ("ip", 2, 9), ("card", 0, 9))
    ]
    for candidates in permutations([*tied, CandidateSpan("secret", 14, 17, 0.5)]):
        assert reconcile("word " * 4, candidates, []) == [
            ("card", 0, 9),
            ("secret", 14, 17),
        ]


def test_span_crossing_window_boundary_is_detected_once(tagger):
    card = "1234 5678 9012 3456"
    filler = "the and of to is that " * 40
    starts = range(WINDOW - OVERLAP - len(card) - 2, WINDOW + 2)
    texts = [f"{filler[: start - 1]} {card} {filler}" for start in starts]
    assert predict_spans(tagger, texts) == [
        [("card", start, start + 19)] for start in starts
    ]


def test_reconcile_merges_fragments_and_resolves_conflicts_by_score():
    candidates = [
        CandidateSpan("secret", 0, 30, 5.0),
        CandidateSpan("secret", 20, 50, 4.0),
        CandidateSpan("card", 60, 80, 7.0),
        CandidateSpan("phone", 55, 68, 4.0),
        CandidateSpan("ip", 70, 85, 4.0),
        CandidateSpan("phone", 88, 99, 9.0),
    ]
    spans = reconcile("0" * 100, candidates, [Span("card", 90, 100)])
    assert spans == [
        ("secret", 0, 50),
        ("phone", 55, 68),
        ("ip", 70, 85),
        ("card", 90, 100),
    ]


def test_redacts_pii_and_handles_edge_case_rows(spark, tagger):
    rows = EDGE_CASE_ROWS + [
        (1, "🙂 to ann@mail.example.com or (555) 555-0100 and 10.0.0.1 is the end")
    ]
    result = collect_checking_passthrough(
        pii.redact(pii.find_personal_data(corpus(spark, rows), tagger))
    )
    texts = {row.doc_id: row.text for row in result}
    assert len(result) == len(rows)
    assert texts[1] == "🙂 to <EMAIL> or <PHONE> and <IP> is the end"
    assert [texts[doc_id] for doc_id in (9001, 9002, 9004, 9008)] == [
        None,
        "",
        "one",
        "x" * 20_000,
    ]


def test_trains_on_hand_labelled_rows(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [
        ("at a@b.example", [("email", 3, 14), ("ip", 4, 6), ("ip", 0, 1)]),
        (None, None),
    ]
    examples = pii.labelled_sample(create_df(spark, schema, rows))
    tagger = pii.fit_tagger(examples * 20, steps=60)
    assert predict_spans(tagger, ["at a@b.example\nat"]) == [[("email", 3, 14)]]


def test_personal_data_query_keeps_pattern_spans_and_ignores_clean_texts(spark, sample):
    texts = dict(sample_rows(sample))
    rows = queries.personal_data(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        expected = brute_force.pattern_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in expected]
        kinds = [kind for kind, _, _ in expected]
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == list(
            map(kinds.count, PATTERN_KINDS)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        card_matches = re.finditer(r"(?<=\D )\d{16}(?= \D)", text)
        unvalidated_card_spans = [
            f"card:{match.start()}:{match.end()}" for match in card_matches
        ]
        assert {*serialized_spans, *unvalidated_card_spans} <= set(row.spans.split(","))
        assert not row.spans or re.search(r"\d\d|@", text)
