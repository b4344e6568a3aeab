from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from abasto.llm import queries
from abasto.llm.language import (
    ProfileSpace,
    drop_unknown_languages,
    fit_languages,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    corpus,
    sample_rows,
)
from tests.support import create_df, collect_sorted

ENGLISH = "the weather was fine and they went out into the garden with their mother"
LABELLED = [
    ("en", ENGLISH),
    ("en-copy", ENGLISH),
    ("de", "das Wetter war schön und sie gingen mit ihrer Mutter in den Garten"),
    ("digits", "123"),
    ("nothing", None),
    (None, "unlabelled"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(create_df(spark, "lang string, text string", LABELLED))


def compute_reference_profile(space: ProfileSpace, text: str) -> np.ndarray:
    words = "".join(char.lower()[0] if char.isalpha() else " " for char in text).split()
    letters = " " * (space.gram_length - 1) + "".join(f"{word} " for word in words)
    profile = np.zeros(space.dimensions)
    for start in range(len(letters) - space.gram_length + 1):
        ngram = enumerate(letters[start : start + space.gram_length])
        profile += np.prod(
            [np.roll(space.letter_vector(c), position) for position, c in ngram], axis=0
        )
    return profile


@settings(deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=4), st.integers(1, 4))
def test_profiles_match_reference_implementation(texts, gram_length):
    space = ProfileSpace(100, gram_length)
    expected = [compute_reference_profile(space, text) for text in texts]
    assert np.array_equal(space.profiles(texts, range(len(texts))), expected)


def test_fit_builds_prototypes_from_labelled_text(spark, model):
    assert model.languages == ("de", "en", "en-copy")
    assert np.array_equal(
        model.prototypes[1], compute_reference_profile(model.space, ENGLISH)
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(
            create_df(spark, "lang string, text string", LABELLED), max_languages=2
        )


def test_predictions_and_scores_match_reference_cosine_similarity(
    spark, many_partitions, sample
):
    rows = [
        (lang, text[:120])
        for lang, text in sample_rows(sample, "documents", "lang", "text")
    ]
    space = ProfileSpace(256)
    training_rows = rows[:60]
    texts = [text for _, text in rows[60:120]]
    prototypes = {
        lang: sum(
            compute_reference_profile(space, text)
            for label, text in training_rows
            if label == lang
        )
        for lang in sorted({lang for lang, _ in training_rows})
    }
    model = fit_languages(
        create_df(spark, "lang string, text string", training_rows).repartition(3),
        space,
    )
    for row in identify_languages(corpus(spark, enumerate(texts)), model).collect():
        profile = compute_reference_profile(space, row.text)
        similarities = {
            lang: profile
            @ prototype
            / (np.linalg.norm(profile) * np.linalg.norm(prototype))
            for lang, prototype in prototypes.items()
            if profile.any()
        }
        expected_lang = max(similarities, key=similarities.get, default="und")
        assert (row.lang_pred, row.score) == (
            expected_lang,
            pytest.approx(max([0, *similarities.values()])),
        )


def test_handles_edge_case_rows_and_ties(spark, model):
    result = collect_checking_passthrough(
        identify_languages(
            corpus(spark, [*EDGE_CASE_ROWS, (1, ENGLISH.upper())]), model
        )
    )
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in result}
    assert len(result) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in result
    )
    assert predictions[1] == ("en", pytest.approx(1))
    assert {predictions[n] for n in (9001, 9002, 9003, 9006)} == {("und", 0)}
    assert {predictions[n][0] for n in (9004, 9005, 9007, 9008)} <= set(model.languages)


def test_drops_documents_in_unknown_languages(spark, model):
    docs = corpus(
        spark, enumerate(["they went with the others", "они пошли в сад", "1", None], 1)
    )
    assert [
        row.doc_id
        for row in collect_checking_passthrough(drop_unknown_languages(docs, model))
    ] == [1]
    empty_model = fit_languages(docs.selectExpr("text", "string(NULL) AS lang"))
    assert collect_sorted(drop_unknown_languages(docs, empty_model), "doc_id") == [
        (1,),
        (2,),
    ]
    assert set(collect_sorted(identify_languages(docs, empty_model), "lang_pred")) == {
        ("und",)
    }


def test_accuracy_on_held_out_documents(spark, sample):
    languages = dict(sample_rows(sample, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in languages
    }
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98
