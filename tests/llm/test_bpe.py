from __future__ import annotations

import hashlib
import string
import struct
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from abasto.llm import bpe, queries
from abasto.llm.bpe.automaton import NO_TOKEN, TransitionTable, compile_merges
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    corpus,
    sample_rows,
)
from tests.support import create_df, collect_sorted


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    """Return a function that computes reference token ids and decoded text with ``tokenizers``."""
    reference = Tokenizer.from_file(queries.resolve_tokenizer_path())

    def round_trip(text: str | None) -> tuple[list[int], str]:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        return ids, reference.decode(ids, skip_special_tokens=False)

    return round_trip


def merge_by_rank(word: tuple, merges: list[tuple]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        while (left, right) in (pairs := list(pairwise(tokens))):
            index = pairs.index((left, right))
            tokens[index : index + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(8))
def test_automaton_matches_merge_by_rank_on_all_short_words(seed):
    rng = Random(seed)
    labels = ["a", "b", "."]
    merges = []
    while len(merges) < 14:
        left, right = (rng.randrange(len(labels)) for _ in range(2))
        if "." not in labels[left] and labels[left] + labels[right] not in labels:
            merges.append((left, right, len(labels)))
            labels.append(labels[left] + labels[right])
    automaton = compile_merges(labels, {0: 1, 1: 2, 2: 3}, merges)
    words = [(*letters, 2) for n in range(10) for letters in product((0, 1), repeat=n)]
    tokens = automaton.walk(
        np.concatenate(words) + 1, np.array([len(word) for word in words])
    )
    expected = [token for word in words for token in merge_by_rank(word, merges)]
    assert tokens[tokens != NO_TOKEN].tolist() == expected


TEXT_FRAGMENTS = st.text() | st.sampled_from(
    ["<|endoftext|>", "'s", "'LL", " ", "\n", "́", "aaaa", "Σ"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=6).map("".join), min_size=1, max_size=4)
)
def test_round_trip_matches_reference_tokenizer(tokenizer, library, texts):
    (ids,) = tokenizer.encode(pa.array(texts))
    round_trips = zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist())
    assert list(round_trips) == list(map(library, texts))


def test_long_word_avoids_per_token_numpy_calls(tokenizer, library, monkeypatch):
    rng = Random(1)
    calls = []
    original_exist = TransitionTable.exist
    monkeypatch.setattr(
        TransitionTable, "exist", lambda *args: calls.append(1) or original_exist(*args)
    )
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=n))
        for n in [200_000, *range(1, 60)]
    ]
    (ids,) = tokenizer.encode(pa.array([" ".join(words)]))
    assert ids.to_pylist() == [library(" ".join(words))[0]]
    assert 0 < len(calls) < 200


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="Set TOKENIZER_DIR"):
        queries.load_default_tokenizer()


def test_edge_case_rows_match_reference_tokenizer(spark, tokenizer, library):
    rows = EDGE_CASE_ROWS + [(1, "a</w> <|startoftext|><|endoftext|>b<|ENDOFTEXT|>")]
    result = collect_checking_passthrough(
        bpe.decode(bpe.encode(corpus(spark, rows), tokenizer), tokenizer)
    )
    assert len(result) == len(rows)
    assert all((row.token_ids, row.decoded) == library(row.text) for row in result)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    ids_df = create_df(
        spark, "n int, token_ids array<int>", [(1, None), (2, [None, -1, 320, 10**6])]
    )
    assert collect_sorted(bpe.decode(ids_df, tokenizer), "n", "decoded") == [
        (1, ""),
        (2, "a</w>"),
    ]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="word ends"):
        bpe.load_tokenizer(queries.resolve_tokenizer_path(name="byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="before its parts"):
        compile_merges(["a", "aa", "aaa"], {0: 1}, [(1, 0, 2), (0, 0, 1)])


def test_query_digests_match_reference_tokenizer(spark, sample, library):
    def compute_digests(text: str) -> tuple:
        ids, decoded = library(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = sorted(
        (doc_id, *compute_digests(text)) for doc_id, text in sample_rows(sample)
    )
    assert collect_sorted(queries.bpe_tokens(spark, sample)) == expected
