from __future__ import annotations

import hashlib
import re
from random import Random

import pytest
from pyspark.sql.functions import expr

from abasto.llm import queries
from abasto.llm.decontamination import (
    build_benchmark_windows,
    detect_contamination,
    drop_contaminated,
)
from abasto.llm.phrase_index import PhraseIndex, build_index
from abasto.sources.store import read_published
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    corpus,
    generate_words,
    sample_rows,
)
from tests.support import (
    create_df,
    sorted_rows,
    get_physical_plan,
    collect_sorted,
    settings,
)

QUESTION = [f"q{n}" for n in range(20)]
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:18])),
    (10, "Short, ITEM!"),
    (3, "漢字 🙂 x y"),
    (4, "..."),
    (5, None),
    (None, "the smallest id"),
]
ROWS = EDGE_CASE_ROWS + [
    (1, "-".join(QUESTION).upper()),
    (2, " ".join(QUESTION[:13] + generate_words(Random(1), 247))),
    (3, " ".join(QUESTION[:13] + generate_words(Random(2), 248))),
    (4, " ".join(QUESTION[:12])),
    (5, " ".join(QUESTION[12:])),
    (6, " ".join([*QUESTION[:6], "um", *QUESTION[6:13]])),
    (7, "short item short item, short"),
    (7, "short item short item, short"),
    (None, "a short item"),
]


@pytest.fixture
def benchmark_items(spark):
    return create_df(
        spark, "item_id bigint, text string, words string", BENCHMARK_ITEMS
    )


def test_matches_brute_force_on_edge_case_rows(spark, many_partitions, benchmark_items):
    result = detect_contamination(
        build_index(corpus(spark, ROWS)), benchmark_items, slop=1
    ).collect()
    actual = (
        (r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in result
    )
    assert sorted_rows(actual) == sorted_rows(
        brute_force.measure_contamination(ROWS, BENCHMARK_ITEMS)
    )
    by_id = {row.doc_id: row for row in result}
    assert by_id[1].item_ids == ["10", "2"]
    assert (by_id[2].contaminated, by_id[3].contaminated) == (True, False)
    assert (by_id[6].n_hit, by_id[6].near_item_ids) == (0, ["2"])


def test_duplicate_rows_are_matched_without_shuffling_by_document(
    spark, benchmark_items
):
    docs = corpus(spark, [(None, " ".join(QUESTION))] * 900)
    result_df = detect_contamination(build_index(docs), benchmark_items)
    assert [row.n_hit for row in result_df.collect()] == [len(QUESTION)] * 900
    coverage_df = build_index(docs).coverage(
        build_benchmark_windows(benchmark_items).phrases
    )
    assert not re.search(
        "Exchange.*(doc_id|text_hash)",
        get_physical_plan(result_df) + get_physical_plan(coverage_df),
    )


def test_shared_preamble_is_searched_once(spark):
    size = 5_000
    preamble = " ".join(f"rule{n}" for n in range(32))
    items = [(n, f"{preamble} question{n}") for n in range(size)]
    suffixes = (f"answer{n}" if n % 1_000 else f"question{n}" for n in range(size))
    rows = [(n, f"page{n} {preamble} {suffix}") for n, suffix in enumerate(suffixes)]
    benchmark_df = create_df(spark, "item_id bigint, text string", items)
    index = build_index(corpus(spark, rows))
    coverage_df = index.coverage(build_benchmark_windows(benchmark_df).phrases)
    assert coverage_df.selectExpr("count(*)", "max(size(labels))").first() == (size, 2)

    digest = expr("md5(array_join(item_ids, ',')) AS items")
    result_df = detect_contamination(index, benchmark_df, item_columns=[digest]).drop(
        "text_hash"
    )
    full_match, preamble_match = (
        (n_words, n_hit, hashlib.md5(",".join(ids).encode()).hexdigest(), contaminated)
        for _, n_words, n_hit, ids, contaminated in brute_force.measure_contamination(
            rows[:2], items
        )
    )
    assert collect_sorted(result_df) == [
        (n, *(preamble_match if n % 1_000 else full_match)) for n in range(size)
    ]


def test_drops_only_contaminated_rows(spark, benchmark_items):
    actual = collect_checking_passthrough(
        drop_contaminated(corpus(spark, ROWS), benchmark_items)
    )
    flags = (
        metrics[-1]
        for metrics in brute_force.measure_contamination(ROWS, BENCHMARK_ITEMS)
    )
    expected = (row for row, contaminated in zip(ROWS, flags) if not contaminated)
    assert sorted_rows((row.doc_id, row.text) for row in actual) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_finds_all_phrase_and_proximity_matches(spark, tmp_path, slop):
    rng = Random(slop)
    texts = [rng.choices("aaabbc", k=rng.randrange(40)) for _ in range(30)]
    phrases = [
        rng.choices("abcd", (4, 3, 2, 1), k=rng.randint(1, 6)) for _ in range(40)
    ]
    build_index(
        corpus(spark, enumerate(map(" ".join, texts))), str(tmp_path), segment_bytes=150
    )
    index = PhraseIndex(read_published(spark, str(tmp_path), "index"))
    phrases_df = create_df(
        spark, "label int, words array<string>", [*enumerate(phrases), (98, []), (99,)]
    )
    expected = [
        (doc_id, label, *match)
        for doc_id, words in enumerate(texts)
        for label, phrase in enumerate(phrases)
        for match in brute_force.find_phrase_matches(words, phrase, slop)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        matches_df = index.search(phrases_df, slop)
        assert (
            collect_sorted(matches_df, "doc_id", "label", "start", "end", "n_gaps")
            == expected
        )


def test_query_matches_brute_force(spark, sample):
    reference = brute_force.measure_contamination(
        sample_rows(sample), sample_rows(sample, "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in reference
    ]
    assert any(row[-1] for row in expected)
    result_df = queries.benchmark_overlap(spark, sample)
    assert collect_sorted(result_df.drop("n_near_items")) == sorted(expected)
