from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit, xxhash64

from abasto.llm import queries
from abasto.llm.mixing import (
    build_mixed_corpus,
    plan_mix,
    assign_cyclic_weights,
    compute_source_targets,
    type_token_ratio,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    corpus,
    generate_words,
    sample_rows,
)
from tests.support import create_df, collect_sorted, settings

DOCS_SCHEMA = "doc_id bigint, source string, tokens bigint, worth double, text string"


def make_weights_df(spark, weights: dict):
    return create_df(spark, "source string, weight double", weights.items())


def run_plan_mix(spark, rows: list[tuple], weights: dict, **options):
    docs_df = create_df(spark, DOCS_SCHEMA, rows)
    weights_df = make_weights_df(spark, weights)
    return plan_mix(
        docs_df, weights_df, size=col("tokens"), importance=col("worth"), **options
    )


def totals(rows, column: str) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row.source] += row[column]
    return sums


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "é", "￮", "🙂", None]
    docs_df = create_df(
        spark, "source string", [(source,) for source in sources[::-1] * 2]
    )
    assert dict(assign_cyclic_weights(docs_df, (1, 2, 3)).collect()) == dict(
        zip(sources, cycle((1, 2, 3)))
    )


@pytest.mark.parametrize(("share", "max_copies"), [(1, 3), (0.25, 1), (2.5, 3), (9, 2)])
def test_targets_match_iterative_redistribution_of_excess(
    spark, many_partitions, share, max_copies
):
    rng = Random(share)
    sizes = {f"s{n}": int(rng.paretovariate(0.7)) - 1 for n in range(200)} | {None: 40}
    weights = {source: rng.choice([0, 0.5, 1, 2, 3]) for source in list(sizes)[5:]}
    sizes_df = create_df(spark, "source string, source_size bigint", sizes.items())
    targets_df = compute_source_targets(
        sizes_df, make_weights_df(spark, weights | {"absent": 7}), share, max_copies
    )
    expected = brute_force.source_targets(sizes, weights, share, max_copies)
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        expected, rel=1e-12
    )


def test_each_stratum_samples_rows_with_lowest_odds_ratios(spark, many_partitions):
    rng = Random(1)
    rows = [
        (n, "ab"[n % 3 == 0], rng.choice([10, 90]), rng.random(), "")
        for n in range(900)
    ]
    plan_df = run_plan_mix(spark, rows, {"a": 1, "b": 3}, seed=5)
    uniform = expr(f"(pmod(xxhash64(5L, doc_id, text_hash), {2**52}) + 0.5D) / {2**52}")
    strata = defaultdict(list)
    for row in plan_df.withColumn("u", uniform).collect():
        strata[row.source, row["size"]].append(row)
    for stratum in strata.values():
        base_copies = math.floor(stratum[0].target / stratum[0].source_size)
        sampled_ids = {row.doc_id for row in stratum if row.copies == base_copies + 1}
        total_importance = sum(rows[row.doc_id][3] for row in stratum)
        odds_ratios = {}
        for row in stratum:
            inclusion_prob = min(
                len(sampled_ids) * rows[row.doc_id][3] / total_importance, 1
            )
            assert row.inclusion == pytest.approx(
                inclusion_prob
            ) and row.copies - base_copies in (0, 1)
            odds_ratios[row.doc_id] = (
                row.u / (1 - row.u) * (1 - inclusion_prob) / inclusion_prob
            )
        assert sampled_ids and sampled_ids == set(
            sorted(odds_ratios, key=odds_ratios.get)[: len(sampled_ids)]
        )


def test_sample_has_fixed_size_and_requested_inclusion_probabilities(spark):
    rows = [(n, "a", 50, (1.0, 3.0, 6.0)[n % 3], "") for n in range(30_000)]
    samples = []
    for seed in (1, 2):
        plan_df = run_plan_mix(spark, rows, {"a": 1}, share=0.4, seed=seed)
        samples.append(
            {
                doc_id
                for (doc_id,) in collect_sorted(plan_df.filter("copies = 1"), "doc_id")
            }
        )
        group_counts = Counter(doc_id % 3 for doc_id in samples[-1])
        assert group_counts.total() == 12_000
        assert [group_counts[group] for group in range(3)] == pytest.approx(
            [1_200, 3_600, 7_200], abs=150
        )
    assert samples[0] != samples[1]


def test_short_documents_compensate_for_oversized_one_and_invalid_importances_rank_last(
    spark,
):
    rows = [(0, "a", 20_000, 1.0, "")] + [(n, "a", 100, 1.0, "") for n in range(1, 197)]
    rows += [
        (-n, "a", 100, importance, "")
        for n, importance in enumerate([None, math.nan, 0.0, -1.0], 1)
    ]
    plan_rows = run_plan_mix(spark, rows, {"a": 1}, share=0.3).collect()
    assert totals(plan_rows, "taken") == {"a": 12_000}
    assert all(row.copies == 0 for row in plan_rows if row.doc_id <= 0)


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark, many_partitions):
    rng = Random(2)
    rows = (
        EDGE_CASE_ROWS
        + [(n, " ".join(generate_words(rng, n))) for n in range(90)]
        + [(5, "again")] * 11
    )
    source = expr(
        "CASE pmod(doc_id, 4) WHEN 0 THEN 'a' WHEN 1 THEN 'b' WHEN 2 THEN '' END"
    )
    conflicting_columns = dict.fromkeys(
        ["size", "importance", "copies", "target", "copy"], lit("old")
    )
    docs_df = corpus(spark, rows).withColumns(conflicting_columns | {"source": source})
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    plan_df = plan_mix(docs_df, weights_df, importance=type_token_ratio())
    sizes = [
        (doc_id, len(re.findall(r"[^ \t-\r]+", text or ""))) for doc_id, text in rows
    ]
    assert Counter(collect_sorted(plan_df, "doc_id", "size")) == Counter(sizes)

    no_broadcast_conf = {
        f"spark.sql.{prefix}autoBroadcastJoinThreshold": "-1"
        for prefix in ("", "adaptive.")
    }
    with settings(spark, no_broadcast_conf | {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_plan_df = plan_mix(
            docs_df.repartition(7), weights_df, importance=type_token_ratio()
        )
    assert collect_sorted(repartitioned_plan_df) == collect_sorted(plan_df)

    mixed_rows = collect_checking_passthrough(
        build_mixed_corpus(docs_df, plan_df).withColumn("hash", xxhash64("text"))
    )
    expected = (
        (r.doc_id, r.text_hash, n + 1)
        for r in plan_df.collect()
        for n in range(r.copies)
    )
    assert Counter(
        (row.doc_id, row.hash, row["copy"]) for row in mixed_rows
    ) == Counter(expected)
    assert all(row.text.strip() for row in mixed_rows)


def test_source_mix_query_meets_source_targets_within_tolerance(spark, sample):
    rows = queries.source_mix(spark, sample).collect()
    sizes = {
        doc_id: len(re.findall(r"[^ \t-\r]+", text))
        for doc_id, text in sample_rows(sample)
    }
    assert {row.doc_id: row["size"] for row in rows} == sizes
    source_sizes = totals(rows, "size")
    weights = dict(zip(sorted(source_sizes), cycle((1, 2, 3))))
    targets = brute_force.source_targets(source_sizes, weights)
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row["size"] <= 3 * row["size"]
    assert dict(totals(rows, "taken")) == pytest.approx(targets, rel=0.03)
