from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise, starmap
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from abasto.llm import queries
from abasto.llm.sharding import (
    GroupRange,
    _find_minimax_boundaries,
    assign_shards,
    write_shards,
)
from tests.llm.brute_force import compute_min_max_shard_size
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    corpus,
    sample_rows,
)
from tests.support import create_df, collect_sorted


def sum_shard_sizes(rows) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.shard] += row["size"]
    return totals


def assert_slots_are_contiguous(rows) -> None:
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def run_sharding_by_size(spark, sizes, n_shards, fan_out=256):
    df = create_df(spark, "doc_id bigint, bytes bigint", enumerate(sizes))
    sharded_df = assign_shards(df, n_shards, col("doc_id"), col("bytes"), fan_out)
    return sorted(sharded_df.collect())


@pytest.mark.parametrize(
    ("seed", "n_shards", "fan_out"), [(1, 7, 4), (2, 12, 16), (3, 1, 256)]
)
def test_minimizes_max_shard_size(spark, many_partitions, seed, n_shards, fan_out):
    rng = Random(seed)
    sizes = [int(rng.paretovariate(1.3) * 10) - 10 for _ in range(300)]
    rows = run_sharding_by_size(spark, sizes, n_shards, fan_out)
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    assert set(sum_shard_sizes(rows)) == set(range(n_shards))
    assert max(sum_shard_sizes(rows).values()) == compute_min_max_shard_size(
        sizes, n_shards
    )
    assert_slots_are_contiguous(rows)


@pytest.mark.parametrize(
    ("sizes", "n_shards", "shards"),
    [
        ([1, 1, 1, 1, 100, 1, 1], 4, [0, 0, 1, 1, 2, 3, 3]),
        ([1] * 6 + [100] + [1] * 5, 4, [0, 0, 0, 1, 1, 1, 2, 3, 3, 3, 3, 3]),
        ([5, 5, 5, 5, 5], 4, [0, 1, 2, 2, 3]),
        ([3, None, -1], 5, [0, 1, 2]),
        ([], 3, []),
    ],
    ids=[
        "oversized group",
        "room before it",
        "ties",
        "fewer groups than shards",
        "empty",
    ],
)
def test_avoids_empty_shards_when_possible(spark, sizes, n_shards, shards):
    assert [row.shard for row in run_sharding_by_size(spark, sizes, n_shards)] == shards


def test_trailing_shards_are_not_underfilled(spark):
    rows = run_sharding_by_size(spark, [100] * 1_001, 40)
    assert sorted(sum_shard_sizes(rows).values()) == [2_500] * 39 + [2_600]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 3, 5, 9]), min_size=1, max_size=40),
    st.integers(1, 8),
)
def test_refining_coarse_ranges_converges_to_optimal_boundaries(sizes, n_shards):
    def make_range(start: int, end: int) -> GroupRange:
        return GroupRange(start, 0, end - start, sum(sizes[start:end]))

    ranges, refined_ranges = [], [make_range(0, len(sizes))]
    while refined_ranges != ranges:
        ranges, starts = refined_ranges, {r.first_row for r in refined_ranges}
        boundaries, visited_indices = _find_minimax_boundaries(ranges, n_shards)
        starts |= {
            r.first_row + r.n_groups // 2
            for i, r in enumerate(ranges)
            if i in visited_indices
        }
        refined_ranges = list(
            starmap(make_range, pairwise([*sorted(starts), len(sizes)]))
        )
    ends = [
        ranges[boundary].first_row if boundary < len(ranges) else len(sizes)
        for boundary in boundaries
    ]
    assert (
        ends
        == _find_minimax_boundaries(
            [make_range(n, n + 1) for n in range(len(sizes))], n_shards
        )[0]
    )
    shards = [sizes[start:end] for start, end in pairwise([0, *ends])]
    assert ends[-1] == len(sizes) and sum(map(bool, shards)) == min(
        n_shards, len(sizes)
    )
    assert max(map(sum, shards)) == compute_min_max_shard_size(sizes, n_shards)


def test_duplicate_texts_are_colocated_and_written_by_shard(
    spark, many_partitions, tmp_path
):
    rows = EDGE_CASE_ROWS + [
        (n, "copy" if n % 3 == 0 else f"text {n}") for n in range(120)
    ]
    sharded_df = assign_shards(corpus(spark, rows), 5)
    sharded_rows = collect_checking_passthrough(sharded_df)
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert all(
        row["size"] == len((row.text or "").encode()) + 16 for row in sharded_rows
    )
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(
        {text for _, text in rows}
    )
    assert_slots_are_contiguous(sharded_rows)
    written_df = spark.read.parquet(write_shards(sharded_df, str(tmp_path)))
    assert collect_sorted(written_df, "shard", "slot", "text") == collect_sorted(
        sharded_df, "shard", "slot", "text"
    )


def test_document_shards_query_produces_forty_balanced_shards(spark, sample):
    rows = queries.document_shards(spark, sample).collect()
    expected = {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in sample_rows(sample)
    }
    assert {row.doc_id: (row["size"], row.text_crc32) for row in rows} == expected
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    max_group_size = max(
        size * count for (size, _), count in Counter(expected.values()).items()
    )
    assert set(sum_shard_sizes(rows)) == set(range(40))
    assert (
        max(sum_shard_sizes(rows).values()) - min(sum_shard_sizes(rows).values())
        <= max_group_size
    )
    assert_slots_are_contiguous(rows)
