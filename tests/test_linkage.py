"""Tests for record linkage against brute force, and for posting matches against ground truth."""

import json
import math
from pathlib import Path
from random import Random

import numpy as np
import pytest

from abasto.operators.linkage import banded_comparison, equality, link_records
from abasto.operators.neighbourhoods import generate_candidate_pairs
from abasto.plans.orphans import match_postings
from abasto.sources.store import VersionedFolder, read_published
from abasto.sources.tables import read_tables
from tests.support import create_df, collect_sorted, get_sql_rows, table

LINKAGE_INPUT_SCHEMA = "id bigint, a int, b int, c int, day int, stratum int"


@pytest.mark.parametrize("reach", [1, 3])
def test_candidate_pairs_are_nearest_targets_within_each_block(
    spark, many_partitions, reach
):
    rng = Random(reach)

    def generate_rows(ids: range) -> list[tuple]:
        values = ([0] * 6 + [1, 2, None], [0, 1, None], range(9), [None, *range(25)])
        return [(n, *map(rng.choice, values)) for n in ids]

    def get_day(row: tuple) -> int:
        return -1 if row[4] is None else row[4]

    records = generate_rows(range(150))
    targets = generate_rows(range(100, 300))
    expected = []
    for record in records:
        for key_slice in (slice(1, 2), slice(2, 4)):
            block = [
                t
                for t in targets
                if t[key_slice] == record[key_slice] and None not in t[key_slice]
            ]
            block.sort(key=lambda target: (get_day(target), target[0]))
            position = sum(get_day(target) <= get_day(record) for target in block)
            expected += [
                (record[0], t[0])
                for t in block[max(position - reach, 0) : position + reach]
            ]
    input_dfs = (
        create_df(spark, LINKAGE_INPUT_SCHEMA, rows) for rows in (records, targets)
    )
    pairs_df = generate_candidate_pairs(*input_dfs, [["a"], ["b", "c"]], "day", reach)
    assert collect_sorted(pairs_df) == sorted(expected)


def test_model_recovers_error_rates_and_is_fixed_point_of_standard_em(spark):
    rng = Random(3)
    cardinalities = (40, 25, 6)
    error_rates = (0.05, 0.25, 0.1)
    targets = [
        (n, *map(rng.randrange, cardinalities), rng.randrange(400)) for n in range(120)
    ]
    records, ground_truth = [], {}
    for n in range(900):
        ground_truth[n] = (
            rng.randrange(120) if rng.random() < (0.9, 0.3)[n % 2] else None
        )
        non_match = (None, *map(rng.randrange, cardinalities), rng.randrange(400))
        _, *values, day = (
            non_match if ground_truth[n] is None else targets[ground_truth[n]]
        )
        noisy_values = [
            v + 1 if rng.random() < rate else v for v, rate in zip(values, error_rates)
        ]
        records.append(
            (n, *noisy_values, day + rng.randrange(6) if n % 10 else None, n % 2)
        )

    pairs = [(record[0], target[0]) for record in records for target in targets]
    links_df, model = link_records(
        create_df(spark, LINKAGE_INPUT_SCHEMA, records),
        create_df(spark, LINKAGE_INPUT_SCHEMA, targets),
        create_df(spark, "record_id bigint, target_id bigint", pairs),
        [
            *map(equality, "abc"),
            banded_comparison("lag", "record.day - target.day", [5]),
        ],
        n_strata=2,
    )
    assert [m[1] for m in model.m[:3]] == pytest.approx(error_rates, abs=0.04)
    assert model.linked_shares == pytest.approx([0.9, 0.3], abs=0.05)

    links_by_id = {row.record_id: row for row in links_df.collect()}
    counts = [0 * m + 0.5 for m in model.m]
    for n, *values, day, stratum in records:
        comparison_vectors = [
            [int(left != right) for left, right in zip(values, t[1:])] for t in targets
        ]
        for vector, target in zip(
            comparison_vectors if day is not None else (), targets
        ):
            vector.append(2 if day < target[4] else int(day - target[4] > 5))
        odds = [
            math.prod(m[k] / u[k] for m, u, k in zip(model.m, model.u, vector))
            for vector in comparison_vectors
        ]
        total = sum(odds) + len(targets) * (1 / model.linked_shares[stratum] - 1)
        assert links_by_id[n][1:] == (
            odds.index(max(odds)),
            pytest.approx(max(odds) / total),
        )
        for vector, weight in zip(comparison_vectors, odds):
            for level_counts, level in zip(counts, vector):
                level_counts[level] += weight / total
    assert all(
        np.allclose(level_counts / level_counts.sum(), m, atol=2e-3)
        for level_counts, m in zip(counts, model.m)
    )
    high_score_correct = [
        row.target_id == ground_truth[n]
        for n, row in links_by_id.items()
        if row.score > 0.9
    ]
    assert (
        len(high_score_correct) > 350
        and sum(high_score_correct) / len(high_score_correct) > 0.97
    )


def test_matches_corrupted_keys_but_not_ambiguous_or_missing_lines(spark, tmp_path):
    lines = [
        {
            "po_no": 100 + n // 2,
            "po_item": 10 + 10 * (n % 2),
            "material": f"{700 + n % 50}" if n % 5 else None,
            "requester": f"USER{n % 7}",
            "net_price": 10 + n,
            "po_date": f"2023-{1 + n % 12:02}-10",
        }
        for n in range(200)
    ]
    column_mapping = {"net_price": "req_net_value", "po_date": "approval_date"}
    valid_postings = [
        {column_mapping.get(name, name): value for name, value in line.items()}
        for line in lines
    ]
    orphans = [
        {**valid_postings[1], "po_no": None, "material": "000701"},
        {**valid_postings[1], "po_no": None, "material": "000701"},
        {**valid_postings[2], "material": "999"},
        {**valid_postings[3], "po_item": None, "req_net_value": None},
        {
            **valid_postings[5],
            "po_no": None,
            "req_net_value": -15,
            "requester": "user5 ",
        },
        {**valid_postings[7], "po_no": None},
        {**valid_postings[8], "po_item": 90, "material": "998", "req_net_value": 7777},
        {},
    ]
    po_lines_df = table(spark, "po_lines", *lines, {**lines[7], "po_no": 999}, lines[1])
    result = match_postings(
        table(spark, "postings", *orphans, *valid_postings), po_lines_df, str(tmp_path)
    )
    expected = list(enumerate([2, 2, 3, 4, 6, None, None, None], 1))
    assert (
        collect_sorted(result.matches.filter("is_orphan"), "src_row", "order_row")
        == expected
    )
    assert result.matches.filter(
        "isnull(order_row) <> isnull(score) OR score > 1"
    ).isEmpty()

    review_df = read_published(spark, str(tmp_path), "review")
    assert collect_sorted(review_df, "src_row", "order_row") == expected
    assert collect_sorted(
        review_df.filter("src_row = 3"), "material", "line_material"
    ) == [("999", "702")]
    version_dir = Path(VersionedFolder(spark, tmp_path).current())
    quality_report = json.loads((version_dir / "quality.json").read_text())
    rates = [
        quality_report[f"share_{outcome}"]
        for outcome in ("right", "wrong", "unmatched")
    ]
    assert rates == [199 / 200, 0, 1 / 200]
    weights = quality_report["weights_in_bits"]
    assert weights["value"]["equal"] > weights["po_item"]["equal"]


def test_match_accuracy_on_sample_data(spark, data_dir, tmp_path, record_property):
    folder = str(data_dir / "sf0.1")
    tables = read_tables(spark, folder, "postings", "po_lines")
    result = match_postings(**tables, output=str(tmp_path))
    matches_by_row = {
        row["src_row"]: row for row in result.matches.toArrow().to_pylist()
    }
    columns = ("src_row", "po_no", "po_item", "material")
    line_keys = {
        row[0]: row[1:] for row in get_sql_rows(folder, "order_lines", *columns)
    }
    row_by_key = {key: src_row for src_row, key in line_keys.items()}
    rows_by_item = {}
    for src_row, key in line_keys.items():
        rows_by_item.setdefault(key[:2], []).append(src_row)

    outcomes = {
        name: [] for name in ("right", "wrong", "placed", "mended", "elsewhere")
    }
    for src_row, *key in get_sql_rows(folder, "clean_postings", *columns):
        match = matches_by_row.pop(src_row)
        expected_row = row_by_key.get(tuple(key))
        assert match["is_orphan"] == (expected_row is None)
        if expected_row is not None:
            outcomes["right"].append(match["order_row"] == expected_row)
            outcomes["wrong"].append(match["order_row"] not in (expected_row, None))
        elif key[0] is None:
            outcomes["placed"].append(match["order_row"] is not None)
        else:
            outcomes["elsewhere"].append(
                line_keys.get(match["order_row"], key)[0] != key[0]
            )
            if len(item_rows := rows_by_item.get(tuple(key[:2]), [])) == 1:
                outcomes["mended"].append(match["order_row"] in item_rows)
    rates = {name: sum(flags) / len(flags) for name, flags in outcomes.items()}
    record_property("shares", rates)
    assert not matches_by_row and result.quality["share_right"] == pytest.approx(
        rates["right"]
    )
    assert min(rates["right"], rates["placed"], rates["mended"]) > 0.9
    assert max(rates["wrong"], rates["elsewhere"]) < 0.02
