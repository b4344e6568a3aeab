"""Test sketch estimates against exact results, and models against held-out data."""

import json
import math
from bisect import bisect_left, bisect_right
from datetime import date
from pathlib import Path
from statistics import mean, median

import pytest
from pyspark.sql.functions import expr

from abasto.models.criticality import score_criticality
from abasto.models.demand import forecast_demand
from abasto.models.lead_time import predict_lead_times
from abasto.queries import data_quality, predictions, purchasing
from abasto.sources.store import VersionedFolder
from abasto.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, collect_sorted, get_sql_rows, table


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(params=["large", "awkward"])
def folder(request) -> str:
    """Return each dataset folder. Sketches only approximate above the default sample's size."""
    return request.getfixturevalue(request.param)


def test_approx_active_keys_are_within_five_percent(spark, folder):
    exact = sorted(get_sql_rows(folder, "exact_active_keys"))
    estimated = collect_sorted(data_quality.approx_active_keys(spark, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_dominant_keys_include_all_heavy_hitters_and_exclude_rare_keys(spark, folder):
    exact = {
        (name, value): n
        for name, value, n in get_sql_rows(folder, "posting_key_counts")
    }
    n_postings = read_table(spark, folder, "postings").count()
    estimated = {
        (name, value): n
        for name, value, n in data_quality.dominant_posting_keys(
            spark, folder
        ).collect()
    }
    assert estimated.keys() >= {
        key for key, n in exact.items() if n >= 0.005 * n_postings
    }
    for key, n in estimated.items():
        assert abs(n - exact[key]) <= 0.0025 * n_postings <= exact[key]


def test_receipt_percentiles_are_within_one_percent_rank_error(spark, folder):
    days_by_supplier = get_sql_rows(folder, "receipt_days")
    estimated = {
        row[0]: row[1:]
        for row in purchasing.approx_receipt_percentiles(spark, folder).collect()
    }
    assert len(estimated) == len(days_by_supplier)
    for supplier, values in days_by_supplier:
        n, *quantiles = estimated[supplier]
        assert n == len(values) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) / n <= q + 0.01
            assert bisect_right(values, value) / n >= q - 0.01


def read_quality_report(spark, output) -> dict:
    return json.loads(
        Path(VersionedFolder(spark, output).current(), "quality.json").read_text()
    )


def test_lead_time_model_beats_median_baseline(spark, folder, large, tmp_path):
    rows = predictions.lead_time_model(spark, folder, output=str(tmp_path)).collect()
    lines = get_sql_rows(folder, "lead_days")
    assert_same_rows(
        [row[:4] for row in rows], [line for is_new, *line in lines if is_new]
    )
    assert all(0 <= row.predicted_days < math.inf for row in rows)

    median_days = median(
        days for is_new, *_, days in lines if not is_new and days is not None
    )
    labeled_rows = [row for row in rows if row.lead_days is not None]
    metrics = {
        "model_mae": mean(
            abs(row.predicted_days - row.lead_days) for row in labeled_rows
        ),
        "baseline_mae": mean(abs(median_days - row.lead_days) for row in labeled_rows),
    }
    assert read_quality_report(spark, tmp_path) == pytest.approx(metrics)
    if folder == large:
        assert metrics["model_mae"] <= 0.6 * metrics["baseline_mae"]


def test_lead_time_model_has_no_leakage_from_held_out_receipts(spark, sample):
    po_lines, postings = read_tables(spark, sample, "po_lines", "postings").values()
    past_orders = po_lines.filter("po_date < '2023-01-01'")

    def predict(receipts_df):
        predictions_df = predict_lead_times(
            po_lines, receipts_df, date(2023, 1, 1)
        ).rows
        return predictions_df.drop("lead_days").collect()

    assert_same_rows(
        predict(postings),
        predict(postings.join(past_orders, "po_no", "left_semi")),
        1e-6,
    )


def test_demand_forecast_has_no_leakage_from_forecast_year(spark, sample):
    requisitions = read_table(spark, sample, "requisitions")
    shifted_date = expr("IF(year(req_date) = 2023, DATE '2030-01-01', req_date)")

    def forecast(df):
        return forecast_demand(df, 2023).rows.drop("actual_lines").collect()

    assert_same_rows(
        forecast(requisitions),
        forecast(requisitions.withColumn("req_date", shifted_date)),
        1e-6,
    )


def test_criticality_scores_separate_classes(spark, folder, large, tmp_path):
    rows = predictions.criticality_model(spark, folder, str(tmp_path)).collect()
    labels = get_sql_rows(
        folder, "first_idle_rows", "material", "computed_type = 'CRITICO'"
    )
    assert_same_rows([row[:2] for row in rows], labels)
    assert all(0 <= row.score <= 1 for row in rows)

    negative_scores = sorted(row.score for row in rows if not row.is_critical)
    ranks = (
        bisect_left(negative_scores, row.score)
        + bisect_right(negative_scores, row.score)
        for row in rows
        if row.is_critical
    )
    auc = mean(ranks) / (2 * len(negative_scores))
    assert read_quality_report(spark, tmp_path) == pytest.approx(
        {"held_out_auc": auc}, abs=0.005
    )
    if folder == large:
        assert auc >= 0.9


def test_criticality_score_is_independent_of_own_label(spark):
    idle_rows = (
        {"material": str(n), "description": "PUMP" if n % 3 else "BOLT"}
        for n in range(1, 40)
    )
    idle_stock = table(spark, "idle_stock", *idle_rows)

    def score_first_material(*critical_ids):
        critical_parts = table(
            spark, "critical_parts", *({"material": str(n)} for n in critical_ids)
        )
        scores_df = score_criticality(idle_stock, critical_parts).rows
        return scores_df.filter("material = '1'").first().score

    assert score_first_material(*range(2, 15)) == pytest.approx(
        score_first_material(*range(1, 15))
    )


def test_models_handle_single_training_row(spark):
    po_lines = table(
        spark,
        "po_lines",
        {"po_no": 1, "po_date": "2022-05-01"},
        {"po_no": 2, "po_date": "2023-05-01"},
    )
    postings = table(spark, "postings", {"po_no": 1, "receipt_date": "2022-05-11"})
    (row,) = predict_lead_times(po_lines, postings, date(2023, 1, 1)).rows.collect()
    assert row.predicted_days == pytest.approx(10)
    requisitions = table(
        spark, "requisitions", {"material": "7", "req_date": "2022-05-01"}
    )
    assert forecast_demand(requisitions, 2023).rows.count() == 4
