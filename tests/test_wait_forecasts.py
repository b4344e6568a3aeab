"""Check completion forecasts and backtests against reference code and known distributions."""

import math
from itertools import product
from random import Random
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import col

from abasto.operators.survival import backtest, forecast_completions, kaplan_meier
from tests.support import assert_same_rows, create_df

WAITS_SCHEMA = "kind string, days int, done boolean, age int"


def make_censored_wait(kind: str | None, true_days: float, age: int) -> tuple:
    return kind, min(math.ceil(true_days), age), true_days <= age, age


def make_mixed_waits() -> list[tuple]:
    rng, kinds = Random(1), ["hot"] * 4 + [None]
    waits = [
        make_censored_wait(rng.choice(kinds), rng.expovariate(0.08), rng.randrange(50))
        for _ in range(300)
    ]
    return waits + [("stuck", 30, None, 30)] * 2 + [("over", 0, True, 40)]


def reference_completion_probability(
    waits: list[tuple], elapsed: int, horizon: int
) -> float:
    survival = 1.0
    for day in range(elapsed + 1, elapsed + horizon + 1):
        if at_risk := sum(days >= day for days, _ in waits):
            survival *= (
                1 - sum(days == day and bool(done) for days, done in waits) / at_risk
            )
    return 1 - survival


def summarize_probabilities(probs: list[float]) -> tuple:
    return len(probs), sum(probs), math.sqrt(sum(p * (1 - p) for p in probs))


def test_expected_completions_equal_sum_of_open_wait_probabilities(
    spark, many_partitions
):
    waits, expected = make_mixed_waits(), []
    for kind, horizon in product(["hot", "stuck", None], [0, 7, 500]):
        group = [
            (days, done) for wait_kind, days, done, _ in waits if wait_kind == kind
        ]
        probs = [
            reference_completion_probability(group, days, horizon)
            for days, done in group
            if not done
        ]
        expected.append((kind, horizon, *summarize_probabilities(probs)))
    curve = kaplan_meier(
        create_df(spark, WAITS_SCHEMA, waits), ["kind"], "days", "done"
    )
    assert_same_rows(
        forecast_completions(curve, ["kind"], "days", [7, 0, 7, 500]).collect(),
        expected,
    )


def test_backtest_matches_reference_at_each_forecast_origin(spark, many_partitions):
    waits, expected = make_mixed_waits(), []
    for kind, ago in product(["hot", "stuck", "over", None], range(10, 70, 10)):
        started = [
            (n, done, age - ago)
            for k, n, done, age in waits
            if k == kind and age >= ago
        ]
        observed = [(min(n, age), bool(done) and n <= age) for n, done, age in started]
        still_open = [
            wait for wait, (_, was_done) in zip(started, observed) if not was_done
        ]
        if still_open:
            probs = [
                reference_completion_probability(observed, age, 10)
                for _, _, age in still_open
            ]
            outcomes = [
                int(bool(done) and n <= age + 10) for n, done, age in still_open
            ]
            brier_score = fmean(
                (outcome - p) ** 2 for outcome, p in zip(outcomes, probs)
            )
            skill = (
                1 - brier_score / pvariance(outcomes)
                if len(set(outcomes)) > 1
                else None
            )
            expected.append(
                (
                    kind,
                    ago,
                    *summarize_probabilities(probs),
                    sum(outcomes),
                    brier_score,
                    skill,
                )
            )
    df = create_df(
        spark, WAITS_SCHEMA, waits + [("hot", None, True, 20), ("hot", -1, True, 20)]
    )
    actual = backtest(df.repartition(3), ["kind"], "days", "done", col("age"), 10, 6)
    assert_same_rows(actual.collect(), expected)


def test_backtest_fits_stationary_process_and_detects_halt(spark):
    rng, waits = Random(2), []
    for kind in ["steady", "halted"] * 20_000:
        days = rng.expovariate(0.03)
        age = rng.randrange(400)
        ends_after_halt = math.ceil(days) > age - 20
        waits.append(
            make_censored_wait(
                kind, 999 if kind == "halted" and ends_after_halt else days, age
            )
        )
    scores = backtest(
        create_df(spark, WAITS_SCHEMA, waits),
        ["kind"],
        "days",
        "done",
        col("age"),
        20,
        4,
    )
    z_scores = {
        (r.kind, r.ago): (r.n_done - r.expected_done) / r.std_dev
        for r in scores.collect()
    }
    assert z_scores.pop(("halted", 20)) < -20
    assert len(z_scores) == 7 and max(map(abs, z_scores.values())) < 4


def test_rejects_invalid_horizons(spark):
    waits = create_df(spark, WAITS_SCHEMA, [])
    with pytest.raises(ValueError, match="horizon"):
        forecast_completions(waits, ["kind"], "days", [])
    with pytest.raises(ValueError, match="at least 1"):
        backtest(waits, ["kind"], "days", "done", col("age"), 0, 3)
