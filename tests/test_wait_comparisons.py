"""Check the log-rank test and Cox regression on wait times against their textbook definitions."""

import math
from random import Random

import numpy as np
import pytest

from abasto.operators.hazards import MAX_LEVELS, PRIOR_PRECISION, estimate_hazard_ratios
from abasto.operators.survival import log_rank_test
from abasto.queries import purchasing
from tests.support import assert_same_rows, create_df, collect_sorted

WAITS_SCHEMA = "site string, kind string, size int, days int, done boolean"


def generate_edge_case_waits(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    choices = (
        ["north", None],
        ["hot"] * 4 + ["b", "", None],
        [1, 1, 2, 3],
        [None, -1, *range(12)],
        [True, True, False, None],
    )
    censored_group = [("north", "never", 1, days, False) for days in (3, 20)]
    return [tuple(map(rng.choice, choices)) for _ in range(count)] + censored_group


def filter_valid_site_waits(waits: list[tuple], site: str | None) -> list[tuple]:
    return [
        wait
        for wait in waits
        if wait[0] == site and wait[3] is not None and wait[3] >= 0
    ]


def reference_log_rank(waits: list[tuple], kind: str | None) -> tuple:
    n_waits = n_finished = expected = variance = 0
    for site in {wait[0] for wait in waits}:
        stratum = filter_valid_site_waits(waits, site)
        n_waits += sum(wait[1] == kind for wait in stratum)
        for day in {wait[3] for wait in stratum}:
            at_risk = [wait for wait in stratum if wait[3] >= day]
            events = [wait for wait in at_risk if wait[3] == day and wait[4]]
            share = sum(wait[1] == kind for wait in at_risk) / len(at_risk)
            tie_correction = (len(at_risk) - len(events)) / max(len(at_risk) - 1, 1)
            n_finished += sum(wait[1] == kind for wait in events)
            expected += len(events) * share
            variance += len(events) * share * (1 - share) * tie_correction
    z_score = (n_finished - expected) / math.sqrt(variance) if variance else None
    return kind, n_waits, n_finished, expected, z_score


def test_log_rank_matches_reference(spark, many_partitions):
    waits = generate_edge_case_waits(1, 600) + [
        ("south", "alone", 1, days % 7, days > 4) for days in range(30)
    ]
    df = create_df(spark, WAITS_SCHEMA, waits).repartition(5)
    expected = [reference_log_rank(waits, kind) for kind in {wait[1] for wait in waits}]
    assert_same_rows(
        log_rank_test(df, ["kind"], ["site"], "days", "done").collect(), expected
    )


def test_hazard_ratios_maximize_partial_likelihood_and_std_errors_match_hessian(spark):
    waits = generate_edge_case_waits(2, 300)
    df = create_df(spark, WAITS_SCHEMA, waits).repartition(5)
    fitted = estimate_hazard_ratios(
        df, ["site"], ["kind", "size"], "days", "done"
    ).collect()
    baselines = {
        (row.level, row.ratio, row.std_error) for row in fitted if row.is_baseline
    }
    assert baselines == {("hot", 1.0, None), ("1", 1.0, None)}

    for site in ("north", None):
        site_waits = filter_valid_site_waits(waits, site)
        terms = [row for row in fitted if row.site == site and not row.is_baseline]
        covariates = [
            {"kind": kind, "size": str(size)} for _, kind, size, _, _ in site_waits
        ]
        design = np.array(
            [[x[row.factor] == row.level for row in terms] for x in covariates], float
        )
        beta = np.log([row.ratio for row in terms])
        days = np.array([wait[3] for wait in site_waits])
        gradient = -PRIOR_PRECISION * beta
        information = PRIOR_PRECISION * np.eye(len(terms))
        for event_idx in np.flatnonzero([wait[4] is True for wait in site_waits]):
            risk_set = design[days >= days[event_idx]]
            risk_scores = np.exp(risk_set @ beta)
            gradient += design[event_idx] - np.average(
                risk_set, axis=0, weights=risk_scores
            )
            information += np.cov(risk_set.T, aweights=risk_scores, ddof=0)
        assert gradient == pytest.approx(0, abs=1e-7)
        std_errors = np.sqrt(np.linalg.inv(information).diagonal())
        assert [row.std_error for row in terms] == pytest.approx(std_errors, rel=1e-4)


def test_separates_true_effect_from_confounded_factor(spark):
    rng, waits = Random(3), []
    for _ in range(30_000):
        size = 2 if rng.random() < 0.4 else 1
        kind = "b" if rng.random() < (0.7 if size == 2 else 0.1) else "a"
        days = math.floor(math.log(rng.random()) / math.log(1 - 0.3 / size))
        censor_time = rng.randrange(15)
        waits.append(("north", kind, size, min(days, censor_time), days <= censor_time))
    df = create_df(spark, WAITS_SCHEMA, waits)
    fitted = estimate_hazard_ratios(df, [], ["kind", "size"], "days", "done")
    true_ratios = {"a": 1, "b": 1, "1": 1, "2": 0.5}
    assert dict(collect_sorted(fitted, "level", "ratio")) == pytest.approx(
        true_ratios, rel=0.04
    )

    def z_score(strata: list[str]) -> float:
        return (
            log_rank_test(df, ["kind"], strata, "days", "done")
            .filter("kind = 'b'")
            .first()
            .z_score
        )

    assert z_score([]) < -20 and abs(z_score(["size"])) < 3


def test_rejects_too_many_levels(spark):
    df = create_df(
        spark,
        WAITS_SCHEMA,
        [("north", "a", size, 1, True) for size in range(MAX_LEVELS + 1)],
    )
    with pytest.raises(ValueError, match="levels are more than"):
        estimate_hazard_ratios(df, [], ["size"], "days", "done")


def test_longer_approval_chains_have_lower_hazard_ratios_in_sample(spark, sample):
    chains = purchasing.wait_factors(spark, sample).filter("factor = 'chain'").collect()
    ratios = {row.level: row.ratio for row in chains}
    assert {row.stage for row in chains} == {"approval"}
    assert ratios["0"] > ratios["1"] > ratios["2"]
    assert all(
        row.is_baseline or row.ratio_low < row.ratio < row.ratio_high for row in chains
    )


def test_factor_counts_match_curve_totals_on_edge_cases(spark, awkward):
    curves = purchasing.waiting_time_curves(spark, awkward)
    factors = purchasing.wait_factors(spark, awkward)
    totals = factors.groupBy("stage", "factor").sum("n_waits").drop("factor").distinct()
    duration_counts = curves.selectExpr("stage", "n_finished + n_unfinished AS n_waits")
    assert collect_sorted(totals) == collect_sorted(
        duration_counts.groupBy("stage").sum("n_waits")
    )
    assert all(0 < ratio < math.inf for (ratio,) in collect_sorted(factors, "ratio"))
