"""Check survival curves against hand-computed values, reference code and a known distribution."""

import math
from datetime import date
from random import Random

import pytest

from abasto.operators.survival import (
    completion_probability,
    kaplan_meier,
    duration_quantile,
)
from abasto.plans import waiting
from tests.support import assert_same_rows, create_df, collect_sorted, table

WAITS_SCHEMA = "kind string, days int, done boolean"


def reference_survival_curve(waits: list[tuple]) -> list[tuple]:
    curve = []
    for kind in {kind for kind, _, _ in waits}:
        group = [
            (n, done) for k, n, done in waits if k == kind and n is not None and n >= 0
        ]
        survival, greenwood_sum = 1.0, 0.0
        for day in sorted({n for n, _ in group}):
            at_risk = sum(n >= day for n, _ in group)
            events = sum(n == day and done is True for n, done in group)
            survival *= 1 - events / at_risk
            greenwood_sum += (
                events / (at_risk * (at_risk - events)) if events < at_risk else 0
            )
            censored = sum(n == day for n, _ in group) - events
            curve.append(
                (
                    kind,
                    day,
                    at_risk,
                    events,
                    censored,
                    survival,
                    survival * math.sqrt(greenwood_sum),
                )
            )
    return curve


def test_kaplan_meier_matches_reference(spark, many_partitions):
    rng = Random(1)
    kinds = ["hot"] * 6 + ["b", None]
    days = [None, -1, *range(40)]
    waits = [
        tuple(map(rng.choice, (kinds, days, [True, False, None]))) for _ in range(900)
    ]
    curve = kaplan_meier(
        create_df(spark, WAITS_SCHEMA, waits).repartition(5), ["kind"], "days", "done"
    )
    assert_same_rows(curve.collect(), reference_survival_curve(waits))


def test_recovers_true_median_under_right_censoring(spark):
    rng, half_life = Random(2), 30.5
    rate = math.log(2) / half_life
    samples = [(rng.expovariate(rate), rng.randrange(80)) for _ in range(40_000)]
    waits = create_df(
        spark,
        WAITS_SCHEMA,
        [("a", min(math.ceil(n), cutoff), n <= cutoff) for n, cutoff in samples],
    )
    assert waits.filter("done").selectExpr("median(days)").first()[0] < 20
    curve = kaplan_meier(waits, ["kind"], "days", "done").withColumns(
        {
            "median": duration_quantile(0.5, ["kind"], "days"),
            "chance": completion_probability(10, ["kind"], "days"),
        }
    )
    day_20_row = curve.filter("days = 20").first()
    assert day_20_row["median"] == pytest.approx(half_life, abs=1)
    assert day_20_row.chance == pytest.approx(1 - 0.5 ** (10 / half_life), abs=0.01)


def test_waits_are_censored_at_as_of_date(spark):
    requested = [
        ("03-01", 1),
        ("03-01", 2),
        ("03-08", None),
        ("03-05", 3),
        ("03-01", 4),
        (None, 5),
    ]
    ordered = [
        (1, "03-05", None),
        (2, "03-20", None),
        (3, "03-02", None),
        (4, "03-02", "L"),
    ]
    requisitions = [
        {"req_no": n, "req_date": day and f"2023-{day}", "po_no": po_no}
        for n, (day, po_no) in enumerate(requested, 1)
    ]
    po_lines = [
        {"po_no": n, "po_date": f"2023-{d}", "po_deletion_flag": f}
        for n, d, f in ordered
    ]
    waits = waiting.compute_line_waits(
        table(spark, "requisitions", *requisitions, *requisitions),
        table(spark, "po_lines", *po_lines),
        table(spark, "postings", {"po_no": 1, "approval_date": "2023-03-10"}),
        date(2023, 3, 10),
    )
    assert collect_sorted(
        waiting.estimate_survival_curves(waits, by=[]).drop("std_error")
    ) == [
        ("approval", 5, 2, 1, 0, 0.5, 5),
        ("approval", 8, 1, 0, 1, 0.5, 5),
        ("order", 2, 3, 0, 1, 1.0, 4),
        ("order", 4, 2, 1, 0, 0.5, 4),
        ("order", 9, 1, 0, 1, 0.5, 4),
    ]
    predictions = waiting.predict_open_waits(waits, horizon_days=2, by=["supplier"])
    assert collect_sorted(
        predictions, "req_no", "stage", "n_as_long", "chance_in_time"
    ) == [
        (2, "order", 1, 0.0),
        (3, "order", 3, 0.5),
        (4, "approval", 1, 0.0),
    ]
