"""Profile the postings with fixed-size sketches, in one pass and without shuffling their keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from abasto.functions import codes
from abasto.operators.lookups import union_all

# 2^14 registers give a standard error below 1%.
_HLL_BITS = 14


def estimate_distinct_keys(postings: DataFrame) -> DataFrame:
    """Estimate distinct orders, materials and work orders per month, per year and overall.

    Yearly and overall estimates merge the monthly HyperLogLog sketches, so a key that appears in
    several months is counted once.
    """
    keys_by_metric = {
        "n_orders": "po_no",
        "n_materials": "material",
        "n_work_orders": "work_order",
    }
    monthly_sketches = (
        _normalize_keys(postings)
        .filter("posting_date IS NOT NULL")
        .groupBy(expr("trunc(posting_date, 'month') AS month"))
        .agg(
            expr("count(*) AS n_postings"),
            *(
                expr(f"hll_sketch_agg({key}, {_HLL_BITS}) AS {key}")
                for key in keys_by_metric.values()
            ),
        )
    )
    period_labels = (
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    placeholder_row = postings.sparkSession.sql(
        "SELECT 'all' AS period_label, 0L AS n_postings"
    )
    return (
        union_all(
            [
                monthly_sketches.selectExpr(
                    "*", f"explode({period_labels}) AS period_label"
                ),
                placeholder_row,
            ]
        )
        .groupBy("period_label")
        .agg(
            expr("sum(n_postings) AS n_postings"),
            *(
                expr(f"hll_sketch_estimate(hll_union_agg({key})) AS {metric}")
                for metric, key in keys_by_metric.items()
            ),
        )
    )


def find_heavy_hitter_keys(postings: DataFrame, share: float = 0.005) -> DataFrame:
    """Return orders, materials and work orders that account for at least ``share`` of postings.

    Counts are accurate to within an eighth of ``share`` and the cutoff is three quarters of it,
    so every key at or above ``share`` is returned and none below half of it.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1")
    top_k = math.ceil(2 / share) + 1
    max_items_tracked = math.ceil(32 / share)
    key_columns = ("po_no", "material", "work_order")
    top_k_exprs = (
        f"approx_top_k(string({key}), {top_k}, {max_items_tracked}) AS {key}"
        for key in key_columns
    )
    return (
        _normalize_keys(postings)
        .selectExpr("count(*) AS n_postings", *top_k_exprs)
        .unpivot("n_postings", list(key_columns), "column_name", "frequent")
        .selectExpr(
            "column_name", "n_postings", "inline(frequent) AS (key_value, n_rows)"
        )
        .filter(f"key_value IS NOT NULL AND n_rows >= {0.75 * share} * n_postings")
        .drop("n_postings")
    )


def _normalize_keys(postings: DataFrame) -> DataFrame:
    return postings.withColumns(
        {
            "material": codes.normalize_code("material"),
            "work_order": codes.numeric_code_or_null("work_order"),
        }
    )
