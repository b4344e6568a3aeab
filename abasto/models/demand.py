"""Forecast the number of requisition lines per material and quarter.

Demand for most materials is so sparse that their own average is unreliable. Its weight is learned
across all materials by leave-one-out regression, predicting each past quarter from the others. Two
years of history cannot separate seasonality from noise, so all four quarters get the same forecast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expm1, expr, greatest, lit

from abasto.functions.sqltext import literal
from abasto.models.fitting import Predictions, fit_least_squares
from abasto.plans import prepare
from abasto.session import materialize

_FEATURES = (
    "log1p(summed / n_quarters)",
    "summed_logs / n_quarters",
    "ln(summed / n_quarters)",
)


def forecast_demand(
    requisitions: DataFrame, year: int, history_years: int = 2
) -> Predictions:
    """Forecast each quarter of ``year`` for materials requested in the prior ``history_years``."""
    history_quarters = 4 * history_years
    start_date = date(year - history_years, 1, 1)
    series_df = materialize(
        _build_quarterly_series(requisitions, start_date, history_quarters), "demand"
    )

    leave_one_out_df = series_df.selectExpr("*", "explode(past) AS n").selectExpr(
        "log1p(n) AS y",
        "summed - n AS summed",
        "summed_logs - log1p(n) AS summed_logs",
        "n_quarters - 1 AS n_quarters",
    )
    log_prediction = fit_least_squares(
        leave_one_out_df.filter("summed > 0"), _FEATURES, "y"
    )
    forecast_df = (
        series_df.withColumn(
            "forecast_lines", greatest(lit(0.0), expm1(log_prediction))
        )
        .selectExpr(
            "*",
            f"explode(sequence({history_quarters}, {history_quarters + 3})) AS quarter_no",
        )
        .selectExpr(
            "material",
            f"add_months({literal(start_date)}, 3 * quarter_no) AS quarter_start",
            "counts[quarter_no] AS actual_lines",
            "forecast_lines",
            "counts[quarter_no - 4] AS year_before",
        )
    )
    metrics_df = forecast_df.selectExpr(
        "avg(pow(log1p(forecast_lines) - log1p(actual_lines), 2)) AS model_msle",
        "avg(pow(log1p(year_before) - log1p(actual_lines), 2)) AS baseline_msle",
    )
    return Predictions(forecast_df.drop("year_before"), metrics_df.first().asDict())


def _build_quarterly_series(
    requisitions: DataFrame, start_date: date, history_quarters: int
) -> DataFrame:
    """Return per-material ``counts`` for the history and four more quarters, plus history sums."""
    quarter_no = f"(year(req_date) - {start_date.year}) * 4 + quarter(req_date) - 1"
    count_exprs = ", ".join(
        f"count_if(quarter_no = {n})" for n in range(history_quarters + 4)
    )
    return (
        prepare.requisition_lines(requisitions)
        .filter("material IS NOT NULL AND req_deleted = ''")
        .selectExpr("material", f"{quarter_no} AS quarter_no")
        .groupBy("material")
        .agg(expr(f"array({count_exprs}) AS counts"))
        .selectExpr("*", f"slice(counts, 1, {history_quarters}) AS past")
        .filter("array_max(past) > 0")
        .selectExpr(
            "*",
            "aggregate(past, 0D, (sum, n) -> sum + n) AS summed",
            "aggregate(past, 0D, (sum, n) -> sum + log1p(n)) AS summed_logs",
            f"{history_quarters} AS n_quarters",
        )
    )
