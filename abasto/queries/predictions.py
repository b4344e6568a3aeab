"""Model queries. The two forecasting models are evaluated on the year leading up to ``as_of``.

Each writes its predictions to ``output`` and its holdout error to ``quality.json`` alongside them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from abasto.models.criticality import score_criticality
from abasto.models.demand import forecast_demand
from abasto.models.lead_time import predict_lead_times
from abasto.queries import DEFAULT_AS_OF
from abasto.session import new_scratch_path
from abasto.sources.tables import read_table, read_tables


def lead_time_model(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Predict the number of days to first receipt for each new order line."""
    tables = read_tables(spark, folder, "po_lines", "postings")
    predictions = predict_lead_times(
        **tables, cutoff=date(_get_last_observed_year(as_of), 1, 1)
    )
    return predictions.publish(output or new_scratch_path(spark, "lead-times"))


def material_demand_forecast(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Forecast quarterly request counts for each material from the previous two years."""
    requisitions = read_table(spark, folder, "requisitions")
    predictions = forecast_demand(requisitions, _get_last_observed_year(as_of))
    return predictions.publish(output or new_scratch_path(spark, "demand"))


def criticality_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score each idle material by its similarity to the listed critical spares."""
    tables = read_tables(spark, folder, "idle_stock", "critical_parts")
    predictions = score_criticality(**tables)
    return predictions.publish(output or new_scratch_path(spark, "criticality"))


def _get_last_observed_year(as_of: date) -> int:
    return (as_of - timedelta(days=1)).year
