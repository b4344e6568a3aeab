"""Convert order amounts to USD at the exchange rate of the order month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import month, year

from abasto.extracts import FX_RATES
from abasto.functions import measures
from abasto.operators.dedupe import first_per_key, latest_per_key
from abasto.operators.lookups import lookup_join
from abasto.plans import prepare


def get_monthly_rates(fx_rates: DataFrame) -> DataFrame:
    """Return the first rate row per valid month, keyed by ``po_year`` and ``po_month``."""
    valid_df = fx_rates.filter("rate_year IS NOT NULL AND rate_month BETWEEN 1 AND 12")
    return first_per_key(valid_df, FX_RATES.key).selectExpr(
        "rate_year AS po_year",
        "rate_month AS po_month",
        *measures.RATE_COLUMNS.values(),
    )


def with_order_month(rows: DataFrame) -> DataFrame:
    """Add ``po_year`` and ``po_month``."""
    return rows.withColumns({"po_year": year("po_date"), "po_month": month("po_date")})


def with_dollar_price(rows: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add the order month, its ``fx_rate`` and ``price_usd``, with no fallback to other months."""
    return (
        lookup_join(
            with_order_month(rows), get_monthly_rates(fx_rates), "po_year", "po_month"
        )
        .withColumn("fx_rate", measures.exchange_rate())
        .withColumn("price_usd", measures.safe_divide("net_price", "fx_rate"))
        .drop(*measures.RATE_COLUMNS.values())
    )


def get_latest_unit_prices(ordered_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return the USD unit price of the most recently ordered line for each exact description.

    ``ordered_lines`` are requisition lines with their order facts. If the latest line has no usable
    price, there is no fallback to an older one.
    """
    tie_breakers = ("req_no", "req_item", "src_row")
    candidates = ordered_lines.filter("description IS NOT NULL").selectExpr(
        "description", *tie_breakers, "po_date", "currency", "net_price", "ordered_qty"
    )
    latest_df = latest_per_key(
        candidates, ["description"], "po_date", ties=tie_breakers
    )
    return with_dollar_price(latest_df, fx_rates).select(
        "description",
        "src_row",
        "po_date",
        measures.safe_divide("price_usd", "ordered_qty").alias("unit_price_usd"),
    )


def compute_order_values(po_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return active order lines with ``spend_usd`` and ``open_usd``, rounded to the cent.

    This is the base table for spend metrics.
    """
    return with_dollar_price(
        prepare.filter_active_order_lines(po_lines), fx_rates
    ).withColumns(
        {
            "spend_usd": measures.convert_to_usd("net_price"),
            "open_usd": measures.convert_to_usd("open_value"),
        }
    )


def get_priced_lines(po_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``unit_price_usd`` to the :func:`compute_order_values` rows that can be priced.

    Keeps lines with a material, an order date, and positive spend and quantity.
    """
    return (
        compute_order_values(po_lines, fx_rates)
        .filter(
            "material IS NOT NULL AND po_date IS NOT NULL AND spend_usd > 0 AND ordered_qty > 0"
        )
        .withColumn("unit_price_usd", measures.safe_divide("spend_usd", "ordered_qty"))
    )
