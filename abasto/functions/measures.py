"""Totals, day counts and currency conversion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from abasto.functions.sqltext import literal, quoted

# Maps each currency to its column in the monthly FX rates table (units per US dollar).
RATE_COLUMNS = {"PEN": "pen_per_usd", "EUR": "eur_per_usd"}

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def total(amount_sql: str, scale: int = 2) -> Column:
    """Return the exact sum of a decimal SQL expression, or 0 if there are no non-null values."""
    return expr(f"CAST(coalesce(sum({amount_sql}), 0) AS decimal(38,{scale}))")


def days_since(column: str, as_of: date) -> Column:
    """Return calendar days from the date in ``column`` to ``as_of``; negative for later dates."""
    return expr(f"datediff({literal(as_of)}, {quoted(column)})")


def elapsed_days(start_col: str, end_col: str) -> Column:
    """Return 24-hour days between two dates or naive timestamps, floored; may be negative."""
    timestamps = (
        f"CAST({quoted(column)} AS timestamp_ntz)" for column in (start_col, end_col)
    )
    micros = f"timestampdiff(MICROSECOND, {', '.join(timestamps)})"
    return expr(
        f"int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY})"
    )


def exchange_rate() -> Column:
    """Return units of ``currency`` per USD. Currencies with no rate column are treated as USD."""
    branches = " ".join(
        f"WHEN '{code}' THEN {column}" for code, column in RATE_COLUMNS.items()
    )
    return expr(f"CASE currency {branches} ELSE 1 END")


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide two columns without rounding, returning null on division by zero."""
    return expr(f"try_divide(double({quoted(dividend)}), double({quoted(divisor)}))")


def convert_to_usd(amount_col: str) -> Column:
    """Convert to USD at ``fx_rate``, rounding to cents in decimal arithmetic so sums are exact."""
    return expr(f"CAST(try_divide({quoted(amount_col)}, fx_rate) AS decimal(38,2))")
