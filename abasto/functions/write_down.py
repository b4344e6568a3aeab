"""Business rules for classifying non-moving stock as idle and calculating write-downs."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from abasto.functions.sqltext import literal

# Labels for the idle-stock report, plus the main report's flag for critical spares.
CRITICAL = "CRITICO"
NOT_CRITICAL = "NO CRITICO"
IDLE = "inmovilizado"
CRITICAL_FLAG = "Critico"

# Each tier is (minimum idle days, fraction of the stock value to write down).
STANDARD_TIERS = ((180, "0.5"), (361, "0.6"), (721, "1"))


@dataclass(frozen=True)
class WriteDownPolicy:
    """Write-down tiers as (minimum idle days, rate) pairs in ascending order of days.

    All expressions depend on ``idle_days``. The spare type declared by storekeepers determines the
    deduction, while the type computed from the critical parts list determines the idle status.
    """

    tiers: tuple[tuple[int, str | Decimal], ...] = STANDARD_TIERS
    idle_from_days: int = 180

    def __post_init__(self) -> None:
        thresholds = [min_days for min_days, _ in self.tiers]
        if not thresholds or thresholds != sorted(set(thresholds)):
            raise ValueError(
                "Write-down tiers need distinct first days in ascending order"
            )
        if not all(0 <= rate <= 1 for rate in self._rates().values()):
            raise ValueError("Write-down rates must lie between 0 and 1")

    @property
    def scale(self) -> int:
        """The decimal scale needed to multiply a money amount by any tier rate without rounding."""
        return 2 + max(
            1, *(-rate.as_tuple().exponent for rate in self._rates().values())
        )

    def rate(self, spare_type_col: str = "declared_type") -> Column:
        """Return the write-down rate, or null unless ``spare_type_col`` is ``NOT_CRITICAL``."""
        branches = " ".join(
            f"WHEN idle_days >= {min_days} THEN {literal(rate)}"
            for min_days, rate in reversed(self._rates().items())
        )
        return expr(
            f"IF({spare_type_col} = '{NOT_CRITICAL}', CASE {branches} ELSE 0BD END, NULL)"
        )

    def deduction(self, spare_type_col: str = "declared_type") -> Column:
        """Return the write-down amount to deduct from ``stock_value``."""
        return self._amount(col("stock_value") * self.rate(spare_type_col))

    def balance(self) -> Column:
        """Return ``stock_value`` minus ``deduction``, or null if either is null."""
        return self._amount(expr("stock_value - deduction"))

    def idle_status(self) -> Column:
        """Label non-critical stock as idle once ``idle_days`` reaches ``idle_from_days``."""
        is_idle = (
            f"idle_days >= {self.idle_from_days} AND computed_type = '{NOT_CRITICAL}'"
        )
        return expr(f"IF({is_idle}, '{IDLE}', '')")

    def age_band(self) -> Column:
        """Bucket ``idle_days`` by tier, returning a label such as ``180-360``."""
        thresholds = list(self._rates())
        range_branches = " ".join(
            f"WHEN idle_days < {upper} THEN '{lower}-{upper - 1}'"
            for lower, upper in zip(thresholds, thresholds[1:])
        )
        return expr(f"""CASE
            WHEN idle_days IS NULL THEN 'unknown'
            WHEN idle_days < {thresholds[0]} THEN '<{thresholds[0]}'
            {range_branches}
            ELSE '>{thresholds[-1] - 1}'
        END""")

    def _amount(self, value: Column) -> Column:
        return value.cast(f"decimal({17 + self.scale},{self.scale})")

    def _rates(self) -> dict[int, Decimal]:
        return {int(min_days): Decimal(str(rate)) for min_days, rate in self.tiers}


STANDARD_POLICY = WriteDownPolicy()


def computed_spare_type() -> Column:
    """Derive the spare type from the boolean ``is_critical`` column."""
    return expr(f"IF(is_critical, '{CRITICAL}', '{NOT_CRITICAL}')")


def critical_flag() -> Column:
    """Map the boolean ``is_critical`` column to its label in the main report."""
    return expr(f"IF(is_critical, '{CRITICAL_FLAG}', '')")
