"""Monetary calculations.

Prices are doubles rounded per order line. Totals use decimals so that results do not depend on
partitioning.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import sum_or_zero

# Data type for totals that are persisted or aggregated further.
TOTAL_TYPE = "decimal(38,2)"


def round_cents(amount: Column) -> Column:
    """Round to cents by multiplying by 100, rounding half to even and dividing by 100.

    `round` and `bround` use a double's string representation instead, so they round 1.015 to 1.02.
    """
    return F.rint(amount * 100) / 100


def line_total(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """Compute the discounted line total, rounded to cents.

    A null quantity defaults to 1 and a null discount to 0.
    """
    gross = unit_price * F.coalesce(quantity, F.lit(1.0))
    return round_cents(gross * (1 - F.coalesce(discount, F.lit(0.0))))


def converted_total(rate: Column) -> Column:
    """Compute the line total in the target currency, converting before rounding."""
    return line_total(
        F.col("list_price_usd") * rate, F.col("quantity"), F.col("discount")
    )


def exact_sum(amount: Column, weight: Column | int = 1) -> Column:
    """Sum amounts already rounded to cents as a decimal, returning 0 for empty input.

    Each amount is counted `weight` times.
    Converting via integer cents is cheaper than a direct cast, which first formats every double
    as a string.
    """
    cents = F.rint(amount * 100).cast("bigint") * weight
    return sum_or_zero(cents.cast("decimal(19,0)")) * Decimal("0.01")


def revenue() -> Column:
    """Compute revenue as the `exact_sum` of `final_price_usd`."""
    return exact_sum(F.col("final_price_usd"))


def converted_revenue(rate: Column) -> Column:
    """Compute the exact sum of `converted_total`.

    Casts directly to decimal because integer cents can overflow 64 bits at high exchange rates.
    """
    return sum_or_zero(converted_total(rate).cast(TOTAL_TYPE))
