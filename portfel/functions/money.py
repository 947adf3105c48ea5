"""Rounding and fee rules for money amounts.

Sums are taken in decimals, so they are exact and do not depend on row order;
``exact_r2`` rounds such a sum half to even and hands it on as a double. The
later arithmetic is done in doubles, with ``r0``/``r2`` rounding half to even
by scaling (``rint(x * 100) / 100``), which is not the same as ``bround`` on a
double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Broker fee schedule and tax used by the reports unless overridden.
COMMISSION_RATE = 0.039
COMMISSION_MINIMUM = 5.0
TAX_RATE = 0.19

# Decimal types for exact sums. Prices keep ten decimals and fees, a thousandth of a price apart, thirteen.
PRICE_DECIMAL = "decimal(28,10)"
QUANTITY_DECIMAL = "decimal(20,0)"
ANY_QUANTITY_DECIMAL = "decimal(19,0)"
VALUE_SCALE, FEE_SCALE = 10, 13
ROUNDED_DECIMAL = "decimal(38,2)"


def r0(c: Column) -> Column:
    """Round a double half to even to a whole number (no negative zero)."""
    return F.rint(c) + F.lit(0.0)


def r2(c: Column) -> Column:
    """Round a double half to even to two places, by scaling."""
    return r0(c * F.lit(100)) / F.lit(100)


def exact_r2(decimal_sum: Column) -> Column:
    """Round an exact decimal half to even at two places, as a double."""
    return F.bround(decimal_sum, 2).cast("double")


def exact_r2_decimal(decimal_sum: Column) -> Column:
    """Round an exact decimal half to even at two places, as decimal(38,2)."""
    return F.bround(decimal_sum, 2).cast("decimal(38,2)")


def decimal_lit(value: float | str) -> Column:
    """A decimal literal carrying exactly the written digits."""
    return F.expr(f"{value}BD")


def exact_product(amount: Column, factor: Column, scale: int) -> Column:
    """A decimal with ten decimals at most, times another one, with ``scale`` decimals and none lost.

    Spark would round the product of two long decimals, so whole part and fraction are multiplied
    apart. A product with more digits than 37 stops at the largest number that has as many.
    """
    whole = F.floor(amount)
    large = (whole * factor).try_cast(f"decimal(37,{scale})")
    most = F.when(amount.isNotNull() & factor.isNotNull(), F.expr(f"{'9' * (37 - scale)}BD").cast(f"decimal(37,{scale})"))
    return F.coalesce(large, most) + (amount - whole).cast("decimal(10,10)") * factor


def order_commission(price: Column, filled: Column, rate: float = COMMISSION_RATE,
                     minimum: float = COMMISSION_MINIMUM) -> Column:
    """Exact broker fee of an order: price x filled x rate, at least ``minimum``.

    ``price`` and ``filled`` are decimals; a null price counts as 0, so the
    minimum applies. No price or quantity is too large or too small.
    """
    value = exact_product(F.coalesce(price, decimal_lit(0)), filled.cast(ANY_QUANTITY_DECIMAL), VALUE_SCALE)
    return F.greatest(exact_product(value, decimal_lit(rate), FEE_SCALE), decimal_lit(minimum))


def projected_fee(value: Column, rate: float = COMMISSION_RATE,
                  minimum: float = COMMISSION_MINIMUM) -> Column:
    """Fee on a projected trade value in doubles: r2(v x rate) above the minimum.

    A null value gives a null fee.
    """
    fee = value * F.lit(rate)
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(fee > F.lit(minimum), r2(fee))
            .otherwise(r2(F.lit(minimum))))
