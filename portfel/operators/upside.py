"""Upside projection: after-fee, after-tax result of buying analyst targets.

For each price target matched to a current closing price:

    quantity        = r0(budget / actual_price)       (may exceed the budget, or be 0)
    purchase_value  = r2(quantity x actual_price)
    sale_value      = r2(quantity x upside)            (upside is a target price)
    fee(v)          = r2(v x rate) when v x rate > minimum, else minimum
    cost_basis      = r2(purchase_value + fee(purchase_value))
    net_proceeds    = r2(sale_value - fee(sale_value))
    tax_base        = r2(net_proceeds - cost_basis)
    tax_amount      = r2(tax_base x tax rate)          (negative for a loss)
    net_profit      = r0(net_proceeds - cost_basis - tax_amount)
    pct_change      = r2(tax_base / cost_basis x 100)

A missing or zero price, or a missing target, makes the dependent values null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfel.functions.money import COMMISSION_MINIMUM, COMMISSION_RATE, TAX_RATE, projected_fee, r0, r2

BUDGET = 10000.0
TARGET_COLUMNS = ["instrument", "upside", "created_by", "created_at"]
REPORT_COLUMNS = ["instrument", "net_profit", "pct_change", "upside", "actual_price", "quantity",
                  "created_by", "created_at"]


def priced_targets(targets: DataFrame, session_quotes: DataFrame) -> DataFrame:
    """Each target with the closing price of every quote of its exact instrument, or null.

    A left equi-join on the instrument text; repeated targets and repeated
    quotes multiply rows. Adaptive execution broadcasts the quote side when it
    is small and splits a hot instrument's partition when it is skewed.
    """
    prices = session_quotes.select("instrument", F.col("closing_price").alias("actual_price"))
    return targets.select(*TARGET_COLUMNS).join(prices, "instrument", "left").select(
        *TARGET_COLUMNS, "actual_price")


def position_sizing(priced: DataFrame, budget: float = BUDGET) -> DataFrame:
    """Whole shares the budget buys at the current price, and their value now and at the target."""
    quantity = r0(F.try_divide(F.lit(budget), F.col("actual_price")))
    return priced.withColumn("quantity", quantity).withColumns({
        "purchase_value": r2(F.col("quantity") * F.col("actual_price")),
        "sale_value": r2(F.col("quantity") * F.col("upside")),
    })


def projected_costs(sized: DataFrame, rate: float = COMMISSION_RATE,
                    minimum: float = COMMISSION_MINIMUM, tax_rate: float = TAX_RATE) -> DataFrame:
    """Fees on both legs, fee-inclusive cost and proceeds, taxable gain and tax."""
    with_fees = sized.withColumns({
        "buy_commission": projected_fee(F.col("purchase_value"), rate, minimum),
        "sell_commission": projected_fee(F.col("sale_value"), rate, minimum),
    })
    with_cost = with_fees.withColumns({
        "cost_basis": r2(F.col("purchase_value") + F.col("buy_commission")),
        "net_proceeds": r2(F.col("sale_value") - F.col("sell_commission")),
    })
    with_base = with_cost.withColumn("tax_base", r2(F.col("net_proceeds") - F.col("cost_basis")))
    return with_base.withColumn("tax_amount", r2(F.col("tax_base") * F.lit(tax_rate)))


def projected_profit(costs: DataFrame) -> DataFrame:
    """After-tax profit in whole currency units and the pre-tax return."""
    return costs.withColumns({
        "net_profit": r0(F.col("net_proceeds") - F.col("cost_basis") - F.col("tax_amount")),
        "pct_change": r2(F.try_divide(F.col("tax_base"), F.col("cost_basis")) * F.lit(100)),
    })


def upside_rows(targets: DataFrame, session_quotes: DataFrame, budget: float = BUDGET,
                rate: float = COMMISSION_RATE, minimum: float = COMMISSION_MINIMUM,
                tax_rate: float = TAX_RATE) -> DataFrame:
    """Projected profit of every target against the given quotes, unordered."""
    priced = priced_targets(targets, session_quotes)
    return projected_profit(projected_costs(position_sizing(priced, budget), rate, minimum, tax_rate))


def upside_report(targets: DataFrame, session_quotes: DataFrame, budget: float = BUDGET,
                  rate: float = COMMISSION_RATE, minimum: float = COMMISSION_MINIMUM,
                  tax_rate: float = TAX_RATE) -> DataFrame:
    """The upside report, ordered by instrument, author and date (nulls first)."""
    rows = upside_rows(targets, session_quotes, budget, rate, minimum, tax_rate)
    return rows.select(*REPORT_COLUMNS).orderBy("instrument", "created_by", "created_at")
