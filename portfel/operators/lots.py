"""First-in-first-out matching of sales to purchases, and what follows from it.

Within an account and instrument, orders run in time. Each sale takes shares from the
oldest purchases that still have some; shares sold when none are left are uncovered,
and later purchases never cover them. Running sums say it all: with ``net`` the shares
bought less those sold so far, the shares sold without cover are the deepest ``net`` has
been below zero, and the shares left are ``net`` plus those.

Orders are summed day by day. Each day of a position starts with an opening row that holds the
totals of its earlier days, so the days of a huge position are worked on in different tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from portfel.functions.clock import DAY_MICROS, micros_between, warsaw_year
from portfel.functions.money import TAX_RATE
from portfel.operators.orders import executed_once, newest_prices
from portfel.operators.profit import BUY, SELL, order_value

POSITION = ["account_id", "instrument"]

# Bounds of a yearly return, and the width of the steps that an account's flows are summed in.
LOWEST_RETURN = -0.99
HIGHEST_RETURN = 10.0
STEP_DAYS = 7
MOMENTS = 8
HALVINGS = 60
ACCOUNTS_AT_ONCE = 500


def is_buy() -> Column:
    return F.col("order_side") == BUY


def is_sale() -> Column:
    return F.col("order_side") == SELL


def opening_rows(trades: DataFrame, so_far: WindowSpec) -> DataFrame:
    """For every day on which a position traded, what the days before add up to, and how deep ``net`` has been by then."""
    days = trades.withColumn("net", F.sum("moved").over(so_far)).groupBy(*POSITION, "day").agg(
        F.sum("shares_in").alias("shares_in"), F.sum("spent_in").alias("spent_in"), F.sum("moved").alias("moved"),
        F.min("net").alias("dip"))
    earlier = Window.partitionBy(*POSITION).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opened = days.withColumns({c: F.sum(c).over(earlier) for c in ("shares_in", "spent_in", "moved")})
    return opened.withColumn("deepest", F.min(F.coalesce("moved", F.lit(0)) + F.col("dip")).over(earlier)).drop("dip")


def matched_orders(orders: DataFrame) -> DataFrame:
    """Executed orders, each once, with the money moved and the shares covered.

    ``amount`` is what a purchase cost or a sale brought, fees included, exactly; a missing
    price counts as 0. ``covered`` is how many shares of a sale earlier purchases cover.
    ``bought``, ``spent`` and ``used`` are the position's shares bought, money spent and
    shares sold out of purchases, up to and including the order.
    """
    value = F.coalesce(order_value(), F.lit(0))
    shares = F.col("filled_quantity")
    trades = executed_once(orders).filter("submission_time is not null and filled_quantity > 0").select(
        *POSITION, "order_side", "submission_time", "commission", shares, F.coalesce("price", F.lit(0)).alias("price"),
        F.when(is_buy(), value + F.col("commission")).otherwise(value - F.col("commission")).alias("amount"),
        F.floor(F.unix_micros("submission_time") / F.lit(DAY_MICROS)).alias("day")).withColumns({
            "shares_in": F.when(is_buy(), shares), "spent_in": F.when(is_buy(), F.col("amount")),
            "moved": F.when(is_buy(), shares).otherwise(-shares)})
    # Opening rows have no time, so they come first.
    in_time = Window.partitionBy(*POSITION, "day").orderBy("submission_time", "order_side", "price", "filled_quantity", "commission")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    summed = trades.unionByName(opening_rows(trades, so_far), allowMissingColumns=True).withColumns({
        "bought": F.coalesce(F.sum("shares_in").over(so_far), F.lit(0)),
        "spent": F.coalesce(F.sum("spent_in").over(so_far), F.lit(0)),
        "net": F.coalesce(F.sum("moved").over(so_far), F.lit(0)),
    })
    deepest = F.least(F.min("net").over(before), F.min("deepest").over(before))
    uncovered = F.greatest(F.lit(0), -deepest)
    left = F.greatest(F.col("net") + F.col("uncovered"), F.lit(0))
    return summed.withColumn("uncovered", uncovered).filter("submission_time is not null").select(
        *POSITION, "order_side", "submission_time", "filled_quantity", "amount", "bought", "spent",
        (F.col("bought") - left).alias("used"),
        F.when(is_sale(), F.col("net") + shares + F.col("uncovered") - left).alias("covered"))


def proceeds() -> Column:
    """What the covered shares of a sale brought."""
    return F.col("amount").cast("double") * F.col("covered") / F.col("filled_quantity")


def costed_sales(orders: DataFrame) -> DataFrame:
    """Every sale with the ``cost`` of the shares it took from the oldest purchases.

    All shares bought lie in one line, oldest first. A purchase stands at its first share, a
    sale at the last share used up; the money spent up to there, less that up to the sale before,
    is the sale's cost. Whole purchases are summed exactly and only the open one is divided.
    """
    first = F.col("bought") - F.col("filled_quantity")
    placed = matched_orders(orders).withColumn("place", F.when(is_buy(), first).otherwise(F.col("used")))
    in_line = Window.partitionBy(*POSITION).orderBy("place", "order_side")
    so_far = in_line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_line.rowsBetween(Window.unboundedPreceding, -1)
    lot = F.struct(first.alias("first"), (F.col("spent") - F.col("amount")).alias("spent"),
                   (F.col("amount").cast("double") / F.col("filled_quantity")).alias("share_cost"))
    reached = placed.withColumn("lot", F.last(F.when(is_buy(), lot), ignorenulls=True).over(so_far)).withColumn(
        "reached", F.when(F.col("covered") > 0, F.struct(
            F.col("lot.spent").alias("whole"),
            ((F.col("place") - F.col("lot.first")) * F.col("lot.share_cost")).alias("part"))))
    last = reached.withColumn("last", F.last("reached", ignorenulls=True).over(before))
    whole = F.col("reached.whole") - F.coalesce(F.col("last.whole"), F.lit(0))
    part = F.col("reached.part") - F.coalesce(F.col("last.part"), F.lit(0.0))
    return last.filter(is_sale()).withColumn("cost", F.coalesce(whole.cast("double") + part, F.lit(0.0)))


def fifo_gain_by_year(orders: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """Shares sold, proceeds, cost, gain and tax per position and Warsaw year of sale."""
    years = costed_sales(orders).groupBy(*POSITION, warsaw_year(F.col("submission_time")).alias("year")).agg(
        F.sum("filled_quantity").alias("sold_shares"),
        F.sum(F.col("filled_quantity") - F.col("covered")).alias("uncovered_shares"),
        F.sum(proceeds()).alias("proceeds"),
        F.sum("cost").alias("cost"))
    return years.withColumn("gain", F.col("proceeds") - F.col("cost")).withColumn(
        "tax_amount", F.lit(tax_rate) * F.col("gain"))


@F.pandas_udf(DoubleType())
def yearly_return(middles: pd.Series, moments: pd.Series, final_value: pd.Series) -> pd.Series:
    """The rate at which each account's flows and final value add up to 0, by halving; null without a change of sign.

    An account has the middle of each of its steps, in years before the end, and one after the other the ``MOMENTS``
    moments of each step's flows around it. Accounts are worked on a few at a time, which bounds the memory.
    """
    parts = [slice(low, low + ACCOUNTS_AT_ONCE) for low in range(0, len(middles), ACCOUNTS_AT_ONCE)]
    return pd.Series([rate for part in parts for rate in _rates(middles[part], moments[part], final_value[part].to_numpy())], dtype=float)


def _rates(middles: pd.Series, moments: pd.Series, final_value: np.ndarray) -> np.ndarray:
    owner = np.repeat(np.arange(len(middles)), middles.str.len())
    middle = np.concatenate([*middles])
    terms = np.concatenate([*moments]).reshape(-1, MOMENTS).T / np.array([[math.factorial(k)] for k in range(MOMENTS)])

    def worth(log_rate: np.ndarray) -> np.ndarray:
        rate = log_rate[owner]
        around = terms[-1]
        for term in terms[-2::-1]:
            around = around * rate + term
        return np.bincount(owner, np.exp(rate * middle) * around, len(middles)) + final_value

    low = np.full(len(middles), math.log1p(LOWEST_RETURN))
    high = np.full(len(middles), math.log1p(HIGHEST_RETURN))
    at_low = np.sign(worth(low))
    solvable = at_low * np.sign(worth(high)) < 0
    for _ in range(HALVINGS):
        half = (low + high) / 2
        same = np.sign(worth(half)) == at_low
        low, high = np.where(same, half, low), np.where(same, high, half)
    return np.where(solvable, np.expm1(low), np.nan)


def account_annual_return(orders: DataFrame) -> DataFrame:
    """Money paid in and out, what is left at the last prices, and the yearly money-weighted return per account.

    Flows are summed per account and week as moments around the week's middle, from which their worth
    at any rate follows to about twelve digits. So an account is a few numbers per week, however many orders it has.
    """
    end = orders.transform(executed_once).filter("filled_quantity > 0").agg(F.max("submission_time")).scalar()
    prices = newest_prices(orders.filter(F.col("submission_time") <= end), ["instrument"])
    flow = F.when(is_buy(), -F.col("amount").cast("double")).otherwise(proceeds())
    kept = F.when(is_buy(), F.col("filled_quantity")).otherwise(-F.col("covered")).cast("decimal(20,0)")
    flows = matched_orders(orders).join(prices, "instrument", "left").select(
        "account_id", flow.alias("flow"), "order_side", (kept * F.coalesce("last_price", F.lit(0))).alias("kept_value"),
        (micros_between(F.col("submission_time"), end) / F.lit(float(DAY_MICROS))).alias("days"))
    step = F.floor(F.col("days") / STEP_DAYS)
    middle = (F.col("step") + 0.5) * STEP_DAYS / 365
    offset = F.col("days") / 365 - middle
    steps = flows.withColumn("step", step).groupBy("account_id", "step").agg(
        F.array(*[F.sum(F.col("flow") * F.pow(offset, F.lit(k))) for k in range(MOMENTS)]).alias("moments"),
        F.sum(F.when(is_buy(), -F.col("flow"))).alias("paid_in"),
        F.sum(F.when(is_sale(), F.col("flow"))).alias("paid_out"),
        F.sum("kept_value").alias("kept_value"))
    accounts = steps.groupBy("account_id").agg(
        F.sum("paid_in").alias("paid_in"),
        F.coalesce(F.sum("paid_out"), F.lit(0.0)).alias("paid_out"),
        F.sum("kept_value").cast("double").alias("final_value"),
        F.collect_list(F.struct(middle.alias("middle"), "moments")).alias("steps"))
    return accounts.filter("paid_in is not null").select(
        "account_id", "paid_in", "paid_out", "final_value",
        yearly_return("steps.middle", F.flatten("steps.moments"), "final_value").alias("annual_return"))
