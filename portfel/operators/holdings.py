"""Portfolios over time: turnover by month, value by exchange session, and what to keep.

A position changes in few periods. Its changes are summed per period first, then the state after
each is carried forward to the periods without one, which are bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portfel.functions.clock import warsaw_day
from portfel.functions.money import COMMISSION_MINIMUM, COMMISSION_RATE, TAX_RATE, exact_r2_decimal
from portfel.operators.orders import executed_once, newest_prices
from portfel.operators.profit import BUY, SELL, cost_basis, order_value, position_totals
from portfel.operators.quotes import latest_quotes
from portfel.operators.targets import latest_price_targets

POSITION = ["account_id", "instrument"]


def carried_forward(states: DataFrame, keys: Sequence[str], period: str, last: Column) -> DataFrame:
    """Each state in every period from its own, kept as ``since``, up to the next state or ``last``."""
    return spans(states, keys, period, last).withColumn(period, F.explode(F.sequence("since", "until"))).drop("until")


def spans(states: DataFrame, keys: Sequence[str], period: str, last: Column) -> DataFrame:
    """Each state with its first period, ``since``, and the last one before the next state, ``until``."""
    following = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    return states.withColumns({"since": F.col(period), "until": F.coalesce(following - 1, last)})


def priced_states(states: DataFrame, prices: DataFrame, period: str, price: str, last: Column) -> DataFrame:
    """Each position's state in every period, as ``carried_forward``, with its instrument's newest price up to then.

    An instrument's prices are joined as one array with a value per period. So a position moves once
    for each of its states, not for each period.
    """
    in_order = F.sort_array(F.collect_list(F.struct(period, price)))[price]
    series = carried_forward(prices.select("instrument", period, price), ["instrument"], period, last).groupBy("instrument").agg(
        F.min(period).alias("priced_from"), in_order.alias("prices"))
    each = F.transform(F.sequence("since", "until"), lambda at: F.struct(
        at.alias(period), F.get("prices", (at - F.col("priced_from")).cast("int")).alias(price)))
    priced = spans(states, POSITION, period, last).drop(period).join(series, "instrument", "left")
    return priced.withColumn("each", F.explode(each)).select("*", "each.*").drop("each", "until", "priced_from", "prices")


def position_changes(trades: DataFrame, period: str) -> DataFrame:
    """Value bought and sold per position and period, and the shares held after it."""
    buy, sale = F.col("order_side") == BUY, F.col("order_side") == SELL
    value = F.coalesce(order_value(), F.lit(0))
    shares = F.when(buy, F.col("filled_quantity")).when(sale, -F.col("filled_quantity")).otherwise(F.lit(0))
    changes = trades.groupBy(*POSITION, period).agg(
        F.sum(shares).alias("change"),
        F.sum(F.when(buy, value).otherwise(F.lit(0))).alias("bought"),
        F.sum(F.when(sale, value).otherwise(F.lit(0))).alias("sold"))
    so_far = Window.partitionBy(*POSITION).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.withColumn("shares", F.sum("change").over(so_far)).drop("change")


def position_turnover(orders: DataFrame) -> DataFrame:
    """Value bought and sold per account and Warsaw month, and its share of the portfolio.

    The portfolio is the mean of its values at the ends of this month and the one before, at
    the newest order prices of all accounts. A missing price counts as 0.
    """
    day = warsaw_day(F.col("submission_time"))
    month = F.year(day) * 12 + F.month(day) - 1
    trades = executed_once(orders).filter("submission_time is not null").withColumn("month", month)
    last = trades.agg(F.max("month")).scalar()
    prices = newest_prices(orders.withColumn("month", month), ["instrument", "month"])
    held = priced_states(position_changes(trades, "month"), prices, "month", "last_price", last)
    value = F.greatest("shares", F.lit(0)).cast("decimal(20,0)") * F.coalesce("last_price", F.lit(0))
    new = F.col("month") == F.col("since")
    months = held.groupBy("account_id", "month").agg(
        F.sum(F.when(new, F.col("bought"))).alias("bought"),
        F.sum(F.when(new, F.col("sold"))).alias("sold"),
        F.sum(value).cast("decimal(37,4)").alias("value"))
    # Once an account has a position it has a row for every later month.
    earlier = F.lag("value").over(Window.partitionBy("account_id").orderBy("month"))
    both_ends = (F.col("value") + F.coalesce(earlier, F.lit(0))).cast("decimal(36,4)")
    rounded = months.withColumn("both_ends", both_ends).filter("bought is not null").select(
        "account_id", F.make_date((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        exact_r2_decimal(F.col("bought")).alias("bought_value"),
        exact_r2_decimal(F.col("sold")).alias("sold_value"),
        exact_r2_decimal(F.col("both_ends") * F.expr("0.5BD")).alias("portfolio_value"))
    traded = F.col("bought_value").cast("double") + F.col("sold_value").cast("double")
    return rounded.withColumn("traded_share", F.try_divide(traded, F.col("portfolio_value").cast("double")))


def daily_portfolio_value(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Value of each account's positions at every session's close, and the money put in since the session before.

    Orders count towards the first session on or after their Warsaw day. A position is valued at its
    instrument's newest close up to the session; without one it adds nothing and counts as unpriced.
    The session dates, a few hundred a year, are part of the plan.
    """
    dates = sorted(row["date"] for row in quotes.select("date").distinct().collect())
    sessions = F.array(*[F.lit(date) for date in dates]).cast("array<date>")
    last = F.lit(len(dates) - 1)

    def session_of(day: Column) -> Column:
        return F.size(F.filter(sessions, lambda date: date < day))

    trades = executed_once(orders).filter("submission_time is not null").withColumn(
        "day", warsaw_day(F.col("submission_time"))).withColumn("session", session_of(F.col("day"))).filter(F.col("session") <= last)
    newest = F.max(F.struct("workbook", "row_no", "closing_price"))
    closes = quotes.groupBy("instrument", "date").agg(newest.alias("newest")).select(
        "instrument", session_of(F.col("date")).alias("session"), "newest.closing_price")
    held = priced_states(position_changes(trades, "session"), closes, "session", "closing_price", last)
    owned = F.col("shares") > 0
    new = F.col("session") == F.col("since")
    values = held.groupBy("account_id", "session").agg(
        F.coalesce(F.sum(F.when(owned, F.col("shares") * F.col("closing_price"))), F.lit(0.0)).alias("portfolio_value"),
        F.count(F.when(owned, 1)).alias("positions"),
        F.count(F.when(owned & F.col("closing_price").isNull(), 1)).alias("unpriced"),
        F.coalesce(F.sum(F.when(new, F.col("bought") - F.col("sold"))), F.lit(0)).cast("decimal(38,4)").alias("net_bought"))
    return values.select(F.get(sessions, F.col("session")).alias("session_date"), "account_id", "portfolio_value",
                         "positions", "unpriced", "net_bought")


def open_positions(executed: DataFrame) -> DataFrame:
    """Positions with more shares bought than sold: shares held and average cost."""
    costs = cost_basis(position_totals(executed, POSITION))
    return costs.filter(F.col("buy_quantity") > F.col("sell_quantity")).select(
        *POSITION, (F.col("buy_quantity") - F.col("sell_quantity")).alias("held_shares"), "average_cost_basis")


def portfolio_upside(orders: DataFrame, quotes: DataFrame, targets: DataFrame, rate: float = COMMISSION_RATE,
                     minimum: float = COMMISSION_MINIMUM, tax_rate: float = TAX_RATE) -> DataFrame:
    """For every open position, the profit after fees and tax of selling now and at the houses' mean newest target.

    A loss is reduced by the tax it saves. Orders delivered more than once count once.
    """
    closes = latest_quotes(quotes).select("instrument", F.col("closing_price").alias("last_close"))
    views = latest_price_targets(targets).groupBy("instrument").agg(
        F.count("upside").alias("houses"), F.avg("upside").alias("mean_target"))

    def profit_at(price: str) -> Column:
        value = F.col("held_shares") * F.col(price)
        fee = F.greatest(value * F.lit(rate), F.lit(minimum))
        base = value - fee - F.col("held_shares") * F.col("average_cost_basis")
        return F.when(F.col(price).isNotNull(), base - F.lit(tax_rate) * base)

    positions = open_positions(executed_once(orders)).join(closes, "instrument", "left").join(views, "instrument", "left")
    return positions.select(
        *POSITION, "held_shares", "average_cost_basis", "last_close", F.coalesce("houses", F.lit(0)).alias("houses"),
        "mean_target", profit_at("last_close").alias("profit_now"), profit_at("mean_target").alias("profit_at_target"))
