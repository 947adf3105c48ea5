"""Average-cost profit report over canonical orders.

The per-position measures come from one ``groupBy(keys).agg(...)`` over
executed orders, which Spark runs as a partial aggregate before the shuffle
and a final aggregate after it, so a hot instrument or account is reduced on
the map side. Sums are exact decimals rounded half to even at two places; the
derived measures follow in doubles:

    buy/sell quantity     = sum of filled quantity by side
    buy/sell commission   = r2(sum of commission) by side
    purchase/sale value   = r2(sum of price x filled) by side
    total_commission      = r2(buy_commission + sell_commission)
    cost_basis            = purchase_value + buy_commission
    net_proceeds          = sale_value - sell_commission
    days_to_settle        = whole days from first to last order
    average_cost_basis    = r2(cost_basis / buy_quantity)
    tax_base              = r2(net_proceeds - average_cost_basis x sell_quantity)
    tax_amount            = r2(tax_base x tax rate)
    net_profit            = r2(net_proceeds - cost_basis - tax_amount) when sold, else 0
    pct_change            = r2(tax_base / cost_basis x 100)

The cost of every share bought is subtracted even when only some were sold,
losses give negative tax, and a position with sales but no purchases has no
average cost, so its tax, profit and return are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portfel.functions.clock import whole_days
from portfel.functions.money import (ANY_QUANTITY_DECIMAL, PRICE_DECIMAL, QUANTITY_DECIMAL, ROUNDED_DECIMAL, TAX_RATE,
                                     VALUE_SCALE, exact_product, exact_r2, order_commission, r2)

EXECUTED_STATUSES = ("Filled", "PartiallyFilled")
BUY = "Buy"
SELL = "Sell"

REPORT_MEASURES = ["net_profit", "pct_change", "total_commission", "tax_amount",
                   "buy_quantity", "sell_quantity", "days_to_settle"]


def is_executed(status: Column | None = None) -> Column:
    """True for orders that were executed ('Filled' or 'PartiallyFilled', case matters)."""
    return (F.col("status") if status is None else status).isin(*EXECUTED_STATUSES)


def executed_orders(orders: DataFrame) -> DataFrame:
    """Keep executed orders, the only rows the profit report uses. Repeats stay."""
    return orders.filter(is_executed())


def with_fee_schedule(orders: DataFrame, rate: float, minimum: float) -> DataFrame:
    """Replace each order's commission by another broker's fee schedule, exactly."""
    return orders.withColumn("commission",
                             order_commission(F.col("price"), F.col("filled_quantity"), rate, minimum))


def order_value() -> Column:
    """Exact traded value of an order: price x filled quantity (null without a price)."""
    return F.col("price") * F.col("filled_quantity").cast(QUANTITY_DECIMAL)


def _value_of(orders: DataFrame) -> Column:
    """Exact traded value of an order, also where prices have too many digits for a plain product."""
    if orders.schema["price"].dataType.simpleString() != PRICE_DECIMAL:
        return order_value()
    return exact_product(F.col("price"), F.col("filled_quantity").cast(ANY_QUANTITY_DECIMAL), VALUE_SCALE)


def position_sums(executed: DataFrame, keys: Sequence[str],
                  extra: Sequence[Column] = (), only: Column | None = None) -> DataFrame:
    """Exact per-side sums and the trade period per position, before rounding.

    These sums combine associatively, so partial results (map-side, or
    successive stream batches) can be added up in any order. With ``only``,
    rows failing that condition count in no measure (but still form groups).
    A side without orders adds up to 0; a sum that its type can't hold is null.
    """
    keep = F.lit(True) if only is None else only
    buy = keep & (F.col("order_side") == BUY)
    sell = keep & (F.col("order_side") == SELL)
    qty = F.col("filled_quantity")
    time = F.when(keep, F.col("submission_time"))
    value = _value_of(executed)

    def side_sum(cond: Column, value: Column) -> Column:
        return F.try_sum(F.when(cond & value.isNotNull(), value).otherwise(0))

    return executed.groupBy(*keys).agg(
        F.min(time).alias("trade_period_start"),
        F.max(time).alias("trade_period_end"),
        side_sum(buy, qty).alias("buy_quantity"),
        side_sum(sell, qty).alias("sell_quantity"),
        side_sum(buy, F.col("commission")).alias("buy_commission"),
        side_sum(sell, F.col("commission")).alias("sell_commission"),
        side_sum(buy, value).alias("purchase_value"),
        side_sum(sell, value).alias("sale_value"),
        *extra,
    )


def rounded_totals(sums: DataFrame) -> DataFrame:
    """Position totals from exact sums: quantities, and amounts rounded half to even."""
    amounts = ["buy_commission", "sell_commission", "purchase_value", "sale_value"]
    return sums.withColumns({name: exact_r2(F.col(name)) for name in amounts})


def position_totals(executed: DataFrame, keys: Sequence[str],
                    extra: Sequence[Column] = ()) -> DataFrame:
    """Trade period and per-side quantities, commissions and values per position.

    ``extra`` aggregates are computed in the same pass.
    """
    return rounded_totals(position_sums(executed, keys, extra))


def cost_basis(totals: DataFrame) -> DataFrame:
    """Total commission, fee-inclusive cost, net proceeds, days spanned and average cost."""
    return totals.withColumns({
        "total_commission": r2(F.col("buy_commission") + F.col("sell_commission")),
        "cost_basis": F.col("purchase_value") + F.col("buy_commission"),
        "net_proceeds": F.col("sale_value") - F.col("sell_commission"),
        "days_to_settle": whole_days(F.col("trade_period_start"), F.col("trade_period_end")),
    }).withColumn(
        "average_cost_basis",
        r2(F.try_divide(F.col("cost_basis"), F.col("buy_quantity").cast("double"))))


def realized_tax_and_profit(costs: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """Taxable gain at average cost, tax, net profit and percentage return."""
    with_tax = costs.withColumn(
        "tax_base",
        r2(F.col("net_proceeds") - F.col("average_cost_basis") * F.col("sell_quantity")),
    ).withColumn("tax_amount", r2(F.col("tax_base") * F.lit(tax_rate)))
    return with_tax.withColumns({
        "net_profit": F.when(
            F.col("sell_quantity") > 0,
            r2(F.col("net_proceeds") - F.col("cost_basis") - F.col("tax_amount")),
        ).otherwise(F.lit(0.0)),
        "pct_change": r2(F.try_divide(F.col("tax_base"), F.col("cost_basis")) * F.lit(100)),
    })


def position_measures(orders: DataFrame, keys: Sequence[str], tax_rate: float = TAX_RATE) -> DataFrame:
    """All per-position measures of the executed orders among ``orders``."""
    return measures_from_sums(position_sums(executed_orders(orders), keys), tax_rate)


def measures_from_sums(sums: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """All per-position measures from exact position sums."""
    return realized_tax_and_profit(cost_basis(rounded_totals(sums)), tax_rate)


def profit_report(orders: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None,
                  tax_rate: float = TAX_RATE) -> DataFrame:
    """One row per position with executed orders: profit, return, fees, tax, quantities, days."""
    report = position_measures(orders, keys, tax_rate).select(*keys, *REPORT_MEASURES)
    return report.orderBy(*(order_by if order_by is not None else keys))


def _exact_total(name: str) -> Column:
    return exact_r2(F.coalesce(F.try_sum(F.col(name).try_cast(ROUNDED_DECIMAL)), F.lit(0)))


SUMMARY_TOTALS = ["commission_total", "total_tax_amount", "total_net_profit",
                  "instruments_without_cost"]


def summary_aggregates() -> list[Column]:
    """Totals over report rows.

    Commission, tax and net profit are exact sums of the rounded per-position
    values, rounded again half to even; nulls are skipped, and positions with a
    null net profit are counted in ``instruments_without_cost``.
    """
    return [
        _exact_total("total_commission").alias("commission_total"),
        _exact_total("tax_amount").alias("total_tax_amount"),
        _exact_total("net_profit").alias("total_net_profit"),
        F.count(F.when(F.col("net_profit").isNull(), 1)).alias("instruments_without_cost"),
    ]


def summary_from_measures(measures: DataFrame, summary_keys: Sequence[str],
                          members: DataFrame | None = None) -> DataFrame:
    """Trade period and totals of commission, tax and net profit per portfolio.

    ``members`` lists the portfolios to report (one row per ``summary_keys``);
    by default those with executed orders. Portfolios without executed orders
    get a null period, zero totals and a zero count.
    """
    summary = measures.groupBy(*summary_keys).agg(
        F.min("trade_period_start").alias("trade_period_start"),
        F.max("trade_period_end").alias("trade_period_end"),
        *summary_aggregates())
    if members is not None:
        summary = members.select(*summary_keys).join(summary, list(summary_keys), "left").fillna(
            {"commission_total": 0.0, "total_tax_amount": 0.0, "total_net_profit": 0.0,
             "instruments_without_cost": 0})
    return summary.select(*summary_keys, "trade_period_start", "trade_period_end", *SUMMARY_TOTALS)


def portfolio_summary(orders: DataFrame, report_keys: Sequence[str], summary_keys: Sequence[str],
                      tax_rate: float = TAX_RATE) -> DataFrame:
    """Summary of every portfolio among ``orders``, in one pass (see ``summary_from_measures``).

    Orders that weren't executed add nothing, but their portfolios are reported too.
    """
    sums = position_sums(orders, report_keys, only=is_executed())
    return summary_from_measures(measures_from_sums(sums, tax_rate), summary_keys)
