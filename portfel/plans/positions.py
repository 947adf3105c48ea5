"""Profit, fee and activity reports over the canonical order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portfel.functions.clock import warsaw_year
from portfel.operators import orders as ops
from portfel.operators import holdings, lots, profit
from portfel.sources.kept import KeptTable, kept_folder
from portfel.sources.outputs import JobRun
from portfel.sources.tables import trade_orders

ACCOUNT_POSITION = ["account_id", "instrument"]


def executed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Executed canonical orders, unchanged; the status filter reaches the Parquet scan."""
    return profit.executed_orders(trade_orders(spark, root))


def position_totals(spark: SparkSession, root: str) -> DataFrame:
    """Trade period and bought/sold quantities, commissions and values per account and instrument."""
    return profit.position_totals(executed_orders(spark, root), ACCOUNT_POSITION)


def cost_basis(spark: SparkSession, root: str) -> DataFrame:
    """Total commission, fee-inclusive cost, net proceeds, days spanned and average cost per position."""
    return profit.cost_basis(position_totals(spark, root)).select(
        *ACCOUNT_POSITION, "total_commission", "cost_basis", "net_proceeds", "days_to_settle",
        "average_cost_basis")


def realized_tax_and_profit(spark: SparkSession, root: str) -> DataFrame:
    """Taxable gain, 19% tax, net profit and percentage return per position."""
    return profit.position_measures(trade_orders(spark, root), ACCOUNT_POSITION).select(
        *ACCOUNT_POSITION, "tax_base", "tax_amount", "net_profit", "pct_change")


def profit_report(spark: SparkSession, root: str) -> DataFrame:
    """Average-cost profit report per account and instrument, ordered by both; also written as ';' text."""
    report = profit.profit_report(trade_orders(spark, root), ACCOUNT_POSITION)
    return JobRun(spark, "profit-report", root).text(report, "report").orderBy(*ACCOUNT_POSITION)


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trade period and totals of commission, tax and net profit for every account."""
    return profit.portfolio_summary(trade_orders(spark, root), ACCOUNT_POSITION, ["account_id"])


def market_profit_by_instrument(spark: SparkSession, root: str) -> DataFrame:
    """The profit report keyed by instrument alone, across all accounts."""
    return profit.profit_report(trade_orders(spark, root), ["instrument"])


def profit_report_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """The profit report split by currency and exchange, so currencies are never added together."""
    keys = ACCOUNT_POSITION + ["currency", "exchange"]
    return profit.profit_report(trade_orders(spark, root), keys)


def profit_report_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The profit report per Warsaw calendar tax year, each year from its own orders only."""
    orders = (trade_orders(spark, root)
              .filter(F.col("submission_time").isNotNull())
              .withColumn("year", warsaw_year(F.col("submission_time"))))
    return profit.profit_report(orders, ACCOUNT_POSITION + ["year"])


def fifo_gain_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Realised gain and tax per account, instrument and year when sales use up the oldest shares first."""
    return lots.fifo_gain_by_year(trade_orders(spark, root))


def account_annual_return(spark: SparkSession, root: str) -> DataFrame:
    """Yearly money-weighted return of every account that bought anything."""
    return lots.account_annual_return(trade_orders(spark, root))


def position_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Value bought and sold per account and month, and the share of the portfolio traded."""
    return holdings.position_turnover(trade_orders(spark, root))


# Fee schedule of the comparison broker.
ALT_COMMISSION_RATE = 0.0019
ALT_COMMISSION_MINIMUM = 3.00


def profit_report_alt_fees(spark: SparkSession, root: str) -> DataFrame:
    """The profit report with commissions recomputed under another broker's fee schedule."""
    orders = profit.with_fee_schedule(trade_orders(spark, root), ALT_COMMISSION_RATE,
                                      ALT_COMMISSION_MINIMUM)
    return profit.profit_report(orders, ACCOUNT_POSITION)


def fee_schedule_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per account, commission paid on executed orders and under the comparison broker's schedule."""
    return ops.fee_schedule_comparison(trade_orders(spark, root), ALT_COMMISSION_RATE,
                                       ALT_COMMISSION_MINIMUM)


def positions_without_cost(spark: SparkSession, root: str) -> DataFrame:
    """Positions with executed sales but no executed purchases, which cannot be valued."""
    sells = F.col("order_side") == profit.SELL
    totals = profit.position_totals(executed_orders(spark, root), ACCOUNT_POSITION, extra=[
        F.count(F.when(sells, 1)).alias("sell_orders"),
        F.min(F.when(sells, F.col("submission_time"))).alias("first_sale"),
        F.max(F.when(sells, F.col("submission_time"))).alias("last_sale")])
    return (totals.filter((F.col("buy_quantity") == 0) & (F.col("sell_quantity") > 0))
            .select(*ACCOUNT_POSITION, "sell_quantity", "sale_value", "sell_orders",
                    "first_sale", "last_sale"))


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed and shares ordered and filled per account, side and status."""
    return ops.order_status_counts(trade_orders(spark, root))


def commission_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Commission paid and value traded per account and Warsaw calendar month."""
    return ops.commission_by_month(trade_orders(spark, root))


def late_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Orders that landed more than a day after submission."""
    return ops.late_order_arrivals(trade_orders(spark, root))


def top_traded_instruments(spark: SparkSession, root: str) -> DataFrame:
    """The 20 instruments with the largest executed traded value (ties kept)."""
    return ops.top_traded_instruments(trade_orders(spark, root), 20)


def approx_accounts_per_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per instrument, with the exact order count."""
    return ops.approx_accounts_per_instrument(trade_orders(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of executed order value per instrument."""
    return ops.approx_order_value_quantiles(trade_orders(spark, root))


def load_deliveries(spark: SparkSession, orders: DataFrame, folder: str) -> DataFrame:
    """Merge the deliveries that landed since the last load into the table kept in ``folder``, and return the table.

    Deliveries are loaded up to the newest landing time, which the ledger keeps, so loading the same rows again changes nothing.
    """
    schema = ops.order_deliveries(orders.limit(0)).schema
    table = KeptTable(spark, folder, ops.ORDER_IDENTITY, schema, StructType.fromDDL("loaded_upto timestamp"))
    upto = table.loaded().agg(F.unix_micros(F.max("loaded_upto"))).first()[0]
    new = orders if upto is None else orders.filter(F.col("loaded_at") > F.timestamp_micros(F.lit(upto)))
    newest = new.agg(F.max("loaded_at").alias("loaded_upto")).where("loaded_upto is not null")
    table.merge(ops.order_deliveries(new), ops.merged_deliveries, newest)
    return table.rows()


def merge_trade_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct order once, with its landing range and delivery count, in a kept table that each run brings up to date."""
    return load_deliveries(spark, trade_orders(spark, root), kept_folder(spark, "merged-orders", root))


# DuckDB SQL (tables registered as views under their names) stating
# what the queries above return; tests compare the Spark results with these.

def _r2(x: str) -> str:
    return f"((round_even(({x}) * 100, 0) + 0.0::DOUBLE) / 100)"


def _position_sql(keys: str, source: str = "trade_orders", commission: str = "commission") -> str:
    return f"""
WITH executed AS (
  SELECT * FROM {source} WHERE status IN ('Filled', 'PartiallyFilled')
), totals AS (
  SELECT {keys},
    min(submission_time) AS trade_period_start,
    max(submission_time) AS trade_period_end,
    coalesce(sum(CASE WHEN order_side = 'Buy' THEN filled_quantity END), 0)::BIGINT AS buy_quantity,
    coalesce(sum(CASE WHEN order_side = 'Sell' THEN filled_quantity END), 0)::BIGINT AS sell_quantity,
    round_even(coalesce(sum(CASE WHEN order_side = 'Buy' THEN {commission} END), 0), 2)::DOUBLE AS buy_commission,
    round_even(coalesce(sum(CASE WHEN order_side = 'Sell' THEN {commission} END), 0), 2)::DOUBLE AS sell_commission,
    round_even(coalesce(sum(CASE WHEN order_side = 'Buy' THEN price * filled_quantity END), 0), 2)::DOUBLE AS purchase_value,
    round_even(coalesce(sum(CASE WHEN order_side = 'Sell' THEN price * filled_quantity END), 0), 2)::DOUBLE AS sale_value
  FROM executed GROUP BY {keys}
), costs AS (
  SELECT *,
    {_r2("buy_commission + sell_commission")} AS total_commission,
    purchase_value + buy_commission AS cost_basis,
    sale_value - sell_commission AS net_proceeds,
    (epoch_us(trade_period_end) - epoch_us(trade_period_start)) // 86400000000 AS days_to_settle,
    {_r2("(purchase_value + buy_commission) / nullif(buy_quantity, 0)")} AS average_cost_basis
  FROM totals
), taxed AS (
  SELECT *, {_r2("net_proceeds - average_cost_basis * sell_quantity")} AS tax_base FROM costs
), measures AS (
  SELECT *, {_r2("tax_base * 0.19::DOUBLE")} AS tax_amount FROM taxed
), report AS (
  SELECT *,
    CASE WHEN sell_quantity > 0 THEN {_r2("net_proceeds - cost_basis - tax_amount")} ELSE 0.0 END AS net_profit,
    {_r2("(tax_base / nullif(cost_basis, 0)) * 100")} AS pct_change
  FROM measures
)"""


_MEASURES = ("net_profit, pct_change, total_commission, tax_amount, buy_quantity, sell_quantity, "
             "days_to_settle")

EXECUTED_ORDERS_SQL = "SELECT * FROM trade_orders WHERE status IN ('Filled', 'PartiallyFilled')"

POSITION_TOTALS_SQL = _position_sql("account_id, instrument") + """
SELECT account_id, instrument, trade_period_start, trade_period_end, buy_quantity, sell_quantity,
  buy_commission, sell_commission, purchase_value, sale_value FROM report"""

COST_BASIS_SQL = _position_sql("account_id, instrument") + """
SELECT account_id, instrument, total_commission, cost_basis, net_proceeds, days_to_settle,
  average_cost_basis FROM report"""

REALIZED_TAX_AND_PROFIT_SQL = _position_sql("account_id, instrument") + """
SELECT account_id, instrument, tax_base, tax_amount, net_profit, pct_change FROM report"""

PROFIT_REPORT_SQL = _position_sql("account_id, instrument") + f"""
SELECT account_id, instrument, {_MEASURES} FROM report ORDER BY account_id, instrument"""

MARKET_PROFIT_BY_INSTRUMENT_SQL = _position_sql("instrument") + f"""
SELECT instrument, {_MEASURES} FROM report ORDER BY instrument"""

PROFIT_REPORT_BY_CURRENCY_SQL = _position_sql("account_id, instrument, currency, exchange") + f"""
SELECT account_id, instrument, currency, exchange, {_MEASURES} FROM report"""

PROFIT_REPORT_BY_YEAR_SQL = _position_sql(
    "account_id, instrument, year",
    source="(SELECT *, year(timezone('Europe/Warsaw', submission_time))::INT AS year "
           "FROM trade_orders WHERE submission_time IS NOT NULL)") + f"""
SELECT account_id, instrument, year, {_MEASURES} FROM report"""

PROFIT_REPORT_ALT_FEES_SQL = _position_sql(
    "account_id, instrument",
    commission="greatest(coalesce(price, 0) * filled_quantity * 0.0019, 3.00)") + f"""
SELECT account_id, instrument, {_MEASURES} FROM report"""

PORTFOLIO_SUMMARY_SQL = _position_sql("account_id, instrument") + """
, summary AS (
  SELECT account_id, min(trade_period_start) AS trade_period_start,
    max(trade_period_end) AS trade_period_end,
    round_even(coalesce(sum(total_commission::DECIMAL(20, 2)), 0), 2)::DOUBLE AS commission_total,
    round_even(coalesce(sum(tax_amount::DECIMAL(20, 2)), 0), 2)::DOUBLE AS total_tax_amount,
    round_even(coalesce(sum(net_profit::DECIMAL(20, 2)), 0), 2)::DOUBLE AS total_net_profit,
    count(*) FILTER (WHERE net_profit IS NULL) AS instruments_without_cost
  FROM report GROUP BY account_id
)
SELECT a.account_id, s.trade_period_start, s.trade_period_end,
  coalesce(s.commission_total, 0.0) AS commission_total,
  coalesce(s.total_tax_amount, 0.0) AS total_tax_amount,
  coalesce(s.total_net_profit, 0.0) AS total_net_profit,
  coalesce(s.instruments_without_cost, 0) AS instruments_without_cost
FROM (SELECT DISTINCT account_id FROM trade_orders) a LEFT JOIN summary s USING (account_id)"""

POSITIONS_WITHOUT_COST_SQL = """
SELECT account_id, instrument,
  sum(filled_quantity) FILTER (WHERE order_side = 'Sell')::BIGINT AS sell_quantity,
  round_even(coalesce(sum(price * filled_quantity) FILTER (WHERE order_side = 'Sell'), 0), 2)::DOUBLE AS sale_value,
  count(*) FILTER (WHERE order_side = 'Sell') AS sell_orders,
  min(submission_time) FILTER (WHERE order_side = 'Sell') AS first_sale,
  max(submission_time) FILTER (WHERE order_side = 'Sell') AS last_sale
FROM trade_orders WHERE status IN ('Filled', 'PartiallyFilled')
GROUP BY account_id, instrument
HAVING coalesce(sum(filled_quantity) FILTER (WHERE order_side = 'Buy'), 0) = 0
   AND coalesce(sum(filled_quantity) FILTER (WHERE order_side = 'Sell'), 0) > 0"""

ORDER_STATUS_COUNTS_SQL = """
SELECT account_id, order_side, status, count(*) AS orders, sum(quantity)::BIGINT AS ordered_shares,
  sum(filled_quantity)::BIGINT AS filled_shares
FROM trade_orders GROUP BY account_id, order_side, status"""

COMMISSION_BY_MONTH_SQL = """
SELECT account_id, date_trunc('month', timezone('Europe/Warsaw', submission_time))::DATE AS month,
  count(*) AS orders,
  round_even(sum(commission), 2)::DECIMAL(38, 2) AS commission,
  round_even(coalesce(sum(price * filled_quantity), 0), 2)::DECIMAL(38, 2) AS traded_value
FROM trade_orders
WHERE status IN ('Filled', 'PartiallyFilled') AND submission_time IS NOT NULL
GROUP BY ALL"""

LATE_ORDER_ARRIVALS_SQL = """
SELECT account_id, instrument, order_side, status, submission_time, loaded_at,
  (epoch_us(loaded_at) - epoch_us(submission_time)) / 3600000000.0 AS delay_hours
FROM trade_orders
WHERE submission_time IS NOT NULL AND epoch_us(loaded_at) - epoch_us(submission_time) > 86400000000"""

TOP_TRADED_INSTRUMENTS_SQL = """
WITH v AS (
  SELECT instrument,
    round_even(coalesce(sum(price * filled_quantity), 0), 2)::DECIMAL(38, 2) AS traded_value,
    count(DISTINCT account_id) AS accounts
  FROM trade_orders WHERE status IN ('Filled', 'PartiallyFilled') GROUP BY instrument
), r AS (SELECT rank() OVER (ORDER BY traded_value DESC)::INT AS rank, * FROM v)
SELECT rank, instrument, traded_value, accounts FROM r WHERE rank <= 20"""

MERGE_TRADE_ORDERS_SQL = """
SELECT account_id, instrument, instrument_type, order_type, order_side, quantity, filled_quantity,
  price, commission, status, submission_time, currency, exchange,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS deliveries
FROM trade_orders GROUP BY ALL"""

FEE_SCHEDULE_COMPARISON_SQL = """
SELECT account_id, count(*) AS executed_orders,
  round_even(sum(commission), 2)::DECIMAL(38, 2) AS current_commission,
  round_even(sum(greatest(coalesce(price, 0) * filled_quantity * 0.0019, 3.00)), 2)::DECIMAL(38, 2)
    AS alternative_commission,
  (round_even(sum(commission), 2)::DECIMAL(38, 2)
   - round_even(sum(greatest(coalesce(price, 0) * filled_quantity * 0.0019, 3.00)), 2)::DECIMAL(38, 2))::DECIMAL(38, 2)
    AS saving
FROM trade_orders WHERE status IN ('Filled', 'PartiallyFilled') GROUP BY account_id"""

HOURLY_ORDER_FLOW_SQL = """
SELECT exchange, to_timestamp((epoch_us(submission_time) // 3600000000) * 3600) AS window_start,
  to_timestamp((epoch_us(submission_time) // 3600000000) * 3600 + 3600) AS window_end,
  count(*) AS orders,
  count(*) FILTER (WHERE status IN ('Filled', 'PartiallyFilled')) AS executed,
  coalesce(sum(filled_quantity) FILTER (WHERE status IN ('Filled', 'PartiallyFilled')), 0)::BIGINT AS filled_shares,
  round_even(coalesce(sum(commission) FILTER (WHERE status IN ('Filled', 'PartiallyFilled')), 0), 2)::DECIMAL(38, 2) AS commission
FROM trade_orders WHERE submission_time IS NOT NULL GROUP BY ALL"""
