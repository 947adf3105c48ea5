"""Operators over canonical orders: activity counts, fees by month, delays,
traded value, approximate distinct counts and quantiles, and order merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfel.functions.clock import HOUR_MICROS, DAY_MICROS, micros_between, warsaw_month
from portfel.functions.money import exact_r2_decimal, order_commission
from portfel.operators.profit import executed_orders, order_value
from portfel.operators.ranking import top_with_ties

# Every column of a canonical order except its landing time: the identity of
# an order, since deliveries carry no order id.
ORDER_IDENTITY = ["account_id", "instrument", "instrument_type", "order_type", "order_side",
                  "quantity", "filled_quantity", "price", "commission", "status",
                  "submission_time", "currency", "exchange"]


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders placed and shares ordered and filled per account, side and status."""
    return orders.groupBy("account_id", "order_side", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("ordered_shares"),
        F.sum("filled_quantity").cast("bigint").alias("filled_shares"))


def commission_by_month(orders: DataFrame) -> DataFrame:
    """Commission and traded value of executed orders per account and Warsaw calendar month."""
    executed = executed_orders(orders).filter(F.col("submission_time").isNotNull())
    return executed.groupBy("account_id", warsaw_month(F.col("submission_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        exact_r2_decimal(F.sum("commission")).alias("commission"),
        exact_r2_decimal(F.coalesce(F.sum(order_value()), F.lit(0))).alias("traded_value"))


def late_order_arrivals(orders: DataFrame, max_delay_micros: int = DAY_MICROS) -> DataFrame:
    """Orders that landed more than ``max_delay_micros`` after submission, with the delay in hours."""
    delay = micros_between(F.col("submission_time"), F.col("loaded_at"))
    return orders.filter(F.col("submission_time").isNotNull() & (delay > F.lit(max_delay_micros))).select(
        "account_id", "instrument", "order_side", "status", "submission_time", "loaded_at",
        (delay / F.lit(float(HOUR_MICROS))).alias("delay_hours"))


def traded_value_by_instrument(orders: DataFrame) -> DataFrame:
    """Exact traded value (rounded half to even) and distinct accounts per instrument."""
    return executed_orders(orders).groupBy("instrument").agg(
        exact_r2_decimal(F.coalesce(F.sum(order_value()), F.lit(0))).alias("traded_value"),
        F.count_distinct("account_id").alias("accounts"))


def top_traded_instruments(orders: DataFrame, k: int = 20) -> DataFrame:
    """Instruments ranking within the top ``k`` by executed traded value; ties kept."""
    return top_with_ties(traded_value_by_instrument(orders), "traded_value", k).select(
        "rank", "instrument", "traded_value", "accounts")


def approx_accounts_per_instrument(orders: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Estimated distinct accounts per instrument (HyperLogLog++) and the exact row count.

    With a relative standard deviation of 1.5% the estimate is within 5% for
    all but a tiny share of instruments; small counts are almost exact.
    """
    return orders.groupBy("instrument").agg(
        F.approx_count_distinct("account_id", rsd).cast("bigint").alias("approx_accounts"),
        F.count(F.lit(1)).alias("orders"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of executed order value per instrument.

    The quantile sketch returns values present in the data with a rank error
    of at most n / ``accuracy``.
    """
    valued = executed_orders(orders).filter(
        F.col("price").isNotNull() & (F.col("filled_quantity") > 0)
    ).withColumn("value", order_value().cast("double"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return valued.groupBy("instrument").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "instrument", "n",
        F.col("q")[0].alias("p50_value"), F.col("q")[1].alias("p90_value"),
        F.col("q")[2].alias("p99_value"))


def fee_schedule_comparison(orders: DataFrame, rate: float, minimum: float) -> DataFrame:
    """Commission each account paid on executed orders, and what another fee schedule would charge.

    Both totals are exact sums rounded half to even at two places; the
    alternative fee is price x filled x ``rate``, at least ``minimum`` (a
    missing price counts as 0, so the minimum applies).
    """
    alternative = order_commission(F.col("price"), F.col("filled_quantity"), rate, minimum)
    totals = executed_orders(orders).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("executed_orders"),
        exact_r2_decimal(F.sum("commission")).alias("current_commission"),
        exact_r2_decimal(F.sum(alternative)).alias("alternative_commission"))
    return totals.withColumn(
        "saving", (F.col("current_commission") - F.col("alternative_commission")).cast("decimal(38,2)"))


def executed_once(orders: DataFrame) -> DataFrame:
    """Executed orders without their landing times, each once however often it was delivered."""
    return executed_orders(orders).select(*ORDER_IDENTITY).distinct()


def newest_prices(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``last_price`` of the newest executed order with a price and a time per ``keys``; the highest of equally new ones."""
    priced = executed_orders(orders).filter("price is not null and submission_time is not null")
    newest = F.max(F.struct("submission_time", "price")).alias("newest")
    return priced.groupBy(*keys).agg(newest).select(*keys, F.col("newest.price").alias("last_price"))


def order_deliveries(orders: DataFrame) -> DataFrame:
    """Collapse deliveries into one row per distinct order with landing range and count."""
    return orders.groupBy(*ORDER_IDENTITY).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("deliveries"))


def merge_order_deliveries(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of deliveries into a merged order table.

    ``target`` has the merged layout (identity, first/last landing, count);
    ``batch`` has raw order rows. Orders are matched on every identity column
    with nulls equal; a re-run batch only raises the counts.
    """
    return merged_deliveries(target.unionByName(order_deliveries(batch)))


def merged_deliveries(merged: DataFrame) -> DataFrame:
    """One row per order from rows of the merged layout, which may repeat orders."""
    return merged.groupBy(*ORDER_IDENTITY).agg(
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.sum("deliveries").cast("bigint").alias("deliveries"))
