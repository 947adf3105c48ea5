"""Properties: row order and partitioning do not change results; totals add up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from portfel.operators import profit
from portfel.operators.orders import merge_order_deliveries, order_deliveries
from portfel.sources.tables import trade_orders
from tests.duck_compare import rows_of_spark

SCHEMA = ("account_id bigint, instrument string, order_side string, filled_quantity bigint, "
          "price decimal(12,4), commission decimal(27,7), status string, submission_time timestamp")

orders = st.lists(st.tuples(
    st.integers(1, 3),
    st.sampled_from(["ARK", "ARK ", "ark", "VEN"]),
    st.sampled_from(["Buy", "Sell"]),
    st.integers(0, 500),
    st.one_of(st.none(), st.decimals(Decimal("0.0100"), Decimal("999.9999"), places=4)),
    st.decimals(Decimal("5"), Decimal("500"), places=7),
    st.sampled_from(["Filled", "PartiallyFilled", "Cancelled", "Pending"]),
    st.one_of(st.none(), st.datetimes(dt.datetime(2024, 1, 1), dt.datetime(2025, 12, 31))),
), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows=orders, parts=st.integers(1, 5))
def test_report_independent_of_order_and_partitions(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    keys = ["account_id", "instrument"]
    one = profit.profit_report(df, keys)
    other = profit.profit_report(df.repartition(parts).orderBy(F.rand(7)), keys)
    assert rows_of_spark(one) == rows_of_spark(other)


@settings(max_examples=10, deadline=None)
@given(rows=orders)
def test_summary_totals_equal_report_sums(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    keys = ["account_id", "instrument"]
    report = profit.profit_report(df, keys).collect()
    summary = {r.account_id: r for r in profit.portfolio_summary(df, keys, ["account_id"]).collect()}
    for account, row in summary.items():
        mine = [r for r in report if r.account_id == account]
        total = sum(Decimal(str(r.total_commission)) for r in mine)
        assert Decimal(str(row.commission_total)) == total
        assert row.instruments_without_cost == sum(r.net_profit is None for r in mine)


def test_merging_a_batch_twice_only_raises_counts(spark, small_tables):
    batch = trade_orders(spark, small_tables)
    once = merge_order_deliveries(order_deliveries(batch.limit(0)), batch)
    twice = merge_order_deliveries(once, batch)
    assert rows_of_spark(once) == rows_of_spark(order_deliveries(batch))
    doubled = once.withColumn("deliveries", F.col("deliveries") * 2)
    assert rows_of_spark(twice) == rows_of_spark(doubled)
