"""Tables that loads merge into: reruns, late files and failed loads. Orders and exports are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from portfel.operators.order_book import order_states
from portfel.operators.orders import order_deliveries
from portfel.plans import exports, positions
from portfel.sources.tables import trade_orders
from tests.test_broker_lines import line
from tests.test_export_profit import HEADER, export_rows

FOLDER = "landing/broker/000000000001"


def export(spark, name, day, *lines):
    rows = export_rows(spark, [(f"{FOLDER}/{name}.csv", [HEADER, *lines], "cp1250", "\r\n")])
    return rows.withColumn("modification_time", F.lit(dt.datetime(2025, 6, day)))


def states(table):
    return sorted((r.instrument, r.status, r.files, r.first_path[-5:]) for r in order_states(table.rows()).collect())


def test_order_book_keeps_the_newest_state_whatever_the_order_of_loads(spark, tmp_path):
    folder = str(tmp_path)
    newer = export(spark, "b", 20, line(symbol="A", status="Zrealizowane"), line(symbol="B"))
    older = export(spark, "a", 10, line(symbol="A", status="Przyjęte", filled="0"), line(symbol="C"))
    assert states(exports.load_order_book(spark, newer, folder)) == [("A", "Filled", 1, "b.csv"), ("B", "Filled", 1, "b.csv")]
    late = [("A", "Filled", 2, "a.csv"), ("B", "Filled", 1, "b.csv"), ("C", "Filled", 1, "a.csv")]
    assert states(exports.load_order_book(spark, newer.union(older), folder)) == late
    table = exports.load_order_book(spark, newer.union(older), folder)
    assert states(table) == late and table.loaded().count() == 2 and table.loaded().agg(F.max("batch")).first()[0] == 2


def test_a_load_that_failed_before_its_ledger_entry_counts_once(spark, tmp_path):
    first, second = export(spark, "a", 10, line(symbol="A")), export(spark, "b", 11, line(symbol="A"))
    table = exports.load_order_book(spark, first, str(tmp_path))
    # The rows of a load that stopped before it was noted.
    table._rows.write(spark, table.rows().withColumn("files", F.lit(99).cast("bigint")), 2)
    assert states(table) == [("A", "Filled", 1, "a.csv")]
    assert states(exports.load_order_book(spark, second, str(tmp_path))) == [("A", "Filled", 2, "a.csv")]


def test_deliveries_loaded_in_steps_equal_those_loaded_at_once(spark, odd_tables, tmp_path):
    orders = trade_orders(spark, odd_tables)
    middle = orders.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    for part in (orders.filter(F.unix_micros("loaded_at") <= middle), orders, orders):
        merged = positions.load_deliveries(spark, part, str(tmp_path))
    expected = order_deliveries(orders)
    assert merged.exceptAll(expected).isEmpty() and expected.exceptAll(merged).isEmpty()
