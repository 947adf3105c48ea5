"""Written results of jobs: runs replace earlier ones, files hold the returned rows in order."""

from __future__ import annotations

from pyspark.sql import functions as F

from portfel.operators import broker, profit
from portfel.plans import exports, market, positions
from portfel.sources.tables import trade_orders


def rows(df):
    return sorted(map(repr, df.collect()))


def test_profit_report_is_written_as_returned(spark, odd_tables):
    returned = positions.profit_report(spark, odd_tables)
    computed = profit.profit_report(trade_orders(spark, odd_tables), ["account_id", "instrument"])
    assert returned.collect() == computed.collect()


def test_export_reports_agree_with_the_orders(spark, odd_tables):
    lines = exports._exact_orders(broker.canonical_lines(exports.checked_exports(spark, odd_tables)).filter("loads"))
    keys = ["path", "instrument"]
    assert rows(exports.export_profit_report(spark, odd_tables)) == rows(profit.profit_report(lines, keys))
    loaded = exports.export_file_inventory(spark, odd_tables).filter("loads")
    want = profit.summary_from_measures(profit.position_measures(lines, keys), ["path"], members=loaded)
    assert rows(exports.export_portfolio_summary(spark, odd_tables)) == rows(want)


def test_upside_report_takes_a_budget(spark, small_tables):
    small, large = (market.upside_report(spark, small_tables, budget=b).agg(F.sum("quantity")).first()[0] for b in (1000.0, 9000.0))
    assert 0 < small < large
