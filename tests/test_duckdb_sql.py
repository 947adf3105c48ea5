"""Each query with a DuckDB statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from portfel.plans import positions as p
from portfel.sources.tables import trade_orders
from portfel.streaming.jobs import flow_table
from tests.conftest import tables_dir
from tests.duck_compare import difference, duck, rows_of_duck, rows_of_spark

CASES = [
    ("executed_orders", p.executed_orders, p.EXECUTED_ORDERS_SQL),
    ("position_totals", p.position_totals, p.POSITION_TOTALS_SQL),
    ("cost_basis", p.cost_basis, p.COST_BASIS_SQL),
    ("realized_tax_and_profit", p.realized_tax_and_profit, p.REALIZED_TAX_AND_PROFIT_SQL),
    ("profit_report", p.profit_report, p.PROFIT_REPORT_SQL),
    ("portfolio_summary", p.portfolio_summary, p.PORTFOLIO_SUMMARY_SQL),
    ("market_profit_by_instrument", p.market_profit_by_instrument, p.MARKET_PROFIT_BY_INSTRUMENT_SQL),
    ("profit_report_by_currency", p.profit_report_by_currency, p.PROFIT_REPORT_BY_CURRENCY_SQL),
    ("profit_report_by_year", p.profit_report_by_year, p.PROFIT_REPORT_BY_YEAR_SQL),
    ("profit_report_alt_fees", p.profit_report_alt_fees, p.PROFIT_REPORT_ALT_FEES_SQL),
    ("positions_without_cost", p.positions_without_cost, p.POSITIONS_WITHOUT_COST_SQL),
    ("order_status_counts", p.order_status_counts, p.ORDER_STATUS_COUNTS_SQL),
    ("commission_by_month", p.commission_by_month, p.COMMISSION_BY_MONTH_SQL),
    ("late_order_arrivals", p.late_order_arrivals, p.LATE_ORDER_ARRIVALS_SQL),
    ("top_traded_instruments", p.top_traded_instruments, p.TOP_TRADED_INSTRUMENTS_SQL),
    ("merge_trade_orders", p.merge_trade_orders, p.MERGE_TRADE_ORDERS_SQL),
    ("fee_schedule_comparison", p.fee_schedule_comparison, p.FEE_SCHEDULE_COMPARISON_SQL),
    ("hourly_order_flow", lambda spark, root: flow_table(trade_orders(spark, root)),
     p.HOURLY_ORDER_FLOW_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name, query, sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, scale, name, query, sql):
    root = tables_dir(scale)
    got = rows_of_spark(query(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert got == want, difference(got, want)
