"""Physical plan properties: one shuffle for the report, no Python, pushdown into the scan."""

from __future__ import annotations

from portfel.operators import broker, profit
from portfel.plans import exports, market, positions
from portfel.sources.tables import trade_orders


def executed_plan(df) -> str:
    """The final physical plan after adaptive re-planning."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_position_measures_shuffle_once(spark, small_tables):
    measures = profit.position_measures(trade_orders(spark, small_tables), ["account_id", "instrument"])
    plan = executed_plan(measures)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_status_filter_and_columns_reach_the_scan(spark, small_tables):
    plan = executed_plan(positions.position_totals(spark, small_tables))
    assert "DataFilters: [status" in plan and "In(status" in plan.split("PushedFilters: ")[1]
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "loaded_at" not in read_schema and "exchange" not in read_schema


def test_top_k_joins_against_k_rows(spark, small_tables):
    plan = executed_plan(positions.top_traded_instruments(spark, small_tables))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "TakeOrderedAndProject" in plan


def test_export_lines_are_neither_stored_nor_shuffled(spark, small_tables):
    plan = executed_plan(broker.orders_and_rejects(exports.checked_exports(spark, small_tables)))
    # The one shuffle moves whole files; the window over each file's lines needs no other.
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("FileScan") == 1
    assert "Window" in plan.split("Exchange hashpartitioning")[0]
    assert "ExistingRDD" not in plan and "InMemoryRelation" not in plan
    assert "Window" not in executed_plan(exports.order_classification(spark, small_tables))


def test_quotes_scan_cell_rows_once_and_leave_them_in_place(spark, small_tables):
    for quotes in (market.quote_books(spark, small_tables).quotes, market.session_quotes(spark, small_tables)):
        plan = executed_plan(quotes)
        assert plan.count("quote_sheet_rows.parquet") == 1
        assert "Exchange hashpartitioning" not in plan
