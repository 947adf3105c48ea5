"""Reports over merged exports, holdings and newest targets agree with independent statements of their rules."""

from __future__ import annotations

from portfel.plans import exports, market, positions, streams
from tests.brute_force import _r2 as r2
from tests.brute_force import upside_rows
from tests.duck_compare import difference, duck, rows_of_duck, rows_of_spark


def test_account_reports_equal_sql_over_the_merged_orders(spark, odd_tables, tmp_path):
    book = exports.order_book(spark, odd_tables)
    exact = {"account": "account_id", "price_exact": "price", "commission_exact": "commission"}
    book.drop("price", "commission").withColumnsRenamed(exact).write.parquet(f"{tmp_path}/book")
    con = duck(odd_tables)
    con.execute(f"CREATE OR REPLACE VIEW trade_orders AS SELECT * FROM read_parquet('{tmp_path}/book/*.parquet')")
    for query, sql in ((exports.account_profit_from_exports, positions.PROFIT_REPORT_SQL),
                       (exports.account_summary_from_exports, positions.PORTFOLIO_SUMMARY_SQL)):
        got, want = rows_of_spark(query(spark, odd_tables)), rows_of_duck(con, sql)
        assert got == want and got, difference(got, want)


def test_open_positions_are_valued_at_the_newest_close(spark, odd_tables):
    key = lambda r: (r.account_id, r.instrument)
    costs = {key(r): r.average_cost_basis for r in positions.cost_basis(spark, odd_tables).collect()}
    closes = {r.instrument: (r.closing_price, r.quote_date) for r in market.latest_quotes(spark, odd_tables).collect()}
    want = {}
    for r in positions.position_totals(spark, odd_tables).collect():
        held = (r.buy_quantity or 0) - (r.sell_quantity or 0)
        if held > 0:
            close, day = closes.get(r.instrument, (None, None))
            value = None if close is None else r2(held * close)
            gain = None if value is None else r2(value - held * costs[key(r)])
            want[key(r)] = (held, costs[key(r)], close, day, value, gain)
    got = {key(r): tuple(r)[2:] for r in market.open_position_valuation(spark, odd_tables).collect()}
    assert got == want
    assert any(value is not None for *_, value, _ in got.values())


def test_upside_of_newest_targets(spark, odd_tables):
    newest = {}
    for r in spark.read.parquet(f"{odd_tables}/price_targets.parquet").collect():
        if r.created_by is not None and r.created_at is not None:
            rank = (r.created_at, r.upside is not None, r.upside or 0.0)
            newest[r.instrument, r.created_by] = max(newest.get((r.instrument, r.created_by), rank), rank)
    targets = [(instrument, upside if known else None, by, at) for (instrument, by), (at, known, upside) in newest.items()]
    quotes = [(None, None, r.date, r.instrument, None, None, None, r.closing_price)
              for r in market.normalize_quotes(spark, odd_tables).collect()]
    got = market.upside_latest_targets(spark, odd_tables).select(
        "instrument", "net_profit", "pct_change", "upside", "actual_price", "quantity", "created_by", "created_at").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, upside_rows(targets, quotes)))


def test_closed_windows_hold_no_more_than_all_rows(spark, odd_tables):
    key = lambda r: (r.exchange, r.window_start)
    full = {key(r): r for r in streams.hourly_order_flow(spark, odd_tables).collect()}
    closed = streams.watermarked_order_flow(spark, odd_tables).collect()
    assert closed and len({key(r) for r in closed}) == len(closed)
    for r in closed:
        assert 0 < r.orders <= full[key(r)].orders and r.executed <= full[key(r)].executed
