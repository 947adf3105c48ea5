"""Gains by oldest shares first, returns, turnover, session values and track records against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import tracemalloc
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from portfel.operators.holdings import priced_states
from portfel.operators.lots import MOMENTS, account_annual_return, fifo_gain_by_year, yearly_return
from portfel.operators.orders import ORDER_IDENTITY
from portfel.plans import market, positions
from portfel.sources.tables import price_targets, trade_orders
from tests.conftest import tables_dir

WARSAW = ZoneInfo("Europe/Warsaw")
SCALES = ["odd"]


def local_day(time: dt.datetime) -> dt.date:
    return time.astimezone(WARSAW).date()


def executed(spark, root, timed=True):
    """Distinct executed orders; times as aware instants."""
    rows = {tuple(r) for r in trade_orders(spark, root).select(*ORDER_IDENTITY).collect()}
    orders = [dict(zip(ORDER_IDENTITY, r)) for r in rows]
    for o in orders:
        if o["submission_time"]:
            o["submission_time"] = o["submission_time"].astimezone(dt.timezone.utc)
    return [o for o in orders if o["status"] in ("Filled", "PartiallyFilled") and (o["submission_time"] or not timed)]


def newest_price(orders, until):
    """Newest price per instrument among orders for which ``until`` holds; the highest of equally new ones."""
    best = {}
    for o in orders:
        if o["price"] is not None and until(o["submission_time"]):
            found = (o["submission_time"], o["price"])
            best[o["instrument"]] = max(best.get(o["instrument"], found), found)
    return {k: v[1] for k, v in best.items()}


def queue_sales(orders):
    """Each order's covered shares and cost by taking shares from a queue; and the shares left per position."""
    orders = sorted((o for o in orders if o["filled_quantity"] > 0), key=lambda o: (
        o["submission_time"], o["order_side"], o["price"] or 0, o["filled_quantity"], o["commission"]))
    queues, out = defaultdict(list), []
    for o in orders:
        queue = queues[o["account_id"], o["instrument"]]
        value = (o["price"] or 0) * o["filled_quantity"]
        if o["order_side"] == "Buy":
            queue.append([o["filled_quantity"], float(value + o["commission"]) / o["filled_quantity"]])
            out.append((o, 0, 0.0, -float(value + o["commission"])))
            continue
        want, cost = o["filled_quantity"], 0.0
        while want and queue:
            taken = min(want, queue[0][0])
            cost += taken * queue[0][1]
            want -= taken
            queue[0][0] -= taken
            if not queue[0][0]:
                queue.pop(0)
        covered = o["filled_quantity"] - want
        out.append((o, covered, cost, float(value - o["commission"]) * covered / o["filled_quantity"]))
    return out, {k: sum(q[0] for q in queue) for k, queue in queues.items()}


def close(a, b, tolerance=1e-6):
    return (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance))


@pytest.mark.parametrize("scale", SCALES)
def test_oldest_shares_are_sold_first(spark, scale):
    root = tables_dir(scale)
    want = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for o, covered, cost, flow in queue_sales(executed(spark, root))[0]:
        if o["order_side"] == "Sell":
            row = want[o["account_id"], o["instrument"], local_day(o["submission_time"]).year]
            for i, v in enumerate((o["filled_quantity"], o["filled_quantity"] - covered, flow, cost)):
                row[i] += v
    got = {tuple(r[:3]): r for r in positions.fifo_gain_by_year(spark, root).collect()}
    assert set(got) == set(want)
    for key, (sold, uncovered, proceeds, cost) in want.items():
        row = got[key]
        assert (row.sold_shares, row.uncovered_shares) == (sold, uncovered)
        assert close(row.proceeds, proceeds) and close(row.cost, cost)
        assert close(row.gain, proceeds - cost) and close(row.tax_amount, 0.19 * (proceeds - cost))


@pytest.mark.parametrize("scale", SCALES)
def test_annual_return_brings_flows_to_zero(spark, scale):
    root = tables_dir(scale)
    orders = executed(spark, root)
    sales, left = queue_sales(orders)
    end = max(o["submission_time"] for o, *_ in sales)
    prices = newest_price(orders, lambda time: time <= end)
    flows = defaultdict(list)
    for o, _, _, flow in sales:
        flows[o["account_id"]].append(((end - o["submission_time"]) / dt.timedelta(days=365), flow, o["order_side"]))
    final = defaultdict(float)
    for (account, instrument), shares in left.items():
        final[account] += shares * float(prices.get(instrument, 0))
    got = {r.account_id: r for r in positions.account_annual_return(spark, root).collect()}
    assert set(got) == {a for a, fs in flows.items() if any(side == "Buy" for *_, side in fs)}
    for account, row in got.items():
        def worth(rate):
            return final[account] + sum(flow * (1 + rate) ** years for years, flow, _ in flows[account])
        assert close(row.paid_in, -sum(f for _, f, side in flows[account] if side == "Buy"))
        assert close(row.paid_out, sum(f for _, f, side in flows[account] if side == "Sell"))
        assert close(row.final_value, final[account])
        assert (row.annual_return is None) == (worth(-0.99) * worth(10) >= 0)
        if row.annual_return is not None:
            assert worth(row.annual_return - 1e-7) * worth(row.annual_return + 1e-7) <= 0


@pytest.mark.parametrize("scale", SCALES)
def test_turnover_by_month(spark, scale):
    root = tables_dir(scale)
    orders = executed(spark, root)

    def cents(value):
        return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_EVEN)

    def first_day(o):
        return local_day(o["submission_time"]).replace(day=1)

    prices = {m: newest_price(orders, lambda time: local_day(time).replace(day=1) <= m)
              for m in {first_day(o) for o in orders} | {(first_day(o) - dt.timedelta(days=1)).replace(day=1) for o in orders}}
    accounts = defaultdict(list)
    for o in orders:
        accounts[o["account_id"]].append(o)
    want = {}
    for account, own in accounts.items():
        def value(month):
            shares = defaultdict(int)
            for o in own:
                if first_day(o) <= month:
                    shares[o["instrument"]] += o["filled_quantity"] * (1 if o["order_side"] == "Buy" else -1)
            return sum((max(n, 0) * prices[month].get(i, 0) for i, n in shares.items()), Decimal(0))
        for month in {first_day(o) for o in own}:
            sides = {side: cents(sum((o["filled_quantity"] * (o["price"] or 0) for o in own
                                      if first_day(o) == month and o["order_side"] == side), Decimal(0))) for side in ("Buy", "Sell")}
            both = cents((value(month) + value((month - dt.timedelta(days=1)).replace(day=1))) / 2)
            want[account, month] = (sides["Buy"], sides["Sell"], both)
    got = {(r.account_id, r.month): r for r in positions.position_turnover(spark, root).collect()}
    assert {k: tuple(r[2:5]) for k, r in got.items()} == want
    for key, (bought, sold, both) in want.items():
        assert close(got[key].traded_share, float(bought + sold) / float(both) if both else None)


@pytest.mark.parametrize("scale", SCALES)
def test_portfolio_value_by_session(spark, scale):
    root = tables_dir(scale)
    quotes = sorted((q.date, q.workbook, q.row_no, q.instrument, q.closing_price) for q in market.quote_books(spark, root).quotes.collect())
    orders = sorted(executed(spark, root), key=lambda o: o["submission_time"])
    want, prices, shares, before = {}, {}, defaultdict(int), dt.date.min
    for session in sorted({q[0] for q in quotes}):
        prices |= {q[3]: q[4] for q in quotes if q[0] == session}
        bought = defaultdict(Decimal)
        for o in orders:
            if before < local_day(o["submission_time"]) <= session:
                signed = o["filled_quantity"] * (1 if o["order_side"] == "Buy" else -1)
                shares[o["account_id"], o["instrument"]] += signed
                bought[o["account_id"]] += signed * (o["price"] or 0)
        rows = {account: [0.0, 0, 0, bought[account]] for account, _ in shares}
        for (account, instrument), n in shares.items():
            if n > 0:
                rows[account][0] += n * prices.get(instrument, 0)
                rows[account][1] += 1
                rows[account][2] += instrument not in prices
        want |= {(session, account): row for account, row in rows.items()}
        before = session
    got = {(r.session_date, r.account_id): r for r in market.daily_portfolio_value(spark, root).collect()}
    assert set(got) == set(want) and want
    for key, (value, *rest) in want.items():
        assert close(got[key].portfolio_value, value) and list(got[key][3:]) == rest


@pytest.mark.parametrize("scale", SCALES)
def test_selling_now_or_at_the_target(spark, scale):
    root = tables_dir(scale)
    closes = {r.instrument: r.closing_price for r in market.latest_quotes(spark, root).collect()}
    views = defaultdict(list)
    for r in market.latest_price_targets(spark, root).collect():
        if r.upside is not None:
            views[r.instrument].append(r.upside)
    held = defaultdict(int)
    for o in executed(spark, root, timed=False):
        held[o["account_id"], o["instrument"]] += o["filled_quantity"] * (1 if o["order_side"] == "Buy" else -1)
    got = market.portfolio_upside(spark, root).collect()
    assert {(r.account_id, r.instrument): r.held_shares for r in got} == {k: n for k, n in held.items() if n > 0}
    for r in got:
        targets = views[r.instrument]
        mean = sum(targets) / len(targets) if targets else None
        assert r.houses == len(targets) and close(r.mean_target, mean) and r.last_close == closes.get(r.instrument)
        for price, profit in ((r.last_close, r.profit_now), (mean, r.profit_at_target)):
            value = None if price is None else r.held_shares * price
            assert close(profit, None if price is None else 0.81 * (
                value - max(0.039 * value, 5) - r.held_shares * r.average_cost_basis))


@pytest.mark.parametrize("scale", SCALES)
def test_track_record_of_houses(spark, scale):
    root = tables_dir(scale)
    orders = [o for o in executed(spark, root) if o["filled_quantity"] > 0 and o["price"] is not None]
    newest = max(local_day(o["submission_time"]) for o in orders)
    trades = defaultdict(list)
    for o in orders:
        trades[o["instrument"]].append((o["submission_time"], float(o["price"])))
    want = defaultdict(lambda: [0, 0, 0, 0, []])
    for t in set(price_targets(spark, root).select("instrument", "upside", "created_by", "created_at").collect()):
        if None in tuple(t):
            continue
        row = want[t.created_by]
        row[0] += 1
        earlier = [x for x in trades[t.instrument] if local_day(x[0]) <= t.created_at]
        if not earlier or t.upside <= max(earlier)[1]:
            continue
        days = [(local_day(time) - t.created_at).days for time, price in trades[t.instrument] if price >= t.upside]
        days = [d for d in days if 1 <= d <= 365]
        if days:
            row[1] += 1
            row[4].append(min(days))
        else:
            row[2 if (newest - t.created_at).days >= 365 else 3] += 1
    got = {r.created_by: r for r in market.analyst_track_record(spark, root).collect()}
    assert set(got) == set(want)
    for house, (*counts, days) in want.items():
        assert list(got[house][1:5]) == counts
        assert close(got[house].mean_days, sum(days) / len(days) if days else None)


def test_accounts_without_orders_or_purchases(spark):
    none = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in {
        "account_id": "bigint", "instrument": "string", "instrument_type": "string", "order_type": "string", "order_side": "string",
        "quantity": "bigint", "filled_quantity": "bigint", "price": "decimal(12,4)", "commission": "decimal(27,7)", "status": "string",
        "submission_time": "timestamp", "currency": "string", "exchange": "string"}.items()))
    assert fifo_gain_by_year(none).count() == 0 and account_annual_return(none).count() == 0
    sale = (1, "ABC", "Stock", "Limit", "Sell", 5, 5, Decimal(10), Decimal(5), "Filled", dt.datetime(2025, 1, 2, 12), "PLN", "WWA-GPW")
    sold = spark.createDataFrame([sale], none.schema)
    assert account_annual_return(sold).count() == 0
    assert tuple(fifo_gain_by_year(sold).first()) == (1, "ABC", 2025, 5, 5, 0.0, 0.0, 0.0, 0.0)


def test_yearly_returns_of_many_accounts_take_little_memory():
    accounts, weeks = 4000, 100
    flows = np.zeros((weeks, MOMENTS))
    flows[0, 0] = -100
    middles, moments = (pd.Series([x] * accounts) for x in (np.linspace(1, 0, weeks), flows.ravel()))
    tracemalloc.start()
    rates = yearly_return.func(middles, moments, pd.Series([110.0] * accounts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (rates - 0.1).abs().max() < 1e-9 and peak < 30e6


def test_positions_are_joined_with_prices_before_they_are_spread_over_months(spark):
    position = [("a", 1, "X", 1, 5), ("a", 1, "X", 4, 2), ("a", 1, "Y", 2, 7)]
    states = spark.createDataFrame(position, "note string, account_id long, instrument string, month int, shares int")
    prices = spark.createDataFrame([("X", 2, 10), ("X", 4, 12)], "instrument string, month int, last_price int")
    held = priced_states(states, prices, "month", "last_price", F.lit(5))
    assert sorted((r.instrument, r.month, r.since, r.shares, r.last_price or 0) for r in held.collect()) == [
        ("X", 1, 1, 5, 0), ("X", 2, 1, 5, 10), ("X", 3, 1, 5, 10), ("X", 4, 4, 2, 12), ("X", 5, 4, 2, 12),
        ("Y", 2, 2, 7, 0), ("Y", 3, 2, 7, 0), ("Y", 4, 2, 7, 0), ("Y", 5, 2, 7, 0)]
    plan = held._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(transform") < plan.index("Join LeftOuter")
