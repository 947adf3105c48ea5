"""Approximate reports within their error bounds; target reports against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from portfel.plans import market, positions
from portfel.sources.tables import trade_orders
from tests import brute_force as bf
from tests.conftest import tables_dir
from tests.duck_compare import _cell, rows_of_spark


def test_distinct_accounts_within_bounds(spark):
    root = tables_dir("sf0.1")
    got = {r.instrument: r for r in positions.approx_accounts_per_instrument(spark, root).collect()}
    exact = {r.instrument: (r.n, r.orders) for r in trade_orders(spark, root).groupBy("instrument").agg(
        F.count_distinct("account_id").alias("n"), F.count(F.lit(1)).alias("orders")).collect()}
    assert set(got) == set(exact)
    close = 0
    for instrument, (n, orders) in exact.items():
        estimate = got[instrument].approx_accounts
        assert got[instrument].orders == orders
        assert abs(estimate - n) <= max(2, 0.10 * n)
        close += abs(estimate - n) <= max(1, 0.05 * n)
    assert close >= 0.99 * len(exact)


def test_value_quantiles_within_rank_error(spark):
    root = tables_dir("sf0.01")
    values = defaultdict(list)
    executed = trade_orders(spark, root).filter(
        F.col("status").isin("Filled", "PartiallyFilled") & F.col("price").isNotNull()
        & (F.col("filled_quantity") > 0))
    for r in executed.select("instrument", (F.col("price") * F.col("filled_quantity"))
                             .cast("double").alias("v")).collect():
        values[r.instrument].append(r.v)
    got = positions.approx_order_value_quantiles(spark, root).collect()
    assert {r.instrument for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.instrument])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50_value), (0.9, r.p90_value), (0.99, r.p99_value)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (r.instrument, q, v)
            assert min(abs(k - exact_rank) for k in ranks) <= math.ceil(0.01 * n)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def target_inputs(spark, request):
    root = tables_dir(request.param)
    cells = spark.read.parquet(f"{root}/quote_sheet_rows.parquet").collect()
    _, quotes = bf.quote_books([(r.workbook, r.sheet, r.row_no, r.cells) for r in cells])
    targets = [tuple(r) for r in spark.read.parquet(f"{root}/price_targets.parquet").collect()]
    return root, quotes, targets


def counter(rows):
    return Counter(tuple(_cell(v) for v in row) for row in rows)


def test_targets_without_quote(spark, target_inputs):
    root, quotes, targets = target_inputs
    session = max(q[2] for q in quotes)
    quoted = {q[3] for q in quotes if q[2] == session}
    per = defaultdict(list)
    for t in targets:
        per[t[0]].append(t)
    want = [(i, len(ts), len({t[2] for t in ts if t[2] is not None}))
            for i, ts in per.items() if i not in quoted]
    assert rows_of_spark(market.targets_without_quote(spark, root)) == counter(want)


def test_latest_price_targets(spark, target_inputs):
    root, _, targets = target_inputs
    per = defaultdict(list)
    for t in targets:
        if t[2] is not None and t[3] is not None:
            per[(t[0], t[2])].append(t)
    want = []
    for (i, by), ts in per.items():
        newest = max(t[3] for t in ts)
        ups = [t[1] for t in ts if t[3] == newest]
        best = max((u for u in ups if u is not None), default=None)
        want.append((i, by, newest, best, len(ts)))
    assert rows_of_spark(market.latest_price_targets(spark, root)) == counter(want)


def test_best_and_top_upside(spark, target_inputs):
    root, quotes, targets = target_inputs
    rows = [r for r in bf.upside_rows(targets, quotes) if r[1] is not None]
    per = defaultdict(list)
    for r in rows:
        per[r[0]].append(r)
    best = []
    for i, rs in per.items():
        top = max(r[1] for r in rs)
        hits = [r for r in rs if r[1] == top]
        best.append((i, top, max((r[2] for r in hits if r[2] is not None), default=None),
                     max((r[3] for r in hits if r[3] is not None), default=None), len(hits), len(rs)))
    assert rows_of_spark(market.best_upside_per_instrument(spark, root)) == counter(best)
    ranked = []
    for r in rows:
        rank = 1 + sum(1 for o in rows if o[1] > r[1])
        if rank <= 50:
            ranked.append((rank, r[0], r[1], r[2], r[3], r[4], r[6], r[7]))
    assert rows_of_spark(market.top_upside_targets(spark, root)) == counter(ranked)


def test_house_coverage(spark, target_inputs):
    root, quotes, targets = target_inputs
    session = max(q[2] for q in quotes)
    closes = Counter(q[3] for q in quotes if q[2] == session)
    per = defaultdict(list)
    for t in targets:
        per[t[2]].append(t)
    want = []
    for by, ts in per.items():
        dates = [t[3] for t in ts if t[3] is not None]
        want.append((by, len(ts), len({t[0] for t in ts}), min(dates, default=None),
                     max(dates, default=None), sum(closes[t[0]] for t in ts)))
    assert rows_of_spark(market.analyst_house_coverage(spark, root)) == counter(want)
