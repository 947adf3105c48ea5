"""The broker export jobs agree with a plain-Python reading of the rules on the odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from portfel.plans import exports, market
from tests import brute_force as bf
from tests.conftest import tables_dir
from tests.duck_compare import _cell, rows_of_spark


@pytest.fixture(scope="module")
def expected(spark):
    rows = spark.read.parquet(f"{tables_dir('odd')}/order_exports.parquet").select(
        "path", "content").collect()
    return bf.exports([(r.path, r.content) for r in rows])


def counter(rows):
    return Counter(tuple(_cell(v) for v in row) for row in rows)


def test_inventory(spark, expected):
    got = rows_of_spark(exports.export_file_inventory(spark, tables_dir("odd")))
    assert got == counter(expected[0])


def test_rejects(spark, expected):
    got = rows_of_spark(exports.broker_export_rejects(spark, tables_dir("odd")))
    assert got == counter(expected[2])


def test_lenient_orders(spark, expected):
    got = exports.normalize_broker_rows_lenient(spark, tables_dir("odd"))
    names = ["path", "line_no", "account", "instrument", "order_type", "order_side", "quantity",
             "filled_quantity", "price", "commission", "status", "submission_time", "currency",
             "exchange"]
    want = counter(tuple(line[n] for n in names) for line in expected[1] if line["reason"] is None)
    assert rows_of_spark(got.select(*names)) == want


def test_order_times(spark, expected):
    got = exports.order_times_utc(spark, tables_dir("odd"))
    want = counter((line["path"], line["line_no"], line["local_time"], line["submission_time"],
                    line["time_reason"]) for line in expected[1] if "local_time" in line)
    assert rows_of_spark(got) == want


@pytest.fixture(scope="module")
def quote_expected(spark):
    rows = spark.read.parquet(f"{tables_dir('odd')}/quote_sheet_rows.parquet").collect()
    return bf.quote_books([(r.workbook, r.sheet, r.row_no, r.cells) for r in rows])


def test_quote_inventory(spark, quote_expected):
    got = rows_of_spark(market.quote_workbook_inventory(spark, tables_dir("odd")))
    assert got == counter(quote_expected[0])


def test_quotes(spark, quote_expected):
    got = rows_of_spark(market.normalize_quotes(spark, tables_dir("odd")))
    assert got == counter(quote_expected[1])


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_upside_report(spark, scale):
    root = tables_dir(scale)
    cells = spark.read.parquet(f"{root}/quote_sheet_rows.parquet").collect()
    _, quotes = bf.quote_books([(r.workbook, r.sheet, r.row_no, r.cells) for r in cells])
    targets = [tuple(r) for r in spark.read.parquet(f"{root}/price_targets.parquet").collect()]
    got = market.upside_report(spark, root)
    assert rows_of_spark(got) == counter(bf.upside_rows(targets, quotes))
    ordered = [(r.instrument, r.created_by, r.created_at) for r in got.collect()]
    key = [(i is not None, i or "", b is not None, b or "", a is not None, a or dt.date.min)
           for i, b, a in ordered]
    assert key == sorted(key)


def test_account_order_book(spark, expected):
    rows = spark.read.parquet(f"{tables_dir('odd')}/order_exports.parquet").select(
        "path", "modification_time").collect()
    landed = {r.path: r.modification_time for r in rows}
    book = {}
    for line in expected[1]:
        if line["reason"] is not None:
            continue
        key = (line["account"], line["instrument"], line["order_side"], line["order_type"],
               line["quantity"], line["price"], line["submission_time"])
        rank = (landed[line["path"]], line["path"], line["line_no"])
        state = (line["status"], line["filled_quantity"], line["commission"], line["currency"],
                 line["exchange"])
        entry = book.setdefault(key, {"best": None, "paths": set()})
        entry["paths"].add(line["path"])
        if entry["best"] is None or rank > entry["best"][0]:
            entry["best"] = (rank, state)
    want = [key + e["best"][1] + (len(e["paths"]), min(e["paths"])) for key, e in book.items()]
    got = exports.account_order_book(spark, tables_dir("odd"))
    assert rows_of_spark(got) == counter(want)
