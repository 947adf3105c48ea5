"""Broker line typing and rejection, one rule at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from portfel.functions.clock import warsaw_time_parts
from portfel.operators import broker
from tests.test_export_profit import HEADER, export_rows

# Export paths and order lines below are made up for the test.
PATH = "landing/broker/000000000001/historia_zlecen_20250601_01.csv"
GOOD = "Zrealizowane;KOPALNIA;WWA-GPW;K;40;40;12,5;PLN;;07.05.2025 11:20:30"


def line(status="Zrealizowane", symbol="KOPALNIA", exchange="WWA-GPW", side="K", qty="40",
         filled="40", price="10", currency="PLN", activation="", when="07.05.2025 11:20:30"):
    return ";".join([status, symbol, exchange, side, qty, filled, price, currency, activation, when])


def checked_of(spark, lines, encoding="cp1250", eol="\r\n", path=PATH):
    return broker.checked_lines(export_rows(spark, [(path, lines, encoding, eol)]))


def reasons(spark, lines):
    checked = checked_of(spark, [HEADER, *lines])
    rows = broker.export_rejects(checked).orderBy("line_no").collect()
    return [r.reason for r in rows]


def test_order_type_from_limits(spark):
    checked = checked_of(spark, [HEADER, line(price="10"), line(price="10", activation="9")])
    types = [r.order_type for r in broker.order_classification(checked).orderBy("line_no").collect()]
    assert types == ["Limit", "StopLimit"]


def test_warsaw_time_to_utc(spark):
    df = spark.createDataFrame(
        [("01.04.2025 15:09:10",), ("30.03.2025 02:30:00",), ("26.10.2025 02:30:00",),
         ("31.02.2025 10:00:00",), ("01-04-2025 15:09:10",), ("1.4.2025 9:09:10",)], "t string")
    parts = warsaw_time_parts(F.col("t"))
    rows = df.select("t", parts["submission_time"].alias("u"), parts["reason"].alias("r")).collect()
    got = {r.t: (r.u, r.r) for r in rows}
    assert got["01.04.2025 15:09:10"] == (dt.datetime(2025, 4, 1, 13, 9, 10), None)
    assert got["30.03.2025 02:30:00"] == (None, "gap")
    assert got["26.10.2025 02:30:00"] == (None, "overlap")
    assert got["31.02.2025 10:00:00"] == (None, "format")
    assert got["01-04-2025 15:09:10"] == (None, "format")
    assert got["1.4.2025 9:09:10"] == (dt.datetime(2025, 4, 1, 7, 9, 10), None)


@pytest.mark.parametrize("bad, reason", [
    (line(side="B"), "side"),
    (line(qty="10,5"), "quantity"),
    (line(qty="1 000"), "quantity"),
    (line(qty=""), "quantity"),
    (line(filled="n/d"), "filled_quantity"),
    (line(price="abc"), "price"),
    (line(price="1 234,50"), "price"),
    (line(price="", activation=""), "order_type"),
    (line(price="", activation="9"), "commission"),
    (line(status="Wygasłe"), "status"),
    (line(when="31.02.2025 10:00:00"), "time"),
    (line(when="26.10.2025 02:30:00"), "time"),
    (line(when="30.03.2025 02:30:00"), "time"),
    (GOOD + ";extra", "fields"),
    ("Zrealizowane;KOPALNIA;WWA-GPW;K;40;40;12,5;PLN;07.05.2025 11:20:30", "fields"),
    ("Liczba zleceń: 3", "fields"),
])
def test_each_bad_line_is_rejected(spark, bad, reason):
    assert reasons(spark, [GOOD, bad]) == [reason]


def test_case_and_padding_of_status_and_side(spark):
    checked = checked_of(spark, [HEADER, line(status="  ZREALIZOWANE ", side=" k "),
                                 line(status="zamknięte", side="s"),
                                 line(status="ZAMKNIĘTE", side="S")])
    rows = broker.order_classification(checked).orderBy("line_no").collect()
    assert [(r.order_side, r.status) for r in rows] == [("Buy", "Filled"), ("Sell", "Closed"),
                                                        ("Sell", "Closed")]


def test_amounts_and_minimum_commission(spark):
    checked = checked_of(spark, [HEADER, line(qty=" 7 ", filled="0", price="4,75"),
                                 line(qty="60", filled="60", price="7.35"),
                                 line(qty="10,5", filled="10,5", price="2,00")])
    rows = broker.order_amounts(checked).orderBy("line_no").collect()
    assert (rows[0].quantity, rows[0].filled_quantity, rows[0].price, rows[0].commission) == (
        7, 0, 4.75, 5.0)
    assert rows[1].commission == pytest.approx(60 * 7.35 * 0.039)
    assert rows[2].quantity is None and rows[2].filled_quantity is None
    assert rows[2].price_valid and rows[2].commission == 5.0


def test_header_must_match_exactly(spark):
    spaced = checked_of(spark, [HEADER + " ", GOOD])
    inv = broker.file_inventory(spaced).collect()[0]
    assert inv.header_line is None and inv.data_lines == 0 and not inv.loads
    rejects = broker.export_rejects(spaced).collect()
    assert [(r.reason, r.line_no, r.line) for r in rejects] == [("no_header", None, None)]


def test_utf8_with_byte_order_mark(spark):
    checked = checked_of(spark, ["Historia zleceń", HEADER, line(status="Przyjęte")],
                         encoding="utf-8-sig", eol="\n")
    inv = broker.file_inventory(checked).collect()[0]
    assert (inv.encoding, inv.header_line, inv.loads) == ("utf-8", 2, True)
    assert broker.lenient_orders(checked).collect()[0].status == "Pending"


def test_one_bad_line_rejects_its_file(spark):
    checked = checked_of(spark, [HEADER, GOOD, line(side="B"), GOOD])
    assert broker.loaded_orders(checked).count() == 0
    lenient = broker.lenient_orders(checked).orderBy("line_no").collect()
    assert [r.line_no for r in lenient] == [2, 4]


def test_cleaning_and_repeated_lines(spark):
    nbsp_line = " " + GOOD + " \t"
    checked = checked_of(spark, [HEADER, nbsp_line, "", GOOD, GOOD])
    lines = broker.export_lines(checked).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [2, 4, 5]
    assert lines[0].line == GOOD
    assert broker.loaded_orders(checked).count() == 3


def test_strict_mode_names_file_and_line(spark):
    checked = checked_of(spark, [HEADER, GOOD, line(side="B")])
    with pytest.raises(Exception, match=r"bad line 3 in .*historia_zlecen_20250601_01\.csv"):
        broker.strict_orders(checked).collect()
    clean = checked_of(spark, [HEADER, GOOD, GOOD])
    assert broker.strict_orders(clean).count() == 2


def test_quoted_field_may_hold_separator(spark):
    quoted = line(symbol='"A;B"')
    checked = checked_of(spark, [HEADER, quoted])
    row = broker.export_lines(checked).collect()[0]
    assert (row.field_count, row.instrument_symbol) == (10, "A;B")


def test_malformed_utf8_rejects_only_its_file(spark):
    good = "landing/broker/000000000002/historia_zlecen_20250601_02.csv"
    files = export_rows(spark, [(PATH, [HEADER, GOOD], "utf-8-sig", "\n"), (good, [HEADER, GOOD], "utf-8-sig", "\n")])
    # Made-up damage: a byte that UTF-8 never has.
    broken = F.when(F.col("path") == PATH, F.concat("content", F.lit(b"\xff"))).otherwise(F.col("content"))
    checked = broker.checked_lines(files.withColumn("content", broken))
    assert [(r.path, r.reason) for r in broker.export_rejects(checked).collect()] == [(PATH, "no_header")]
    assert [r.path for r in broker.loaded_orders(checked).collect()] == [good]
