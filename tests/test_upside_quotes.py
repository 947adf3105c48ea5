"""Upside projection golden cases and quote workbook validation."""

from __future__ import annotations

import datetime as dt

import pytest

from portfel.operators import quotes as q
from portfel.operators import upside as u
from portfel.operators.quotes import ENGLISH_NAMES, SHEET_COLUMNS, quote_books_of

QUOTE_SCHEMA = "instrument string, closing_price double"
TARGET_SCHEMA = "instrument string, upside double, created_by string, created_at date"


@pytest.mark.parametrize("price, target, quantity, net_profit, pct_change", [
    (8.974, 10.80, 111.0, 95.0, 11.31),
    (8.974, 10.01, 111.0, 27.0, 3.17),
    (400.0, 500.0, 2.0, 105.0, 15.62),
    (600.0, 700.0, 2.0, 80.0, 7.91),
    (2500.0, 3000.0, 0.0, -8.0, -200.0),
    (10.0, 8.0, 100.0, -219.0, -26.01),
    (0.0, 10.0, None, None, None),
])
def test_projection_with_budget_1000(spark, price, target, quantity, net_profit, pct_change):
    quotes = spark.createDataFrame([("X", price)], QUOTE_SCHEMA)
    targets = spark.createDataFrame([("X", target, "DM SOSNA", dt.date(2025, 4, 24))], TARGET_SCHEMA)
    row = u.upside_report(targets, quotes, budget=1000.0).collect()[0]
    assert (row.quantity, row.net_profit, row.pct_change) == (quantity, net_profit, pct_change)


def test_target_without_quote_keeps_its_row(spark):
    quotes = spark.createDataFrame([("X", 8.974)], QUOTE_SCHEMA)
    targets = spark.createDataFrame(
        [("Y", 10.0, None, None), ("x", 10.0, "a", None), ("X", None, "b", None)], TARGET_SCHEMA)
    rows = u.upside_report(targets, quotes, budget=1000.0).collect()
    assert [(r.instrument, r.actual_price, r.quantity, r.net_profit) for r in rows] == [
        ("X", 8.974, 111.0, None), ("Y", None, None, None), ("x", None, None, None)]


POLISH = [pl for _, pl, _ in SHEET_COLUMNS]


# Quote sheet rows below are made up for the test.
def data_row(date="2025-12-01", name="ARK", close="42.306", volume="5190", open_pos="0"):
    return [date, name, "QZ0000000001", "PLN", "40.841", "42.688", "40.379", close, "2.9075",
            volume, "27", "219.5681", open_pos, "0", "0.1"]


def workbook(name, header, rows, sheet="Worksheet"):
    book = f"landing/quotes/{name}.xls"
    return [(book, sheet, 0, header)] + [(book, sheet, i + 1, r) for i, r in enumerate(rows)]


def books_of(spark, cell_rows):
    df = spark.createDataFrame(cell_rows, "workbook string, sheet string, row_no int, cells array<string>")
    return quote_books_of(df)


def test_workbook_outcomes(spark):
    reordered = POLISH[::-1]
    cells = (
        workbook("good", POLISH, [data_row(), data_row(name="  VEN ")])
        + workbook("english", ENGLISH_NAMES, [data_row()])
        + workbook("reordered", reordered, [data_row()[::-1]])
        + workbook("missing", POLISH[:-1], [data_row()[:-1]])
        + workbook("other_sheet", POLISH, [data_row()], sheet="Arkusz1")
        + workbook("dotted_date", POLISH, [data_row(date="01.12.2025"), data_row()])
        + workbook("dash", POLISH, [data_row(close="-"), data_row(volume="b.d."),
                                    data_row(open_pos=None)])
        + workbook("legend", POLISH, [data_row()])
        + [("landing/quotes/legend.xls", "Legenda", 0, ["a", "b"])]
    )
    books = books_of(spark, cells)
    inv = {r.workbook.split("/")[-1]: r for r in books.inventory.collect()}
    assert inv["good.xls"].loads and inv["english.xls"].loads and inv["reordered.xls"].loads
    assert inv["legend.xls"].loads
    assert inv["missing.xls"].missing_columns == ["nominal_price"] and not inv["missing.xls"].loads
    assert inv["missing.xls"].bad_rows == 0 and inv["missing.xls"].data_rows == 1
    assert not inv["other_sheet.xls"].has_sheet and inv["other_sheet.xls"].missing_columns is None
    assert inv["dotted_date.xls"].bad_rows == 1 and not inv["dotted_date.xls"].loads
    assert inv["dash.xls"].bad_rows == 3
    rejects = sorted((r.workbook.split("/")[-1], r.row_no, r.reason) for r in books.rejects.collect())
    assert ("other_sheet.xls", None, "no_sheet") in rejects
    assert ("missing.xls", None, "missing_column") in rejects
    assert ("dotted_date.xls", 1, "date") in rejects
    assert ("dash.xls", 1, "closing_price") in rejects
    assert ("dash.xls", 2, "volume") in rejects
    assert ("dash.xls", 3, "open_position_number") in rejects
    quotes = books.quotes.collect()
    names = sorted((r.workbook.split("/")[-1], r.instrument) for r in quotes)
    assert names == [("english.xls", "ARK"), ("good.xls", "  VEN "), ("good.xls", "ARK"),
                     ("legend.xls", "ARK"), ("reordered.xls", "ARK")]
    ark = [r for r in quotes if r.workbook.endswith("good.xls") and r.instrument == "ARK"][0]
    assert (ark.date, ark.closing_price, ark.volume, ark.open_position_number) == (
        dt.date(2025, 12, 1), 42.306, 5190, 0)


def test_latest_session_and_latest_quote(spark):
    cells = (workbook("akcje_2025_12_01", POLISH, [data_row(date="2025-12-01", close="1.0")])
             + workbook("akcje_2025_12_02", POLISH, [data_row(date="2025-12-02", close="2.0"),
                                                     data_row(date="2025-12-02", name="VEN")]))
    quotes = books_of(spark, cells).quotes
    session = q.latest_session(quotes).collect()
    assert sorted(r.instrument for r in session) == ["ARK", "VEN"]
    latest = {r.instrument: r for r in q.latest_quotes(quotes).collect()}
    assert latest["ARK"].closing_price == 2.0 and latest["ARK"].quote_date == dt.date(2025, 12, 2)
