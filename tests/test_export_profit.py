"""End-to-end: a broker export file to the per-file profit report and summary."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from portfel.operators import broker, profit
from portfel.plans.exports import _exact_orders

HEADER = ("Stan;Papier;Giełda;K/S;Liczba zlecona;Liczba zrealizowana;Limit ceny;Walute;"
          "Limit aktywacji;Data zlecenia")

# A made-up export: title, blank line, header, then orders newest last.
GOLDEN_LINES = [
    "Historia zleceń",
    "",
    HEADER,
    "Zrealizowane;AVG;WWA-GPW;K;3;3;10,00;PLN;;02.01.2025 10:00:00",
    "Zrealizowane;AVG;WWA-GPW;K;4;4;10,01;PLN;;03.01.2025 10:00:00",
    "Zrealizowane;AVG;WWA-GPW;S;7;7;15,00;PLN;;07.01.2025 09:59:59",
    "Zrealizowane;FULL;WWA-GPW;K;100;100;10,00;PLN;;28.03.2025 12:00:00",
    "Zrealizowane;FULL;WWA-GPW;S;100;100;12,00;PLN;11,90;31.03.2025 12:00:00",
    "Zrealizowane;HOLD;WWA-GPW;K;10;10;8,15;PLN;;01.04.2025 15:09:10",
    "Zrealizowane;LOSS;WWA-GPW;K;100;100;10,00;PLN;;05.05.2025 10:00:00",
    "Zrealizowane;LOSS;WWA-GPW;S;100;100;8,00;PLN;;15.05.2025 10:00:00",
    "Zrealizowane;PART;WWA-GPW;K;100;100;10,00;PLN;;02.06.2025 10:00:00",
    "Zrealizowane;PART;WWA-GPW;S;40;40;12,00;PLN;;03.06.2025 11:00:00",
    "Przyjęte;ORANGEPL;WWA-GPW;K;10;0;8,15;PLN;;14.10.2025 15:07:19",
]

EXPECTED_REPORT = {
    # instrument: net_profit, pct_change, total_commission, tax_amount, buy, sell, days
    "AVG": (16.16, 24.98, 15.00, 3.80, 7, 7, 4),
    "FULL": (92.50, 10.99, 85.80, 21.70, 100, 100, 2),
    "HOLD": (0.00, 0.00, 5.00, 0.00, 10, 0, 0),
    "LOSS": (-218.86, -26.01, 70.20, -51.34, 100, 100, 10),
    "PART": (-586.40, 4.40, 57.72, 8.68, 100, 40, 1),
}

PATH = "landing/broker/123456789012/historia_zlecen_20251015_01.csv"


def export_rows(spark, files):
    """An order_exports DataFrame from (path, text, encoding, line end) tuples."""
    rows = []
    for path, lines, encoding, eol in files:
        data = eol.join(lines).encode(encoding)
        if encoding == "utf-8-sig":
            data = data if data.startswith(b"\xef\xbb\xbf") else b"\xef\xbb\xbf" + data
        rows.append((path, dt.datetime(2025, 10, 15, 18, 0), len(data), bytearray(data)))
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp, length bigint, content binary")


@pytest.fixture(scope="module")
def golden(spark):
    return broker.checked_lines(export_rows(spark, [(PATH, GOLDEN_LINES, "cp1250", "\r\n")]))


def test_golden_file_loads(golden):
    inv = broker.file_inventory(golden).collect()
    assert len(inv) == 1
    row = inv[0]
    assert (row.account, row.encoding, row.header_line, row.data_lines, row.bad_lines, row.loads) == (
        "123456789012", "windows-1250", 3, 11, 0, True)


def test_last_line_is_the_canonical_sample(golden):
    last = broker.loaded_orders(golden).filter(F.col("instrument") == "ORANGEPL").collect()[0]
    assert (last.instrument_type, last.order_type, last.order_side, last.quantity,
            last.filled_quantity, last.price, last.commission, last.status, last.currency,
            last.exchange) == ("Stock", "Limit", "Buy", 10, 0, 8.15, 5.0, "Pending", "PLN", "WWA-GPW")
    assert last.submission_time == dt.datetime(2025, 10, 14, 13, 7, 19)


def test_golden_profit_report(golden):
    lines = broker.canonical_lines(golden).filter("loads")
    report = profit.profit_report(_exact_orders(lines), ["path", "instrument"]).collect()
    got = {r.instrument: (r.net_profit, r.pct_change, r.total_commission, r.tax_amount,
                          r.buy_quantity, r.sell_quantity, r.days_to_settle) for r in report}
    assert got == EXPECTED_REPORT
    assert [r.instrument for r in report] == sorted(EXPECTED_REPORT)


def test_lone_sale_has_no_cost(spark):
    lines = [HEADER, "Zrealizowane;SOLO;WWA-GPW;S;10;10;20,00;PLN;;02.01.2025 10:00:00"]
    checked = broker.checked_lines(export_rows(spark, [(PATH, lines, "cp1250", "\n")]))
    orders = _exact_orders(broker.canonical_lines(checked))
    row = profit.profit_report(orders, ["path", "instrument"]).collect()[0]
    assert row.total_commission == 7.8
    assert row.tax_amount is None and row.net_profit is None and row.pct_change is None
    summary = profit.portfolio_summary(orders, ["path", "instrument"], ["path"]).collect()[0]
    assert summary.instruments_without_cost == 1
    assert summary.total_net_profit == 0.0
