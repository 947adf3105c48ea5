"""Order lines with very large quantities and very large or small prices. The lines are made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from portfel.functions.money import PRICE_DECIMAL, exact_r2_decimal, order_commission
from portfel.plans import exports
from tests.test_broker_lines import PATH, line
from tests.test_export_profit import HEADER, export_rows

LARGEST = 2**63 - 1
LINES = [line(symbol="MANY", qty=str(10**15), filled=str(10**15), price="12,5"),
         line(symbol="MOST", qty=str(LARGEST), filled=str(LARGEST), price="0,07"),
         line(symbol="MOST", qty=str(LARGEST), filled=str(LARGEST), price="0,07"),
         line(symbol="DEAR", price=str(10**12)), line(symbol="CHEAP", price="0,0000004", qty="1000000", filled="1000000"),
         line(symbol="ABSURD", price="9" * 60, qty=str(LARGEST), filled=str(LARGEST))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("extreme")
    export_rows(spark, [(PATH, [HEADER, *LINES], "cp1250", "\r\n")]).write.parquet(f"{folder}/order_exports.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    exports.export_file_inventory, exports.broker_export_lines, exports.order_classification, exports.order_amounts,
    exports.order_times_utc, exports.broker_export_rejects, exports.normalize_broker_rows_lenient, exports.normalize_broker_exports,
    exports.normalize_broker_exports_strict, exports.export_profit_report, exports.export_portfolio_summary,
    exports.account_order_book, exports.account_profit_from_exports, exports.account_summary_from_exports])
def test_no_amount_stops_an_export_job(spark, folder, job):
    rows = job(spark, folder).collect()
    assert len(rows) == (0 if job is exports.broker_export_rejects else len(rows)) and (rows or job is exports.broker_export_rejects)


def test_every_decimal_price_is_valid(spark, folder):
    rows = exports.order_amounts(spark, folder).orderBy("line_no").collect()
    assert all(r.price_valid for r in rows)
    assert [r.price for r in rows[:5]] == [12.5, 0.07, 0.07, 1e12, 4e-7]


def test_reports_keep_all_decimals_of_prices(spark, folder):
    rows = {r.instrument: r for r in exports.export_profit_report(spark, folder).collect()}
    fees = {name: rows[name].total_commission for name in ("MANY", "DEAR", "CHEAP")}
    assert fees == {"MANY": 487_500_000_000_000.0, "DEAR": 1_560_000_000_000.0, "CHEAP": 5.0}
    # Together the two orders have more shares than a 64-bit number holds.
    assert rows["MOST"].buy_quantity is None and rows["MANY"].buy_quantity == 10**15


@pytest.mark.parametrize("price, filled", [("12.5", 10**15), ("12.5", LARGEST), ("0.0000004", 10**12), ("1000000000000", 40), ("3.3333333333", 7)])
def test_fees_are_right_to_the_cent(spark, price, filled):
    fee = exact_r2_decimal(order_commission(F.lit(price).cast(PRICE_DECIMAL), F.lit(filled).cast("bigint")))
    expected = max(Decimal(price) * filled * Decimal("0.039"), Decimal(5))
    assert spark.range(1).select(fee).first()[0] == expected.quantize(Decimal("0.01"))
