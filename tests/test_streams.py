"""Streaming jobs: results independent of batch boundaries and restarts without loss or repeats."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from portfel.operators import broker, profit
from portfel.operators.orders import order_deliveries
from portfel.session import fresh_folder
from portfel.operators.quotes import latest_session, quote_books_of
from portfel.operators.upside import upside_report
from portfel.sources.tables import order_exports, price_targets, quote_sheet_rows, trade_orders
from portfel.streaming import jobs
from portfel.streaming.tables import BatchFolders, ChangeTable
from tests.duck_compare import rows_of_spark

SLICES = 4


def sliced(df, order_col, slices=SLICES):
    """``df`` with a slice number 1..slices in ``order_col`` order."""
    return df.withColumn("_slice", F.ntile(slices).over(Window.orderBy(order_col)))


def stream_twice(spark, df, order_col, start):
    """Land half the slices, run the stream, land the rest, restart it on the same checkpoint."""
    landing = fresh_folder(spark, "landing")
    out = jobs.StreamOutput(fresh_folder(spark, "stream-out"))
    ranked = sliced(df, order_col).cache()

    def land(i):
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode(
            "append").parquet(landing)

    for i in (1, 2):
        land(i)
    first = start(jobs.file_stream(spark, landing, df.schema), out)
    first.awaitTermination()
    assert first.exception() is None
    for i in range(3, SLICES + 1):
        land(i)
    second = start(jobs.file_stream(spark, landing, df.schema), out)
    second.awaitTermination()
    assert second.exception() is None
    return out


@pytest.fixture(scope="module")
def odd_orders(spark, odd_tables):
    return trade_orders(spark, odd_tables).cache()


@pytest.mark.parametrize("fold_every", [ChangeTable.FOLD_EVERY, 1])
def test_order_dedup_stream(spark, odd_orders, monkeypatch, fold_every):
    monkeypatch.setattr(ChangeTable, "FOLD_EVERY", fold_every)
    out = stream_twice(spark, odd_orders, "loaded_at", jobs.order_dedup)
    assert (fold_every == 1) == bool(glob.glob(out.table("orders") + "/snapshots/batch=*"))
    want = order_deliveries(odd_orders)
    got = jobs.merged_orders(spark, out, want.schema)
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("fold_every", [ChangeTable.FOLD_EVERY, 1])
def test_profit_stream(spark, odd_orders, monkeypatch, fold_every):
    monkeypatch.setattr(ChangeTable, "FOLD_EVERY", fold_every)
    out = stream_twice(spark, odd_orders, "loaded_at", jobs.profit_upkeep)
    assert (fold_every == 1) == bool(glob.glob(out.table("positions") + "/snapshots/batch=*"))
    want = profit.profit_report(odd_orders, jobs.POSITION_KEYS)
    got = jobs.profit_report_table(spark, out, odd_orders.schema)
    assert rows_of_spark(got) == rows_of_spark(want)
    want_summary = profit.portfolio_summary(odd_orders, jobs.POSITION_KEYS, ["account_id"])
    got_summary = jobs.profit_summary_table(spark, out, odd_orders.schema)
    assert rows_of_spark(got_summary) == rows_of_spark(want_summary)


@pytest.mark.parametrize("fold_every", [ChangeTable.FOLD_EVERY, 1])
def test_hourly_flow_stream(spark, odd_orders, monkeypatch, fold_every):
    monkeypatch.setattr(ChangeTable, "FOLD_EVERY", fold_every)
    out = stream_twice(spark, odd_orders, "loaded_at", jobs.order_flow)
    assert (fold_every == 1) == bool(glob.glob(out.table("flow") + "/snapshots/batch=*"))
    want = jobs.flow_table(odd_orders)
    got = jobs.flow_now(spark, out, want.schema)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_export_ingest_stream(spark, odd_tables):
    exports = order_exports(spark, odd_tables).cache()
    out = stream_twice(spark, exports, "modification_time", jobs.export_ingest)
    checked = broker.checked_lines(exports)
    want_orders = broker.loaded_orders(checked)
    want_rejects = broker.export_rejects(checked)
    got_orders = BatchFolders(out.table("orders")).read(spark, want_orders.schema)
    got_rejects = BatchFolders(out.table("rejects")).read(spark, want_rejects.schema)
    assert rows_of_spark(got_orders) == rows_of_spark(want_orders)
    assert rows_of_spark(got_rejects) == rows_of_spark(want_rejects)


def test_quote_ingest_stream(spark, odd_tables):
    rows = quote_sheet_rows(spark, odd_tables).cache()
    targets = price_targets(spark, odd_tables)
    books = quote_books_of(rows)
    out = stream_twice(spark, rows, "workbook",
                       lambda stream, out: jobs.quote_ingest(stream, targets, out))
    jobs.flush_quotes(spark, out, rows.schema, targets)
    assert rows_of_spark(jobs.quote_tables(spark, out, books.quotes.schema)) == rows_of_spark(books.quotes)
    got_rejects = jobs.judged_rows(spark, out, "rejects", books.rejects.schema)
    assert rows_of_spark(got_rejects) == rows_of_spark(books.rejects)
    want_upside = upside_report(targets, latest_session(books.quotes))
    assert rows_of_spark(jobs.upside_table(spark, out, want_upside.schema)) == rows_of_spark(want_upside)


def test_flushes_do_not_hide_later_quotes_or_judge_workbooks_again(spark, odd_tables):
    rows, targets = quote_sheet_rows(spark, odd_tables).cache(), price_targets(spark, odd_tables)
    names = sorted(r.workbook for r in rows.select("workbook").distinct().collect())
    out = jobs.StreamOutput(fresh_folder(spark, "stream-out"))
    staged = BatchFolders(out.table("rows"))
    early = rows.filter(F.col("workbook") <= names[len(names) // 2])
    staged.write(early, 0)
    for _ in range(2):
        jobs.flush_quotes(spark, out, rows.schema, targets)
    staged.write(rows.filter(F.col("workbook") > names[len(names) // 2]), 1)
    jobs.publish_quotes(spark, out, rows.schema, targets, final=False)
    jobs.flush_quotes(spark, out, rows.schema, targets)
    quotes = quote_books_of(rows).quotes
    assert rows_of_spark(jobs.quote_tables(spark, out, quotes.schema)) == rows_of_spark(quotes)
    judged = BatchFolders(out.table("judged")).read(spark)
    assert judged.count() == len(names) and judged.select("workbook").distinct().count() == len(names)
