"""Broker export jobs: inventory, line splitting, validation, normalisation and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portfel.operators import broker
from portfel.operators import profit
from portfel.operators.order_book import (ORDER_KEY, account_order_book as merge_book, book_entries, merged_entries,
                                          order_states)
from portfel.plans.files import ORDER_FILE_COLUMNS, REPORT_FILE_COLUMNS, summary_text
from portfel.session import stored
from portfel.sources.broker_exports import read_export_folder
from portfel.sources.delimited import read_delimited, write_delimited, write_texts
from portfel.sources.kept import KeptTable, kept_folder
from portfel.sources.outputs import JobRun
from portfel.sources.spread_exports import LARGE_FILE, spread_lines
from portfel.sources.tables import order_exports

BOOK_COLUMNS = ORDER_KEY + ["status", "filled_quantity", "commission", "currency", "exchange",
                            "files", "first_path"]


def checked_exports(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every export file, decoded, typed and validated, with its file's outcome."""
    return broker.checked_lines(order_exports(spark, root))


def export_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every export file with encoding, header line, data and bad line counts, and whether it loads."""
    return broker.file_inventory(checked_exports(spark, root))


def broker_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every data line after the header with its ten named text fields."""
    return broker.export_lines(checked_exports(spark, root))


def order_classification(spark: SparkSession, root: str) -> DataFrame:
    """Order type, side and canonical status of every ten-field line."""
    return broker.order_classification(checked_exports(spark, root))


def order_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Quantities, limit price and commission of every ten-field line."""
    return broker.order_amounts(checked_exports(spark, root))


def order_times_utc(spark: SparkSession, root: str) -> DataFrame:
    """Warsaw order time of every ten-field line as a UTC instant, with DST rejections."""
    return broker.order_times(checked_exports(spark, root))


def broker_export_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Header-less files and every rejected line with its first failing check, written as a table."""
    return JobRun(spark, "export-rejects", root).table(broker.export_rejects(checked_exports(spark, root)), "rejects")


def normalize_broker_rows_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Every valid line of every file with a header as a canonical order."""
    return broker.lenient_orders(checked_exports(spark, root))


def normalize_broker_exports(spark: SparkSession, root: str) -> DataFrame:
    """Canonical orders of the export files that load entirely.

    One pass writes them next to the rejects, as the partitions ``kind=order`` and ``kind=reject``.
    """
    judged = broker.orders_and_rejects(checked_exports(spark, root))
    written = JobRun(spark, "orders", root).table(judged, "lines", partition_by=["kind"])
    return written.filter(F.col("kind") == "order").select(*broker.CANONICAL_COLUMNS)


def normalize_broker_exports_strict(spark: SparkSession, root: str) -> DataFrame:
    """All exports as canonical orders, or an error naming the first bad file and line."""
    return broker.strict_orders(checked_exports(spark, root))


def _exact_orders(lines: DataFrame) -> DataFrame:
    """Canonical lines with the exact decimal price and commission used for sums."""
    return lines.drop("price", "commission").withColumnsRenamed(
        {"price_exact": "price", "commission_exact": "commission"})


def _write_export_reports(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the summary of every export file that loads, then the instrument reports; return reports, summaries."""
    keys = ["path", "instrument"]
    # With its lines that hold no order, a file without orders has a summary too.
    lines = _exact_orders(broker.order_columns(checked_exports(spark, root).filter("loads")))
    measures = stored(profit.measures_from_sums(profit.position_sums(lines, keys, only=profit.is_executed())), "export-positions")
    summary = profit.summary_from_measures(measures, ["path"])
    # Executed orders always have a time.
    report = measures.filter("trade_period_start is not null").select(*keys, *profit.REPORT_MEASURES).orderBy(*keys)
    run = JobRun(spark, "export-reports", root)
    run.text(summary.select("path", summary_text().alias("summary")).orderBy("path"), "summary")
    run.text(report, "instruments")
    return report, summary


def export_profit_report(spark: SparkSession, root: str) -> DataFrame:
    """Average-cost profit per export file and instrument, for files that load entirely; also written."""
    return _write_export_reports(spark, root)[0]


def export_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trade period and totals of commission, tax and net profit per export file that loads; also written."""
    return _write_export_reports(spark, root)[1]


def checked_folder(spark: SparkSession, folder: str, large_from: int = LARGE_FILE) -> DataFrame:
    """Every line of every export file below ``folder`` with its file's outcome.

    A file of ``large_from`` bytes or more is read by several tasks, a smaller one by a single task.
    """
    files = read_export_folder(spark, folder)
    whole = broker.checked_lines(files.filter(F.col("length") < large_from))
    if files.filter(F.col("length") >= large_from).select("path").isEmpty():
        return whole
    return whole.unionByName(broker.checked_spread_lines(spread_lines(spark, folder, large_from)))


def export_folder_reports(spark: SparkSession, folder: str, large_from: int = LARGE_FILE) -> DataFrame:
    """Normalise every export file below ``folder`` and report on each that loads; one row per file.

    Written are the rejects, and per file that loads its orders, summary and instrument table as text.
    The reports are computed from the written orders, which hold exact prices and fees. A file that
    doesn't load, be it empty or not decodable, stops no other.
    """
    exports, run = read_export_folder(spark, folder), JobRun(spark, "export-folder", folder)
    judged = run.table(broker.orders_and_rejects(checked_folder(spark, folder, large_from), "price_exact", "commission_exact"),
                       "lines", partition_by=["kind"])
    orders = _exact_orders(judged.filter("kind = 'order'")).withColumn("export_file", F.col("path"))
    columns = ["export_file", *ORDER_FILE_COLUMNS]
    write_delimited(orders, f"{run.folder}/orders", columns, partition_by=["path"], order_by=["line_no"])
    written, _ = read_delimited(spark, f"{run.folder}/orders", StructType([orders.schema[c] for c in columns]),
                                most_columns=len(columns))

    keys = ["path", "instrument"]
    sums = profit.position_sums(written.withColumnRenamed("export_file", "path"), keys,
                                [F.count(F.lit(1)).alias("orders")], profit.is_executed())
    measures = stored(profit.measures_from_sums(sums), "export-positions")
    summary = profit.summary_from_measures(measures, ["path"])
    write_texts(summary.select("path", summary_text().alias("summary")), f"{run.folder}/summary", "path", "summary")
    executed = F.col("trade_period_start").isNotNull()
    write_delimited(measures.filter(executed), f"{run.folder}/instruments", REPORT_FILE_COLUMNS, partition_by=["path"],
                    order_by=["instrument"])

    counts = measures.groupBy("path").agg(F.sum("orders").alias("orders"), F.count(F.when(executed, 1)).alias("instruments"))
    rejected = judged.filter("kind = 'reject'").select("path").distinct().withColumn("loads", F.lit(False))
    files = exports.select("path").join(rejected, "path", "left").join(counts, "path", "left").join(summary, "path", "left")
    loads = F.coalesce("loads", F.lit(True))
    values = ["orders", "instruments", "commission_total", "total_tax_amount", "total_net_profit"]
    return files.select("path", loads.alias("loads"), *[F.when(loads, F.coalesce(c, F.lit(0))).alias(c) for c in values])


def order_book(spark: SparkSession, root: str) -> DataFrame:
    """The merged order book with exact amounts, one row per order and account."""
    return merge_book(broker.canonical_lines(checked_exports(spark, root)))


def load_order_book(spark: SparkSession, exports: DataFrame, folder: str) -> KeptTable:
    """Merge the export files that the order book kept in ``folder`` hasn't taken in yet, and return the book's table.

    An export is known by its path and time. Loading files again changes nothing; an older export that arrives
    late adds its orders but overwrites no newer state.
    """
    entries = lambda files: book_entries(broker.canonical_lines(broker.checked_lines(files)))
    names = ["path", "modification_time"]
    book = KeptTable(spark, folder, ORDER_KEY, entries(exports.limit(0)).schema, exports.select(*names).schema)
    new = exports.join(book.loaded().select(*names), names, "left_anti")
    book.merge(entries(new), merged_entries, new.select(*names))
    return book


def account_order_book(spark: SparkSession, root: str) -> DataFrame:
    """Every account's orders in their latest exported state, with the files holding them.

    The book is a kept table: a run merges the files that landed since the last one.
    """
    book = load_order_book(spark, order_exports(spark, root), kept_folder(spark, "order-book", root))
    return order_states(book.rows()).select(*BOOK_COLUMNS)


def account_profit_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """Average-cost profit per account and instrument over the merged order book; also written as ';' text."""
    book = _exact_orders(order_book(spark, root))
    report = profit.profit_report(book, ["account", "instrument"])
    return JobRun(spark, "account-profit", root).text(report, "report").orderBy("account", "instrument")


def account_summary_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio summary per account over the merged order book."""
    book = _exact_orders(order_book(spark, root))
    return profit.portfolio_summary(book, ["account", "instrument"], ["account"])
