"""Streaming jobs run over the landed tables until the input is drained.

Each job streams its table, keeps its checkpoint and tables in a fresh folder
under the session's shared work folder, runs with an available-now trigger
and returns the final table. Run the functions in ``portfel.streaming.jobs``
directly for a long-running stream over a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portfel.operators.broker import CANONICAL_COLUMNS
from portfel.operators.orders import order_deliveries
from portfel.operators.quotes import quote_books_of
from portfel.session import fresh_folder
from portfel.sources.tables import (ORDER_EXPORTS, QUOTE_SHEET_ROWS, TRADE_ORDERS, price_targets,
                                    read_table, table_glob)
from portfel.streaming import jobs
from portfel.streaming.tables import BatchFolders

# Event-time lateness allowed before an hourly flow window closes.
FLOW_LATENESS = "2 hours"


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = read_table(spark, root, name).schema
    return jobs.file_stream(spark, table_glob(root, name), schema)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def streaming_order_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream order deliveries into a table holding each distinct order once."""
    out = jobs.StreamOutput(fresh_folder(spark, "order-dedup"))
    orders = _stream(spark, root, TRADE_ORDERS)
    _run(jobs.order_dedup(orders, out))
    schema = order_deliveries(read_table(spark, root, TRADE_ORDERS)).schema
    return jobs.merged_orders(spark, out, schema)


def streaming_profit_report(spark: SparkSession, root: str) -> DataFrame:
    """Stream orders into per-position state and keep the profit report current."""
    out = jobs.StreamOutput(fresh_folder(spark, "profit-stream"))
    _run(jobs.profit_upkeep(_stream(spark, root, TRADE_ORDERS), out))
    return jobs.profit_report_table(spark, out, read_table(spark, root, TRADE_ORDERS).schema)


def streaming_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed export files into the canonical order and rejects tables."""
    out = jobs.StreamOutput(fresh_folder(spark, "export-ingest"))
    _run(jobs.export_ingest(_stream(spark, root, ORDER_EXPORTS), out))
    return BatchFolders(out.table("orders")).read(spark).select(*CANONICAL_COLUMNS)


def streaming_quote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream quote cell rows, judge complete workbooks and keep the upside report current."""
    out = jobs.StreamOutput(fresh_folder(spark, "quote-ingest"))
    rows = _stream(spark, root, QUOTE_SHEET_ROWS)
    targets = price_targets(spark, root)
    _run(jobs.quote_ingest(rows, targets, out))
    jobs.flush_quotes(spark, out, rows.schema, targets)
    schema = quote_books_of(read_table(spark, root, QUOTE_SHEET_ROWS).limit(0)).quotes.schema
    return jobs.quote_tables(spark, out, schema)


def hourly_order_flow(spark: SparkSession, root: str) -> DataFrame:
    """Stream orders into hourly flow per exchange; late rows count in their own window."""
    out = jobs.StreamOutput(fresh_folder(spark, "order-flow"))
    _run(jobs.order_flow(_stream(spark, root, TRADE_ORDERS), out))
    return jobs.flow_now(spark, out, _flow_schema(spark, root))


def watermarked_order_flow(spark: SparkSession, root: str) -> DataFrame:
    """Stream orders into hourly flow windows that close after a lateness allowance."""
    out = jobs.StreamOutput(fresh_folder(spark, "order-flow-watermark"))
    _run(jobs.order_flow(_stream(spark, root, TRADE_ORDERS), out, lateness=FLOW_LATENESS))
    return spark.read.schema(_flow_schema(spark, root)).parquet(out.table("flow"))


def _flow_schema(spark: SparkSession, root: str):
    return jobs.flow_table(read_table(spark, root, TRADE_ORDERS)).schema
