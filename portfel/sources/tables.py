"""Reading the landed Parquet tables by name from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRADE_ORDERS = "trade_orders"
ORDER_EXPORTS = "order_exports"
QUOTE_SHEET_ROWS = "quote_sheet_rows"
PRICE_TARGETS = "price_targets"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A path pattern matching table ``name`` whether it is one file or a folder of files.

    The file stream source needs a folder or a pattern; the one-character
    class turns the table path into a pattern that matches only itself.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))


def trade_orders(spark: SparkSession, root: str) -> DataFrame:
    """Canonical orders as delivered by upstream loaders."""
    return read_table(spark, root, TRADE_ORDERS)


def order_exports(spark: SparkSession, root: str) -> DataFrame:
    """Broker export files, one row per file (path, modification_time, length, content)."""
    return read_table(spark, root, ORDER_EXPORTS)


def quote_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cell rows of the daily exchange quote workbooks."""
    return read_table(spark, root, QUOTE_SHEET_ROWS)


def price_targets(spark: SparkSession, root: str) -> DataFrame:
    """Analyst target prices."""
    return read_table(spark, root, PRICE_TARGETS)
