"""Merging overlapping broker exports of an account into one order book.

An order has no id in the exports, so it is identified by its account,
instrument, side, type, quantity, price and submission time. When exports
overlap, the copy in the newest export (by modification time, then path,
then line) gives the order's current state, so an order still open in an old
export shows its final status from a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_KEY = ["account", "instrument", "order_side", "order_type", "quantity", "price",
             "submission_time"]
STATE_COLUMNS = ["status", "filled_quantity", "commission", "currency", "exchange",
                 "price_exact", "commission_exact"]


def book_entries(lines: DataFrame) -> DataFrame:
    """One entry per order among canonical export lines: its ``latest`` state, ``files`` and ``first_path``.

    ``lines`` carries the canonical columns plus path, line_no,
    modification_time and the exact price and commission. Both steps are
    aggregations that combine on the map side: repeats of an order within
    and across files collapse before any shuffle, so an order copied into
    many exports never lands all its copies in one task.
    """
    newest = F.struct("modification_time", "path", "line_no", *STATE_COLUMNS)
    per_file = lines.groupBy(*ORDER_KEY, "path").agg(F.max(newest).alias("latest"))
    return merged_entries(per_file.withColumns({"files": F.lit(1).cast("bigint"), "first_path": F.col("path")}))


def merged_entries(entries: DataFrame) -> DataFrame:
    """Entries from different files, merged to one per order; the newest export's state stays, in whatever order files came."""
    return entries.groupBy(*ORDER_KEY).agg(F.max("latest").alias("latest"), F.sum("files").alias("files"), F.min("first_path").alias("first_path"))


def order_states(entries: DataFrame) -> DataFrame:
    """Entries as an order book: each order with its current state."""
    return entries.select(*ORDER_KEY, *[F.col(f"latest.{c}").alias(c) for c in STATE_COLUMNS], "files", "first_path")


def account_order_book(lines: DataFrame) -> DataFrame:
    """Merge canonical export lines into one row per order, the newest export winning."""
    return order_states(book_entries(lines))
