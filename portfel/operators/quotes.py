"""Exchange quote sheets: header binding, row validation and canonical quotes.

Workbooks arrive as cell rows (workbook, sheet, row_no, cells). Row 0 of the
sheet named ``Worksheet`` is the header; each of the 15 columns binds to the
first header cell equal to its Polish or English name. A workbook loads when
the sheet exists, every column binds and every data row is valid; otherwise
none of its rows become quotes.

Per-workbook facts (header positions, then counts) are small tables with one row
per workbook. Each is stored, so joining it to the cell rows moves no cell rows
unless there are very many workbooks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portfel.functions.text import DECIMAL_TEXT, INTEGER_TEXT
from portfel.session import stored

QUOTE_SHEET = "Worksheet"

# The 15 quote sheet columns: English name, Polish header name, kind of value.
SHEET_COLUMNS = [
    ("date", "Data", "date"),
    ("instrument", "Nazwa", "text"),
    ("isin", "ISIN", "text"),
    ("currency", "Waluta", "text"),
    ("opening_price", "Kurs otwarcia", "decimal"),
    ("max_price", "Kurs max", "decimal"),
    ("min_price", "Kurs min", "decimal"),
    ("closing_price", "Kurs zamknięcia", "decimal"),
    ("change", "Zmiana", "decimal"),
    ("volume", "Wolumen", "integer"),
    ("transaction_number", "Liczba Transakcji", "integer"),
    ("turnover", "Obrót", "decimal"),
    ("open_position_number", "Liczba otwartych pozycji", "integer"),
    ("open_positions_value", "Wartość otwartych pozycji", "decimal"),
    ("nominal_price", "Cena nominalna", "decimal"),
]
ENGLISH_NAMES = [en for en, _, _ in SHEET_COLUMNS]
CHECKED_COLUMNS = [en for en, _, kind in SHEET_COLUMNS if kind != "text"]

QUOTE_COLUMNS = ["workbook", "row_no", "date", "instrument", "opening_price", "max_price",
                 "min_price", "closing_price", "volume", "transaction_number",
                 "open_position_number"]

_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _pos(name: str) -> str:
    return f"pos_{name}"


def header_bindings(rows: DataFrame) -> DataFrame:
    """Per workbook, whether it has the quote sheet, and each column's 1-based header position.

    The position is 0 for an unbound column and null without a header row.
    """
    header = (F.col("sheet") == QUOTE_SHEET) & (F.col("row_no") == 0)

    def names_either(pl: str, en: str):
        return lambda c: (c == F.lit(pl)) | (c == F.lit(en))

    positions = [
        F.max(F.when(header, F.array_position(F.transform("cells", names_either(pl, en)), True).cast("int")))
        .alias(_pos(en))
        for en, pl, _ in SHEET_COLUMNS
    ]
    return rows.groupBy("workbook").agg(F.max(F.col("sheet") == QUOTE_SHEET).alias("has_sheet"), *positions)


def _cell(name: str) -> Column:
    pos = F.col(_pos(name))
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos))


def _cell_valid(name: str, kind: str) -> Column:
    c = _cell(name)
    if kind == "date":
        return F.coalesce(c.rlike(_ISO_DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
                          F.lit(False))
    if kind == "decimal":
        return F.coalesce(c.rlike(DECIMAL_TEXT), F.lit(False))
    if kind == "integer":
        return F.coalesce(c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull(), F.lit(False))
    return F.lit(True)


def checked_rows(rows: DataFrame, bindings: DataFrame) -> DataFrame:
    """Data rows of the quote sheet with their bound, typed cells and first failing column.

    ``reason`` is the English name of the first column that fails, in sheet
    column order; null for a valid row. Workbooks missing a column are given
    ``all_bound`` false and are not judged row by row.
    """
    data = rows.filter((F.col("sheet") == QUOTE_SHEET) & (F.col("row_no") >= 1)).select(
        "workbook", "row_no", "cells")
    bound = data.join(bindings, "workbook", "left")
    all_bound = F.coalesce(F.least(*[F.col(_pos(en)) > 0 for en in ENGLISH_NAMES]), F.lit(False))
    reason = F.lit(None).cast("string")
    for en, _, kind in reversed([c for c in SHEET_COLUMNS if c[2] != "text"]):
        reason = F.when(~_cell_valid(en, kind), F.lit(en)).otherwise(reason)
    return bound.select(
        "workbook", "row_no",
        all_bound.alias("all_bound"),
        F.when(all_bound, reason).alias("reason"),
        F.try_to_date(_cell("date"), "yyyy-MM-dd").alias("date"),
        F.coalesce(_cell("instrument"), F.lit("")).alias("instrument"),
        *[_cell(en).try_cast("double").alias(en)
          for en in ("opening_price", "max_price", "min_price", "closing_price")],
        *[_cell(en).try_cast("bigint").alias(en)
          for en in ("volume", "transaction_number", "open_position_number")],
    )


def workbook_inventory(bindings: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per workbook: sheet present, unbound columns, row counts, newest date, whether it loads."""
    missing = F.filter(
        F.array(*[F.when(F.coalesce(F.col(_pos(en)), F.lit(0)) == 0, F.lit(en))
                  for en in ENGLISH_NAMES]),
        lambda x: x.isNotNull())
    counts = checked.groupBy("workbook").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count("reason").alias("bad_rows"),
        F.max("date").alias("last_date"))
    inv = (bindings.join(counts, "workbook", "left")
           .select(
               "workbook", "has_sheet",
               F.when(F.col("has_sheet"), missing).alias("missing_columns"),
               F.coalesce(F.col("data_rows"), F.lit(0)).alias("data_rows"),
               F.coalesce(F.col("bad_rows"), F.lit(0)).alias("bad_rows"), "last_date"))
    return inv.withColumn(
        "loads",
        F.col("has_sheet") & (F.size("missing_columns") == 0) & (F.col("bad_rows") == 0))


def canonical_quotes(checked: DataFrame, inventory: DataFrame) -> DataFrame:
    """Typed quotes of the workbooks that load; repeated rows stay repeated."""
    loaded = inventory.filter("loads").select("workbook")
    return checked.join(loaded, "workbook", "left_semi").select(*QUOTE_COLUMNS)


def quote_rejects(checked: DataFrame, inventory: DataFrame) -> DataFrame:
    """Workbooks that cannot load (no sheet, missing column) and each bad row with its reason."""
    no_sheet = inventory.filter(~F.col("has_sheet")).select(
        "workbook", F.lit(None).cast("int").alias("row_no"), F.lit("no_sheet").alias("reason"))
    missing = inventory.filter(F.col("has_sheet") & (F.size("missing_columns") > 0)).select(
        "workbook", F.lit(None).cast("int").alias("row_no"), F.lit("missing_column").alias("reason"))
    bad = checked.filter(F.col("reason").isNotNull()).select("workbook", "row_no", "reason")
    return no_sheet.unionByName(missing).unionByName(bad)


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """The most recent quote per instrument; ties go to the greater workbook, then row."""
    latest = F.max(F.struct("date", "workbook", "row_no", "opening_price", "max_price",
                            "min_price", "closing_price", "volume")).alias("q")
    return quotes.groupBy("instrument").agg(latest).select(
        "instrument", F.col("q.date").alias("quote_date"), "q.opening_price", "q.max_price",
        "q.min_price", "q.closing_price", "q.volume", "q.workbook")


def latest_session(quotes: DataFrame) -> DataFrame:
    """Quotes of the greatest quote date (the latest session)."""
    session = quotes.agg(F.max("date").alias("date"))
    return quotes.join(session, "date").select(*QUOTE_COLUMNS)


@dataclass
class QuoteBooks:
    """Checked cell rows, computed when used, and the stored outcome of every workbook."""
    checked: DataFrame
    inventory: DataFrame

    @property
    def quotes(self) -> DataFrame:
        return canonical_quotes(self.checked, self.inventory)

    @property
    def latest_session(self) -> DataFrame:
        """Quotes of the newest date in any workbook that loads."""
        newest = self.inventory.filter("loads").agg(F.max("last_date")).first()[0]
        return self.quotes.filter(F.col("date") == F.lit(newest).cast("date"))

    @property
    def rejects(self) -> DataFrame:
        return quote_rejects(self.checked, self.inventory)


def quote_books_of(rows: DataFrame) -> QuoteBooks:
    """Bind headers, validate rows and judge every workbook of the given cell rows."""
    bindings = stored(header_bindings(rows), "quote-headers")
    checked = checked_rows(rows, bindings)
    return QuoteBooks(checked, stored(workbook_inventory(bindings, checked), "quote-workbooks"))
