"""Quote workbook normalisation and upside projections over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portfel.functions.money import r2
from portfel.operators import quotes as q
from portfel.operators.quotes import QuoteBooks, quote_books_of
from portfel.operators import targets as t
from portfel.operators import upside as u
from portfel.operators import holdings, profit
from portfel.session import stored
from portfel.sources.delimited import read_checked
from portfel.sources.outputs import JobRun
from portfel.sources.tables import price_targets, quote_sheet_rows, trade_orders


def quote_books(spark: SparkSession, root: str) -> QuoteBooks:
    """Header bindings, checked rows and workbook outcomes of the landed quote cell rows."""
    return quote_books_of(quote_sheet_rows(spark, root))


def session_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Canonical quotes of the latest accepted session."""
    return quote_books(spark, root).latest_session


def quote_workbook_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every workbook with its quote sheet, unbound columns, row counts and whether it loads."""
    return quote_books(spark, root).inventory.select(
        "workbook", "has_sheet", "missing_columns", "data_rows", "bad_rows", "loads")


def normalize_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Typed canonical quotes of every workbook that loads entirely; quotes and rejects are written."""
    books, run = quote_books(spark, root), JobRun(spark, "quotes", root)
    run.table(books.rejects, "rejects")
    return run.table(books.quotes, "quotes")


def quote_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks that cannot load and each bad row with the first failing column."""
    return quote_books(spark, root).rejects


def latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The most recent accepted quote of every instrument."""
    return q.latest_quotes(quote_books(spark, root).quotes)


def priced_targets(spark: SparkSession, root: str) -> DataFrame:
    """Every analyst target with the latest session's closing price, or null without a quote."""
    return u.priced_targets(price_targets(spark, root), session_quotes(spark, root))


def position_sizing(spark: SparkSession, root: str, budget: float = u.BUDGET) -> DataFrame:
    """Shares that ``budget`` buys per priced target, and their value now and at the target."""
    return u.position_sizing(priced_targets(spark, root), budget).select(
        "instrument", "upside", "created_by", "created_at", "actual_price", "quantity",
        "purchase_value", "sale_value")


def projected_costs(spark: SparkSession, root: str) -> DataFrame:
    """Fees, fee-inclusive cost and proceeds, taxable gain and tax per sized target."""
    sized = u.position_sizing(priced_targets(spark, root))
    return u.projected_costs(sized).select(
        "instrument", "upside", "created_by", "created_at", "actual_price", "quantity",
        "buy_commission", "sell_commission", "cost_basis", "net_proceeds", "tax_base", "tax_amount")


def upside_report(spark: SparkSession, root: str, budget: float = u.BUDGET) -> DataFrame:
    """After-fee, after-tax projection of every analyst target at the latest session price.

    ``budget`` is what each target's position may cost. The report is also written as ';' text.
    """
    report = u.upside_report(price_targets(spark, root), session_quotes(spark, root), budget)
    return JobRun(spark, "upside-report", root).text(report, "report").orderBy("instrument", "created_by", "created_at")


TARGET_FILE_SCHEMA = "instrument string, upside double, created_by string, created_at date"
QUOTE_FILE_SCHEMA = "instrument string, closing_price double"


def upside_from_files(spark: SparkSession, targets_folder: str, quotes_folder: str, budget: float = u.BUDGET) -> DataFrame:
    """The upside report from folders of ';' files of price targets and of one session's quotes.

    Columns are found by each file's header. Files that lack one, empty files and lines with unreadable
    values are set aside and written as ``rejected``, next to the report. Empty fields are null.
    """
    return _project_files(spark, targets_folder, quotes_folder, budget)[0].orderBy("instrument", "created_by", "created_at")


def upside_file_rejects(spark: SparkSession, targets_folder: str, quotes_folder: str, budget: float = u.BUDGET) -> DataFrame:
    """What the upside report from files sets aside: (folder, reason, instrument, column_name, value).

    One row for each unreadable value and for each unusable file. The report over the other lines is written too.
    """
    return _project_files(spark, targets_folder, quotes_folder, budget)[1].drop("file")


def _project_files(spark: SparkSession, targets_folder: str, quotes_folder: str, budget: float) -> tuple[DataFrame, DataFrame]:
    """The written upside report from folders of files, and the written rejects with the file of each."""
    def read(name: str, folder: str, schema: str) -> tuple[DataFrame, DataFrame]:
        rows, rejects = read_checked(spark, folder, StructType.fromDDL(schema), "instrument")
        null_if_empty = lambda df: df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c, kind in df.dtypes if kind == "string"})
        return null_if_empty(rows), null_if_empty(rejects).select(F.lit(name).alias("folder"), "reason", "instrument", "column_name", "value", "file")

    targets, bad_targets = read("targets", targets_folder, TARGET_FILE_SCHEMA)
    quotes, bad_quotes = read("quotes", quotes_folder, QUOTE_FILE_SCHEMA)
    run = JobRun(spark, "upside-from-files", f"{targets_folder}\n{quotes_folder}")
    rejects = run.table(bad_targets.union(bad_quotes), "rejected")
    return run.text(u.upside_report(targets, quotes, budget), "report"), rejects


def latest_price_targets(spark: SparkSession, root: str) -> DataFrame:
    """The newest target of each research house for each instrument."""
    return t.latest_price_targets(price_targets(spark, root))


def upside_latest_targets(spark: SparkSession, root: str) -> DataFrame:
    """The upside report over each house's newest target per instrument only."""
    latest = t.latest_price_targets(price_targets(spark, root))
    return u.upside_report(latest, session_quotes(spark, root))


def targets_without_quote(spark: SparkSession, root: str) -> DataFrame:
    """Instruments named by targets that the latest session does not quote."""
    return t.targets_without_quote(price_targets(spark, root), session_quotes(spark, root))


def analyst_house_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per research house: targets, instruments, date range and targets with a current price."""
    targets = price_targets(spark, root)
    return t.house_coverage(targets, u.priced_targets(targets, session_quotes(spark, root)))


def best_upside_per_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Best projected net profit per instrument and how many targets reach it."""
    rows = u.upside_rows(price_targets(spark, root), session_quotes(spark, root))
    return t.best_upside_per_instrument(rows)


def top_upside_targets(spark: SparkSession, root: str) -> DataFrame:
    """The 50 targets with the highest projected net profit (ties kept)."""
    rows = u.upside_rows(price_targets(spark, root), session_quotes(spark, root))
    return t.top_upside_targets(rows, 50)


def open_position_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Remaining shares per position valued at the latest accepted close, with unrealised gain."""
    held = holdings.open_positions(profit.executed_orders(trade_orders(spark, root)))
    closes = q.latest_quotes(quote_books(spark, root).quotes).select(
        "instrument", F.col("closing_price").alias("last_close"), "quote_date")
    valued = held.join(closes, "instrument", "left")
    return valued.select(
        "account_id", "instrument", "held_shares", "average_cost_basis", "last_close", "quote_date",
        r2(F.col("held_shares") * F.col("last_close")).alias("market_value"),
    ).withColumn(
        "unrealized_gain",
        r2(F.col("market_value") - F.col("held_shares") * F.col("average_cost_basis")))


def portfolio_upside(spark: SparkSession, root: str) -> DataFrame:
    """Profit after fees and tax of selling every position now, and at the analysts' mean target."""
    return holdings.portfolio_upside(trade_orders(spark, root), quote_books(spark, root).quotes, price_targets(spark, root))


def daily_portfolio_value(spark: SparkSession, root: str) -> DataFrame:
    """Each account's portfolio value at every exchange session, and the money added in between."""
    quotes = quote_books(spark, root).quotes.select("instrument", "date", "workbook", "row_no", "closing_price")
    return holdings.daily_portfolio_value(trade_orders(spark, root), stored(quotes, "closes"))


def analyst_track_record(spark: SparkSession, root: str) -> DataFrame:
    """Per research house, how many of its targets the market reached later, and how fast."""
    return t.analyst_track_record(price_targets(spark, root), trade_orders(spark, root))
