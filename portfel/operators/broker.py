"""Validation and normalisation of broker order lines into canonical orders.

Every ten-field line is typed by these rules:

* order type: 'StopLimit' when the activation limit is non-empty, else
  'Limit' when the price limit is non-empty (emptiness without trimming);
* side: trimmed, upper-cased 'K' is 'Buy' and 'S' is 'Sell';
* status: trimmed, lower-cased Polish status mapped to the canonical one;
* quantities: trimmed base-10 integers;
* price: empty gives null, else the trimmed text with ',' as '.' must be a
  decimal number. Sums use ten of its decimals, and take a price of 10^18 or more as just below that;
* commission: price x filled x 3.9%, at least 5.00, unrounded;
* time: Warsaw wall clock 'dd.MM.yyyy HH:mm:ss' to a UTC instant, rejecting
  skipped and repeated DST times.

A line's reject reason is its first failing check in that order. Lines stay
partitioned by file, so the per-file bad line count is a window over ``path``
and "a bad line rejects its file" needs no further shuffle. No line is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portfel.functions.clock import dst_reason, local_time_fields, local_time_instants
from portfel.functions.money import COMMISSION_MINIMUM, COMMISSION_RATE, PRICE_DECIMAL, order_commission
from portfel.functions.text import DECIMAL_TEXT, INTEGER_TEXT, utrim
from portfel.session import stored
from portfel.sources.broker_exports import FIELD_NAMES, export_files, file_lines

# Polish order statuses (lower case) and the canonical status they stand for.
STATUS_NAMES = {
    "przyjęte": "Pending",
    "zamknięte": "Closed",
    "zrealizowane": "Filled",
    "anulowane": "Cancelled",
    "odrzucone": "Rejected",
}
# Buy and sell side codes.
SIDE_NAMES = {"K": "Buy", "S": "Sell"}

# Reject reasons in the order the checks apply.
REJECT_REASONS = ["fields", "order_type", "side", "quantity", "filled_quantity", "price",
                  "commission", "status", "time"]

CANONICAL_COLUMNS = ["path", "line_no", "account", "instrument", "instrument_type", "order_type",
                     "order_side", "quantity", "filled_quantity", "price", "commission", "status",
                     "submission_time", "currency", "exchange"]


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, key)


def _number_text(text: Column) -> Column:
    return F.translate(utrim(text), ",", ".")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Add the typed values, the UTC order time and the reject reason of every data line."""
    c = F.col
    texts = lines.withColumns({
        "price_text": _number_text(c("price_limit")),
        "filled_text": _number_text(c("filled_quantity")),
        "quantity_text": utrim(c("quantity")),
        "time_fields": local_time_fields(c("order_date")),
    })
    price_empty = c("price_limit") == F.lit("")
    price_numeric = c("price_text").rlike(DECIMAL_TEXT)
    filled_numeric = c("filled_text").rlike(DECIMAL_TEXT)
    raw_fee = (c("price_text").try_cast("double") * c("filled_text").try_cast("double")
               * F.lit(COMMISSION_RATE))
    values = texts.withColumns({
        "order_type": F.when(c("activation_limit") != F.lit(""), F.lit("StopLimit"))
        .when(c("price_limit") != F.lit(""), F.lit("Limit")),
        "order_side": _lookup(SIDE_NAMES, F.upper(utrim(c("side")))),
        "order_status": _lookup(STATUS_NAMES, F.lower(utrim(c("status")))),
        "quantity_value": F.when(c("quantity_text").rlike(INTEGER_TEXT),
                                 c("quantity_text").try_cast("bigint")),
        "filled_value": F.when(c("filled_text").rlike(INTEGER_TEXT),
                               c("filled_text").try_cast("bigint")),
        "price_value": F.when(~price_empty & price_numeric, c("price_text").try_cast("double")),
        "price_valid": price_empty | price_numeric,
        "commission_value": F.when(price_numeric & filled_numeric,
                                   F.greatest(raw_fee, F.lit(COMMISSION_MINIMUM))),
        "price_exact": F.when(~price_empty & price_numeric, F.coalesce(c("price_text").try_cast(PRICE_DECIMAL),
                                                                       F.lit("9" * 18).cast(PRICE_DECIMAL))),
        "times": local_time_instants(c("time_fields")),
    })
    time_reason = dst_reason(c("times"))
    checked = values.withColumns({
        "local_time": c("times.local_time"),
        "submission_time": F.when(time_reason.isNull(), c("times.instant")),
        "time_reason": time_reason,
    })
    return checked.withColumn("reason", F.when(c("is_data"), reject_reason())).drop(
        "price_text", "filled_text", "quantity_text", "time_fields", "times")


def reject_reason() -> Column:
    """The first failing check of a typed line, or null for a valid line."""
    c = F.col
    checks = [
        c("field_count") != 10,
        c("order_type").isNull(),
        c("order_side").isNull(),
        c("quantity_value").isNull(),
        c("filled_value").isNull(),
        ~c("price_valid"),
        c("commission_value").isNull(),
        c("order_status").isNull(),
        c("submission_time").isNull(),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(list(zip(REJECT_REASONS, checks))):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def checked_lines(exports: DataFrame) -> DataFrame:
    """Every line of every export with typed values, reject reason and file outcome.

    ``bad_lines`` and ``loads`` are per-file values from a window over
    ``path``; ``loads`` is true when the file has the header and no rejected
    line. Rows with ``is_data`` false are preamble, header and blank lines.

    The typed values pass through a one-element array that is exploded at once.
    Filters aren't pushed below an explode, so one on the reject reason reads the
    computed value instead of becoming a copy of the whole typing expression.
    Jobs that don't ask for a file's outcome have no window in their plan.
    """
    typed = typed_lines(file_lines(export_files(exports)))
    values = F.struct(*[c for c in typed.columns if c != "path"])
    computed = typed.select("path", F.explode(F.array(values)).alias("typed")).select("path", "typed.*")
    per_file = Window.partitionBy("path")
    return computed.withColumn("bad_lines", F.count("reason").over(per_file)).withColumn(
        "loads", F.col("header_line").isNotNull() & (F.col("bad_lines") == 0))


def checked_spread_lines(lines: DataFrame) -> DataFrame:
    """Like ``checked_lines``, for files whose lines are spread over many tasks.

    No window gathers a file. Its lines are typed once and stored, its bad lines are counted where
    they lie, and the outcome, one row per file, is joined back.
    """
    typed = stored(typed_lines(lines), "typed-lines")
    outcomes = stored(typed.groupBy("path").agg(F.count("reason").alias("bad_lines")), "file-outcomes")
    return typed.join(outcomes, "path").withColumn("loads", F.col("header_line").isNotNull() & (F.col("bad_lines") == 0))


def data_lines(checked: DataFrame) -> DataFrame:
    """The data lines (non-empty, after the header) of checked lines."""
    return checked.filter("is_data")


def file_inventory(checked: DataFrame) -> DataFrame:
    """One row per export file: account, encoding, header line, line counts, loads."""
    inv = checked.groupBy("path").agg(
        F.first("account").alias("account"),
        F.first("encoding").alias("encoding"),
        F.first("header_line").alias("header_line"),
        F.count(F.when(F.col("is_data"), 1)).alias("data_lines"),
        F.count("reason").alias("bad_lines"))
    return inv.withColumn("loads", F.col("header_line").isNotNull() & (F.col("bad_lines") == 0))


def export_lines(checked: DataFrame) -> DataFrame:
    """Every data line with its ten text fields (null unless it has exactly ten)."""
    return data_lines(checked).select("path", "line_no", "line", "field_count", *FIELD_NAMES)


def _ten_field(checked: DataFrame) -> DataFrame:
    return data_lines(checked).filter(F.col("field_count") == 10)


def order_classification(checked: DataFrame) -> DataFrame:
    """Order type, side and canonical status of every ten-field line."""
    return _ten_field(checked).select(
        "path", "line_no", "order_type", "order_side", F.col("order_status").alias("status"))


def order_amounts(checked: DataFrame) -> DataFrame:
    """Quantities, limit price and broker commission of every ten-field line."""
    return _ten_field(checked).select(
        "path", "line_no", F.col("quantity_value").alias("quantity"),
        F.col("filled_value").alias("filled_quantity"), F.col("price_value").alias("price"),
        "price_valid", F.col("commission_value").alias("commission"))


def order_times(checked: DataFrame) -> DataFrame:
    """Warsaw local order time and its UTC instant for every ten-field line."""
    return _ten_field(checked).select(
        "path", "line_no", "local_time", "submission_time", F.col("time_reason").alias("reason"))


def export_rejects(checked: DataFrame) -> DataFrame:
    """Files without a header ('no_header') and every rejected line with its first failing check."""
    bad = F.col("reason").isNotNull()
    return checked.filter(is_reject()).select(
        "path", F.when(bad, F.col("line_no")).alias("line_no"),
        F.coalesce("reason", F.lit("no_header")).alias("reason"), F.when(bad, F.col("line")).alias("line"))


def is_reject() -> Column:
    """True for rejected lines, and for the first line of a file without a header, which stands for the file."""
    return F.col("reason").isNotNull() | (F.col("header_line").isNull() & (F.col("line_no") == 1))


def orders_and_rejects(checked: DataFrame, *more: str) -> DataFrame:
    """Canonical orders of files that load, and all rejects with reason and line, told apart by ``kind``; ``more`` columns follow."""
    orders = order_columns(checked.filter(is_reject() | (F.col("loads") & F.col("is_data"))), "reason", "line", "header_line")
    reason = F.when(F.col("header_line").isNull(), "no_header").otherwise(F.col("reason"))
    line_no = F.when(F.col("header_line").isNotNull(), F.col("line_no")).alias("line_no")
    return orders.select(*[line_no if c == "line_no" else c for c in CANONICAL_COLUMNS], reason.alias("reason"), F.when(reason != "no_header", F.col("line")).alias("line"),
                         F.when(reason.isNull(), "order").otherwise("reject").alias("kind"), *more)


def canonical_lines(checked: DataFrame) -> DataFrame:
    """Valid lines as canonical orders, keeping the exact decimal price and commission."""
    return order_columns(data_lines(checked).filter(F.col("reason").isNull()))


def order_columns(lines: DataFrame, *more: str) -> DataFrame:
    """The canonical columns of checked lines; lines without data have no status and no values."""
    return lines.select(
        "path", "line_no", "account",
        F.col("instrument_symbol").alias("instrument"),
        F.lit("Stock").alias("instrument_type"),
        "order_type", "order_side",
        F.col("quantity_value").alias("quantity"),
        F.col("filled_value").alias("filled_quantity"),
        F.col("price_value").alias("price"),
        F.col("commission_value").alias("commission"),
        F.col("order_status").alias("status"),
        "submission_time", "currency", "exchange",
        "modification_time", "loads", "price_exact",
        F.when(F.col("price_exact").isNotNull(), order_commission(F.col("price_exact"), F.col("filled_value")))
        .alias("commission_exact"), *more)


def lenient_orders(checked: DataFrame) -> DataFrame:
    """Every valid line of every file with a header as a canonical order."""
    return canonical_lines(checked).select(*CANONICAL_COLUMNS)


def loaded_orders(checked: DataFrame) -> DataFrame:
    """Canonical orders of the files that load entirely; one bad line rejects its file."""
    return canonical_lines(checked).filter("loads").select(*CANONICAL_COLUMNS)


def strict_orders(checked: DataFrame) -> DataFrame:
    """Canonical orders of every file, failing at the first bad line or header-less file.

    The error names the file and line. The check sits behind a
    non-deterministic term, so later filters cannot be pushed below it and
    skip a bad row.
    """
    no_header = F.col("header_line").isNull()
    bad_line = F.col("is_data") & F.col("reason").isNotNull()
    message = F.when(no_header, F.concat(F.lit("no header line in "), F.col("path"))).otherwise(
        F.concat(F.lit("bad line "), F.col("line_no").cast("string"), F.lit(" in "), F.col("path"),
                 F.lit(" ("), F.col("reason"), F.lit("): "), F.col("line")))
    guard = F.when(~(no_header | bad_line), F.spark_partition_id() >= 0).otherwise(
        F.raise_error(message).cast("boolean"))
    return canonical_lines(checked.filter(guard)).select(*CANONICAL_COLUMNS)
