"""Streaming jobs over landing folders of orders, export files and quote cell rows.

Every job reads its source with the file stream source, keeps its progress in
a checkpoint folder, and writes its tables so that a stop and restart neither
loses nor repeats input: stateful aggregates live in Spark's state store,
and per-batch writes are keyed by batch id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from portfel.functions.money import exact_r2_decimal
from portfel.operators import broker, profit
from portfel.operators.orders import ORDER_IDENTITY, order_deliveries
from portfel.operators.quotes import QUOTE_COLUMNS, latest_session, quote_books_of
from portfel.operators.upside import REPORT_COLUMNS, upside_report
from portfel.session import stored
from portfel.streaming.tables import BatchFolders, ChangeTable, VersionedTable


def file_stream(spark: SparkSession, path: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` (a folder or glob) as a stream.

    A batch takes all new files unless ``files_per_batch`` bounds them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


@dataclass
class StreamOutput:
    """Where a streaming job keeps its tables and progress."""
    folder: str

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.folder}/{name}"


# --- canonical order deliveries -------------------------------------------------

def order_dedup(orders: DataFrame, out: StreamOutput, available_now: bool = True) -> StreamingQuery:
    """Upsert each batch of order deliveries into the merged order table.

    A streaming aggregation keyed by the order identity keeps each order's
    first and last landing time and delivery count in the state store; each
    batch appends only the orders it changed, with their updated totals, to
    a change table keyed by batch id. Work per batch grows with the batch,
    not with the table, and a re-run batch replaces its own changes.
    """
    changes = ChangeTable(out.table("orders"), ORDER_IDENTITY)
    writer = order_deliveries(orders).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: changes.write(batch.sparkSession, batch, batch_id))
    return _start(writer, out.checkpoint, available_now)


def merged_orders(spark: SparkSession, out: StreamOutput, schema: StructType) -> DataFrame:
    """The merged order table: each order's totals from the newest batch that changed it."""
    return ChangeTable(out.table("orders"), ORDER_IDENTITY).read(spark, schema)


POSITION_KEYS = ["account_id", "instrument"]


def position_changes(orders: DataFrame) -> DataFrame:
    """Exact sums per position, counting executed orders; every account seen forms a group."""
    return profit.position_sums(
        orders, POSITION_KEYS, extra=[F.count(F.when(profit.is_executed(), 1)).alias("executed")],
        only=profit.is_executed())


def profit_upkeep(orders: DataFrame, out: StreamOutput, available_now: bool = True) -> StreamingQuery:
    """Keep exact per-position sums as streaming state; append changed positions per batch.

    The state store holds each position's exact sums. Each batch receives only
    the positions its orders touched, with their full updated sums, computes
    their measures (a position's measures depend on its own sums alone) and
    appends them to a change table keyed by batch id. Work per batch grows
    with the batch, not with the number of positions; a re-run batch replaces
    its own changes. ``profit_report_table`` and ``profit_summary_table``
    read the current state.
    """
    changes = ChangeTable(out.table("positions"), POSITION_KEYS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        changes.write(batch.sparkSession, profit.measures_from_sums(batch), batch_id)

    writer = position_changes(orders).writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, out.checkpoint, available_now)


def current_positions(spark: SparkSession, out: StreamOutput, orders_schema: StructType) -> DataFrame:
    """Each position's measures as of the newest batch that changed it."""
    empty = spark.createDataFrame([], orders_schema)
    schema = profit.measures_from_sums(position_changes(empty)).schema
    return ChangeTable(out.table("positions"), POSITION_KEYS).read(spark, schema)


def profit_report_table(spark: SparkSession, out: StreamOutput, orders_schema: StructType) -> DataFrame:
    """The current profit report: positions with executed orders and their measures."""
    positions = current_positions(spark, out, orders_schema)
    return positions.filter(F.col("executed") > 0).select(*POSITION_KEYS, *profit.REPORT_MEASURES)


def profit_summary_table(spark: SparkSession, out: StreamOutput, orders_schema: StructType) -> DataFrame:
    """The current per-account summary, listing every account seen with zero totals if idle."""
    positions = current_positions(spark, out, orders_schema)
    return profit.summary_from_measures(positions.filter(F.col("executed") > 0), ["account_id"],
                                        members=positions.select("account_id").distinct())


def flow_table(orders: DataFrame, lateness: str | None = None) -> DataFrame:
    """Orders, executed orders, filled shares and their commission per exchange and UTC hour."""
    timed = orders.filter(F.col("submission_time").isNotNull())
    if lateness:
        timed = timed.withWatermark("submission_time", lateness)
    executed = profit.is_executed()
    flow = timed.groupBy("exchange", F.window("submission_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(executed, 1)).alias("executed"),
        F.sum(F.when(executed, F.col("filled_quantity"))).alias("filled_shares"),
        F.sum(F.when(executed, F.col("commission"))).alias("commission_sum"))
    return flow.select(
        "exchange", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "orders", "executed",
        F.coalesce(F.col("filled_shares"), F.lit(0)).cast("bigint").alias("filled_shares"),
        exact_r2_decimal(F.coalesce(F.col("commission_sum"), F.lit(0))).alias("commission"))


def order_flow(orders: DataFrame, out: StreamOutput, lateness: str | None = None,
               available_now: bool = True) -> StreamingQuery:
    """Hourly order flow per exchange, updated as rows arrive.

    Without ``lateness`` every row counts in its own window however late it
    lands: each batch appends only the windows it changed, with their full
    updated totals, to a change table keyed by batch id (``flow_now`` reads
    the current table). With ``lateness``, a window is closed once the
    event-time watermark passes its end by that allowance; rows arriving
    later are dropped, and closed windows are appended to the output exactly
    once.
    """
    shaped = flow_table(orders, lateness)
    if lateness:
        writer = shaped.writeStream.outputMode("append").format("parquet").option(
            "path", out.table("flow"))
        return _start(writer, out.checkpoint, available_now)
    changes = ChangeTable(out.table("flow"), FLOW_KEYS)
    writer = shaped.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: changes.write(batch.sparkSession, batch, batch_id))
    return _start(writer, out.checkpoint, available_now)


FLOW_KEYS = ["exchange", "window_start"]


def flow_now(spark: SparkSession, out: StreamOutput, schema: StructType) -> DataFrame:
    """The current hourly flow: each window's totals from the newest batch that changed it."""
    return ChangeTable(out.table("flow"), FLOW_KEYS).read(spark, schema)


# --- broker export files --------------------------------------------------------

def export_ingest(exports: DataFrame, out: StreamOutput, available_now: bool = True) -> StreamingQuery:
    """Normalise newly landed export files into the canonical order and rejects tables.

    Each path is taken once (later copies of a path are dropped by streaming
    state); each batch's files are validated on their own, since validation
    never looks across files, and both tables are appended per batch.
    """
    orders_table = BatchFolders(out.table("orders"))
    rejects_table = BatchFolders(out.table("rejects"))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        files = batch.persist()  # both tables read the batch
        checked = broker.checked_lines(files)
        orders_table.write(broker.loaded_orders(checked), batch_id)
        rejects_table.write(broker.export_rejects(checked), batch_id)
        files.unpersist()

    once = exports.dropDuplicates(["path"])
    return _start(once.writeStream.foreachBatch(ingest), out.checkpoint, available_now)


# --- quote workbooks ------------------------------------------------------------

def quote_ingest(rows: DataFrame, targets: DataFrame, out: StreamOutput,
                 available_now: bool = True) -> StreamingQuery:
    """Stage quote cell rows as they land; judge complete workbooks; keep the upside report current.

    A workbook counts as complete once rows of a later workbook (by name,
    which carries the session date) have landed; ``flush_quotes`` judges the
    rest when the input has drained. A batch judges only workbooks that it completed
    or brought more rows of. The upside report is recomputed only
    when the quotes of the latest session change.
    """
    staged = BatchFolders(out.table("rows"))

    def land(batch: DataFrame, batch_id: int) -> None:
        staged.write(batch, batch_id)
        publish_quotes(batch.sparkSession, out, rows.schema, targets, final=False)

    return _start(rows.writeStream.foreachBatch(land), out.checkpoint, available_now)


JUDGED = "workbook string, upto bigint"


def _judged(spark: SparkSession, out: StreamOutput) -> DataFrame:
    """The last judgement of each workbook: its number as ``batch``, and the last staged batch that it saw."""
    judged = BatchFolders(out.table("judged")).read_with_batch(spark, StructType.fromDDL(JUDGED))
    return judged.groupBy("workbook").agg(F.max("batch").alias("batch"), F.max("upto").alias("upto"))


def publish_quotes(spark: SparkSession, out: StreamOutput, schema: StructType, targets: DataFrame, final: bool) -> None:
    """Judge the complete workbooks with rows that no judgement has seen; update quotes, rejects and upside.

    Judgements are numbered in one row, whoever asks for them. The entry in ``judged`` comes last, so one that
    fails before it is repeated under its number.
    """
    rows = BatchFolders(out.table("rows")).read_with_batch(spark, schema)
    landed = rows.groupBy("workbook").agg(F.max("batch").alias("upto"))
    if not final:
        landed = landed.filter(F.col("workbook") < rows.select(F.max("workbook")).scalar())
    before = _judged(spark, out)
    seen = before.select("workbook", F.col("upto").alias("seen"))
    due = stored(landed.join(seen, "workbook", "left").filter("seen is null or upto > seen").drop("seen"), "due-workbooks")
    if due.isEmpty():
        return
    number = before.agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0] + 1
    books = quote_books_of(rows.drop("batch").join(due, "workbook", "left_semi").select(*schema.fieldNames()))
    quotes = books.quotes
    BatchFolders(out.table("quotes")).write(quotes, number)
    BatchFolders(out.table("rejects")).write(books.rejects, number)
    BatchFolders(out.table("judged")).write(due, number)

    newest_quotes = latest_session(judged_rows(spark, out, "quotes", quotes.schema))
    digest = F.sum(F.xxhash64(*newest_quotes.columns).cast("decimal(38,0)"))
    state = newest_quotes.agg(F.concat_ws(" ", F.count("*"), digest)).first()[0]
    marker = VersionedTable(out.table("upside_state"))
    marker_schema = StructType.fromDDL("state string")
    if state != marker.read(spark, marker_schema).agg(F.max("state")).first()[0]:
        VersionedTable(out.table("upside")).write(upside_report(targets, newest_quotes), number)
        marker.write(spark.createDataFrame([(state,)], marker_schema), number)


def flush_quotes(spark: SparkSession, out: StreamOutput, schema: StructType,
                 targets: DataFrame) -> None:
    """Judge every staged workbook once the input has drained."""
    publish_quotes(spark, out, schema, targets, final=True)


def judged_rows(spark: SparkSession, out: StreamOutput, table: str, schema: StructType) -> DataFrame:
    """The rows of ``table`` ('quotes' or 'rejects') from the last judgement of each workbook."""
    rows = BatchFolders(out.table(table)).read_with_batch(spark, schema)
    return rows.join(_judged(spark, out).select("workbook", "batch"), ["workbook", "batch"], "left_semi").select(*schema.fieldNames())


def quote_tables(spark: SparkSession, out: StreamOutput, quotes_schema: StructType) -> DataFrame:
    return judged_rows(spark, out, "quotes", quotes_schema).select(*QUOTE_COLUMNS)


def upside_table(spark: SparkSession, out: StreamOutput, schema: StructType) -> DataFrame:
    return VersionedTable(out.table("upside")).read(spark, schema).select(*REPORT_COLUMNS)
