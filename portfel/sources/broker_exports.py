"""Broker order export files: decoding, preamble removal and line splitting.

Each export is one row (path, modification_time, length, content). A file is
Windows-1250 text, or UTF-8 when it starts with a byte-order mark. It holds a
free-text preamble, the exact header line, then one ';'-separated line per
order.

The file rows are hash-partitioned by path once; exploding a file into its
lines is narrow, so every later per-file count or window over ``path`` reuses
that partitioning without another shuffle, and each line is typed by
ordinary column expressions that run in generated code. A file that can't be
decoded counts as one empty line, so it is rejected for its missing header.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portfel.functions.text import decode_export, has_utf8_bom, split_fields, utrim
from portfel.session import listing_many_folders

# The header line that ends the preamble, matched exactly.
HEADER = ("Stan;Papier;Giełda;K/S;Liczba zlecona;Liczba zrealizowana;Limit ceny;Walute;"
          "Limit aktywacji;Data zlecenia")

# Names of the ten fields of an order line, in file order.
FIELD_NAMES = ["status", "instrument_symbol", "exchange", "side", "quantity", "filled_quantity",
               "price_limit", "currency", "activation_limit", "order_date"]


def folder_root(spark: SparkSession, folder: str) -> str:
    """The full path of ``folder`` on its file system, with a slash at the end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/") + "/"


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as a row of path (below the folder), modification_time, length and content.

    Spark skips empty files, so they are added from the list of file names that it keeps anyway.
    """
    root = folder_root(spark, folder)
    with listing_many_folders(spark):
        source = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    below = F.substring(F.col("path"), F.locate(root, F.col("path")) + len(root), F.length("path"))
    files = source.withColumn("path", below).withColumnRenamed("modificationTime", "modification_time")
    names = spark.createDataFrame([(unquote(urlparse(name).path)[len(root):],) for name in source.inputFiles()], "path string")
    empty = names.join(files.select("path"), "path", "left_anti").select(
        "path", F.lit(None).cast("timestamp").alias("modification_time"), F.lit(0).cast("bigint").alias("length"),
        F.lit(b"").alias("content"))
    return files.unionByName(empty)


def clean_line(line: Column) -> Column:
    """Turn no-break spaces into spaces and trim Unicode white space."""
    return utrim(F.translate(line, "\u00a0", " "))


def account_of(path: Column) -> Column:
    """The account number: the name of the file's parent folder."""
    return F.element_at(F.split(path, "/"), -2)


def text_lines(text: Column) -> Column:
    """Lines of a text split at LF, each with one trailing CR dropped."""
    return F.split(F.regexp_replace(text, "\r\\z", ""), "\r?\n", -1)


def file_partitions(exports: DataFrame) -> int:
    """How many partitions to spread export files over.

    Typing a line costs far more than its bytes suggest, so the count is
    fixed rather than left to adaptive coalescing by shuffle size: at least
    the configured shuffle partitions, and at least as many as the input has.
    """
    spark = exports.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, exports.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)


def export_files(exports: DataFrame) -> DataFrame:
    """One row per file, hash-partitioned by path: account, encoding, header line, raw lines."""
    lines = text_lines(F.coalesce(decode_export(F.col("content")), F.lit("")))
    pos = F.array_position(F.col("raw_lines"), HEADER).cast("int")
    files = exports.repartition(file_partitions(exports), "path").select(
        "path", "modification_time",
        account_of(F.col("path")).alias("account"),
        F.when(has_utf8_bom(F.col("content")), F.lit("utf-8")).otherwise(F.lit("windows-1250"))
        .alias("encoding"),
        lines.alias("raw_lines"))
    return files.withColumn("header_line", F.when(pos > 0, pos))


def file_lines(files: DataFrame) -> DataFrame:
    """Every line of every file, numbered from 1, cleaned, with its ten fields.

    ``is_data`` marks the non-empty cleaned lines after the header; the ten
    text fields are null unless the line has exactly ten. Every file gives
    at least one row, so per-file counts see files without data lines too.
    """
    exploded = files.select("path", "modification_time", "account", "encoding", "header_line",
                            F.posexplode("raw_lines").alias("pos", "raw"))
    return with_fields(exploded.withColumn("line_no", (F.col("pos") + 1).cast("int")))


def with_fields(numbered: DataFrame) -> DataFrame:
    """Numbered raw lines of files, cleaned and split into fields."""
    cleaned = numbered.select("path", "modification_time", "account", "encoding", "header_line", "line_no",
                              clean_line(F.col("raw")).alias("line"))
    is_data = F.coalesce(F.col("line_no") > F.col("header_line"), F.lit(False)) & (
        F.col("line") != F.lit(""))
    split = cleaned.withColumn("is_data", is_data).withColumn(
        "fields", F.when(F.col("is_data"), split_fields(F.col("line"))))
    count = F.size("fields")
    ten = count == 10
    return split.select(
        "path", "modification_time", "account", "encoding", "header_line", "line_no", "line",
        "is_data",
        F.when(F.col("is_data"), count).cast("int").alias("field_count"),
        *[F.when(ten, F.col("fields")[i]).alias(name) for i, name in enumerate(FIELD_NAMES)])
