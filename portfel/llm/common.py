"""Shared pieces: intermediate tables, free column names, per-document Python columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from portfel.session import fresh_folder

# Most short values that a table sent to every executor may hold.
BROADCAST_ROWS = 1_000_000
# Removes the shuffle files of a query when it ends, rather than when the driver next collects garbage.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Intermediate tables of one run, in a new folder that the whole cluster shares.

    Writing a table cuts its lineage: a lost executor costs a reread, not a recomputation.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = fresh_folder(spark, purpose)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` and return the written table.

        What Spark shuffled for it goes at once, so the steps of a run don't add up on the executors' disks.
        """
        path = f"{self.folder}/{name}"
        before = self.spark.conf.get(REMOVE_SHUFFLES, "false")
        self.spark.conf.set(REMOVE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(REMOVE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete the table ``name``, which this run wrote and no longer needs."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def spare_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def small_or_shuffled(df: DataFrame, size: F.Column | None = None) -> DataFrame:
    """``df`` marked for broadcast if it is small, else as it is, for a shuffled join.

    ``size`` says how many short values a row holds (one if not given). Meant for
    tables that are already written, so that adding it up is cheap.
    """
    values = df.agg(F.sum(F.lit(1) if size is None else size)).first()[0] or 0
    return F.broadcast(df) if values <= BROADCAST_ROWS else df


def first_bucket(key: str) -> F.Column:
    """The fold of a document, 0 to 4, from the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string")) % 5


def describe_texts(docs: DataFrame, text: str, keep: Sequence[str], fields: Sequence[StructField],
                   make: Callable[[], Callable[[list[bytes | None]], list[Sequence]]]) -> DataFrame:
    """The ``keep`` columns of every row, with columns computed from its whole text.

    ``make`` runs once per task and returns a function from UTF-8 texts to one
    sequence of values per field. Rows stay where they are: nothing is shuffled.
    """
    kept = list(keep)
    schema = StructType([docs.schema[c] for c in kept] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        compute = make()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).cast(pa.binary())
            for start in range(0, max(1, len(texts)), 500):
                part = texts.slice(start, 500).to_pylist()
                made = [pa.array(v, t) for v, t in zip(compute(part), types, strict=True)]
                old = [batch.column(i).slice(start, 500) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays(old + made, names=schema.names)

    read = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("whole text"))
    return read.mapInArrow(run, schema)
