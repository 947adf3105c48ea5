"""Versioned result tables written once per micro-batch.

A stream batch that merges into a table reads the newest version written
by an earlier batch and writes its result as the version named by its own
batch id. Re-running a batch after a failure rewrites the same version from
the same predecessor, so a restart never counts a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

VERSION = "version"


class VersionedTable:
    """A Parquet table under ``folder`` with one sub-folder per committed version."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _versions(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.folder)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def latest_version(self, spark: SparkSession, before: int | None = None) -> int | None:
        versions = self._versions(spark)
        if versions is None:
            return None
        if before is not None:
            versions = versions.filter(F.col(VERSION) < before)
        return versions.agg(F.max(VERSION)).first()[0]

    def read(self, spark: SparkSession, schema: StructType, before: int | None = None) -> DataFrame:
        """The newest version (below ``before``), or an empty table of ``schema``."""
        version = self.latest_version(spark, before)
        if version is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.folder}/{VERSION}={version}")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/{VERSION}={version}")


class BatchFolders:
    """An append-only table with one sub-folder per batch; a re-run batch replaces its own."""

    BATCH = "batch"

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """All batches; with no ``schema`` it is taken from the written files."""
        if schema is None:
            return spark.read.parquet(self.folder).drop("batch")
        try:
            return spark.read.schema(schema).parquet(self.folder).select(*schema.fieldNames())
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return spark.createDataFrame([], schema)
            raise

    def read_with_batch(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """All batches with the id of the batch that wrote each row as ``batch``."""
        with_batch = StructType(schema.fields + [StructField(self.BATCH, LongType())])
        try:
            return spark.read.schema(with_batch).parquet(self.folder)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return spark.createDataFrame([], with_batch)
            raise


class ChangeTable:
    """Rows keyed by ``keys``, appended per batch and read as the newest row per key.

    Each batch writes the rows it changed, each holding the key's full
    current values. Every ``FOLD_EVERY`` batches the newest row per key so far
    is written as a snapshot named by that batch, so a read scans the newest
    snapshot and the changes after it rather than every batch ever written.
    A re-run batch rewrites its changes (and snapshot) from the same inputs.
    """

    BATCH = "batch"
    FOLD_EVERY = 20

    def __init__(self, folder: str, keys: list[str]):
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.changes = BatchFolders(f"{self.folder}/changes")
        self.snapshots = BatchFolders(f"{self.folder}/snapshots")

    def write(self, spark: SparkSession, df: DataFrame, batch_id: int) -> None:
        self.changes.write(df, batch_id)
        if batch_id > 0 and batch_id % self.FOLD_EVERY == 0:
            self.snapshots.write(self.read(spark, df.schema, upto=batch_id), batch_id)

    def _newest_snapshot(self, spark: SparkSession, schema: StructType, upto: int | None) -> int | None:
        batches = self.snapshots.read_with_batch(spark, schema)
        if upto is not None:
            batches = batches.filter(F.col(self.BATCH) <= upto)
        return batches.agg(F.max(self.BATCH)).first()[0]

    def read(self, spark: SparkSession, schema: StructType, upto: int | None = None) -> DataFrame:
        """The newest row per key written by batches up to ``upto`` (all batches by default)."""
        snapshot = self._newest_snapshot(spark, schema, upto)
        rows = self.changes.read_with_batch(spark, schema)
        if upto is not None:
            rows = rows.filter(F.col(self.BATCH) <= upto)
        if snapshot is not None:
            rows = rows.filter(F.col(self.BATCH) > snapshot).unionByName(
                self.snapshots.read_with_batch(spark, schema).filter(F.col(self.BATCH) == snapshot))
        values = [c for c in schema.fieldNames() if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), self.BATCH).alias("v"))
        return newest.select(*self.keys, "v.*").select(*schema.fieldNames())
