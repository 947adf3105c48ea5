"""Tables that successive loads merge into, each with a ledger of what was loaded.

A load writes the rows that it changes, then its entry in the ledger. Only loads in the
ledger count, so one that fails in between leaves the table as it was and is done again
under the same number. One load may run at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portfel.session import checkpoint_root
from portfel.streaming.tables import BatchFolders, ChangeTable


def kept_folder(spark: SparkSession, name: str, source: str) -> str:
    """The shared folder of the kept table ``name`` over one input."""
    return f"{checkpoint_root(spark)}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


class KeptTable:
    """Rows keyed by ``keys`` below ``folder``; nulls in keys are equal."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], schema: StructType, ledger: StructType):
        self.spark, self.keys, self.schema, self.ledger_schema = spark, list(keys), schema, ledger
        self._rows, self._ledger = ChangeTable(f"{folder}/rows", keys), BatchFolders(f"{folder}/loaded")

    def loaded(self) -> DataFrame:
        """What all loads so far took in, as they noted it, with the load's number as ``batch``."""
        return self._ledger.read_with_batch(self.spark, self.ledger_schema)

    def rows(self) -> DataFrame:
        """The table after the last complete load."""
        return self._rows.read(self.spark, self.schema, upto=self._last())

    def _last(self) -> int:
        return self.loaded().agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], taken: DataFrame) -> None:
        """Merge ``rows`` into the table and note ``taken`` in the ledger; without anything taken nothing is written.

        ``combine`` gives one row per key from rows that have the table's columns. Keys that ``rows`` lacks stay untouched.
        """
        if taken.isEmpty():
            return
        number = self._last() + 1
        kept = self._rows.read(self.spark, self.schema, upto=number - 1)
        same = F.lit(True)
        for key in self.keys:
            same = same & F.col(f"kept.{key}").eqNullSafe(F.col(f"new.{key}"))
        touched = kept.alias("kept").join(rows.select(*self.keys).distinct().alias("new"), same, "left_semi")
        self._rows.write(self.spark, combine(touched.unionByName(rows)).select(*self.schema.fieldNames()), number)
        self._ledger.write(taken, number)
