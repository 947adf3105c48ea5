"""Top-k reports with ties, without sorting the whole table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``value`` ranks within the top ``k`` (rank = 1 + rows strictly greater).

    Ties at the boundary are all kept. Rows with a null ``value`` are skipped.

    A distributed ``limit(k)`` after an ordering finds the k greatest rows
    (each task keeps its own top k, then at most k x tasks rows are merged).
    Every row ranking within k has a value among those k rows, and any row
    strictly above the k-th value is one of them, so each distinct value's rank
    is computed from those k rows alone. The at most k ranked values then
    select the matching rows by an equi-join against a side of at most k rows.
    """
    ranked_values = (df.filter(F.col(value).isNotNull())
                     .select(value).orderBy(F.col(value).desc()).limit(k))
    greater = Window.orderBy(F.col(value).desc())
    value_ranks = (ranked_values
                   .withColumn(rank_col, F.rank().over(greater).cast("int"))
                   .groupBy(value).agg(F.min(rank_col).alias(rank_col)))
    return df.join(F.broadcast(value_ranks), value)
