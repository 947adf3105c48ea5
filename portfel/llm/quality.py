"""Text quality by a support vector machine over n-gram indicators scaled by Naive Bayes.

Each byte n-gram that a text holds counts once, scaled by the log of the ratio of
its frequencies in good and in bad texts. The scaled vectors, at unit length, go
to a linear hinge-loss model, whose margin a logistic function turns into a score.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from portfel.llm.common import describe_texts, first_bucket, spare_name
from portfel.llm.linear import fit_hinge, fit_logistic, hashed_grams, probability

BITS = 17
GRAMS = (1, 2, 3)
# Last buckets stand for words that repeat the word before them: none, some, many.
SPECIAL = 4
# Most labelled documents that a model is fitted on, those with the lowest hash of their id.
TRAINING_ROWS = 6000
GOOD_FROM = 0.3


def indicators(text: bytes | None) -> np.ndarray:
    """Sorted distinct buckets of the n-grams of a whole text."""
    text = text or b""
    words = text.split()
    repeated = sum(map(eq, words, words[1:])) / max(1, len(words))
    level = 2**BITS - SPECIAL + (repeated > 0) + (repeated > 0.1) + (repeated > 0.3)
    held = np.zeros(2**BITS, bool)
    held[np.minimum(hashed_grams(text, GRAMS, BITS), 2**BITS - SPECIAL - 1)] = True
    held[level] = True
    return np.flatnonzero(held)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents outside the held-out fold.

    Of rows that repeat a doc_id, the least text counts.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (first_bucket("doc_id") != 0))
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label"))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_ROWS,
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-count ratios, weights and the score's two coefficients.

    With labels of only one class, or none, all scores are that class's smoothed share.
    """
    make = lambda: lambda texts: [[indicators(t) for t in texts]]
    sample = labelled_sample(docs, labels, label, limit)
    rows = describe_texts(sample, "text", ["label"], [StructField("grams", ArrayType(IntegerType()))], make).toArrow()
    good = rows.column("label").to_numpy().astype(bool)
    held = [np.asarray(x.values) for x in rows.column("grams")]
    size = 2**BITS
    count = lambda which: np.bincount(np.concatenate([h for h, g in zip(held, good, strict=True) if g == which] or [[]])
                                      .astype(np.int64), minlength=size) + 1.0
    up, down = count(True), count(False)
    ratios = np.log(up / up.sum() / (down / down.sum()))
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return ratios, np.zeros(size), np.array([0.0, np.log(share / (1 - share))])
    vectors = [(h, ratios[h] / (np.linalg.norm(ratios[h]) or 1)) for h in held]
    # The score is fitted on margins of rows that the model behind them hasn't seen.
    fold = np.arange(len(vectors)) % 4
    margins = np.zeros(len(vectors))
    for k in range(4):
        seen = np.flatnonzero(fold != k)
        weights = fit_hinge([vectors[i] for i in seen], good[seen], size)
        for i in np.flatnonzero(fold == k):
            margins[i] = weights[vectors[i][0]] @ vectors[i][1]
    return ratios, fit_hinge(vectors, good, size), fit_logistic(margins[:, None], good)


def _scorer(model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Callable:
    ratios, weights, (slope, base) = model
    product, square = (ratios * weights), (ratios * ratios)

    def score(texts: list[bytes | None]) -> list[list[float]]:
        out = []
        for text in texts:
            held = indicators(text)
            out.append(probability(slope * product[held].sum() / (square[held].sum() ** 0.5 or 1) + base))
        return [out]

    return score


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, keep: list[str],
                  limit: int = TRAINING_ROWS) -> tuple[DataFrame, str]:
    """The ``keep`` columns of every document with the score of its whole text, and the score's name.

    Only text is scored. A null text is scored as an empty one.
    """
    model = spark.sparkContext.broadcast(fit_quality(docs, labels, limit=limit))
    name = spare_name(docs, "quality_score")
    return describe_texts(docs, "text", keep, [StructField(name, DoubleType())], lambda: _scorer(model.value)), name
