"""Language identification in two steps: the family first, then the language within it.

Families are groups of languages with alike n-gram profiles, found in the training
texts. Linear support vector machines, one for each pair, vote first between
families and then between the languages of the chosen one.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StringType, StructField

from portfel.llm.common import describe_texts, small_or_shuffled, spare_name
from portfel.llm.linear import fit_hinge, hashed_grams, probability
from portfel.session import stored

BITS = 16
GRAMS = (2, 3, 4)
# Most training documents for each language, those with the lowest hash of their id.
ROWS_PER_LANGUAGE = 1000
# Profiles with at least this cosine belong to one family.
FAMILY_COSINE = 0.5
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Letters a to z and bytes beyond ASCII stay, A to Z are folded, the rest are spaces.
LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def profile(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Damped n-gram counts of a whole text as a sparse vector of unit length."""
    words = b" " + b" ".join(text.translate(LETTERS).split()) + b" "
    counts = np.bincount(hashed_grams(words, GRAMS, BITS), minlength=2**BITS)
    at = np.flatnonzero(counts)
    values = np.sqrt(counts[at])
    return at, values / (np.linalg.norm(values) or 1)


def _families(centres: dict[str, np.ndarray], least: float) -> list[list[str]]:
    """Joins languages, closest first, while the groups' mean profiles have that cosine."""
    groups = [([name], centre) for name, centre in sorted(centres.items())]
    alike = lambda a, b: a @ b / ((np.linalg.norm(a) * np.linalg.norm(b)) or 1)
    while len(groups) > 1:
        cosine, i, j = max((alike(groups[i][1], groups[j][1]), i, j) for i, j in combinations(range(len(groups)), 2))
        if cosine < least:
            break
        (names, a), (more, b) = groups[i], groups[j]
        groups = [g for k, g in enumerate(groups) if k not in (i, j)] + [(names + more, a + b)]
    return [names for names, _ in groups]


class LanguageModel:
    """Families, and a weight vector for every pair of families and of languages in one family."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], names: list[str], least: float = FAMILY_COSINE):
        centres: dict[str, np.ndarray] = {}
        for (at, values), name in zip(rows, names, strict=True):
            centre = centres.setdefault(name, np.zeros(2**BITS))
            centre[at] += values
        for name, centre in centres.items():
            centre /= names.count(name)
        self.families = _families(centres, least)
        self.pairs: dict[tuple[int, int, int], int] = {}  # family (-1 between families), member, member
        columns = []
        for k, groups in [(-1, self.families), *((k, [[n] for n in f]) for k, f in enumerate(self.families))]:
            for i, j in combinations(range(len(groups)), 2):
                used = [r for r, name in enumerate(names) if name in groups[i] or name in groups[j]]
                self.pairs[k, i, j] = len(columns)
                columns.append(fit_hinge([rows[r] for r in used], np.array([names[r] in groups[i] for r in used]), 2**BITS))
        self.weights = np.column_stack(columns or [np.zeros(2**BITS)]).astype(np.float32)

    def _vote(self, margins: np.ndarray, family: int, members: int) -> tuple[int, float]:
        votes, sure = np.zeros(members), np.zeros(members)
        for i, j in combinations(range(members), 2):
            margin = margins[self.pairs[family, i, j]]
            votes[i if margin > 0 else j] += 1
            sure[i] += margin
            sure[j] -= margin
        best = max(range(members), key=lambda i: (votes[i], sure[i]))
        return best, probability(4 * sure[best] / (members - 1)) if members > 1 else 1.0

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language and how sure it is; without a letter or anything learned, unknown and 0."""
        if not text or not self.families or not LETTER.search(text.decode("utf-8", "replace")):
            return UNKNOWN, 0.0
        at, values = profile(text)
        margins = values @ self.weights[at]
        family, first = self._vote(margins, -1, len(self.families))
        member, second = self._vote(margins, family, len(self.families[family]))
        return self.families[family][member], first * second


def held_out_language(key: str = "doc_id") -> F.Column:
    """Whether a document is in the fold kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame, limit: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learns from up to ``limit`` documents of each language outside the held-out fold.

    Of rows that repeat a doc_id and a language, the least text counts.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out_language())
    sizes = small_or_shuffled(stored(known.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("n")), "language-sizes"))
    # About twice the documents wanted have a hash this low, so ranking a common language stays small.
    low = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 <= (2 * limit + 100) / F.col("n")
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("doc_id", "lang").join(sizes, F.col("lang") == F.col("of")).where(low).select("doc_id", "lang").distinct()
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit).drop("place"))
    sample = (known.select("doc_id", "lang", "text").join(small_or_shuffled(stored(chosen, "language-sample")), ["doc_id", "lang"])
              .groupBy("doc_id", "lang").agg(F.min("text").alias("text")).select("lang", "text"))

    def vectors(texts: list[bytes]) -> list[list]:
        found = [profile(t) for t in texts]
        return [[at for at, _ in found], [values for _, values in found]]

    rows = describe_texts(sample, "text", ["lang"], [StructField("at", ArrayType(IntegerType())),
                                                     StructField("values", ArrayType(FloatType()))], lambda: vectors).toArrow()
    pairs = [(np.asarray(a.values), np.asarray(v.values, np.float64)) for a, v in zip(rows["at"], rows["values"], strict=True)]
    names = rows["lang"].to_pylist()
    used = [i for i, (at, _) in enumerate(pairs) if len(at)]
    return LanguageModel([pairs[i] for i in used], [names[i] for i in used])


def identify_languages(spark: SparkSession, docs: DataFrame, keep: list[str],
                       limit: int = ROWS_PER_LANGUAGE) -> tuple[DataFrame, list[str]]:
    """The ``keep`` columns of every document with its language and a score; also the names of those two.

    Only text is looked at. A text that is null or has no letter is ``und`` with score 0.
    """
    model = spark.sparkContext.broadcast(fit_languages(docs, limit))
    names = [spare_name(docs, n) for n in ("lang_pred", "lang_score")]

    def make() -> Callable:
        predict = model.value.predict
        return lambda texts: list(zip(*map(predict, texts), strict=True)) or [[], []]

    return describe_texts(docs, "text", keep, [StructField(names[0], StringType()), StructField(names[1], DoubleType())],
                          make), names
