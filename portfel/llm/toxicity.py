"""Toxicity by a weighted lexicon that is learned from labelled texts.

Texts are folded first: letters of other alphabets that look Latin, and digits and
signs that stand for letters, become those letters. Lexicon entries are whole words
or beginnings of words, with the log of the ratio of their frequencies in toxic and
other texts as weight. An Aho-Corasick automaton finds the longest entry at each
place; exception phrases are entries of no weight that cover the words within them.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from portfel.llm.common import describe_texts, spare_name
from portfel.llm.linear import fit_logistic, probability
from portfel.llm.quality import labelled_sample

# Most labelled documents that the lexicon is learned from, those with the lowest hash of their id.
TRAINING_ROWS = 20_000
ENTRIES = 5000
# An entry must occur in this many toxic texts, and be this much more frequent there (as a logarithm).
LEAST_TEXTS, LEAST_WEIGHT = 4, 2.0
STEMS = range(4, 11)
# Harmless phrases with words that can insult.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pathetic fallacy")
# Cyrillic and Greek letters that look like Latin ones, then digits and signs used for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "ɡ": "g", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}


class _Folding(dict):
    """Character translation that decides on each new character once: letters stay, others part words.

    Characters without width vanish, and wide, raised or joined letters become plain ones.
    """

    def __missing__(self, code: int) -> str:
        plain = "" if unicodedata.category(chr(code)) == "Cf" else unicodedata.normalize("NFKC", chr(code)).lower()
        letters = (LOOKALIKES.get(c, c) for c in plain)
        self[code] = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in letters)
        return self[code]


def folded_words(text: bytes | None, folding: dict) -> list[str]:
    """Lower-case words with look-alike characters undone."""
    return (text or b"").decode("utf-8", "replace").lower().translate(folding).split()


def _padded(words: list[str]) -> str:
    """Each word between two spaces of its own, so that entries can name word ends."""
    return f" {'  '.join(words)} "


def _term_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and other texts each word and each beginning of a word occurs: (term, toxic, other)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding, found = _Folding(), {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(folded_words(text, folding))
                found[label].update({f" {w[:n]}" for w in words for n in STEMS if n < len(w)} | {f" {w} " for w in words})
        terms = list(found[0].keys() | found[1].keys())
        for start in range(0, len(terms), 50_000):
            part = terms[start:start + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.string()), *(pa.array([found[k][t] for t in part], pa.int64()) for k in (1, 0))],
                names=["term", "toxic", "other"])

    return (sample.mapInArrow(count, "term string, toxic bigint, other bigint")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def learn_lexicon(sample: DataFrame, entries: int = ENTRIES, exceptions: tuple[str, ...] = EXCEPTIONS) -> dict[str, float]:
    """Entry -> weight, with exceptions at 0. ``sample`` has text and a label of 0 or 1."""
    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = lambda c, label: F.log((F.col(c) + 0.5) / (totals.get(label, 0) + 1))
    counts = _term_counts(sample).where(F.col("toxic") + F.col("other") >= LEAST_TEXTS)
    weighed = (counts.withColumn("weight", share("toxic", 1) - share("other", 0))
               .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("weight") >= LEAST_WEIGHT))
               .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term").limit(entries).collect())
    found = {r["term"]: r["weight"] for r in weighed}
    lexicon: dict[str, float] = {}
    for term in sorted(found, key=len):
        # A longer beginning says nothing new unless it weighs clearly more than a shorter one.
        shorter = max((lexicon.get(term[:n], 0.0) for n in range(1, len(term))), default=0.0)
        if found[term] > shorter + 0.5:
            lexicon[term] = found[term]
    folding = _Folding()
    return lexicon | {_padded(folded_words(e.encode(), folding)): 0.0 for e in exceptions}


def _measure(lexicon: dict[str, float]) -> Callable[[], Callable[[list[bytes | None]], list[list]]]:
    """What tells toxic texts: the weight of all entries found, and that weight for the text's length."""

    def make():
        folding, automaton = _Folding(), ahocorasick.Automaton()
        for term, weight in lexicon.items():
            automaton.add_word(term, weight)
        automaton.make_automaton()

        def measure(texts: list[bytes | None]) -> list[list]:
            out = []
            for text in texts:
                words = folded_words(text, folding)
                total = sum(w for _, w in automaton.iter_long(_padded(words)))
                out.append([float(np.log1p(total)), total / (len(words) + 20)])
            return [out]

        return measure

    return make


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, keep: list[str],
                   label: str = "toxic", limit: int = TRAINING_ROWS) -> tuple[DataFrame, str]:
    """The ``keep`` columns of every document with the toxicity of its whole text, and the score's name.

    Only text is scored. A null text is scored as an empty one. Without labelled toxic
    texts the lexicon has only exceptions, and all texts score alike.
    """
    sample = labelled_sample(docs, labels, label, limit)
    lexicon = learn_lexicon(sample)
    seen = describe_texts(sample, "text", ["label"], [StructField("found", ArrayType(DoubleType()))], _measure(lexicon)).toArrow()
    found = np.array(seen["found"].to_pylist(), float).reshape(-1, 2)
    model = fit_logistic(found, seen["label"].to_numpy().astype(float))

    def make():
        measure = _measure(lexicon)()
        return lambda texts: [[probability(model[:2] @ x + model[2]) for x in measure(texts)[0]]]

    name = spare_name(docs, "toxicity_score")
    return describe_texts(docs, "text", keep, [StructField(name, DoubleType())], make), name
