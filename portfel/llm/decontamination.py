"""Finds benchmark passages inside documents.

A benchmark item is cut into windows of consecutive words. A window occurs in a
document only if each of its words does, so it is enough to look for its rarest
word: that one-word prefix leads to the windows it may belong to, its offset and
the window's length say where the window would have to start and end, and the
words there are compared exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from portfel.llm.common import Workspace, describe_texts, spare_name

WINDOW_WORDS = 13
# Benchmark text that one pass over the documents looks for. A larger benchmark
# takes more passes, each written before the next, so tasks need no more memory.
PASS_BYTES = 16_000_000
# Words are runs of digits, letters a to z (A to Z folded) and bytes beyond ASCII.
FOLDED = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A
               else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; a null text has none."""
    return text.translate(FOLDED).split() if text else []


def _word_counts(docs: DataFrame, text: str, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                found.update(filter(wanted.__contains__, split_words(value.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()),
                                          pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    rows = docs.select(text).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}


def _windows_by_rarest(items: list[tuple[int, list[bytes]]], counts: dict[bytes, int], width: int) -> dict:
    """rarest word -> (its offset, window length) -> window -> ids of the items that hold it."""
    index: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item_id, words in items:
        size = min(width, len(words))
        for start in range(len(words) - size + 1):
            window = tuple(words[start:start + size])
            offset = min(range(size), key=lambda i: (counts.get(window[i], 0), window[i], i))
            if counts.get(window[offset], 0):  # else it occurs nowhere
                index[window[offset]][offset, size][window].add(item_id)
    return {word: {place: dict(windows) for place, windows in places.items()} for word, places in index.items()}


def _matcher(index: dict):
    """A function from texts to their number of words, and the spans and items that occur."""

    def make():
        def match(texts: list[bytes | None]) -> list[list]:
            sizes, spans, items = [], [], []
            for text in texts:
                words = split_words(text)
                found, ids = set(), set()
                for at in [i for i, w in enumerate(words) if w in index]:
                    for (offset, size), windows in index[words[at]].items():
                        start = at - offset
                        if start < 0 or start + size > len(words):
                            continue
                        holders = windows.get(tuple(words[start:start + size]))
                        if holders:
                            found.add((start, start + size))
                            ids |= holders
                sizes.append(len(words))
                spans.append([x for span in sorted(found) for x in span])
                items.append(sorted(ids))
            return [sizes, spans, items]

        return match

    return make


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, keep: list[str],
                  width: int = WINDOW_WORDS, text: str = "text") -> tuple[DataFrame, dict[str, str]]:
    """The ``keep`` columns of every document with what it shares with the benchmark.

    ``benchmark`` has item_id and text; an item shorter than a window is one window, and
    one without words or id takes part in nothing. Returns the documents and the names
    of the columns added: n_words, n_hit (words inside any occurring window), items
    (sorted ids with occurring windows) and contaminated (at least a twentieth of the
    words are hit). A null or empty text has no words and is clean.
    """
    asked = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // PASS_BYTES + 1
    names = {n: spare_name(docs, n) for n in ("n_words", "n_hit", "items", "contaminated", "spans")}
    n_words, spans, items = (names[n] for n in ("n_words", "spans", "items"))
    out = docs
    work = Workspace(spark, "passages") if passes > 1 else None
    for k in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).select("item_id", "text")
        rows = [(r["item_id"], split_words(r["text"].encode())) for r in part.toLocalIterator()]
        counts = _word_counts(docs, text, {w for _, words in rows for w in words})
        index = _windows_by_rarest([r for r in rows if r[1]], counts, width)
        more = [f"{n} {k}" for n in (spans, items)]
        held = [c for c in out.columns if c in keep or c == text and k + 1 < passes or c not in docs.columns and c != n_words]
        out = describe_texts(out, text, held, [
            StructField(n_words, LongType()), StructField(more[0], ArrayType(LongType())),
            StructField(more[1], ArrayType(LongType()))], _matcher(index))
        if work:
            out = work.keep(out, f"pass {k}")
            if k:
                work.drop(f"pass {k - 1}")
    together = lambda n: F.col(f"`{n} 0`") if passes == 1 else F.flatten(F.array(*[F.col(f"`{n} {k}`") for k in range(passes)]))
    return _summed(out, keep, names, together(spans), together(items)), names


def _summed(found: DataFrame, keep: list[str], names: dict[str, str], spans: F.Column, items: F.Column) -> DataFrame:
    """Adds up the spans, which may overlap, without a word counting twice."""
    pairs = F.array_sort(F.transform(F.sequence(F.lit(0), F.floor(F.size(spans) / 2).cast("int") - 1),
                                     lambda i: F.struct(F.get(spans, 2 * i).alias("a"),
                                                        F.get(spans, 2 * i + 1).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(pairs, start, lambda s, p: F.struct(
        (s["n"] + F.greatest(F.lit(0).cast("long"), p["b"] - F.greatest(p["a"], s["end"]))).alias("n"),
        F.greatest(s["end"], p["b"]).alias("end")), lambda s: s["n"])
    n_hit = F.when(F.size(spans) > 0, covered).otherwise(F.lit(0).cast("long"))
    return (found.withColumns({names["n_hit"]: n_hit, names["items"]: F.array_sort(F.array_distinct(items))})
            .withColumn(names["contaminated"], (F.col(names["n_hit"]) > 0)
                        & (20 * F.col(names["n_hit"]) >= F.col(names["n_words"])))
            .select(*[F.col(f"`{c}`") for c in keep], *[names[n] for n in ("n_words", "n_hit", "items", "contaminated")]))


def passage_report(found: DataFrame, names: dict[str, str], key: str = "doc_id") -> DataFrame:
    """One row per document with the digest of the item ids it shares, for audit tables."""
    ids = F.array_sort(F.transform(names["items"], lambda i: i.cast("string")))
    return found.select(key, F.col(names["n_words"]).alias("n_words"), F.col(names["n_hit"]).alias("n_hit"),
                        F.size(names["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                        F.col(names["contaminated"]).alias("contaminated"))
