"""Groups words of a corpus that are spelled almost alike under their most frequent form.

Every word is a path down a trie of beginnings and, read backwards, down a trie of endings.
A node's number is a digest of its path, so all tasks number alike. A word is listed under
the pair (node before a letter, node after it) for each of its letters, and under the pair
(node before, node after) of each gap between letters. Words that differ in one replaced
letter share a pair of the first kind; a word with one letter more has such a pair where the
shorter word has a gap. So an equality join on two numbers finds every neighbour.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfel.llm.common import Workspace

# Letters of Western European alphabets.
LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 5, 3
# A word is a variant of a neighbour that occurs at least this many times as often.
TIMES = 2
GAP, LETTER, REPEATED_LETTER = 0, 1, 2
BASE = np.uint64(0x9E3779B97F4A7C15)
WORDS_AT_ONCE = 2000


def _node_pairs(words: list[str]) -> tuple[np.ndarray, ...]:
    """(word's place in the list, node before, node after, kind) for all letters and gaps."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(letters)) - (ends - sizes)[owner]
    powers = np.cumprod(np.full(int(sizes.max(initial=0)) + 1, BASE))
    mixed = (letters + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    # Sums up to each gap, counted from the word's first and from its last letter.
    running = lambda values: np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    forward, backward = running(mixed * powers[at]), running(mixed * powers[sizes[owner] - 1 - at])
    first, last = (ends - sizes)[owner], ends[owner]
    place = np.arange(len(letters))
    before = forward[place] - forward[first]
    after_gap, after_letter = backward[last] - backward[place], backward[last] - backward[place + 1]
    # Taking away any letter of "oo" leaves the same word, so only the first one counts as taken away.
    repeated = np.zeros(len(letters), bool)
    repeated[1:] = (letters[1:] == letters[:-1]) & (at[1:] > 0)
    whole = forward[ends] - forward[ends - sizes]
    return (np.concatenate([owner, owner, np.arange(len(words))]),
            np.concatenate([before, before, whole]).view(np.int64),
            np.concatenate([after_letter, after_gap, np.zeros(len(words), np.uint64)]).view(np.int64),
            np.concatenate([np.where(repeated, REPEATED_LETTER, LETTER), np.full(len(letters) + len(words), GAP)]).astype(np.int32))


def _listed(words: DataFrame) -> DataFrame:
    """(before, after, kind, id) of every word under all its node pairs."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, WORDS_AT_ONCE):
                part = batch.slice(start, WORDS_AT_ONCE)
                owner, before, after, kind = _node_pairs(part.column(1).to_pylist())
                ids = part.column(0).to_numpy()[owner]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (before, after, kind, ids))), names=["before", "after", "kind", "id"])

    return words.select("id", "word").mapInArrow(emit, "before bigint, after bigint, kind int, id bigint")


def near_words(work: Workspace, words: DataFrame) -> DataFrame:
    """(id, near) for all words that differ in one inserted, deleted or replaced letter, both ways round.

    ``words`` holds distinct words: (id, word). Letters are code points. A pair of nodes is shared by
    as many words as there are letters at most.
    """
    listed = work.keep(_listed(words), "node pairs")
    side = lambda x: listed.select("before", "after", F.col("kind").alias(f"{x}_kind"), F.col("id").alias(x))
    replaced = F.expr(f"a_kind != {GAP} and b_kind != {GAP} and a < b")
    longer = F.expr(f"a_kind = {LETTER} and b_kind = {GAP}")
    met = side("a").where(f"a_kind != {GAP}").join(side("b"), ["before", "after"]).where(replaced | longer).select("a", "b")
    spelled = lambda x: words.select(F.col("id").alias(x), F.col("word").alias(f"{x}_word"))
    # Different paths could have one digest.
    pairs = work.keep(met.join(spelled("a"), "a").join(spelled("b"), "b")
                      .where(F.levenshtein("a_word", "b_word", 1) == 1).select("a", "b"), "near")
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("near")).union(pairs.select("b", "a"))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of the words of all texts with 5 letters and 3 occurrences or more, A to Z folded."""
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return (docs.select(F.explode(F.regexp_extract_all(folded, F.lit(LETTERS), F.lit(0))).alias("word"))
            .where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT))


def spelling_variants(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n): every frequent word with the form it is a variant of.

    Needs text. ``form`` is the word's most frequent neighbour (of equally frequent ones the first in code-point
    order) if that occurs at least twice as often, else null; ``root`` is where following forms ends, the word
    itself if it has none. Rows count as often as they repeat; null and empty texts have no words. Without
    frequent words the result is empty.
    """
    work = Workspace(spark, "spelling")
    words = work.keep(count_words(docs).withColumn("id", F.monotonically_increasing_id()), "words")
    other = words.select(F.col("id").alias("near"), F.struct((-F.col("n")).alias("rank"), "word", F.col("id").alias("form_id")).alias("other"))
    best = near_words(work, words).join(other, "near").groupBy("id").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    chosen = work.keep(words.join(best, "id", "left")
                       .withColumn("form", F.when(-F.col("best.rank") >= TIMES * F.col("n"), F.col("best"))).drop("best"), "chosen")
    # Following twice as many forms in every step; forms grow more frequent, so no path is a circle.
    paths, step = work.keep(chosen.where("form is not null").select("id", F.col("form.form_id").alias("root")), "paths 0"), 0
    while True:
        onward = paths.select(F.col("id").alias("root"), F.col("root").alias("onward"))
        followed = work.keep(paths.join(onward, "root", "left").select("id", F.coalesce("onward", "root").alias("root"), "onward"), f"paths {step + 1}")
        if followed.where("onward is not null").isEmpty():
            break
        paths, step = followed.drop("onward"), step + 1
    roots = paths.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return (chosen.join(roots, "id", "left")
            .select("word", F.col("form.word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("form.rank")).alias("form_n")))
