"""Groups documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

Two alike sets differ in few tokens. Hashing cuts the universe of tokens into more
segments than that, so the sets agree in some segment, and sets that agree nowhere
need not be compared. Per band of set sizes, segments are either indexed by what a
set has in them or also by everything that one deletion leaves, which needs fewer and
larger segments; the cheaper allocation is taken. Candidates are compared exactly.

Large groups stay cheap because pairs within a known group are not compared: every
set first meets one pivot, groups are formed, and only sets of different groups that
still meet in some segment are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from portfel.llm.common import Workspace, describe_texts, small_or_shuffled, spare_name
from portfel.llm.components import connected_components

SHINGLE_WORDS = 5
# Similar: 10 * intersection >= 8 * union. Then two sets differ in a ninth of their summed sizes at most.
ALIKE, OF = 8, 10
# Part of the universe, by hash, in which tokens that only one set has are counted first.
SIEVE = 0.3
REMEMBERED = 500_000
# 64-bit words of a set's sketch, which holds for each of its bits whether an odd number of tokens falls there.
SKETCH = 16


class _WordHashes(dict):
    """Word -> 64-bit hash, remembering as many as fit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: bytes | None, hashes: dict, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words, A to Z folded.

    Fewer words are one run, and no words give no run.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.int64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(words) - width + 1 + i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def _set_id(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63


def _sets(texts: list[bytes | None], hashes: dict) -> list[list]:
    found = [shingles(t, hashes) for t in texts]
    return [[_set_id(s) if len(s) else None for s in found], [len(s) for s in found], found]


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """Parities of a set's tokens. Two sketches differ in at most as many bits as the sets in tokens."""
    bits = (tokens.view(np.uint64) >> np.uint64(20)) % np.uint64(64 * SKETCH)
    return np.packbits((np.bincount(bits.astype(np.int64), minlength=64 * SKETCH) & 1).astype(np.uint8)).view(np.int64)


def _documents(docs: DataFrame) -> DataFrame:
    """(doc_id, content, set_id, n_shingles), with a null set_id where a text has no words."""

    def make():
        hashes = _WordHashes()
        return lambda texts: _sets(texts, hashes)[:2]

    return describe_texts(docs, "text", ["doc_id", "content"],
                          [StructField("set_id", LongType()), StructField("n_shingles", LongType())], make)


def _lone_tokens(docs: DataFrame) -> DataFrame:
    """(set_id, lone): tokens in the sieved part of the universe that no other set has."""
    limit = int(-2**63 + SIEVE * 2**64)

    def sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            for start in range(0, len(texts), 500):
                ids, _, found = _sets(texts.slice(start, 500).to_pylist(), hashes)
                some = [s[:np.searchsorted(s, limit)] for s in found]
                owners = np.repeat(np.array([i or 0 for i in ids], np.int64), [len(s) for s in some])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(some)), pa.array(owners)], names=["token", "set_id"])

    return (docs.select("text").mapInArrow(sieve, "token bigint, set_id bigint")
            .groupBy("token").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last")).where("set_id = last")
            .groupBy("set_id").agg(F.count("*").alias("lone")))


def band_limits(largest: int) -> list[int]:
    """Largest set size of each band. Alike sets are in one band or in neighbouring ones."""
    limits = [1]
    while limits[-1] < largest:
        limits.append(-(-limits[-1] * OF // ALIKE))
    return limits


def allocate(limit: int, sets: int) -> tuple[int, int, int]:
    """Segments with deletions, segments without, and how many of the latter a set needs.

    Alike sets of up to ``limit`` tokens differ in ``most`` tokens at most. A segment with
    deletions finds sets that differ by one token there, so it takes two differences to escape
    it. The cost is what a set emits, and the ``sets`` it would meet through segments that are almost empty.
    """
    most = 2 * limit * (OF - ALIKE) // (OF + ALIKE)

    def cost(choice: tuple[int, int, int]) -> float:
        deleting, plain, needed = choice
        held = limit / (deleting + plain)
        empty = math.exp(-held)
        return needed + deleting * (1 + held) + sets * (deleting * (empty * (1 + held)) ** 2 + needed * empty**2 / (1 + plain - needed))

    choices = []
    for deleting in sorted({0, (most + 1) // 4, (most + 1) // 2, (most + 2) // 2}):
        needed = max(0, most + 1 - 2 * deleting)
        choices.append((deleting, needed + needed // 8, needed))
    return min(choices, key=cost)


def set_keys(tokens: np.ndarray, limits: list[int], plans: list[tuple[int, int, int]]) -> np.ndarray:
    """Keys under which alike sets meet: at least one key is common to any two of them.

    A set uses the segments of its own band, and those of the next if it may have larger partners there.
    """
    own = int(np.searchsorted(limits, len(tokens)))
    out = []
    for band in (own, own + 1):
        if band >= len(plans) or band > own and len(tokens) * OF <= limits[own] * ALIKE:
            continue
        deleting, plain, needed = plans[band]
        count = deleting + plain
        mixed = (tokens.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (tokens.view(np.uint64) >> np.uint64(31))
        segment = ((mixed >> np.uint64(33)) % np.uint64(count)).astype(np.int64)
        sums, sizes = np.zeros(count, np.uint64), np.bincount(segment, minlength=count)
        np.add.at(sums, segment, mixed)
        place = (np.arange(count, dtype=np.uint64) + np.uint64(band << 32)) * np.uint64(0x9E3779B97F4A7C15)
        # Of the plain segments the fullest go first: an order of contents alone, the same for all sets.
        fullest = deleting + np.lexsort((sums[deleting:], -sizes[deleting:]))[:needed]
        chosen = np.concatenate([np.arange(deleting), fullest])
        out.append(sums[chosen] ^ place[chosen])
        inner = segment < deleting
        out.append((sums[segment[inner]] - mixed[inner]) ^ place[segment[inner]])
    return np.unique(np.concatenate(out).view(np.int64))


def _keyed(sets: DataFrame, limits: list[int], plans: list[tuple[int, int, int]]) -> DataFrame:
    """(key, set_id, n) of every key of every set."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                keys = [set_keys(np.asarray(s.values), limits, plans) for s in part.column(1)]
                times = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), *(pa.array(np.repeat(part.column(i).to_numpy(), times)) for i in (0, 2))],
                    names=["key", "set_id", "n"])

    return sets.select("set_id", "tokens", "n").mapInArrow(emit, "key bigint, set_id bigint, n bigint")


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar, compared exactly."""
    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("tokens").alias(f"{x}_tokens"))
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(OF * both >= ALIKE * (F.size("a_tokens") + F.size("b_tokens") - both)).select("a", "b"))


def _close_sizes(a: str, b: str) -> F.Column:
    return (OF * F.col(a) >= ALIKE * F.col(b)) & (OF * F.col(b) >= ALIKE * F.col(a))


def _may_be_alike() -> F.Column:
    """Whether the sketches a0, a1, ... and b0, b1, ... leave room for similar sets of sizes an and bn."""
    differing = sum((F.bit_count(F.col(f"a{i}").bitwiseXOR(F.col(f"b{i}"))) for i in range(SKETCH)), F.lit(0))
    return (OF + ALIKE) * differing <= (OF - ALIKE) * (F.col("an") + F.col("bn"))


def _components(work: Workspace, sets: DataFrame, keyed: DataFrame) -> DataFrame:
    """(node, root) of all sets that are linked to another one."""
    met = keyed.groupBy("key").agg(F.count("*").alias("met")).where("met > 1")
    shared = work.keep(keyed.join(met, "key"), "shared keys")
    # Copies differ from their original less than from each other, so it meets most sets: the best pivot.
    weight = shared.groupBy("set_id").agg(F.sum("met").alias("weight"))
    weighed = work.keep(shared.drop("met").join(weight, "set_id"), "weighed keys")
    pivots = weighed.groupBy("key").agg(F.max(F.struct("weight", "set_id", "n")).alias("pivot"))
    stars = (weighed.join(pivots, "key").select(F.col("set_id").alias("a"), "n", F.col("pivot.set_id").alias("b"), F.col("pivot.n").alias("m"))
             .where((F.col("a") != F.col("b")) & _close_sizes("n", "m"))
             .groupBy("a", "b").agg(F.count("*").alias("keys")))
    # The pivot that a set meets most often is most likely alike.
    first = work.keep(stars.groupBy("a").agg(F.max_by("b", F.struct("keys", "b")).alias("b")), "first pairs")
    links = work.keep(_alike(first, sets), "first links")
    groups = connected_components(work, links, "first groups")

    grouped = work.keep(weighed.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                        .select("key", "set_id", "n", F.coalesce("root", "set_id").alias("root")), "grouped")
    per_key = (grouped.groupBy("key", "root").agg(F.count("*").alias("sets"))
               .groupBy("key").agg(F.max_by("root", F.struct("sets", "root")).alias("main"), F.count("*").alias("groups")).where("groups > 1"))
    mixed = work.keep(grouped.join(per_key.drop("groups"), "key").join(sets.select("set_id", "sketch"), "set_id"), "mixed keys")
    side = lambda x: [F.col("set_id").alias(x), F.col("n").alias(f"{x}n"), F.col("root").alias(f"{x}_root"),
                      *[F.col("sketch")[i].alias(f"{x}{i}") for i in range(SKETCH)]]
    # All pairs across groups have a member outside the key's largest group.
    across = (mixed.where("root != main").select("key", *side("a")).join(mixed.select("key", "main", *side("b")), "key")
              .where((F.col("a_root") != F.col("b_root")) & _close_sizes("an", "bn") & _may_be_alike()
                     & ((F.col("b_root") == F.col("main")) | (F.col("a") < F.col("b"))))
              .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    more = work.keep(_alike(work.keep(across, "pairs across"), sets), "links across")
    return connected_components(work, links.union(more), "groups")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, content, n_shingles, component_id, is_first), one row per row of ``docs``.

    Needs doc_id and text. ``component_id`` is the smallest doc_id that links lead to,
    its own included; a document without words is linked with nothing. ``content`` is a
    digest of the text, which tells rows apart that repeat a doc_id. A null doc_id is never
    the smallest unless there is no other. ``is_first`` marks the document that a
    group keeps. Documents with equal sets are one set throughout.
    """
    work = Workspace(spark, "near-duplicates")
    texts = docs.select("doc_id", F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("content"), "text")
    named = work.keep(_documents(texts), "documents")
    all_sets = (named.where("set_id is not null").groupBy("set_id")
                .agg(F.max("n_shingles").alias("n"), F.min("doc_id").alias("first_doc"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content")).alias("sample")))
    # A set whose lone tokens are over a fifth of it can't be similar to any other.
    left = work.keep(all_sets.join(_lone_tokens(texts), "set_id", "left")
                     .where(OF * (F.col("n") - F.coalesce("lone", F.lit(0))) >= ALIKE * F.col("n"))
                     .select("set_id", "n", F.col("sample.doc_id").alias("of_doc"), F.col("sample.content").alias("of_content")), "left")
    read = texts.join(small_or_shuffled(left.select("of_doc", "of_content"), F.lit(2)),
                      F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("content") == F.col("of_content")), "left_semi")

    def make():
        hashes = _WordHashes()

        def read_sets(texts: list[bytes | None]) -> list[list]:
            ids, _, tokens = _sets(texts, hashes)
            return [ids, tokens, [_sketch(t) for t in tokens]]

        return read_sets

    sets = work.keep(describe_texts(read, "text", [], [StructField("set_id", LongType()), StructField("tokens", ArrayType(LongType())),
                                                      StructField("sketch", ArrayType(LongType()))], make)
                     .groupBy("set_id").agg(F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch")).withColumn("n", F.size("tokens").cast("long")), "sets")
    limits = band_limits(sets.agg(F.max("n")).first()[0] or 1)
    band = F.size(F.filter(F.array(*map(F.lit, limits)), lambda x: x < F.col("n")))
    counts = {r["band"]: r["sets"] for r in sets.groupBy(band.alias("band")).agg(F.count("*").alias("sets")).collect()}
    keyed = work.keep(_keyed(sets, limits, [allocate(limit, counts.get(b, 0) + counts.get(b - 1, 0))
                                            for b, limit in enumerate(limits)]), "keys")
    groups = _components(work, sets, keyed)
    smallest = (all_sets.select(F.col("set_id").alias("node"), "first_doc", "sample").join(groups, "node", "left")
                .withColumn("root", F.coalesce("root", "node")))
    firsts = smallest.groupBy("root").agg(F.min("first_doc").alias("component_id"), F.min("sample").alias("kept"))
    by_set = smallest.join(firsts, "root").select(F.col("node").alias("set_id"), "component_id", "kept")
    return (named.join(by_set, "set_id", "left")
            .select("doc_id", "content", "n_shingles",
                    F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    (F.col("set_id").isNull() | (F.col("kept.doc_id").eqNullSafe(F.col("doc_id"))
                                                 & (F.col("kept.content") == F.col("content")))).alias("is_first")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id; columns stay.

    Rows that repeat both doc_id and text are one document, of which one row stays.
    """
    id_, content = spare_name(docs, "of_doc"), spare_name(docs, "of_content")
    work = Workspace(spark, "first-documents")
    named = work.keep(near_duplicate_groups(spark, docs).groupBy(F.col("doc_id").alias(id_), F.col("content").alias(content))
                      .agg(F.bool_or("is_first").alias("first"), (F.count("*") > 1).alias("repeated")), "named")
    digest = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    same = F.col("doc_id").eqNullSafe(F.col(id_)) & (digest == F.col(content))
    listed = lambda which: small_or_shuffled(named.where(which).select(id_, content), F.lit(2))
    once = docs.join(listed("not first or repeated"), same, "left_anti")
    several = docs.join(listed("first and repeated"), same).dropDuplicates([id_, content]).select(*docs.columns)
    return once.union(several)
