"""Groups documents whose SimHash fingerprints differ in a few bits.

Fingerprints are cut into blocks. Two that differ in ``most`` bits agree in all but
``most`` blocks, so under every choice of the blocks to leave out they are keyed by the
rest, and only fingerprints that share a key are compared. More blocks make longer keys,
of which fewer fingerprints share one. The number of fingerprints sets how many blocks
are cut; members of keys that are still crowded are cut again into more blocks. At the
finest cut a key leaves 12 bits open, so no more than 4,096 fingerprints can share it.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from portfel.llm.common import Workspace, describe_texts, small_or_shuffled
from portfel.llm.components import connected_components

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3
# Fingerprints per key: the average that the first cut aims at, and the number from which a key is cut again.
AIMED, CROWDED = 4, 100
FINEST = 16
# Shingles whose bits are added up at once.
AT_ONCE = 50_000


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word runs; as a signed number.

    A to Z are folded, and repeated runs count again. Fewer words are one run; no words give 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(width, len(words))
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    runs = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[width:])), ">u8", runs)
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, AT_ONCE):
        ones += np.unpackbits(hashes[at:at + AT_ONCE].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > runs).view(">i8")[0])


def _masks(blocks: int, most: int) -> list[int]:
    """The bits kept by every choice of ``most`` blocks to leave out, as signed numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    kept = [sum(parts) - sum(out) for out in combinations(parts, most)]
    return [m - (1 << 64) if m >> 63 else m for m in kept]


def close_pairs(work: Workspace, prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct numbers in ``prints`` that differ in 1 to ``most`` bits.

    ``prints`` has the column fingerprint. The number of keys grows quickly with ``most``, which 4 should bound.
    """
    cuts = list(range(most + 1, FINEST, 3)) + [FINEST]
    count = prints.count()
    while len(cuts) > 1 and count > AIMED * 2 ** (64 - most * 64 / cuts[0]):
        cuts.pop(0)
    found = []
    for blocks in cuts:
        last = blocks == FINEST
        masks = F.array(*map(F.lit, _masks(blocks, most)))
        keyed = (prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
                 .select("fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part")))
        key = ["choice", "part"]
        shared = work.keep(keyed.groupBy(*key).agg(F.count("*").alias("met")).where("met > 1"), f"shared {blocks}")
        met = work.keep(keyed.join(small_or_shuffled(shared), key), f"met {blocks}")
        fits = met if last else met.where(F.col("met") <= CROWDED)
        a, b = (fits.select(*key, F.col("fingerprint").alias(x)) for x in "ab")
        close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most
        found.append(work.keep(a.join(b, key).where((F.col("a") < F.col("b")) & close).select("a", "b").distinct(), f"pairs {blocks}"))
        if last:
            break
        prints = work.keep(met.where(F.col("met") > CROWDED).select("fingerprint").distinct(), f"crowded {blocks}")
        if prints.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.distinct()


def fingerprint_groups(spark: SparkSession, docs: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``, also where rows or ids repeat.

    Needs doc_id and text. ``fingerprint`` is a signed number. ``component_id`` is the smallest doc_id
    reachable by links between fingerprints that differ in ``most`` bits or fewer; a null doc_id is
    passed over, and null only where a group has no other. Texts that are null, empty or hold no words
    have fingerprint 0 and are linked like any other. An empty table gives an empty one.
    """
    work = Workspace(spark, "simhash")
    named = work.keep(describe_texts(docs, "text", ["doc_id"], [StructField("fingerprint", LongType())],
                                     lambda: lambda texts: [[fingerprint(t) for t in texts]]), "documents")
    prints = work.keep(named.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    groups = connected_components(work, close_pairs(work, prints.select("fingerprint"), most), "groups")
    rooted = work.keep(prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                       .withColumn("root", F.coalesce("root", "fingerprint")), "rooted")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = work.keep(rooted.join(firsts, "root").select("fingerprint", "component_id"), "components")
    return (named.join(small_or_shuffled(by_print, F.lit(2)), "fingerprint", "left")
            .select("doc_id", "fingerprint", "component_id"))
