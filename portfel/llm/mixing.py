"""Mixes sources to target weights from blocks of a fixed number of words.

The documents of a source, laid end to end, form one stream that is cut into
blocks. A source gives whole passes over its stream and, for the rest of its
target, the first blocks of a pseudorandom permutation, so no block is taken more
than once oftener than another. Every taken block draws its output shard
independently, which makes the sources' counts in a shard a multinomial draw.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from portfel.llm.common import Workspace

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
EDGES = " \t\n\x0b\x0c\r"
# Between a word and the spaces before the next one, which stay with that one.
BEFORE_WORDS = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D]+[^\x20\x09-\x0D])"
# Stands after the last word of every document: ASCII's record separator, which plain text
# doesn't use. Trainers put their tokenizer's end-of-text token there.
DOCUMENT_END = "\x1e"
BLOCK_WORDS = 256
SHARDS = 64
# No source gives more than this many times its own words.
MOST_PASSES = 3
# Weights by the code-point order of the sources, repeating.
WEIGHTS = (5, 2, 1)
SLOTS_PER_ROW = 4096
# Any of these steps through all blocks of a source whose number of blocks it doesn't divide.
STEPS = (1_000_000_007, 1_000_000_009, 1_000_000_021, 1_000_000_033)


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Words to take from each source: (source, source_no, source_size, target).

    Targets share the size of the whole corpus by weight. None exceeds ``most`` times its
    source; what such a source can't give is shared among the others by weight. Has one row
    a source, so its windows stay small.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    cap = (F.col("source_size") * most).cast("double")
    # Sources fill up in the order of cap / weight. The share per unit of weight is what the full ones leave.
    filling = W.orderBy("fills_at", "source_no")
    full, rest = filling.rowsBetween(W.unboundedPreceding, -1), filling.rowsBetween(0, W.unboundedFollowing)
    level = ((F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("cap").over(full), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sources.withColumns({"source_no": number, "weight": weight, "cap": cap})
            .withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(W.partitionBy()))
            .select("source", "source_no", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _positions(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds each document's first word in its source's stream, by sums in two steps.

    Documents fall into about as many bins as a bin has documents, so no task sorts a
    whole source.
    """
    bins = max(1, math.isqrt(sized.count()))
    binned = (sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("named")))
              .withColumn("bin", F.pmod(F.xxhash64("doc_id", "content"), F.lit(bins))))
    before = (binned.groupBy("source_no", "bin").agg(F.sum("size").alias("in_bin"))
              .withColumn("bin_start", F.sum("in_bin").over(W.partitionBy("source_no").orderBy("bin")) - F.col("in_bin"))
              .drop("in_bin"))
    order = W.partitionBy("source_no", "bin").orderBy("doc_id", "content", "size").rowsBetween(W.unboundedPreceding, 0)
    return (binned.withColumn("start", F.sum("size").over(order) - F.col("size"))
            .join(before, ["source_no", "bin"])
            .withColumn("start", F.col("start") + F.col("bin_start")).drop("bin_start", "bin", "named"))


def _slots(targets: DataFrame, block: int, shards: int, seed: int) -> DataFrame:
    """One row per taken block: (source_no, block, shard, place, take).

    ``take`` is how many words to take from the block's start; only a source's last
    slot takes fewer than the block has. ``place`` orders the blocks of a shard.
    """
    passes = (targets.where("source_size > 0")
              .selectExpr("source_no", "source_size", "cast(round(target) as bigint) as wanted")
              .selectExpr("*", "explode(sequence(0L, wanted div source_size)) as pass")
              .selectExpr("source_no", "pass", f"source_size div {block} as whole_blocks",
                          "least(source_size, wanted - pass * source_size) as words").where("words > 0"))
    rows = (passes.selectExpr("*", f"(words - 1) div {block} as last")
            .selectExpr("*", f"explode(sequence(0L, last div {SLOTS_PER_ROW})) as slot_row")
            .repartition("source_no", "pass", "slot_row")
            .selectExpr("*", f"explode(sequence(slot_row * {SLOTS_PER_ROW}, "
                             f"least(last, slot_row * {SLOTS_PER_ROW} + {SLOTS_PER_ROW - 1}))) as slot"))
    draw = F.xxhash64(F.lit(seed), "source_no", "pass")
    steps = F.array(*[F.lit(s) for s in STEPS])
    chosen = F.filter(steps, lambda s: F.col("whole_blocks") % s != 0)
    step = F.get(chosen, F.pmod(draw, F.size(chosen)).cast("int"))
    # The product of two long numbers needs decimals once there are billions of blocks.
    exact = lambda kind: ((F.col("slot").cast(kind) * step.cast(kind) + F.pmod(draw, F.col("whole_blocks"))) % F.col("whole_blocks")).cast("long")
    permuted = F.when(F.col("whole_blocks") < 2**31, exact("long")).otherwise(exact("decimal(18,0)"))
    place = F.xxhash64(F.lit(seed), "source_no", "pass", "slot")
    return rows.select(
        "source_no", F.when(F.col("slot") < F.col("whole_blocks"), permuted).otherwise(F.col("slot")).alias("block"),
        F.pmod(place, F.lit(shards)).cast("int").alias("shard"), place.alias("place"),
        F.least(F.lit(block), F.col("words") - F.col("slot") * block).alias("take"))


def mixture_spans(spark: SparkSession, docs: DataFrame, block: int = BLOCK_WORDS, shards: int = SHARDS,
                  weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES, seed: int = 1,
                  ) -> tuple[DataFrame, DataFrame]:
    """Which words of which documents make up every block of the mixture.

    ``docs`` has doc_id, source and text. Returns the documents as (doc_id, source,
    content, size, start, source_no, source_size, target), and the spans as (source_no, start, doc_id,
    content, shard, place, at, from_word, words, ends), where ``at`` orders the spans of a block
    and ``ends`` says that the span holds the document's last word.
    A source and a document's ``start`` name it; documents without words take no part. The same
    input gives the same mixture, whatever its row order.
    """
    work = Workspace(spark, "mixture")
    text = F.coalesce(F.col("text"), F.lit(""))
    # Leading and trailing spaces leave an empty first or last part, which isn't a word.
    size = F.size(F.split(F.trim(text, F.lit(EDGES)), SPACES)).cast("long")
    sized = work.keep(docs.select("doc_id", "source", F.xxhash64(text).alias("content"),
                                  F.when(text.rlike(WORD), size).otherwise(0).alias("size")), "sizes")
    sources = work.keep(source_targets(sized, weights, most).withColumnRenamed("source", "named"), "sources")
    placed = work.keep(_positions(sized, sources), "documents")
    pieces = (placed.where("size > 0")
              .selectExpr("source_no", "start", "doc_id", "content", "size",
                          f"explode(sequence(start div {block}, (start + size - 1) div {block})) as block")
              .selectExpr("source_no", "start", "doc_id", "content", "size", "block",
                          f"greatest(start - block * {block}, 0L) as at",
                          f"greatest(block * {block} - start, 0L) as from_word",
                          f"least(start + size, (block + 1) * {block}) - greatest(start, block * {block}) as words"))
    spans = (pieces.join(_slots(sources, block, shards, seed), ["source_no", "block"])
             .withColumn("words", F.least("words", F.col("take") - F.col("at"))).where("words > 0")
             .select("source_no", "start", "doc_id", "content", "shard", "place", "at", "from_word", "words",
                     (F.col("from_word") + F.col("words") == F.col("size")).alias("ends")))
    return placed, spans


def mixture_blocks(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: (shard, place, source_no, n_words, doc_ids, text), one row per block.

    Texts keep their spaces and line breaks, and ``DOCUMENT_END`` follows the end of each document.
    Options are those of ``mixture_spans``.
    """
    _, spans = mixture_spans(spark, docs, **options)
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = (docs.select("doc_id", F.xxhash64(text).alias("content"), text.alias("text"))
             .groupBy("doc_id", "content").agg(F.first("text").alias("text")))
    words = F.slice(F.split("text", BEFORE_WORDS), F.col("from_word").cast("int") + 1, F.col("words").cast("int"))
    cut = F.concat(F.array_join(words, ""), F.when(F.col("ends"), DOCUMENT_END).otherwise(""))
    parts = (spans.join(texts, spans["doc_id"].eqNullSafe(texts["doc_id"]) & (spans["content"] == texts["content"]))
             .select("shard", "place", "source_no", F.struct("at", spans["doc_id"], "words", cut.alias("text")).alias("part")))
    return (parts.groupBy("shard", "place", "source_no").agg(F.array_sort(F.collect_list("part")).alias("parts"))
            .select("shard", "place", "source_no",
                    F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["words"]).alias("n_words"),
                    F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", "").alias("text")))


def words_taken(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Words that the mixture takes from each document, repeats counted.

    (doc_id, size, source_size, target, taken), one row per row of ``docs``.
    """
    placed, spans = mixture_spans(spark, docs)
    taken = (spans.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
             .withColumnsRenamed({"source_no": "of_source", "start": "of_start"}))
    return (placed.join(taken, (F.col("size") > 0) & (F.col("source_no") == F.col("of_source"))
                        & (F.col("start") == F.col("of_start")), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
