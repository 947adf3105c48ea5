"""Token counts of documents, kept in a cache of content digests.

A stored count is found by two digests: one of the text, one of the tokenizer's
file. Only texts that the cache lacks are encoded, each distinct text once, and
their counts are appended, so a corpus that grows costs only its new texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfel.llm.common import Workspace, small_or_shuffled

CACHE_SCHEMA = "content binary, n_tokens bigint, tokenizer string"
# Pieces whose counts a task remembers, which bounds its memory.
REMEMBERED = 400_000
# Byte-level tokenizers never join a character to a space that follows it, so a
# text's count is the sum over the pieces between these places.
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


def _splits_at_spaces(tokenizer: dict) -> bool:
    before = tokenizer.get("pre_tokenizer") or {}
    return (tokenizer.get("normalizer") is None and before.get("type") == "ByteLevel"
            and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in tokenizer.get("added_tokens", [])))


def _encoder(definition: str):
    """A function from (content, text) batches to (content, n_tokens) batches."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import json

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pieces_of = BEFORE_SPACE.split if _splits_at_spaces(json.loads(definition)) else lambda t: [t]
        known: dict[str, int] = {}
        for batch in batches:
            counts = []
            for text in batch.column(1):
                pieces = pieces_of(text.as_py())
                new = list({p for p in pieces if p not in known})
                if len(known) + len(new) > REMEMBERED:
                    known.clear()
                    new = list(set(pieces))
                for start in range(0, len(new), 2000):
                    part = new[start:start + 2000]
                    known.update(zip(part, map(len, tokenizer.encode_batch_fast(
                        part, add_special_tokens=False)), strict=True))
                counts.append(sum(map(known.__getitem__, pieces)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    return encode


def _cached(spark: SparkSession, folder: str, tokenizer: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        stored = spark.read.schema(CACHE_SCHEMA).parquet(folder)
    else:
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at once may store a digest twice.
    return (stored.where(F.col("tokenizer") == tokenizer)
            .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str, cache_folder: str,
                 limit: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text: (key, n_bytes, n_tokens, over_limit).

    Tokens are those the ``tokenizers`` library gives for ``tokenizer_file`` without
    added special tokens, truncation or padding. A null text counts as empty (0
    tokens). Each row of ``docs`` gives one row, also where rows or keys repeat.
    Counts are appended to ``cache_folder``, which a later call may reuse.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = hashlib.sha256(definition.encode()).hexdigest()
    whole = F.coalesce(F.col(text), F.lit(""))
    content = F.unhex(F.sha2(whole, 256))
    texts = docs.select(content.alias("content"), whole.alias("text"))
    known = _cached(spark, cache_folder, tokenizer)
    if not known.isEmpty():
        # Digests alone are compared with the cache, so texts that it knows are never shuffled.
        missing = Workspace(spark, "tokens").keep(texts.select("content").distinct().join(known, "content", "left_anti"), "missing")
        texts = texts.join(small_or_shuffled(missing), "content", "left_semi")
    (texts.groupBy("content").agg(F.first("text").alias("text"))
     .mapInArrow(_encoder(definition), "content binary, n_tokens bigint")
     .withColumn("tokenizer", F.lit(tokenizer))
     .write.mode("append").partitionBy("tokenizer").parquet(cache_folder))
    rows = docs.select(F.col(key), F.octet_length(whole).cast("long").alias("n_bytes"),
                       content.alias("content"))
    return (rows.join(_cached(spark, cache_folder, tokenizer), "content", "left")
            .select(key, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
