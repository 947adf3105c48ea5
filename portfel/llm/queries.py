"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfel.llm import (decontamination, language_id, mixing, near_duplicates, quality, simhash, token_alignment,
                         token_counts, toxicity, url_filter, vector_search)
from portfel.llm.common import first_bucket
from portfel.session import checkpoint_root
from portfel.sources.tables import read_table


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with a cache that belongs to this folder."""
    cache = f"{checkpoint_root(spark)}/token-counts-{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(spark, read_table(spark, folder, "documents"), tokenizer, cache)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.passage_report(*decontamination.find_passages(
        spark, docs, read_table(spark, folder, "benchmark"), ["doc_id"]))


def mixture_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mixture takes from every document."""
    return mixing.words_taken(spark, read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: (doc_id, held_out, score, predicted)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored, score = quality.score_quality(spark, docs, read_table(spark, folder, "labels"), ["doc_id"])
    return _with_verdict(scored, score, quality.GOOD_FROM)


def _with_verdict(scored: DataFrame, score: str, least: float) -> DataFrame:
    held_out = F.coalesce(first_bucket("doc_id") == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"),
                         (F.col(score) >= least).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document: (doc_id, held_out, lang_pred, score)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found, (name, score) = language_id.identify_languages(spark, docs, ["doc_id"])
    return found.select("doc_id", language_id.held_out_language().alias("held_out"),
                        F.col(name).alias("lang_pred"), F.col(score).alias("score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: (doc_id, held_out, score, predicted)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored, score = toxicity.score_toxicity(spark, docs, read_table(spark, folder, "labels"), ["doc_id"])
    return _with_verdict(scored, score, 0.5)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return url_filter.judge_pages(spark, read_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vector_search.nearest_vectors(spark, read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: (doc_id, n_shingles, component_id)."""
    return near_duplicates.near_duplicate_groups(spark, read_table(spark, folder, "documents")).drop("content", "is_first")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: (doc_id, fingerprint, component_id)."""
    groups = simhash.fingerprint_groups(spark, read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(spark, read_table(spark, folder, "documents"), *files)[0]
