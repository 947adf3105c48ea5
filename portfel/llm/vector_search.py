"""Nearest vectors by inner product, over pruned proximity graphs, one for each shard.

A shard's graph starts at random. Every vector searches it greedily from a central
vector; what the search meets are its possible neighbours, and pruning keeps one only
if no kept neighbour is clearly closer to it, so that edges point in many directions.
Queries walk each shard's graph with a beam, and the shards' best are merged.

For the graph, inner products become distances by one more dimension, which brings all
stored vectors to the same length. Queries rank by the inner product itself: the order is
the same, but the square of a very long vector's length would drown the differences.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from portfel.llm.common import Workspace

# Every query searches every shard, so a large table has few large shards; a small one has up to ``SHARDS``, which share the work.
SHARD_ROWS, LEAST_ROWS, SHARDS = 50_000, 4000, 24
QUERY_ROWS = 50_000
DEGREE = 32
BEAM = 64
QUERY_BEAM = 128
# A search opens this many points at each step.
OPENED = 4
# Above 1, a neighbour must be this many times closer to a kept one to be left out.
RELAXED = 1.2
PASSES = (1.0, RELAXED)
CHUNK = 1000
# Partitions for each group of rows. The groups are small but take long, so they must not be put together by size.
SPREAD = 3


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int,
                by_product: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Positions and squared distances of the ``beam`` best points met, nearest first (-1: none).

    With ``by_product``, the negative inner product stands for the distance.
    All queries step together: each opens its ``OPENED`` nearest points that aren't open yet.
    """
    ids = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, np.float32)
    # Distances of the points in the beam that aren't open yet; the others are infinitely far.
    closed = far.copy()
    met = np.zeros((len(queries), len(points)), bool)
    ids[:, 0], met[:, start] = start, True
    far[:, 0] = -(queries * points[start]).sum(1) if by_product else ((queries - points[start]) ** 2).sum(1)
    closed[:, 0] = far[:, 0]
    live = np.arange(len(queries))
    while len(live):
        best = np.argpartition(closed[live], OPENED, axis=1)[:, :OPENED]
        near = np.where(np.isfinite(closed[live[:, None], best])[..., None], edges[ids[live[:, None], best]], -1).reshape(len(live), -1)
        closed[live[:, None], best] = np.inf
        # Only points that the query meets for the first time are measured.
        row, column = np.nonzero((near >= 0) & ~met[live[:, None], near])
        _, once = np.unique(row * len(points) + near[row, column], return_index=True)
        row, column = row[once], column[once]
        fresh, query = near[row, column], live[row]
        met[query, fresh] = True
        if by_product:
            new = -np.einsum("nd,nd->n", points[fresh], queries[query])
        else:
            new = np.einsum("nd,nd->n", d := points[fresh] - queries[query], d)
        away = np.full(near.shape, np.inf, np.float32)
        away[row, column] = new
        all_far = np.hstack([far[live], away])
        kept = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        take = lambda old, more: np.take_along_axis(np.hstack([old, more]), kept, 1)
        ids[live], closed[live], far[live] = take(ids[live], near), take(closed[live], away), take(far[live], away)
        live = live[np.isfinite(closed[live]).any(1)]
    ids[np.isinf(far)] = -1
    order = np.lexsort((ids, far), axis=1)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)


def _once(own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Each row of ``near`` without repeats and without the row's ``own`` point, filled up with -1 at the end."""
    near = -np.sort(-near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == own[:, None]] = -1
    return -np.sort(-near, axis=1)


def prune(points: np.ndarray, own: np.ndarray, near: np.ndarray, relaxed: float, degree: int) -> np.ndarray:
    """For each point of ``own`` up to ``degree`` of its row of ``near``, closest first, that lie in different directions."""
    near = _once(own, near)
    places = points[near] - points[own][:, None]
    away = np.where(near >= 0, np.einsum("nmd,nmd->nm", places, places), np.inf)
    between = np.matmul(places, places.transpose(0, 2, 1))
    square = np.einsum("nmm->nm", between).copy()
    rows, left, kept = np.arange(len(own)), away.copy(), np.full((len(own), degree), -1)
    for i in range(degree):
        best = left.argmin(1)
        found = np.isfinite(left[rows, best])
        if not found.any():
            break
        kept[found, i] = near[rows, best][found]
        apart = square + square[rows, best][:, None] - 2 * between[rows, best]
        left[relaxed * relaxed * apart <= away] = np.inf
        left[rows, best] = np.inf
    return kept


def _link_back(points: np.ndarray, edges: np.ndarray, own: np.ndarray, kept: np.ndarray, relaxed: float, degree: int) -> None:
    """Add the edges from ``kept`` neighbours back to ``own``; rows that overflow are pruned to ``degree``."""
    sources, targets = np.repeat(own, kept.shape[1])[kept.ravel() >= 0], kept[kept >= 0]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    place = np.arange(len(targets)) - np.searchsorted(targets, targets)
    # A point that many others chose gets them a few at a time.
    for low in range(0, int(place.max(initial=-1)) + 1, degree):
        part = (place >= low) & (place < low + degree)
        at, row = np.unique(targets[part], return_inverse=True)
        more = np.full((len(at), degree), -1)
        more[row, place[part] - low] = sources[part]
        both = _once(at, np.hstack([edges[at], more]))
        full = both[:, edges.shape[1]] >= 0 if both.shape[1] > edges.shape[1] else np.zeros(len(at), bool)
        edges[at[~full]] = both[~full, :edges.shape[1]]
        for some in np.array_split(np.flatnonzero(full), math.ceil(full.sum() / CHUNK) or 1):
            edges[at[some]] = -1
            edges[at[some], :degree] = prune(points, at[some], both[some], relaxed, degree)


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, int]:
    """Neighbours of every point (-1 fills up a row), and the point to start from."""
    n = len(points)
    start = int(np.argmin(((points - points.mean(0)) ** 2).sum(1)))
    # Rows have room for more than ``degree`` while the graph grows, so that few additions need pruning.
    edges = np.full((n, degree + degree // 2), -1)
    if n > 1:
        first = min(degree, 16)
        edges[:, :first] = _once(np.arange(n), np.random.default_rng(3).integers(0, n, (n, first)))
    for relaxed in PASSES if n > 1 else ():
        for low in range(0, n, CHUNK):
            own = np.arange(low, min(n, low + CHUNK))
            met, _ = beam_search(points, edges, start, points[own], beam)
            kept = prune(points, own, np.hstack([met, edges[own]]), relaxed, degree)
            edges[own] = -1
            edges[own, :degree] = kept
            _link_back(points, edges, own, kept, relaxed, degree)
    for low in range(0, n, CHUNK):
        own = np.arange(low, min(n, low + CHUNK))
        over = own[(edges[own] >= 0).sum(1) > degree]
        kept = prune(points, over, edges[over], PASSES[-1], degree)
        edges[over] = -1
        edges[over, :degree] = kept
    return edges[:, :degree], start


def shard_count(rows: int) -> int:
    """Into how many graphs so many vectors go."""
    return max(math.ceil(rows / SHARD_ROWS), min(math.ceil(rows / LEAST_ROWS), SHARDS), 1)


def _index_shard(longest: float):
    """A function from a shard's vectors to the same rows with neighbours, the start first."""

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first_id", ignore_index=True)
        vectors = np.stack(rows["embedding"]).astype(np.float64)
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        edges, start = build_graph(np.column_stack([vectors, rest]).astype(np.float32))
        return rows.assign(place=np.arange(len(rows)), neighbours=list(edges.astype(np.int32)), start=start)

    return index


def _search_shard(k: int):
    """A function from a shard's index and a block of queries to each query's ``k`` best rows there."""

    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.array([], int), "vec_id": np.array([], int), "score": np.array([], float)})]
        if len(index) and len(queries):
            index = index.sort_values("place", ignore_index=True)
            vectors = np.stack(index["embedding"]).astype(np.float64)
            points = vectors.astype(np.float32)
            edges, asked = np.stack(index["neighbours"]), np.stack(queries["embedding"]).astype(np.float64)
            copies, ids = index["ids"].map(len).to_numpy(), np.concatenate(index["ids"])
            first, query_ids = np.cumsum(copies) - copies, queries["vec_id"].to_numpy()
            for low in range(0, len(asked), CHUNK):
                part = asked[low:low + CHUNK]
                met, _ = beam_search(points, edges, int(index["start"][0]), part.astype(np.float32), QUERY_BEAM, by_product=True)
                row, column = np.nonzero(met >= 0)
                near = met[row, column]
                scores = (vectors[near] * part[row]).sum(1)
                # One line for each row that has the vector.
                each = np.repeat(np.arange(len(near)), copies[near])
                copy = np.arange(len(each)) - np.repeat(np.cumsum(copies[near]) - copies[near], copies[near])
                query, vec_id, score = low + row[each], ids[first[near[each]] + copy], scores[each]
                other = np.flatnonzero(vec_id != query_ids[query])
                other = other[np.lexsort((vec_id[other], -score[other], query[other]))]
                rank = np.arange(len(other)) - np.searchsorted(query[other], query[other])
                best = other[rank < k]
                found.append(pd.DataFrame({"query_id": query_ids[query[best]], "vec_id": vec_id[best], "score": score[best]}))
        return pd.concat(found)

    return search


def nearest_vectors(spark: SparkSession, rows: DataFrame, is_query: F.Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` other rows with the largest inner product.

    Needs vec_id and embedding, an array of numbers. Vectors of another length than most have take no part. Ties go to the smaller vec_id. Rows whose vector is
    null, empty, zero or holds null or non-finite numbers take no part, nor do rows without vec_id.
    Equal vectors are one point of the graph, with the ids that can be among ``k`` answers.
    """
    work = Workspace(spark, "vectors")
    vector = F.col("embedding")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    good = F.forall(vector, number) & F.exists(vector, lambda x: x != 0)
    valid = rows.select("vec_id", vector.cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & good).distinct()
    lengths = valid.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    valid = valid.where(F.size("embedding") == (lengths["size"] if lengths else 0))
    square = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x)
    same = W.partitionBy("embedding").orderBy("vec_id")
    points = work.keep(valid.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
                       .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                       .withColumn("first_id", F.col("ids")[0]), "points")
    count, longest = points.agg(F.count("*"), F.sqrt(F.max(square))).first()
    shards = shard_count(count)
    index = work.keep(points.withColumn("shard", F.pmod(F.xxhash64("first_id"), F.lit(shards)))
                      .repartition(SPREAD * shards, "shard").groupBy("shard").applyInPandas(_index_shard(longest or 0.0), "embedding array<double>, ids array<bigint>, "
                                                      "first_id bigint, shard bigint, place int, neighbours array<int>, start int"), "index")
    asked = work.keep(valid.where(is_query), "queries")
    blocks = math.ceil(asked.count() / QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    spread = lambda df: df.repartition(SPREAD * shards * blocks, "shard", "block").groupBy("shard", "block")
    found = (spread(index.withColumn("block", every(blocks)))
             .cogroup(spread(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("shard", every(shards))))
             .applyInPandas(_search_shard(k), "query_id bigint, vec_id bigint, score double"))
    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
