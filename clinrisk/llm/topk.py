"""Exact top-k search by inner product, aggregating sorted lists without random access.

The dimensions are cut into slices, and each slice ranks all candidates by its part of the
score. The lists are read from the top, all to the same depth. A candidate's score lies
between what has been read of it plus the least, and plus the last value read, of every list
it has not shown up in. Reading stops when no outsider can reach the k-th best lower bound;
the scores of the few that are left are then worked out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LISTS = 4
SHARD_ROWS = 16_384
QUERY_BLOCK = 4_096
SCALE = 256


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Whole numbers floor(256 x); shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    size = np.asarray(vectors.value_lengths()).astype(np.int64)
    out = np.zeros((len(size), max(1, size.max(initial=0))))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = np.asarray(vectors.flatten()).astype(np.float64)
    return np.floor(SCALE * out)


def best_candidates(slices: list[np.ndarray], k: int) -> np.ndarray:
    """Candidates that may be among the k best by the sum of their values in all lists."""
    n = len(slices[0])
    least = [s.min() for s in slices]
    depth = max(4 * k, n // 64)
    while depth < n:
        last = [np.partition(s, n - depth)[n - depth] for s in slices]
        low, high = np.zeros(n), np.zeros(n)
        for values, bottom, end in zip(slices, least, last, strict=True):
            read = values >= end
            low += np.where(read, values, bottom)
            high += np.where(read, values, end)
        bar = np.partition(low, n - k)[n - k]
        left = np.flatnonzero(high >= bar)
        if sum(last) < bar and len(left) <= max(8 * k, n // 16):
            return left
        depth *= 2
    return np.arange(n)


def _search(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and rows.num_rows:
        asked, held = _matrix(queries["vector"]), _matrix(rows["vector"])
        width = max(asked.shape[1], held.shape[1])
        asked, held = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (asked, held))
        if width * np.abs(asked).max() * np.abs(held).max() >= 2**53:  # doubles would round
            asked, held = asked.astype(np.int64), held.astype(np.int64)
        query_ids, ids = np.asarray(queries["id"]), np.asarray(rows["id"])
        parts = np.array_split(np.arange(width), min(LISTS, width))
        for begin in range(0, len(asked), 64):
            block = asked[begin:begin + 64]
            scores = [held[:, p] @ block[:, p].T for p in parts]
            for i, query in enumerate(query_ids[begin:begin + 64]):
                left = best_candidates([np.ascontiguousarray(s[:, i]) for s in scores], min(k + 1, len(ids)))
                left = left[ids[left] != query]
                total = sum(s[left, i] for s in scores).astype(np.int64)
                best = np.lexsort((ids[left], -total))[:k]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += ids[left[best]].tolist()
                out["score"] += total[best].tolist()
    return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})


def top_k(vectors: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best other vectors for every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Components count as floor(256 x), and the score is the inner product; ties go to the
    smaller id. Both tables have the columns ``vec_id`` and ``vector``. Every query meets every
    shard of vectors once, in blocks of queries, and the shards' best are merged.

    Vectors that are null, or hold a null or a number that isn't finite, take no part, nor do
    rows without an id; shorter vectors count as if they ended in zeros. With fewer than ``k``
    other vectors all are returned.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)

    rows, asked = usable(vectors), usable(queries)
    shards, blocks = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, SHARD_ROWS), (asked, QUERY_BLOCK)))
    part = F.pmod(F.xxhash64("id"), F.lit(shards))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    rows = rows.withColumn("shard", part).withColumn("block", every(blocks))
    asked = asked.withColumn("block", block).withColumn("shard", every(shards))
    found = asked.groupBy("shard", "block").cogroup(rows.groupBy("shard", "block")).applyInArrow(
        lambda key, queries, rows: _search(queries, rows, k), "query_id long, vec_id long, score long")
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id")))  # k from each shard
    found = found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best")).select("query_id", F.posexplode("best").alias("rank", "best"))
    return found.select("query_id", (F.col("rank") + 1).alias("rank"), "best.vec_id", (-F.col("best.order")).alias("score"))
