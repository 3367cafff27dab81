"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors.

Components become whole numbers, floor(scale * x). A shard's tree halves its distinct vectors at
the median of their widest dimension and keeps the tight bounding box of every node. A query
visits nodes best first: the largest inner product that any point of a node's box could have is
its bound, and the search ends when no bound reaches the k-th score found so far. Each query
first searches its own shard; the k-th score from there goes with it to all others.

Equal vectors are one point of the tree with its smallest ids, so a vector that a third of the
rows share costs no more than any other. Queries meet shards in blocks of bounded size.

Defined cases: vectors that are null, empty, or hold null or non-finite components take no part.
Only vectors of equal length are compared. Equal scores rank by vec_id. Rows that repeat a
vec_id are rows of their own, but no query finds its own id. Scores beyond 64 bits count as the
largest or smallest that fits.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from effortlens.llm.staging import staged

LEAF = 128
SHARD_ROWS, BLOCK_ROWS = 25_000, 25_000

_LONG = 2**63 - 1


def _exact(rows: np.ndarray) -> np.ndarray:
    """Whole numbers whose inner products are exact: doubles if they suffice, else Python integers."""
    top = float(np.abs(rows).max(initial=0))
    if rows.shape[1] * top * top < 2**52:
        return rows
    return np.array([[int(x) for x in row] for row in rows], object)


class KdTree:
    def __init__(self, points: np.ndarray, ids: np.ndarray, k: int):
        """``points`` are whole numbers, one row each; of equal rows the k + 1 smallest ``ids`` count."""
        order = np.lexsort((ids, *points.T[::-1]))
        points, ids = points[order], ids[order]
        new = np.append(True, (points[1:] != points[:-1]).any(axis=1))
        first = np.flatnonzero(new)
        self.ids = [ids[a : min(b, a + k + 1)] for a, b in zip(first, np.append(first[1:], len(ids)))]
        self.points = points[first]
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.members: list[np.ndarray] = []
        open_nodes = [self._node(np.arange(len(first)))]
        while open_nodes:
            node = open_nodes.pop()
            members = self.members[node]
            if len(members) > LEAF:
                widest = int(np.argmax(self.high[node] - self.low[node]))
                half = np.argpartition(self.points[members, widest], len(members) // 2)
                parts = members[half[: len(members) // 2]], members[half[len(members) // 2 :]]
                self.children[node] = self._node(parts[0]), self._node(parts[1])
                open_nodes += self.children[node]
        self.low_box, self.high_box = np.array(self.low), np.array(self.high)

    def _node(self, members: np.ndarray) -> int:
        rows = self.points[members]
        self.low.append(rows.min(axis=0))
        self.high.append(rows.max(axis=0))
        self.members.append(members)
        self.children.append(None)
        return len(self.members) - 1

    def search(self, queries: np.ndarray, own_ids: np.ndarray, floors: list[int | None], k: int) -> Iterator[list[tuple[int, int]]]:
        """Per query, up to k (score, id), best first, of scores no less than its floor."""
        positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
        bounds = positive @ self.high_box.T + negative @ self.low_box.T
        for query, own, floor, bound in zip(queries, own_ids.tolist(), floors, bounds):
            best: list[tuple[int, int]] = []  # (-score, id), ascending
            waiting = [(-bound[0], 0)]
            while waiting:
                reach, node = heapq.heappop(waiting)
                if floor is not None and -reach < floor:
                    break
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(waiting, (-bound[child], child))
                    continue
                members = self.members[node]
                scores = self.points[members] @ query
                near = np.arange(len(members)) if floor is None else np.flatnonzero(scores >= floor)
                found = [(-max(-_LONG, min(_LONG, int(scores[i]))), int(other)) for i in near for other in self.ids[members[i]] if other != own]
                best = sorted(best + found)[:k]
                if len(best) == k:
                    floor = -best[-1][0]
            yield [(-score, other) for score, other in best]


def _numbers(count: int) -> Column:
    """One row for each number from 0 to ``count`` - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k highest scores of each vector for which ``queries`` holds: query_id, rank, vec_id, score."""
    usable = "embedding is not null and size(embedding) > 0 and vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('Infinity') and not isnan(x))"
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"), F.coalesce(queries, F.lit(False)).alias("is_query"), "embedding"
    ).filter(usable)
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    count = vectors.count()
    shards = max(parallel, math.ceil(count / SHARD_ROWS))
    rows = rows.select("vec_id", "vector", "is_query", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.size("vector").alias("width"))
    asked = rows.filter("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("shard").alias("home"), "width").distinct()
    blocks = max(1, math.ceil(asked.count() / BLOCK_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)))
    # Each block of queries meets each shard; both sides of a meeting are bounded.
    shard_rows = rows.select("vec_id", "vector", "shard", "width", _numbers(blocks).alias("block"))

    def search(queries_table: pa.Table, shard: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(queries_table) and len(shard):
            matrix = lambda table, name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
            both = _exact(np.vstack([matrix(shard, "vector"), matrix(queries_table, "query")]))
            tree = KdTree(both[: len(shard)], shard.column("vec_id").to_numpy(), k)
            ids = queries_table.column("query_id").to_numpy()
            for query, best in zip(ids.tolist(), tree.search(both[len(shard) :], ids, queries_table.column("floor").to_pylist(), k)):
                found += [(query, other, score) for score, other in best]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in zip(*found) or [()] * 3)))) if found else pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})

    def meet(some: DataFrame) -> DataFrame:
        keys = ["shard", "block", "width"]
        # Renaming gives the columns an identity apart from those of the shards' rows.
        return some.toDF(*some.columns).groupBy(*keys).cogroup(shard_rows.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")

    at_home = staged(meet(asked.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("long"))), "own-shard-scores")
    floors = at_home.groupBy(F.col("query_id").alias("known")).agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    away = asked.join(floors, F.col("query_id") == F.col("known"), "left").withColumn("shard", _numbers(shards))
    found = at_home.union(meet(away.filter("shard <> home")))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
