"""Nearest vectors by inner product with a vantage-point tree per shard.

Vectors get one more component that brings all of a shard to the same length, so the largest
inner product is the smallest distance. Each shard is indexed by a vantage-point tree: a node
splits its vectors by their distance to one of them. The triangle inequality tells how near a
branch can come to a query; a branch is left out if that is beyond ``factor`` times the distance
of the worst result so far. Factor 1 is exact search; smaller factors leave out more.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.common import read_columns, saved

#: Components of all vectors of a shard, and of all queries that search it at once (64 MB). Few and large shards keep the
#: copies of queries few.
SHARD_COMPONENTS = 8_000_000
#: Smaller tables are still cut into so many shards, as long as each has vectors for a tree of several levels.
LEAST_SHARDS, LEAST_VECTORS = 8, 1024
LEAF_VECTORS = 256
NEIGHBOURS = 20
#: Every 20th vector is searched for.
QUERY_STEP = 20
FACTOR = 1.0


class VantageTree:
    """Index of ``vectors``; ``ids`` break ties."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        lengths = (self.vectors ** 2).sum(1)
        self.reach = lengths.max()
        self.points = np.hstack([self.vectors, np.sqrt(np.maximum(self.reach - lengths, 0))[:, None]])
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray):
        """A leaf's rows, or a vantage point and its two branches with the range of their distances."""
        if len(rows) <= LEAF_VECTORS:
            return rows
        centre = self.points[rows[0]]
        far = self.points[rows[np.argmax(((self.points[rows] - centre) ** 2).sum(1))]]
        away = np.sqrt(((self.points[rows] - far) ** 2).sum(1))
        halves = np.array_split(np.argsort(away, kind="stable"), 2)  # equal distances may fall on both sides
        return far, [(away[h].min(), away[h].max(), self._node(np.sort(rows[h]))) for h in halves]

    def search(self, names: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of the ``k`` best vectors of each query, best first, but for the
        vector with the query's own name. Missing ones have the row -1."""
        best = np.full((len(queries), k), -np.inf)
        rows = np.full((len(queries), k), -1)
        lengths = (queries ** 2).sum(1)

        def leaf(members, active):
            score = np.round(queries[active] @ self.vectors[members].T, 12)
            score[self.ids[members] == names[active, None]] = -np.inf
            least = best[active, -1]
            if len(members) > k:
                least = np.maximum(least, np.partition(score, len(members) - k, axis=1)[:, len(members) - k])
            hit, column = np.nonzero((score >= least[:, None]) & (score > -np.inf))
            if not len(hit):
                return
            changed = np.unique(hit)
            old = active[changed]
            who = np.concatenate([np.repeat(changed, k), hit])
            value = np.concatenate([best[old].ravel(), score[hit, column]])
            row = np.concatenate([rows[old].ravel(), members[column]])
            order = np.lexsort((row, -value, who))  # rows are in the order of ids
            place = np.arange(len(who)) - np.searchsorted(who[order], who[order])
            order = order[place < k]
            best[old], rows[old] = value[order].reshape(-1, k), row[order].reshape(-1, k)

        def visit(node, active):
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                return leaf(node, active)
            far, branches = node
            to_far = np.sqrt(np.maximum(self.reach + lengths[active] - 2 * queries[active] @ far[:-1], 0))
            gaps = [np.maximum(np.maximum(low - to_far, to_far - high), 0) for low, high, _ in branches]
            nearer = gaps[0] <= gaps[1]
            for first in (True, False):  # the nearer branch first, so that the farther one can be left out
                for side in (0, 1):
                    chosen = (nearer == (side == 0)) == first
                    worst = np.sqrt(np.maximum(self.reach + lengths[active] - 2 * best[active, -1], 0))
                    visit(branches[side][2], active[chosen & (gaps[side] <= factor * worst + 1e-9)])

        visit(self.root, np.arange(len(queries)))
        return rows, best


def shard_count(vectors: int, width: int) -> int:
    """Shards for so many vectors of ``width`` components."""
    return max(1, math.ceil(vectors * width / SHARD_COMPONENTS), min(LEAST_SHARDS, vectors // LEAST_VECTORS))


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, factor: float = FACTOR) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of largest inner product with each query.

    ``vectors`` has a ``vec_id`` and an ``embedding``; ``is_query`` tells which of them are searched
    for, each among all others. Equal scores are ranked by the smaller id. Vectors that are null,
    zero or hold a null or non-finite component take no part; only vectors of equal length are
    compared; repeated rows count once; other columns are ignored. Every query meets every shard
    in blocks of fixed size, and a shard passes on ``k`` rows for each.
    """
    rows = saved(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
                 .where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).dropDuplicates(["vec_id"]))
    count = rows.agg(F.count("*").alias("all"), F.coalesce(F.sum(F.col("asks").cast("int")), F.lit(0)).alias("asked"),
                     F.max(F.size("vector")).alias("width")).first()
    shards, blocks = shard_count(count["all"], count["width"] or 1), math.ceil(max(count["asked"], 1) * (count["width"] or 1) / SHARD_COMPONENTS)
    size = F.size("vector").alias("size")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    held = rows.select("vec_id", "vector", size, place(shards, 1).alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asks"))
    asked = rows.where("asks").select("vec_id", "vector", size, every(shards).alias("shard"), place(blocks, 2).alias("block"), F.lit(True).alias("asks"))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell["asks"].to_numpy(dtype=bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        ids, data = cell["vec_id"].to_numpy(), np.stack(cell["vector"].to_numpy())
        tree = VantageTree(ids[~asks], data[~asks])
        names, queries = ids[asks], data[asks]
        found, _ = tree.search(names, queries, k, factor)
        query, column = np.nonzero(found >= 0)
        row = found[query, column]
        # summed in the same order for every pair, so equal vectors have equal scores
        return pd.DataFrame({"query_id": names[query], "vec_id": tree.ids[row],
                             "score": (queries[query] * tree.vectors[row]).sum(1)})

    best = (held.unionByName(asked).groupBy("size", "shard", "block")
            .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings of every 20th one."""
    return nearest_vectors(read_columns(spark, base_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % QUERY_STEP == 0)
