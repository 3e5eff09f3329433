"""Nearest neighbours: vantage-point trees over shards of the vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorylens.session import materialize

_LEAF = 32


class VantageTree:
    """Euclidean neighbours of many queries at once.

    Every node keeps one vector and the median distance of the others to it.  A
    side is skipped if the triangle inequality, its bound stretched by
    ``factor``, leaves no room for anything nearer than what a query has.  With
    factor 1 nothing is missed; larger factors skip more.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, factor: float = 1.0):
        self.vectors, self.ids, self.factor = vectors, ids, factor
        self.root = self._build(np.argsort(ids, kind="stable"))

    def _build(self, rows: np.ndarray):
        if len(rows) <= _LEAF:
            return rows
        top, rest = rows[0], rows[1:]
        away = distances(self.vectors[top][None], self.vectors[rest])[0]
        radius = float(np.median(away))
        inside = away <= radius
        if inside.all():  # too many equal distances to tell sides apart
            return rows
        return top, radius, self._build(rest[inside]), self._build(rest[~inside])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors, ties by id, leaving out those whose id is ``own``."""
        n = len(queries)
        self.best = np.full((n, k), np.inf)
        self.found = np.full((n, k), np.iinfo(np.int64).max)
        self.queries, self.own = queries, own
        self._visit(self.root, np.arange(n))
        return self.found, self.best

    def _offer(self, at: np.ndarray, rows: np.ndarray, away: np.ndarray) -> None:
        ids = np.broadcast_to(self.ids[rows], away.shape)
        away = np.where(ids == self.own[at][:, None], np.inf, away)
        ids = np.where(np.isinf(away), np.iinfo(np.int64).max, ids)
        away, ids = np.hstack((self.best[at], away)), np.hstack((self.found[at], ids))
        order = np.lexsort((ids, away), axis=1)[:, : self.best.shape[1]]
        self.best[at], self.found[at] = np.take_along_axis(away, order, 1), np.take_along_axis(ids, order, 1)

    def _visit(self, node, at: np.ndarray) -> None:
        if not len(at):
            return
        if isinstance(node, np.ndarray):
            for start in range(0, len(node), 256):
                rows = node[start:start + 256]
                self._offer(at, rows, distances(self.queries[at], self.vectors[rows]))
            return
        top, radius, inner, outer = node
        away = distances(self.queries[at], self.vectors[top][None])
        self._offer(at, np.array([top]), away)
        gap = away[:, 0] - radius
        near = gap <= 0
        self._visit(inner, at[near])
        self._visit(outer, at[~near])
        # The other side of each query, unless its sphere cannot reach across; the margin covers rounding.
        reach = np.abs(gap) * self.factor <= self.best[at, -1] * (1 + 1e-12) + 1e-12
        self._visit(outer, at[near & reach])
        self._visit(inner, at[~near & reach])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and ``b``, from the differences themselves."""
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))


def nearest(vectors: DataFrame, every: int = 100, k: int = 10, factor: float = 1.0, shard_rows: int = 8192,
            query_rows: int = 1024) -> DataFrame:
    """The ``k`` nearest vectors of each vector whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance.
    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows without ``vec_id``; vectors are compared with those of the
    same length; rows that repeat id and vector count once; other columns are
    ignored.  A table without vectors gives no rows.

    Vectors are dealt into shards of about ``shard_rows``, queries into blocks
    of about ``query_rows``, and every block meets every shard in its own task.
    """
    e = F.col("embedding").cast("array<double>")
    usable = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    rows = materialize(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), e.alias("embedding")).filter(
            F.col("vec_id").isNotNull() & usable).distinct().withColumn("width", F.size("embedding")), "vectors")
    queries = rows.filter(F.col("vec_id") % every == 0)
    shards, blocks = -(-rows.count() // shard_rows) or 1, -(-queries.count() // query_rows) or 1
    every_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shard_of, block_of = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    data = rows.withColumn("shard", shard_of.cast("int")).withColumn("block", every_of(blocks))
    asked = queries.withColumn("block", block_of.cast("int")).withColumn("shard", every_of(shards))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = VantageTree(np.stack(left["embedding"]), left["vec_id"].to_numpy(), factor)
        ids, away = tree.search(np.stack(right["embedding"]), right["vec_id"].to_numpy(), k)
        hit = np.isfinite(away)
        return pd.DataFrame({"query_id": np.repeat(right["vec_id"].to_numpy(), hit.sum(axis=1)), "vec_id": ids[hit],
                             "score": away[hit]})

    keys = ["width", "shard", "block"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
