"""Nearest vectors by vantage-point trees, one per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.llm.common import shards_for
from panelmart.session import stash


class VantagePointTree:
    """Splits vectors by their distance to a vantage point, again and again, down to leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 256, seed: int = 3):
        self.ids, self.vectors, self.leaf = ids, vectors, leaf
        self.squares = (vectors ** 2).sum(1)
        self.rng = np.random.default_rng(seed)
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        point = rows[self.rng.integers(len(rows))]
        distance = _distances(self.vectors[point][None], self.vectors[rows])[0]
        radius = float(np.median(distance))
        near = distance <= radius
        if near.all():  # copies of one vector, or half of them: nothing to tell apart
            near = distance < radius
            if not near.any():
                return rows
            radius = float(distance[near].max())
        return point, radius, self._build(rows[near]), self._build(rows[~near])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest to each query but its ``own`` id; -1 and infinity where there are fewer.

        The side of a vantage point that a query is not on is skipped if, by the triangle
        inequality, nothing there can be nearer than ``factor`` times the k-th distance so far.
        Factor 1 finds exactly the nearest; a smaller one skips more and may miss some.
        """
        found = np.full((len(queries), k), np.inf), np.full((len(queries), k), -1, np.int64)
        if len(self.ids) and len(queries):
            self._visit(self.root, np.arange(len(queries)), queries, own, found, factor)
        return found[1], found[0]

    def _visit(self, node, asking, queries, own, found, factor):
        if not len(asking):
            return
        if isinstance(node, np.ndarray):
            for start in range(0, len(node), 4096):  # a leaf of copies can be large
                for first in range(0, len(asking), 2048):
                    self._offer(node[start:start + 4096], asking[first:first + 2048], queries, own, found)
            return
        point, radius, inner, outer = node
        distance = _distances(queries[asking], self.vectors[point][None])[:, 0]
        inside = distance <= radius
        for first, second, here in ((inner, outer, inside), (outer, inner, ~inside)):
            self._visit(first, asking[here], queries, own, found, factor)
            gap = np.abs(distance[here] - radius)
            # Ties at the k-th distance go to smaller ids, so an equal distance is still looked at.
            reach = found[0][asking[here], -1] * factor * (1 + 1e-12) + 1e-12
            self._visit(second, asking[here][gap <= reach], queries, own, found, factor)

    def _offer(self, rows, asking, queries, own, found):
        """Takes vectors of a leaf into the results of those queries that they are near enough to.

        A matrix product rules out most pairs, with a margin far above its rounding errors; the others are measured exactly.
        """
        asked, vectors = queries[asking], self.vectors[rows]
        sizes = (asked ** 2).sum(1)[:, None] + self.squares[rows]
        too_far = sizes * (1 - 1e-9) - 2 * (asked @ vectors.T) > found[0][asking, -1:] ** 2
        i, j = np.nonzero(~too_far & (self.ids[rows] != own[asking][:, None]))  # sizes beyond a double's range stay in
        if not len(i):
            return
        hit, line = np.unique(i, return_inverse=True)
        distance = np.full((len(hit), len(rows)), np.inf)
        step = max(1, (1 << 22) // vectors.shape[1])
        for start in range(0, len(i), step):
            part = slice(start, start + step)
            distance[line[part], j[part]] = np.sqrt(((asked[i[part]] - vectors[j[part]]) ** 2).sum(1))
        ids = np.where(np.isinf(distance), -1, self.ids[rows])
        all_distances = np.concatenate([found[0][asking[hit]], distance], 1)
        all_ids = np.concatenate([found[1][asking[hit]], ids], 1)
        best = np.lexsort((all_ids, all_distances))[:, :found[0].shape[1]]
        found[0][asking[hit]] = np.take_along_axis(all_distances, best, 1)
        found[1][asking[hit]] = np.take_along_axis(all_ids, best, 1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from differences rather than products, so equal vectors are at 0."""
    out = np.empty((len(a), len(b)))
    for i in range(0, len(a), 64):
        out[i:i + 64] = np.sqrt(((a[i:i + 64, None].astype(np.float64) - b[None]) ** 2).sum(-1))
    return out


def usable(vector: str):
    """Whether a vector takes part: not null, not all zeros, and every component finite."""
    v = F.col(vector)
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query, k: int = 10, factor: float = 1.0, vec_id: str = "vec_id", vector: str = "embedding",
            per_shard: int = 20_000, per_block: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors to each row for which ``is_query`` holds, itself excepted.

    Rows are dealt by hash into shards of about ``per_shard``, each indexed by one tree. Every
    block of queries visits every shard; a shard returns ``k`` candidates per query, and the best of
    those are kept. Columns: query_id, rank (from 1), vec_id, score (the distance). Vectors that
    :func:`usable` refuses take no part; with fewer candidates than ``k`` all are returned; ties go to the
    smaller id, a null id last. Vectors of different lengths never meet. Ids may repeat: each row is a
    candidate, and a query, by itself.
    """
    rows = stash(vectors.where(usable(vector)).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row")), "vectors")
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = shards_for(total, per_shard), shards_for(asking, per_block)
    deal = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n)).cast("int")
    indexed = rows.select(F.size("v").alias("dims"), deal(shards, 1).alias("shard"), "id", "row", "v")
    # Named anew, or Spark takes these columns for those of the indexed side and may leave them out.
    own = [F.col(c).alias(c) for c in ("id", "row", "v")]
    queries = rows.where("asks").select(F.size("v").alias("dims"), deal(blocks, 2).alias("block"), *own)
    # A pair of shard and block is one task's work, so both sides are repeated for the other's parts.
    left = indexed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("v").combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.float64())], names=names)
        # In the tree a vector is its place in the order of ids, which settles ties and also holds null and repeated ids.
        shard = shard.sort_by("id")
        rows, asking_rows = shard.column("row").to_numpy(), block.column("row").to_numpy()
        order = np.argsort(rows)
        at = np.minimum(np.searchsorted(rows[order], asking_rows), len(rows) - 1)
        own = np.where(rows[order[at]] == asking_rows, order[at], -2)
        places, distances = VantagePointTree(np.arange(len(rows)), matrix(shard)).search(matrix(block), own, k, factor)
        asked, nth = np.nonzero(np.isfinite(distances))
        return pa.table([block.column("row").take(asked), block.column("id").take(asked), shard.column("id").take(places[asked, nth]),
                         pa.array(distances[asked, nth])], names=names)

    names, keys = ["row", "query_id", "vec_id", "score"], ["dims", "shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "row long, query_id long, vec_id long, score double")
    order = Window.partitionBy("row").orderBy("score", F.col("vec_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
