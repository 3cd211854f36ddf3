"""Nearest neighbours by Euclidean distance, with one vantage-point tree per shard of the vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repostlens.sources.tables import read_table

# Vectors per tree, and queries that search one tree together. Both bound the memory of a task.
SHARD_ROWS = 50_000
QUERY_ROWS = 20_000
LEAF_ROWS = 512


def usable(vector: str | Column) -> Column:
    """True for vectors that have a direction: not null, not all zero, every component finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Arrow lists of numbers as a double matrix; shorter vectors are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(column), lengths.max(initial=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = flat
    return rows


class VantageTree:
    """Vectors split again and again by their distance to a vantage point.

    A search skips the far side of a split if the triangle inequality says that
    nothing there can be near enough. ``relax`` below 1 skips more eagerly and may
    miss neighbours; 1 finds all of them.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]  # one vector per id
        self.vectors, self.ids = vectors[order], ids[order]
        self.root = self._build(np.arange(len(self.ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        point = self.vectors[rows[len(rows) // 2]]
        distance = np.linalg.norm(self.vectors[rows] - point, axis=1)
        radius = np.median(distance)
        inside = distance <= radius
        if inside.all():  # at least half of the vectors are equally far: split by position
            return rows
        return point, radius, self._build(rows[inside]), self._build(rows[~inside])

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int, relax: float = 1.0):
        """The ``k`` nearest other vectors of each query: two lists of arrays, distances and ids."""
        best = [(np.empty(0), np.empty(0, np.int64)) for _ in query_ids]
        reach = np.full(len(query_ids), np.inf)

        def visit(node, wanted: np.ndarray) -> None:
            if not len(wanted):
                return
            if isinstance(node, tuple):
                point, radius, inner, outer = node
                distance = np.linalg.norm(queries[wanted] - point, axis=1)
                near = distance <= radius
                visit(inner, wanted[near])
                visit(outer, wanted[~near])
                # A little slack keeps ties that rounding would put beyond reach.
                gap = np.abs(distance - radius) <= relax * reach[wanted] * (1 + 1e-9) + 1e-12
                visit(outer, wanted[near & gap])
                visit(inner, wanted[~near & gap])
                return
            for start in range(0, len(node), LEAF_ROWS):
                self._scan(node[start:start + LEAF_ROWS], wanted, queries, query_ids, k, best, reach)

        visit(self.root, np.arange(len(query_ids)))
        return [b[0] for b in best], [b[1] for b in best]

    def _scan(self, rows, wanted, queries, query_ids, k, best, reach) -> None:
        points, ids = self.vectors[rows], self.ids[rows]
        asked = queries[wanted]
        lengths = (asked**2).sum(1)[:, None] + (points**2).sum(1)
        # The product form is fast but rounds; it only selects what is then measured exactly.
        rough = lengths - 2 * asked @ points.T
        limit = reach[wanted, None] ** 2 + 1e-9 * lengths
        close = (rough <= limit) & (ids != query_ids[wanted, None])
        for row in np.flatnonzero(close.any(axis=1)):
            q, found = wanted[row], np.flatnonzero(close[row])
            distance = np.sqrt(((queries[q] - points[found]) ** 2).sum(axis=1))
            distance = np.concatenate([best[q][0], distance])
            nearest_ids = np.concatenate([best[q][1], ids[found]])
            first = np.lexsort((nearest_ids, distance))[:k]
            best[q] = distance[first], nearest_ids[first]
            if len(first) == k:
                reach[q] = best[q][0][-1]


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, relax: float = 1.0) -> DataFrame:
    """The ``k`` nearest ``vectors`` of every query, itself (by id) left out.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id. With fewer candidates than ``k`` all
    are returned. Vectors that are null, zero or hold null or non-finite components
    take no part, nor do rows without id; shorter vectors count as filled up with
    zeros; of rows with one id, one counts. Empty tables give no rows.

    Vectors are dealt over shards by hash, queries over blocks; each task builds the
    tree of one shard and searches it for one block, and returns at most ``k`` rows
    per query.
    """
    def valid(table: DataFrame) -> DataFrame:
        return table.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
            "vec_id", "embedding", F.xxhash64("vec_id").alias("_hash"))

    queries, vectors = valid(queries), valid(vectors)
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // QUERY_ROWS) or 1

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod("_hash", F.lit(n)).cast("int")

    base = vectors.select("vec_id", "embedding", dealt(shards).alias("shard"), everywhere(blocks).alias("block"))
    asked = queries.select("vec_id", "embedding", dealt(blocks).alias("block"), everywhere(shards).alias("shard"))

    def search(base: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        ids, first = np.unique(asked["vec_id"].to_numpy(), return_index=True)
        if len(ids) and base.num_rows:
            points, wanted = matrix(base["embedding"]), matrix(asked["embedding"])[first]
            width = max(points.shape[1], wanted.shape[1])
            points, wanted = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (points, wanted))
            found = list(zip(*VantageTree(points, base["vec_id"].to_numpy()).search(wanted, ids, k, relax)))
        return pa.table({
            "query_id": pa.array(np.repeat(ids, [len(d) for d, _ in found]) if found else [], pa.int64()),
            "vec_id": pa.array(np.concatenate([i for _, i in found]) if found else [], pa.int64()),
            "score": pa.array(np.concatenate([d for d, _ in found]) if found else [], pa.float64())})

    near = base.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector of ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)
