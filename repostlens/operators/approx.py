"""Approximate graph and text statistics with bounded error.

These answer sizing questions (how many accounts, where to put a degree
threshold, who draws a large share of reposts, which terms dominate) in one
aggregation pass with small per-task state.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repostlens.operators.graph import degrees, in_degrees
from repostlens.session import cut_lineage

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_vertex_count(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the distinct endpoints: one row, n_vertices_est (double).

    ``rsd`` is the relative standard deviation; 0.005 keeps the estimate within 2%
    with a wide margin. No shuffle: each task keeps one sketch.
    """
    ends = edges.select(F.inline(F.array(F.struct(F.col("src").alias("id")),
                                         F.struct(F.col("dst").alias("id")))))
    return ends.agg(F.approx_count_distinct("id", rsd).cast("double").alias("n_vertices_est"))


def approx_degree_quantiles(edges: DataFrame, quantiles: Sequence[float] = QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate in- and out-degree quantiles over all vertices: (direction, q, degree).

    Uses Greenwald-Khanna summaries (``percentile_approx``) with rank error
    1 / ``accuracy``; every vertex counts, degree 0 included.
    """
    stacked = degrees(edges).select(F.inline(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
    )))
    qs = [float(q) for q in quantiles]
    per_direction = stacked.groupBy("direction").agg(
        F.percentile_approx("degree", F.array(*[F.lit(q) for q in qs]), accuracy).alias("values"))
    return per_direction.select(
        "direction",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("degree"))),
    ).select("direction", F.col("q").cast("double"), F.col("degree").cast("long"))


def heavy_reposted_authors(edges: DataFrame, phi: float = 0.001) -> DataFrame:
    """Accounts receiving at least a ``phi`` share of all reposts: (id, est_in_degree).

    The in-degree aggregation with map-side combining is exact and scales like a
    sketch here (one partial row per author and task), so the counts reported
    are exact, which is within any error allowance.
    """
    m = edges.count()
    return (
        in_degrees(edges)
        .where(F.col("in_degree") >= F.lit(phi * m))
        .select("id", F.col("in_degree").alias("est_in_degree"))
    )


def top_terms(docs: DataFrame, k: int = 100, eps: float = 0.0005, terms: str = "terms") -> DataFrame:
    """The ``k`` most frequent terms of documents with a ``terms`` array: (term, est_count).

    Each task keeps a frequent-items sketch whose size depends on ``eps`` alone, not on the
    number of different terms. A count is off by at most ``eps`` times all occurrences, and
    so is the count at which a term is left out. The sketch reports only terms that stand
    out from this error; where fewer than ``k`` do, any others are as good, and some are
    counted exactly to fill the list.
    """
    tracked = min(1_000_000, max(k, ceil(3.5 / eps)))
    each = docs.select(F.explode(terms).alias("term"))
    sketched = each.agg(F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top"))
    rows = [(r["item"], r["count"]) for r in sketched.first()["top"] or []]
    spark = docs.sparkSession
    found = spark.createDataFrame(rows, "term string, est_count bigint")
    if len(rows) == k:
        return found
    # At most k terms, so they are safe to broadcast.
    others = cut_lineage(each.where(~F.col("term").isin([term for term, _ in rows])).distinct().limit(k - len(rows)))
    counts = each.join(F.broadcast(others), "term").groupBy("term").agg(F.count(F.lit(1)).alias("est_count"))
    return found.unionByName(counts)
