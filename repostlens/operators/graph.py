"""The repost graph: vertices, degrees, weighted edges and summaries.

Edges are DataFrames ``(src, dst)``: one row per repost, from the reposter to the
original author. The graph is a directed multigraph; parallel edges and
self-loops are kept, and every vertex is the endpoint of some edge.

All operators are aggregations with map-side partial aggregation, so a hot
account (one that reposts or is reposted a large share of the time) collapses to
one row per map task before the shuffle instead of landing on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repostlens.session import cut_lineage


def _endpoints(edges: DataFrame) -> DataFrame:
    """Two rows per edge, one per endpoint: (id, is_in, is_out).

    A generator instead of a union, so the edges are scanned once.
    """
    return edges.select(
        F.inline(F.array(
            F.struct(F.col("src").alias("id"), F.lit(0).alias("is_in"), F.lit(1).alias("is_out")),
            F.struct(F.col("dst").alias("id"), F.lit(1).alias("is_in"), F.lit(0).alias("is_out")),
        ))
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of all edges: (id)."""
    return _endpoints(edges).select("id").distinct()


def build_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The directed multigraph of repost edges as (vertices (id), edges (src, dst))."""
    edges = edges.select("src", "dst")
    return vertices(edges), edges


def vertex_count(edges: DataFrame) -> DataFrame:
    """Exactly one row: n_vertices."""
    return vertices(edges).agg(F.count(F.lit(1)).alias("n_vertices"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Times each account was reposted: (id, in_degree); no row for degree 0."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Reposts each account made: (id, out_degree); no row for degree 0."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """Both degrees of every vertex, 0 included: (id, in_degree, out_degree).

    One aggregation over both endpoints instead of two aggregations and an outer join.
    """
    return _endpoints(edges).groupBy("id").agg(
        F.sum("is_in").cast("long").alias("in_degree"),
        F.sum("is_out").cast("long").alias("out_degree"),
    )


def degree_join(edges: DataFrame) -> DataFrame:
    """Accounts that both repost and are reposted: (id, in_degree, out_degree)."""
    return degrees(edges).where((F.col("in_degree") > 0) & (F.col("out_degree") > 0))


def repost_counts(edges: DataFrame) -> DataFrame:
    """Parallel edges collapsed to a weight: (src, dst, n_reposts, share).

    ``share`` is ``n_reposts`` over the out-degree of ``src``; it sums to 1 per
    reposter. The out-degree join is on ``src``, where a very active reposter is
    a skewed key; the degrees are a table of their own, so that adaptive execution
    can split that partition.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_reposts"))
    outs = cut_lineage(out_degrees(edges).withColumnRenamed("id", "src"))
    return pairs.join(outs, "src").select(
        "src", "dst", "n_reposts",
        (F.col("n_reposts") / F.col("out_degree")).alias("share"),
    )


def mutual_reposts(edges: DataFrame) -> DataFrame:
    """Pairs a < b that repost each other: (a, b, n_ab, n_ba)."""
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    return (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(a.alias("a"), b.alias("b"))
        .agg(
            F.count(F.when(F.col("src") < F.col("dst"), 1)).alias("n_ab"),
            F.count(F.when(F.col("src") > F.col("dst"), 1)).alias("n_ba"),
        )
        .where((F.col("n_ab") > 0) & (F.col("n_ba") > 0))
    )


def degree_histogram(edges: DataFrame) -> DataFrame:
    """Vertices per degree value and direction: (direction, degree, n_vertices)."""
    stacked = degrees(edges).select(
        F.inline(F.array(
            F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
            F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
        ))
    )
    return stacked.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def graph_summary(lines: DataFrame, parse) -> dict:
    """Counts describing the graph of an edge line table, computed on the cluster.

    ``lines`` is the raw line table and ``parse`` turns a line table into its
    valid edges (src, dst). Everything is 0 for an empty table; junk lines count as
    lines only. Returns a dict of single numbers;
    only these scalars reach the driver.
    """
    parsed = parse(lines)
    pair_stats = (
        parsed.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_edges"),
            F.count(F.lit(1)).alias("n_distinct_edges"),
            F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0)).alias("n_self_loops"),
        )
        .first()
    )
    n_lines = lines.count()
    vstats = degrees(parsed).agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.count(F.when(F.col("in_degree") == 0, 1)).alias("n_no_in"),
        F.count(F.when(F.col("out_degree") == 0, 1)).alias("n_no_out"),
    ).first()
    return {
        "n_lines": n_lines,
        "n_edges": pair_stats["n_edges"],
        "n_distinct_edges": pair_stats["n_distinct_edges"],
        "n_self_loops": pair_stats["n_self_loops"],
        "n_vertices": vstats["n_vertices"],
        "n_no_in": vstats["n_no_in"],
        "n_no_out": vstats["n_no_out"],
    }
