"""Bot signals on the repost graph and their removal from influencer lists.

An automated account reposts far more than anyone reposts it. Three signals are
offered: the out/in degree ratio (strictly above a threshold, among accounts
with both degrees), a plain out-degree threshold (which also catches accounts
nobody reposts), and membership in many repost triangles (see ``cliques``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repostlens.operators.graph import degrees, out_degrees

RATIO_THRESHOLD = 1000.0


def ratio_column() -> F.Column:
    """out_degree / in_degree as a double; null when the in-degree is 0."""
    return F.try_divide(F.col("out_degree").cast("double"), F.col("in_degree").cast("double"))


def degree_ratio(edges: DataFrame) -> DataFrame:
    """Accounts with both degrees and their ratio: (id, in_degree, out_degree, ratio)."""
    return (
        degrees(edges)
        .where((F.col("in_degree") > 0) & (F.col("out_degree") > 0))
        .select("id", "in_degree", "out_degree", ratio_column().alias("ratio"))
    )


def is_ratio_bot(threshold: float) -> F.Column:
    """Both degrees at least 1 and out/in strictly above ``threshold``."""
    return (
        (F.col("in_degree") > 0) & (F.col("out_degree") > 0)
        & (ratio_column() > F.lit(float(threshold)))
    )


def ratio_bots(edges: DataFrame, threshold: float = RATIO_THRESHOLD) -> DataFrame:
    """Accounts whose out/in ratio is strictly above ``threshold``: (id, in_degree, out_degree, ratio)."""
    return degree_ratio(edges).where(F.col("ratio") > F.lit(float(threshold)))


def high_out_degree(edges: DataFrame, threshold: int) -> DataFrame:
    """Accounts with more than ``threshold`` reposts: (id, out_degree)."""
    return out_degrees(edges).where(F.col("out_degree") > F.lit(threshold))


def remove_bots(accounts: DataFrame, bots: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``accounts`` whose ``key`` is not a bot id."""
    return accounts.join(bots.select(F.col(key)), key, "left_anti")


def degree_report(accounts: DataFrame, edges: DataFrame,
                  threshold: float = RATIO_THRESHOLD) -> DataFrame:
    """Add in_degree, out_degree, ratio and is_bot to a small account table keyed by id.

    ``accounts`` must be bounded (a rank band); it is broadcast into the scan of the
    edges, so only the reposts of these accounts are counted.
    """
    ids = F.broadcast(accounts.select("id"))
    made = edges.join(ids, F.col("src") == F.col("id"), "left_semi").groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"))
    received = edges.join(ids, F.col("dst") == F.col("id"), "left_semi").groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_degree"))
    joined = accounts.join(made, "id", "left").join(received, "id", "left")
    return joined.select(
        *[F.col(c) for c in accounts.columns],
        F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
    ).select(
        "*",
        ratio_column().alias("ratio"),
        F.coalesce(is_ratio_bot(threshold), F.lit(False)).alias("is_bot"),
    )


def band_report(edges: DataFrame, threshold: float = RATIO_THRESHOLD, top: int = 1000,
                keep: int = 700) -> DataFrame:
    """The PageRank influencer band of ``edges`` with degrees, ratio and bot flag.

    Columns: rank, id, pagerank, in_degree, out_degree, ratio, is_bot. The edges
    feed both PageRank and the degree table, so they are cached for the two
    passes; the band (at most ``keep`` rows) is materialised before the cache is
    released.
    """
    from repostlens.operators.pagerank import pagerank, rank_band
    from repostlens.session import cut_lineage

    cached = edges.select("src", "dst").persist()
    try:
        report = degree_report(rank_band(pagerank(cached), top, keep), cached, threshold)
        return cut_lineage(report)
    finally:
        cached.unpersist()
