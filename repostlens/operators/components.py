"""Connected components over pairs of ids, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repostlens.operators.joins import always_shuffled
from repostlens.session import ScratchTables


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """The smallest id among each id of column ``a`` and its neighbours: a, least."""
    return pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def handed_over(pairs: DataFrame, least: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each id's neighbours to the smallest one among them and itself.

    With ``smaller_only`` an id hands over its smaller neighbours and itself,
    otherwise its larger ones. Both inputs should be tables: adaptive execution can then
    split the join where one id has most of the neighbours.
    """
    members = pairs.join(always_shuffled(least), "a")
    if not smaller_only:
        members = members.where("b > a")
    members = members.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if smaller_only:
        members = members.unionByName(least.select("a", F.col("least").alias("b")))
    return members.where("a > b")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id reachable from it.

    ``links`` has long columns ``a`` and ``b``; rows with equal or null ends are
    ignored. Returns ``node`` and ``component``, one row per id that has a link.
    Alternating star contraction (large-star, then small-star) needs about
    log(longest path) steps and never holds more pairs than it was given. Each
    step is written to the checkpoint folder, so a lost executor costs one step; tables
    of earlier steps are deleted.
    """
    store = ScratchTables(links.sparkSession, "components")
    kept = "pairs"
    try:
        pairs = store.plain(links.where("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), kept)
        state = _fingerprint(pairs)
        step = 0
        while state[0]:
            for smaller_only in (False, True):
                step += 1
                given = pairs if smaller_only else _both_ways(pairs)
                least = store.plain(smallest_neighbour(given), f"least{step}")
                pairs = store.plain(handed_over(given, least, smaller_only).distinct(), f"pairs{step}")
                store.drop(kept, f"least{step}")
                kept = f"pairs{step}"
            before, state = state, _fingerprint(pairs)
            if state == before:
                break
    finally:
        store.close(keep=[kept])
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _fingerprint(pairs: DataFrame) -> tuple:
    """Row count and order-free hash; equal for equal sets of pairs."""
    return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
