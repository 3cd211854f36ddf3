"""Communities of the repost graph by label propagation.

Connected groups grow into one giant group as soon as single reposts link them.
Here every account repeatedly takes the label that its neighbours hold most firmly, so
accounts that repost each other a lot stay together and thin bridges between them do not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from repostlens.operators.cliques import triangles_of_pairs
from repostlens.operators.components import connected_components
from repostlens.operators.graph import vertices
from repostlens.operators.joins import always_shuffled
from repostlens.session import ScratchTables

MAX_ROUNDS = 30


def tie_strengths(edges: DataFrame, store: ScratchTables) -> DataFrame:
    """Linked accounts a < b and how close they are: (a, b, strength).

    The strength is the number of reposts between them, in either direction, times one more than
    the number of accounts linked to both. A bridge between two circles has no such account.
    """
    reposts = store.plain(
        edges.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.count(F.lit(1)).alias("n")), "reposts")
    sides = triangles_of_pairs(reposts.select("a", "b")).select(F.inline(F.array(
        F.struct(F.col("v1").alias("a"), F.col("v2").alias("b")),
        F.struct(F.col("v1").alias("a"), F.col("v3").alias("b")),
        F.struct(F.col("v2").alias("a"), F.col("v3").alias("b")))))
    shared = sides.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    return reposts.join(always_shuffled(shared), ["a", "b"], "left").select(
        "a", "b", (F.col("n") * (F.coalesce("shared", F.lit(0)) + 1)).alias("strength"))


def vote(ties: DataFrame, labels: DataFrame, round_no: int) -> DataFrame:
    """One round: labels (id, label) to (id, label, unsettled).

    ``ties`` holds each pair in both directions as (id, other, strength). An account prefers the label
    with the greatest strength among its neighbours; on a tie its own, then the smallest. About
    half of the accounts, drawn anew each round, may change: if all did, neighbours could swap
    labels for ever. ``unsettled`` says that an account prefers another label than it had.
    """
    heard = ties.join(always_shuffled(labels.withColumnRenamed("id", "other")), "other").select(
        "id", "label", F.col("strength").cast("double").alias("strength"), F.lit(False).alias("own"))
    # Strengths are whole numbers, so half a vote settles ties only.
    own = labels.select("id", "label", F.lit(0.5).alias("strength"), F.lit(True).alias("own"))
    counted = heard.unionByName(own).groupBy("id", "label").agg(F.sum("strength").alias("total"), F.max("own").alias("own"))
    chosen = counted.groupBy("id").agg(
        F.max(F.struct("total", (-F.col("label")).alias("order"), "label"))["label"].alias("best"),
        F.max(F.when(F.col("own"), F.col("label"))).alias("label"))
    free = F.xxhash64("id", F.lit(round_no)) % 2 == 0
    return chosen.select("id", F.when(free, F.col("best")).otherwise(F.col("label")).alias("label"),
                         (F.col("best") != F.col("label")).alias("unsettled"))


def communities(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The community of every account of the edges (src, dst): (id, community_id, community_size).

    A community is named by its smallest member and is connected by reposts inside it. An account that
    reposts only itself is one of its own. Rounds end when every account holds the label it
    prefers, or after ``max_rounds``; a few accounts between communities may then still waver.
    The same edges give the same communities, in whatever order they come.
    """
    store = ScratchTables(edges.sparkSession, "communities")
    try:
        strengths = store.plain(tie_strengths(edges, store), "strengths")
        ties = store.plain(strengths.select(F.inline(F.array(
            F.struct(F.col("a").alias("id"), F.col("b").alias("other"), "strength"),
            F.struct(F.col("b").alias("id"), F.col("a").alias("other"), "strength")))), "ties")
        accounts = store.plain(vertices(edges), "accounts")
        labels = accounts.select("id", F.col("id").alias("label"))
        for round_no in range(1, max_rounds + 1):
            seen = Observation(f"votes_{round_no}")
            labels = store.plain(vote(ties, labels, round_no).observe(
                seen, F.count_if("unsettled").alias("unsettled")), f"labels_{round_no}").drop("unsettled")
            store.drop(f"labels_{round_no - 1}")
            if not seen.get["unsettled"]:
                break
        # One label can survive in two places that are no longer linked.
        inside = (strengths.join(always_shuffled(labels.select(F.col("id").alias("a"), "label")), "a")
                  .join(always_shuffled(labels.select(F.col("id").alias("b"), F.col("label").alias("label_b"))), "b")
                  .where("label = label_b").select("a", "b"))
        linked = connected_components(inside).withColumnRenamed("node", "id")
        members = store.plain(accounts.join(always_shuffled(linked), "id", "left").select(
            "id", F.coalesce("component", "id").alias("community_id")), "members")
        sizes = store.plain(members.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_size")), "sizes")
        return members.join(always_shuffled(sizes), "community_id").select("id", "community_id", "community_size")
    finally:
        store.close(keep=["members", "sizes"])
