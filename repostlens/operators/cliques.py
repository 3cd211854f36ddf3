"""Repost triangles and larger cliques as a bot signal.

The repost graph is made simple and undirected: self-loops are dropped and two
accounts are adjacent if either reposted the other. Mutual mode keeps only pairs
that repost each other.

Listing triangles with a plain self-join is quadratic in a hub's degree. Here
each undirected edge is oriented from the endpoint with the lower
(degree, id) to the higher one; a clique is then found exactly once, from its
lowest vertex. A vertex's out-neighbours under this order number at most about
sqrt(2m), so triangles take O(m^1.5) work in total (Suri and Vassilvitskii, 2011) and
a popular account never pairs up its whole neighbourhood.

The out-neighbours of an account are kept as one list, in order. To find who closes a triangle
with an account and one of its neighbours, the list is sent to that neighbour and compared
with its own. So an id is moved for each candidate, not a row with all members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repostlens.operators.joins import always_shuffled
from repostlens.session import ScratchTables, cut_lineage


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct adjacent pairs a < b of the simple undirected graph: (a, b)."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Pairs a < b with reposts in both directions: (a, b)."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.min(F.col("src") < F.col("dst")).alias("all_up"), F.max(F.col("src") < F.col("dst")).alias("any_up"))
        .where(F.col("any_up") & ~F.col("all_up"))
        .select("a", "b")
    )


def _oriented(pairs: DataFrame) -> DataFrame:
    """Each pair a < b from the end with fewer neighbours, u, to the other, x, which has ``deg``."""
    ends = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("id")), F.struct(F.col("b").alias("id")))))
    # A table of its own: adaptive execution can then split the joins where a hub has most pairs.
    deg = cut_lineage(ends.groupBy("id").agg(F.count(F.lit(1)).alias("deg")))
    da = deg.withColumnRenamed("id", "a").withColumnRenamed("deg", "deg_a")
    db = deg.withColumnRenamed("id", "b").withColumnRenamed("deg", "deg_b")
    a_first = (F.col("deg_a") < F.col("deg_b")) | (
        (F.col("deg_a") == F.col("deg_b")) & (F.col("a") < F.col("b")))
    return (
        pairs.join(always_shuffled(da), "a").join(always_shuffled(db), "b")
        .select(
            F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
            F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("x"),
            F.greatest("deg_a", "deg_b").alias("deg"),
        )
    )


def _out_neighbours(pairs: DataFrame) -> DataFrame:
    """The out-neighbours of each account that has any, from the fewest neighbours to the most: (id, out)."""
    in_order = F.sort_array(F.collect_list(F.struct("deg", "x")))
    return _oriented(pairs).groupBy(F.col("u").alias("id")).agg(in_order["x"].alias("out"))


def _closed(groups: DataFrame, neighbours: DataFrame, missing: int) -> DataFrame:
    """Add one account to each clique in every possible way: (members, rest).

    ``groups`` has the same columns: a clique, and the accounts after its last member that are adjacent
    to all of it, in order. Cliques with fewer than ``missing`` such accounts left are dropped.
    ``neighbours`` is best a stored table, so that adaptive execution can split the join.
    """
    chosen = groups.select("members", "rest", F.posexplode("rest").alias("at", "id")).select(
        "members", "id", F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"))
    # The intersection keeps the order of its first list.
    return (
        chosen.where(F.size("rest") >= missing).join(always_shuffled(neighbours), "id")
        .select(F.array_append("members", F.col("id")).alias("members"), F.array_intersect("rest", "out").alias("rest"))
        .where(F.size("rest") >= missing)
    )


def _grown(neighbours: DataFrame, k: int) -> DataFrame:
    """Every clique of ``k`` accounts, from the out-neighbours of each: ``members``, ascending."""
    groups = neighbours.select(F.array("id").alias("members"), F.col("out").alias("rest"))
    for missing in range(k - 2, 0, -1):
        groups = _closed(groups, neighbours, missing)
    return groups.select("members", F.explode("rest").alias("last")).select(
        F.array_sort(F.array_append("members", F.col("last"))).alias("members"))


def triangles_of_pairs(pairs: DataFrame) -> DataFrame:
    """Every triangle of an undirected simple graph given as pairs a < b: (v1, v2, v3), v1 < v2 < v3."""
    found = _grown(cut_lineage(_out_neighbours(pairs)), 3)
    return found.select(*[F.col("members")[n].alias(f"v{n + 1}") for n in range(3)])


def k_cliques(edges: DataFrame, k: int, mutual: bool = False) -> DataFrame:
    """Every set of ``k`` accounts that are all adjacent: ``members``, their ids in ascending order.

    Grows cliques one account at a time. A clique is held with the accounts that are adjacent to all of
    its members, and given up once these are too few to reach ``k``. The first member is the one with the
    fewest neighbours, so no account combines its whole neighbourhood. Only the result is kept.
    """
    if k < 3:
        raise ValueError("k must be at least 3")
    store = ScratchTables(edges.sparkSession, "cliques")
    try:
        pairs = store.plain(mutual_pairs(edges) if mutual else undirected_pairs(edges), "pairs")
        neighbours = store.plain(_out_neighbours(pairs), "neighbours")
        return store.plain(_grown(neighbours, k), "result")
    finally:
        store.close(keep=["result"])


def cliques(edges: DataFrame, mutual: bool = False) -> DataFrame:
    """Every 3-clique of the repost graph: (v1, v2, v3) with v1 < v2 < v3."""
    # Stored, since the degrees and the neighbours are both taken from the pairs.
    pairs = cut_lineage(mutual_pairs(edges) if mutual else undirected_pairs(edges))
    return triangles_of_pairs(pairs)


def triangle_counts(edges: DataFrame, mutual: bool = False) -> DataFrame:
    """Triangles each account belongs to: (id, n_triangles); accounts in none give no row."""
    tri = cliques(edges, mutual)
    members = tri.select(F.explode(F.array("v1", "v2", "v3")).alias("id"))
    return members.groupBy("id").agg(F.count(F.lit(1)).alias("n_triangles"))


def clique_bots(edges: DataFrame, threshold: int, mutual: bool = False) -> DataFrame:
    """Accounts in at least ``threshold`` triangles: (id, n_triangles)."""
    return triangle_counts(edges, mutual).where(F.col("n_triangles") >= F.lit(threshold))
