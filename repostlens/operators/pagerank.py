"""PageRank over the repost graph, and rankings built on it.

Scores follow the static, fixed-round formulation:

    r0(v)     = 1
    r_t+1(v)  = reset + (1 - reset) * sum over edges u->v of r_t(u) / outdeg(u)
    pagerank  = r_T(v) * |V| / sum of r_T

Parallel edges each count and rank held by vertices without out-edges is not
passed on; the final rescale makes the scores sum to the vertex count.

Plan. Parallel edges are collapsed once into weighted pairs ``(src, dst,
share)``. Pairs and the vertex table are written under the checkpoint folder
as tables bucketed by ``src`` and ``id`` with the same bucket count, and the
ranks keep the vertex table's bucketing. Each round therefore joins ranks to
pairs in place (a hash join per bucket, no shuffle and no sort of the pairs),
sums the contributions per ``dst`` (partial aggregation absorbs popular
authors) and hash-joins them back to the vertex table: one shuffle of partial
sums per round. Every ``checkpoint_every`` rounds the ranks are written as a
bucketed table too, which cuts lineage and survives the loss of an executor.

A very active reposter would put all of its pairs into one bucket. Reposters
with more than ``pairs_per_task`` distinct pairs are therefore "hot": their
pairs are spread over all partitions and joined against a broadcast of just
the hot reposters' ranks. That broadcast holds at most ``|pairs| /
pairs_per_task`` rows, a bound known before the rounds start; beyond
``max_broadcast_rows`` the hot branch uses a shuffled join instead. The hot
branch reads each round's ranks a second time, so with hot reposters the ranks
are written every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from repostlens.operators.joins import DEFAULT_BROADCAST_ROWS
from repostlens.session import ScratchTables

RESET_PROBABILITY = 0.1
ROUNDS = 10
PAIRS_PER_TASK = 2_000_000
TIE_DECIMALS = 9


def _prepare(edges: DataFrame, pairs_per_task: int, store: ScratchTables, buckets: int):
    """Stored inputs of the rounds: (pairs, hot_pairs, verts, n_hot).

    pairs     (src, dst, share) of ordinary reposters, keyed by src;
    hot_pairs (src, dst, share) of hot reposters, spread evenly (None if none);
    verts     (id, hot), keyed by id;
    n_hot     the number of hot reposters.
    All come from one aggregation of the edges into (src, dst, n).
    """
    # Both are tables, not caches: a join of two plain scans is one that adaptive execution can
    # split where a single reposter holds most pairs.
    counted = store.plain(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")), "counted")
    per_src = store.plain(counted.groupBy("src").agg(
        F.sum("n").alias("out_degree"),
        (F.count(F.lit(1)) > F.lit(pairs_per_task)).alias("hot"),
    ), "per_src")
    ends = counted.select(F.inline(F.array(
        F.struct(F.col("src").alias("id")), F.struct(F.col("dst").alias("id"))))).distinct()
    verts = store.bucketed(
        ends.join(per_src.select(F.col("src").alias("id"), "hot"), "id", "left")
        .select("id", F.coalesce("hot", F.lit(False)).alias("hot")),
        "verts", "id", buckets)
    hot = per_src.where("hot").select("src", "out_degree")
    n_hot = hot.count()

    def shares(rows: DataFrame) -> DataFrame:
        return rows.select("src", "dst", (F.col("n") / F.col("out_degree")).alias("share"))

    # Each hot reposter holds over pairs_per_task pairs, which bounds how many there are.
    ordinary = counted.join(F.broadcast(hot.select("src")), "src", "left_anti") if n_hot else counted
    pairs = store.bucketed(shares(ordinary.join(per_src, "src")), "pairs", "src", buckets)
    hot_pairs = None
    if n_hot:
        spread = shares(counted.join(F.broadcast(hot), "src")).repartition(buckets, "src", "dst")
        hot_pairs = store.plain(spread, "hot_pairs")
    return pairs, hot_pairs, verts, n_hot


def _round(pairs: DataFrame, hot_pairs: DataFrame | None, verts: DataFrame, ranks: DataFrame,
           n_hot: int, reset_prob: float, max_broadcast_rows: int) -> DataFrame:
    """One round: ranks (id, hot, rank) to the next round's ranks."""
    current = ranks.select(F.col("id").alias("src"), "rank", "hot")
    # Ranks and pairs are bucketed alike: a hash join per bucket, with no
    # shuffle and no sort of the pairs.
    contrib = pairs.join(current.select("src", "rank").hint("shuffle_hash"), "src").select(
        "dst", (F.col("rank") * F.col("share")).alias("c"))
    if n_hot:
        hot_ranks = current.where("hot").select("src", "rank")
        if n_hot <= max_broadcast_rows:
            hot_ranks = F.broadcast(hot_ranks)
        contrib = contrib.unionByName(hot_pairs.join(hot_ranks, "src").select(
            "dst", (F.col("rank") * F.col("share")).alias("c")))
    incoming = contrib.groupBy(F.col("dst").alias("id")).agg(F.sum("c").alias("incoming"))
    return verts.join(incoming.hint("shuffle_hash"), "id", "left").select(
        "id", "hot",
        (F.lit(reset_prob) + F.lit(1.0 - reset_prob) * F.coalesce("incoming", F.lit(0.0))).alias("rank"),
    )


def pagerank(edges: DataFrame, reset_prob: float = RESET_PROBABILITY, max_iter: int = ROUNDS,
             pairs_per_task: int = PAIRS_PER_TASK, num_partitions: int | None = None,
             checkpoint_every: int = 5, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """PageRank of every vertex of the edges ``(src, dst)``: (id, pagerank)."""
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    spark = edges.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = ScratchTables(spark, "pagerank")
    try:
        pairs, hot_pairs, verts, n_hot = _prepare(edges, pairs_per_task, store, num_partitions)
        ranks = verts.select("id", "hot", F.lit(1.0).alias("rank"))
        for round_no in range(1, max_iter + 1):
            ranks = _round(pairs, hot_pairs, verts, ranks, n_hot, reset_prob, max_broadcast_rows)
            if round_no == max_iter:
                totals = Observation("rank_totals")
                ranks = store.plain(
                    ranks.select("id", "rank").observe(
                        totals, F.count(F.lit(1)).alias("n"), F.sum("rank").alias("total")),
                    "ranks")
            elif round_no % checkpoint_every == 0 or n_hot:
                # Also store each round when the hot branch reads the ranks a second time.
                ranks = store.bucketed(ranks, f"ranks_{round_no}", "id", num_partitions, partitioned=True)
        totals = totals.get
    finally:
        store.close(keep=["ranks"])
    if not totals["n"]:
        return ranks.select("id", F.col("rank").alias("pagerank"))
    scale = float(totals["n"]) / float(totals["total"])
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("pagerank"))


def nearby_rank(edges: DataFrame, seeds: DataFrame, max_error: float = 1e-6, reset_prob: float = RESET_PROBABILITY,
                pairs_per_task: int = PAIRS_PER_TASK, num_partitions: int | None = None,
                rounds_per_table: int = 4, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Personalised PageRank: influence on the accounts ``seeds`` (id), as (id, score) with scores above 0.

    The exact scores solve

        p(v) = reset * s(v) + (1 - reset) * sum over edges u->v of p(u) / outdeg(u)

    where s spreads a total of 1 evenly over the seeds that are in the graph. Repeated or
    unknown seeds change nothing; without a known seed there are no rows. Each reported score
    is at most ``max_error`` below the exact one and never above it, but for rounding.

    Pairs are laid out as in ``pagerank``, but a round carries only accounts that influence has
    reached, and its one shuffle sums what they pass on. Every round adds at most ``1 - reset``
    times what the one before added, so the growth of the scores' total bounds all that later
    rounds could still add. The rounds end when that is within ``max_error``.
    """
    spark = edges.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = ScratchTables(spark, "nearby")
    try:
        pairs, hot_pairs, verts, n_hot = _prepare(edges, pairs_per_task, store, num_partitions)
        known = store.plain(verts.join(seeds.select("id").distinct(), "id", "left_semi").select("id"), "seeds")
        n_seeds = known.count()
        start = known.select("id", F.lit(reset_prob / max(n_seeds, 1)).alias("c"))
        hot_ids = verts.where("hot").select("id")

        def next_round(ranks: DataFrame) -> DataFrame:
            passed_on = [pairs.join(ranks.withColumnRenamed("id", "src").hint("shuffle_hash"), "src")]
            if n_hot:
                hot_ranks = ranks.join(hot_ids, "id", "left_semi").withColumnRenamed("id", "src")
                passed_on.append(hot_pairs.join(F.broadcast(hot_ranks) if n_hot <= max_broadcast_rows else hot_ranks, "src"))
            given = start
            for rows in passed_on:
                given = given.unionByName(rows.select(
                    F.col("dst").alias("id"), (F.lit(1.0 - reset_prob) * F.col("rank") * F.col("share")).alias("c")))
            return given.groupBy("id").agg(F.sum("c").alias("rank"))

        ranks = start.withColumnRenamed("c", "rank")
        rounds = 1 if n_hot else rounds_per_table  # the hot branch reads the ranks a second time
        # What later rounds can add, as a multiple of what the last ``rounds`` rounds added.
        ahead = (1.0 - reset_prob) / reset_prob / sum((1.0 - reset_prob) ** -n for n in range(rounds))
        total, left, step = reset_prob, 1.0 if n_seeds else 0.0, 0
        while left > max_error:
            for _ in range(rounds):
                ranks = next_round(ranks)
            step += 1
            seen = Observation(f"nearby_{step}")
            ranks = store.plain(ranks.observe(seen, F.sum("rank").alias("total")), f"ranks_{step}")
            store.drop(f"ranks_{step - 1}")
            left, total = ahead * (seen.get["total"] - total), seen.get["total"]
        return store.plain(ranks.select("id", F.col("rank").alias("score")), "scores")
    finally:
        store.close(keep=["scores"])


def top_ranked(scores: DataFrame, n: int = 1000, score: str = "pagerank") -> DataFrame:
    """The ``n`` highest scores, numbered from 1: (rank, id, score).

    Scores equal at nine decimals are ties, broken by id. The cut is a top-k
    (each partition keeps its best ``n``), so the numbering window sees at most
    ``n`` rows.
    """
    order = [F.round(F.col(score), TIE_DECIMALS).desc(), F.col("id").asc()]
    top = scores.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", score,
    )


def rank_band(scores: DataFrame, top: int = 1000, keep: int = 700, score: str = "pagerank") -> DataFrame:
    """The lowest ``keep`` of the ``top`` highest scores: ranks max(1, m-keep+1) .. m, m = min(|V|, top)."""
    ranked = top_ranked(scores, top, score)
    m = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return (
        ranked.withColumn("_m", m)
        .where(F.col("rank") > F.col("_m") - F.lit(keep))
        .select("rank", "id", score)
    )
