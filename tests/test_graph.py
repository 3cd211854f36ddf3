"""Graph operators on hand-built graphs with known answers, and graph laws."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from repostlens.operators import bots, cliques, graph
from repostlens.operators.pagerank import pagerank, rank_band, top_ranked

SMALL_EDGES = [(2, 1), (2, 1), (3, 1), (3, 2), (1, 3), (4, 3), (4, 5), (2, 3), (6, 6), (1, 2)]
# Scores of ten static rounds with reset probability 0.1, rescaled to sum to |V|.
SMALL_PAGERANK = {1: 1.606792, 2: 1.456563, 3: 1.345590, 4: 0.127796, 5: 0.185304, 6: 1.277955}


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL_EDGES, "src long, dst long")


def test_degrees_count_parallel_edges_and_self_loops(small):
    degs = {r["id"]: (r["in_degree"], r["out_degree"]) for r in graph.degrees(small).collect()}
    assert degs == {1: (3, 2), 2: (2, 3), 3: (3, 2), 4: (0, 2), 5: (1, 0), 6: (1, 1)}
    assert {r["id"]: r["in_degree"] for r in graph.in_degrees(small).collect()} == {1: 3, 2: 2, 3: 3, 5: 1, 6: 1}
    assert {r["id"]: r["out_degree"] for r in graph.out_degrees(small).collect()} == {1: 2, 2: 3, 3: 2, 4: 2, 6: 1}
    assert sorted(r["id"] for r in graph.degree_join(small).collect()) == [1, 2, 3, 6]


def test_ratio(small):
    ratios = {r["id"]: r["ratio"] for r in bots.degree_ratio(small).collect()}
    assert ratios == pytest.approx({1: 2 / 3, 2: 1.5, 3: 2 / 3, 6: 1.0})
    assert [r["id"] for r in bots.ratio_bots(small, 1).collect()] == [2]


def test_pagerank_matches_known_scores(small):
    scores = {r["id"]: r["pagerank"] for r in pagerank(small).collect()}
    assert scores == pytest.approx(SMALL_PAGERANK, abs=1e-6)
    assert sum(scores.values()) == pytest.approx(6.0)


def test_salting_does_not_change_scores(small):
    plain = {r["id"]: r["pagerank"] for r in pagerank(small).collect()}
    salted = {r["id"]: r["pagerank"] for r in pagerank(small, pairs_per_task=1, checkpoint_every=2).collect()}
    assert salted == pytest.approx(plain, rel=1e-12)


def test_pagerank_ignores_partitioning(small):
    shuffled = small.repartition(5).orderBy(F.rand(3))
    a = {r["id"]: r["pagerank"] for r in pagerank(small, num_partitions=2).collect()}
    b = {r["id"]: r["pagerank"] for r in pagerank(shuffled, num_partitions=7).collect()}
    assert a == pytest.approx(b, rel=1e-12)


def test_rank_band_and_bot_removal(small):
    scores = pagerank(small)
    top = [r["id"] for r in top_ranked(scores, 4).orderBy("rank").collect()]
    assert top == [1, 2, 3, 6]
    band = rank_band(scores, top=4, keep=3).orderBy(F.col("rank").desc())
    assert [r["id"] for r in band.collect()] == [6, 3, 2]
    clean = bots.remove_bots(band, bots.ratio_bots(small, 1))
    assert sorted(r["id"] for r in clean.collect()) == [3, 6]


def test_rank_band_with_few_vertices_keeps_all(small):
    band = rank_band(pagerank(small), top=1000, keep=700)
    assert sorted(r["rank"] for r in band.collect()) == [1, 2, 3, 4, 5, 6]


def test_ties_at_nine_decimals_break_by_id(spark):
    scores = spark.createDataFrame([(5, 1.0000000001), (3, 1.0), (9, 2.0)], "id long, pagerank double")
    assert [r["id"] for r in top_ranked(scores, 3).orderBy("rank").collect()] == [9, 3, 5]


def test_only_triangle(small):
    assert [tuple(r) for r in cliques.cliques(small).collect()] == [(1, 2, 3)]
    assert [tuple(r) for r in cliques.cliques(small, mutual=True).collect()] == [(1, 2, 3)]
    counts = {r["id"]: r["n_triangles"] for r in cliques.triangle_counts(small).collect()}
    assert counts == {1: 1, 2: 1, 3: 1}


def test_triangles_against_brute_force(spark):
    import itertools
    import random

    rnd = random.Random(5)
    # A hub joined to everyone plus random edges, so orientation matters.
    edges = [(0, v) for v in range(1, 30)] + [(rnd.randrange(30), rnd.randrange(30)) for _ in range(120)]
    df = spark.createDataFrame(edges, "src long, dst long")
    adj = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    want = sorted(t for t in itertools.combinations(range(30), 3)
                  if (t[0], t[1]) in adj and (t[0], t[2]) in adj and (t[1], t[2]) in adj)
    assert sorted(tuple(r) for r in cliques.cliques(df).collect()) == want
    mutual_adj = {(min(a, b), max(a, b)) for a, b in edges if a != b and (b, a) in set(edges)}
    want_mutual = sorted(t for t in itertools.combinations(range(30), 3)
                         if (t[0], t[1]) in mutual_adj and (t[0], t[2]) in mutual_adj and (t[1], t[2]) in mutual_adj)
    assert sorted(tuple(r) for r in cliques.cliques(df, mutual=True).collect()) == want_mutual


def test_bot_boundaries(spark):
    def star(account, n_out, n_in, base):
        outs = spark.range(n_out).select(F.lit(account).alias("src"), (F.col("id") + base).alias("dst"))
        ins = spark.range(n_in).select((F.col("id") + base + 500000).alias("src"), F.lit(account).alias("dst"))
        return outs.unionByName(ins)

    edges = (star(1, 1001, 1, 10_000).unionByName(star(2, 1000, 1, 20_000))
             .unionByName(star(3, 2001, 2, 30_000)).unionByName(star(4, 5000, 0, 40_000)))
    flagged = {r["id"]: r["ratio"] for r in bots.ratio_bots(edges).collect()}
    assert flagged == {1: 1001.0, 3: 1000.5}
    assert 4 in {r["id"] for r in bots.high_out_degree(edges, 1000).collect()}


def test_degree_laws_on_data(spark, data_root):
    from repostlens.plans.edge_graph import graph_edges

    edges = graph_edges(spark, f"{data_root}/odd")
    m = edges.count()
    degs = graph.degrees(edges).agg(F.sum("in_degree"), F.sum("out_degree")).first()
    assert degs[0] == m and degs[1] == m
    shares = graph.repost_counts(edges).groupBy("src").agg(F.sum("share").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_pagerank_needs_a_checkpoint_folder(small, monkeypatch):
    monkeypatch.setattr("repostlens.session.checkpoint_root", lambda spark: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        pagerank(small)


def test_hot_reposter_split_matches_sql_on_data(spark, data_root):
    from compare import assert_same
    from repostlens.plans.edge_graph import PAGERANK_SQL, graph_edges

    data_dir = f"{data_root}/odd"
    edges = graph_edges(spark, data_dir)
    hot = edges.groupBy("src").agg(F.count_distinct("dst").alias("n")).where("n > 40").count()
    assert hot > 0
    assert_same(pagerank(edges, pairs_per_task=40, num_partitions=6), data_dir, PAGERANK_SQL)


def test_no_valid_edges_gives_empty_results(spark):
    lines = spark.createDataFrame([(1, "junk"), (2, "")], "line_no long, line string")
    from repostlens.sources.edge_files import parse_edge_lines

    edges = parse_edge_lines(lines).select("src", "dst")
    assert pagerank(edges).count() == 0
    assert rank_band(pagerank(edges)).count() == 0
    assert graph.vertex_count(edges).first()["n_vertices"] == 0


def test_a_round_shuffles_only_partial_sums(spark, small):
    import contextlib
    import io

    import repostlens.operators.pagerank as pagerank_module
    from repostlens.session import ScratchTables

    store = ScratchTables(spark, "pagerank")
    try:
        pairs, hot_pairs, verts, n_hot = pagerank_module._prepare(small, pagerank_module.PAIRS_PER_TASK, store, 4)
        ranks = verts.select("id", "hot", F.lit(1.0).alias("rank"))
        nxt = pagerank_module._round(pairs, hot_pairs, verts, ranks, n_hot, 0.1, 1000)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            nxt.explain()
        plan = buf.getvalue()
    finally:
        store.close()
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(dst" in plan
    assert "SortMergeJoin" not in plan and "Bucketed: true" in plan


@pytest.mark.parametrize("lines, n_lines", [([], 0), ([(1, "junk"), (2, "")], 2)])
def test_summary_without_valid_lines(spark, lines, n_lines):
    from repostlens.sources.edge_files import parse_edge_lines

    table = spark.createDataFrame(lines, "line_no long, line string")
    stats = graph.graph_summary(table, lambda t: parse_edge_lines(t).select("src", "dst"))
    assert stats.pop("n_lines") == n_lines
    assert set(stats.values()) == {0}


def test_account_groups(spark):
    from repostlens.plans.edge_graph import account_groups

    big = 2**53 + 1
    edges = [(n, n + 1) for n in range(10, 30)] + [(7, 7), (big, big + 1), (big + 1, big), (big, big)]
    found = {r["id"]: (r["group_id"], r["group_size"]) for r in account_groups(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {**{n: (10, 21) for n in range(10, 31)}, 7: (7, 1), big: (big, 2), big + 1: (big, 2)}


def test_pagerank_leaves_only_its_ranks(spark):
    from pathlib import Path

    from repostlens.operators.pagerank import pagerank
    from repostlens.session import checkpoint_root

    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("pagerank-*"))
    scores = pagerank(spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src long, dst long"))
    assert scores.count() == 3
    (run,) = set(root.glob("pagerank-*")) - before
    assert [table.name for table in run.iterdir()] == ["ranks"]


def test_cliques_of_any_size_against_brute_force(spark):
    rng = random.Random(3)
    ids = [2**60 + n for n in range(14)]
    edges = [tuple(rng.sample(ids, 2)) for _ in range(110)] + [(ids[0], ids[0])]
    # Made up for the test: a ring in which everyone reposts everyone, and one account that knows all.
    ring = [5, 6, 7, 8, 9, 10]
    edges += [(a, b) for a in ring for b in ring if a != b] + [(99, b) for b in [*ids, *ring[:2]]]
    table = spark.createDataFrame(edges, "src long, dst long")
    linked = {frozenset(edge) for edge in edges}
    accounts = sorted({account for edge in edges for account in edge})
    for k in (3, 4, 5):
        expected = [c for c in combinations(accounts, k) if all(frozenset(pair) in linked for pair in combinations(c, 2))]
        assert sorted(tuple(r.members) for r in cliques.k_cliques(table, k).collect()) == expected
    assert sorted(tuple(r) for r in cliques.cliques(table).collect()) == sorted(tuple(r.members) for r in cliques.k_cliques(table, 3).collect())
    assert sum(set(r.members) <= set(ring) for r in cliques.k_cliques(table, 4, mutual=True).collect()) == 15
    with pytest.raises(ValueError):
        cliques.k_cliques(table, 2)


def test_cliques_grow_without_moving_each_candidate(spark, monkeypatch):
    from repostlens.session import ScratchTables
    from test_plans import plan_text

    plans = {}
    write = ScratchTables.plain
    monkeypatch.setattr(ScratchTables, "plain", lambda store, df, name: plans.update({name: plan_text(df)}) or write(store, df, name))
    # A ring in which everyone reposts everyone, some of them twice, an account without a link, and lines without an id.
    edges = [(a, b) for a in range(1, 13) for b in range(1, 13)] + [(1, 2), (2, 1), (99, 99), (None, 3), (4, None)]
    found = cliques.k_cliques(spark.createDataFrame(edges, "src long, dst long"), 5)
    assert sorted(tuple(r.members) for r in found.collect()) == list(combinations(range(1, 13), 5))
    # Lists go to the next member; no pair of candidates is looked up in the table of pairs.
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", plans["result"])
    assert keys and all(re.fullmatch(r"id#\d+L", key) for key in keys)


def test_triangles_are_counted_without_moving_each_candidate(spark):
    from test_plans import plan_text

    # One account linked to all others, a ring among them, repeated lines, a self-loop and lines without an id.
    edges = [(0, n) for n in range(1, 40)] + [(n, n % 8 + 1) for n in range(1, 9)] * 2 + [(9, 9), (None, 3), (4, None)]
    counts = cliques.triangle_counts(spark.createDataFrame(edges, "src long, dst long"))
    assert {r["id"]: r["n_triangles"] for r in counts.collect()} == {0: 8, **{n: 2 for n in range(1, 9)}}
    # Lists of neighbours meet by account, and the counts are added up by account.
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan_text(counts))
    assert keys and all(re.fullmatch(r"id#\d+L", key) for key in keys)


@pytest.mark.parametrize("mutual", [False, True])
def test_cliques_read_the_edges_once(spark, tmp_path, monkeypatch, mutual):
    from test_plans import plan_text

    edges = [(1, 2), (2, 1), (2, 3), (3, 2), (1, 3), (3, 1), (1, 3), (3, 4), (4, 4), (None, 4), (1, None)]
    spark.createDataFrame(edges, "src long, dst long").write.parquet(f"{tmp_path}/edges")
    plans = []
    write = cliques.cut_lineage
    monkeypatch.setattr(cliques, "cut_lineage", lambda df: plans.append(plan_text(df)) or write(df))
    found = cliques.cliques(spark.read.parquet(f"{tmp_path}/edges"), mutual)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 3)]
    assert sum(plan.count(f"{tmp_path}/edges") for plan in [*plans, plan_text(found)]) == 1


def test_a_dominant_group_is_split_over_tasks(spark, tmp_path):
    from repostlens.operators.components import connected_components, handed_over, smallest_neighbour

    # Made up for the test: one account linked to almost everyone, and a few pairs.
    links = spark.range(1, 200_000).selectExpr("id AS a", "IF(id > 199900, id - 1, 0) AS b")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        pairs = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        smallest_neighbour(pairs).write.parquet(f"{tmp_path}/least")
        links.repartition(8).write.parquet(f"{tmp_path}/links")
        stored = spark.read.parquet(f"{tmp_path}/links")
        joined = handed_over(stored.unionByName(stored.selectExpr("b AS a", "a AS b")), spark.read.parquet(f"{tmp_path}/least"), False)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        found = connected_components(links)
        assert found.agg(F.min("component"), F.max("component"), F.count("*")).first()[:] == (0, 0, 200_000)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
