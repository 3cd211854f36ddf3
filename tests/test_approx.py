"""Approximate statistics stay within their stated error bounds."""

import random
from collections import Counter

from pyspark.sql import functions as F

from repostlens.operators import graph
from repostlens.operators.approx import top_terms
from repostlens.plans import edge_graph, text_topics


def test_approx_vertex_count_within_two_percent(spark, data_root):
    for folder in ("odd", "sf0.01", "sf0.1"):
        data_dir = f"{data_root}/{folder}"
        exact = edge_graph.vertex_count(spark, data_dir).first()[0]
        est = edge_graph.approx_vertex_count(spark, data_dir).first()[0]
        assert abs(est - exact) <= 0.02 * exact


def test_degree_quantiles_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    degs = graph.degrees(edge_graph.graph_edges(spark, data_dir)).collect()
    n = len(degs)
    rows = edge_graph.approx_degree_quantiles(spark, data_dir).collect()
    assert len(rows) == 8
    for r in rows:
        values = [d["in_degree" if r["direction"] == "in" else "out_degree"] for d in degs]
        assert r["degree"] in values
        assert sum(v < r["degree"] for v in values) <= (r["q"] + 0.01) * n
        assert sum(v <= r["degree"] for v in values) >= (r["q"] - 0.01) * n


def test_heavy_reposted_authors_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    edges = edge_graph.graph_edges(spark, data_dir)
    m = edges.count()
    exact = {r["id"]: r["in_degree"] for r in graph.in_degrees(edges).collect()}
    got = {r["id"]: r["est_in_degree"] for r in edge_graph.heavy_reposted_authors(spark, data_dir).collect()}
    phi, eps = 0.001, 0.0002
    assert {i for i, d in exact.items() if d >= phi * m} <= set(got)
    assert all(exact[i] >= (phi - eps) * m for i in got)
    assert all(exact[i] - eps * m <= e <= exact[i] for i, e in got.items())


def test_approx_top_terms_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    vocab = {r["term"]: r["term_count"] for r in text_topics.vocabulary(spark, data_dir).collect()}
    n_total = sum(vocab.values())
    counts = sorted(vocab.values(), reverse=True)
    k, eps = 100, 0.0005
    c_k = counts[min(k, len(counts)) - 1]
    got = {r["term"]: r["est_count"] for r in text_topics.approx_top_terms(spark, data_dir).collect()}
    assert len(got) == min(k, len(vocab))
    assert all(abs(e - vocab[t]) <= eps * n_total for t, e in got.items())
    assert all(vocab[t] >= c_k - 2 * eps * n_total for t in got)
    assert {t for t, c in vocab.items() if c > c_k + 2 * eps * n_total} <= set(got)


def test_graph_summary_laws(spark, data_root):
    data_dir = f"{data_root}/odd"
    s = edge_graph.graph_summary(spark, data_dir).first()
    lines = spark.read.parquet(f"{data_dir}/edge_lines.parquet").count()
    rejects = edge_graph.edge_line_rejects(spark, data_dir).count()
    assert s["n_lines"] == lines and s["n_edges"] == lines - rejects
    hist = edge_graph.degree_histogram(spark, data_dir).groupBy("direction").agg(
        F.sum("n_vertices").alias("v"), F.sum(F.col("degree") * F.col("n_vertices")).alias("e")).collect()
    assert all(r["v"] == s["n_vertices"] and r["e"] == s["n_edges"] for r in hist)


def test_top_terms_with_more_terms_than_the_sketch_holds(spark):
    rng = random.Random(2)
    docs = [[f"rare{rng.randrange(20_000)}" for _ in range(40)] + ["often"] * 3 + ["usual"] * rng.randrange(3) for _ in range(500)]
    exact = Counter(term for terms in docs for term in terms)
    total, eps, k = sum(exact.values()), 0.02, 6
    found = {r["term"]: r["est_count"] for r in top_terms(spark.createDataFrame([(d,) for d in docs], "terms array<string>"), k, eps).collect()}
    assert len(found) == k and {"often", "usual"} <= set(found)
    assert all(abs(count - exact[term]) <= eps * total for term, count in found.items())
