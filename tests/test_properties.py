"""Randomised and law-based checks: line parsing against a plain statement of the rules, graph laws."""

import random

from pyspark.sql import functions as F

from repostlens.functions.ids import is_edge_line, is_id_line
from repostlens.sources.edge_files import parse_edge_lines
from repostlens.sources.id_lists import valid_ids

MAX_ID = 9223372036854775807
TRIM = " \t\r\n"


def expected_id(text):
    core = text.strip(TRIM)
    if not core or not all(c in "0123456789" for c in core):
        return None
    value = int(core)
    return value if 1 <= value <= MAX_ID else None


def expected_edge(text):
    fields = text.split(",")
    if len(fields) != 2:
        return None
    author, reposter = expected_id(fields[0]), expected_id(fields[1])
    if author is None or reposter is None:
        return None
    return reposter, author


def random_lines(seed, n):
    rnd = random.Random(seed)
    # Pieces chosen to hit the edge cases: padding, signs, other blanks, full-width digits, overflow.
    pieces = ["0", "7", "42", "00", "9", " ", "\t", "\r", "\n", ",", "-", "+", ".", "e", "x", " ",
              "　", "７", str(MAX_ID), str(MAX_ID + 1), "18446744073709551616", "007"]
    return [(i, "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 6)))) for i in range(n)]


def test_id_lines_match_plain_rules(spark):
    lines = random_lines(11, 3000)
    df = spark.createDataFrame(lines, "line_no long, line string")
    flags = {r["line_no"]: r["ok"] for r in df.select("line_no", is_id_line("line").alias("ok")).collect()}
    got = sorted(r["id"] for r in valid_ids(df).collect())
    want = sorted(v for v in (expected_id(t) for _, t in lines) if v is not None)
    assert got == want
    assert all(flags[i] == (expected_id(t) is not None) for i, t in lines)


def test_edge_lines_match_plain_rules(spark):
    lines = random_lines(12, 3000) + [(10_000 + i, f"{a}, {b}") for i, (a, b) in
                                      enumerate([(1, 2), (MAX_ID, 3), (MAX_ID + 1, 3), (0, 4)])]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = {r["line_no"]: (r["src"], r["dst"]) for r in parse_edge_lines(df).collect()}
    want = {i: e for i, e in ((i, expected_edge(t)) for i, t in lines) if e is not None}
    assert got == want
    flags = {r["line_no"]: r["ok"] for r in df.select("line_no", is_edge_line("line").alias("ok")).collect()}
    assert all(flags[i] == (i in want) for i, _ in lines)


def test_no_bot_left_in_clean_band_and_sources_score_lowest(spark, data_root):
    from repostlens.operators import bots, graph
    from repostlens.operators.pagerank import pagerank
    from repostlens.plans import edge_graph

    data_dir = f"{data_root}/odd"
    edges = edge_graph.graph_edges(spark, data_dir)
    clean = {r["id"] for r in edge_graph.clean_influencer_band(spark, data_dir, threshold=3).collect()}
    flagged = {r["id"] for r in bots.ratio_bots(edges, 3).collect()}
    assert clean and not clean & flagged
    scores = pagerank(edges)
    lowest = scores.agg(F.min("pagerank")).first()[0]
    sources = graph.degrees(edges).where(F.col("in_degree") == 0).select("id")
    source_scores = [r["pagerank"] for r in scores.join(sources, "id").collect()]
    assert source_scores and all(abs(s - lowest) < 1e-12 for s in source_scores)


def test_count_window_matches_brute_force_over_random_batches(spark, tmp_path):
    import datetime as dt

    from repostlens.sources.tables import TEXT_RECORD_SCHEMA
    from repostlens.streaming.count_window import CountWindow, latest_window, window_log

    rnd = random.Random(21)
    base = dt.datetime(2026, 3, 1)
    seen = []
    handler = CountWindow(spark, str(tmp_path / "state"), 5)
    offset = 0
    for batch_id in range(6):
        batch = []
        for _ in range(rnd.randint(0, 4)):
            # Timestamps jump around, so some records arrive late; ties on time are broken
            # by partition and offset.
            batch.append(("post_text", rnd.randint(0, 1), offset, base + dt.timedelta(minutes=rnd.randint(0, 8)),
                          None, f"text {offset}"))
            offset += 1
        seen.extend(batch)
        handler(spark.createDataFrame(batch, TEXT_RECORD_SCHEMA), batch_id)
        want = sorted(seen, key=lambda r: (r[3], r[1], r[2]), reverse=True)[:5]
        got = sorted((r["partition"], r["offset"]) for r in latest_window(spark, str(tmp_path / "state"), 5).collect())
        assert got == sorted((r[1], r[2]) for r in want)
    log = {r["batch_id"]: r["n_seen"] for r in window_log(spark, str(tmp_path / "state")).collect()}
    assert log[5] == len(seen)


def test_graph_reports_match_brute_force_on_random_multigraph(spark):
    from collections import Counter

    from repostlens.operators import graph

    rnd = random.Random(3)
    edges = [(rnd.randint(1, 12), rnd.randint(1, 12)) for _ in range(80)]
    df = spark.createDataFrame(edges, "src long, dst long")
    outs, ins = Counter(s for s, _ in edges), Counter(d for _, d in edges)
    verts = set(outs) | set(ins)
    want_hist = Counter(("in", ins.get(v, 0)) for v in verts) + Counter(("out", outs.get(v, 0)) for v in verts)
    got_hist = {(r["direction"], r["degree"]): r["n_vertices"] for r in graph.degree_histogram(df).collect()}
    assert got_hist == dict(want_hist)
    pairs = Counter(edges)
    want_mutual = {(a, b): (pairs[(a, b)], pairs[(b, a)]) for (a, b) in pairs if a < b and pairs[(b, a)]}
    got_mutual = {(r["a"], r["b"]): (r["n_ab"], r["n_ba"]) for r in graph.mutual_reposts(df).collect()}
    assert got_mutual == want_mutual
    shares = {(r["src"], r["dst"]): (r["n_reposts"], r["share"]) for r in graph.repost_counts(df).collect()}
    assert shares == {p: (n, n / outs[p[0]]) for p, n in pairs.items()}
