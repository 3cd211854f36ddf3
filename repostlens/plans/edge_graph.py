"""Reports on the repost graph of a landed edge file (table ``edge_lines``).

The edge file is text, one repost per line, 'AUTHOR, REPOSTER'. Every query
parses it strictly, drops malformed lines (``edge_line_rejects`` lists them),
and builds the directed multigraph from reposter to author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repostlens.operators import approx, bots, cliques as cl, graph
from repostlens.operators.components import connected_components
from repostlens.operators.joins import always_shuffled
from repostlens.operators.pagerank import pagerank as pagerank_scores
from repostlens.operators.pagerank import rank_band, top_ranked as top_ranked_scores
from repostlens.plans.sql_parts import DEGREES_CTE, EDGES_CTE, band_cte, pagerank_ctes, ranked_cte
from repostlens.session import cut_lineage
from repostlens.sources.edge_files import edge_line_rejects as line_rejects
from repostlens.sources.edge_files import parse_edge_lines
from repostlens.sources.tables import read_table

OUT_DEGREE_THRESHOLD = 10
TRIANGLE_THRESHOLD = 50
TOP_N = 100


def edge_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines")


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repost edges (src, dst) of the data folder's edge file."""
    return parse_edge_lines(edge_line_table(spark, data_dir)).select("src", "dst")


# -- parsing ---------------------------------------------------------------

def edge_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid edge lines as typed edges: line_no, src (reposter), dst (author)."""
    return parse_edge_lines(edge_line_table(spark, data_dir))


EDGE_CSV_SCAN_SQL = f"WITH {EDGES_CTE} SELECT line_no, src, dst FROM e"


def edge_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge lines that fail to parse, kept verbatim for quarantine: line_no, line."""
    return line_rejects(edge_line_table(spark, data_dir))


EDGE_LINE_REJECTS_SQL = f"""WITH {EDGES_CTE}
SELECT line_no, line FROM edge_lines WHERE line_no NOT IN (SELECT line_no FROM e)"""


# -- vertices and degrees ---------------------------------------------------

def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account at either end of a repost: id."""
    return graph.vertices(graph_edges(spark, data_dir))


VERTICES_SQL = f"WITH {EDGES_CTE} SELECT src AS id FROM e UNION SELECT dst FROM e"


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of accounts in the repost graph: n_vertices."""
    return graph.vertex_count(graph_edges(spark, data_dir))


VERTEX_COUNT_SQL = f"""WITH {EDGES_CTE}
SELECT count(*)::BIGINT AS n_vertices FROM (SELECT src AS id FROM e UNION SELECT dst FROM e)"""


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times each account was reposted: id, in_degree."""
    return graph.in_degrees(graph_edges(spark, data_dir))


IN_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT dst AS id, count(*)::BIGINT AS in_degree FROM e GROUP BY dst"


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reposts each account made: id, out_degree."""
    return graph.out_degrees(graph_edges(spark, data_dir))


OUT_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT src AS id, count(*)::BIGINT AS out_degree FROM e GROUP BY src"


def degree_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that both repost and are reposted: id, in_degree, out_degree."""
    return graph.degree_join(graph_edges(spark, data_dir))


DEGREE_JOIN_SQL = f"""WITH {EDGES_CTE},
i AS (SELECT dst AS id, count(*)::BIGINT AS in_degree FROM e GROUP BY dst),
o AS (SELECT src AS id, count(*)::BIGINT AS out_degree FROM e GROUP BY src)
SELECT i.id, in_degree, out_degree FROM i JOIN o ON i.id = o.id"""


def degree_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out/in repost-degree ratio of accounts with both degrees."""
    return bots.degree_ratio(graph_edges(spark, data_dir))


DEGREE_RATIO_SQL = f"""WITH {EDGES_CTE},
i AS (SELECT dst AS id, count(*)::BIGINT AS in_degree FROM e GROUP BY dst),
o AS (SELECT src AS id, count(*)::BIGINT AS out_degree FROM e GROUP BY src)
SELECT i.id, in_degree, out_degree, out_degree::DOUBLE / in_degree AS ratio FROM i JOIN o ON i.id = o.id"""


def ratio_bots(spark: SparkSession, data_dir: str, threshold: float = bots.RATIO_THRESHOLD) -> DataFrame:
    """Accounts whose out/in ratio is strictly above the threshold (default 1000)."""
    return bots.ratio_bots(graph_edges(spark, data_dir), threshold)


RATIO_BOTS_SQL = f"SELECT * FROM ({DEGREE_RATIO_SQL}) WHERE ratio > 1000"


def high_out_degree(spark: SparkSession, data_dir: str, threshold: int = OUT_DEGREE_THRESHOLD) -> DataFrame:
    """Accounts with more reposts than the threshold, reposted or not: id, out_degree."""
    return bots.high_out_degree(graph_edges(spark, data_dir), threshold)


HIGH_OUT_DEGREE_SQL = f"""WITH {EDGES_CTE}
SELECT src AS id, count(*)::BIGINT AS out_degree FROM e GROUP BY src HAVING count(*) > {OUT_DEGREE_THRESHOLD}"""


def repost_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parallel edges collapsed: src, dst, n_reposts, share of the reposter's reposts."""
    return graph.repost_counts(graph_edges(spark, data_dir))


REPOST_COUNTS_SQL = f"""WITH {EDGES_CTE}
SELECT src, dst, count(*)::BIGINT AS n_reposts,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY src) AS share
FROM e GROUP BY src, dst"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: n_lines, n_edges, n_distinct_edges, n_self_loops, n_vertices, n_no_in, n_no_out."""
    lines = edge_line_table(spark, data_dir)
    stats = graph.graph_summary(lines, lambda table: parse_edge_lines(table).select("src", "dst"))
    columns = ["n_lines", "n_edges", "n_distinct_edges", "n_self_loops", "n_vertices", "n_no_in", "n_no_out"]
    schema = ", ".join(f"{c} bigint" for c in columns)
    return spark.createDataFrame([tuple(int(stats[c] or 0) for c in columns)], schema)


GRAPH_SUMMARY_SQL = f"""WITH {EDGES_CTE}, {DEGREES_CTE}
SELECT (SELECT count(*) FROM edge_lines)::BIGINT AS n_lines,
       (SELECT count(*) FROM e)::BIGINT AS n_edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e))::BIGINT AS n_distinct_edges,
       (SELECT count(*) FROM e WHERE src = dst)::BIGINT AS n_self_loops,
       (SELECT count(*) FROM degs)::BIGINT AS n_vertices,
       (SELECT count(*) FROM degs WHERE in_degree = 0)::BIGINT AS n_no_in,
       (SELECT count(*) FROM degs WHERE out_degree = 0)::BIGINT AS n_no_out"""


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per degree value, for each direction: direction, degree, n_vertices."""
    return graph.degree_histogram(graph_edges(spark, data_dir))


DEGREE_HISTOGRAM_SQL = f"""WITH {EDGES_CTE}, {DEGREES_CTE}
SELECT 'in' AS direction, in_degree AS degree, count(*)::BIGINT AS n_vertices FROM degs GROUP BY in_degree
UNION ALL
SELECT 'out', out_degree, count(*)::BIGINT FROM degs GROUP BY out_degree"""


def mutual_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs a < b reposting each other, with the count each way: a, b, n_ab, n_ba."""
    return graph.mutual_reposts(graph_edges(spark, data_dir))


MUTUAL_REPOSTS_SQL = f"""WITH {EDGES_CTE}
SELECT least(src, dst) AS a, greatest(src, dst) AS b,
       count(*) FILTER (WHERE src < dst)::BIGINT AS n_ab,
       count(*) FILTER (WHERE src > dst)::BIGINT AS n_ba
FROM e WHERE src <> dst GROUP BY 1, 2
HAVING count(*) FILTER (WHERE src < dst) > 0 AND count(*) FILTER (WHERE src > dst) > 0"""


def top_reposted_authors(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The n most reposted accounts: rank, id, in_degree."""
    return top_by(graph.in_degrees(graph_edges(spark, data_dir)), "in_degree", n)


TOP_REPOSTED_AUTHORS_SQL = f"""WITH {EDGES_CTE}
SELECT * FROM (SELECT row_number() OVER (ORDER BY count(*) DESC, dst) AS rank, dst AS id,
                      count(*)::BIGINT AS in_degree FROM e GROUP BY dst) WHERE rank <= {TOP_N}"""


def top_reposters(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The n most active reposters: rank, id, out_degree, in_degree."""
    degs = graph.degrees(graph_edges(spark, data_dir)).where(F.col("out_degree") > 0)
    return top_by(degs, "out_degree", n).select("rank", "id", "out_degree", "in_degree")


TOP_REPOSTERS_SQL = f"""WITH {EDGES_CTE}, {DEGREES_CTE}
SELECT * FROM (SELECT row_number() OVER (ORDER BY out_degree DESC, id) AS rank, id, out_degree, in_degree
               FROM degs WHERE out_degree > 0) WHERE rank <= {TOP_N}"""


def top_by(df: DataFrame, column: str, n: int) -> DataFrame:
    """The n rows with the highest ``column`` (ties by id), numbered from 1 as ``rank``."""
    order = [F.col(column).desc(), F.col("id").asc()]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


# -- PageRank and influencers -------------------------------------------------

def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every account, reset probability 0.1, ten rounds: id, pagerank."""
    return pagerank_scores(graph_edges(spark, data_dir))


PAGERANK_SQL = f"WITH {EDGES_CTE},\n{pagerank_ctes()}\nSELECT id, pagerank FROM pr"


def top_ranked(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The n accounts with the highest PageRank: rank, id, pagerank."""
    return top_ranked_scores(pagerank_scores(graph_edges(spark, data_dir)), n)


TOP_RANKED_SQL = f"WITH {EDGES_CTE},\n{pagerank_ctes()},\n{ranked_cte()}\nSELECT rank, id, pagerank FROM ranked"


def influencers(spark: SparkSession, data_dir: str, top: int = 1000, keep: int = 700) -> DataFrame:
    """The lowest 700 of the 1000 best PageRank scores: rank, id, pagerank."""
    return rank_band(pagerank_scores(graph_edges(spark, data_dir)), top, keep)


INFLUENCERS_SQL = (
    f"WITH {EDGES_CTE},\n{pagerank_ctes()},\n{ranked_cte()},\n{band_cte()}\nSELECT rank, id, pagerank FROM band"
)


def _band_and_degrees(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    return bots.band_report(graph_edges(spark, data_dir), threshold)


def clean_influencer_band(spark: SparkSession, data_dir: str,
                          threshold: float = bots.RATIO_THRESHOLD) -> DataFrame:
    """The influencer band without ratio bots; ranks are not renumbered: rank, id, pagerank."""
    report = _band_and_degrees(spark, data_dir, threshold)
    return report.where(~F.col("is_bot")).select("rank", "id", "pagerank")


def influencer_bot_report(spark: SparkSession, data_dir: str,
                          threshold: float = bots.RATIO_THRESHOLD) -> DataFrame:
    """The influencer band with degrees, ratio and bot flag, for review before removal."""
    return _band_and_degrees(spark, data_dir, threshold).select(
        "rank", "id", "pagerank", "in_degree", "out_degree", "ratio", "is_bot")


_BAND_REPORT = f"""WITH {EDGES_CTE},
{pagerank_ctes()},
{ranked_cte()},
{band_cte()},
{DEGREES_CTE},
report AS (
  SELECT b.rank, b.id, b.pagerank, coalesce(d.in_degree, 0)::BIGINT AS in_degree,
         coalesce(d.out_degree, 0)::BIGINT AS out_degree,
         CASE WHEN coalesce(d.in_degree, 0) > 0 THEN d.out_degree::DOUBLE / d.in_degree END AS ratio
  FROM band b LEFT JOIN degs d ON b.id = d.id
)"""

INFLUENCER_BOT_REPORT_SQL = f"""{_BAND_REPORT}
SELECT rank, id, pagerank, in_degree, out_degree, ratio,
       coalesce(in_degree > 0 AND out_degree > 0 AND ratio > 1000, false) AS is_bot
FROM report"""

CLEAN_INFLUENCER_BAND_SQL = f"""{_BAND_REPORT}
SELECT rank, id, pagerank FROM report WHERE NOT coalesce(in_degree > 0 AND out_degree > 0 AND ratio > 1000, false)"""


# -- triangles ------------------------------------------------------------------

def cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 3-clique of the undirected repost graph: v1 < v2 < v3."""
    return cl.cliques(graph_edges(spark, data_dir))


_PAIRS_CTE = f"""{EDGES_CTE},
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst)"""

_MUTUAL_PAIRS_CTE = f"""{EDGES_CTE},
p AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst
      GROUP BY 1, 2 HAVING count(DISTINCT src < dst) = 2)"""

_TRIANGLES = """
SELECT p1.a AS v1, p1.b AS v2, p2.b AS v3
FROM p p1 JOIN p p2 ON p1.a = p2.a AND p1.b < p2.b JOIN p p3 ON p3.a = p1.b AND p3.b = p2.b"""

CLIQUES_SQL = f"WITH {_PAIRS_CTE} {_TRIANGLES}"

MUTUAL_CLIQUES_SQL = f"WITH {_MUTUAL_PAIRS_CTE} {_TRIANGLES}"


def mutual_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 3-clique whose pairs all repost each other: v1 < v2 < v3."""
    return cl.cliques(graph_edges(spark, data_dir), mutual=True)


def k_cliques(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Every group of k accounts that are all linked by reposts, to find bot rings larger than three: members."""
    return cl.k_cliques(graph_edges(spark, data_dir), k)


K_CLIQUES_SQL = f"""WITH {_PAIRS_CTE}, t AS ({_TRIANGLES})
SELECT [v1, v2, v3, p1.b] AS members FROM t
JOIN p p1 ON p1.a = t.v3 JOIN p p2 ON p2.a = t.v2 AND p2.b = p1.b JOIN p p3 ON p3.a = t.v1 AND p3.b = p1.b"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles each account belongs to: id, n_triangles."""
    return cl.triangle_counts(graph_edges(spark, data_dir))


TRIANGLE_COUNTS_SQL = f"""WITH {_PAIRS_CTE}, t AS ({_TRIANGLES})
SELECT id, count(*)::BIGINT AS n_triangles FROM (
  SELECT v1 AS id FROM t UNION ALL SELECT v2 FROM t UNION ALL SELECT v3 FROM t) GROUP BY id"""


def clique_bots(spark: SparkSession, data_dir: str, threshold: int = TRIANGLE_THRESHOLD,
                mutual: bool = False) -> DataFrame:
    """Accounts in at least the threshold number of triangles: id, n_triangles."""
    return cl.clique_bots(graph_edges(spark, data_dir), threshold, mutual)


CLIQUE_BOTS_SQL = f"SELECT * FROM ({TRIANGLE_COUNTS_SQL}) WHERE n_triangles >= {TRIANGLE_THRESHOLD}"


def bot_accounts(spark: SparkSession, data_dir: str, ratio_threshold: float = bots.RATIO_THRESHOLD,
                 out_threshold: int = OUT_DEGREE_THRESHOLD,
                 triangle_threshold: int = TRIANGLE_THRESHOLD) -> DataFrame:
    """Accounts flagged by degree ratio, out-degree or triangles, with every signal."""
    edges = graph_edges(spark, data_dir)
    tri = cl.triangle_counts(edges)
    report = graph.degrees(edges).join(tri, "id", "left").select(
        "id", "in_degree", "out_degree",
        bots.ratio_column().alias("ratio"),
        F.coalesce("n_triangles", F.lit(0)).cast("long").alias("n_triangles"),
    )
    flagged = report.select(
        "*",
        F.coalesce(bots.is_ratio_bot(ratio_threshold), F.lit(False)).alias("by_ratio"),
        (F.col("out_degree") > F.lit(out_threshold)).alias("by_out_degree"),
        (F.col("n_triangles") >= F.lit(triangle_threshold)).alias("by_cliques"),
    )
    return flagged.where(F.col("by_ratio") | F.col("by_out_degree") | F.col("by_cliques"))


BOT_ACCOUNTS_SQL = f"""WITH {_PAIRS_CTE}, {DEGREES_CTE}, t AS ({_TRIANGLES}),
tc AS (SELECT id, count(*)::BIGINT AS n_triangles FROM (
  SELECT v1 AS id FROM t UNION ALL SELECT v2 FROM t UNION ALL SELECT v3 FROM t) GROUP BY id),
r AS (
  SELECT d.id, d.in_degree, d.out_degree,
         CASE WHEN d.in_degree > 0 THEN d.out_degree::DOUBLE / d.in_degree END AS ratio,
         coalesce(tc.n_triangles, 0)::BIGINT AS n_triangles
  FROM degs d LEFT JOIN tc ON d.id = tc.id
)
SELECT * FROM (
  SELECT *, coalesce(in_degree > 0 AND out_degree > 0 AND ratio > 1000, false) AS by_ratio,
         out_degree > {OUT_DEGREE_THRESHOLD} AS by_out_degree, n_triangles >= {TRIANGLE_THRESHOLD} AS by_cliques
  FROM r) WHERE by_ratio OR by_out_degree OR by_cliques"""


# -- approximate sizing -----------------------------------------------------------

def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of accounts: n_vertices_est."""
    return approx.approx_vertex_count(graph_edges(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate in/out-degree quantiles at 0.5, 0.9, 0.99, 0.999: direction, q, degree."""
    return approx.approx_degree_quantiles(graph_edges(spark, data_dir))


def heavy_reposted_authors(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Accounts receiving at least a phi share of all reposts: id, est_in_degree."""
    return approx.heavy_reposted_authors(graph_edges(spark, data_dir), phi)


# -- reach of the influencers -------------------------------------------------------

def influencer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """The influencer band with how widely each account is reposted.

    Columns: rank, id, pagerank, n_reposts (in-degree), n_reposters (distinct
    accounts reposting it, self-reposts excluded). Many reposts from few
    accounts is a sign of coordinated amplification.
    """
    edges = graph_edges(spark, data_dir)
    band = rank_band(pagerank_scores(edges))
    reach = (
        edges.join(F.broadcast(band.select(F.col("id").alias("dst"))), "dst", "left_semi")
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("n_reposts"),
            F.count_distinct(F.when(F.col("src") != F.col("dst"), F.col("src"))).alias("n_reposters"),
        )
    )
    return band.join(reach, "id", "left").select(
        "rank", "id", "pagerank",
        F.coalesce("n_reposts", F.lit(0)).cast("long").alias("n_reposts"),
        F.coalesce("n_reposters", F.lit(0)).cast("long").alias("n_reposters"),
    )


INFLUENCER_REACH_SQL = f"""WITH {EDGES_CTE},
{pagerank_ctes()},
{ranked_cte()},
{band_cte()}
SELECT b.rank, b.id, b.pagerank, count(e.src)::BIGINT AS n_reposts,
       count(DISTINCT CASE WHEN e.src <> e.dst THEN e.src END)::BIGINT AS n_reposters
FROM band b LEFT JOIN e ON e.dst = b.id GROUP BY b.rank, b.id, b.pagerank"""


def hot_reposters(spark: SparkSession, data_dir: str, n: int = TOP_N,
                  pairs_per_task: int = 2_000_000) -> DataFrame:
    """Reposters with the most distinct authors, and how PageRank splits them.

    Columns: rank, id, n_authors (distinct accounts reposted, self included),
    n_reposts (out-degree), is_hot (more than ``pairs_per_task`` distinct
    authors, so PageRank spreads its pairs over all partitions). An account
    reposting a large, varied set of authors is both a bot signal and the skew
    the ranking job must absorb.
    """
    per_src = (
        graph_edges(spark, data_dir)
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_reposts"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_authors"), F.sum("n_reposts").alias("n_reposts"))
        .select("id", "n_authors", "n_reposts",
                (F.col("n_authors") > F.lit(pairs_per_task)).alias("is_hot"))
    )
    order = [F.col("n_authors").desc(), F.col("id").asc()]
    top = per_src.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "n_authors", "n_reposts", "is_hot")


HOT_REPOSTERS_SQL = f"""WITH {EDGES_CTE}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(DISTINCT dst) DESC, src) AS rank, src AS id,
         count(DISTINCT dst)::BIGINT AS n_authors, count(*)::BIGINT AS n_reposts,
         count(DISTINCT dst) > 2000000 AS is_hot
  FROM e GROUP BY src) WHERE rank <= {TOP_N}"""


def account_groups(edges: DataFrame) -> DataFrame:
    """Accounts joined by chains of reposts in any direction: id, group_id (least id), group_size."""
    linked = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    members = cut_lineage(graph.vertices(edges).join(always_shuffled(linked.withColumnRenamed("node", "id")), "id", "left").select(
        "id", F.coalesce("component", "id").alias("group_id")))
    sizes = cut_lineage(members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")))
    return members.join(always_shuffled(sizes), "group_id").select("id", "group_id", "group_size")


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that no repost links to each other; small closed ones point to bot rings."""
    return account_groups(graph_edges(spark, data_dir))
