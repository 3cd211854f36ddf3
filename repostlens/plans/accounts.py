"""Reports on how accounts belong together: whom to follow next, and who moves as one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repostlens.operators import communities as groups
from repostlens.operators.overlap import MIN_SHARED, MIN_SIMILARITY, similar_accounts
from repostlens.operators.pagerank import nearby_rank
from repostlens.plans.edge_graph import graph_edges
from repostlens.plans.feed import followed_ids
from repostlens.sources.tables import read_table


def follow_suggestions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` accounts not yet followed that have the most influence on those followed now.

    Influence flows from the followed accounts to those they repost, and on from there.
    Columns: rank (from 1), id, score; equal scores by id. Scores are exact to 0.000001.
    """
    followed = followed_ids(spark, data_dir)
    order = [F.col("score").desc(), F.col("id").asc()]
    top = nearby_rank(graph_edges(spark, data_dir), followed).join(followed, "id", "left_anti").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "score")


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closely linked accounts of the edge file, even where single reposts join them to others:
    id, community_id (least member), community_size."""
    return groups.communities(graph_edges(spark, data_dir))


def co_reposters(spark: SparkSession, data_dir: str, min_shared: int = MIN_SHARED,
                 min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of accounts that repost largely the same archive posts, a sign of coordinated bots even if
    they never repost each other: id_a, id_b, n_shared, similarity."""
    reposts = read_table(spark, data_dir, "post_archive").select(
        F.col("user.id").alias("id"), F.col("reposted_status.id").alias("post"))
    return similar_accounts(reposts, min_shared, min_similarity)


CO_REPOSTERS_SQL = f"""WITH r AS (
  SELECT DISTINCT "user".id AS id, reposted_status.id AS post FROM post_archive
  WHERE "user".id IS NOT NULL AND reposted_status.id IS NOT NULL),
n AS (SELECT id, count(*) AS n FROM r GROUP BY id),
s AS (SELECT a.id AS id_a, b.id AS id_b, count(*)::BIGINT AS n_shared
      FROM r a JOIN r b ON a.post = b.post AND a.id < b.id GROUP BY a.id, b.id)
SELECT id_a, id_b, n_shared, n_shared::DOUBLE / (na.n + nb.n - n_shared) AS similarity
FROM s JOIN n na ON na.id = id_a JOIN n nb ON nb.id = id_b
WHERE n_shared >= {MIN_SHARED} AND n_shared::DOUBLE / (na.n + nb.n - n_shared) >= {MIN_SIMILARITY}"""
