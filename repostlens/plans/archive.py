"""Jobs and reports over the post archive and the landed id lists.

``build_edges`` is the edge-extraction job: it validates a list of post ids,
resolves them against the archive (a semi-join standing in for the remote
lookup service), keeps the reposts and writes them as author-first edge lines.
The other queries expose its steps: the id scan and its rejects, the flattened
posts, the resolved and unresolved ids, and the graph analyses run directly on
the archive's reposts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repostlens.operators import bots, posts
from repostlens.operators.merge import merge_edges, read_edge_table
from repostlens.operators.pagerank import pagerank as pagerank_scores
from repostlens.operators.pagerank import rank_band
from repostlens.plans.sql_parts import (
    ARCHIVE_EDGES_CTE, DEGREES_CTE, EDGES_CTE, band_cte, id_value, pagerank_ctes, ranked_cte,
)
from repostlens.sources.edge_files import format_edge_line, write_edges
from repostlens.sources.id_lists import distinct_ids, id_rejects, scan_ids, write_ids
from repostlens.sources.tables import read_table


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_archive")


# -- id lists -------------------------------------------------------------------

def post_id_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid post ids of the id list, with the lines behind each: post_id, n_lines."""
    return scan_ids(read_table(spark, data_dir, "post_id_lines"), "post_id")


_POST_IDS_CTE = f"""ids AS (SELECT line_no, line, {id_value('line')} AS post_id FROM post_id_lines)"""

POST_ID_SCAN_SQL = f"""WITH {_POST_IDS_CTE}
SELECT post_id, count(*)::BIGINT AS n_lines FROM ids WHERE post_id IS NOT NULL GROUP BY post_id"""


def post_id_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the post id list that are not valid ids, verbatim: line_no, line."""
    return id_rejects(read_table(spark, data_dir, "post_id_lines"))


POST_ID_REJECTS_SQL = f"WITH {_POST_IDS_CTE} SELECT line_no, line FROM ids WHERE post_id IS NULL"


def followed_id_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid account ids of the follow list: id."""
    return distinct_ids(read_table(spark, data_dir, "followed_id_lines"))


FOLLOWED_ID_SCAN_SQL = f"""SELECT DISTINCT {id_value('line')} AS id FROM followed_id_lines
WHERE {id_value('line')} IS NOT NULL"""


# -- posts ------------------------------------------------------------------------

def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per archive post with its author and original author."""
    return posts.flatten_posts(archive(spark, data_dir))


FLATTEN_POSTS_SQL = """SELECT DISTINCT id AS post_id, created_at AS ts, "user".id AS user_id,
       reposted_status.id AS original_post_id, reposted_status."user".id AS original_user_id, lang, text
FROM post_archive"""


def hydrate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed post ids resolved to archive posts; unknown ids give no row."""
    ids = post_id_scan(spark, data_dir)
    return posts.flatten_posts(posts.hydrate(ids, archive(spark, data_dir))).drop("original_post_id")


HYDRATE_POSTS_SQL = f"""WITH {_POST_IDS_CTE}
SELECT DISTINCT id AS post_id, created_at AS ts, "user".id AS user_id,
       reposted_status."user".id AS original_user_id, lang, text
FROM post_archive WHERE id IN (SELECT post_id FROM ids)"""


def unresolved_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid listed ids that match no archive post: post_id, n_lines."""
    known = archive(spark, data_dir).select(F.col("id").alias("post_id"))
    return post_id_scan(spark, data_dir).join(known, "post_id", "left_anti")


UNRESOLVED_POST_IDS_SQL = f"""SELECT * FROM ({POST_ID_SCAN_SQL}) WHERE post_id NOT IN (SELECT id FROM post_archive)"""


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ids held by several rows: post_id, n_rows, n_versions."""
    return posts.duplicate_posts(archive(spark, data_dir))


DUPLICATE_POSTS_SQL = """SELECT id AS post_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions FROM (
  SELECT id, count(*) AS n FROM post_archive GROUP BY ALL_COLUMNS_PLACEHOLDER
) GROUP BY id HAVING sum(n) > 1""".replace(
    "ALL_COLUMNS_PLACEHOLDER", 'id, created_at, lang, text, "user", reposted_status')


# -- repost edges ------------------------------------------------------------------

def repost_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per distinct archive repost: post_id, src (reposter), dst (original author)."""
    return posts.repost_edges(archive(spark, data_dir))


REPOST_EDGES_SQL = f"WITH {ARCHIVE_EDGES_CTE} SELECT post_id, src, dst FROM e"


def edge_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's repost edges as downloader text lines 'AUTHOR, REPOSTER': post_id, line."""
    return repost_edges(spark, data_dir).select("post_id", format_edge_line().alias("line"))


EDGE_CSV_LINES_SQL = f"WITH {ARCHIVE_EDGES_CTE} SELECT post_id, dst::VARCHAR || ', ' || src::VARCHAR AS line FROM e"


def resolve_edges(id_lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Edges of the listed posts that are reposts: post_id, src, dst.

    Each valid id counts once; the archive is semi-joined to the distinct ids
    and only then flattened, so repeated ids and archive copies change nothing.
    """
    ids = distinct_ids(id_lines, "post_id")
    return posts.repost_edges(posts.hydrate(ids, raw))


def build_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed post ids resolved against the archive, as repost edges: post_id, src, dst."""
    return resolve_edges(read_table(spark, data_dir, "post_id_lines"), archive(spark, data_dir))


BUILD_EDGES_SQL = f"""WITH {_POST_IDS_CTE}, {ARCHIVE_EDGES_CTE}
SELECT post_id, src, dst FROM e WHERE post_id IN (SELECT post_id FROM ids)"""


def build_edges_job(spark: SparkSession, id_lines: DataFrame, raw: DataFrame, edges_path: str,
                    rejects_path: str | None = None, unresolved_path: str | None = None,
                    mode: str = "append") -> DataFrame:
    """The edge-extraction job: validate, resolve, write edge lines; returns the edges.

    Rejected lines (with line numbers) and listed ids that resolve to nothing are
    written for review when paths are given. ``mode`` is the write mode of the
    edge lines; rerunning with "overwrite" gives the same file content.
    """
    if rejects_path:
        id_rejects(id_lines).write.mode("overwrite").parquet(rejects_path)
    edges = resolve_edges(id_lines, raw)
    if unresolved_path:
        known = raw.select(F.col("id").alias("post_id"))
        scan_ids(id_lines, "post_id").join(known, "post_id", "left_anti") \
            .write.mode("overwrite").parquet(unresolved_path)
    write_edges(edges, edges_path, mode)
    return edges


def merge_edge_batches(spark: SparkSession, table_path: str, raw: DataFrame,
                       batches: list[DataFrame]) -> DataFrame:
    """Merge the edges of each id-line batch, in order, into the table at ``table_path``."""
    for lines in batches:
        merge_edges(spark, table_path, resolve_edges(lines, raw))
    return read_edge_table(spark, table_path)


# -- graph analyses on the archive --------------------------------------------------------

def archive_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return repost_edges(spark, data_dir).select("src", "dst")


def archive_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every account of the archive's repost graph: id, pagerank."""
    return pagerank_scores(archive_graph_edges(spark, data_dir))


ARCHIVE_PAGERANK_SQL = f"WITH {ARCHIVE_EDGES_CTE},\n{pagerank_ctes()}\nSELECT id, pagerank FROM pr"


def archive_influencers(spark: SparkSession, data_dir: str, top: int = 1000, keep: int = 700) -> DataFrame:
    """The lowest 700 of the 1000 best PageRank scores on the archive graph: rank, id, pagerank."""
    return rank_band(archive_pagerank(spark, data_dir), top, keep)


ARCHIVE_INFLUENCERS_SQL = (
    f"WITH {ARCHIVE_EDGES_CTE},\n{pagerank_ctes()},\n{ranked_cte()},\n{band_cte()}\n"
    "SELECT rank, id, pagerank FROM band"
)


def archive_bots(spark: SparkSession, data_dir: str, threshold: float = bots.RATIO_THRESHOLD) -> DataFrame:
    """Ratio bots of the archive's repost graph: id, in_degree, out_degree, ratio."""
    return bots.ratio_bots(archive_graph_edges(spark, data_dir), threshold)


ARCHIVE_BOTS_SQL = f"""WITH {ARCHIVE_EDGES_CTE}, {DEGREES_CTE}
SELECT id, in_degree, out_degree, out_degree::DOUBLE / in_degree AS ratio FROM degs
WHERE in_degree > 0 AND out_degree > 0 AND out_degree::DOUBLE / in_degree > 1000"""


def clean_bot_free_ids(ids: DataFrame, edges: DataFrame, threshold: float = bots.RATIO_THRESHOLD
                       ) -> tuple[DataFrame, DataFrame]:
    """Split an id list into (clean ids, bot ids) by the ratio rule over ``edges``."""
    flagged = bots.ratio_bots(edges, threshold).select("id")
    return bots.remove_bots(ids, flagged), flagged


def clean_influencers(spark: SparkSession, data_dir: str, threshold: float = bots.RATIO_THRESHOLD) -> DataFrame:
    """The account list minus ratio bots of the edge-file graph: id."""
    from repostlens.plans.edge_graph import graph_edges

    ids = distinct_ids(read_table(spark, data_dir, "followed_id_lines"))
    clean, _ = clean_bot_free_ids(ids, graph_edges(spark, data_dir), threshold)
    return clean


CLEAN_INFLUENCERS_SQL = f"""WITH {EDGES_CTE}, {DEGREES_CTE}
SELECT * FROM ({FOLLOWED_ID_SCAN_SQL}) WHERE id NOT IN (
  SELECT id FROM degs WHERE in_degree > 0 AND out_degree > 0 AND out_degree::DOUBLE / in_degree > 1000)"""


def write_clean_ids(ids: DataFrame, edges: DataFrame, out_path: str, bots_path: str | None = None,
                    threshold: float = bots.RATIO_THRESHOLD) -> DataFrame:
    """Write the ids that aren't ratio bots of ``edges`` (and the bot ids) as text, one per line; returns the former."""
    clean, flagged = clean_bot_free_ids(ids, edges, threshold)
    if bots_path:
        write_ids(flagged, bots_path)
    write_ids(clean, out_path)
    return clean


def clean_influencers_job(spark: SparkSession, id_list_path: str, edges_path: str, out_path: str,
                          bots_path: str | None = None, threshold: float = bots.RATIO_THRESHOLD) -> DataFrame:
    """Read an id list and an edge file, write the bot-free ids (and the bot ids) as text."""
    from repostlens.sources.edge_files import read_edges
    from repostlens.sources.id_lists import read_ids

    return write_clean_ids(read_ids(spark, id_list_path), read_edges(spark, edges_path), out_path, bots_path, threshold)
