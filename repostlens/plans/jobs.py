"""End-to-end jobs that write their outputs, as a scheduler would run them.

Each job reads its inputs, does the work of one of the query modules, and writes
every output a downstream step or a reader needs: quarantined input lines,
side outputs (bot ids, the model's input window) and the result itself. Text
id lists are written in "error" mode by default, so a job never silently
replaces an earlier result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repostlens.functions.text import terms as text_terms
from repostlens.operators import bots, topics
from repostlens.operators.graph import vertex_count
from repostlens.operators.pagerank import pagerank, rank_band
from repostlens.operators.posts import latest
from repostlens.session import cut_lineage, path_exists, work_path
from repostlens.sources.edge_files import edge_line_rejects, parse_edge_lines, read_edge_lines
from repostlens.sources.id_lists import distinct_ids, read_ids, write_ids
from repostlens.sources.records import route_topic_terms
from repostlens.sources.tables import read_table
from repostlens.streaming.feed import TEXT_TOPIC, english_followed_stream


@dataclass
class InfluencerResult:
    influencers: DataFrame
    n_vertices: int
    n_rejected_lines: int


def influencers_job(spark: SparkSession, edge_lines: DataFrame, out_path: str,
                    rejects_path: str | None = None, top: int = 1000, keep: int = 700,
                    mode: str = "error") -> InfluencerResult:
    """Rank the accounts of an edge line table and write the influencer ids as text.

    Malformed lines are written to ``rejects_path`` (with their line numbers) when
    given. The band (rank, id, pagerank) is returned with the vertex count. An
    existing ``out_path`` is refused before any work is done, unless ``mode`` allows it.
    """
    if mode == "error" and path_exists(spark, out_path):
        raise FileExistsError(out_path)
    n_rejected = 0
    if rejects_path:
        rejects = edge_line_rejects(edge_lines)
        rejects.write.mode("overwrite").parquet(rejects_path)
        n_rejected = spark.read.parquet(rejects_path).count()
    edges = parse_edge_lines(edge_lines).select("src", "dst")
    n_vertices = vertex_count(edges).first()["n_vertices"]
    band = cut_lineage(rank_band(pagerank(edges), top, keep))
    write_ids(band, out_path, mode)
    return InfluencerResult(band, n_vertices, n_rejected)


def clean_influencer_band_job(spark: SparkSession, edge_lines: DataFrame, out_path: str,
                              bots_path: str | None = None,
                              threshold: float = bots.RATIO_THRESHOLD, mode: str = "error") -> DataFrame:
    """Write the influencer band of an edge line table without ratio bots, as an id list.

    The bots found among the band are written to ``bots_path`` when given.
    """
    edges = parse_edge_lines(edge_lines).select("src", "dst")
    report = bots.band_report(edges, threshold)
    if bots_path:
        write_ids(report.where("is_bot"), bots_path, mode)
    clean = report.where(~F.col("is_bot")).select("rank", "id", "pagerank")
    write_ids(clean, out_path, mode)
    return clean


def influencer_topics_job(spark: SparkSession, archive: DataFrame, live_posts: DataFrame, out_dir: str,
                          n: int = 200, threshold: float = bots.RATIO_THRESHOLD, **fit_params) -> DataFrame:
    """Bot-free archive influencers, then topics of their latest English live posts.

    Writes ``out_dir/influencers`` (id list), ``out_dir/window`` (the posts the fit
    used) and ``out_dir/topics`` (topic, term_rank, term, weight); returns the topics.
    """
    from repostlens.operators.posts import repost_edges
    from repostlens.plans.feed import bot_free_influencers, influencer_window

    edges = repost_edges(archive).select("src", "dst")
    clean = bot_free_influencers(spark, edges, threshold)
    write_ids(clean, f"{out_dir}/influencers")
    ids = spark.read.text(f"{out_dir}/influencers").select(F.col("value").cast("long").alias("id"))
    window = influencer_window(live_posts, ids, n).select(
        F.col("id").alias("post_id"), "created_at", F.col("user.id").alias("user_id"), "text")
    window.write.mode("error").parquet(f"{out_dir}/window")
    saved = spark.read.parquet(f"{out_dir}/window")
    docs = saved.select("post_id", "created_at", text_terms(F.col("text")).alias("terms"))
    result = topics.trending_terms(docs, ["post_id", "created_at"], num_partitions=1, **fit_params)
    result.write.mode("error").parquet(f"{out_dir}/topics")
    return spark.read.parquet(f"{out_dir}/topics")


def ids_to_topics_job(spark: SparkSession, id_lines: DataFrame, archive: DataFrame, live_posts: DataFrame,
                      out_dir: str, n: int = 200, threshold: float = bots.RATIO_THRESHOLD, **fit_params) -> DataFrame:
    """From a list of post ids to current topics, each step reading the files of the one before.

    Writes under ``out_dir``: ``edges`` (text lines), ``influencers``, ``clean_influencers``
    and ``bots`` (id lists), ``records`` (the English live posts of the clean influencers as
    topic records), ``window`` (the latest ``n`` of them), ``topics`` and ``published`` (one
    record per term, one folder per output topic). Returns the topics: topic, term_rank,
    term, weight; no rows while fewer than ``n`` records have arrived.
    """
    from repostlens.plans.archive import build_edges_job, clean_influencers_job

    build_edges_job(spark, id_lines, archive, f"{out_dir}/edges", f"{out_dir}/rejected_ids",
                    f"{out_dir}/unresolved_ids", mode="error")
    influencers_job(spark, read_edge_lines(spark, f"{out_dir}/edges"), f"{out_dir}/influencers")
    clean_influencers_job(spark, f"{out_dir}/influencers", f"{out_dir}/edges", f"{out_dir}/clean_influencers",
                          f"{out_dir}/bots", threshold)

    feed = english_followed_stream(live_posts, read_ids(spark, f"{out_dir}/clean_influencers"))
    feed.select(F.lit(TEXT_TOPIC).alias("topic"), F.lit(None).cast("string").alias("key"), F.col("text").alias("value"),
                F.col("received_at").alias("timestamp")).write.parquet(f"{out_dir}/records")

    order = ["timestamp", "value"]
    latest(spark.read.parquet(f"{out_dir}/records"), n, order).write.parquet(f"{out_dir}/window")
    window = spark.read.parquet(f"{out_dir}/window")
    docs = window.select(*order, text_terms(F.col("value")).alias("terms"))
    if window.count() < n:
        docs = docs.limit(0)
    topics.trending_terms(docs, order, num_partitions=1, **fit_params).write.parquet(f"{out_dir}/topics")
    result = spark.read.parquet(f"{out_dir}/topics")
    route_topic_terms(result).write.partitionBy("topic").parquet(f"{out_dir}/published")
    return result


def ids_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics that the bot-free influencers among the listed posts' accounts write about now."""
    return ids_to_topics_job(spark, *[read_table(spark, data_dir, name) for name in
                                      ("post_id_lines", "post_archive", "live_posts")], work_path(spark, "ids-to-topics"))


# -- the jobs on the tables of a data folder ------------------------------------------------
# Each writes all its outputs under ``out_dir``, by default a new folder under the checkpoint folder.

def build_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Repost edges of the listed posts (post_id, src, dst); writes edges, rejected_lines and unresolved_ids."""
    from repostlens.plans.archive import build_edges_job

    out = out_dir or work_path(spark, "build-edges")
    return build_edges_job(spark, read_table(spark, data_dir, "post_id_lines"), read_table(spark, data_dir, "post_archive"),
                           f"{out}/edges", f"{out}/rejected_lines", f"{out}/unresolved_ids", mode)


def influencers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The influencer rank band (rank, id, pagerank); writes influencers and rejected_lines."""
    out = out_dir or work_path(spark, "influencers")
    return influencers_job(spark, read_table(spark, data_dir, "edge_lines"), f"{out}/influencers", f"{out}/rejected_lines").influencers


def clean_influencer_band(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The influencer rank band without ratio bots (rank, id, pagerank); writes clean_influencers and bots."""
    out = out_dir or work_path(spark, "clean-band")
    return clean_influencer_band_job(spark, read_table(spark, data_dir, "edge_lines"), f"{out}/clean_influencers", f"{out}/bots")


def clean_influencers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The listed accounts that aren't ratio bots (id); writes clean_influencers and bots."""
    from repostlens.plans.archive import write_clean_ids

    out = out_dir or work_path(spark, "clean-influencers")
    ids = distinct_ids(read_table(spark, data_dir, "followed_id_lines"))
    edges = parse_edge_lines(read_table(spark, data_dir, "edge_lines"))
    return write_clean_ids(ids, edges, f"{out}/clean_influencers", f"{out}/bots")


def influencer_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Topics of the bot-free archive influencers (topic, term_rank, term, weight); writes influencers, window and topics."""
    return influencer_topics_job(spark, read_table(spark, data_dir, "post_archive"), read_table(spark, data_dir, "live_posts"),
                                 out_dir or work_path(spark, "influencer-topics"))
