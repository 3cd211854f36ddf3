"""Streaming jobs that keep an answer per account up to date while posts arrive.

Every job takes a post stream and an output folder. It runs until the available input is
used up, keeps its position and state under the folder, and goes on from there when it is
started with the same folder again. Batch sizes and redelivered posts don't change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repostlens.operators.bots import RATIO_THRESHOLD, is_ratio_bot
from repostlens.plans.streams import live_post_stream
from repostlens.session import work_path
from repostlens.sources.tables import ARCHIVE_POST_SCHEMA
from repostlens.streaming.feed import english_followed_stream
from repostlens.streaming.kept import KeptTable, RunningSums
from repostlens.streaming.runner import run_foreach_batch, run_to_files, table_stream


def archive_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return table_stream(spark, data_dir, "post_archive", ARCHIVE_POST_SCHEMA, **options)


# -- bots ---------------------------------------------------------------------------------

def bot_watch_job(archive: DataFrame, live: DataFrame, out_dir: str, threshold: float = RATIO_THRESHOLD) -> DataFrame:
    """Repost degrees and bot flag of every account over two post streams: id, in_degree, out_degree, is_bot.

    The archive is a stream too, so it is read once and never again. Ids of counted posts
    are kept in the stream's state, which grows with the number of reposts; for large
    archives use the RocksDB state store. A batch then adds the degrees of its new reposts.
    """
    spark = live.sparkSession
    edges = [posts.where(F.col("reposted_status.user.id").isNotNull()).select(
        "id", F.col("user.id").alias("src"), F.col("reposted_status.user.id").alias("dst")) for posts in (archive, live)]
    degrees = RunningSums(spark, f"{out_dir}/degrees", "id", ["in_degree", "out_degree"])

    def count(new: DataFrame, batch_id: int) -> None:
        ends = new.select(F.inline(F.array(
            F.struct(F.col("src").alias("id"), F.lit(0).alias("in_degree"), F.lit(1).alias("out_degree")),
            F.struct(F.col("dst").alias("id"), F.lit(1).alias("in_degree"), F.lit(0).alias("out_degree")))))
        degrees.add(ends.groupBy("id").agg(F.sum("in_degree").alias("in_degree"), F.sum("out_degree").alias("out_degree")), batch_id)

    run_foreach_batch(edges[0].unionByName(edges[1]).dropDuplicates(["id"]), count, f"{out_dir}/checkpoint")
    return degrees.read().withColumn("is_bot", F.coalesce(is_ratio_bot(threshold), F.lit(False)))


def bot_watch(spark: SparkSession, data_dir: str, threshold: float = RATIO_THRESHOLD) -> DataFrame:
    """Repost degrees and bot flag of every account, with live reposts counted on top of the archive."""
    return bot_watch_job(archive_stream(spark, data_dir), live_post_stream(spark, data_dir), work_path(spark, "bot-watch"), threshold)


BOT_WATCH_SQL = """WITH e AS (
  SELECT id, any_value("user".id) AS src, any_value(reposted_status."user".id) AS dst
  FROM (SELECT id, "user", reposted_status FROM post_archive UNION ALL SELECT id, "user", reposted_status FROM live_posts)
  WHERE reposted_status."user".id IS NOT NULL GROUP BY id),
d AS (SELECT id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree FROM (
  SELECT src AS id, 0 AS i, 1 AS o FROM e UNION ALL SELECT dst, 1, 0 FROM e) GROUP BY id)
SELECT *, in_degree > 0 AND out_degree > 0 AND out_degree::DOUBLE / greatest(in_degree, 1) > 1000 AS is_bot FROM d"""


# -- timelines ----------------------------------------------------------------------------

TIMELINE_POSTS = 20
_TIMELINE = "user_id bigint, post_id bigint, ts timestamp, text string"


def _latest_by_account(posts: DataFrame, n: int) -> DataFrame:
    """The ``n`` latest different posts of each account, with ``post_rank`` from 1."""
    once = posts.groupBy("user_id", "post_id").agg(F.max("ts").alias("ts"), F.max("text").alias("text"))
    order = Window.partitionBy("user_id").orderBy(F.col("ts").desc(), F.col("post_id").desc())
    return once.withColumn("post_rank", F.row_number().over(order)).where(F.col("post_rank") <= n)


def timelines_job(posts: DataFrame, ids: DataFrame, out_dir: str, n: int = TIMELINE_POSTS) -> DataFrame:
    """The ``n`` latest English posts of each account of ``ids``: user_id, post_rank, post_id, ts, text.

    Between batches at most ``n`` posts an account are kept. A batch is cut down to as many
    before it meets them, so an account that posts a lot costs no more than others. Only a
    copy that outlives its post here can change anything: it counts as a new post.
    """
    kept = KeptTable(posts.sparkSession, f"{out_dir}/timelines", _TIMELINE)

    def advance(new: DataFrame, batch_id: int) -> None:
        newest = _latest_by_account(new, n).drop("post_rank")
        kept.write(_latest_by_account(kept.read(batch_id)[1].unionByName(newest), n), batch_id)

    rows = english_followed_stream(posts, ids).select(
        F.col("user.id").alias("user_id"), F.col("id").alias("post_id"), F.col("created_at").alias("ts"), "text")
    run_foreach_batch(rows, advance, f"{out_dir}/checkpoint")
    return _latest_by_account(kept.read()[1], n).select("user_id", "post_rank", "post_id", "ts", "text")


def account_timelines(spark: SparkSession, data_dir: str, n: int = TIMELINE_POSTS) -> DataFrame:
    """The latest English live posts of each followed account, so that loud ones don't crowd out the others."""
    from repostlens.plans.feed import followed_ids

    return timelines_job(live_post_stream(spark, data_dir), followed_ids(spark, data_dir), work_path(spark, "timelines"), n)


ACCOUNT_TIMELINES_SQL = f"""WITH f AS (SELECT DISTINCT TRY_CAST(regexp_extract(line, '^[ \\t\\r\\n]*([0-9]+)[ \\t\\r\\n]*$', 1) AS BIGINT) AS id
  FROM followed_id_lines),
p AS (SELECT "user".id AS user_id, id AS post_id, max(created_at) AS ts, max(text) AS text
  FROM live_posts WHERE lang = 'en' AND "user".id IN (SELECT id FROM f WHERE id > 0) GROUP BY ALL)
SELECT user_id, (row_number() OVER latest)::INTEGER AS post_rank, post_id, ts, text FROM p
WINDOW latest AS (PARTITION BY user_id ORDER BY ts DESC, post_id DESC) QUALIFY post_rank <= {TIMELINE_POSTS}"""


# -- repost speed -------------------------------------------------------------------------

def repost_speed_job(posts: DataFrame, out_dir: str, max_delay: int = 24 * 3600, lateness: int = 3600) -> DataFrame:
    """How soon each account reposts: id, n_reposts, n_timed, shortest_s, mean_s.

    ``posts`` is a stream in about the order of ``created_at``. A repost is timed if its
    original came at most ``max_delay`` seconds before it. Posts wait for each other no longer
    than that and ``lateness``, the seconds by which a post may arrive out of order; a pair
    of which one comes later still stays untimed. Reposts without an original count in
    ``n_reposts`` alone. Pairs are matched on the stream and repeats are dropped when the
    saved pairs are counted.
    """
    spark = posts.sparkSession
    seen = posts.select("id", "created_at", F.col("user.id").alias("user_id"), F.col("reposted_status.id").alias("original_id"))
    reposts = seen.where("original_id IS NOT NULL")
    run_to_files(reposts.select("id", "user_id"), f"{out_dir}/reposts", f"{out_dir}/reposts_checkpoint")

    made = reposts.withWatermark("created_at", f"{lateness} seconds").alias("r")
    originals = seen.select("id", "created_at").withWatermark("created_at", f"{lateness} seconds").alias("o")
    timed = made.join(originals, F.expr(
        f"r.original_id = o.id AND r.created_at >= o.created_at AND r.created_at <= o.created_at + INTERVAL {max_delay} SECONDS"))
    delay = (F.unix_micros("r.created_at") - F.unix_micros("o.created_at")).alias("delay")
    run_to_files(timed.select(F.col("r.id").alias("id"), delay), f"{out_dir}/timed", f"{out_dir}/timed_checkpoint")

    # Repeated posts are dropped per post, in every task first.
    delays = spark.read.schema("id bigint, delay bigint").parquet(f"{out_dir}/timed").groupBy("id").agg(F.min("delay").alias("delay"))
    each = spark.read.schema("id bigint, user_id bigint").parquet(f"{out_dir}/reposts").groupBy("id").agg(F.min("user_id").alias("user_id"))
    return each.join(delays, "id", "left").groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_reposts"), F.count("delay").alias("n_timed"),
        (F.min("delay") / 1e6).alias("shortest_s"), (F.avg("delay") / 1e6).alias("mean_s"))


def repost_speed(spark: SparkSession, data_dir: str, max_delay: int = 24 * 3600) -> DataFrame:
    """How soon after a post each account reposts it, to spot bots that repost within seconds."""
    return repost_speed_job(archive_stream(spark, data_dir), work_path(spark, "repost-speed"), max_delay)


REPOST_SPEED_SQL = """WITH p AS (SELECT id, any_value("user".id) AS user_id, any_value(reposted_status.id) AS original_id,
       any_value(created_at) AS created_at FROM post_archive GROUP BY id),
t AS (SELECT r.id, r.user_id, epoch_us(r.created_at) - epoch_us(o.created_at) AS delay FROM p r
      LEFT JOIN p o ON o.id = r.original_id AND r.created_at >= o.created_at AND r.created_at <= o.created_at + INTERVAL 24 HOUR
      WHERE r.original_id IS NOT NULL)
SELECT user_id AS id, count(*)::BIGINT AS n_reposts, count(delay)::BIGINT AS n_timed,
       min(delay) / 1e6 AS shortest_s, avg(delay) / 1e6 AS mean_s FROM t GROUP BY user_id"""
