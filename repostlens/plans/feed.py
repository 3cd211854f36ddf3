"""Batch reports over the live post feed (table ``live_posts``).

The feed is filtered to English posts of chosen accounts: the followed list, or
the bot-free influencers found on a repost graph. Copies of a post (redelivered
or replayed rows) count as separate rows where the feed is forwarded, and as one
post where posts are ranked or modelled.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repostlens.functions.text import terms as text_terms
from repostlens.operators import bots, topics
from repostlens.operators.joins import bounded_broadcast
from repostlens.operators.posts import ENGLISH, followed_posts as by_authors
from repostlens.operators.posts import language_filter as by_language, latest
from repostlens.plans.sql_parts import id_value
from repostlens.session import cut_lineage, work_path
from repostlens.sources.id_lists import distinct_ids, write_ids
from repostlens.sources.tables import read_table

WINDOW = 200
POST_ORDER = ("created_at", "id")


def live_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_posts")


def followed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_ids(read_table(spark, data_dir, "followed_id_lines"))


def english_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_authors(by_language(live_posts(spark, data_dir), ENGLISH), followed_ids(spark, data_dir))


_FOLLOWED_CTE = f"""f AS (SELECT DISTINCT {id_value('line')} AS id FROM followed_id_lines)"""


def language_filter(spark: SparkSession, data_dir: str, langs=ENGLISH) -> DataFrame:
    """Live posts in the given languages (default English): post_id, received_at, user_id, text."""
    return by_language(live_posts(spark, data_dir), langs).select(
        F.col("id").alias("post_id"), "received_at", F.col("user.id").alias("user_id"), "text")


LANGUAGE_FILTER_SQL = """SELECT id AS post_id, received_at, "user".id AS user_id, text
FROM live_posts WHERE lang = 'en'"""


def followed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live posts by followed accounts, any language: post_id, received_at, user_id, lang, text."""
    return by_authors(live_posts(spark, data_dir), followed_ids(spark, data_dir)).select(
        F.col("id").alias("post_id"), "received_at", F.col("user.id").alias("user_id"), "lang", "text")


FOLLOWED_POSTS_SQL = f"""WITH {_FOLLOWED_CTE}
SELECT id AS post_id, received_at, "user".id AS user_id, lang, text
FROM live_posts WHERE "user".id IN (SELECT id FROM f)"""


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: id, created_at, user_id, text.

    Copies of a post share id, time, author and text, but a redelivered copy may
    miss a field; the aggregation keeps the non-null value, so the result does
    not depend on which copy arrives first.
    """
    return posts.groupBy("id").agg(
        F.max("created_at").alias("created_at"),
        F.max("user.id").alias("user_id"),
        F.max("text").alias("text"),
    )


def latest_posts(spark: SparkSession, data_dir: str, n: int = WINDOW) -> DataFrame:
    """The 200 most recent distinct English posts by followed accounts: post_id, ts, user_id, text."""
    posts = english_followed(spark, data_dir)
    # Ranked by id and time alone; only the texts of the kept posts are moved.
    newest = latest(posts.groupBy("id").agg(F.max("created_at").alias("created_at")), n, POST_ORDER)
    window = distinct_posts(posts.join(bounded_broadcast(newest.select("id")), "id", "left_semi"))
    return window.select(F.col("id").alias("post_id"), F.col("created_at").alias("ts"), "user_id", "text")


LATEST_POSTS_SQL = f"""WITH {_FOLLOWED_CTE}
SELECT id AS post_id, max(created_at) AS ts, max("user".id) AS user_id, max(text) AS text
FROM live_posts WHERE lang = 'en' AND "user".id IN (SELECT id FROM f) GROUP BY id
ORDER BY ts DESC, post_id DESC LIMIT {WINDOW}"""


def followed_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """English feed volume per followed account: id, n_rows, n_posts, last_created_at."""
    ids = followed_ids(spark, data_dir)
    volume = (
        english_followed(spark, data_dir)
        .groupBy(F.col("user.id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("id").alias("n_posts"),
            F.max("created_at").alias("last_created_at"),
        )
    )
    return ids.join(volume, "id", "left").select(
        "id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"),
        "last_created_at",
    )


FOLLOWED_FEED_VOLUME_SQL = f"""WITH {_FOLLOWED_CTE}
SELECT f.id, count(p.id)::BIGINT AS n_rows, count(DISTINCT p.id)::BIGINT AS n_posts,
       max(p.created_at) AS last_created_at
FROM f LEFT JOIN live_posts p ON p."user".id = f.id AND p.lang = 'en'
WHERE f.id IS NOT NULL GROUP BY f.id"""


def post_topics(posts: DataFrame, **fit_params) -> DataFrame:
    """Topic terms of posts (one document per row, keyed by id)."""
    docs = posts.select("id", text_terms(F.col("text")).alias("terms"))
    return topics.trending_terms(docs, ["id"], **fit_params)


def feed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three topics over all distinct English posts of followed accounts, six terms each."""
    return post_topics(distinct_posts(english_followed(spark, data_dir)))


def account_topics(spark: SparkSession, data_dir: str, **fit_params) -> DataFrame:
    """How much each followed account writes about each topic of the feed.

    The model is that of ``feed_topics``; posts without terms count for nothing. One row
    per account and topic: user_id, topic, n_posts, share (mean proportion of the topic in
    the account's posts) and terms (the topic's heaviest terms).
    """
    docs = distinct_posts(english_followed(spark, data_dir)).select(
        "id", "user_id", text_terms(F.col("text")).alias("terms")).where(F.size("terms") > 0)
    model, words = topics.fit_topics(docs, ["id"], **fit_params)
    if model is None:
        return spark.createDataFrame([], "user_id long, topic int, n_posts long, share double, terms array<string>")
    parts = vector_to_array("topicDistribution")
    k = model.getK()
    shares = (model.transform(topics.vectorize(docs, words)).withColumn("_parts", parts).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("n_posts"), F.array(*[F.avg(F.col("_parts")[i]) for i in range(k)]).alias("_shares"))
              .select("user_id", "n_posts", F.posexplode("_shares").alias("topic", "share")))
    heaviest = topics.topic_terms(model, words).groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("term_rank", "term")))["term"].alias("terms"))
    return shares.join(F.broadcast(heaviest), "topic").select("user_id", "topic", "n_posts", "share", "terms")


def bot_free_influencers(spark: SparkSession, edges: DataFrame,
                         threshold: float = bots.RATIO_THRESHOLD) -> DataFrame:
    """The influencer band of ``edges`` minus ratio bots: rank, id, pagerank (at most 700 rows)."""
    report = bots.band_report(edges, threshold)
    return report.where(~F.col("is_bot")).select("rank", "id", "pagerank")


def influencer_window(posts: DataFrame, influencer_ids: DataFrame, n: int = WINDOW) -> DataFrame:
    """The ``n`` latest English posts (by created_at, id) written by the given accounts.

    The influencer set is a rank band, at most 700 ids, so it is broadcast.
    """
    english = by_language(posts, ENGLISH)
    authored = english.join(bounded_broadcast(influencer_ids.select(F.col("id").alias("_author"))),
                            F.col("user.id") == F.col("_author"), "left_semi")
    return latest(authored, n, POST_ORDER)


def influencer_topics(spark: SparkSession, data_dir: str, n: int = WINDOW) -> DataFrame:
    """Topics of the latest 200 English live posts of bot-free archive influencers."""
    from repostlens.plans.archive import archive_graph_edges

    influencers = bot_free_influencers(spark, archive_graph_edges(spark, data_dir))
    window = influencer_window(live_posts(spark, data_dir), influencers, n)
    # Rows equal in (id, received_at) are exact replays, so this key orders the
    # documents deterministically for the model's mini-batches.
    docs = window.select("id", "received_at", text_terms(F.col("text")).alias("terms"))
    return topics.trending_terms(docs, ["id", "received_at"], num_partitions=1)


LATE_AFTER_SECONDS = 60


def feed_delay(spark: SparkSession, data_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """How late each followed account's English posts land in the feed.

    Columns: id, n_rows, n_late (rows received more than ``late_after`` seconds
    after they were created), max_delay_seconds (null without rows). It sizes
    the watermark an event-time job over the feed needs.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    per_account = (
        english_followed(spark, data_dir)
        .groupBy(F.col("user.id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(delay > F.lit(late_after * 1_000_000), 1)).alias("n_late"),
            (F.max(delay) / F.lit(1_000_000.0)).alias("max_delay_seconds"),
        )
    )
    return followed_ids(spark, data_dir).join(per_account, "id", "left").select(
        "id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
        "max_delay_seconds",
    )


FEED_DELAY_SQL = f"""WITH {_FOLLOWED_CTE}
SELECT f.id, count(p.id)::BIGINT AS n_rows,
       count(*) FILTER (WHERE epoch_us(p.received_at) - epoch_us(p.created_at) > {LATE_AFTER_SECONDS} * 1000000)::BIGINT
         AS n_late,
       max(epoch_us(p.received_at) - epoch_us(p.created_at)) / 1000000.0 AS max_delay_seconds
FROM f LEFT JOIN live_posts p ON p."user".id = f.id AND p.lang = 'en'
WHERE f.id IS NOT NULL GROUP BY f.id"""


def spreading_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that the live feed reposts: post_id, author_id, n_reposts, n_accounts, last_repost_at and the
    text where the archive has the post.

    Reposts delivered again count once. Per post they are first reduced to distinct
    reposts, so a post that everyone reposts stays spread over the cluster.
    """
    reposts = live_posts(spark, data_dir).where("reposted_status.id IS NOT NULL").groupBy(
        F.col("reposted_status.id").alias("post_id"), F.col("id").alias("repost_id"), F.col("user.id").alias("account")).agg(
        F.max("reposted_status.user.id").alias("author_id"), F.max("created_at").alias("created_at"))
    spread = reposts.groupBy("post_id").agg(
        F.max("author_id").alias("author_id"), F.count_distinct("repost_id").alias("n_reposts"),
        F.count_distinct("account").alias("n_accounts"), F.max("created_at").alias("last_repost_at"))
    archive = read_table(spark, data_dir, "post_archive").select(F.col("id").alias("post_id"), "text")
    texts = archive.join(spread.select("post_id"), "post_id", "left_semi").groupBy("post_id").agg(F.max("text").alias("text"))
    return spread.join(texts, "post_id", "left")


SPREADING_POSTS_SQL = """SELECT p.*, a.text FROM (
  SELECT reposted_status.id AS post_id, max(reposted_status."user".id) AS author_id, count(DISTINCT id)::BIGINT AS n_reposts,
         count(DISTINCT "user".id)::BIGINT AS n_accounts, max(created_at) AS last_repost_at
  FROM live_posts WHERE reposted_status.id IS NOT NULL GROUP BY reposted_status.id) p
LEFT JOIN (SELECT id, max(text) AS text FROM post_archive GROUP BY id) a ON a.id = p.post_id"""


def refresh_follow_list(edges: DataFrame, followed: DataFrame, out_dir: str,
                        threshold: float = bots.RATIO_THRESHOLD) -> DataFrame:
    """Write the bot-free influencers of ``edges`` as the new follow list under ``out_dir``, one id per
    line, and report how it differs from ``followed``: id, action (add, keep, drop), rank, is_bot."""
    new = cut_lineage(bot_free_influencers(edges.sparkSession, edges, threshold).select("id", "rank"))
    write_ids(new, f"{out_dir}/follow_ids")
    old = followed.select("id").distinct().withColumn("followed", F.lit(True))
    flagged = bots.ratio_bots(edges, threshold).select("id").withColumn("bot", F.lit(True))
    action = F.when(F.col("rank").isNull(), "drop").when(F.col("followed"), "keep").otherwise("add")
    return new.join(old, "id", "full").join(flagged, "id", "left").select(
        "id", action.alias("action"), "rank", F.coalesce("bot", F.lit(False)).alias("is_bot"))


def follow_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to add to, keep on and drop from the follow list, by the influencers of the edge file."""
    from repostlens.plans.edge_graph import graph_edges

    return refresh_follow_list(graph_edges(spark, data_dir), followed_ids(spark, data_dir), work_path(spark, "follow-list"))
