"""Streaming jobs over the live feed and the post-text topic, run to completion.

Each job reads its table as a file stream with a declared schema, writes to a
fresh folder under the cluster's checkpoint folder (sink and checkpoint side by
side), runs until the available input is consumed, and returns the sink read
back as a batch DataFrame. The same job functions accept any stream source (a
Kafka subscription, landed files) when called with a DataFrame instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repostlens.operators import bots
from repostlens.session import path_exists, work_path
from repostlens.sources.id_lists import write_ids
from repostlens.sources.tables import LIVE_POST_SCHEMA, TEXT_RECORD_SCHEMA
from repostlens.streaming.count_window import (
    CountWindow, TopicDrift, TopicPublisher, drift_records, latest_window, published_records, window_log,
)
from repostlens.streaming.feed import TEXT_TOPIC, feed_records, followed_rows
from repostlens.streaming.runner import run_foreach_batch, run_stream, run_to_files, table_stream

WINDOW = 200


def live_post_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return table_stream(spark, data_dir, "live_posts", LIVE_POST_SCHEMA, **options)


def text_record_stream(spark: SparkSession, data_dir: str, topic: str = TEXT_TOPIC, **options) -> DataFrame:
    """The records of one topic of the text_records table, as a stream."""
    return table_stream(spark, data_dir, "text_records", TEXT_RECORD_SCHEMA, **options) \
        .where(F.col("topic") == topic)


# -- live feed ----------------------------------------------------------------------

def followed_feed_job(stream: DataFrame, ids: DataFrame, out_dir: str) -> DataFrame:
    """Keep the English posts of ``ids`` from a post stream; returns the sink as a table."""
    run_to_files(followed_rows(stream, ids), f"{out_dir}/rows", f"{out_dir}/checkpoint")
    return stream.sparkSession.read.parquet(f"{out_dir}/rows")


def stream_followed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English live posts of followed accounts, filtered as the feed arrives."""
    from repostlens.plans.feed import followed_ids

    return followed_feed_job(live_post_stream(spark, data_dir), followed_ids(spark, data_dir),
                             work_path(spark, "followed-feed"))


def influencer_feed_job(stream: DataFrame, ids: DataFrame, out_dir: str, topic: str = TEXT_TOPIC,
                        with_author: bool = False, fmt: str = "parquet", **options) -> DataFrame | None:
    """Forward the English posts of ``ids`` as text records.

    By default the records go to files under ``out_dir/records`` and are returned
    as a table. With ``fmt="kafka"`` they are published to ``topic`` (``options``
    carry ``kafka.bootstrap.servers``) and nothing is returned; the checkpoint
    stays under ``out_dir`` either way.
    """
    records = feed_records(stream, ids, topic, with_author)
    if fmt == "kafka":
        run_stream(records.select("topic", "key", "value"), f"{out_dir}/checkpoint", "kafka", **options)
        return None
    run_to_files(records, f"{out_dir}/records", f"{out_dir}/checkpoint")
    return stream.sparkSession.read.parquet(f"{out_dir}/records")


def influencer_feed(spark: SparkSession, data_dir: str, topic: str = TEXT_TOPIC) -> DataFrame:
    """The followed accounts' English live posts as text records: topic, key, value."""
    from repostlens.plans.feed import followed_ids

    return influencer_feed_job(live_post_stream(spark, data_dir), followed_ids(spark, data_dir),
                               work_path(spark, "influencer-feed"), topic)


def bot_free_feed_job(stream: DataFrame, edges: DataFrame, out_dir: str,
                      threshold: float = bots.RATIO_THRESHOLD) -> DataFrame:
    """Forward the English posts of the bot-free influencers of ``edges`` as records under ``out_dir``.

    The first run saves its follow list there; a later run with the same folder
    reuses it and continues after the last forwarded post.
    """
    from repostlens.plans.feed import bot_free_influencers

    spark = stream.sparkSession
    saved = f"{out_dir}/follow_ids"
    if not path_exists(spark, f"{saved}/_SUCCESS"):
        write_ids(bot_free_influencers(spark, edges, threshold).select("id"), saved)
    follow = spark.read.text(saved).select(F.col("value").cast("long").alias("id"))
    return influencer_feed_job(stream, follow, out_dir, with_author=True)


def bot_free_feed(spark: SparkSession, data_dir: str, threshold: float = bots.RATIO_THRESHOLD) -> DataFrame:
    """End to end: bot-free influencers of the edge file, then their English feed as records."""
    from repostlens.plans.edge_graph import graph_edges

    return bot_free_feed_job(live_post_stream(spark, data_dir), graph_edges(spark, data_dir),
                             work_path(spark, "bot-free-feed"), threshold)


def hourly_volume_job(stream: DataFrame, ids: DataFrame, out_dir: str, max_delay: int = 3600) -> DataFrame:
    """Count the English posts of ``ids`` per account and hour of creation, from a live stream.

    A row received more than ``max_delay`` seconds after its creation is late: it is
    counted in ``n_late_rows``, each delivery by itself, and not in ``n_posts``, the
    number of different posts. Returns user_id, hour, n_posts, n_late_rows.

    Redelivered posts are dropped on arrival, with state that a watermark bounds; a copy
    that outlives the state is found when the saved ids are counted. Both kinds of rows go
    to files under ``out_dir``, so a later run with that folder continues the counts.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_micros("created_at") / 3_600_000_000) * 3600)
    late = F.unix_micros("received_at") - F.unix_micros("created_at") > max_delay * 1_000_000
    rows = followed_rows(stream, ids).select(
        "user_id", hour.alias("hour"), "post_id", late.alias("late"),
        # A creation time ahead of the clock must not move the watermark past rows in time.
        F.least("created_at", "received_at").alias("seen_at"))
    in_time = (rows.where(~F.col("late")).withWatermark("seen_at", f"{max_delay + 1} seconds")
               .dropDuplicatesWithinWatermark(["user_id", "hour", "post_id"]))
    kept = [part.select("user_id", "hour", "post_id", "late") for part in (in_time, rows.where("late"))]
    run_to_files(kept[0].unionByName(kept[1]), f"{out_dir}/rows", f"{out_dir}/checkpoint")
    return stream.sparkSession.read.parquet(f"{out_dir}/rows").groupBy("user_id", "hour").agg(
        F.count_distinct(F.when(~F.col("late"), F.col("post_id"))).alias("n_posts"),
        F.count_if("late").alias("n_late_rows"))


def hourly_followed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """English live posts per followed account and hour of creation, late rows counted apart."""
    from repostlens.plans.feed import followed_ids

    return hourly_volume_job(live_post_stream(spark, data_dir), followed_ids(spark, data_dir),
                             work_path(spark, "hourly-volume"))


# -- text topic -----------------------------------------------------------------------

def text_records_job(stream: DataFrame, out_dir: str) -> DataFrame:
    """Keep the records of a topic with their position under ``out_dir``; a later run with the
    same folder continues after the last committed record."""
    run_to_files(stream.select("partition", "offset", "timestamp", "value"), f"{out_dir}/records", f"{out_dir}/checkpoint")
    return stream.sparkSession.read.parquet(f"{out_dir}/records")


def stream_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the post-text topic with their position: partition, offset, timestamp, value."""
    return text_records_job(text_record_stream(spark, data_dir), work_path(spark, "text-records"))


def count_window_job(stream: DataFrame, out_dir: str, n: int = WINDOW, publish: bool = False,
                     **fit_params) -> CountWindow:
    """Run the count window over a record stream; with ``publish`` refit topics on each full window."""
    from repostlens.plans.text_topics import window_topics

    spark = stream.sparkSession
    on_window = None
    if publish:
        on_window = TopicPublisher(f"{out_dir}/published", lambda w: window_topics(w, **fit_params))
    handler = CountWindow(spark, f"{out_dir}/state", n, on_window)
    run_foreach_batch(stream.select("partition", "offset", "timestamp", "value"), handler,
                      f"{out_dir}/checkpoint")
    return handler


def stream_count_window(spark: SparkSession, data_dir: str, n: int = WINDOW) -> DataFrame:
    """The latest 200 post-text records, kept across micro-batches: partition, offset, timestamp, value."""
    out_dir = work_path(spark, "count-window")
    count_window_job(text_record_stream(spark, data_dir), out_dir, n)
    return latest_window(spark, f"{out_dir}/state", n)


def final_window_size(spark: SparkSession, state_dir: str) -> DataFrame:
    """The counts after the last micro-batch: n_seen, n_window, ready (zeros before any batch)."""
    log = window_log(spark, state_dir)
    last = log.orderBy(F.col("batch_id").desc()).limit(1).select("n_seen", "n_window", "ready").collect()
    row = tuple(last[0]) if last else (0, 0, False)
    return spark.createDataFrame([row], "n_seen bigint, n_window bigint, ready boolean")


def stream_window_size(spark: SparkSession, data_dir: str, n: int = WINDOW) -> DataFrame:
    """Records received, records in the window, and whether the model may run."""
    out_dir = work_path(spark, "window-size")
    count_window_job(text_record_stream(spark, data_dir), out_dir, n)
    return final_window_size(spark, f"{out_dir}/state")


def last_published(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Records of the last emitting batch: batch_id, topic, key, value."""
    records = published_records(spark, sink_dir)
    last = records.agg(F.max("batch_id").alias("b")).first()["b"]
    return records.where(F.col("batch_id") == F.lit(last)).select("batch_id", "topic", "key", "value")


def stream_topics(spark: SparkSession, data_dir: str, n: int = WINDOW) -> DataFrame:
    """Topic terms published by the streaming topic job for its last full window."""
    out_dir = work_path(spark, "stream-topics")
    count_window_job(text_record_stream(spark, data_dir), out_dir, n, publish=True)
    return last_published(spark, f"{out_dir}/published")


def topic_history(stream: DataFrame, out_dir: str, n: int = WINDOW) -> DataFrame:
    """Every fit the streaming topic job emitted: batch_id, topic, key, value, term_rank."""
    count_window_job(stream, out_dir, n, publish=True)
    return published_records(stream.sparkSession, f"{out_dir}/published")


def topic_drift_job(stream: DataFrame, out_dir: str, n: int = WINDOW, period_hours: int = 6, **fit_params) -> DataFrame:
    """Refit topics on each full window and compare them with the fit before, kept under ``out_dir``.

    Returns, for all fits so far, period (start of the window's newest period), topic,
    terms, n_shared and previous_topic (see ``TopicDrift``).
    """
    from repostlens.plans.text_topics import window_topics

    drift = TopicDrift(f"{out_dir}/drift", lambda w: window_topics(w, **fit_params), period_hours)
    handler = CountWindow(stream.sparkSession, f"{out_dir}/state", n, drift)
    run_foreach_batch(stream.select("partition", "offset", "timestamp", "value"), handler, f"{out_dir}/checkpoint")
    return drift_records(stream.sparkSession, f"{out_dir}/drift").drop("batch_id")


# -- SQL restatements of the final results ---------------------------------------------

_FOLLOWED_IDS_SQL = (
    "SELECT DISTINCT CASE WHEN TRY_CAST(regexp_extract(line, '^[ \\t\\r\\n]*([0-9]+)[ \\t\\r\\n]*$', 1) AS BIGINT) > 0 "
    "THEN TRY_CAST(regexp_extract(line, '^[ \\t\\r\\n]*([0-9]+)[ \\t\\r\\n]*$', 1) AS BIGINT) END AS id "
    "FROM followed_id_lines"
)

STREAM_FOLLOWED_POSTS_SQL = f"""SELECT id AS post_id, received_at, created_at, "user".id AS user_id, text
FROM live_posts WHERE lang = 'en' AND "user".id IN ({_FOLLOWED_IDS_SQL})"""

INFLUENCER_FEED_SQL = f"""SELECT 'post_text' AS topic, NULL::VARCHAR AS key, text AS value
FROM live_posts WHERE lang = 'en' AND "user".id IN ({_FOLLOWED_IDS_SQL})"""

HOURLY_FOLLOWED_VOLUME_SQL = f"""SELECT "user".id AS user_id, date_trunc('hour', created_at) AS hour,
       count(DISTINCT id) FILTER (WHERE received_at - created_at <= INTERVAL 1 HOUR)::BIGINT AS n_posts,
       count(*) FILTER (WHERE received_at - created_at > INTERVAL 1 HOUR)::BIGINT AS n_late_rows
FROM live_posts WHERE lang = 'en' AND "user".id IN ({_FOLLOWED_IDS_SQL}) GROUP BY ALL"""

STREAM_TEXT_RECORDS_SQL = """SELECT partition, "offset", "timestamp", value FROM text_records WHERE topic = 'post_text'"""

STREAM_COUNT_WINDOW_SQL = f"""SELECT partition, "offset", "timestamp", value FROM text_records WHERE topic = 'post_text'
ORDER BY "timestamp" DESC, partition DESC, "offset" DESC LIMIT {WINDOW}"""

STREAM_WINDOW_SIZE_SQL = f"""SELECT count(*)::BIGINT AS n_seen, least(count(*), {WINDOW})::BIGINT AS n_window,
       count(*) >= {WINDOW} AS ready FROM text_records WHERE topic = 'post_text'"""


def _bot_free_feed_sql() -> str:
    from repostlens.plans.edge_graph import CLEAN_INFLUENCER_BAND_SQL

    return f"""SELECT 'post_text' AS topic, NULL::VARCHAR AS key, text AS value, "user".id AS user_id
FROM live_posts WHERE lang = 'en' AND "user".id IN (SELECT id FROM ({CLEAN_INFLUENCER_BAND_SQL}))"""


BOT_FREE_FEED_SQL = _bot_free_feed_sql()
