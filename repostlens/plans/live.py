"""Jobs that keep running: the live feed, and the topics of what it forwards.

Each job polls its input at a set interval until it is stopped, also while nothing
arrives. Its position and state lie under its output folder, so a later start with the
same folder goes on where the last one stopped. The two jobs meet only in the records:
files in a shared folder, or a topic of a message broker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from repostlens.plans.streams import WINDOW, live_post_stream
from repostlens.session import make_folder, work_path
from repostlens.sources.records import read_record_stream
from repostlens.streaming.count_window import CountWindow, TopicPublisher, published_records
from repostlens.streaming.feed import TEXT_TOPIC, english_followed_stream
from repostlens.streaming.runner import run_foreach_batch, run_stream

POLL_INTERVAL = "10 seconds"


class PollReport(StreamingQueryListener):
    """Passes on the progress of every poll of every running job: job, batch_id, n_rows, seconds.

    A poll that finds nothing new has no ``batch_id``. A job that ends is reported with its
    ``error``, which is null if it was stopped.
    """

    def __init__(self, report: Callable[[dict], None]):
        self.report = report
        self.jobs: dict[str, str] = {}

    def onQueryStarted(self, event) -> None:
        self.jobs[str(event.id)] = event.name

    def onQueryProgress(self, event) -> None:
        poll = event.progress
        self.report({"job": poll.name, "batch_id": poll.batchId, "n_rows": poll.numInputRows, "seconds": poll.batchDuration / 1000})

    def onQueryIdle(self, event) -> None:
        self.report({"job": self.jobs.get(str(event.id)), "batch_id": None, "n_rows": 0, "seconds": 0.0})

    def onQueryTerminated(self, event) -> None:
        self.report({"job": self.jobs.get(str(event.id)), "error": event.exception})


def start_feed(posts: DataFrame, ids: DataFrame, out_dir: str, every: str = POLL_INTERVAL, topic: str = TEXT_TOPIC,
               fmt: str = "parquet", **options) -> StreamingQuery:
    """Forward the English posts of ``ids`` from a post stream as text records, until stopped.

    File formats write to ``out_dir/records``, each record once. Any other ``fmt`` names a
    streaming sink, such as ``kafka`` with its ``options``; it gets each record at least once.
    A record's timestamp is the time at which its post was received.
    """
    kept = english_followed_stream(posts, ids)
    records = kept.select(
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.col("received_at").alias("timestamp"), F.lit(None).cast("string").alias("key"), F.col("text").alias("value"))
    to_files = fmt in ("parquet", "json", "orc")
    if not to_files:
        records = records.select("topic", "key", "value")
    return run_stream(records, f"{out_dir}/checkpoint", fmt, f"{out_dir}/records" if to_files else None,
                      available_now=False, trigger={"processingTime": every}, name="feed", **options)


def start_topics(records: DataFrame, out_dir: str, every: str = POLL_INTERVAL, n: int = WINDOW,
                 fit: Callable[[DataFrame], DataFrame] | None = None, fmt: str | None = None, **options) -> StreamingQuery:
    """Refit the topics of the latest ``n`` records at each poll that brings any, until stopped.

    The terms are published to files under ``out_dir/published``, or to the sink that
    ``fmt`` and ``options`` name (see ``TopicPublisher``). Nothing is published before
    ``n`` records have arrived. ``fit`` maps a window to topic terms.
    """
    from repostlens.plans.text_topics import window_topics

    publisher = TopicPublisher(None if fmt else f"{out_dir}/published", fit or window_topics, fmt=fmt or "parquet", **options)
    handler = CountWindow(records.sparkSession, f"{out_dir}/state", n, publisher)
    return run_foreach_batch(records.select("partition", "offset", "timestamp", "value"), handler, f"{out_dir}/checkpoint",
                             available_now=False, name="topics", processingTime=every)


def start_live_topics(posts: DataFrame, ids: DataFrame, out_dir: str, every: str = POLL_INTERVAL, n: int = WINDOW,
                      **publish) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the feed and the topic job side by side; the records travel through files under ``out_dir``.

    ``publish`` goes to ``start_topics``. Returns both running jobs.
    """
    spark = posts.sparkSession
    make_folder(spark, f"{out_dir}/feed/records")
    feed = start_feed(posts, ids, f"{out_dir}/feed", every)
    records = read_record_stream(spark, TEXT_TOPIC, fmt="parquet", path=f"{out_dir}/feed/records")
    return feed, start_topics(records, f"{out_dir}/topics", every, n, **publish)


def last_terms(spark: SparkSession, out_dir: str) -> DataFrame:
    """Terms of the last fit that ``start_live_topics`` published to files: topic, term_rank, value."""
    records = published_records(spark, f"{out_dir}/topics/published")
    last = records.agg(F.max("batch_id")).first()[0]
    return records.where(F.col("batch_id") == F.lit(last)).select("topic", "term_rank", "value")


def live_topics(spark: SparkSession, data_dir: str, every: str = "1 second", n: int = WINDOW) -> DataFrame:
    """Topics of the followed accounts' latest live posts, after both jobs have seen all that has landed."""
    from repostlens.plans.feed import followed_ids

    out_dir = work_path(spark, "live-topics")
    jobs = start_live_topics(live_post_stream(spark, data_dir), followed_ids(spark, data_dir), out_dir, every, n)
    try:
        for job in jobs:  # the feed first, as the topics follow from it
            job.processAllAvailable()
    finally:
        for job in jobs:
            job.stop()
    return last_terms(spark, out_dir)
