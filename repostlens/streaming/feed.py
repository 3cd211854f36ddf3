"""The live feed: English posts of chosen accounts, forwarded as they arrive.

The follow set is static (an id list or a computed influencer set) and the feed
is a stream, so the filter is a stream-static semi-join. It keeps no state:
every micro-batch is filtered on its own, so batch sizes, late rows and restarts
cannot change which rows pass. Redelivered posts pass once per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repostlens.operators.posts import ENGLISH, followed_posts, language_filter
from repostlens.sources.records import to_records

TEXT_TOPIC = "post_text"


def english_followed_stream(posts: DataFrame, ids: DataFrame, langs=ENGLISH) -> DataFrame:
    """Rows of a post stream in ``langs`` written by an account of ``ids`` (column ``id``)."""
    return followed_posts(language_filter(posts, langs), ids)


def followed_rows(posts: DataFrame, ids: DataFrame) -> DataFrame:
    """The qualifying feed rows: post_id, received_at, created_at, user_id, text."""
    return english_followed_stream(posts, ids).select(
        F.col("id").alias("post_id"), "received_at", "created_at",
        F.col("user.id").alias("user_id"), "text")


def feed_records(posts: DataFrame, ids: DataFrame, topic: str = TEXT_TOPIC,
                 with_author: bool = False) -> DataFrame:
    """Text records of the qualifying rows: topic, key (null), value (+ user_id)."""
    kept = english_followed_stream(posts, ids)
    if not with_author:
        return to_records(kept, topic)
    return kept.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
        F.col("text").alias("value"), F.col("user.id").alias("user_id"))
