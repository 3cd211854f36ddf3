"""Posts: flattening, repost edges, id resolution and feed filters.

Raw posts are nested records (author in ``user.id``, the reposted post in
``reposted_status``). Archives may hold exact copies of a row; copies share the
id and are collapsed with a distinct on the id, which Spark plans as a partial
aggregation, so even a heavily copied post is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repostlens.operators.joins import DEFAULT_BROADCAST_ROWS, salted_semi_join

ENGLISH = ("en",)


def flatten_posts(raw: DataFrame) -> DataFrame:
    """One typed row per distinct post id.

    Columns: post_id, ts, user_id, original_post_id, original_user_id, lang, text.
    """
    return raw.dropDuplicates(["id"]).select(
        F.col("id").alias("post_id"),
        F.col("created_at").alias("ts"),
        F.col("user.id").alias("user_id"),
        F.col("reposted_status.id").alias("original_post_id"),
        F.col("reposted_status.user.id").alias("original_user_id"),
        "lang",
        "text",
    )


def reposts(raw: DataFrame) -> DataFrame:
    """Raw posts that are reposts: the reposted post and its author are known."""
    return raw.where(F.col("reposted_status.user.id").isNotNull())


def repost_edges(raw: DataFrame) -> DataFrame:
    """One edge per distinct repost: (post_id, src = reposter, dst = original author).

    The repost filter runs before the distinct so it can be pushed into the scan.
    """
    return (
        reposts(raw)
        .select(
            F.col("id").alias("post_id"),
            F.col("user.id").alias("src"),
            F.col("reposted_status.user.id").alias("dst"),
        )
        .dropDuplicates(["post_id"])
    )


def hydrate(ids: DataFrame, raw: DataFrame, key: str = "post_id") -> DataFrame:
    """Raw posts whose id is listed in ``ids`` (column ``key``); unknown ids give nothing."""
    return raw.join(ids.select(F.col(key).alias("id")), "id", "left_semi")


def language_filter(posts: DataFrame, langs: Iterable[str] = ENGLISH, column: str = "lang") -> DataFrame:
    """Rows whose language code equals one of ``langs`` exactly; null matches nothing."""
    return posts.where(F.col(column).isin(list(langs)))


def followed_posts(posts: DataFrame, ids: DataFrame, author: str = "user.id",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, salts: int = 32) -> DataFrame:
    """Rows written by one of the accounts in ``ids`` (column ``id``).

    The follow list is broadcast after a size check. A larger list is joined by
    shuffle; on a stream, where adaptive execution cannot split a hot author's
    partition, that join is salted. Works on streaming ``posts`` (stream-static join).
    """
    follow = ids.select(F.col("id").alias("_followed"))
    if follow.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return posts.join(F.broadcast(follow), F.col(author) == F.col("_followed"), "left_semi")
    if posts.isStreaming:
        return salted_semi_join(posts, F.col(author), follow, "_followed", salts)
    return posts.join(follow, F.col(author) == F.col("_followed"), "left_semi")


def latest(df: DataFrame, n: int, order_by: Iterable[str]) -> DataFrame:
    """The ``n`` rows with the greatest values of ``order_by`` (compared in order); all if fewer.

    Planned as a top-k: every partition keeps its best ``n`` rows.
    """
    return df.orderBy(*[F.col(c).desc() for c in order_by]).limit(n)


def duplicate_posts(raw: DataFrame) -> DataFrame:
    """Post ids held by several rows: (post_id, n_rows, n_versions).

    ``n_versions`` counts distinct rows among the copies, comparing every column
    and nested field with nulls equal. Rows are compared by a digest, and equal ones are
    counted in every task first, so neither texts nor many copies of a post are shuffled.
    """
    row = F.to_json(F.struct(*[F.col(f"`{name}`") for name in raw.columns]), {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    versions = raw.groupBy(F.col("id").alias("post_id"), F.sha2(row, 256).alias("version")).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy("post_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")).where(F.col("n_rows") > 1)
