"""Active accounts per day and trailing week, from one stored summary per day.

A summary is a HyperLogLog sketch of the accounts that posted on that day. Sketches merge
without loss: new posts are added without reading older ones, and a week is the union of
its days, so an account that is active on several of them counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repostlens.session import work_path
from repostlens.sources.tables import read_table
from repostlens.streaming.kept import KeptTable

# Registers of a sketch, as a power of two: a standard error of 0.4 %, and 64 KB a day at most.
SKETCH_BITS = 16
WEEK_DAYS = 7


def summaries(spark: SparkSession, path: str) -> KeptTable:
    """The stored summaries under ``path``: day and accounts, a sketch."""
    return KeptTable(spark, path, "day date, accounts binary")


def add_posts(stored: KeptTable, posts: DataFrame, batch_id: int) -> None:
    """Add the authors of ``posts`` to the summaries of the UTC days on which they were created.

    Adding posts again changes nothing. ``batch_id`` rises with each addition; to repeat one
    that failed, pass the same number.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("created_at") / 86_400_000_000).cast("int"))
    new = posts.groupBy(day.alias("day")).agg(F.hll_sketch_agg("user.id", F.lit(SKETCH_BITS)).alias("accounts"))
    _, before = stored.read(batch_id)
    merged = before.unionByName(new).groupBy("day").agg(F.hll_union_agg("accounts").alias("accounts"))
    stored.write(merged, batch_id)


def active_accounts(stored: KeptTable) -> DataFrame:
    """Estimated accounts per day with activity: day, n_accounts, n_accounts_7d (that day and the six before it)."""
    _, days = stored.read()
    # A day counts in its own week and in those that end on the six days after it.
    reach = days.select("accounts", F.posexplode(F.sequence("day", F.date_add("day", WEEK_DAYS - 1))).alias("age", "day"))
    weeks = reach.groupBy("day").agg(
        F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("accounts"))).alias("n_accounts"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("n_accounts_7d"))
    return weeks.where("n_accounts IS NOT NULL")


def daily_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active accounts per day and trailing week: the archive's summaries, extended by the live posts."""
    stored = summaries(spark, work_path(spark, "daily-accounts"))
    for batch_id, name in enumerate(("post_archive", "live_posts")):
        add_posts(stored, read_table(spark, data_dir, name), batch_id)
    return active_accounts(stored)
