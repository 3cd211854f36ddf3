"""Jobs that keep an answer per account: known answers, and the same result over many batches and a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from repostlens.plans import watch
from repostlens.plans.feed import followed_ids
from repostlens.sources.tables import ARCHIVE_POST_SCHEMA, LIVE_POST_SCHEMA, read_table
from repostlens.streaming.kept import KeptTable, RunningSums

BASE = dt.datetime(2026, 3, 1)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def posts(spark, rows):
    """Live posts from (id, author, seconds, reposted (id, author) or None, text); all in English."""
    return spark.createDataFrame([(i, at(s), "en", text, (author,), again and (again[0], (again[1],)), at(s))
                                  for i, author, s, again, text in rows], LIVE_POST_SCHEMA)


class Landing:
    """A folder in which posts land file by file, and its stream of one file per batch."""

    def __init__(self, spark, path, schema=LIVE_POST_SCHEMA):
        self.spark, self.path, self.schema = spark, str(path), schema

    def land(self, rows):
        rows.select(*self.schema.names).coalesce(1).write.mode("append").parquet(self.path)
        return self

    def stream(self):
        return self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1).parquet(self.path)


def test_bot_watch_counts_each_repost_once(spark, tmp_path):
    big = 2**60 + 1
    archive = Landing(spark, tmp_path / "archive", ARCHIVE_POST_SCHEMA).land(posts(spark, [
        (1, 10, 0, None, "a"), (2, big, 1, (1, 10), "b"), (2, big, 1, (1, 10), "b"), (3, 10, 2, (1, 10), "self")]))
    live = Landing(spark, tmp_path / "live").land(posts(spark, [(2, big, 1, (1, 10), "b"), (4, big, 5, (3, 10), "c")]))
    watch.bot_watch_job(archive.stream(), live.stream(), str(tmp_path / "out"), threshold=1.5)
    live.land(posts(spark, [(4, big, 5, (3, 10), "c"), (5, big, 9, (1, 10), "d"), (6, 10, 9, (5, big), "e")]))
    found = watch.bot_watch_job(archive.stream(), live.stream(), str(tmp_path / "out"), threshold=1.5).collect()
    assert sorted(tuple(r) for r in found) == [(10, 4, 2, False), (big, 1, 3, True)]


def test_timelines_rank_late_posts_by_their_time(spark, tmp_path):
    landing = Landing(spark, tmp_path / "live").land(posts(spark, [(n, 7, n, None, f"t{n}") for n in range(10)] + [(50, 8, 1, None, "other")]))
    landing.land(posts(spark, [(20, 7, 8.5, None, None), (21, 7, 3, None, "too old"), (60, 9, 1, None, "not followed")]))
    ids = spark.createDataFrame([(7,), (8,)], "id long")
    watch.timelines_job(landing.stream(), ids, str(tmp_path / "out"), n=3)
    landing.land(posts(spark, [(20, 7, 8.5, None, "text of a copy"), (9, 7, 9, None, "t9")]))
    found = watch.timelines_job(landing.stream(), ids, str(tmp_path / "out"), n=3)
    assert sorted(tuple(r) for r in found.collect()) == [
        (7, 1, 9, at(9), "t9"), (7, 2, 20, at(8.5), "text of a copy"), (7, 3, 8, at(8), "t8"), (8, 1, 50, at(1), "other")]
    assert KeptTable(spark, f"{tmp_path}/out/timelines", watch._TIMELINE).read()[1].count() == 4


def test_repost_speed_times_only_reposts_within_the_limit(spark, tmp_path):
    landing = Landing(spark, tmp_path / "archive", ARCHIVE_POST_SCHEMA)
    landing.land(posts(spark, [(1, 10, 0, None, ""), (2, 11, 2.5, (1, 10), "")]))
    watch.repost_speed_job(landing.stream(), str(tmp_path / "out"), max_delay=60)
    # In later batches: a repeat, a repost at the limit, one beyond it, one without an original, one of a repost.
    landing.land(posts(spark, [(2, 11, 2.5, (1, 10), ""), (3, 11, 60, (1, 10), ""), (4, 11, 60.5, (1, 10), "")]))
    landing.land(posts(spark, [(5, 12, 61, (99, 10), ""), (6, 13, 62, (5, 12), "")]))
    found = watch.repost_speed_job(landing.stream(), str(tmp_path / "out"), max_delay=60)
    assert sorted(tuple(r) for r in found.collect()) == [(11, 3, 2, 2.5, 31.25), (12, 1, 0, None, None), (13, 1, 1, 1.0, 1.0)]


@pytest.mark.parametrize("name, table, order", [
    ("bot_watch", "live_posts", "received_at"), ("account_timelines", "live_posts", "received_at"), ("repost_speed", "post_archive", "created_at")])
def test_batches_and_a_restart_change_nothing(spark, data_root, tmp_path, name, table, order):
    data_dir = f"{data_root}/odd"
    rows = read_table(spark, data_dir, table)
    landing = Landing(spark, tmp_path / "landing", LIVE_POST_SCHEMA if table == "live_posts" else ARCHIVE_POST_SCHEMA)
    cuts = [None, *rows.selectExpr(f"percentile(unix_micros({order}), array(0.3, 0.6, 0.8)) AS cuts").first().cuts, None]
    moment, out = F.unix_micros(order), str(tmp_path / "out")

    def run():
        if name == "bot_watch":
            return watch.bot_watch_job(watch.archive_stream(spark, data_dir), landing.stream(), out)
        if name == "account_timelines":
            return watch.timelines_job(landing.stream(), followed_ids(spark, data_dir), out)
        return watch.repost_speed_job(landing.stream(), out)

    for n, (low, high) in enumerate(zip(cuts, cuts[1:])):
        landing.land(rows.where((F.lit(low is None) | (moment >= F.lit(low))) & (F.lit(high is None) | (moment < F.lit(high)))))
        if n == 1:
            run()
    assert_same(run(), data_dir, getattr(watch, f"{name.upper()}_SQL"))


def test_running_sums_survive_merges_and_replays(spark, tmp_path):
    sums = RunningSums(spark, str(tmp_path), "id", ["n"], merge_every=2)
    for batch in (0, 1, 1, 2, 3, 3, 4, 5, 6, 6):
        sums.add(spark.createDataFrame([(1, 1), (batch + 10, 1)], "id long, n long"), batch)
    assert {r.id: r.n for r in sums.read().collect()} == {1: 7} | {n + 10: 1 for n in range(7)}
