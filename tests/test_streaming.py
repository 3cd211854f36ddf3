"""Streaming jobs: count window across batches, replays, restarts, and the feed filter."""

import datetime as dt

from pyspark.sql import functions as F

from repostlens.plans import streams
from repostlens.plans.feed import followed_ids
from repostlens.sources.records import read_record_stream
from repostlens.sources.tables import LIVE_POST_SCHEMA, TEXT_RECORD_SCHEMA
from repostlens.streaming.count_window import CountWindow, latest_window, published_records, window_log

BASE = dt.datetime(2026, 3, 1, 0, 0, 0)


def records(spark, ids, topic="post_text"):
    rows = [(topic, 0, i, BASE + dt.timedelta(seconds=i), None, f"word{i} alpha bravo charlie") for i in ids]
    return spark.createDataFrame(rows, TEXT_RECORD_SCHEMA)


def land(spark, path, batches):
    for ids in batches:
        records(spark, ids).coalesce(1).write.mode("append").parquet(path)


def window_ids(spark, state_dir, n):
    return sorted(r["offset"] for r in latest_window(spark, state_dir, n).collect())


def test_count_window_slides_over_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, [[1, 2], [3, 4], [5, 6, 7, 8], [0]])
    stream = read_record_stream(spark, "post_text", fmt="parquet", path=landing, maxFilesPerTrigger=1)
    out = str(tmp_path / "job")
    streams.count_window_job(stream, out, n=3)
    assert window_ids(spark, f"{out}/state", 3) == [6, 7, 8]
    log = [tuple(r) for r in window_log(spark, f"{out}/state").orderBy("batch_id").collect()]
    assert log == [(0, 2, 2, False), (1, 4, 3, True), (2, 8, 3, True), (3, 9, 3, True)]


def test_replayed_batch_gives_same_window(spark, tmp_path):
    state = str(tmp_path / "state")
    handler = CountWindow(spark, state, 3)
    handler(records(spark, [1, 2]), 0)
    handler(records(spark, [3, 4]), 1)
    first = window_ids(spark, state, 3)
    handler(records(spark, [3, 4]), 1)
    assert window_ids(spark, state, 3) == first == [2, 3, 4]
    log = {r["batch_id"]: r["n_seen"] for r in window_log(spark, state).collect()}
    assert log == {0: 2, 1: 4}


def test_restart_continues_from_saved_window(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "job")
    land(spark, landing, [[1, 2], [3, 4]])
    stream = read_record_stream(spark, "post_text", fmt="parquet", path=landing, maxFilesPerTrigger=1)
    streams.count_window_job(stream, out, n=3)
    land(spark, landing, [[5, 6, 7, 8], [0]])
    stream = read_record_stream(spark, "post_text", fmt="parquet", path=landing, maxFilesPerTrigger=1)
    streams.count_window_job(stream, out, n=3)
    assert window_ids(spark, f"{out}/state", 3) == [6, 7, 8]
    assert window_log(spark, f"{out}/state").count() == 4


def test_topics_published_only_after_warm_up(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, [[1, 2], [3, 4], [5]])
    stream = read_record_stream(spark, "post_text", fmt="parquet", path=landing, maxFilesPerTrigger=1)
    out = str(tmp_path / "job")
    history = streams.topic_history(stream, out, n=4)
    batches = sorted({r["batch_id"] for r in history.collect()})
    assert batches == [1, 2]
    last = streams.last_published(spark, f"{out}/published").collect()
    assert {r["batch_id"] for r in last} == {2}
    assert all(r["topic"].startswith("output_topic_") and r["key"] is None for r in last)


def test_other_topics_are_never_read(spark, tmp_path):
    landing = str(tmp_path / "landing")
    records(spark, [1, 2]).unionByName(records(spark, [3], topic="post_text_dlq")) \
        .coalesce(1).write.parquet(landing)
    stream = read_record_stream(spark, "post_text", fmt="parquet", path=landing)
    out = str(tmp_path / "job")
    streams.count_window_job(stream, out, n=5)
    assert window_ids(spark, f"{out}/state", 5) == [1, 2]


def test_feed_stream_equals_batch_filter_across_batches_and_restart(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    live = spark.read.parquet(f"{data_dir}/live_posts.parquet")
    landing = str(tmp_path / "landing")
    cut = live.agg(F.expr("percentile_approx(received_at, array(0.33, 0.66))")).first()[0]
    slices = [F.col("received_at") <= cut[0],
              (F.col("received_at") > cut[0]) & (F.col("received_at") <= cut[1]),
              F.col("received_at") > cut[1]]
    ids = followed_ids(spark, data_dir)
    out = str(tmp_path / "job")
    for i, cond in enumerate(slices):
        live.where(cond).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(LIVE_POST_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        result = streams.followed_feed_job(stream, ids, out)
    got = sorted((r["post_id"], r["received_at"]) for r in result.collect())
    batch = streams.followed_rows(live, ids)
    want = sorted((r["post_id"], r["received_at"]) for r in batch.collect())
    assert got == want


def test_empty_topic_window_size(spark, tmp_path):
    assert [tuple(r) for r in streams.final_window_size(spark, str(tmp_path / "none")).collect()] == [(0, 0, False)]
    assert published_records(spark, str(tmp_path / "none")).count() == 0


def test_last_stream_fit_equals_batch_fit(spark, data_root):
    from repostlens.plans import text_topics

    data_dir = f"{data_root}/sf0.01"
    streamed = sorted((r["topic"], r["value"]) for r in streams.stream_topics(spark, data_dir).collect())
    batch = sorted((f"output_topic_{r['topic']}", r["term"])
                   for r in text_topics.trending_topics(spark, data_dir).collect())
    assert streamed == batch


def test_writer_api_runs_with_checkpoint(spark, tmp_path):
    from repostlens.streaming.count_window import count_window

    landing = str(tmp_path / "landing")
    land(spark, landing, [[1, 2, 3], [4]])
    stream = read_record_stream(spark, "post_text", fmt="parquet", path=landing, maxFilesPerTrigger=1)
    query = (count_window(stream, 2, str(tmp_path / "state"))
             .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert window_ids(spark, str(tmp_path / "state"), 2) == [3, 4]


def test_salted_follow_join_on_stream_equals_batch(spark, data_root, tmp_path):
    from repostlens.operators.posts import followed_posts

    data_dir = f"{data_root}/odd"
    live = spark.read.parquet(f"{data_dir}/live_posts.parquet")
    ids = followed_ids(spark, data_dir)
    stream = streams.live_post_stream(spark, data_dir)
    kept = followed_posts(stream, ids, max_broadcast_rows=1, salts=4).select("id", "received_at")
    out = str(tmp_path / "out")
    from repostlens.streaming.runner import run_to_files

    run_to_files(kept, out, str(tmp_path / "cp"))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in followed_posts(live, ids).select("id", "received_at").collect())
    assert got == want


def test_advance_window_keeps_latest_and_repeats(spark):
    from repostlens.streaming.count_window import advance_window

    window = records(spark, [1, 5]).select("partition", "offset", "timestamp", "value")
    batch = records(spark, [3, 9, 2]).select("partition", "offset", "timestamp", "value")
    assert sorted(r["offset"] for r in advance_window(window, batch, 3).collect()) == [3, 5, 9]


def test_count_window_accepts_timestamp_without_time_zone(spark, tmp_path):
    ntz = records(spark, [1, 2, 3]).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    handler = CountWindow(spark, str(tmp_path / "state"), 2)
    handler(ntz.select("partition", "offset", "timestamp", "value"), 0)
    assert window_ids(spark, str(tmp_path / "state"), 2) == [2, 3]


def test_latest_posts_accept_timestamp_without_time_zone(spark, data_root):
    from repostlens.operators.posts import latest

    posts = spark.read.parquet(f"{data_root}/odd/live_posts.parquet")
    ntz = posts.withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    a = [r["id"] for r in latest(posts, 20, ("created_at", "id")).collect()]
    b = [r["id"] for r in latest(ntz, 20, ("created_at", "id")).collect()]
    assert a == b


def test_feed_and_record_jobs_resume_after_a_stop(spark, tmp_path):
    """Two runs with more input landed between them lose nothing and repeat nothing."""
    import datetime

    from repostlens.plans.streams import bot_free_feed_job, text_records_job
    from repostlens.sources.tables import LIVE_POST_SCHEMA, TEXT_RECORD_SCHEMA

    now = datetime.datetime(2026, 3, 1)
    edges = spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long")
    for run in (0, 1):
        posts = [(10 * run + n, now, "en", f"text {run} {n}", (n,), None, now) for n in (1, 2, 3)]
        spark.createDataFrame(posts, LIVE_POST_SCHEMA).write.mode("append").parquet(str(tmp_path / "posts"))
        feed = bot_free_feed_job(spark.readStream.schema(LIVE_POST_SCHEMA).parquet(str(tmp_path / "posts")), edges, str(tmp_path / "feed"))
        records = [("post_text", 0, 10 * run + n, now, None, f"value {run} {n}") for n in range(3)]
        spark.createDataFrame(records, TEXT_RECORD_SCHEMA).write.mode("append").parquet(str(tmp_path / "records"))
        kept = text_records_job(spark.readStream.schema(TEXT_RECORD_SCHEMA).parquet(str(tmp_path / "records")), str(tmp_path / "kept"))
    assert sorted(r["value"] for r in feed.collect()) == ["text 0 1", "text 0 2", "text 1 1", "text 1 2"]
    assert sorted(r["offset"] for r in kept.collect()) == [0, 1, 2, 10, 11, 12]


def test_hourly_volume_counts_late_rows_apart_and_resumes(spark, tmp_path):
    """Two runs: a post delivered again counts once, a late row never counts as a post."""
    def post(id_, created, delay_minutes, user=1, lang="en"):
        at = BASE + dt.timedelta(minutes=created)
        return id_, at, lang, "text", (user,), None, at + dt.timedelta(minutes=delay_minutes)

    first = [post(1, 0, 0), post(1, 0, 5), post(2, 59, 0), post(3, 60, 0), post(9, 61, 0, user=2), post(8, 62, 0, lang="fr")]
    second = [post(1, 0, 60), post(1, 0, 61), post(1, 0, 61), post(4, 30, 60), post(5, 200, 0), post(6, 100, 101)]
    ids = spark.createDataFrame([(1,)], "id long")
    for rows in (first, second):
        spark.createDataFrame(rows, LIVE_POST_SCHEMA).write.mode("append").parquet(str(tmp_path / "posts"))
        stream = spark.readStream.schema(LIVE_POST_SCHEMA).parquet(str(tmp_path / "posts"))
        counts = streams.hourly_volume_job(stream, ids, str(tmp_path / "job"))
    found = {(r["user_id"], (r["hour"] - BASE).seconds // 3600): (r["n_posts"], r["n_late_rows"]) for r in counts.collect()}
    assert found == {(1, 0): (3, 2), (1, 1): (1, 1), (1, 3): (1, 0)}


def test_topic_drift_compares_with_the_fit_before_a_restart(spark, tmp_path):
    from repostlens.streaming.count_window import TopicDrift, best_match, drift_records

    assert best_match(["a", "b"], {0: ["c"], 1: ["b"], 2: ["a"]}) == (1, 1)
    assert best_match(["a"], {0: ["c"]}) == (0, None)
    fits = [[(0, 0, "alpha"), (0, 1, "bravo"), (1, 0, "delta")], [], [(0, 0, "delta"), (1, 0, "bravo"), (1, 1, "alpha")]]
    for batch, terms in [*enumerate(fits), (2, fits[2])]:  # the last batch is replayed
        fit = spark.createDataFrame(terms, "topic int, term_rank int, term string")
        TopicDrift(str(tmp_path), lambda window, fit=fit: fit)(records(spark, [7 * 3600 + batch]), batch)
    rows = drift_records(spark, str(tmp_path)).orderBy("batch_id", "topic").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (0, ["alpha", "bravo"], None, None), (1, ["delta"], None, None), (0, ["delta"], 1, 1), (1, ["bravo", "alpha"], 2, 0)]
    assert {r["period"] for r in rows} == {BASE + dt.timedelta(hours=6)}
