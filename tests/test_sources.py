"""Post and record sources: JSON payloads, landed post streams, record routing."""

import json

from pyspark.sql import functions as F

from repostlens.sources.posts import posts_from_json, read_post_stream
from repostlens.sources.records import route_topic_terms, to_records
from repostlens.streaming.runner import run_to_files

# Made-up posts for the test; the large id is 2^53 + 1, which a double would corrupt.
POSTS = [
    {"id": 101, "created_at": "2024-01-01T00:00:01Z", "lang": "en", "text": "first", "user": {"id": 1}},
    {"id": 102, "created_at": "2024-01-01T00:00:02Z", "lang": "en", "text": "RT first", "user": {"id": 2},
     "reposted_status": {"id": 101, "user": {"id": 1}}},
    {"id": 103, "created_at": "2024-01-01T00:00:03Z", "lang": "fr", "text": "RT first",
     "user": {"id": 9007199254740993}, "reposted_status": {"id": 101, "user": {"id": 1}}},
]


def test_posts_from_json_keeps_exact_ids(spark):
    rows = [(json.dumps(p),) for p in POSTS] + [("not json",), ('{"lang": "en"}',)]
    posts = posts_from_json(spark.createDataFrame(rows, "value string"))
    got = {r["id"]: r["user"]["id"] for r in posts.collect()}
    assert got == {101: 1, 102: 2, 103: 9007199254740993}


def test_json_post_stream(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.json").write_text("\n".join(json.dumps(p) for p in POSTS[:2]) + "\n")
    (landing / "b.json").write_text(json.dumps(POSTS[2]) + "\n")
    stream = read_post_stream(spark, str(landing), fmt="json", live=False, maxFilesPerTrigger=1)
    run_to_files(stream.select("id", F.col("user.id").alias("user_id")), str(tmp_path / "out"), str(tmp_path / "cp"))
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [101, 102, 103]


def test_records_and_routing(spark):
    posts = spark.createDataFrame([("hello",), (None,)], "text string")
    assert [tuple(r) for r in to_records(posts, "post_text").collect()] == [
        ("post_text", None, "hello"), ("post_text", None, None)]
    terms = spark.createDataFrame([(0, 0, "alpha", 0.2), (2, 1, "beta", 0.1)],
                                  "topic int, term_rank int, term string, weight double")
    routed = [tuple(r) for r in route_topic_terms(terms).collect()]
    assert routed == [("output_topic_0", None, "alpha", 0), ("output_topic_2", None, "beta", 1)]


def test_cut_lineage_round_trip(spark):
    from repostlens.session import cut_lineage

    df = spark.createDataFrame([(1, ["a", "b"], None), (9007199254740993, [], "x")],
                               "id long, terms array<string>, note string")
    assert sorted(map(tuple, cut_lineage(df).collect())) == sorted(map(tuple, df.collect()))


def test_live_posts_from_json_keep_received_at(spark):
    # Made-up live post for the test.
    payload = json.dumps({**POSTS[0], "received_at": "2024-01-01T00:00:05Z"})
    posts = posts_from_json(spark.createDataFrame([(payload,)], "value string"), live=True)
    row = posts.first()
    assert row["id"] == 101 and row["received_at"] is not None
