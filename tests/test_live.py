"""Jobs that run until they are stopped: posts land meanwhile, and a restart goes on where the last run ended."""

import datetime as dt
import time

from pyspark.sql.datasource import DataSource, DataSourceWriter

from repostlens.plans.live import PollReport, last_terms, start_live_topics
from repostlens.sources.tables import LIVE_POST_SCHEMA
from repostlens.streaming.count_window import window_log

BASE = dt.datetime(2026, 3, 1)


def post(n, author=7, lang="en"):
    return (n, BASE, lang, f"number{n} alpha bravo charlie", (author,), None, BASE + dt.timedelta(seconds=n))


def land(spark, path, numbers, **post_fields):
    spark.createDataFrame([post(n, **post_fields) for n in numbers], LIVE_POST_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def start(spark, tmp_path, **publish):
    posts = spark.readStream.schema(LIVE_POST_SCHEMA).parquet(f"{tmp_path}/landing")
    ids = spark.createDataFrame([(7,)], "id long")
    return start_live_topics(posts, ids, f"{tmp_path}/job", every="200 milliseconds", n=4, **publish)


def drain(jobs):
    for job in jobs:
        job.processAllAvailable()


def forwarded(spark, tmp_path):
    return sorted(r.offset for r in spark.read.parquet(f"{tmp_path}/job/feed/records").collect())


def test_posts_that_land_while_the_jobs_run(spark, tmp_path):
    polls = []
    listener = PollReport(polls.append)
    spark.streams.addListener(listener)
    try:
        land(spark, f"{tmp_path}/landing", [1, 2])
        jobs = start(spark, tmp_path)
        drain(jobs)
        assert last_terms(spark, f"{tmp_path}/job").count() == 0  # not enough records yet
        land(spark, f"{tmp_path}/landing", [3, 4, 5])
        land(spark, f"{tmp_path}/landing", [100], author=8)
        land(spark, f"{tmp_path}/landing", [101], lang="fr")
        drain(jobs)
        assert all(job.isActive for job in jobs)
        assert forwarded(spark, tmp_path) == [1, 2, 3, 4, 5]
        terms = {r.value for r in last_terms(spark, f"{tmp_path}/job").collect()}
        assert {"alpha", "bravo", "charlie"} <= terms and "number1" not in terms
        for job in jobs:
            job.stop()
        # Posts that land between two runs are found by the second.
        land(spark, f"{tmp_path}/landing", [6])
        jobs = start(spark, tmp_path)
        land(spark, f"{tmp_path}/landing", [7, 8, 9])
        drain(jobs)
        for job in jobs:
            job.stop()
        assert forwarded(spark, tmp_path) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
        assert window_log(spark, f"{tmp_path}/job/topics/state").orderBy("batch_id").collect()[-1].n_seen == 9
        terms = {r.value for r in last_terms(spark, f"{tmp_path}/job").collect()}
        assert not terms & {f"number{n}" for n in range(6)}
        deadline = time.time() + 20
        # Rows that the scan itself filters out aren't counted; nine posts go through.
        while sum(poll.get("n_rows", 0) for poll in polls if poll["job"] == "feed") < 9 and time.time() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert sum(poll.get("n_rows", 0) for poll in polls if poll["job"] == "feed") >= 9
    assert {poll["job"] for poll in polls} == {"feed", "topics"}


class Broker(DataSource):
    """A made-up message broker for the test: it appends records to a file."""

    @classmethod
    def name(cls):
        return "test-broker"

    def schema(self):
        return "topic string, key string, value string"

    def writer(self, schema, overwrite):
        return BrokerWriter(self.options["log"])


class BrokerWriter(DataSourceWriter):
    def __init__(self, log):
        self.log = log

    def write(self, rows):
        from pyspark.sql.datasource import WriterCommitMessage

        with open(self.log, "a") as out:
            out.writelines(f"{row.topic} {row.value}\n" for row in rows)
        return WriterCommitMessage()


def test_topics_can_go_to_any_sink(spark, tmp_path):
    spark.dataSource.register(Broker)
    land(spark, f"{tmp_path}/landing", [1, 2, 3, 4])
    jobs = start(spark, tmp_path, fmt="test-broker", log=f"{tmp_path}/sent")
    drain(jobs)
    for job in jobs:
        job.stop()
    with open(f"{tmp_path}/sent") as sent:
        lines = [line.split() for line in sent]
    assert {topic for topic, _ in lines} == {"output_topic_0", "output_topic_1", "output_topic_2"}
    assert len(lines) == 18
