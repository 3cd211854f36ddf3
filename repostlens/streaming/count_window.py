"""A count-based sliding window over a record stream, and the topic job built on it.

Spark has no count window and cannot sort an append stream, so the window is
kept by a ``foreachBatch`` handler: after each micro-batch it holds the ``n``
latest records seen so far by ``(timestamp, partition, offset)``. The handler
unions the new batch with the previous window and keeps the top ``n`` (a top-k,
so a large batch is reduced on every partition first), then writes the result as
a snapshot. A late record enters only if it ranks among the latest ``n``.

State lives in two snapshot slots that are overwritten in turn. Each snapshot
carries a header row for each of the latest batches: its id, the running count of
records seen and the size of the window.
A batch reads the newest snapshot older than itself and writes the other slot,
so a replayed batch rebuilds the same window, a restart continues from the
newest complete snapshot, and the stored state never exceeds two windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repostlens.operators.posts import latest
from repostlens.session import read_if_present

RECORD_ORDER = ("timestamp", "partition", "offset")
WINDOW_COLUMNS = ("partition", "offset", "timestamp", "value")

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("is_header", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("n_seen", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("n_window", T.LongType()),
    T.StructField("ready", T.BooleanType()),
])

LOG_COLUMNS = ("batch_id", "n_seen", "n_window", "ready")
LOG_SCHEMA = "batch_id bigint, n_seen bigint, n_window bigint, ready boolean"
# Batches whose counts a snapshot keeps.
LOG_BATCHES = 100


def advance_window(window: DataFrame, batch: DataFrame, n: int,
                   order_by: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """The ``n`` latest rows of the previous window and a new batch (union all, then top-k)."""
    return latest(window.unionByName(batch), n, order_by)


class CountWindow:
    """``foreachBatch`` handler keeping the ``n`` latest records in snapshot slots.

    ``on_window(window, batch_id)`` is called after a batch that brought records
    once ``n`` records have arrived in total. The counts of the latest
    ``LOG_BATCHES`` batches stay in the snapshots.
    """

    def __init__(self, spark: SparkSession, state_dir: str, n: int,
                 on_window: Callable[[DataFrame, int], None] | None = None,
                 order_by: Sequence[str] = RECORD_ORDER):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.n = n
        self.on_window = on_window
        self.order_by = tuple(order_by)

    def slot_path(self, slot: int) -> str:
        return f"{self.state_dir}/slot={slot}"

    def _read_slot(self, slot: int):
        snap = read_if_present(self.spark, self.slot_path(slot), SNAPSHOT_SCHEMA)
        if snap is None:
            return None
        log = sorted(tuple(r) for r in snap.where("is_header").select(*LOG_COLUMNS).collect())
        return (log, snap) if log else None

    def previous(self, batch_id: int) -> tuple[int | None, list[tuple], DataFrame]:
        """(slot, log, window rows) of the newest snapshot older than ``batch_id``.

        The log holds (batch_id, n_seen, n_window, ready) of the latest batches, oldest first.
        """
        found = [(read[0][-1][0], slot, *read) for slot in (0, 1) if (read := self._read_slot(slot))]
        older = [snapshot for snapshot in found if snapshot[0] < batch_id]
        if not older:
            return None, [], self.spark.createDataFrame([], SNAPSHOT_SCHEMA).select(*WINDOW_COLUMNS)
        _, slot, log, snap = max(older, key=lambda snapshot: snapshot[0])
        return slot, log, snap.where(~F.col("is_header")).select(*WINDOW_COLUMNS)

    def window(self, slot: int) -> DataFrame:
        snap = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.slot_path(slot))
        return snap.where(~F.col("is_header")).select(*WINDOW_COLUMNS)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_df.select(*WINDOW_COLUMNS).persist()
        try:
            n_new = batch.count()
            prev_slot, log, prev_rows = self.previous(batch_id)
            n_seen = n_new + (log[-1][1] if log else 0)
            ready = n_seen >= self.n
            window = advance_window(prev_rows, batch, self.n, self.order_by)
            log = [*log[1 - LOG_BATCHES:], (batch_id, n_seen, min(self.n, n_seen), ready)]
            headers = self.spark.createDataFrame(log, LOG_SCHEMA).withColumn("is_header", F.lit(True))
            snapshot = headers.unionByName(window.withColumn("is_header", F.lit(False)), allowMissingColumns=True)
            slot = 0 if prev_slot is None else 1 - prev_slot
            snapshot.select(*SNAPSHOT_SCHEMA.names).coalesce(1).write.mode("overwrite").parquet(self.slot_path(slot))
        finally:
            batch.unpersist()
        if self.on_window is not None and n_new > 0 and ready:
            self.on_window(self.window(slot), batch_id)


def window_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Counts of the latest micro-batches: batch_id, n_seen, n_window, ready."""
    _, log, _ = CountWindow(spark, state_dir, 1).previous(1 << 62)
    return spark.createDataFrame(log, LOG_SCHEMA)


def latest_window(spark: SparkSession, state_dir: str, n: int) -> DataFrame:
    """The window after the newest complete batch (empty before the first batch)."""
    return CountWindow(spark, state_dir, n).previous(1 << 62)[2]


class TopicPublisher:
    """``on_window`` callback: refit the topic model and publish its terms as records.

    With ``sink_dir`` the records of batch ``b`` go to files under
    ``sink_dir/batch_id=b/topic=<destination>``: one folder per destination
    topic, written in overwrite mode so a replayed batch replaces its own output.
    Without it they go to the sink that ``fmt`` names, with its ``options``: to Kafka
    (``kafka.bootstrap.servers``), where each record's ``topic`` column names its
    topic, or to any other data source that takes records. Such a sink gets every
    record at least once.
    """

    def __init__(self, sink_dir: str | None, fit: Callable[[DataFrame], DataFrame],
                 prefix: str = "output_topic_", fmt: str = "parquet", **options):
        self.sink_dir = sink_dir.rstrip("/") if sink_dir else None
        self.fit = fit
        self.prefix = prefix
        self.fmt = fmt
        self.options = options

    def __call__(self, window: DataFrame, batch_id: int) -> None:
        from repostlens.sources.records import route_topic_terms, write_records

        records = route_topic_terms(self.fit(window), self.prefix).select("topic", "key", "value", "term_rank")
        if self.sink_dir is None:
            write_records(records.select("topic", "key", "value"), self.fmt, **self.options)
            return
        (records.coalesce(1).write.mode("overwrite").partitionBy("topic").format(self.fmt).options(**self.options)
         .save(f"{self.sink_dir}/batch_id={batch_id}"))


def published_records(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All published term records: batch_id, topic, key, value, term_rank."""
    out = read_if_present(spark, sink_dir)
    if out is None:
        return spark.createDataFrame([], "batch_id bigint, topic string, key string, value string, term_rank int")
    return out.select(F.col("batch_id").cast("long"), "topic", "key", "value", "term_rank")


DRIFT_SCHEMA = "batch_id long, period timestamp, topic int, terms array<string>, n_shared int, previous_topic int"


def best_match(terms: list[str], earlier: dict[int, list[str]]) -> tuple[int, int | None]:
    """The most ``terms`` that one earlier topic shares, and that topic: the lowest on ties, None if no term is shared."""
    shared, topic = max(((len(set(terms) & set(old)), -t) for t, old in earlier.items()), default=(0, 0))
    return shared, -topic if shared else None


class TopicDrift:
    """``on_window`` callback: refit the topic model and tell how far its topics match the fit before.

    The fit of batch ``b`` goes to ``sink_dir/batch_id=b``, one row per topic. The fit before is
    read from there too, so it survives a restart, and a replayed batch replaces its own rows.
    A window without terms gives no fit.
    """

    def __init__(self, sink_dir: str, fit: Callable[[DataFrame], DataFrame], period_hours: int = 6):
        self.sink_dir = sink_dir.rstrip("/")
        self.fit = fit
        self.period_seconds = period_hours * 3600

    def __call__(self, window: DataFrame, batch_id: int) -> None:
        topics: dict[int, list[str]] = {}
        for row in self.fit(window).orderBy("topic", "term_rank").collect():
            topics.setdefault(row["topic"], []).append(row["term"])
        if not topics:
            return
        spark = window.sparkSession
        saved = drift_records(spark, self.sink_dir).where(F.col("batch_id") < batch_id)
        last = saved.agg(F.max("batch_id")).first()[0]
        earlier = {r["topic"]: r["terms"] for r in saved.where(F.col("batch_id") == last).collect()} if last is not None else None
        rows = [(topic, terms, *((None, None) if earlier is None else best_match(terms, earlier)))
                for topic, terms in topics.items()]
        newest = window.agg(F.unix_micros(F.max(F.col("timestamp").cast("timestamp")))).first()[0] // 1_000_000
        period = F.timestamp_seconds(F.lit(newest - newest % self.period_seconds)).alias("period")
        (spark.createDataFrame(rows, "topic int, terms array<string>, n_shared int, previous_topic int")
         .select(period, "*").coalesce(1).write.mode("overwrite").parquet(f"{self.sink_dir}/batch_id={batch_id}"))


def drift_records(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All fits that ``TopicDrift`` saved: batch_id, period, topic, terms, n_shared, previous_topic."""
    out = read_if_present(spark, sink_dir, DRIFT_SCHEMA)
    if out is None:
        return spark.createDataFrame([], DRIFT_SCHEMA)
    return out.select("batch_id", "period", "topic", "terms", "n_shared", "previous_topic")


def count_window(stream: DataFrame, n: int, state_dir: str,
                 on_window: Callable[[DataFrame, int], None] | None = None,
                 order_by: Sequence[str] = RECORD_ORDER):
    """A ``DataStreamWriter`` keeping the ``n`` latest records of ``stream`` in ``state_dir``.

    Set the checkpoint location and trigger on the returned writer and start it.
    """
    handler = CountWindow(stream.sparkSession, state_dir, n, on_window, order_by)
    return stream.select(*WINDOW_COLUMNS).writeStream.foreachBatch(handler)


def stream_topics(stream: DataFrame, state_dir: str, sink_dir: str, n: int = 200,
                  fit: Callable[[DataFrame], DataFrame] | None = None, prefix: str = "output_topic_"):
    """A ``DataStreamWriter`` that refits the topic model on each full window and publishes its terms.

    ``fit`` maps a window of records to topic terms; the default is the
    three-topic, six-term model of ``repostlens.plans.text_topics.window_topics``.
    """
    if fit is None:
        from repostlens.plans.text_topics import window_topics as fit
    return count_window(stream, n, state_dir, TopicPublisher(sink_dir, fit, prefix))
