"""Message-broker records: shaping, routing, and the Kafka or file transport.

Records use the column layout of Spark's Kafka connector: ``topic``, ``key`` and
``value`` (plus ``partition``, ``offset`` and ``timestamp`` when read). Shaping
is kept apart from the transport so the same records can go to Kafka or, where
no broker is available, to files with the same columns.

The Kafka path needs the ``spark-sql-kafka`` connector on the classpath; it is
not exercised by the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repostlens.sources.tables import TEXT_RECORD_SCHEMA


def to_records(posts: DataFrame, topic: str, value: str = "text") -> DataFrame:
    """One record per row: topic, key (null), value."""
    return posts.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.col(value).cast("string").alias("value"),
    )


def route_topic_terms(terms: DataFrame, prefix: str = "output_topic_") -> DataFrame:
    """One record per topic term, sent to ``prefix`` + topic number: topic, key, value, term_rank."""
    return terms.select(
        F.concat(F.lit(prefix), F.col("topic").cast("string")).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.col("term").alias("value"),
        "term_rank",
    )


def read_record_stream(spark: SparkSession, topic: str, fmt: str = "kafka", path: str | None = None,
                       **options) -> DataFrame:
    """Subscribe to ``topic`` as a stream of records.

    With ``fmt="kafka"`` the connector subscribes to the topic (``options`` carry
    ``kafka.bootstrap.servers`` and, if wanted, ``startingOffsets``). Any other
    format reads landed records from ``path`` with the record schema and keeps the
    topic's rows; ``pathGlobFilter`` and ``maxFilesPerTrigger`` pass through.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", topic)
        reader = reader.option("startingOffsets", options.pop("startingOffsets", "latest"))
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load().select(
            "topic", "partition", "offset", "timestamp",
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(TEXT_RECORD_SCHEMA).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path).where(F.col("topic") == topic)


def write_records(records: DataFrame, fmt: str = "kafka", mode: str = "append", path: str | None = None,
                  **options) -> None:
    """Write a batch of records: to Kafka (topic per row) or as files with the same columns."""
    writer = records.write.format(fmt).mode(mode)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path) if path else writer.save()
