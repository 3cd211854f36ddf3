"""Loading the raw tables of a data folder and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER = T.StructType([T.StructField("id", T.LongType())])
REPOSTED_STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user", USER),
])

# A post as returned by the lookup service or landed from the live feed.
POST_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", USER),
    T.StructField("reposted_status", REPOSTED_STATUS),
]
ARCHIVE_POST_SCHEMA = T.StructType(POST_FIELDS)
LIVE_POST_SCHEMA = T.StructType(POST_FIELDS + [T.StructField("received_at", T.TimestampType())])

# Records of a message-broker topic, in the column layout of Spark's Kafka source.
TEXT_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Text files landed line by line, with their line numbers.
LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder (one Parquet file or folder per table)."""
    return spark.read.parquet(table_path(data_dir, name))
