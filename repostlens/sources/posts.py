"""Post sources: landed post files, JSON payloads, and post streams.

Posts arrive as nested records (author in ``user.id``, the reposted post in
``reposted_status``). Streams always declare the schema instead of inferring it,
so a malformed file cannot change the columns mid-stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repostlens.sources.tables import ARCHIVE_POST_SCHEMA, LIVE_POST_SCHEMA


def posts_from_json(payloads: DataFrame, column: str = "value", live: bool = False) -> DataFrame:
    """Parse JSON post payloads (one object per row) into post columns.

    Rows that are not valid JSON objects of the post shape give no row.
    """
    schema = LIVE_POST_SCHEMA if live else ARCHIVE_POST_SCHEMA
    parsed = payloads.select(F.from_json(F.col(column), schema).alias("post"))
    return parsed.where(F.col("post.id").isNotNull()).select("post.*")


def read_post_stream(spark: SparkSession, path: str, fmt: str = "parquet", live: bool = True,
                     **options) -> DataFrame:
    """Read landed post files (Parquet or JSON lines) from a folder as a stream.

    ``options`` pass through to the file source (``maxFilesPerTrigger``,
    ``pathGlobFilter``, ``latestFirst`` ...).
    """
    schema = LIVE_POST_SCHEMA if live else ARCHIVE_POST_SCHEMA
    reader = spark.readStream.schema(schema).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)
