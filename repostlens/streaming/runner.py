"""Running streaming queries to files and reading their results back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from repostlens.sources.tables import table_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, **options) -> DataFrame:
    """Read table ``name`` of a data folder as a file stream with a declared schema.

    A table stored as a folder is streamed from that folder; a table stored as a
    single file is picked out of the data folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def run_to_files(df: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True,
                 **trigger) -> StreamingQuery:
    """Append a stream to Parquet files with a checkpoint (exactly-once file sink).

    With ``available_now`` the query processes what is available and stops; the
    call waits for it. Otherwise the started query is returned.
    """
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    query = writer.start(sink_path)
    if available_now:
        query.awaitTermination()
    return query


def run_stream(df: DataFrame, checkpoint_path: str, fmt: str = "parquet", path: str | None = None,
               available_now: bool = True, trigger: dict | None = None, name: str | None = None, **options) -> StreamingQuery:
    """Write a stream to any sink (files, or Kafka with ``fmt="kafka"``) with a checkpoint."""
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint_path)
    writer = writer.queryName(name) if name else writer
    for k, v in options.items():
        writer = writer.option(k, v)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**(trigger or {}))
    query = writer.start(path) if path else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_foreach_batch(df: DataFrame, handler, checkpoint_path: str, available_now: bool = True,
                      name: str | None = None, **trigger) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` on each micro-batch, with a checkpoint."""
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    writer = writer.queryName(name) if name else writer
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
