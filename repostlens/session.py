"""Spark session defaults and durable work folders.

Jobs that cut lineage or keep streaming state need a folder that every executor
can reach and that outlives an executor. That folder is the cluster's
``spark.checkpoint.dir``; this module reads it from the running session and
never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "repostlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when the cluster names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    return root or None


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder, for job state and outputs."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and cut its lineage.

    The rows are written as a Parquet table under the checkpoint folder, so a lost
    executor costs no recomputation of earlier steps. Raises an error if the
    session names no checkpoint folder.
    """
    path = work_path(df.sparkSession, "lineage")
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the cluster's Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it, if missing, through the cluster's Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet table, or None if the path does not exist."""
    if not path_exists(spark, path):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


class ScratchTables:
    """Tables one job run writes under the checkpoint folder.

    ``bucketed`` writes a table bucketed by a key, so later joins and
    aggregations on that key read it in place instead of shuffling it again;
    ``plain`` writes an ordinary Parquet table. Both cut lineage. ``close``
    removes the catalog entries and files of this run, but for the tables it is
    told to keep.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.job = job
        self.root = work_path(spark, job)
        self.tag = uuid.uuid4().hex[:12]
        self.tables: list[str] = []
        self.names: list[str] = []

    def bucketed(self, df: DataFrame, name: str, column: str, buckets: int,
                 partitioned: bool = False) -> DataFrame:
        """Write ``df`` bucketed by ``column``; ``partitioned`` says it is already
        hash-partitioned by ``column`` into ``buckets`` partitions."""
        table = f"{self.job}_{name}_{self.tag}".replace("-", "_")
        if not partitioned:
            # One task per bucket, so each bucket is one file instead of one per task.
            df = df.repartition(buckets, column)
        self.names.append(name)
        (df.write.bucketBy(buckets, column).mode("error")
         .option("path", f"{self.root}/{name}").saveAsTable(table))
        self.tables.append(table)
        return self.spark.table(table)

    def plain(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        self.names.append(name)
        df.write.mode("error").parquet(path)
        return self.spark.read.parquet(path)

    def close(self, keep: Sequence[str] = ()) -> None:
        for table in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.drop(*set(self.names).difference(keep))
        self.tables, self.names = [], []

    def drop(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        for name in set(names).intersection(self.names):
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.names.remove(name)
