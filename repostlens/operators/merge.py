"""Upserting resolved edges into a persistent edge table keyed by post id.

Edge extraction may be rerun over overlapping id lists. The table keeps one row
per post id: a merge appends only the post ids the table does not hold yet, so
repeating a merge, or merging overlapping batches in any order, adds nothing.
The anti-join runs on the cluster; the append writes new files next to the
existing ones, and the table is never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repostlens.session import read_if_present

EDGE_TABLE_SCHEMA = "post_id bigint, src bigint, dst bigint"


def read_edge_table(spark: SparkSession, path: str) -> DataFrame:
    """The edge table at ``path``; an empty table if nothing was written there yet."""
    table = read_if_present(spark, path, EDGE_TABLE_SCHEMA)
    return spark.createDataFrame([], EDGE_TABLE_SCHEMA) if table is None else table


def merge_edges(spark: SparkSession, path: str, edges: DataFrame) -> int:
    """Add to the table at ``path`` the edges whose post_id it lacks; returns rows added."""
    current = read_edge_table(spark, path)
    new = (
        edges.select("post_id", "src", "dst")
        .dropDuplicates(["post_id"])
        .join(current.select("post_id"), "post_id", "left_anti")
        .persist()
    )
    try:
        added = new.count()
        if added:
            new.write.mode("append").parquet(path)
        elif read_if_present(spark, path, EDGE_TABLE_SCHEMA) is None:
            spark.createDataFrame([], EDGE_TABLE_SCHEMA).write.mode("append").parquet(path)
        return added
    finally:
        new.unpersist()
