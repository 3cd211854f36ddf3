"""Join helpers that keep broadcasts behind a size bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped to every executor after a size check.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows. Larger inputs are returned
    unchanged, so the planner falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction (a top-k or rank band)."""
    return F.broadcast(df)


def always_shuffled(df: DataFrame) -> DataFrame:
    """Mark ``df`` for a join that shuffles both sides, whatever its size.

    This is for tables that grow with the input. While such a table is small, each join with it
    would collect it in the driver and send it to every executor; where rounds join
    it again and again, that adds up to many times its size.
    """
    return df.hint("merge")


def salted_semi_join(rows: DataFrame, key: Column | str, ids: DataFrame, id_col: str = "id",
                     salts: int = 32) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is in ``ids``, with hot keys spread over ``salts`` tasks.

    Each row gets a random salt and each id is repeated once per salt, so a key
    holding a large share of ``rows`` is split over ``salts`` join partitions
    instead of one. Which salt a row draws does not change the result. This is
    for joins adaptive execution cannot rebalance, such as streaming ones.
    """
    key = F.col(key) if isinstance(key, str) else key
    salted_rows = rows.withColumn("_salt", (F.rand(17) * salts).cast("int"))
    salted_ids = ids.select(
        F.col(id_col).alias("_key"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_key_salt"))
    joined = salted_rows.join(salted_ids, (key == F.col("_key")) & (F.col("_salt") == F.col("_key_salt")),
                              "left_semi")
    return joined.drop("_salt")
