"""Tables that a streaming job keeps up to date between micro-batches.

Both kinds survive a restart and give the same result when a batch is run again: a batch
builds on what older batches left and writes to a place that its number determines.
Old versions are overwritten in turn, so the folder stays bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repostlens.session import read_if_present

NEWEST = 1 << 62


class KeptTable:
    """A small table that a batch replaces as a whole, in two slots that are written in turn.

    Each version holds one row more, which is null but for ``_batch``, so that an empty one
    can be told apart too.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self.fields = T.StructType.fromDDL(schema)
        self.stored = T.StructType([T.StructField("_batch", T.LongType()), T.StructField("_row", T.BooleanType()), *self.fields])

    def _version(self, before: int) -> tuple[int | None, int, DataFrame | None]:
        """Slot, batch and content of the newest version that is older than batch ``before``."""
        best: tuple[int | None, int, DataFrame | None] = (None, -1, None)
        for slot in (0, 1):
            table = read_if_present(self.spark, f"{self.path}/slot={slot}", self.stored)
            head = table.where("NOT _row").first() if table is not None else None
            if head and best[1] < head["_batch"] < before:
                best = slot, head["_batch"], table
        return best

    def read(self, before: int = NEWEST) -> tuple[int, DataFrame]:
        """The newest version older than batch ``before`` and the batch that wrote it; -1 and no rows if there is none."""
        _, batch, table = self._version(before)
        rows = self.spark.createDataFrame([], self.stored) if table is None else table.where("_row")
        return batch, rows.select(*self.fields.names)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Save ``rows`` as the version of ``batch_id``; they may be made from ``read(batch_id)``."""
        slot = self._version(batch_id)[0]
        head = self.spark.createDataFrame([(batch_id, False)], "_batch long, _row boolean")
        kept = rows.select(F.lit(batch_id).cast("long").alias("_batch"), F.lit(True).alias("_row"), *self.fields.names)
        (kept.unionByName(head, allowMissingColumns=True).write.mode("overwrite")
         .parquet(f"{self.path}/slot={0 if slot is None else 1 - slot}"))


class RunningSums:
    """Sums per key over all batches so far, to which a batch only adds its own part.

    ``add`` writes the part of one batch. Every ``merge_every`` batches the parts are
    merged into the whole table, so most batches neither read nor write it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, sums: Sequence[str], merge_every: int = 50):
        self.spark, self.path, self.key, self.sums, self.merge_every = spark, path, key, list(sums), merge_every
        schema = ", ".join(f"{name} bigint" for name in [key, *self.sums])
        self.part_schema = f"_batch bigint, {schema}"
        self.whole = KeptTable(spark, f"{path}/whole", schema)

    def add(self, part: DataFrame, batch_id: int) -> None:
        """Add the sums of batch ``batch_id``: one row per key."""
        # Parts that are overwritten here were merged long ago.
        place = batch_id % (2 * self.merge_every)
        part.select(F.lit(batch_id).cast("long").alias("_batch"), self.key, *self.sums).write.mode("overwrite").parquet(
            f"{self.path}/parts/part={place}")
        if (batch_id + 1) % self.merge_every == 0:
            self.whole.write(self.read(batch_id), batch_id)

    def read(self, upto: int = NEWEST) -> DataFrame:
        """Sums per key over all batches, or those up to ``upto``."""
        batch, whole = self.whole.read(min(upto, NEWEST))
        parts = read_if_present(self.spark, f"{self.path}/parts", self.part_schema)
        if parts is not None:
            whole = whole.unionByName(parts.where((F.col("_batch") > batch) & (F.col("_batch") <= upto)).select(self.key, *self.sums))
        return whole.groupBy(self.key).agg(*[F.sum(name).alias(name) for name in self.sums])
