"""Mix sources to target weights, measured in words, with DataFrame operations only.

Every source gets a budget of words. Its documents are ordered by a random hash
and taken from the start of that order until the budget is spent; a source whose
budget exceeds its size is repeated. The order is never sorted as a whole: hash
ranges are summed first, and only the one range that holds a source's cut is
sorted row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repostlens.session import cut_lineage
from repostlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Hash ranges per source. Only one range per source is ordered row by row.
RANGES = 4096
DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_budgets(sizes: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS,
                   max_epochs: int = 3) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources in
    code-point order, null last, take the ``weights`` in turn and share the sum of
    all sizes. No target exceeds ``max_epochs`` times its source; the excess goes to
    the other sources by weight. Returns ``source``, ``source_size``, ``target``.

    The targets are min(max_epochs * size, level * weight) for one common level.
    Taking sources in the order in which they reach their limit gives that level
    from running sums. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = (sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
             .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs))))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything).cast("double")
    left = total - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = table.withColumn("own_level", left / weight_left)
    fits = F.col("own_level") * F.col("weight") <= F.col("limit")
    level = F.min_by(F.when(fits, F.col("own_level")), F.when(fits, F.col("limit") / F.col("weight"))).over(everything)
    return (levelled.withColumn("level", level)
            .select("source", "source_size",
                    F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join a table with one row per source; null counts as a source."""
    named = per_source.withColumnRenamed("source", "_source")
    return rows.join(named, rows["source"].eqNullSafe(named["_source"])).drop("_source")


def _keys(seed: int) -> list[Column]:
    """Random but repeatable order of documents, and its coarse range."""
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    return [key.alias("key"), F.shiftrightunsigned(key, 64 - RANGES.bit_length() + 1).cast("int").alias("range")]


def _plan(sized: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Per source: whole passes (``epochs``), words of the last pass (``rest``), and where in the
    order that pass ends: ranges up to ``full_until`` go in whole, ``cut_range`` in part."""
    ranges = cut_lineage(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    budgets = source_budgets(sizes, weights, max_epochs).withColumn("words", F.round("target").cast("long"))
    budgets = budgets.selectExpr("source", "source_size", "target",
                                 "words div greatest(source_size, 1) AS epochs",
                                 "words % greatest(source_size, 1) AS rest")
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    placed = _with_source(
        ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0))), budgets)
    ends_inside = F.expr("range_start < rest AND range_start + range_size > rest")
    return cut_lineage(placed.groupBy("source", "source_size", "target", "epochs", "rest").agg(
        F.coalesce(F.max(F.when(ends_inside, F.col("range"))), F.lit(-1)).alias("cut_range"),
        F.max(F.when(ends_inside, F.col("range_start"))).alias("range_start"),
        F.coalesce(F.max(F.when(F.expr("range_start + range_size <= rest"), F.col("range"))), F.lit(-1))
        .alias("full_until")))


def _cut_rows(rows: DataFrame) -> DataFrame:
    """Rows of the cut ranges with ``partial``, the words that the last pass takes of each."""
    earlier = (Window.partitionBy("source").orderBy("key", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("range_start") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    return rows.where("range = cut_range").withColumn(
        "partial", F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - start)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, max_epochs: int = 3,
                seed: int = 11) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size`` and ``target`` (of its source) and ``taken`` (words, repeats
    counted).

    The words taken from a source equal its rounded target exactly: the document at
    the cut gives only its leading words. Null and empty texts have size 0 and give
    nothing; a null source is a source of its own; repeated rows count as separate
    documents; an empty table gives no rows. The result depends only on the rows and
    ``seed``.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size"), *_keys(seed)))
    rows = _with_source(sized, _plan(sized, weights, max_epochs))
    whole = rows.where("range <> cut_range").withColumn(
        "partial", F.when(F.col("range") <= F.col("full_until"), F.col("size")).otherwise(0))
    return whole.unionByName(_cut_rows(rows)).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("partial")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, max_epochs: int = 3,
                    seed: int = 11) -> DataFrame:
    """The mix itself, with the columns of ``docs``: what ``mix_sources`` decides, carried out.

    A document appears as often as the mix takes it, always whole: with the document at
    its cut, a source passes its target by less than that document. Documents without
    words are left out.
    """
    sized = cut_lineage(docs.select("source", word_count("text").alias("size"), *_keys(seed)))
    packed = docs.where(F.col("text").rlike(WORD)).select(
        F.struct(*docs.columns).alias("doc"), "doc_id", "source", "text", *_keys(seed))
    rows = _with_source(packed, _plan(sized, weights, max_epochs))
    whole = rows.where("range <> cut_range").select(
        "doc", (F.col("epochs") + (F.col("range") <= F.col("full_until")).cast("long")).alias("copies"))
    at_cut = _cut_rows(rows.withColumn("size", word_count("text"))).select(
        "doc", (F.col("epochs") + (F.col("partial") > 0).cast("long")).alias("copies"))
    mixed = whole.unionByName(at_cut).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the default mix takes of every document in ``documents``."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
