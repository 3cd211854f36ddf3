"""Term statistics of a text corpus: per-document counts and the vocabulary.

Documents are rows with a ``terms`` array. The terms of a document are counted inside
its row, so neither its text nor a row per document and term is ever shuffled. The
vocabulary then sums these counts per term, in every task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repostlens.session import cut_lineage

VOCABULARY_SIZE = 1 << 18


def counted(terms: Column | str) -> Column:
    """The distinct terms of an array with their counts: an array of (term, n), in the order of the terms."""
    in_order = F.sort_array(terms)

    def runs(given: Column) -> Column:
        # Positions at which another term begins, and the end.
        starts = F.filter(F.sequence(F.lit(0), F.size(given)), lambda i: (i == 0) | ~F.get(given, i).eqNullSafe(F.get(given, i - 1)))
        return F.transform(F.array(starts), lambda begins: F.transform(
            F.slice(begins, 1, F.size(begins) - 1),
            lambda start, n: F.struct(F.get(given, start).alias("term"), (F.get(begins, n + 1) - start).cast("long").alias("n"))))[0]

    return F.when(F.size(in_order) > 0, F.transform(F.array(in_order), runs)[0])


def term_counts(docs: DataFrame, keys: Sequence[str], terms: str = "terms") -> DataFrame:
    """One row per document and distinct term: (*keys, term, n)."""
    return docs.select(*keys, F.inline(counted(terms)))


def count_threshold(stats: DataFrame, size: int, count_col: str = "term_count") -> int | None:
    """The ``count_col`` value of the ``size``-th row in descending order, or None if fewer rows.

    Works on the histogram of counts, which has at most about sqrt(2 * total)
    rows however many terms there are; only the threshold reaches the driver.
    """
    hist = stats.groupBy(count_col).agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(
        Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hist.select(count_col, running.alias("cum")).where(F.col("cum") >= size) \
        .agg(F.max(count_col).alias("t")).first()["t"]


def vocabulary(docs: DataFrame, terms: str = "terms", size: int | None = VOCABULARY_SIZE) -> DataFrame:
    """Terms by occurrence count: (term_index, term, term_count, doc_count).

    Ordered by term_count descending, then term; ``term_index`` numbers them from
    0 and only the first ``size`` are kept, or all with None. Terms below the count of the
    ``size``-th term are dropped on every partition first, so the final top-k and
    the numbering window see little more than ``size`` rows even for a very large
    vocabulary. The term statistics are cached for the two passes and the
    bounded result is materialised before the cache is released.
    """
    stats = term_counts(docs, [], terms).groupBy("term").agg(
        F.sum("n").alias("term_count"),
        F.count(F.lit(1)).alias("doc_count"),
    ).persist()
    try:
        threshold = None if size is None else count_threshold(stats, size)
        kept = stats if threshold is None else stats.where(F.col("term_count") >= F.lit(threshold))
        order = [F.col("term_count").desc(), F.col("term").asc()]
        top = kept if size is None else kept.orderBy(*order).limit(size)
        numbered = top.select(
            (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"),
            "term", "term_count", "doc_count",
        )
        return cut_lineage(numbered)
    finally:
        stats.unpersist()
