"""Pairs of accounts that repost largely the same posts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repostlens.session import ScratchTables

MIN_SHARED = 3
MIN_SIMILARITY = 0.2
# Accounts are dealt over at least this many blocks, and over more once a block would exceed so many rows.
BLOCKS, BLOCK_ROWS = 12, 2_000_000
# About so many meetings of two accounts at one post are held in a task at a time.
MEETINGS = 1_000_000


def shared_counts(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray],
                  meetings: int = MEETINGS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """How many posts each account of ``left`` shares with each of ``right``, for those that share any.

    Each side gives the account and the post of its rows, both numbered from 0, no row twice.
    Yields arrays of left accounts, right accounts and shared posts, a run of left accounts at a time.
    """
    (a, post_a), (b, post_b) = left, right
    if not len(a) or not len(b):
        return
    b = b[np.argsort(post_b)]
    spread = np.bincount(post_b, minlength=post_a.max() + 1)
    first = np.cumsum(spread) - spread
    order = np.argsort(a)
    a, post_a = a[order], post_a[order]
    met = spread[post_a]
    before = np.cumsum(met) - met
    # Cut between accounts only, so that a pair's posts are counted together.
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    cuts = starts[np.flatnonzero(np.diff(before[starts] // meetings, prepend=-1))]
    width = b.max() + 1
    for rows in map(slice, cuts, [*cuts[1:], len(a)]):
        times, lowest = met[rows], a[rows.start]
        at = np.arange(times.sum()) + np.repeat(first[post_a[rows]] - before[rows] + before[rows.start], times)
        pairs = np.repeat(a[rows] - lowest, times) * width + b[at]
        if (a[rows.stop - 1] - lowest + 1) * width <= 8 * len(pairs):
            counts = np.bincount(pairs)
            pairs = np.flatnonzero(counts)
            counts = counts[pairs]
        else:  # few of the accounts meet, so sorting costs less than a counter for every pair
            pairs, counts = np.unique(pairs, return_counts=True)
        yield pairs // width + lowest, pairs % width, counts


def _compare(table: pa.Table, min_shared: int, min_similarity: float) -> pa.Table:
    """Similar accounts of two blocks, or inside one block, from all rows of both."""
    i, j = table["i"][0].as_py(), table["j"][0].as_py()
    own, post = table["own"].to_numpy(), table["post"].combine_chunks().dictionary_encode().indices.to_numpy()

    def side(block: int):
        rows = np.flatnonzero(own == block)
        ids = table["id"].combine_chunks().take(pa.array(rows)).dictionary_encode()
        account = ids.indices.to_numpy().astype(np.int64)
        sizes = np.bincount(account)
        enough = sizes[account] >= min_shared
        return ids.dictionary, sizes, (account[enough], post[rows][enough])

    (ids_a, sizes_a, left), (ids_b, sizes_b, right) = side(i), side(j)
    found = [table.schema.empty_table().select(["id", "id"]).rename_columns(["id_a", "id_b"])
             .append_column("n_shared", pa.array([], pa.int64())).append_column("similarity", pa.array([], pa.float64()))]
    for a, b, shared in shared_counts(left, right):
        similarity = shared / (sizes_a[a] + sizes_b[b] - shared)
        kept = (shared >= min_shared) & (similarity >= min_similarity) & ((a < b) | (i != j))
        found.append(pa.table({"id_a": ids_a.take(pa.array(a[kept])), "id_b": ids_b.take(pa.array(b[kept])),
                               "n_shared": shared[kept], "similarity": similarity[kept]}, schema=found[0].schema))
    return pa.concat_tables(found)


def similar_accounts(reposts: DataFrame, min_shared: int = MIN_SHARED,
                     min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """All pairs of accounts that share enough reposted posts: (id_a, id_b, n_shared, similarity), id_a < id_b.

    ``reposts`` has ``id`` (account) and ``post``; repeated rows count once and rows with a null are
    ignored. The similarity is the share of posts that both reposted among those that either did.
    The result is exact. Where many accounts repost the same few posts, far more pairs share a post than
    there are rows. So accounts are dealt into blocks, each two blocks meet in one task, and pairs
    are counted there: only the rows, once for each block, and the similar pairs are ever moved or stored.
    """
    if min_shared < 1 or not 0 < min_similarity <= 1:
        raise ValueError("min_shared must be at least 1 and min_similarity above 0 and at most 1")
    store = ScratchTables(reposts.sparkSession, "overlap")
    try:
        rows = store.plain(reposts.select("id", "post").dropna().distinct(), "rows")
        blocks = max(BLOCKS, -(-rows.count() // BLOCK_ROWS))
        met = (rows.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
               .select("id", "post", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
        # The work of a task grows faster than its rows, so small tasks must not be put together.
        kind = dict(rows.dtypes)["id"]
        pairs = met.repartition(blocks * (blocks + 1) // 2, "i", "j").groupBy("i", "j").applyInArrow(
            lambda table: _compare(table, min_shared, min_similarity),
            f"id_a {kind}, id_b {kind}, n_shared long, similarity double")
        return store.plain(pairs.select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"),
                                        "n_shared", "similarity"), "pairs")
    finally:
        store.close(keep=["pairs"])
