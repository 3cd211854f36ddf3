"""Near-duplicate documents by SimHash, searched with BK-trees.

Two 64-bit fingerprints that differ in at most 3 bits agree in at least two of any
five segments. Every pair of segment values is therefore a shard: all links lie
inside shards, and each shard gets a BK-tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repostlens.llm.batches import add_text_columns
from repostlens.llm.components import Forest
from repostlens.operators.components import connected_components
from repostlens.session import cut_lineage
from repostlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints of one shard that a task compares at a time. Larger shards are cut into blocks,
# and every pair of blocks is compared.
BLOCK_ROWS = 4096
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_CHUNK = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 for a text without words."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    joined = b" ".join(words)
    if not words:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)]
    spans = list(zip(starts, ends[shingle - 1:])) or [(0, len(joined))]
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(spans), _CHUNK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans[at:at + _CHUNK]], dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view(np.uint64)[0])


class HammingTree:
    """BK-tree over distinct fingerprints: children are keyed by their distance to the parent."""

    def __init__(self, values: np.ndarray):
        self.values = values
        # A node is the position of its fingerprint and its children by distance.
        self.root = (0, {}) if len(values) else None
        waiting = [(self.root, np.arange(1, len(values)))] if self.root else []
        while waiting:
            (own, children), below = waiting.pop()
            distance = np.bitwise_count(values[below] ^ values[own])
            for key in set(distance.tolist()):
                inside = below[distance == key]
                children[key] = (inside[0], {})
                if len(inside) > 1:
                    waiting.append((children[key], inside[1:]))

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query position, value position) within ``radius`` bits, in arrays."""
        waiting = [(self.root, np.arange(len(queries)))] if self.root else []
        while waiting:
            (own, children), asked = waiting.pop()
            distance = np.bitwise_count(queries[asked] ^ self.values[own]).astype(int)
            found = asked[distance <= radius]
            if len(found):
                yield found, np.full(len(found), own)
            # A query's matches differ from its own distance to this node by the radius at most.
            for key, child in children.items():
                inside = np.abs(distance - key) <= radius
                if inside.any():
                    waiting.append((child, asked[inside]))


def _shard_keys(value: Column, max_bits: int) -> Column:
    """One number per choice of two segments out of ``max_bits + 2``: the choice and both values."""
    n = max_bits + 2
    edges = [round(i * 64 / n) for i in range(n + 1)]
    parts = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    widest = max(b - a for a, b in zip(edges, edges[1:]))
    return F.array(*[F.lit(c << 2 * widest).bitwiseOR(F.shiftleft(parts[i], widest)).bitwiseOR(parts[j])
                     for c, (i, j) in enumerate(combinations(range(n), 2))])


def _links_by_shard(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of equal (key, i, j), as stars of fingerprints. Runs are bounded."""

    def stars(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = np.unique(values)
        forest = Forest(len(values))
        unsigned = values.view(np.uint64)
        for query, row in HammingTree(unsigned).near(unsigned, max_bits):
            forest.link(query, row)
        roots = forest.roots()
        linked = roots != np.arange(len(values))
        return values[linked], values[roots[linked]]

    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        run = np.stack([table[name].to_numpy() for name in ("key", "i", "j")])
        ends = np.flatnonzero((run[:, 1:] != run[:, :-1]).any(axis=0)) + 1
        values = table["value"].to_numpy()
        last = ends[-1] if len(ends) else 0
        yield _pairs([stars(part) for part in np.split(values[:last], ends[:-1])] if last else [])
        rest = table.slice(last).combine_chunks().to_batches()[0]
    if rest is not None:
        yield _pairs([stars(rest.column("value").to_numpy())])


def _pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    ends = [np.concatenate([f[side] for f in found]) if found else np.empty(0, np.int64) for side in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], names=["a", "b"])


def fingerprint_groups(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group distinct fingerprints (``value``, long) that chains of links connect.

    Returns ``node`` and ``component`` for every fingerprint with a link. Shards with
    one fingerprint are left out; the others go to tasks in blocks of bounded size.
    """
    keyed = values.select("value", F.explode(_shard_keys(F.col("value"), max_bits)).alias("key"))
    shared = cut_lineage(keyed.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1"))
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    # A block meets every other block of its shard once; a single block meets itself.
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                      .otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own"))))
    met = (keyed.join(shared, "key").withColumn("blocks", blocks).withColumn("own", own)
           .select("key", "value", "own", other.alias("other"))
           .select("key", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = met.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(
        lambda batches: _links_by_shard(batches, max_bits), "a long, b long")
    return connected_components(links)


def group_documents(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are split at
    ASCII white space, A-Z in lower case. Texts with fewer words than a shingle are
    one shingle; texts without words, null included, have fingerprint 0 and are
    linked like any other. Fingerprints link at ``max_bits`` or fewer differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that chains of links reach. Every row gives one row; an empty table
    gives none. A group whose rows all lack an id has a null ``component_id``.
    """
    signed = add_text_columns(
        docs, "text", [T.StructField("value", T.LongType())],
        lambda: lambda texts: [np.array([fingerprint(text, shingle) for text in texts], dtype=np.uint64).view(np.int64)],
        ["doc_id"])
    signed = cut_lineage(signed)
    values = cut_lineage(signed.groupBy("value").agg(F.min("doc_id").alias("least_id")))
    groups = fingerprint_groups(values.select("value"), max_bits)
    placed = values.join(groups.withColumnRenamed("node", "value"), "value", "left").withColumn(
        "component", F.coalesce("component", "value"))
    placed = cut_lineage(placed)
    # A table of its own: adaptive execution can then split the join where one group is very large.
    smallest = cut_lineage(placed.groupBy("component").agg(F.min("least_id").alias("component_id")))
    members = cut_lineage(placed.join(smallest, "component").select("value", "component_id"))
    return signed.join(members, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, in all its columns.

    Of rows that repeat an id one stays. Rows without an id are kept, as they cannot
    be told apart.
    """
    grouped = group_documents(docs, shingle, max_bits).where("doc_id = component_id")
    ids = cut_lineage(grouped.groupBy("doc_id").agg(F.count("*").alias("_copies")))
    # The kept ids grow with the corpus, so they are never broadcast; hashing them spares a sort of the texts.
    kept = docs.join(ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL"))
    repeated = ids.where("_copies > 1").select("doc_id")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all ``documents``."""
    return group_documents(read_table(spark, data_dir, "documents"))
