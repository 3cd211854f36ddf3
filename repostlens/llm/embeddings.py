"""Near-duplicate embeddings by cosine, compared in tiles along their principal axes.

After a rotation to the principal axes the first coordinates carry most of a
product. A tile pair is compared on those first; what the other coordinates can
still add is bounded by their norms, so most rows drop out early and most tile
pairs are never formed. The rotation only steers the order of work: links depend
on exact cosines alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repostlens.llm.components import Forest
from repostlens.llm.neighbours import matrix, usable
from repostlens.operators.components import connected_components
from repostlens.session import cut_lineage
from repostlens.sources.tables import read_table

THRESHOLD = 0.95
# Vectors the rotation is fitted on, drawn by a hash of their id. It does not affect the links.
AXES_ROWS = 10_000
TILE_ROWS = 8192
# Coordinates compared first, and how many of their signs order the rows of a tile.
LEADING, SIGNS = 16, 8
# Rows compared with each other at a time.
BLOCK = 512


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, the one with the largest spread first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of huge or tiny values stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float):
    """Yield (left rows, right rows, mask of pairs with cosine >= threshold) for blocks of unit vectors.

    Rows are ordered by the signs of their first coordinates, so most blocks hold
    vectors of one region and most block pairs end after the leading coordinates.
    Single precision finds the pairs; near the threshold, double precision decides.
    """
    width, slack = axes.shape[1], 1e-5

    def prepare(unit: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        turned = unit @ axes
        region = (turned[:, :SIGNS] > 0) @ (1 << np.arange(min(SIGNS, width)))
        order = np.lexsort((turned[:, 0], region))
        turned = turned[order]
        # The norm of the coordinates left out is one more coordinate: the product then bounds the cosine.
        return order, [np.column_stack([turned[:, :end], np.linalg.norm(turned[:, end:], axis=1)]).astype(np.float32)
                       for end in (min(LEADING, width), width)]

    (a_order, a_steps), (b_order, b_steps) = prepare(left), prepare(right)
    for a in range(0, len(left), BLOCK):
        for b in range(0, len(right), BLOCK):
            for a_step, b_step in zip(a_steps, b_steps):
                bound = a_step[a:a + BLOCK] @ b_step[b:b + BLOCK].T
                if bound.max() < threshold - slack:
                    break
            else:
                rows, columns = a_order[a:a + BLOCK], b_order[b:b + BLOCK]
                linked = bound >= threshold
                i, j = np.nonzero(np.abs(bound - threshold) <= slack)
                linked[i, j] = (left[rows[i]] * right[columns[j]]).sum(axis=1) >= threshold
                yield rows, columns, linked


def _compare(table: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Links between the two blocks of one pair, or inside one block: per vector its number of links
    (copies counted) and one member of its set."""
    i, j = table["i"][0].as_py(), table["j"][0].as_py()
    block, ids, copies = (table[c].to_numpy() for c in ("own", "vec_id", "copies"))
    unit = matrix(table["embedding"])
    unit = _unit(np.pad(unit, ((0, 0), (0, len(axes) - unit.shape[1]))))
    left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
    links, forest = np.zeros(len(ids), dtype=np.int64), Forest(len(ids))
    for rows, columns, linked in close_pairs(unit[left], unit[right], axes, threshold):
        a, b = left[rows], right[columns]
        if i == j:
            linked &= a[:, None] != b
        else:
            links[b] += copies[a] @ linked
        links[a] += linked @ copies[b]
        row, column = np.nonzero(linked)
        forest.link(a[row], b[column])
    found = links > 0
    return pa.table({"vec_id": ids[found], "links": links[found], "root": ids[forest.roots()[found]]})


def near_embeddings(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and group of every vector: pairs with cosine of at least ``threshold`` link.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id that chains of links reach, itself included) and ``kept`` (true for the one
    vector of a group that has this id).

    Vectors that are null, zero or hold null or non-finite components link with
    nothing. Shorter vectors count as filled up with zeros. Equal vectors are
    compared once and counted as often as they occur. Every row gives one row; an
    empty table gives none.
    """
    vectors = vectors.select("vec_id", "embedding")
    valid = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    distinct = cut_lineage(valid.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(AXES_ROWS).select("embedding").toArrow()
    width = distinct.agg(F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()[0]
    points = matrix(sample["embedding"]) if sample.num_rows else np.zeros((0, width))
    points = _unit(np.pad(points, ((0, 0), (0, width - points.shape[1])))) if len(points) else points
    axes = principal_axes(points)

    # Tiles are ranges of the first coordinate; unit vectors linked at the threshold differ by less than ``reach``.
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-9
    rows = distinct.count()
    tiles = max(1, -(-rows // TILE_ROWS))
    cuts = np.unique(np.quantile(points @ axes[:, 0], np.linspace(0, 1, tiles + 1)[1:-1])) if len(points) else np.empty(0)
    shared = distinct.sparkSession.sparkContext.broadcast((axes, cuts))

    def place(batches):
        axes, cuts = shared.value
        for batch in batches:
            unit = matrix(batch.column("embedding"))
            if len(unit):
                first = _unit(unit) @ axes[:unit.shape[1], 0]
                tile = np.searchsorted(cuts, first).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tile)], names=[*batch.schema.names, "tile"])

    kind = dict(distinct.dtypes)["embedding"]
    placed = cut_lineage(distinct.mapInArrow(place, f"embedding {kind}, vec_id long, copies long, tile int"))
    # A crowded tile is cut further into blocks by hash, so no block outgrows a task. Blocks are numbered
    # tile by tile; those within reach of a tile are a range of numbers.
    parts = {row["tile"]: -(-row["count"] // TILE_ROWS) for row in placed.groupBy("tile").count().collect()}
    sizes = np.array([parts.get(tile, 0) for tile in range(len(cuts) + 1)])
    first = np.concatenate([[0], np.cumsum(sizes)])
    low = first[np.searchsorted(cuts, np.concatenate([[-np.inf], cuts]) - reach)]
    high = first[np.searchsorted(cuts, np.concatenate([cuts, [np.inf]]) + reach) + 1] - 1
    plan = vectors.sparkSession.createDataFrame(
        [(tile, int(sizes[tile]), int(first[tile]), int(low[tile]), int(high[tile])) for tile in sorted(parts)],
        "tile int, parts int, first int, low int, high int")
    own = F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts").cast("int")
    met = (placed.join(F.broadcast(plan), "tile").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence("low", "high")))
           .select("vec_id", "embedding", "copies", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = cut_lineage(met.groupBy("i", "j").applyInArrow(
        lambda table: _compare(table, shared.value[0], threshold), "vec_id long, links long, root long"))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))

    members = cut_lineage(
        distinct.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(F.col("embedding").alias("_embedding"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id")))
    linked = valid.join(members, valid["embedding"] == members["_embedding"]).select("vec_id", "n_links", "component_id")
    others = vectors.where(~usable("embedding") | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_embedding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all ``embeddings``."""
    return near_embeddings(read_table(spark, data_dir, "embeddings"))
