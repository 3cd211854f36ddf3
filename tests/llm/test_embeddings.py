import numpy as np
import pytest

from repostlens.llm import embeddings
from repostlens.llm.embeddings import near_embeddings
from repostlens.operators.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def rows():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 16))
    points = centres[rng.integers(0, 60, 700)] + rng.normal(scale=0.22, size=(700, 16))
    points[200:330] = points[200] + rng.normal(scale=0.02, size=(130, 16))  # a large group of near copies
    points[400:500] = points[400]  # and of exact ones
    points[500:520] *= 1e-30
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, None] * 8]
    return [(n, p.tolist(), "x") for n, p in enumerate(points.astype(np.float32))] + [(1000 + n, v, "x") for n, v in enumerate(odd)]


@pytest.mark.parametrize("tile", [50, 8192])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE_ROWS", tile)
    table = rows()
    points = np.array([r[1] for r in table[:700]], dtype=np.float32).astype(float)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(700)
    while True:
        least = np.minimum(group, np.where(linked, group, 700).min(axis=1))
        if (least == group).all():
            break
        group = least
    found = sorted(near_embeddings(spark.createDataFrame(table, SCHEMA)).collect())
    assert [(r.vec_id, r.n_links, r.component_id, r.kept) for r in found] == [
        *[(n, int(linked[n].sum()), int(group[n]), bool(group[n] == n)) for n in range(700)],
        *[(1000 + n, 0, 1000 + n, True) for n in range(5)]]


def test_empty_table(spark):
    assert near_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains(spark):
    chain = [(n, n + 1) for n in range(0, 60)] + [(100, 101), (7, 7), (None, 5)] + [(200, n) for n in range(201, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{n: 0 for n in range(61)}, 100: 100, 101: 100, **{n: 200 for n in range(200, 300)}}
