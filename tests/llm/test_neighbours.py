import numpy as np

from repostlens.llm import neighbours
from repostlens.llm.neighbours import VantageTree, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def vectors():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 6)).astype(np.float32)
    points[100:500] = points[100]  # one very common vector
    rows = [(n, p.tolist(), 0) for n, p in enumerate(points)]
    odd = [(2000, None, 0), (2001, [0.0] * 6, 0), (2002, [float("nan")] * 6, 0), (2003, [1.0, None] * 3, 0),
           (2004, [float("inf")] * 6, 0), (None, [1.0] * 6, 0)]
    return rows, odd


def brute_force(rows, query, k=10):
    points = np.array([r[1] for r in rows])
    distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
    return sorted((d, n) for n, d in enumerate(distance) if n != query)[:k]


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 300)  # several shards and blocks
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 4)
    rows, odd = vectors()
    table = spark.createDataFrame(rows + odd + rows[:3], SCHEMA)
    found = nearest_neighbours(table.where("vec_id % 100 = 0"), table).orderBy("query_id", "rank").collect()
    assert len(found) == 90
    for query in range(0, 900, 100):
        own = [(r.score, r.vec_id) for r in found if r.query_id == query]
        assert [n for _, n in own] == [n for _, n in brute_force(rows, query)]
        np.testing.assert_allclose([d for d, _ in own], [d for d, _ in brute_force(rows, query)])


def test_relaxed_pruning_keeps_most_neighbours():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(6000, 4))
    tree = VantageTree(points, np.arange(6000))
    exact, relaxed = (tree.search(points[:50], np.arange(50), 10, relax)[1] for relax in (1.0, 0.5))
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, relaxed)]) > 0.9


def test_few_candidates_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.0], 0), (2, [1.0], 0)], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in nearest_neighbours(table.where("vec_id = 0"), table).collect()] == [(0, 1, 2, 0.0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table, table.limit(0)).count() == 0
