"""Communities, influence near given accounts, and the reports on them."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from repostlens.operators.communities import communities
from repostlens.operators.pagerank import nearby_rank
from repostlens.session import ScratchTables


def plain_scores(edges, seeds, rounds=400):
    """The same scores by repeated substitution in plain Python."""
    seeds = set(seeds) & {v for edge in edges for v in edge}
    out = Counter(u for u, _ in edges)
    scores = {}
    for _ in range(rounds):
        found = defaultdict(float)
        for v in seeds:
            found[v] += 0.1 / len(seeds)
        for u, v in edges:
            if u in scores:
                found[v] += 0.9 * scores[u] / out[u]
        scores = found
    return scores


@pytest.mark.parametrize("pairs_per_task", [2_000_000, 3])
def test_nearby_rank_is_within_its_error(spark, pairs_per_task):
    rng = random.Random(4)
    edges = [(rng.randint(1, 12), rng.randint(1, 20)) for _ in range(60)] + [(30, 31), (31, 30), (5, 5), (5, 5)]
    seeds = [3, 5, 5, 999]  # repeated, and not in the graph
    error = 1e-6 if pairs_per_task > 3 else 0.05
    found = {r.id: r.score for r in nearby_rank(
        spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(s,) for s in seeds], "id long"),
        max_error=error, pairs_per_task=pairs_per_task).collect()}
    exact = plain_scores(edges, seeds)
    assert set(found) <= set(exact) and 30 not in found
    assert all(-1e-12 <= exact[v] - found.get(v, 0.0) <= error for v in exact)


def test_nearby_rank_without_known_seeds(spark):
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    assert nearby_rank(edges, spark.createDataFrame([(7,)], "id long")).count() == 0
    assert nearby_rank(edges.limit(0), spark.createDataFrame([(7,)], "id long")).count() == 0


def test_rings_joined_by_one_repost_come_apart(spark):
    edges, rings = [], []
    for case in range(6):  # six pairs of rings side by side, each joined at other members
        ids = [100 * case + n for n in range(12)]
        random.Random(case).shuffle(ids)
        left, right = sorted(ids[:6]), sorted(ids[6:])
        rings += [left, right]
        for ring in (left, right):
            edges += list(combinations(ring, 2))
        edges.append((left[case], right[0]))
    edges.append((5000, 5000))
    random.Random(1).shuffle(edges)
    found = defaultdict(list)
    for row in communities(spark.createDataFrame(edges, "src long, dst long")).collect():
        found[row.community_id].append(row.id)
        assert row.community_size == (6 if row.id < 5000 else 1)
    assert sorted(map(sorted, found.values())) == sorted([*rings, [5000]])
    assert all(min(members) == name for name, members in found.items())


def test_no_round_collects_the_accounts_in_the_driver(spark, monkeypatch):
    plans, plain = [], ScratchTables.plain
    monkeypatch.setattr(ScratchTables, "plain", lambda self, df, name: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or plain(self, df, name))
    found = communities(spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 5)], "src long, dst long"))
    assert sorted(found.collect()) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2)]
    assert sum("Join" in plan for plan in plans) > 3
    assert not any("Broadcast" in plan for plan in plans)


def test_communities_of_no_edges(spark):
    assert communities(spark.createDataFrame([], "src long, dst long")).count() == 0
