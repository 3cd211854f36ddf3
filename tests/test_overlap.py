"""Pairs of accounts that repost the same posts, against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from compare import assert_same
from repostlens.operators.overlap import shared_counts, similar_accounts
from repostlens.plans import accounts
from repostlens.session import ScratchTables


@pytest.mark.parametrize("min_shared,min_similarity", [(3, 0.2), (1, 0.6)])
def test_equals_the_comparison_of_all_pairs(spark, min_shared, min_similarity):
    rng = random.Random(8)
    # Post 0 is reposted by nearly all, low numbers by many.
    posts = {account: {int(40 * rng.random() ** 3) for _ in range(rng.randint(1, 14))} | {0} for account in range(45)}
    posts[100], posts[101] = set(range(40)), {70, 71, 72}
    posts[102] = posts[101]
    rows = [(account, post) for account, found in posts.items() for post in found]
    rows += rows[:20] + [(None, 1), (1, None)]
    expected = {}
    for a, b in combinations(sorted(posts), 2):
        both, either = len(posts[a] & posts[b]), len(posts[a] | posts[b])
        if both >= min_shared and both / either >= min_similarity:
            expected[a, b] = (both, both / either)
    found = similar_accounts(spark.createDataFrame(rows, "id long, post long"), min_shared, min_similarity).collect()
    assert len(found) == len(expected) > 5
    assert {(r.id_a, r.id_b): (r.n_shared, r.similarity) for r in found} == expected


def test_no_table_outgrows_the_reposts(spark, monkeypatch):
    written, plain = [], ScratchTables.plain

    def counted(self, df, name):
        table = plain(self, df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(ScratchTables, "plain", counted)
    # All accounts share posts with most others, but only two of them share enough.
    rng = random.Random(3)
    rows = [(account, post) for account in range(150) for post in rng.sample(range(12), 3)]
    found = similar_accounts(spark.createDataFrame(rows + [(n, p) for n in (900, 901) for p in (50, 51, 52, 53)],
                                                   "id long, post long"), 4).collect()
    assert [(r.id_a, r.id_b, r.n_shared, r.similarity) for r in found] == [(900, 901, 4, 1.0)]
    assert max(written) <= len(rows) + 8


@pytest.mark.parametrize("meetings", [1, 40, 10_000])
@pytest.mark.parametrize("posts", [8, 3000])
def test_shared_counts_in_runs_of_any_length(meetings, posts):
    rng = random.Random(posts)
    left, right = ([{rng.randrange(posts) for _ in range(rng.randint(1, 9))} for _ in range(60)] for _ in range(2))
    sides = [np.array([(account, post) for account, found in enumerate(side) for post in found]).T for side in (left, right)]
    found = [row for run in shared_counts(*map(tuple, sides), meetings) for row in zip(*(x.tolist() for x in run))]
    expected = [(a, b, len(x & y)) for a, x in enumerate(left) for b, y in enumerate(right) if x & y]
    assert sorted(found) == expected


def test_no_reposts(spark):
    assert similar_accounts(spark.createDataFrame([], "id long, post long")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(accounts.co_reposters(spark, data_dir), data_dir, accounts.CO_REPOSTERS_SQL)
