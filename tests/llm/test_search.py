import math
import random
import re
from collections import Counter

import numpy as np

from repostlens.llm import search
from repostlens.llm.search import pack, search_documents, unpack

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(docs, text):
    """Scores of all documents for one query, from the formula alone."""
    counts = [Counter(terms(t)) for _, t in docs]
    sizes = [sum(c.values()) for c in counts]
    filled, total = sum(map(bool, sizes)), sum(sizes)
    holding = Counter(t for c in counts for t in c)
    for (doc_id, _), count, size in zip(docs, counts, sizes):
        score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                    * (10**9 * count[t] // (1000 * count[t] + 8 * (25 + 75 * size * filled // total)))
                    for t in terms(text) if count[t])
        if score > 0:
            yield -score, doc_id is None, doc_id or 0


def test_blocks_survive_packing():
    rng = np.random.default_rng(1)
    for size in (1, 2, 64):
        documents = np.sort(rng.choice(70_000, size, replace=False))
        counts, sizes = rng.integers(1, 300, size), rng.integers(1, 1 << 40, size)
        for found, given in zip(unpack(memoryview(pack(documents, counts, sizes)), documents[-1]), (documents, counts, sizes)):
            assert found.tolist() == given.tolist()


def test_results_equal_scoring_every_document(spark):
    rng = random.Random(6)
    vocabulary = ["the", "of", "to"] * 20 + ["café", "日本", "x1", "Zoo"] * 3 + [f"rare{n}" for n in range(60)]
    docs = [(n, " ".join(rng.choices(vocabulary, k=rng.choice([0, 3, 20, 200])))) for n in range(700)]
    # Made up for the test: null ids and texts, repeated rows, and terms cut by punctuation.
    docs += [(None, "rare1 the"), (None, None), (5000, None), (5001, "Rare2,rare2_RARE2"), (5001, "Rare2,rare2_RARE2"), (5002, "the " * 90_000)]
    queries = [(n, " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 30])))) for n in range(40)]
    queries += [(100, None), (101, "nothing here"), (102, "rare2 RARE2"), (102, "rare2 RARE2"), (None, "rare1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(2)
    asked = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "item_id AS doc_id", "1 AS score")
    found = Counter(tuple(r) for r in search_documents(table, asked, segment_documents=40).collect())
    expected = Counter()
    for item_id, text in queries:
        best = sorted(every_score(docs, text))[:10]
        expected.update((item_id, rank, None if unknown else doc_id, -score) for rank, (score, unknown, doc_id) in enumerate(best, 1))
    assert found == expected


def test_block_maxima_spare_most_blocks():
    common, rare = 0, 1
    found = [{common: 1} | ({rare: 3} if n in (10, 900) else {}) for n in range(1024)]
    index = search.index_segment(list(range(1024)), [55] * 1024, found)
    segment = search.Segment(index, 1024, 1024 * 55)
    documents, scores = segment.search([(common, 1), (rare, 6000)], 6000 * int(segment.best[-1]))
    assert set(documents.tolist()) == {10, 900}
    assert len(segment.unpacked) <= 3  # one block of the rare term, and those of the common one that hold its documents
    assert len(segment.best) == 17


def test_many_queries_take_several_passes(spark, monkeypatch):
    docs = spark.createDataFrame([(n, f"word{n}") for n in range(30)], "doc_id long, text string")
    queries = spark.createDataFrame([(n, f"word{n}") for n in range(30)], "item_id long, text string")
    monkeypatch.setattr(search, "QUERY_CHARACTERS", 60)
    assert sorted((r.item_id, r.doc_id) for r in search_documents(docs, queries).collect()) == [(n, n) for n in range(30)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), queries).count() == 0
    assert search_documents(docs, queries.limit(0)).count() == 0
