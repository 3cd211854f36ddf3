import re

import numpy as np
import pytest
import xxhash

from repostlens.llm import simhash
from repostlens.llm.simhash import HammingTree, drop_near_duplicates, fingerprint, fingerprint_groups, group_documents
from repostlens.sources.tables import read_table


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[n:n + 3]) for n in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius=3):
    """Smallest position reachable from each value."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("text", [None, "", " \t", "One", "one TWO", "É a b c\u00a0d e", "x " * 70_000, "The same words " * 5])
def test_fingerprint(text):
    assert fingerprint(text or "") == plain_fingerprint(text)


def test_spark_hashes_shingles_alike(spark):
    assert spark.sql("SELECT xxhash64('a b c')").first()[0] % 2**64 == fingerprint("A b C")


def test_groups_equal_a_comparison_of_all_pairs(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    rows = sorted(group_documents(docs).collect())
    texts = dict(docs.select("doc_id", "text").collect())
    assert len(rows) == len(texts)
    assert all(int(r.fingerprint, 16) == plain_fingerprint(texts[r.doc_id]) for r in rows[:150])
    group = plain_groups([int(r.fingerprint, 16) for r in rows])
    assert [r.component_id for r in rows] == [rows[g].doc_id for g in group]


def test_crowded_shards_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 40)
    values = [1 << a | 1 << b for a in range(30) for b in range(a)] + [0xFF << 50, 0xFFF << 50, 0x7FFFFFF << 30]
    table = spark.createDataFrame([(v,) for v in values], "value long")
    found = {r.node: r.component for r in fingerprint_groups(table).collect()}
    assert len(found) == 435 and set(found.values()) == {3}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{n}" for n in range(400))
    rows = [(4, text, "a"), (2, text, "b"), (3, text + " end", "c"), (9, "quite another text here", "d"),
            (9, "quite another text here", "d"), (None, text, "e"), (11, None, "f"), (12, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, "e"), (2, "b"), (9, "d"), (11, "f")]
    assert group_documents(docs.limit(0)).count() == 0


def test_search_follows_only_edges_within_the_radius(monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 1, dtype=np.uint64)
    near = np.unique(base ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 20, (300, 5), dtype=np.uint64), axis=1))
    steps = np.array([(1 << n) - 1 for n in range(64)], dtype=np.uint64)
    for values in (near, steps, steps[:1], steps[:0]):
        tree, compared, count = HammingTree(values), [], np.bitwise_count
        monkeypatch.setattr(np, "bitwise_count", lambda x: compared.append(x.size) or count(x))
        found = {(int(q), int(v)) for queries, rows in tree.near(values, 3) for q, v in zip(queries, rows)}
        monkeypatch.undo()
        assert found == {(i, j) for i, a in enumerate(values.tolist()) for j, b in enumerate(values.tolist()) if (a ^ b).bit_count() <= 3}
        if values is steps:
            assert sum(compared) <= 8 * len(values)
