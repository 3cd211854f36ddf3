import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from repostlens.llm.mixing import mix_sources, mixed_documents, source_budgets

SCHEMA = "doc_id long, source string, text string, size string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus():
    rows = [(n, f"s{n % 4}", "w " * (n % 17), "clash") for n in range(400)]
    rows += [(1000 + n, "s0", "hot word " * 9, "clash") for n in range(300)]
    return rows + [(5, "s1", None, None), (5, "s1", "", None), (None, "s2", "a b", None), (7, None, "x\u00a0y z", None),
                   (8, "s3", "again and again", None), (8, "s3", "again and again", None)]


def test_budgets_follow_the_weights_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_budgets(sizes).collect()}
    # 2100 words: a stops at 300; b and c share 1800 as 2 to 1; the null source is empty.
    assert targets == {"a": 300.0, "b": pytest.approx(1200.0), "c": pytest.approx(600.0), None: 0.0}


def test_every_source_takes_its_target_exactly(spark):
    rows = corpus()
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(mixed) == len(rows)
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
        assert (r.source_size, r.target) == (r.source_size, target[r.source])
    expected = defaultdict(int)
    for _, source, text, _ in rows:
        expected[source] += len(words(text))
    assert size == expected
    assert taken == {source: math.floor(t + 0.5) for source, t in target.items()}


def test_the_mix_holds_whole_documents_as_often_as_announced(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    announced, cut = defaultdict(int), defaultdict(list)
    for r in mix_sources(docs).where("size > 0").collect():
        announced[r.doc_id, r.source] += -(-r.taken // r.size)
        if r.taken % r.size:
            cut[r.source].append(r.size - r.taken % r.size)
    assert cut and all(len(missing) == 1 for missing in cut.values())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    texts = {(doc_id, source, text) for doc_id, source, text, _ in corpus()}
    held, size = defaultdict(int), defaultdict(int)
    for r in mixed.collect():
        assert (r.doc_id, r.source, r.text) in texts
        held[r.doc_id, r.source] += 1
        size[r.source] += len(words(r.text))
    assert held == {document: n for document, n in announced.items() if n}
    # Each source holds its target and the rest of the one document at its cut.
    target = {r.source: r.n for r in mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    assert size == {source: n + sum(cut[source]) for source, n in target.items() if n}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs).count() == 0
    assert mixed_documents(docs).count() == 0
