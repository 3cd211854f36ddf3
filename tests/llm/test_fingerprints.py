import random

from pyspark.sql import functions as F

from repostlens.llm.fingerprints import BINS, fingerprint, fingerprint_documents, likeness


def shared(left, right):
    """Exact share of five-word runs in common."""
    runs = [{tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} for words in (left.lower().split(), right.lower().split())]
    return len(runs[0] & runs[1]) / len(runs[0] | runs[1])


def test_likeness_is_near_the_exact_share(spark):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(500)]
    pairs = []
    for n in range(300):
        words = rng.choices(vocabulary, k=rng.choice([1, 4, 5, 6, 30, 300, 3000]))
        other = rng.choices(vocabulary, k=len(words))
        cut = rng.randint(0, len(words))
        pairs.append((" ".join(words), "  ".join(words[:cut] + other[cut:]).upper()))
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", likeness(fingerprint("a"), fingerprint("b")).alias("near")).collect()
    errors = [r.near - shared(r.a, r.b) for r in rows]
    assert abs(sum(errors)) / len(errors) < 0.01
    assert max(map(abs, errors)) < 0.15


def test_odd_texts(spark):
    # Null and empty texts count alike; the order of runs and repeats of the whole text don't matter.
    texts = [None, "", " \n", "one", " One ", "a b c d e", "a b c d e f", "日本語 " * 7, "x" * 1_000_000, "very long " * 200_000]
    docs = spark.createDataFrame([(n, t, "old") for n, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    marks = {r.doc_id: r.fingerprint for r in fingerprint_documents(docs).collect()}
    assert all(len(mark) == BINS for mark in marks.values())
    assert marks[0] == marks[1] == marks[2] and marks[3] == marks[4]
    assert len(set(marks.values())) == len(texts) - 3
    near = fingerprint_documents(docs).crossJoin(F.broadcast(fingerprint_documents(docs).where("doc_id = 5").select(
        F.col("fingerprint").alias("other")))).select("doc_id", likeness("fingerprint", "other").alias("near"))
    found = {r.doc_id: r.near for r in near.collect()}
    assert found[5] == 1 and abs(found[6] - 0.5) < 0.12 and found[3] < 0.12


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([("same",), ("same",)], "text string")
    assert len({r.fingerprint for r in fingerprint_documents(docs).collect()}) == 1
    assert fingerprint_documents(docs.limit(0)).count() == 0


def test_runs_without_python_workers(spark):
    plan = spark.range(1).select(fingerprint(F.lit("a b"))).selectExpr("*")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
