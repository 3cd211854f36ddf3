"""Tokenising, stop words and vocabulary on hand-written texts."""

from pyspark.sql import functions as F

from repostlens.functions.text import STOP_WORDS, remove_stop_words, terms, tokenize
from repostlens.operators.vocabulary import term_counts, vocabulary

TEXTS = [
    ("RT @Data_Wizard: Spark STREAMING rocks!! #BigData https://t.co/Ab3dE9xYz1",
     ["data_wizard", "spark", "streaming", "rocks", "bigdata", "https", "ab3de9xyz1"], []),
    ("Because their election results shouldn't matter",
     ["because", "their", "election", "results", "shouldn", "matter"], ["because", "their"]),
    ("café résumé naïveté élections 12345 2018", ["lections", "12345"], []),
    ("spark Spark SPARK", ["spark", "spark", "spark"], []),
    ("a an the", [], []),
    ("", [], []),
    (None, [], []),
]


def test_tokenize_and_stop_words(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TEXTS)], "i int, text string")
    rows = {r["i"]: r for r in df.select("i", tokenize("text").alias("tokens"),
                                         terms("text").alias("terms")).collect()}
    for i, (_, tokens, dropped) in enumerate(TEXTS):
        assert rows[i]["tokens"] == tokens
        assert rows[i]["terms"] == [t for t in tokens if t not in dropped]


def test_stop_words_are_the_long_english_ones():
    assert len(STOP_WORDS) == 40 and len(set(STOP_WORDS)) == 40
    assert all(len(w) >= 5 for w in STOP_WORDS)


def test_stop_words_match_spark_ml_list(spark):
    from pyspark.ml.feature import StopWordsRemover

    spark_list = StopWordsRemover.loadDefaultStopWords("english")
    assert set(STOP_WORDS) == {w for w in spark_list if len(w) >= 5 and w.isascii() and "'" not in w}


def test_custom_stop_words_keep_order(spark):
    df = spark.createDataFrame([(["alpha", "beta", "alpha", "gamma"],)], "t array<string>")
    assert df.select(remove_stop_words("t", ["alpha"])).first()[0] == ["beta", "gamma"]


def test_vocabulary_order_and_counts(spark):
    docs = spark.createDataFrame(
        [(1, ["delta", "alpha", "alpha"]), (2, ["alpha", "bravo"]), (3, ["bravo", "delta"]), (4, [])],
        "doc int, terms array<string>")
    vocab = [tuple(r) for r in vocabulary(docs).orderBy("term_index").collect()]
    assert vocab == [(0, "alpha", 3, 2), (1, "bravo", 2, 2), (2, "delta", 2, 2)]
    assert [tuple(r) for r in vocabulary(docs, size=1).collect()] == [(0, "alpha", 3, 2)]
    counts = term_counts(docs, ["doc"]).groupBy("doc").agg(F.sum("n").alias("n"))
    assert {r["doc"]: r["n"] for r in counts.collect()} == {1: 3, 2: 2, 3: 2}


def test_vectorize_counts_terms_of_the_vocabulary(spark):
    from repostlens.operators.topics import vectorize

    docs = spark.createDataFrame([(1, ["alpha", "beta", "alpha", "zulu"])], "doc int, terms array<string>")
    vec = vectorize(docs, ["alpha", "beta"]).first()["features"]
    assert vec.size == 2 and list(vec.toArray()) == [2.0, 1.0]


def test_vocabulary_cut_with_ties_at_the_threshold(spark):
    docs = spark.createDataFrame(
        [(1, ["kilo", "kilo", "kilo", "echo", "delta", "bravo"]), (2, ["echo", "delta", "bravo", "alpha"])],
        "doc int, terms array<string>")
    got = [(r["term_index"], r["term"]) for r in vocabulary(docs, size=3).orderBy("term_index").collect()]
    assert got == [(0, "kilo"), (1, "bravo"), (2, "delta")]
    assert vocabulary(docs, size=0).count() == 0
    assert vocabulary(docs, size=50).count() == 5


def test_counts_inside_a_row(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b"]), (2, []), (3, None), (4, ["x"] * 5000)], "doc long, terms array<string>")
    rows = term_counts(docs, ["doc"])
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "a", 1), (1, "b", 2), (4, "x", 5000)]
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
