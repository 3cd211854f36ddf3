"""Topic model: planted topics are recovered, and fitted output keeps its invariants."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from repostlens.operators.topics import trending_terms

PLANTED = [
    "ballot senate voters campaign debate policy".split(),
    "soccer league striker stadium referee trophy".split(),
    "python cluster server compiler database network".split(),
]


def test_planted_topics_are_recovered(spark):
    rows = [(i, [PLANTED[i % 3][(i // 3 + j) % 6] for j in range(5)]) for i in range(200)]
    docs = spark.createDataFrame(rows, "id long, terms array<string>")
    topics = trending_terms(docs, ["id"], seed=3, num_partitions=2).collect()
    found = {}
    for r in topics:
        found.setdefault(r["topic"], set()).add(r["term"])
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, PLANTED))


def check_topic_terms(rows, vocabulary):
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r["topic"], []).append(r)
    assert sorted(by_topic) == [0, 1, 2]
    for terms in by_topic.values():
        terms.sort(key=lambda r: r["term_rank"])
        assert [r["term_rank"] for r in terms] == list(range(len(terms)))
        assert len({r["term"] for r in terms}) == len(terms) <= 6
        weights = [r["weight"] for r in terms]
        assert all(0 < w <= 1 for w in weights)
        assert weights == sorted(weights, reverse=True)
        assert sum(weights) <= 1 + 1e-9
        assert {r["term"] for r in terms} <= vocabulary


def test_trending_topics_on_records(spark, data_root):
    from repostlens.plans import text_topics

    data_dir = f"{data_root}/odd"
    rows = text_topics.trending_topics(spark, data_dir).collect()
    window = text_topics.window_vocabulary(spark, data_dir)
    check_topic_terms(rows, {r["term"] for r in window.collect()})
    routed = text_topics.topic_routing(spark, data_dir).collect()
    assert len(routed) == 18 and all(r["key"] is None for r in routed)
    assert {r["topic"] for r in routed} == {"output_topic_0", "output_topic_1", "output_topic_2"}


def test_feed_topics_use_feed_terms(spark, data_root):
    from repostlens.functions.text import terms
    from repostlens.plans import feed

    data_dir = f"{data_root}/sf0.001"
    docs = feed.distinct_posts(feed.english_followed(spark, data_dir))
    vocab = {r["t"] for r in docs.select(F.explode(terms("text")).alias("t")).collect()}
    check_topic_terms(feed.feed_topics(spark, data_dir).collect(), vocab)


def test_no_terms_gives_no_topics(spark):
    docs = spark.createDataFrame([(1, []), (2, [])], "id long, terms array<string>")
    assert trending_terms(docs, ["id"]).count() == 0


def test_topic_fits_repeat_exactly(spark, data_root):
    from repostlens.plans import feed, text_topics

    data_dir = f"{data_root}/odd"
    for query in (text_topics.trending_topics, feed.influencer_topics):
        first = sorted(tuple(r) for r in query(spark, data_dir).collect())
        again = sorted(tuple(r) for r in query(spark, data_dir).collect())
        assert first == again


def test_a_model_covers_every_term_or_says_why_not(spark):
    from repostlens.operators.topics import fit_topics

    docs = spark.range(3000).selectExpr("id", "transform(sequence(0, 99), n -> concat('term', id * 100 + n)) AS terms")
    _, words = fit_topics(docs, ["id"], max_iter=1)
    assert len(words) == 300_000
    with pytest.raises(ValueError, match="300000 distinct terms"):
        fit_topics(docs, ["id"], max_terms=1000)


def test_account_topics_are_shares_of_the_posts_with_terms(spark, data_root):
    from repostlens.functions.text import terms
    from repostlens.plans.feed import account_topics, distinct_posts, english_followed

    data_dir = f"{data_root}/odd"
    rows = account_topics(spark, data_dir, max_iter=3).collect()
    posts = distinct_posts(english_followed(spark, data_dir)).select("user_id", terms("text").alias("terms")).collect()
    written = Counter(p["user_id"] for p in posts if p["terms"])
    assert written and {(r["user_id"], r["topic"]): r["n_posts"] for r in rows} == {
        (user, topic): n for user, n in written.items() for topic in range(3)}
    assert len({(r["topic"], tuple(r["terms"])) for r in rows}) == 3
    for user in written:
        assert abs(sum(r["share"] for r in rows if r["user_id"] == user) - 1) < 1e-6


def test_saved_model_gives_the_same_shares(spark, tmp_path):
    from repostlens.operators.topics import fit_topics, label_documents, load_topics, save_topics

    rows = [(i, [PLANTED[i % 3][(i // 3 + j) % 6] for j in range(5)]) for i in range(200)]
    docs = spark.createDataFrame(rows, "id long, terms array<string>")
    model, words = fit_topics(docs, ["id"], seed=3, num_partitions=2)
    save_topics(model, words, str(tmp_path))
    odd = spark.createDataFrame([(900, ["ballot", "unknown"]), (901, ["unknown"]), (902, []), (903, ["ballot"])], "id long, terms array<string>")
    before, after = [{r["id"]: (r["topic"], r["share"]) for r in label_documents(docs.unionByName(odd), *fitted).collect()}
                     for fitted in ((model, words), load_topics(spark, str(tmp_path)))]
    assert before == after
    assert len({after[i][0] for i in range(3)}) == 3 and all(after[i][0] == after[i % 3][0] for i in range(200))
    assert 901 not in after and 902 not in after and after[900] == after[903] and after[900][0] == after[0][0]
    assert all(1 / 3 - 1e-6 <= share <= 1 for _, share in after.values())


def test_live_posts_are_labelled_once(spark, data_root):
    from repostlens.plans.labels import label_posts

    data_dir = f"{data_root}/odd"
    rows = label_posts(spark, data_dir).collect()
    english = {r["id"] for r in spark.read.parquet(f"{data_dir}/live_posts.parquet").where("lang = 'en' AND text IS NOT NULL").collect()}
    assert rows and len({r["post_id"] for r in rows}) == len(rows) and {r["post_id"] for r in rows} <= english
    assert len({(r["topic"], tuple(r["terms"])) for r in rows}) == len({r["topic"] for r in rows})
