import random

import numpy as np

from repostlens.llm.quality import fit_trees, held_out, score_quality, train_quality
from repostlens.sources.tables import read_table


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.uniform(size=(4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    model = fit_trees(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train_quality(docs, labels.where(~held_out()))
    scored = score_quality(docs, model, ["doc_id"]).join(labels.where(held_out()), "doc_id").collect()
    assert len(scored) > 500
    for label in (0, 1):
        own = [r.predicted == label for r in scored if r.quality == label]
        assert sum(own) / len(own) > 0.95


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, 9), (None, "", 9), (3, "text " * 100_000, 9), (3, "text", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    scored = score_quality(docs, train_quality(docs, labels))
    assert scored.columns == ["doc_id", "text", "score", "predicted"]
    assert [r.predicted for r in scored.collect()] == [1] * 4
    assert score_quality(docs.limit(0), train_quality(docs.limit(0), labels)).count() == 0


def test_training_does_not_depend_on_row_order(spark):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices(["a", "bb", "!!", "$$$"], k=30))) for n in range(300)]
    labels = spark.createDataFrame([(n, int("$$$ $$$" not in text)) for n, text in rows], "doc_id long, quality int")
    models = [train_quality(spark.createDataFrame(order, "doc_id long, text string"), labels)
              for order in (rows, rows[::-1])]
    assert (models[0].value == models[1].value).all()
