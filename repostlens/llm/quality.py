"""Score document quality with gradient-boosted trees over document statistics.

The trees are trained here, on the driver, from a bounded sample of labelled
documents whose statistics Spark computes; scoring runs inside Spark tasks over
whole texts. Labels, language, source and ids are never inputs of a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repostlens.llm.batches import add_text_columns
from repostlens.sources.tables import read_table

# Labelled documents used for training, at most. They are drawn by a hash of their id.
TRAINING_ROWS = 20_000
# A document is accepted from this score on.
ACCEPT_SCORE = 0.7
_SYMBOLS = b"!?#$%&*|<>{}[]()/\\@=_~^+-\"';:,."


def statistics(text: str) -> list[float]:
    """Statistics of one text: length, character classes, words, and repetition of words and lines."""
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(len(raw), 1)
    upper, lower, digits = (int(counts[a:b].sum()) for a, b in ((65, 91), (97, 123), (48, 58)))
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line]
    distinct = len(set(words))
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    spread = counts[counts > 0] / size
    return [
        float(np.log1p(len(raw))), len(raw) / n_words, len(words) / n_lines, distinct / n_words,
        len(set(lines)) / n_lines, max(map(len, words), default=0), upper / max(upper + lower, 1),
        lower / size, digits / size, int(counts[128:].sum()) / size, float(-(spread * np.log(spread)).sum()),
        *(counts[list(_SYMBOLS)] / n_words).tolist(),
    ]


@dataclass
class BoostedTrees:
    """Trees of equal depth, stored level by level in flat arrays: children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    value: np.ndarray  # (trees, leaves)
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        inner = self.feature.shape[1]
        while len(trees) and len(rows) and node[0, 0] < inner:
            value = np.take_along_axis(rows, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        total = self.prior + self.value[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
              rate: float = 0.2, smoothing: float = 1.0) -> BoostedTrees:
    """Boost trees on the logistic loss; splits are searched over histograms of binned statistics.

    Without rows, or with one label only, the score is that label for every text
    (1 without rows), so nothing is rejected without evidence.
    """
    inner, leaves = 2**depth - 1, 2**depth
    mean = float(labels.mean()) if len(labels) else 1.0
    prior = float(np.log(max(mean, 1e-9) / max(1 - mean, 1e-9)))
    if mean in (0.0, 1.0):
        return BoostedTrees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), prior)
    n, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    columns = np.arange(width) * bins
    total = np.full(n, prior)
    model = BoostedTrees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, width_here = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * bins + columns + binned).ravel()
            shape = (width_here, width, bins)
            sums = [np.bincount(cell, np.repeat(x, width), width_here * width * bins).reshape(shape).cumsum(axis=2)
                    for x in (slope, curve)]
            left_s, left_c = sums[0][..., :-1], sums[1][..., :-1]
            all_s, all_c = sums[0][..., -1:], sums[1][..., -1:]
            gain = (left_s**2 / (left_c + smoothing) + (all_s - left_s)**2 / (all_c - left_c + smoothing)
                    - all_s**2 / (all_c + smoothing)).reshape(width_here, -1)
            best = gain.argmax(axis=1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            useful = gain[np.arange(width_here), best] > 1e-9
            model.feature[t, first:first + width_here] = feature
            model.threshold[t, first:first + width_here] = np.where(useful, edges[feature, cut], np.inf)
            here = node - first
            node = 2 * node + 1 + ((binned[np.arange(n), feature[here]] > cut[here]) & useful[here])
        leaf = node - inner
        model.value[t] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + smoothing)
        total += model.value[t][leaf]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit the classifier on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are ignored; of
    repeated ids the lower label counts). Only the statistics of the sampled
    documents reach the driver, and only their ids and labels are broadcast.
    """
    sample = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    fields = [T.StructField("statistics", T.ArrayType(T.DoubleType()))]
    found = add_text_columns(chosen, "text", fields, lambda: lambda texts: [list(map(statistics, texts))],
                             ["doc_id", "_label"]).collect()
    found.sort(key=lambda row: (row[0], row[2]))
    return fit_trees(np.array([row[2] for row in found]), np.array([row[1] for row in found], dtype=float))


def score_quality(docs: DataFrame, model: BoostedTrees, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``ACCEPT_SCORE`` on).

    Every row is scored on its whole text; null counts as empty. Columns named
    ``score`` or ``predicted`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        trees = shared.value

        def work(texts: list[str]) -> list:
            scores = trees.score(np.array([statistics(text) for text in texts], dtype=float))
            return [scores, (scores >= ACCEPT_SCORE).astype(np.int32)]
        return work

    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return add_text_columns(docs, "text", fields, start, keep)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that training must not see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, trained on ``labels`` outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_quality(docs.withColumn("held_out", held_out()), model, ["doc_id", "held_out"])
