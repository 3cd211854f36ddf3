"""Topic models: latent Dirichlet allocation over raw term counts.

A fit builds the vocabulary (most frequent term first, ties by term, so the
term order does not depend on partitioning), counts terms per document with a
``CountVectorizerModel`` over that vocabulary, fits Spark ML's online LDA and
reports the heaviest terms of each topic. Only bounded data reaches the driver:
the vocabulary (at most ``max_terms`` terms) and the topic-term matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repostlens.operators.vocabulary import vocabulary

N_TOPICS = 3
ITERATIONS = 10
TERMS_PER_TOPIC = 6
SUBSAMPLING_RATE = 0.05
SEED = 7
MAX_TERMS = 2_000_000

TOPIC_TERM_SCHEMA = T.StructType([
    T.StructField("topic", T.IntegerType()),
    T.StructField("term_rank", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])


def empty_topic_terms(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TOPIC_TERM_SCHEMA)


def vectorize(docs: DataFrame, words: list[str], terms: str = "terms",
              features: str = "features") -> DataFrame:
    """Add raw term counts over a fixed vocabulary as a sparse vector column (no weighting)."""
    model = CountVectorizerModel.from_vocabulary(words, inputCol=terms, outputCol=features)
    return model.transform(docs)


def fit_topics(docs: DataFrame, keys: Sequence[str], terms: str = "terms", k: int = N_TOPICS,
               max_iter: int = ITERATIONS, seed: int = SEED,
               subsampling_rate: float = SUBSAMPLING_RATE, max_terms: int = MAX_TERMS,
               num_partitions: int | None = None, **lda_params):
    """Fit LDA to documents with a ``terms`` array. Returns (model, vocabulary list).

    Rows are repartitioned by their keys and sorted within partitions, so a fixed
    seed gives the same mini-batches on every run. Returns (None, []) when no
    document has a term. The model covers every term of the documents; as Spark keeps
    its topic matrix on the driver, more than ``max_terms`` terms raise an error.
    """
    vocab = vocabulary(docs, terms, max_terms + 1)
    words = [r["term"] for r in vocab.orderBy("term_index").collect()]
    if len(words) > max_terms:
        n_terms = docs.select(F.explode(terms)).distinct().count()
        raise ValueError(f"the documents have {n_terms} distinct terms; a topic model holds at most {max_terms}")
    if not words:
        return None, []
    if num_partitions is None:
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    features = (
        vectorize(docs.select(*keys, terms), words, terms)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .select("features")
    )
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online",
              subsamplingRate=subsampling_rate, featuresCol="features", **lda_params)
    return lda.fit(features), words


def topic_terms(model, words: list[str], n_terms: int = TERMS_PER_TOPIC) -> DataFrame:
    """The ``n_terms`` heaviest terms of each topic: (topic, term_rank, term, weight).

    The description holds k rows of ``n_terms`` entries, so it is mapped to
    terms on the driver.
    """
    described = model.describeTopics(min(n_terms, len(words)))
    rows = []
    for r in described.orderBy("topic").collect():
        for rank, (index, weight) in enumerate(zip(r["termIndices"], r["termWeights"])):
            rows.append((int(r["topic"]), rank, words[index], float(weight)))
    return described.sparkSession.createDataFrame(rows, TOPIC_TERM_SCHEMA)


def save_topics(model, words: list[str], path: str) -> None:
    """Save a fitted model together with its vocabulary; an existing ``path`` is refused."""
    spark = SparkSession.getActiveSession()
    spark.createDataFrame(list(enumerate(words)), "term_index int, term string").coalesce(1).write.parquet(f"{path}/vocabulary")
    model.save(f"{path}/model")


def load_topics(spark: SparkSession, path: str):
    """The (model, vocabulary list) that ``save_topics`` saved."""
    rows = spark.read.parquet(f"{path}/vocabulary").orderBy("term_index").collect()
    return LocalLDAModel.load(f"{path}/model"), [r["term"] for r in rows]


def label_documents(docs: DataFrame, model, words: list[str], terms: str = "terms") -> DataFrame:
    """Add the greatest topic of each document and its share: ``topic``, ``share``.

    Works on streams. Terms outside the vocabulary are ignored; documents without any
    known term give no row.
    """
    shares = vector_to_array("topicDistribution")
    # Without known terms all shares are 0.
    return (model.transform(vectorize(docs, words, terms)).withColumn("share", F.array_max(shares)).where("share > 0")
            .withColumn("topic", (F.array_position(shares, F.col("share")) - 1).cast("int")).drop("features", "topicDistribution"))


def trending_terms(docs: DataFrame, keys: Sequence[str], terms: str = "terms", k: int = N_TOPICS,
                   n_terms: int = TERMS_PER_TOPIC, **fit_params) -> DataFrame:
    """Fit a topic model to ``docs`` and return its topic terms (empty if no terms)."""
    model, words = fit_topics(docs, keys, terms, k=k, **fit_params)
    if model is None:
        return empty_topic_terms(docs.sparkSession)
    return topic_terms(model, words, n_terms)
