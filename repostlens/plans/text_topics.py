"""Reports over the post-text topic (table ``text_records``) and the topic model.

Records are the rows of a message-broker topic: (topic, partition, offset,
timestamp, key, value). The text value is tokenised, stop words are dropped,
and the resulting terms feed the vocabulary, the per-record term counts and the
three-topic LDA model fitted to the latest 200 records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repostlens.functions.text import STOP_WORDS, remove_stop_words, terms as text_terms, tokenize as tokens_of
from repostlens.operators import approx, topics, vocabulary as vocab_ops
from repostlens.operators.posts import latest
from repostlens.sources.records import route_topic_terms
from repostlens.sources.tables import read_table

TEXT_TOPIC = "post_text"
WINDOW = 200
RECORD_KEYS = ("partition", "offset")
RECORD_ORDER = ("timestamp", "partition", "offset")


def text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_records")


def topic_records(spark: SparkSession, data_dir: str, topic: str = TEXT_TOPIC) -> DataFrame:
    """Records of one topic, as a subscription to it would deliver them."""
    return text_records(spark, data_dir).where(F.col("topic") == topic)


def with_terms(records: DataFrame) -> DataFrame:
    return records.select("*", text_terms(F.col("value")).alias("terms"))


def record_window(records: DataFrame, n: int = WINDOW) -> DataFrame:
    """The ``n`` latest records by (timestamp, partition, offset); all if fewer."""
    return latest(records, n, RECORD_ORDER)


# SQL for the terms of a record value: lower-case, ASCII word runs of 5+ characters,
# minus the stop words.
_STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)
_TERMS_SQL = (
    "list_filter(regexp_extract_all(lower(coalesce(value, '')), '[a-z0-9_]{5,}'), "
    f"lambda t: NOT list_contains([{_STOP_LIST}], t))"
)
_TOKENS_SQL = "regexp_extract_all(lower(coalesce(value, '')), '[a-z0-9_]{5,}')"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of five or more characters per record: topic, partition, offset, tokens."""
    return text_records(spark, data_dir).select(
        "topic", "partition", "offset", tokens_of(F.col("value")).alias("tokens"))


TOKENIZE_SQL = f"SELECT topic, partition, \"offset\", {_TOKENS_SQL} AS tokens FROM text_records"


def remove_stop_words_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's terms: its tokens without English stop words."""
    return tokenize(spark, data_dir).select(
        "topic", "partition", "offset", remove_stop_words(F.col("tokens")).alias("terms"))


REMOVE_STOP_WORDS_SQL = f"SELECT topic, partition, \"offset\", {_TERMS_SQL} AS terms FROM text_records"


def vocabulary(spark: SparkSession, data_dir: str, size: int = vocab_ops.VOCABULARY_SIZE) -> DataFrame:
    """Terms of the text topic, most frequent first: term_index, term, term_count, doc_count."""
    return vocab_ops.vocabulary(with_terms(topic_records(spark, data_dir)), size=size)


_RECORD_TERMS = f"""rt AS (SELECT partition, "offset", unnest({_TERMS_SQL}) AS term
                    FROM text_records WHERE topic = 'post_text')"""

_VOCAB_SELECT = """SELECT (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INTEGER AS term_index,
       term, term_count, doc_count FROM (
  SELECT term, count(*)::BIGINT AS term_count, count(DISTINCT (partition, "offset"))::BIGINT AS doc_count
  FROM rt GROUP BY term)"""

VOCABULARY_SQL = f"WITH {_RECORD_TERMS} {_VOCAB_SELECT}"


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw term counts per record: partition, offset, term, n."""
    return vocab_ops.term_counts(with_terms(topic_records(spark, data_dir)), RECORD_KEYS)


TERM_COUNTS_SQL = f"""WITH {_RECORD_TERMS}
SELECT partition, "offset", term, count(*)::BIGINT AS n FROM rt GROUP BY ALL"""


def window_vocabulary(spark: SparkSession, data_dir: str, n: int = WINDOW) -> DataFrame:
    """The vocabulary of the latest 200 records only."""
    window = record_window(topic_records(spark, data_dir), n)
    return vocab_ops.vocabulary(with_terms(window), size=None)


WINDOW_VOCABULARY_SQL = f"""WITH w AS (
  SELECT * FROM text_records WHERE topic = 'post_text'
  ORDER BY "timestamp" DESC, partition DESC, "offset" DESC LIMIT {WINDOW}),
rt AS (SELECT partition, "offset", unnest({_TERMS_SQL}) AS term FROM w)
{_VOCAB_SELECT}"""


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100, eps: float = 0.0005) -> DataFrame:
    """The k most frequent terms of the text topic, in bounded memory: term, est_count."""
    return approx.top_terms(with_terms(topic_records(spark, data_dir)), k, eps)


def window_topics(window: DataFrame, k: int = topics.N_TOPICS,
                  n_terms: int = topics.TERMS_PER_TOPIC, **fit_params) -> DataFrame:
    """Topic terms of a record window: topic, term_rank, term, weight."""
    return topics.trending_terms(with_terms(window), RECORD_KEYS, k=k, n_terms=n_terms,
                                 num_partitions=1, **fit_params)


def latest_topics(records: DataFrame, n: int = WINDOW, k: int = topics.N_TOPICS,
                  n_terms: int = topics.TERMS_PER_TOPIC, **fit_params) -> DataFrame:
    """Topic terms of the ``n`` latest records of a record table: topic, term_rank, term, weight."""
    return window_topics(record_window(records, n), k, n_terms, **fit_params)


def trending_topics(spark: SparkSession, data_dir: str, n: int = WINDOW) -> DataFrame:
    """Three topics of the latest 200 text records, six heaviest terms each."""
    return latest_topics(topic_records(spark, data_dir), n)


def topic_routing(spark: SparkSession, data_dir: str, prefix: str = "output_topic_") -> DataFrame:
    """The trending topic terms as output records routed per topic: topic, key, value, term_rank."""
    return route_topic_terms(trending_topics(spark, data_dir), prefix).select(
        "topic", "key", "value", "term_rank")


def rising_terms(spark: SparkSession, data_dir: str, span_hours: int = 24) -> DataFrame:
    """Terms that gained or lost ground in the last day against the day before: term, n_recent,
    n_earlier (records with the term) and change (difference of their shares of all records)."""
    records = topic_records(spark, data_dir)
    newest = records.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    span = span_hours * 3_600_000_000
    age = F.lit(newest or 0) - F.unix_micros("timestamp")
    dated = records.where(age < 2 * span).withColumn("recent", age < span)
    totals = {r["recent"]: r["count"] for r in dated.groupBy("recent").count().collect()}
    counts = (with_terms(dated).select("recent", F.explode(F.array_distinct("terms")).alias("term"))
              .groupBy("term").agg(F.count_if("recent").alias("n_recent"), F.count_if(~F.col("recent")).alias("n_earlier")))
    return counts.withColumn("change", F.col("n_recent") / F.lit(float(totals.get(True, 1)))
                             - F.col("n_earlier") / F.lit(float(totals.get(False, 1))))


RISING_TERMS_SQL = f"""WITH r AS (
  SELECT *, "timestamp" > (SELECT max("timestamp") FROM text_records WHERE topic = 'post_text') - INTERVAL 24 HOUR AS recent
  FROM text_records WHERE topic = 'post_text'
    AND "timestamp" > (SELECT max("timestamp") FROM text_records WHERE topic = 'post_text') - INTERVAL 48 HOUR),
t AS (SELECT recent, unnest(list_distinct({_TERMS_SQL})) AS term FROM r),
c AS (SELECT term, count(*) FILTER (WHERE recent)::BIGINT AS n_recent, count(*) FILTER (WHERE NOT recent)::BIGINT AS n_earlier
      FROM t GROUP BY term)
SELECT term, n_recent, n_earlier,
       n_recent / greatest((SELECT count(*) FROM r WHERE recent), 1)::DOUBLE
       - n_earlier / greatest((SELECT count(*) FROM r WHERE NOT recent), 1)::DOUBLE AS change
FROM c"""
