"""Fit the topic model once, save it, and label posts with the saved model as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repostlens.functions.text import terms as text_terms
from repostlens.operators.posts import language_filter
from repostlens.operators.topics import fit_topics, label_documents, load_topics, save_topics, topic_terms
from repostlens.plans.streams import live_post_stream
from repostlens.plans.text_topics import RECORD_KEYS, topic_records, with_terms
from repostlens.session import work_path
from repostlens.streaming.runner import run_to_files


def fit_topics_job(records: DataFrame, model_path: str, **fit_params) -> bool:
    """Fit the topic model to all ``records`` and save it with its vocabulary; False if they hold no term."""
    model, words = fit_topics(with_terms(records), RECORD_KEYS, **fit_params)
    if model is not None:
        save_topics(model, words, model_path)
    return model is not None


def label_posts_job(posts: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Label the English posts of a stream with a saved model: post_id, topic, share, terms.

    ``topic`` has the greatest ``share`` of the post and ``terms`` are its heaviest ones.
    Posts without a known term give no row, redelivered posts one. A later run with the
    same ``out_dir`` goes on after the last labelled post.
    """
    spark = posts.sparkSession
    model, words = load_topics(spark, model_path)
    docs = language_filter(posts, ["en"]).where(F.col("text").isNotNull()).select(
        F.col("id").alias("post_id"), text_terms(F.col("text")).alias("terms"))
    run_to_files(label_documents(docs, model, words).select("post_id", "topic", "share"), f"{out_dir}/labels", f"{out_dir}/checkpoint")
    heaviest = topic_terms(model, words).groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("term_rank", "term")))["term"].alias("terms"))
    labels = spark.read.schema("post_id bigint, topic int, share double").parquet(f"{out_dir}/labels")
    # One row for each topic.
    return labels.dropDuplicates(["post_id"]).join(F.broadcast(heaviest), "topic").select("post_id", "topic", "share", "terms")


def label_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of the English live posts, by a model fitted to the whole post-text topic and saved."""
    out_dir = work_path(spark, "label-posts")
    if not fit_topics_job(topic_records(spark, data_dir), f"{out_dir}/model"):
        return spark.createDataFrame([], "post_id bigint, topic int, share double, terms array<string>")
    return label_posts_job(live_post_stream(spark, data_dir), f"{out_dir}/model", out_dir)
