"""Prepare a training corpus: drop poor documents and near copies, mix the sources, tokenize.

Each stage takes (spark, docs, data_dir) and works on everything that the stage
before it kept. ``run`` writes each result as Parquet under the checkpoint folder
and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from repostlens.llm.bpe import encode_and_decode
from repostlens.llm.mixing import mixed_documents
from repostlens.llm.quality import score_quality, train_quality
from repostlens.llm.simhash import drop_near_duplicates
from repostlens.session import cut_lineage
from repostlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it is trained on the labelled ones among ``docs``."""
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents, as often as the source weights ask for."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of every document of the mix."""
    return encode_and_decode(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_copies),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
