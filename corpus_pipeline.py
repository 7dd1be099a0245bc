"""Prepares the documents table for training: five stages, each on what the one before kept.

Toxic documents go, then exact copies, then all but one of each group of similar texts, then
documents that repeat benchmark items. What is left is mixed by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.llm.benchmark_overlap import drop_overlapping
from edgeloom.llm.corpus_queries import toxicity_model
from edgeloom.llm.exact_copies import drop_exact_copies
from edgeloom.llm.similar_sets import drop_similar_texts
from edgeloom.llm.source_mixing import mixed_texts
from edgeloom.llm.toxicity import drop_toxic
from edgeloom.storage import new_work_dir, write_table

#: Similar texts share this percentage of their runs of five words.
SIMILAR_PERCENT, SIMILAR_WORDS = 80, 5


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network doesn't reject."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_similar_texts(docs, SIMILAR_PERCENT, SIMILAR_WORDS)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return drop_overlapping(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target weight asks for."""
    return mixed_texts(docs)


STAGES = [
    ("toxicity", keep_civil),
    ("exact copies", keep_one_copy),
    ("similar texts", keep_one_of_similar),
    ("benchmark overlap", keep_unseen),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each stage's result is written and read again."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{work}/{k}")
    return docs
