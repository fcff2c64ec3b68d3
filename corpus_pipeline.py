"""Prepare a corpus for language-model training: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes ``(spark, docs, root)``, where ``docs`` holds what the stage before it kept and ``root`` is the
table folder with ``labels`` and ``benchmark``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from branchwise.llm.documents import read_documents
from branchwise.sources.workspace import new_work_dir

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones calls toxic."""
    model, thresholds = toxicity.fit_on_labels(docs, read_documents(spark, root, "labels"))
    return toxicity.drop_toxic(docs, model, thresholds)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontamination.drop_leaking(docs, read_documents(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents as often as their sources' weights ask for."""
    return mixing.keep_mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), sharding.even_layout(SHARDS)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents, each written to the shared folder and read again by the next."""
    docs, folder = read_documents(spark, root), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
