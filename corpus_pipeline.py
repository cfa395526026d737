"""Prepares a document corpus for training: filter, de-duplicate and pack it, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` stores each result as
Parquet in the session's shared folder and reads it again for the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ticketlens.llm import jaccard, packing, quality, toxicity
from ticketlens.llm.graph import shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return quality.judge(docs, trusted).where("kept").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model of all labels."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id."""
    extra = jaccard.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack(docs)


STAGES = [("quality rules", keep_good), ("toxicity", drop_toxic), ("near-duplicates", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
