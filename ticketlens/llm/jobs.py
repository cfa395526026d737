"""Runnable corpus jobs: each is a function of (spark, data_dir) over the tables ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ticketlens.llm import byte_bpe, fill_middle, jaccard, licenses, lm_mixing, packing, personal_data, quality, toxicity, vector_codes, vectors, warc
from ticketlens.llm.graph import shared_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document; texts labelled as good quality are the trusted ones."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    judged = quality.judge(_table(spark, data_dir, "documents"), trusted)
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return jaccard.near_duplicates(_table(spark, data_dir, "documents"), size=3, percent=90)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    return lm_mixing.score_texts(_table(spark, data_dir, "documents"), "crc32(cast(doc_id as string)) % 7 = 2")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages as web archives in the session's shared folder, then read them back and list their payloads."""
    folder = f"{shared_folder(spark)}/archive-{uuid.uuid4()}"
    warc.write_archive(_table(spark, data_dir, "pages"), folder)
    return warc.stored_payloads(warc.read_archives(spark, folder))


def bpe_round_trip(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and check sums of every document; ``rank_file`` defaults to one in the folder TOKENIZER_DIR."""
    return byte_bpe.round_trip(_table(spark, data_dir, "documents"), rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every part of every document lies in the training sequences."""
    return packing.pack(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    return toxicity.score_by_labels(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, by codebooks learned from them."""
    return vector_codes.compress(_table(spark, data_dir, "embeddings"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents, with check sums of the new and the restored texts."""
    return fill_middle.round_trip(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data or terms that reveal it."""
    return personal_data.report(_table(spark, data_dir, "documents"))
