"""From raw documents to packed training sequences.

Each stage works on all documents that the stage before it kept. Every stage's result is written to the shared folder and
read again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from veil.llm import jaccard_join, packing, quality, secrets
from veil.sources.store import new_run_dir, write_and_reread


def reject_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones: the one with the smallest doc_id."""
    return jaccard_join.keep_one_of_each_group(docs, n=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS))


STAGES = [
    ("quality classifier", reject_junk),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the whole documents table through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_and_reread(stage(spark, docs, folder), f"{out}/{i}")
    return docs
