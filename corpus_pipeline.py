"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes all rows that the one before it kept.  Its result is
written as Parquet below ``spark.checkpoint.dir`` and read again, so a
stage never runs twice and an executor lost later costs nothing before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kvflow.llm import bpe, exact_dedup, mixing, quality, simhash
from kvflow.llm.common import Scratch, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.train_quality_model(docs, read_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep one."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with nearly the same text, keep one."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_documents(docs, bpe.BpeCodec(bpe.vocabulary_path()))


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name)
    return docs
