"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, resample and tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the ``documents``
schema. Upsampled documents appear as duplicate rows, each of which is written to the token store.
"""

from pyspark.sql import DataFrame, SparkSession

from cutline.llm.decontamination import Decontaminator
from cutline.llm.near_duplicates import NearDuplicateDetector
from cutline.llm.quality_rules import filter_by_quality
from cutline.llm.queries import TRAINING_MIX, read_table, store_token_ids
from cutline.session import staged


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return NearDuplicateDetector().keep_one(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the content."""
    return Decontaminator(read_table(spark, data_dir, "benchmark")).drop_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target."""
    return TRAINING_MIX.apply(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token store and return each document's location and checksum."""
    return store_token_ids(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
