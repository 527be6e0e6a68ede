"""Test that Arrow batches sent to Python stay within a few megabytes for any partition size."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, md5, repeat

from cutline.llm.near_duplicates import NearDuplicateDetector
from cutline.llm.queries import TOKENIZER_FILE
from cutline.llm.token_store import TokenStore
from cutline.llm.tokenization import Encoding


@pytest.fixture
def long_texts(spark):
    """Return 10 MB of synthetic text in a single partition, with each text appearing twice."""
    text = repeat(concat(md5((col("id") % 150).cast("string")), lit(" ")), 1000)
    return spark.range(300, numPartitions=1).select(
        col("id").alias("doc_id"), text.alias("text")
    )


@pytest.fixture
def large_batches(spark, long_texts, monkeypatch):
    oversized_count = spark.sparkContext.accumulator(0)
    map_in_arrow = type(long_texts).mapInArrow

    def count_if_oversized(batch):
        oversized_count.add(int(batch.nbytes > 3 << 20))
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(count_if_oversized, batches)), schema
        )

    monkeypatch.setattr(type(long_texts), "mapInArrow", map_in_arrow_spy)
    return oversized_count


def test_texts_are_encoded_in_small_batches(spark, long_texts, large_batches, folder):
    path = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    store = TokenStore.write(
        long_texts, folder, Encoding.from_file(path, 2, by_word=True)
    )
    assert store.keys(spark).count() == 300 and large_batches.value == 0
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_minhash_signatures_are_computed_in_small_batches(long_texts, large_batches):
    assert (
        NearDuplicateDetector().keep_one(long_texts).count() == 150
        and large_batches.value == 0
    )
