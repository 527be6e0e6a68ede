"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Every query takes ``(spark, data_dir)``. Queries that write files use a new directory under
``spark.checkpoint.dir``; call the operator directly to choose the output path.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from cutline.llm.decontamination import Decontaminator
from cutline.llm.main_text import MainTextExtractor
from cutline.llm.mixing import SourceMixer, cyclic_weights
from cutline.llm.near_duplicates import NearDuplicateDetector
from cutline.llm.neighbor_vote import KnnScorer
from cutline.llm.pii import pseudonymize
from cutline.llm.pseudo_likelihood import LanguageModelTrainer
from cutline.llm.quality_rules import quality_report
from cutline.llm.token_store import TokenStore
from cutline.llm.tokenization import Encoding
from cutline.llm.warc import WarcWriter, read_warc
from cutline.session import SHUFFLE_PARTITIONS, new_scratch_dir

PSEUDONYM_KEY_SETTING = "spark.cutline.pseudonymSecret"
# Anyone can reverse pseudonyms generated with this key. Set your own before sharing any output.
DEMONSTRATION_KEY = "cutline demonstration key"

# Target 1.5x the corpus word count, sampling each document at most twice.
TRAINING_MIX = SourceMixer(cyclic_weights([3, 1, 2]), budget=1.5, max_repeats=2)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document, using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMONSTRATION_KEY)
    pseudonymized = pseudonymize(read_table(spark, data_dir, "documents"), key)
    n_replaced = size("pii_kinds").cast("long").alias("n_replaced")
    return pseudonymized.select("doc_id", "text", n_replaced, "pii_kinds")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, quality filter result and rule violations."""
    return quality_report(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items and a digest of the matched item ids."""
    decontaminator = Decontaminator(read_table(spark, data_dir, "benchmark"))
    return decontaminator.report(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document adds to the training mix, and its source's target."""
    return TRAINING_MIX.report(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its cluster of exact and near duplicates."""
    return (
        NearDuplicateDetector()
        .classes(read_table(spark, data_dir, "documents"))
        .drop("class_size")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back the record metadata."""
    output_dir = new_scratch_dir(spark, "warc")
    writer = WarcWriter(n_shards=int(spark.conf.get(SHUFFLE_PARTITIONS)))
    writer.write(read_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def store_token_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a token store and return each document's offset and checksum via an index lookup.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    encoding = Encoding.from_file(tokenizer_path, END_OF_DOCUMENT, by_word=True)
    store = TokenStore.write(docs, new_scratch_dir(spark, "tokens"), encoding)
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "copy"
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``store_token_ids`` on all documents."""
    return store_token_ids(read_table(spark, data_dir, "documents"))


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus and score each document's pseudo-likelihood."""
    return LanguageModelTrainer().fit_and_score(
        read_table(spark, data_dir, "documents")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with k-NN, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = KnnScorer.fit(
        docs, train_labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    texts = MainTextExtractor.pretrained().extract(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))
