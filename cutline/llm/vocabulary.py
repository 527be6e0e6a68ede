"""Corpus-wide word counts and the mapping from words to a network's symbol ids."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    log,
    monotonically_increasing_id,
)

from cutline.llm.arrays import (
    TokenizedTexts,
    split_batches,
    to_list_array,
    lengths_to_offsets,
)
from cutline.session import ship_library, staged

# Out-of-vocabulary symbol, shared by all words outside the shortlist of most frequent words.
OTHER = 0


def count_words(docs: DataFrame) -> DataFrame:
    """Return the count ``n`` of each ``word``, represented by the hash of its lowercase form."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            words = TokenizedTexts.of(chunk["text"])
            hashes = words.hashes().view(np.int64)
            yield pa.record_batch({"word": hashes, "n": np.bincount(words.codes)})

    ship_library(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word long, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Maps the most frequent words to their own symbols and all remaining words to ``OTHER``.

    Words mapped to ``OTHER`` share its probability in proportion to their counts.

    Attributes:
        words: the sorted word hashes broadcast to tasks. The parallel arrays ``symbols`` and
            ``log_shares`` hold each word's symbol and its log-probability given that symbol.
        rare: the counts of all remaining words, which stay distributed.
        other_total: the number of ``OTHER`` occurrences, plus a pseudocount of 1 for unseen words.
    """

    words: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray
    rare: DataFrame
    other_total: int

    @classmethod
    def of(cls, docs: DataFrame, n_symbols: int, max_broadcast_words: int) -> Self:
        """Build the vocabulary. ``max_broadcast_words`` caps memory without affecting probabilities."""
        counts = staged(count_words(docs), "word-counts")
        by_count = counts.orderBy(desc("n"), "word")
        shortlist = [row["word"] for row in by_count.take(n_symbols - 1)]

        # Safe to collect: a corpus of N words has fewer than sqrt(2 N) distinct counts.
        histogram = np.array(
            sorted(counts.groupBy("n").count().collect()), np.int64
        ).reshape(-1, 2)
        n_at_least = np.cumsum(histogram[::-1, 1])[::-1]
        max_rare_count = int(
            histogram[n_at_least > max_broadcast_words, 0].max(initial=0)
        )
        should_broadcast = (col("n") > max_rare_count) | col("word").isin(shortlist)
        frequent_counts = counts.where(should_broadcast).toArrow().sort_by("word")

        words = frequent_counts["word"].to_numpy()
        n = frequent_counts["n"].to_numpy()
        symbols = np.full(len(words), OTHER, np.uint16)
        shortlist_indices = np.searchsorted(words, np.array(shortlist, np.int64))
        symbols[shortlist_indices] = 1 + np.arange(len(shortlist_indices))
        other_total = 1 + int(histogram.prod(axis=1).sum() - n[symbols != OTHER].sum())
        log_shares = np.where(symbols == OTHER, np.log(n / other_total), 0.0)
        return cls(
            words,
            symbols,
            log_shares,
            counts.where(col("n") <= max_rare_count),
            other_total,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each document as ``symbols`` with a unique ``row`` id, and stage the result.

        ``log_share`` is summed over the broadcast words; ``rare`` lists the remaining words.
        """
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
            (self.words, self.symbols, self.log_shares)
        )

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Pad with a sentinel entry for hashes that sort after every known word.
            known_words, symbols, log_shares = (
                np.pad(column, (0, 1)) for column in broadcast_vocab.value
            )
            for chunk in split_batches(batches, "text"):
                words = TokenizedTexts.of(chunk["text"])
                hashes = words.hashes().view(np.int64)
                doc_indices = words.owners()
                vocab_indices = np.searchsorted(known_words[:-1], hashes)
                vocab_indices = np.where(
                    known_words[vocab_indices] == hashes, vocab_indices, -1
                )[words.codes]
                is_rare = vocab_indices < 0
                sequences = np.split(
                    symbols[vocab_indices], lengths_to_offsets(words.lengths)[1:-1]
                )
                n_rare = np.bincount(doc_indices[is_rare], minlength=len(chunk))
                log_share = np.bincount(
                    doc_indices, log_shares[vocab_indices], len(chunk)
                ).astype(float)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "symbols": [sequence.tobytes() for sequence in sequences],
                        "n_tokens": words.lengths,
                        "log_share": log_share,
                        "rare": to_list_array(hashes[words.codes[is_rare]], n_rare),
                    }
                )

        schema = "doc_id long, symbols binary, n_tokens long, log_share double, rare array<long>"
        encoded = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            encode_partition, schema
        )
        return staged(
            encoded.withColumn("row", monotonically_increasing_id()), "symbols"
        )

    def rare_log_shares(self, encoded: DataFrame) -> DataFrame:
        """Compute ``rare_log_share`` per ``row`` with rare words. Unseen words get a count of 1."""
        share = coalesce("n", lit(1)) / self.other_total
        return (
            encoded.select("row", explode("rare").alias("word"))
            .join(self.rare.where("n > 1"), "word", "left")
            .groupBy("row")
            .agg(F.sum(log(share)).alias("rare_log_share"))
        )
