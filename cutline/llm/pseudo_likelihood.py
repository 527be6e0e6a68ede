"""Pseudo-likelihood scoring with a masked language model trained on the corpus itself.

Each word is masked in turn and predicted from its left and right context. The network predicts
frequent words directly. All other words share one output class, whose probability is divided among
them by corpus frequency, so every word has a normalized conditional probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, pmod, try_divide, xxhash64

from cutline.llm.arrays import split_batches
from cutline.llm.vocabulary import Vocabulary
from cutline.llm.window_network import WindowNetwork

# Weight deltas are quantized to multiples of this unit, so sums are exact and order-independent.
_STEP_UNIT = 2**-16
_WEIGHTS_PER_BLOCK = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A trained masked language model for scoring documents.

    Text is split on ASCII whitespace and lowercased. A null or empty text has no tokens, a
    log-likelihood of 0 and a null perplexity. Texts are never truncated, and words unseen in
    training get a count of 1. Each row is scored separately, even with a null or duplicate id, and
    empty input produces an empty result.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs``.

        Returns ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``.
        """
        return self.score_encoded(self.vocabulary.encode(docs))

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Score documents that are already encoded with the vocabulary. See ``score``."""
        network = self.network
        broadcast_weights = encoded.sparkSession.sparkContext.broadcast(self.weights)

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, "symbols"):
                log_probs = network.score(
                    broadcast_weights.value, chunk["symbols"].to_pylist()
                )
                yield chunk.drop_columns("symbols").append_column(
                    "predicted", pa.array(log_probs)
                )

        log_likelihood = (
            col("predicted") + col("log_share") + coalesce("rare_log_share", lit(0))
        )
        schema = (
            "row long, doc_id long, n_tokens long, log_share double, predicted double"
        )
        return (
            encoded.select("row", "doc_id", "n_tokens", "log_share", "symbols")
            .mapInArrow(score_batches, schema)
            .join(self.vocabulary.rare_log_shares(encoded), "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                log_likelihood.alias("pseudo_log_likelihood"),
                exp(try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
            )
        )


@dataclass(frozen=True)
class LanguageModelTrainer:
    """Trains on every token of a corpus using local updates and parameter averaging.

    Documents are hash-partitioned into shards of about ``shard_tokens`` tokens, spread over
    ``exchanges`` rounds per epoch. The shards in a round train in parallel from the same weights,
    and their average initializes the next round. The model depends on the rows and the seed, not
    on the cluster or the file layout.
    """

    network: WindowNetwork = WindowNetwork()
    epochs: int = 1
    exchanges: int = 3
    shard_tokens: int = 500_000
    max_held_words: int = 1_000_000
    seed: int = 0

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Train a language model on ``docs``."""
        return self._fit(docs)[0]

    def fit_and_score(self, docs: DataFrame) -> DataFrame:
        """Compute ``fit(docs).score(docs)`` with one fewer pass over the texts."""
        model, encoded = self._fit(docs)
        return model.score_encoded(encoded)

    def _fit(self, docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
        vocabulary = Vocabulary.of(docs, self.network.n_symbols, self.max_held_words)
        encoded = vocabulary.encode(docs)
        n_tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 1
        n_shards = self.exchanges * math.ceil(
            n_tokens / self.exchanges / self.shard_tokens
        )
        shard_id = pmod(xxhash64(lit(self.seed), "doc_id", "symbols"), lit(n_shards))
        sharded = encoded.where("n_tokens > 0").select(
            shard_id.alias("shard"), "symbols"
        )

        weights = self.network.initial_weights(self.seed)
        for step in range(self.epochs * self.exchanges):
            round_docs = sharded.where(
                col("shard") % self.exchanges == step % self.exchanges
            )
            weights = self._averaged(round_docs, weights, self.seed + step)
        return LanguageModel(vocabulary, self.network, weights), encoded

    def _averaged(
        self, round_docs: DataFrame, weights: np.ndarray, seed: int
    ) -> np.ndarray:
        """Train each shard and return the average of the parameters, weighted by token count.

        The updates are summed in blocks on the executors.
        """
        network = self.network
        broadcast_weights = round_docs.sparkSession.sparkContext.broadcast(weights)

        def train_shard(shard: pa.Table) -> pa.Table:
            texts = sorted(shard["symbols"].to_pylist())
            delta = (
                network.train(broadcast_weights.value, texts, seed)
                - broadcast_weights.value
            ) / _STEP_UNIT
            n_tokens = sum(map(len, texts)) // 2
            # The extra trailing element holds the token count, the denominator of the average.
            weighted_delta = np.append(delta.round(), 1).astype(np.int64) * n_tokens
            blocks = np.array_split(
                weighted_delta, 1 + len(weighted_delta) // _WEIGHTS_PER_BLOCK
            )
            return pa.table(
                {"block": range(len(blocks)), "sums": [b.tobytes() for b in blocks]}
            )

        schema = "block long, sums binary"
        partial_sums = (
            round_docs.groupBy("shard")
            .applyInArrow(train_shard, schema)
            .mapInArrow(_sum_by_block, schema)
        )
        blocks = sorted(
            partial_sums.repartition("block")
            .mapInArrow(_sum_by_block, schema)
            .collect()
        )
        broadcast_weights.destroy()
        if not blocks:
            return weights
        sums = np.frombuffer(b"".join(block["sums"] for block in blocks), np.int64)
        return (weights + sums[:-1] / sums[-1] * _STEP_UNIT).astype(np.float32)


def _sum_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a partition's rows by ``block``. Memory use is bounded by one set of weights."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block_id, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block_id] = totals.get(block_id, 0) + np.frombuffer(
                sums.as_py(), np.int64
            )
    if totals:
        packed = [total.tobytes() for total in totals.values()]
        yield pa.record_batch({"block": list(totals), "sums": packed})
