import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from cutline.llm.pseudo_likelihood import LanguageModelTrainer
from cutline.llm.window_network import WindowNetwork
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents

NETWORK = WindowNetwork(hidden=12, branching=6, batch_tokens=256)
TRAINING = LanguageModelTrainer(
    NETWORK, epochs=2, exchanges=2, shard_tokens=8000, max_held_words=50
)


def generate_markov_text(seed):
    """Generate text from a Markov chain in which the previous word usually determines the next."""
    rng, state, words = Random(seed), seed % 40, []
    for _ in range(100):
        state = (state + 1) % 40 if rng.random() < 0.9 else rng.randrange(40)
        words.append(
            f"w{state}" if rng.random() < 0.97 else f"rare{rng.randrange(300)}"
        )
    return " ".join(words)


CORPUS = [(n, generate_markov_text(n)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    return TRAINING.fit(documents(spark, CORPUS))


def compute_conditional_distribution(weights, left, right):
    """Compute the reference distribution of a symbol given its ``left`` and ``right`` context."""
    n_embedding_weights = 4 * (NETWORK.n_symbols + 1) * NETWORK.hidden
    embeddings = weights[:n_embedding_weights].reshape(4, -1, NETWORK.hidden)
    hidden = np.append(np.tanh(embeddings[range(4), [*left, *right]].sum(axis=0)), 1)
    exp_logits = np.exp(weights[n_embedding_weights:].reshape(7, 6, -1) @ hidden)
    probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    return (probs[-1][:, None] * probs[:-1]).ravel()


def test_scores_match_brute_force_word_masking(spark, model):
    counts = Counter(word for _, text in CORPUS for word in text.encode().split())
    signed_hashes = {
        word: np.uint64(xxh3_64_intdigest(word)).astype(np.int64) for word in counts
    }
    vocab = sorted(counts, key=lambda word: (-counts[word], signed_hashes[word]))[:35]
    oov_total = 1 + sum(n for word, n in counts.items() if word not in vocab)

    def brute_force_score(doc_id, text):
        words = (text or "").lower().encode().split()
        log_likelihood = 0.0
        word_ids = [vocab.index(word) + 1 if word in vocab else 0 for word in words]
        symbols = [36, 36, *word_ids, 36, 36]
        for i, word in enumerate(words):
            probs = compute_conditional_distribution(
                model.weights, symbols[i : i + 2], symbols[i + 3 : i + 5]
            )
            prob_given_symbol = 1 if word in vocab else max(counts[word], 1) / oov_total
            log_likelihood += math.log(probs[symbols[i + 2]] * prob_given_symbol)
        return (
            doc_id,
            len(words),
            log_likelihood,
            math.exp(-log_likelihood / len(words)) if words else None,
        )

    rows = CORPUS[:20] + EDGE_CASE_DOCUMENTS
    expected_rows = sorted(
        (brute_force_score(*row) for row in rows),
        key=lambda r: (r[0] is not None, *r[:2]),
    )
    for actual, expected in zip(
        collect_sorted_tuples(model.score(documents(spark, rows))),
        expected_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == (
            pytest.approx(expected[2:], rel=1e-4) if expected[1] else (0, None)
        )


def test_held_out_texts_have_lower_perplexity_than_shuffled_texts(spark, model):
    held_out_texts = [generate_markov_text(1000 + n) for n in range(20)]
    shuffled_texts = [
        " ".join(Random(0).sample(text.split(), 100)) for text in held_out_texts
    ]
    scores_df = model.score(
        documents(spark, list(enumerate(held_out_texts + shuffled_texts)))
    )
    perplexities = [
        value
        for _, value in collect_sorted_tuples(scores_df, "doc_id", "pseudo_perplexity")
    ]
    assert max(perplexities[:20]) < 8 and min(perplexities[20:]) > 40


def test_model_is_independent_of_row_order_partitioning_and_memory_limit(spark, model):
    reordered_df = documents(spark, CORPUS[::-1]).repartition(5)
    retrained_model = replace(TRAINING, max_held_words=10**6).fit(reordered_df)
    assert np.array_equal(retrained_model.weights, model.weights)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = 10 * NETWORK.initial_weights(0).astype(float)
    symbols = rng.integers(36, size=60).astype(np.uint16)
    positions = np.arange(2, 58)
    gradient = np.zeros_like(weights)
    step = 1e-6 * rng.normal(size=len(weights))
    NETWORK.log_probabilities(weights, symbols, positions, gradient)
    log_prob_plus, log_prob_minus = (
        NETWORK.log_probabilities(weights + s, symbols, positions).sum()
        for s in (step, -step)
    )
    assert (log_prob_minus - log_prob_plus) / 2 == pytest.approx(
        gradient @ step, rel=1e-5
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")], EDGE_CASE_DOCUMENTS])
def test_training_on_edge_case_and_empty_tables(spark, rows):
    scores = (
        LanguageModelTrainer(NETWORK, exchanges=1)
        .fit_and_score(documents(spark, rows))
        .collect()
    )
    assert len(scores) == len(rows)
    assert all(-math.inf < row.pseudo_log_likelihood <= 0 for row in scores)
