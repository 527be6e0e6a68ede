"""A small neural network that predicts a symbol from its left and right context."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cutline.llm.arrays import run_slices

# Far above any logit seen in training. Clipping is cheaper than subtracting the row max before exp.
_MAX_LOGIT = 60


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture and hyperparameters. Weights are stored separately as one flat array.

    Each context position has its own embeddings, which are summed and passed through tanh. The
    output is a hierarchical softmax: over ``branching`` groups, then over the symbols in the group.

    Attributes:
        reach: the number of context symbols on each side. The target symbol is masked.
    """

    reach: int = 2
    hidden: int = 16
    branching: int = 64
    batch_tokens: int = 8192
    learning_rate: float = 0.2

    @property
    def n_symbols(self) -> int:
        """The output vocabulary size. One extra input-only symbol pads text boundaries."""
        return self.branching**2

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random initial weights."""
        size = sum(map(math.prod, self._shapes()))
        return np.random.default_rng(seed).normal(0, 0.05, size).astype(np.float32)

    def train(
        self, weights: np.ndarray, texts: Sequence[bytes], seed: int
    ) -> np.ndarray:
        """Return the weights after one Adagrad epoch over all symbols in ``texts``, shuffled."""
        stream, positions = self._lay_out(texts)
        weights, squared_grad_sum = weights.copy(), np.ones_like(weights)
        for batch in self._batches(np.random.default_rng(seed).permutation(positions)):
            gradient = np.zeros_like(weights)
            self.log_probabilities(weights, stream, batch, gradient)
            squared_grad_sum += gradient**2
            weights -= self.learning_rate * gradient / np.sqrt(squared_grad_sum)
        return weights

    def score(self, weights: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
        """Return the sum of each text's symbol log-probabilities, given their context."""
        stream, positions = self._lay_out(texts)
        log_probs = [
            self.log_probabilities(weights, stream, batch)
            for batch in self._batches(positions)
        ]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(text) // 2 for text in texts]
        )
        return np.bincount(
            text_indices, np.concatenate([[], *log_probs]), len(texts)
        ).astype(float)

    def log_probabilities(
        self,
        weights: np.ndarray,
        stream: np.ndarray,
        positions: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log-probabilities of the symbols at ``positions``.

        If given, ``gradient`` is filled in place with the gradient of their negated sum.
        """
        embeddings, output_weights = self._layers(weights)
        order = np.argsort(stream[positions], kind="stable")
        groups, members = np.divmod(stream[positions[order]], self.branching)
        inputs = self._inputs(stream, positions[order])
        # The last hidden unit is fixed at 1 and provides the output bias.
        hidden = np.ones((len(positions), self.hidden + 1), weights.dtype)
        hidden[:, :-1] = np.tanh(sum(embeddings.take(rows, axis=0) for rows in inputs))

        levels = [
            (groups, [(self.branching, slice(None))]),
            (members, [(groups[run.start], run) for run in run_slices(groups)]),
        ]
        log_probs = np.zeros(len(positions))
        grad_hidden = np.zeros_like(hidden)
        grad_embeddings, grad_output_weights = (
            (None, None) if gradient is None else self._layers(gradient)
        )
        scores = np.empty((len(positions), self.branching), weights.dtype)
        for targets, nodes in levels:
            for node, run in nodes:
                np.matmul(hidden[run], output_weights[node].T, out=scores[run])
            target_indices = np.arange(0, scores.size, self.branching) + targets
            target_logits = scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores).take(
                target_indices
            )
            sum_exp = np.exp(scores, out=scores) @ np.ones(self.branching, scores.dtype)
            log_probs[order] += target_logits - np.log(sum_exp)
            if gradient is not None:
                scores /= sum_exp[:, None]
                scores.reshape(-1)[target_indices] -= 1
                for node, run in nodes:
                    np.matmul(scores[run].T, hidden[run], out=grad_output_weights[node])
                    grad_hidden[run] += scores[run] @ output_weights[node]

        if gradient is not None:
            grad_preactivations = np.tile(
                (grad_hidden * (1 - hidden**2))[:, :-1].T, len(inputs)
            )
            for unit, values in enumerate(grad_preactivations):
                grad_embeddings[:, unit] = np.bincount(
                    inputs.ravel(), values, len(embeddings)
                )
        return log_probs

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (2 * self.reach * (self.n_symbols + 1), self.hidden),
            (self.branching + 1, self.branching, self.hidden + 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings and the output weights."""
        shapes = self._shapes()
        return list(map(np.reshape, np.split(weights, [math.prod(shapes[0])]), shapes))

    def _inputs(self, stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the embedding row indices for each context position."""
        offsets = np.array(
            [offset for offset in range(-self.reach, self.reach + 1) if offset]
        )[:, None]
        return stream[positions + offsets] + np.arange(len(offsets))[:, None] * (
            self.n_symbols + 1
        )

    def _lay_out(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Join texts of 16-bit symbols with padding; return the stream and non-padding positions."""
        padding = np.full(self.reach, self.n_symbols, np.uint16).tobytes()
        stream = np.frombuffer(padding.join([b"", *texts, b""]), np.uint16)
        return stream, np.flatnonzero(stream != self.n_symbols)

    def _batches(self, positions: np.ndarray) -> list[np.ndarray]:
        starts = range(0, len(positions), self.batch_tokens)
        return [positions[start : start + self.batch_tokens] for start in starts]
