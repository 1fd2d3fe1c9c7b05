"""A small neural network that predicts a masked token from its left and right context.

The context embeddings pass through one hidden layer. The output is a hierarchical softmax: a token
id has ``LEVELS`` digits in base ``BRANCHES``, and each digit is predicted with the corpus
frequencies of that node's children as the prior. The probabilities of all 65,536 tokens therefore
sum to 1 using only 64 outputs, and an untrained network is exactly the unigram model.

An embedding has two halves. Frequent context tokens have dedicated embeddings; all other words,
including out-of-vocabulary ones, look up each half with a different part of their hash. Words may
collide on one half, but rarely on both.
"""

import numpy as np

from barwright.llm.batches import RaggedArray, mix64

LEVELS, BRANCHES = 4, 16
VOCABULARY = BRANCHES**LEVELS

RADIUS, EMBEDDING, HIDDEN = 2, 16, 32

# The most frequent tokens have dedicated context embeddings; the next id pads text boundaries.
CONTEXT_TOKENS = 4096

# Number of hash buckets per embedding half for all other context words.
HASHED_HALVES = 2**14

BATCH, LEARNING_RATE = 2048, 0.1

_OWN, _HALF = CONTEXT_TOKENS + 1, EMBEDDING // 2
_SHAPES = (
    (2 * (_OWN + HASHED_HALVES), _HALF),
    (2 * RADIUS * EMBEDDING, HIDDEN),
    (1, HIDDEN),
    (HIDDEN, LEVELS * BRANCHES),
)
_ENDS = np.cumsum([rows * columns for rows, columns in _SHAPES])
_PLACES = np.arange(_ENDS[0]).reshape(_SHAPES[0])


class HashedTokens(RaggedArray):
    """Token ids with word ``hashes``, which distinguish out-of-vocabulary words (token 0)."""

    def __new__(cls, values: np.ndarray, bounds: np.ndarray, hashes: np.ndarray):
        tokens = super().__new__(cls, values, bounds)
        tokens.hashes = hashes
        return tokens


class WindowNetwork:
    """Masked token model. ``state`` has two rows: weights and AdaGrad squared-gradient sums."""

    def __init__(self, counts: np.ndarray, state: np.ndarray):
        self.state = state.copy()
        self._embeddings, self._inner, self._bias, self._outer = _unpack_layers(
            self.state[0]
        )

        leaf_counts = np.pad(counts.astype(np.float64), (0, VOCABULARY - len(counts)))
        levels = np.arange(LEVELS)
        child_counts = np.concatenate(
            [
                leaf_counts.reshape(BRANCHES**level, BRANCHES, -1).sum(axis=2)
                for level in levels
            ]
        )
        branch_probs = child_counts / np.maximum(
            child_counts.sum(axis=1, keepdims=True), 1
        )
        self._prior = branch_probs.astype(np.float32)
        prefixes = np.arange(VOCABULARY)[:, None] // BRANCHES ** (LEVELS - 1 - levels)
        self._nodes = prefixes // BRANCHES + (BRANCHES**levels - 1) // (BRANCHES - 1)
        self._digits = prefixes % BRANCHES

    @staticmethod
    def initial_state() -> np.ndarray:
        state = np.zeros((2, _ENDS[-1]), np.float32)
        embeddings, hidden_weights, _, _ = _unpack_layers(state[0])
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        state[1] = 1
        return state

    def log_probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the natural log-probability of each token given its context."""
        result = np.empty(len(texts.values))
        context = build_context_windows(texts)
        for start in range(0, len(result), BATCH):
            batch = slice(start, start + BATCH)
            _, _, odds, totals, target_idx = self._forward(
                texts.values[batch], _embedding_indices(context[batch])
            )
            level_log_probs = np.log(odds.take(target_idx) / totals).reshape(-1, LEVELS)
            result[batch] = level_log_probs @ np.ones(LEVELS, np.float32)
        return result

    def train(self, texts: RaggedArray) -> None:
        """Run one AdaGrad epoch over ``texts`` in strided batches of up to ``BATCH`` tokens."""
        context = build_context_windows(texts)
        n_steps = -(-len(texts.values) // BATCH)
        weights, accumulator = self.state
        for step in range(n_steps):
            batch = slice(step, None, n_steps)
            indices, gradient = self._backward(
                texts.values[batch], context[batch].copy()
            )
            accumulator[indices] = sum_squares = accumulator[indices] + gradient**2
            weights[indices] -= LEARNING_RATE * gradient / np.sqrt(sum_squares)

    def gradient(self, tokens: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Return the dense gradient of the tokens' total negative log-likelihood."""
        indices, values = self._backward(tokens, context)
        gradient = np.zeros(_ENDS[-1], np.float32)
        gradient[indices] = values
        return gradient

    def _backward(
        self, tokens: np.ndarray, context: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate and return the sparse gradient as weight indices and values."""
        embedding_idx = _embedding_indices(context)
        inputs, hidden, grad_logits, totals, target_idx = self._forward(
            tokens, embedding_idx
        )
        grad_logits *= np.repeat(1 / totals, BRANCHES).reshape(grad_logits.shape)
        grad_logits.ravel()[target_idx] -= 1
        grad_hidden = (grad_logits @ self._outer.T) * (1 - hidden**2)
        grad_inputs = grad_hidden @ self._inner.T
        is_used = np.zeros(len(self._embeddings), bool)
        is_used[embedding_idx] = True
        compact_idx = (np.cumsum(is_used) - 1).take(embedding_idx)
        layer_grads = (
            np.bincount(_PLACES.take(compact_idx, axis=0).ravel(), grad_inputs.ravel()),
            inputs.T @ grad_hidden,
            np.ones(len(tokens), np.float32) @ grad_hidden,
            hidden.T @ grad_logits,
        )
        indices = np.append(
            _PLACES.compress(is_used, axis=0), np.arange(_ENDS[0], _ENDS[-1])
        )
        return indices, np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=np.float32
        )

    def _forward(
        self, tokens: np.ndarray, embedding_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return inputs, activations, branch odds, per-node sums and target branch indices."""
        inputs = self._embeddings.take(embedding_idx, axis=0).reshape(len(tokens), -1)
        hidden = np.tanh(inputs @ self._inner + self._bias)
        odds = hidden @ self._outer
        np.exp(np.clip(odds, -25, 25, out=odds), out=odds)
        odds *= self._prior.take(self._nodes.take(tokens, axis=0), axis=0).reshape(
            odds.shape
        )
        totals = odds.reshape(-1, BRANCHES) @ np.ones(BRANCHES, np.float32)
        target_idx = (
            np.arange(0, odds.size, BRANCHES)
            + self._digits.take(tokens, axis=0).ravel()
        )
        return inputs, hidden, odds, totals, target_idx


def build_context_windows(texts: RaggedArray) -> np.ndarray:
    """Return the ``RADIUS`` tokens on either side of each token, padded at text boundaries.

    Tokens without a dedicated embedding get a hash-based id above the padding id.
    """
    hashes = (
        texts.hashes
        if isinstance(texts, HashedTokens)
        else mix64(texts.values.astype(np.uint64))
    )
    is_frequent = (texts.values > 0) & (texts.values < CONTEXT_TOKENS)
    hashed_ids = _OWN + (hashes % HASHED_HALVES**2).astype(np.int64)
    positions = np.arange(len(texts.values)) + RADIUS * (texts.owners + 1)
    padded = np.full(len(texts.values) + RADIUS * len(texts.bounds), CONTEXT_TOKENS)
    padded[positions] = np.where(is_frequent, texts.values, hashed_ids)
    offsets = [offset for offset in range(-RADIUS, RADIUS + 1) if offset]
    return np.column_stack([padded[positions + offset] for offset in offsets])


def _embedding_indices(context: np.ndarray) -> np.ndarray:
    """Return the embedding table row indices of both halves for each context token."""
    hashed = np.maximum(context - _OWN, 0)
    high_bits = hashed // HASHED_HALVES
    first = context - high_bits * HASHED_HALVES
    second = context - hashed + high_bits
    return np.stack([2 * first, 2 * second + 1], axis=-1)


def _unpack_layers(weights: np.ndarray) -> list[np.ndarray]:
    return [
        layer.reshape(shape)
        for layer, shape in zip(np.split(weights, _ENDS[:-1]), _SHAPES)
    ]
